"""Small synthetic corpora and helpers for testing the text operators."""

import os
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "score",
    "row",
    "count",
    "digest",
    "pool",
    "start",
    "segment",
    "found",
    "size",
    "strength",
    "_salt",
)


def random_text(
    seed: int, num_words: int, syllables: str = "th er on an re in he st ou ea"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, random_text(1, 30_000)),
    (None, random_text(2, 30)),
    (None, random_text(3, 30)),
    (None, None),
    (9005, random_text(4, 30)),
    (9005, random_text(4, 30)),
    (9005, random_text(5, 30)),
    (-(2**63), "Ünï \N{GRINNING FACE} 漢字 \0 ΑΣ"),
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from (doc_id, text[, source]) tuples, leaving other fields null and adding `CLASHING_COLUMNS`."""
    padded = [
        (doc_id, text, None, source[0] if source else None, None)
        for doc_id, text, *source in rows
    ]
    documents = table(
        spark,
        padded,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return documents.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def reference_token_ids(
    texts: list[str | None], eos_id: int, name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
