"""Benchmark contamination detection in training text, using a distributed positional inverted index.

The index is partitioned by document: each row is a segment holding the postings for a few megabytes of
text. As a result, building and searching it needs no shuffle, posting lists are bounded by the segment size
even for frequent terms, and one stored index can be reused for any number of benchmarks. Words are runs of
ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.postings import POSTINGS_SCHEMA, Postings, Stretches, build_postings
from panelworks.llm.ragged import (
    find_equal_runs,
    sizes_to_offsets,
    part_indices,
    concat_ranges,
    slices_by_budget,
    sum_by_part,
    to_list_array,
)
from panelworks.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    count_chunks,
    select_id_and_text,
    map_partitions,
    or_empty,
    iter_chunks,
    get_column_type,
)
from panelworks.llm.words import ALPHANUMERIC_SPLIT_UNCASED, NO_WORD, split_words
from panelworks.storage.scratch import create_scratch_folder

_OUT_OF_VOCABULARY = NO_WORD - 1
_PASSAGES_PER_BATCH = 1 << 19

# Each segment is one large row, so Parquet must check its buffer sizes after every row instead of every 100.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def build_index(
    documents: DataFrame, path: str | None = None, segment_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build an inverted index of the documents, write it to `path` or a scratch folder, and return it.

    Reload a stored index with `spark.read.parquet`. Null and empty texts are indexed as having no words.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, segment_bytes):
            postings = build_postings(
                split_words(chunk["text"], ALPHANUMERIC_SPLIT_UNCASED)
            )
            doc_ids = to_list_array(chunk["doc_id"], [len(chunk)])
            yield {"doc_ids": doc_ids} | {
                name: [value] for name, value in postings.items()
            }

    segments = map_partitions(
        texts,
        index_partition,
        f"doc_ids array<{get_column_type(texts, 'doc_id')}>, {POSTINGS_SCHEMA}",
    )
    segments = segments.withColumn("segment", F.monotonically_increasing_id())
    path = path or f"{create_scratch_folder(spark)}/index"
    segments.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(segments.schema).parquet(path)


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Find the spans of indexed documents that match a benchmark item, given as `item_id` and `text`.

    Every run of `window` consecutive words in an item is a query; a shorter item is queried whole. With a `slop`
    of 0 the words must match as an exact phrase; otherwise in order, with at most `slop` other words between
    them. Overlapping matches of the same item are merged into one row: `doc_id`, `item_id`, and the zero-based
    word range [`start_word`, `end_word`). `segment` and `slot` distinguish documents that share an id.

    The benchmark is broadcast in blocks of about `block_bytes`, with one scan of the index per block.
    Items are deduplicated, and items without words match nothing.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive, and slop must not be negative")
    spark = index.sparkSession
    items = benchmark.select("item_id", or_empty("text").alias("text")).distinct()
    num_blocks = count_chunks(items, block_bytes)
    schema = f"""segment long, slot int, doc_id {index.schema["doc_ids"].dataType.elementType.simpleString()},
        item_id {get_column_type(items, "item_id")}, start_word long, end_word long"""
    path = f"{create_scratch_folder(spark)}/passages"
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        broadcast_queries = spark.sparkContext.broadcast(
            _build_query_windows(block, window)
        )
        _search_index(index, broadcast_queries, slop, schema).write.mode(
            "append"
        ).parquet(path)
        broadcast_queries.unpersist()
    return spark.read.schema(schema).parquet(path)


def summarize_contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each indexed document's `doc_id`, `n_words`, `n_hit` (words inside passages) and matched `item_ids`.

    There is one output row per indexed row, even if its id is null or duplicated. An item with a null id
    counts towards `n_hit` but is omitted from `item_ids`.
    """

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end_word"])
        covered = (
            acc["covered"] + max_end - F.greatest(acc["reach"], span["start_word"])
        )
        return F.struct(covered.alias("covered"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    spans = F.sort_array(F.collect_set(F.struct("start_word", "end_word")))
    hits = passages.groupBy("segment", "slot").agg(
        F.aggregate(
            spans,
            F.struct(zero.alias("covered"), zero.alias("reach")),
            accumulate_coverage,
        )["covered"].alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    documents = index.select(
        "segment",
        F.posexplode(F.arrays_zip("doc_ids", "word_counts")).alias("slot", "entry"),
    )
    return documents.join(hits, ["segment", "slot"], "left").select(
        F.col("entry.doc_ids").alias("doc_id"),
        F.col("entry.word_counts").cast("long").alias("n_words"),
        F.coalesce("n_hit", zero).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _build_query_windows(items: pa.Table, window: int) -> dict:
    """Return the items' distinct `windows`, their `vocabulary`, and the item rows containing each (`holders`)."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_SPLIT_UNCASED)
    windows, windows_per_item = words.windows(window)
    window_item_pairs = np.unique(
        np.column_stack((windows, part_indices(windows_per_item).astype(np.int32))),
        axis=0,
    )
    run_starts, items_per_window = find_equal_runs(*window_item_pairs.T[:-1])
    return {
        "item_ids": items["item_id"].combine_chunks(),
        "vocabulary": words.vocabulary,
        "windows": window_item_pairs[run_starts, :-1],
        "holders": window_item_pairs[:, -1].astype(np.int64),
        "holder_counts": items_per_window,
    }


def _search_index(
    index: DataFrame, broadcast_queries: Broadcast, slop: int, schema: str
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_index in range(len(batch)):
                (segment_row,) = (
                    batch.slice(row_index, 1).drop_columns("doc_ids").to_pylist()
                )
                postings = Postings(segment_row)
                for item_indices, starts, ends in _match_passages(
                    postings, broadcast_queries.value, slop
                ):
                    slots = postings.document_at(starts)
                    yield {
                        "segment": np.full(len(slots), segment_row["segment"]),
                        "slot": slots,
                        "doc_id": batch["doc_ids"][row_index].values.take(slots),
                        "item_id": broadcast_queries.value["item_ids"].take(
                            item_indices
                        ),
                        "start_word": starts - postings.document_starts[slots],
                        "end_word": ends - postings.document_starts[slots],
                    }

    return map_partitions(index, search_partition, schema)


def _match_passages(
    postings: Postings, queries: dict, slop: int
) -> Iterator[Stretches]:
    """Yield the spans of a segment that match each item, in bounded batches of documents."""
    term_ids = (
        pc.index_in(queries["vocabulary"], postings.terms)
        .fill_null(_OUT_OF_VOCABULARY)
        .to_numpy()
    )
    windows = np.append(term_ids, np.int32(NO_WORD))[queries["windows"]]
    candidates = np.flatnonzero((windows != _OUT_OF_VOCABULARY).all(axis=1))
    if not len(candidates):
        return
    match_batches = [
        matches.merged() for matches in postings.find(windows[candidates], slop)
    ]
    matches = Stretches(*map(np.concatenate, zip(*match_batches, strict=True)))
    matches = matches._replace(key=candidates[matches.key]).take(
        np.argsort(matches.start)
    )

    item_offsets = sizes_to_offsets(queries["holder_counts"])
    _, matches_per_doc = find_equal_runs(postings.document_at(matches.start))
    doc_offsets = sizes_to_offsets(matches_per_doc)
    for doc_slice in slices_by_budget(
        sum_by_part(queries["holder_counts"][matches.key], matches_per_doc),
        _PASSAGES_PER_BATCH,
    ):
        window_ids, starts, ends = matches.take(
            slice(doc_offsets[doc_slice.start], doc_offsets[doc_slice.stop])
        )
        item_counts = queries["holder_counts"][window_ids]
        item_indices = queries["holders"][
            concat_ranges(item_offsets[window_ids], item_counts)
        ]
        yield Stretches(
            item_indices, np.repeat(starts, item_counts), np.repeat(ends, item_counts)
        ).merged()
