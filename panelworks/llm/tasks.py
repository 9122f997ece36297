"""Run NumPy code in Spark tasks on text chunks small enough to bound worker memory."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelworks.llm.ragged import slices_by_budget
from panelworks.operators.columns import require_columns
from panelworks.operators.skew import get_shuffle_partitions

# Bytes of text a task processes at once. Its arrays use about 20 times as much memory. Texts are never split.
CHUNK_BYTES = 4 << 20

# Added to each row's text size so that a chunk of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 64

# Spark's default batch limit spans many chunks, and both the JVM and the worker hold several copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

Columns = dict[str, object]


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with the empty string."""
    require_columns(documents, ("doc_id", "text"), "The documents table")
    return documents.select("doc_id", or_empty("text").alias("text"))


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def count_chunks(texts: DataFrame, portion_bytes: int) -> int:
    """Return the number of chunks of `portion_bytes` needed for the `text` column, at least one."""
    total_bytes = texts.agg(
        F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return math.ceil((total_bytes or 1) / portion_bytes)


def iter_chunk_slices(
    *texts: pa.Array, portion_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield one row slice per chunk, based on the combined size of the columns, which must not contain nulls."""
    row_sizes = sum(
        pc.binary_length(column).to_numpy().astype("int64") for column in texts
    )
    return slices_by_budget(row_sizes + _ROW_OVERHEAD_BYTES, portion_bytes)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], portion_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the size of their `text` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], portion_bytes=portion_bytes):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches and cast the column dicts it yields to `schema`.

    If the session has no Arrow batch size limit configured, this sets one of about two chunks.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def process_partition(batches):
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        _release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as a single batch. The caller must ensure that group sizes are bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        result = pa.Table.from_pydict(
            func(pa.concat_batches(group.to_batches())), arrow_schema
        )
        if group.get_total_buffer_size() > CHUNK_BYTES:
            _release_freed_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def repartition_round_robin(df: DataFrame, group_id_column: str) -> DataFrame:
    """Assign the int group ids 0, 1, 2, ... to partitions round-robin, which is more even than hash partitioning."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), group_id_column)


def _release_freed_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks, so each allocator would retain its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
