"""Intermediate results, stored in the cluster's shared checkpoint folder to survive executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelworks.storage.folders import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # Local mode runs on one machine, so all tasks share Spark's configured spill directory.
    return "file://" + spark._jvm.org.apache.spark.util.Utils.getLocalDir(
        sc._jsc.sc().conf()
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that lasts until the enclosing `scratch_scope`, or else the application, exits."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    if scope := _scope.get():
        scope.callback(folder.release)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the scratch folders created in the block on exit. Intended for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to scratch storage and return a scan of the result.

    Unlike a checkpoint, the Parquet output supports column pruning and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, column: str, values: Sequence[str]
) -> dict[str, DataFrame]:
    """Materialize `df` partitioned by a low-cardinality `column` and return a pruned scan for each of `values`."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    # Allow more concurrent writers than a task needs, or it buffers all its rows to sort them by partition.
    spark.conf.set(_OPEN_FILES_SETTING, len(values) + 1)
    try:
        df.write.partitionBy(column).parquet(path)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)
    stored = spark.read.schema(df.schema).parquet(path)
    return {value: stored.filter(stored[column] == value) for value in values}
