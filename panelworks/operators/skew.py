"""Join and partitioning helpers that keep tasks balanced under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.storage.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.panelworks.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000

TASK_ROWS_SETTING = "spark.panelworks.taskRows"
_DEFAULT_TASK_ROWS = 500_000

POSITION_BUCKET_ROWS = 10_000

# Hash partitioning can assign several chunks of a group to one task, so a chunk is only a fraction of a task's capacity.
_CHUNKS_PER_TASK = 8


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks. This affects query plans, never results."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def get_chunk_rows(spark: SparkSession) -> int:
    """Return the target number of rows per chunk when splitting a skewed group."""
    return max(get_max_group_rows(spark) // _CHUNKS_PER_TASK, 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, for work whose cost Spark would underestimate from byte size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def with_position_bucket(df: DataFrame, position: str) -> DataFrame:
    """Add `stretch`, a bucket ID per `POSITION_BUCKET_ROWS` consecutive positions, as a key to split large snapshots."""
    return df.withColumn("stretch", F.floor(F.col(position) / POSITION_BUCKET_ROWS))


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about `row_count` rows by key to a target size, before work that holds a partition in memory.

    Spark splits scans by compressed size, which for feed data can mean tens of millions of rows per task.
    Data that fits in one task is not repartitioned.
    """
    spark = df.sparkSession
    num_partitions = _get_partition_count(spark, row_count)
    if num_partitions <= 1:
        return df
    # Above this limit the shuffle itself would buffer all rows of a scan task, so let Spark split partitions by size.
    max_partitions = max(
        int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")), 200
    )
    if num_partitions > max_partitions:
        return df.hint("rebalance", max_partitions, *keys)
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        min(math.ceil(num_partitions / num_cores) * num_cores, max_partitions), *keys
    )


def range_partition_by_row_count(
    df: DataFrame, row_count: int, *keys: str
) -> DataFrame:
    """Like `repartition_by_row_count`, but by key range. Spark chooses the partition count when few are needed."""
    spark = df.sparkSession
    num_partitions = _get_partition_count(spark, row_count)
    num_cores = spark.sparkContext.defaultParallelism
    if num_partitions <= min(num_cores, get_shuffle_partitions(spark)):
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(
        math.ceil(num_partitions / num_cores) * num_cores, *keys
    )


def _get_partition_count(spark: SparkSession, row_count: int) -> int:
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
    size_expr: Column | None = None,
    position: str | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key (inner, left, left_semi or left_anti).

    The lookup is broadcast if it is within `spark.sql.autoBroadcastJoinThreshold`, which avoids shuffling
    `df`. Otherwise this uses a shuffle join and salts the hot keys. Hot keys are detected by counting `df`
    or, if that is expensive, a `sized_by` DataFrame with the same hot keys. If that DataFrame already
    holds counts, `size_expr` is the aggregate expression for a key's row count.

    `position` is a column that numbers the rows of each key. Providing it avoids sorting `df` in a shuffle join.
    """
    if not fits_broadcast(lookup_df):
        # Spark estimates the size of a join or aggregate from its inputs. Materializing gives the actual size.
        lookup_df = materialize(lookup_df)
        if not fits_broadcast(lookup_df):
            hot_keys_df = _find_hot_keys(
                df if sized_by is None else sized_by,
                keys,
                F.count("*") if size_expr is None else size_expr,
            )
            use_hash_join = position is not None and fits_hash_join(lookup_df)
            if hot_keys_df.isEmpty():
                return _shuffle_join(df, lookup_df, list(keys), how, use_hash_join)
            return _salted_join(
                df, lookup_df, hot_keys_df, list(keys), how, position, use_hash_join
            )
    return df.join(F.broadcast(lookup_df), list(keys), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the frame's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def fits_hash_join(lookup_df: DataFrame) -> bool:
    """Return whether a partition of a materialized lookup is small enough for a hash table, which cannot spill."""
    spark = lookup_df.sparkSession
    return lookup_df.count() <= get_shuffle_partitions(spark) * get_max_group_rows(
        spark
    )


def _shuffle_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, use_hash_join: bool
) -> DataFrame:
    return df.join(
        lookup_df.hint("shuffle_hash") if use_hash_join else lookup_df, keys, how
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str], size_expr: Column) -> DataFrame:
    """Return the keys with too many rows for one task, each with its salt count in `_salts`.

    The result is limited to the `_CHUNKS_PER_TASK * num_partitions` largest keys. This misses no significant
    skew: any other key holds less than `1 / _CHUNKS_PER_TASK` of an average task's rows.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    return materialize(
        df.groupBy(*keys)
        .agg(size_expr.alias("_rows"))
        .filter(F.col("_rows") > get_max_group_rows(spark))
        .orderBy(F.desc("_rows"))
        .limit(_CHUNKS_PER_TASK * num_partitions)
        .select(
            *keys,
            F.least(
                F.ceil(F.col("_rows") / get_chunk_rows(spark)), F.lit(num_partitions)
            ).alias("_salts"),
        )
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys_df: DataFrame,
    keys: list[str],
    how: str,
    position: Column | str | None,
    use_hash_join: bool,
) -> DataFrame:
    num_salts = F.coalesce("_salts", F.lit(1))
    with_salt_counts_df = df.join(F.broadcast(hot_keys_df), keys, "left")
    if position is None:
        # Derive the salt from the row's position in its partition, so identical rows are also distributed.
        # Sort first so that a retried task assigns the same salts.
        row_hash = F.when(num_salts > 1, F.xxhash64(F.struct(df["*"]).cast("string")))
        with_salt_counts_df = with_salt_counts_df.withColumn(
            "_salt", row_hash
        ).sortWithinPartitions("_salt")
        position = F.monotonically_increasing_id()
    salted_df = with_salt_counts_df.withColumn(
        "_salt", F.pmod(F.xxhash64(position), num_salts)
    )
    replicated_lookup_df = lookup_df.join(
        F.broadcast(hot_keys_df), keys, "left"
    ).withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _shuffle_join(
        salted_df.drop("_salts"),
        replicated_lookup_df.drop("_salts"),
        [*keys, "_salt"],
        how,
        use_hash_join,
    ).drop("_salt")


def split_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    size_expr: Column,
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into unskewed groups and skewed groups, whose aggregate `size_expr` is too large for one task.

    `size_expr` is evaluated on `sized_by`, which defaults to `df`. The second DataFrame is None if
    no group is skewed.
    """
    group_sizes_df = (
        (df if sized_by is None else sized_by)
        .groupBy(*keys)
        .agg(size_expr.alias("_size"))
    )
    hot_keys_df = group_sizes_df.filter(
        F.col("_size") > get_max_group_rows(df.sparkSession)
    ).select(*keys)
    if hot_keys_df.isEmpty():
        return df, None
    hot_keys_df = materialize(hot_keys_df)
    return lookup_join(df, hot_keys_df, keys, "left_anti"), lookup_join(
        df, hot_keys_df, keys, "left_semi"
    )


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique ID to distinguish duplicate rows. The result is materialized so IDs are stable across task retries."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
