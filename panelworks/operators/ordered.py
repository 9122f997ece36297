"""Lags and running totals over ordered groups of any size.

A window function processes a whole group in one task. These operators range-partition large groups
instead, compute within each range, and exchange only a few rows per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.operators.skew import (
    lookup_join,
    get_shuffle_partitions,
    split_skewed_groups,
)
from panelworks.storage.scratch import materialize

_RANGE_ID_COLUMN = "_range"


def lag_column_names(column: str, depth: int) -> list[str]:
    return [f"{column}_lag{offset}" for offset in range(1, depth + 1)]


def with_lags(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    depth: int,
) -> DataFrame:
    """Add `<column>_lag<n>`, the value n rows back, for groups of unknown size. `order_by` must have no ties."""
    unskewed_df, skewed_df = split_skewed_groups(df, group_by, F.count("*"))
    lagged_df = with_window_lags(unskewed_df, group_by, order_by, columns, depth)
    return (
        lagged_df
        if skewed_df is None
        else lagged_df.unionByName(
            with_range_partitioned_lags(skewed_df, group_by, order_by, columns, depth)
        )
    )


def with_window_lags(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    depth: int,
) -> DataFrame:
    """Add lag columns like `with_lags`, for groups known to fit in one task."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumns(
        {
            name: F.lag(column, offset).over(window)
            for column in columns
            for offset, name in enumerate(lag_column_names(column, depth), start=1)
        }
    )


def with_range_partitioned_lags(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    depth: int,
) -> DataFrame:
    """Add lag columns like `with_lags`, for groups known to be too large for one task.

    Only the first `depth` rows of a range depend on earlier ranges, and only on their last `depth` rows.
    A second window over just these head and tail rows corrects the lags at range boundaries.
    """
    range_keys = [*group_by, _RANGE_ID_COLUMN]
    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    is_head, is_tail = F.col("_head"), F.col("_tail")
    lagged_df = with_window_lags(
        _repartition_by_range_id(_partition_by_range(df, group_by, order_by)),
        range_keys,
        order_by,
        columns,
        depth,
    ).withColumns(
        {
            "_head": F.row_number().over(range_window) <= depth,
            "_tail": F.lead(_RANGE_ID_COLUMN, depth).over(range_window).isNull(),
        }
    )
    boundary_df = with_window_lags(
        lagged_df.filter(is_head | is_tail), group_by, order_by, columns, depth
    )
    return (
        lagged_df.filter(~is_head)
        .unionByName(boundary_df.filter(is_head))
        .drop(_RANGE_ID_COLUMN, "_head", "_tail")
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `<column>_before`, the sum over the group's preceding rows, and `<column>_total`, the group total.

    Applied to a count column, this gives exact ranks and quantiles. `order_by` must have no ties.
    """

    def sum_preceding(
        column: str, partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    range_keys = [*group_by, _RANGE_ID_COLUMN]
    partitioned_df = _partition_by_range(df, group_by, order_by)
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(column).alias(column) for column in columns))
        .select(
            *range_keys,
            *(
                sum_preceding(column, group_by, [_RANGE_ID_COLUMN]).alias(
                    f"{column}_before"
                )
                for column in columns
            ),
            *(
                F.sum(column)
                .over(Window.partitionBy(*group_by))
                .alias(f"{column}_total")
                for column in columns
            ),
        )
    )
    running_totals = {
        f"{column}_before": F.col(f"{column}_before")
        + sum_preceding(column, range_keys, order_by)
        for column in columns
    }
    return (
        _repartition_by_range_id(lookup_join(partitioned_df, offsets_df, range_keys))
        .withColumns(running_totals)
        .drop(_RANGE_ID_COLUMN)
    )


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], value: str
) -> DataFrame:
    """Compute each group's `median` of a non-null column, averaging the two middle values for even counts."""
    value_counts_df = df.groupBy(*group_by, value).agg(F.count("*").alias("rows"))
    # A middle value has at most half of the rows on either side of it.
    preceding_count = F.col("rows_before")
    total_count = F.col("rows_total")
    is_middle = (2 * preceding_count <= total_count) & (
        2 * (preceding_count + F.col("rows")) >= total_count
    )
    middle_df = with_running_totals(
        value_counts_df, group_by, [value], ["rows"]
    ).filter(is_middle)
    return middle_df.groupBy(*group_by).agg(F.avg(value).alias("median"))


def compute_exact_quantiles(
    df: DataFrame, group_by: Sequence[str], value: str, **probabilities: float
) -> DataFrame:
    """Compute named quantiles of a non-null column per group: the smallest value whose CDF reaches each probability."""
    value_counts_df = df.groupBy(*group_by, value).agg(F.count("*").alias("rows"))
    cdf = (F.col("rows_before") + F.col("rows")) / F.col("rows_total")
    quantiles = (
        F.min(F.when(cdf >= p, F.col(value))).alias(name)
        for name, p in probabilities.items()
    )
    return (
        with_running_totals(value_counts_df, group_by, [value], ["rows"])
        .groupBy(*group_by)
        .agg(*quantiles)
    )


def _partition_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to ensure that all readers see the same ranges.
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    # With as many ranges as tasks, hash partitioning would give some tasks several ranges and leave others empty.
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), _RANGE_ID_COLUMN)
