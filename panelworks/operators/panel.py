"""Full outer join of multiple measures, computed from their stacked rows.

A chain of full outer joins reshuffles its growing result for every measure, and Spark can neither
broadcast it nor split its skewed keys. This module shuffles all measures once and explodes each key's
values into their Cartesian product, so duplicate keys multiply exactly as they do in a join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.numbers import nan_to_null, product
from panelworks.operators.skew import (
    lookup_join,
    get_chunk_rows,
    split_skewed_groups,
    repartition_by_keys,
    with_row_ids,
)


def stack_measures(series_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace `measure` and `value` with one column per measure, populating only each row's own measure.

    Missing values are encoded as NaN to distinguish them from other measures' rows. The join outputs both as null.
    """
    value = F.coalesce("value", F.lit(math.nan))
    measure_exprs = {
        measure: F.when(F.col("measure") == measure, value) for measure in measures
    }
    return (
        series_df.filter(F.col("measure").isin(*measures))
        .withColumns(measure_exprs)
        .drop("measure", "value")
    )


def join_row_count(measures: Sequence[str]) -> Column:
    """Return an aggregate expression for the number of rows the join produces for one key."""
    return product(F.greatest(F.count(measure), F.lit(1)) for measure in measures)


def join_row_count_upper_bound(measures: Sequence[str]) -> Column:
    """Return an aggregate expression bounding the joined row count of a group of keys, regardless of duplicates."""
    return product(F.count(measure) + 1.0 for measure in measures)


def split_skewed_entities(
    stacked_df: DataFrame,
    entity_cols: Sequence[str],
    period_col: str,
    measures: Sequence[str],
) -> tuple[DataFrame, DataFrame | None]:
    """Apply `split_skewed_groups` by joined rows per entity, counted only if a cheap upper bound exceeds the limit."""
    _, skew_candidates_df = split_skewed_groups(
        stacked_df, entity_cols, join_row_count_upper_bound(measures)
    )
    if skew_candidates_df is None:
        return stacked_df, None
    key_counts_df = skew_candidates_df.groupBy(*entity_cols, period_col).agg(
        join_row_count(measures).alias("_rows")
    )
    return split_skewed_groups(
        stacked_df, entity_cols, F.sum("_rows"), sized_by=key_counts_df
    )


def outer_join_measures(
    series_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Full outer join `measure`, `value` rows on `keys` into one column per measure, null where it lacks the key."""
    unskewed_df, skewed_df = split_skewed_groups(
        stack_measures(series_df, measures), keys, join_row_count_upper_bound(measures)
    )
    joined_df = grouped_outer_join(unskewed_df, keys, measures)
    return (
        joined_df
        if skewed_df is None
        else joined_df.unionByName(salted_outer_join(skewed_df, keys, measures))
    )


def grouped_outer_join(
    stacked_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Join stacked rows like `outer_join_measures`, for keys whose output is known to fit in one task."""
    return _explode_measures(_collect_measures(stacked_df, keys, measures), measures)


def salted_outer_join(
    stacked_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Join stacked rows like `outer_join_measures`, using salting to handle keys of any size.

    For each key, the rows of each measure are hashed into salt buckets, forming a grid with one axis per
    measure. Each row is replicated across the other measures' salts, so every combination of rows occurs in
    exactly one grid cell, and no cell produces more rows than fit in one task.
    """
    with_ids_df = with_row_ids(stacked_df, "_row")
    salt_counts_df = with_ids_df.groupBy(*keys).agg(
        _salt_counts(measures, get_chunk_rows(with_ids_df.sparkSession)).alias(
            "_slices"
        )
    )
    salted_df = lookup_join(with_ids_df, salt_counts_df, keys)
    salt_cols = {measure: f"_slice{i}" for i, measure in enumerate(measures)}
    for measure, salt_col in salt_cols.items():
        num_salts = F.col("_slices")[measure]
        row_salt = F.array(F.pmod(F.xxhash64("_row"), num_salts))
        salts = F.when(F.isnotnull(measure), row_salt).when(
            num_salts > 0, F.sequence(F.lit(0), num_salts - 1)
        )
        salted_df = salted_df.withColumn(salt_col, F.explode_outer(salts))
    salted_keys = [*keys, *salt_cols.values()]
    cells_df = _collect_measures(
        repartition_by_keys(salted_df, *salted_keys), salted_keys, measures
    )
    for measure, salt_col in salt_cols.items():
        # A null salt means the key lacks this measure. Drop empty salt buckets so they are not mistaken for that case.
        cells_df = cells_df.filter(F.isnull(salt_col) | (F.size(measure) > 0))
    return _explode_measures(cells_df.drop(*salt_cols.values()), measures)


def _salt_counts(measures: Sequence[str], rows_per_cell: int) -> Column:
    counts = [
        F.greatest(F.count(measure), F.lit(1)).cast("double") for measure in measures
    ]
    # Buckets of the nth root of the cell size always fit. If all other measures are small, the largest can use more.
    min_bucket_rows = F.lit(rows_per_cell ** (1 / len(measures)))
    bucket_rows = F.greatest(
        min_bucket_rows, rows_per_cell * F.array_max(F.array(*counts)) / product(counts)
    )
    return F.struct(
        *(F.ceil(F.count(measure) / bucket_rows).alias(measure) for measure in measures)
    )


def _collect_measures(
    stacked_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return stacked_df.groupBy(*keys).agg(
        *(F.collect_list(measure).alias(measure) for measure in measures)
    )


def _explode_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    for measure in measures:
        df = df.withColumn(measure, F.explode_outer(measure))
    return df.withColumns({measure: nan_to_null(measure) for measure in measures})
