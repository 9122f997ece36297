"""Forecasting features for panel data.

Lags and trailing means use row offsets, not calendar periods, and only read preceding rows. The percent
change and `improving` use the current row's value, so they leak the target when predicting the same period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.numbers import (
    decrease_indicator,
    finite_mean,
    percent_change,
    min_max_scale,
)
from panelworks.operators.columns import require_columns
from panelworks.operators.lookups import (
    flag_aggregates,
    with_region,
    with_region_unskewed,
)
from panelworks.operators.ordered import (
    lag_column_names,
    with_range_partitioned_lags,
    with_window_lags,
)
from panelworks.operators.panel import (
    grouped_outer_join,
    salted_outer_join,
    split_skewed_entities,
    stack_measures,
)
from panelworks.operators.skew import (
    range_partition_by_row_count,
    lookup_join,
    with_row_ids,
)
from panelworks.presets import MALARIA, PanelSpec


def get_feature_types(spec: PanelSpec = MALARIA) -> dict[str, str]:
    """Return the feature table's column names and types, in output order."""
    first_measure, *other_measures = spec.measures
    numeric_cols = [
        *other_measures,
        *(
            name
            for measure in spec.lagged
            for name in lag_column_names(measure, spec.depth)
        ),
        *(f"{measure}_rolling{spec.depth}" for measure in spec.trended),
        *(f"{measure}_yoy_pct" for measure in spec.trended),
    ]
    return {
        spec.entity: "string",
        spec.period: "bigint",
        first_measure: "double",
        "is_aggregate_region": "boolean",
        **dict.fromkeys(numeric_cols, "double"),
        "who_region": "string",
        f"{spec.period}_normalized": "double",
        "improving": "bigint",
    }


def trailing_mean(column: str, depth: int) -> Column:
    """Return the mean of a column's finite lag values."""
    return finite_mean(*map(F.col, reversed(lag_column_names(column, depth))))


def trend_columns(column: str, depth: int) -> dict[str, Column]:
    """Return the trailing mean and percent change expressions for a lagged column."""
    return {
        f"{column}_rolling{depth}": trailing_mean(column, depth),
        f"{column}_yoy_pct": percent_change(F.col(column), F.col(f"{column}_lag1")),
    }


def with_trends(
    lagged_df: DataFrame, columns: Sequence[str], target_col: str, depth: int
) -> DataFrame:
    """Add trend features for the lagged `columns`, and `improving`: whether `target_col` (one of them) decreased."""
    trend_exprs = {
        name: expr
        for column in columns
        for name, expr in trend_columns(column, depth).items()
    }
    return lagged_df.withColumns(trend_exprs).withColumn(
        "improving", decrease_indicator(F.col(f"{target_col}_yoy_pct"))
    )


def min_max_range(column: str) -> Column:
    """Return an aggregate expression for a column's minimum (`low`) and maximum (`high`)."""
    return F.struct(F.min(column).alias("low"), F.max(column).alias("high"))


def with_normalized(
    df: DataFrame, column: str, reference_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add `<column>_normalized`, min-max scaled by the column's range in `reference_df`, globally or per scope."""
    bounds_df = reference_df.groupBy(*scope).agg(min_max_range(column).alias("_span"))
    if scope:
        with_bounds_df = lookup_join(
            df, bounds_df, scope, "left", sized_by=reference_df
        )
    else:
        with_bounds_df = df.withColumn("_span", bounds_df.scalar())
    scaled = min_max_scale(F.col(column), F.col("_span.low"), F.col("_span.high"))
    return with_bounds_df.withColumn(f"{column}_normalized", scaled).drop("_span")


def build_features(
    series_df: DataFrame,
    places_df: DataFrame,
    aggregate_names_df: DataFrame,
    spec: PanelSpec = MALARIA,
    scope: Sequence[str] = (),
    count: int = 0,
) -> DataFrame:
    """Build the feature table from long-format rows of entity, period, `measure` and `value`.

    Each value of the `scope` columns is a separate panel. `series_df` is read several times, so it
    should be a scan. The result is range-partitioned by scope and entity, so sorting by these and the
    period needs no extra shuffle unless an entity was too large for one task. If `count`, the input
    row count, is given, the number of partitions scales with it.
    """
    features_df = build_panel_features(series_df, spec, scope, places_df, count)
    return flag_aggregates(features_df, aggregate_names_df, spec.entity).select(
        *scope, *get_feature_types(spec)
    )


def build_panel_features(
    series_df: DataFrame,
    spec: PanelSpec = MALARIA,
    scope: Sequence[str] = (),
    places_df: DataFrame | None = None,
    count: int = 0,
) -> DataFrame:
    """Join the measures and add their derived features, plus the region if `places_df` is given."""
    entity_cols = [*scope, spec.entity]
    required_cols = [*entity_cols, spec.period, "measure", "value"]
    require_columns(series_df, required_cols, "The series")
    stacked_df = stack_measures(series_df.select(*required_cols), spec.measures)
    unskewed_df, skewed_df = split_skewed_entities(
        stacked_df, entity_cols, spec.period, spec.measures
    )
    lagged_df = _lag_unskewed_entities(unskewed_df, entity_cols, spec, places_df, count)
    if skewed_df is not None:
        lagged_df = lagged_df.unionByName(
            _lag_skewed_entities(skewed_df, entity_cols, spec, places_df)
        )
    trends_df = with_trends(lagged_df, spec.trended, spec.target, spec.depth)
    return with_normalized(trends_df, spec.period, stacked_df, scope)


def _lag_unskewed_entities(
    stacked_df: DataFrame,
    entity_cols: list[str],
    spec: PanelSpec,
    places_df: DataFrame | None,
    count: int,
) -> DataFrame:
    if places_df is not None:
        # Look up the region before the join, while rows are narrow and there is no ordering to preserve.
        stacked_df = with_region_unskewed(stacked_df, places_df, spec.entity)
    join_keys = [name for name in stacked_df.columns if name not in spec.measures]
    # The join, the window and a sorted write all reuse this shuffle.
    # Double the row count: a task holds the rows sorted for the join while it sorts them for the window.
    joined_df = grouped_outer_join(
        range_partition_by_row_count(stacked_df, 2 * count, *entity_cols),
        join_keys,
        spec.measures,
    )
    return with_window_lags(
        joined_df, entity_cols, [spec.period, *spec.measures], spec.lagged, spec.depth
    )


def _lag_skewed_entities(
    stacked_df: DataFrame,
    entity_cols: list[str],
    spec: PanelSpec,
    places_df: DataFrame | None,
) -> DataFrame:
    joined_df = with_row_ids(
        salted_outer_join(stacked_df, [*entity_cols, spec.period], spec.measures),
        "_row",
    )
    if places_df is not None:
        joined_df = with_region(joined_df, places_df, spec.entity)
    return with_range_partitioned_lags(
        joined_df,
        entity_cols,
        [spec.period, *spec.measures, "_row"],
        spec.lagged,
        spec.depth,
    ).drop("_row")
