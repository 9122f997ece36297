"""Aggregate series to one usable value per place and calendar year.

Partial aggregation collapses duplicate rows before the shuffle. However skewed the input is, a window
over a place's aggregated values holds only one row per calendar year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelworks.functions.numbers import is_finite
from panelworks.operators.ordered import lag_column_names, with_window_lags

SERIES_KEY = ("measure", "country")


def filter_usable_values(series_df: DataFrame) -> DataFrame:
    """Keep rows whose value is finite and non-negative."""
    return series_df.filter((F.col("value") >= 0) & is_finite("value"))


def yearly_figures(series_df: DataFrame) -> DataFrame:
    """Return the maximum usable `value` per measure, country and year."""
    return (
        filter_usable_values(series_df)
        .groupBy(*SERIES_KEY, "year")
        .agg(F.max("value").alias("value"))
    )


def pivot_yearly_values(series_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot the maximum usable values to one row per country and year, with one column per measure."""
    agg_exprs = (
        F.max(F.when(F.col("measure") == measure, F.col("value"))).alias(measure)
        for measure in measures
    )
    return filter_usable_values(series_df).groupBy("country", "year").agg(*agg_exprs)


def year_window(series_key: Sequence[str] = ("country",)) -> WindowSpec:
    """Return a window partitioned by `series_key` and ordered by year."""
    return Window.partitionBy(*series_key).orderBy("year")


def previous_year_value(column: str) -> Column:
    """Return a country's value for the previous calendar year, or null if that year is missing."""
    return F.when(
        F.lag("year").over(year_window()) + 1 == F.col("year"),
        F.lag(column).over(year_window()),
    )


def with_calendar_lags(
    yearly_df: DataFrame,
    columns: Sequence[str],
    depth: int,
    series_key: Sequence[str] = ("country",),
) -> DataFrame:
    """Add `<column>_lag<n>`, the series' value exactly n calendar years earlier."""

    def get_calendar_lag(column: str, offset: int) -> Column:
        # Years are unique within a series, so the target year is at most `offset` rows back.
        lag_pairs = zip(
            lag_column_names("year", offset),
            lag_column_names(column, offset),
            strict=True,
        )
        return F.coalesce(
            *(
                F.when(F.try_subtract("year", year_col) == offset, F.col(value_col))
                for year_col, value_col in lag_pairs
            )
        )

    calendar_lags = {
        f"{column}_lag{n}": get_calendar_lag(column, n)
        for column in columns
        for n in range(1, depth + 1)
    }
    row_lags_df = with_window_lags(
        yearly_df, series_key, ["year"], ["year", *columns], depth
    )
    return row_lags_df.withColumns(calendar_lags).drop(*lag_column_names("year", depth))


def collect_histories(yearly_df: DataFrame) -> DataFrame:
    """Return one row per series, with a `history` array of (year, value) structs sorted oldest first."""
    history = F.sort_array(F.collect_list(F.struct("year", "value")))
    return yearly_df.groupBy(*SERIES_KEY).agg(history.alias("history"))


def build_recent_trajectories(series_df: DataFrame, num_years: int) -> DataFrame:
    """Build a `trajectory` of ln(1 + value) over one measure's last `num_years` years, per country with no gaps."""
    last_year = filter_usable_values(series_df).agg(F.max("year")).scalar()
    recent_df = collect_histories(
        yearly_figures(series_df.filter(F.col("year") > last_year - num_years))
    )
    return recent_df.filter(F.size("history") == num_years).select(
        "country",
        F.array_max("history.year").alias("last_year"),
        F.transform("history.value", lambda value: F.log1p(value)).alias("trajectory"),
    )
