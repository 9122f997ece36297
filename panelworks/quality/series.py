"""Data quality checks on the typed series: duplicate keys, gaps, outliers and inconsistent measures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.numbers import is_finite, nan_to_null
from panelworks.operators.columns import evaluate_once
from panelworks.operators.figures import (
    SERIES_KEY,
    year_window,
    collect_histories,
    pivot_yearly_values,
    previous_year_value,
)
from panelworks.operators.panel import join_row_count, stack_measures
from panelworks.presets import DEATH_RATE, DEATHS, INCIDENCE, MALARIA
from panelworks.sources.tables import Inputs

_ROW_COUNT_NAMES = {
    DEATHS: "deaths_rows",
    DEATH_RATE: "death_rate_rows",
    INCIDENCE: "incidence_rows",
}

# Scale factor and conventional threshold for the Iglewicz-Hoaglin modified z-score.
_MAD_TO_Z = 0.6745
_OUTLIER_Z_THRESHOLD = 3.5
_MIN_OUTLIER_YEARS = 5

_RATE_BASE = 100_000
_MAX_POPULATION_CHANGE_RATIO = 1.25


def join_fanout_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the (country, year) keys duplicated in a series table, with their row counts after the join.

    `conflicting` distinguishes conflicting values from exact duplicates.
    """

    def has_conflicting_values(measure: str) -> Column:
        value = nan_to_null(measure)
        return (F.min(value) < F.max(value)).eqNullSafe(True)

    return (
        stack_measures(Inputs(spark, input_dir).series(), MALARIA.measures)
        .groupBy("country", "year")
        .agg(
            *(
                F.count(measure).alias(name)
                for measure, name in _ROW_COUNT_NAMES.items()
            ),
            join_row_count(MALARIA.measures).alias("joined_rows"),
            F.greatest(*map(has_conflicting_values, MALARIA.measures)).alias(
                "conflicting"
            ),
        )
        .filter(F.col("joined_rows") > 1)
    )


def series_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ranges of missing years within each series.

    After a gap, a row-based lag refers to an earlier year than its name implies.
    """
    year = F.col("year")
    next_year = F.col("next_year")
    return (
        Inputs(spark, input_dir)
        .series()
        .dropna(subset="value")
        .select("measure", "country", "year")
        .distinct()
        .withColumn("next_year", F.lead(year).over(year_window(SERIES_KEY)))
        .filter(next_year - 1 > year)
        .select(
            "measure",
            "country",
            (year + 1).alias("gap_start"),
            (next_year - 1).alias("gap_end"),
            (next_year - year - 1).alias("missing_years"),
        )
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def series_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return values implausibly far from their series median, such as a -99 sentinel or a unit error.

    Distance is scaled by the median absolute deviation (MAD), which is robust to outliers. Short and
    mostly constant series are skipped.
    """
    series = Inputs(spark, input_dir).series().filter(is_finite("value"))
    yearly_values = series.groupBy("measure", "country", "year").agg(
        F.max("value").alias("value")
    )
    median = F.col("series_median")
    mad = F.col("series_mad")
    deviations = F.transform("history.value", lambda value: F.abs(value - median))
    eligible_histories = collect_histories(yearly_values).filter(
        F.size("history") >= _MIN_OUTLIER_YEARS
    )
    with_median = evaluate_once(
        eligible_histories, series_median=_median(F.sort_array("history.value"))
    )
    return (
        evaluate_once(with_median, series_mad=_median(F.sort_array(deviations)))
        .select("measure", "country", F.inline("history"), median, mad)
        .withColumn("score", F.try_divide(_MAD_TO_Z * (F.col("value") - median), mad))
        .filter(F.abs("score") > _OUTLIER_Z_THRESHOLD)
    )


def implied_population_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the years in which the population implied by deaths and death rate changes sharply year over year.

    Populations change slowly, so one of the two measures is probably wrong.
    """
    measures = (DEATHS, DEATH_RATE)
    return (
        pivot_yearly_values(Inputs(spark, input_dir).series(*measures), measures)
        .filter((F.col(DEATHS) > 0) & (F.col(DEATH_RATE) > 0))
        .select(
            "country",
            "year",
            (F.try_divide(DEATHS, DEATH_RATE) * _RATE_BASE).alias("population"),
        )
        .withColumn("previous_population", previous_year_value("population"))
        .withColumn(
            "ratio", nan_to_null(F.try_divide("population", "previous_population"))
        )
        .filter(
            ~F.col("ratio").between(
                1 / _MAX_POPULATION_CHANGE_RATIO, _MAX_POPULATION_CHANGE_RATIO
            )
        )
    )
