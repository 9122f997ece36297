"""Reports on each place's trends over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.functions.numbers import total
from panelworks.operators.figures import year_window, previous_year_value
from panelworks.operators.lookups import with_region_unskewed, exclude_aggregates
from panelworks.operators.skew import lookup_join
from panelworks.presets import DEATH_RATE, INCIDENCE
from panelworks.sources.tables import Inputs

# Lower bounds of bands 2, 3 and 4, in cases per 1,000. Band 0 means zero cases.
_BAND_LOWER_BOUNDS = (1, 10, 100)


def improvement_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the streaks of consecutive years in which a country's death rate fell, with the rate before and after.

    An unchanged rate or a missing year ends a streak. A streak is `ongoing` if it includes the country's latest value.
    """
    window = year_window()
    return (
        Inputs(spark, input_dir)
        .figures(DEATH_RATE)
        .withColumns(
            {
                "previous": previous_year_value("value"),
                "is_last": F.lead("year").over(window).isNull(),
            }
        )
        .filter(F.col("value") < F.col("previous"))
        # Gaps and islands: year minus row number is constant across consecutive years.
        .withColumn("streak", F.col("year") - F.row_number().over(window))
        .groupBy("country", "streak")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("streak_years"),
            F.max("previous").alias("rate_before"),
            F.min("value").alias("rate_after"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .drop("streak")
    )


def baseline_progress(
    spark: SparkSession, input_dir: str, baseline_year: int = 2015
) -> DataFrame:
    """Compute each series' total and annualized change since the baseline year, with World as a benchmark."""
    yearly_values = (
        Inputs(spark, input_dir).figures().filter(F.col("year") >= baseline_year)
    )
    baseline = F.max(F.when(F.col("year") == baseline_year, F.col("value")))
    world_progress = yearly_values.filter(F.col("country") == "World").select(
        "measure",
        F.col("year").alias("latest_year"),
        (
            (F.try_divide("value", baseline.over(Window.partitionBy("measure"))) - 1)
            * 100
        ).alias("world_change_pct"),
    )
    ratio = F.col("latest_value") / F.col("baseline_value")
    progress = (
        yearly_values.groupBy("measure", "country")
        .agg(
            baseline.alias("baseline_value"),
            F.max("year").alias("latest_year"),
            F.max_by("value", "year").alias("latest_value"),
        )
        .filter((F.col("baseline_value") > 0) & (F.col("latest_year") > baseline_year))
        .withColumn("change_pct", (ratio - 1) * 100)
        .withColumn(
            "annual_change_pct",
            (F.pow(ratio, 1 / (F.col("latest_year") - baseline_year)) - 1) * 100,
        )
    )
    joined = lookup_join(progress, world_progress, ["measure", "latest_year"], "left")
    return joined.select(*progress.columns, "world_change_pct")


def _incidence_band(incidence: Column) -> Column:
    return total(
        condition.cast("int")
        for condition in (
            incidence > 0,
            *(incidence >= bound for bound in _BAND_LOWER_BOUNDS),
        )
    )


def incidence_band_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count year-over-year transitions between incidence bands by region. Bands range from 0 (no cases) to 4.

    `share` is the fraction of all transitions from the same band, including self-transitions.
    """
    inputs = Inputs(spark, input_dir)
    transitions = (
        exclude_aggregates(inputs.figures(INCIDENCE), inputs.table("aggregate_names"))
        .withColumn("to_band", _incidence_band(F.col("value")))
        .withColumn("from_band", previous_year_value("to_band"))
        .dropna(subset="from_band")
    )
    from_band_total = F.sum("transitions").over(
        Window.partitionBy("who_region", "from_band")
    )
    return (
        with_region_unskewed(transitions, inputs.table("places"))
        .groupBy("who_region", "from_band", "to_band")
        .agg(F.count("*").alias("transitions"))
        .withColumn("share", F.col("transitions") / from_band_total)
    )


def elimination_status(
    spark: SparkSession, input_dir: str, years: int = 3
) -> DataFrame:
    """Classify the elimination status of each place that has had at least one year with zero cases.

    `zero_years` counts consecutive zero-case years ending at the latest value; a missing year breaks the streak.
    The status is 'eliminated' if the count is at least `years`, 'interrupted' if lower, and 'returned' if zero.
    """
    inputs = Inputs(spark, input_dir)
    is_zero = F.col("value") == 0
    zero_years = F.col("zero_years")
    latest_streak_start = F.max(F.when(F.col("starts_zeros"), F.col("year")))
    status = (
        F.when(zero_years == 0, "returned")
        .when(zero_years < years, "interrupted")
        .otherwise("eliminated")
    )
    return (
        exclude_aggregates(inputs.figures(INCIDENCE), inputs.table("aggregate_names"))
        .withColumn(
            "starts_zeros", is_zero & ~previous_year_value("value").eqNullSafe(0.0)
        )
        .groupBy("country")
        .agg(
            F.min(F.when(is_zero, F.col("year"))).alias("first_zero_year"),
            F.max("year").alias("latest_year"),
            F.when(F.max_by(is_zero, "year"), F.max("year") - latest_streak_start + 1)
            .otherwise(0)
            .alias("zero_years"),
        )
        .dropna(subset="first_zero_year")
        .withColumn("status", status)
    )
