"""Disease burden reports. Admin levels are never summed together, and aggregate entities are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.operators.figures import pivot_yearly_values, previous_year_value
from panelworks.operators.lookups import get_reporting_places
from panelworks.operators.ordered import with_running_totals
from panelworks.operators.skew import lookup_join
from panelworks.presets import DEATH_RATE, DEATHS, INCIDENCE, MALARIA
from panelworks.sources.tables import Inputs
from panelworks.storage.scratch import materialize


def _join_reporting_places(df: DataFrame, inputs: Inputs) -> DataFrame:
    return df.join(
        get_reporting_places(inputs.table("places"), inputs.table("aggregate_names")),
        "country",
    )


def region_year_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum deaths, average rates and count improving places by admin level, region and year.

    Rows flagged `is_total` aggregate all regions of an admin level.
    """
    inputs = Inputs(spark, input_dir)
    is_improving = F.col(DEATH_RATE) < previous_year_value(DEATH_RATE)
    yearly_values = pivot_yearly_values(inputs.series(), MALARIA.measures).withColumn(
        "improving", is_improving
    )
    group_keys = ["admin_level", "who_region", "year"]
    return (
        _join_reporting_places(yearly_values, inputs)
        .groupingSets([group_keys, ["admin_level", "year"]], *group_keys)
        .agg(
            (F.grouping("who_region") == 1).alias("is_total"),
            F.count("*").alias("place_count"),
            F.sum(DEATHS).alias("total_deaths"),
            F.avg(DEATH_RATE).alias("mean_death_rate"),
            F.avg(INCIDENCE).alias("mean_incidence"),
            F.count_if("improving").alias("improving_places"),
        )
        .fillna({"who_region": "ALL"})
    )


def top_burden_places(spark: SparkSession, input_dir: str, top: int = 10) -> DataFrame:
    """Return the `top` places by deaths per admin level, region and year, with their share and previous-year rank.

    To avoid sorting entire groups, the top N rows are selected before the shuffle, and each previous rank is
    computed as one plus the number of places that ranked higher.
    """
    inputs = Inputs(spark, input_dir)
    group_keys = ["admin_level", "who_region", "year"]
    deaths = (
        inputs.figures(DEATHS)
        .filter(F.col("value") > 0)
        .withColumnRenamed("value", "deaths")
    )
    lagged = deaths.withColumn("previous_deaths", previous_year_value("deaths"))
    place_deaths = materialize(
        _join_reporting_places(lagged, inputs).select(
            *group_keys, "country", "deaths", "previous_deaths"
        )
    )

    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("deaths"), "country")
    )
    top_places = materialize(
        place_deaths.withColumn("burden_rank", rank).filter(F.col("burden_rank") <= top)
    )
    totals = place_deaths.groupBy(*group_keys).agg(F.sum("deaths").alias("total"))

    prior_year = top_places.dropna(subset="previous_deaths").withColumn(
        "year", F.col("year") - 1
    )
    thresholds = prior_year.select(
        *group_keys,
        F.col("country").alias("leader"),
        F.col("previous_deaths").alias("mark")
    )
    ranks_at_or_above = (F.col("deaths") > F.col("mark")) | (
        (F.col("deaths") == F.col("mark")) & (F.col("country") <= F.col("leader"))
    )
    previous_ranks = (
        lookup_join(place_deaths, thresholds, group_keys)
        .filter(ranks_at_or_above)
        .groupBy(F.col("leader").alias("country"), (F.col("year") + 1).alias("year"))
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return (
        top_places.join(totals, group_keys)
        .join(previous_ranks, ["country", "year"], "left")
        .withColumn("share", F.col("deaths") / F.col("total"))
        .select(
            *group_keys, "burden_rank", "country", "deaths", "share", "previous_rank"
        )
    )


def burden_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the minimum number of places that account for 50% and 80% of deaths, per admin level and year.

    `gini` is 0 if deaths are evenly distributed and approaches 1 if they are concentrated in one place.
    """
    inputs = Inputs(spark, input_dir)
    group_keys = ["admin_level", "year"]
    value = F.col("value")
    places = F.col("places")
    deaths = F.col("deaths")
    # Group places with equal death counts into tiers, then accumulate the tiers in descending order.
    tiers = (
        _join_reporting_places(inputs.figures(DEATHS), inputs)
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("places"))
    )
    tiers = with_running_totals(
        tiers.withColumn("deaths", value * places),
        group_keys,
        [value.desc()],
        ["places", "deaths"],
    )

    def count_places_for_share(numerator: int, denominator: int) -> Column:
        # Scale by the denominator so that integer values are compared without rounding error.
        shortfall = numerator * F.col("deaths_total") - denominator * F.col(
            "deaths_before"
        )
        places_needed = F.least(F.try_divide(shortfall, denominator * value), places)
        return F.sum(F.when(shortfall > 0, F.ceil(places_needed)))

    # In the sum of pairwise differences, each value is added once per smaller value and subtracted once per larger one.
    larger_count = F.col("places_before")
    smaller_count = F.col("places_total") - larger_count - places
    return (
        tiers.filter(F.col("deaths_total") > 0)
        .groupBy(*group_keys)
        .agg(
            F.sum(places).alias("place_count"),
            F.sum(deaths).alias("total_deaths"),
            count_places_for_share(1, 2).alias("places_for_half"),
            count_places_for_share(4, 5).alias("places_for_four_fifths"),
            (
                F.sum(deaths * (smaller_count - larger_count))
                / (F.sum(places) * F.sum(deaths))
            ).alias("gini"),
        )
    )
