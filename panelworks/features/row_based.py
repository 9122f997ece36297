"""The main table's row-offset features, applied to all feeds and to next-year scoring rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.functions.numbers import nan_to_null
from panelworks.operators.cleaning import filter_valid_records
from panelworks.operators.features import trailing_mean, with_normalized, with_trends
from panelworks.operators.lookups import (
    flag_aggregates,
    with_region,
    with_region_unskewed,
)
from panelworks.operators.ordered import lag_column_names, with_lags
from panelworks.operators.panel import grouped_outer_join, stack_measures
from panelworks.operators.snapshots import get_latest_snapshot_records
from panelworks.presets import MALARIA
from panelworks.sources.tables import Inputs
from panelworks.storage.scratch import materialize


def indicator_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the standard features for each feed's latest snapshot, including feeds outside the main panel.

    Each (feed, country) pair is a separate series, and years are normalized per feed.
    """
    inputs = Inputs(spark, input_dir)
    latest_records = filter_valid_records(
        get_latest_snapshot_records(inputs.table("bronze_records"))
    )
    records = materialize(
        latest_records.select("dataset_name", "record_no", "country", "year", "value")
    )
    lagged = with_lags(
        records,
        ["dataset_name", "country"],
        ["year", "record_no"],
        ["value"],
        MALARIA.depth,
    )
    trended = with_trends(lagged, ["value"], "value", MALARIA.depth)
    enriched = with_region(trended, inputs.table("places"), sized_by=records)
    return with_normalized(enriched, "year", records, ["dataset_name"]).select(
        *records.columns,
        *lag_column_names("value", MALARIA.depth),
        "value_rolling3",
        "value_yoy_pct",
        "year_normalized",
        "improving",
        "who_region",
    )


def next_year_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one row per country for the year after its latest, with the features known in advance.

    These rows are the scoring input for a trained model. `year_normalized` uses the existing years, so it may exceed 1.
    """
    inputs = Inputs(spark, input_dir)
    series = inputs.series().withColumn("value", nan_to_null("value"))
    depth = MALARIA.depth

    # A country's last n joined rows depend only on each measure's last n rows. Spark applies this limit
    # before the shuffle, so only a few rows per country are shuffled and joined, however large it is.
    latest_first = Window.partitionBy("country", "measure").orderBy(
        F.desc("year"), F.desc_nulls_last("value")
    )
    recent_rows = series.withColumn("turn", F.row_number().over(latest_first)).filter(
        F.col("turn") <= depth
    )
    stacked = stack_measures(recent_rows, MALARIA.measures).repartition("country")
    joined = grouped_outer_join(stacked, ["country", "year"], MALARIA.measures)
    last_rows = F.sort_array(
        F.collect_list(F.struct("year", *MALARIA.measures)), asc=False
    )
    lags = {
        name: F.get("last_rows", offset)[measure]
        for measure in MALARIA.lagged
        for offset, name in enumerate(lag_column_names(measure, depth))
    }
    rolling_means = {
        f"{measure}_rolling{depth}": trailing_mean(measure, depth)
        for measure in MALARIA.trended
    }
    next_year_rows = (
        joined.groupBy("country")
        .agg((F.max("year") + 1).alias("year"), last_rows.alias("last_rows"))
        .withColumns(lags)
        .withColumns(rolling_means)
    )
    enriched = flag_aggregates(
        with_region_unskewed(next_year_rows, inputs.table("places")),
        inputs.table("aggregate_names"),
    )
    return with_normalized(enriched, "year", series).select(
        "country",
        "year",
        "is_aggregate_region",
        *lags,
        *rolling_means,
        "who_region",
        "year_normalized",
    )
