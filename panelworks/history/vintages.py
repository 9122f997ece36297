"""Point-in-time versions (vintages) of the feature table, one per past run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.cleaning import filter_valid_records
from panelworks.operators.features import build_features
from panelworks.operators.skew import fits_broadcast, fits_hash_join, lookup_join
from panelworks.operators.snapshots import select_panel_feeds, build_snapshot_calendar
from panelworks.plans.gold import FEATURE_SCHEMA
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec
from panelworks.storage.scratch import materialize

VINTAGES = TableSpec(
    "gold/vintages",
    f"as_of string, {FEATURE_SCHEMA}",
    key=("as_of",),
    partition_by=("as_of",),
)


def build_vintage_series(
    records: DataFrame, feeds: DataFrame, vintages: DataFrame
) -> DataFrame:
    """Return the valid records of every panel feed's latest snapshot at each `as_of` in `vintages`."""

    def is_current(as_of: Column) -> Column:
        return (as_of >= F.col("snapshot_id")) & F.coalesce(
            as_of < F.col("next_snapshot_id"), F.lit(True)
        )

    snapshot_vintages = (
        build_snapshot_calendar(records)
        .join(select_panel_feeds(feeds), "dataset_name")
        .withColumn("vintages", vintages.agg(F.collect_list("as_of")).scalar())
        .select(
            "dataset_name",
            "snapshot_id",
            "measure",
            F.filter("vintages", is_current).alias("vintages"),
        )
        .filter(F.size("vintages") > 0)
    )
    joined = lookup_join(
        records,
        materialize(snapshot_vintages),
        ["dataset_name", "snapshot_id"],
        position="record_no",
    )
    # Parse before exploding, so each record is parsed once rather than once per vintage.
    valid_records = filter_valid_records(joined)
    return valid_records.select(
        F.explode("vintages").alias("as_of"), "measure", "country", "year", "value"
    )


def _region_lookup(places: DataFrame) -> DataFrame:
    """Return the country-to-region lookup, hinted where needed to avoid a sort-merge join over all vintages."""
    regions = places.select("country", "who_region")
    return (
        regions.hint("shuffle_hash")
        if not fits_broadcast(regions) and fits_hash_join(regions)
        else regions
    )


def gold_vintages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Build and store one feature table per past run, using only the data published by that run.

    Backtests on these tables are not affected by later revisions. If `as_of` is given, only that vintage is
    rebuilt and overwritten; other stored vintages are left unchanged.
    """
    inputs = Inputs(spark, input_dir)
    records = inputs.table("bronze_records")
    vintages = records.select(F.col("snapshot_id").alias("as_of")).distinct()
    if as_of is not None:
        vintages = vintages.filter(F.col("as_of") == as_of)
    series = materialize(build_vintage_series(records, inputs.table("feeds"), vintages))
    regions = _region_lookup(inputs.table("places"))
    features = build_features(
        series,
        regions,
        inputs.table("aggregate_names"),
        scope=["as_of"],
        count=series.count(),
    )
    sorted_features = features.orderBy("as_of", "country", "year")
    table = Lake.at(spark, output_dir).table(VINTAGES)
    if as_of is None:
        return table.replace(sorted_features)
    table.patch(remove=vintages, add=sorted_features)
    return table.read()
