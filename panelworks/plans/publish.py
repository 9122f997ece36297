"""Publish the clean series and their feature table as plain Parquet tables at stable paths."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.cleaning import filter_valid_records
from panelworks.operators.lookups import flag_aggregates
from panelworks.operators.snapshots import (
    get_latest_snapshot_ids,
    select_panel_feeds,
    join_to_snapshots,
)
from panelworks.plans.consolidate import (
    GATHERED_SNAPSHOTS,
    RAW_RECORDS,
    TABLES_FOLDER,
    consolidate,
    input_table,
)
from panelworks.plans.gold import FEATURES, publish_features
from panelworks.sources.tables import SCHEMAS, SERIES_TABLES, Inputs
from panelworks.storage.lake import Lake
from panelworks.storage.scratch import materialize, materialize_partitions

CLEAN_SERIES = {
    measure: input_table(name, f"{SCHEMAS[name]}, is_aggregate_region boolean")
    for measure, name in SERIES_TABLES.items()
}


def publish_series(inputs: Inputs, lake: Lake, before: str | None = None) -> None:
    """Rebuild the clean series, then the feature table, from each feed's latest consolidated snapshot.

    If `before` is set, only runs with an earlier snapshot ID are used, which allows rolling back a bad run.
    """
    snapshots = lake.table(GATHERED_SNAPSHOTS).read()
    eligible = (
        snapshots if before is None else snapshots.filter(F.col("snapshot_id") < before)
    )
    latest = materialize(
        get_latest_snapshot_ids(eligible).join(
            select_panel_feeds(inputs.table("feeds")), "dataset_name"
        )
    )
    records = join_to_snapshots(lake.table(RAW_RECORDS).read(), latest)
    valid_records = filter_valid_records(records).select(
        "measure", "country", "year", "value"
    )
    partitions = materialize_partitions(
        flag_aggregates(valid_records, inputs.table("aggregate_names")),
        "measure",
        list(CLEAN_SERIES),
    )
    for measure, spec in CLEAN_SERIES.items():
        measure_series = partitions[measure].withColumnRenamed("value", measure)
        lake.table(spec).replace(measure_series.orderBy("country", "year"))
    publish_features(
        Inputs(lake.spark, lake.path(TABLES_FOLDER)).series(), inputs, lake
    )


def read_published_rows(lake: Lake) -> DataFrame:
    """Read all four published tables directly by path and union their keys and measures, tagged with `table_name`."""
    tables = (
        lake.spark.read.parquet(lake.path(spec.name)).withColumn(
            "table_name", F.lit(name)
        )
        for name, spec in {**CLEAN_SERIES, "features": FEATURES}.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return combined.select(
        "table_name", "country", "year", *CLEAN_SERIES, "is_aggregate_region"
    )


def lake_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Publish the three clean series and their feature table from each feed's latest snapshot in any format.

    The latest snapshot is used even if empty, with no fallback to older ones. The series are written to the lake's
    `tables` folder, which reports and forecasts accept as input. `before` excludes runs at or after that snapshot ID.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake.at(spark, output_dir)
    consolidate(inputs, lake)
    publish_series(inputs, lake, before)
    return read_published_rows(lake)
