"""Reconcile the raw store's object listing with the fetch log and the feed registry."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.functions.numbers import count_below
from panelworks.functions.snapshots import (
    fetch_succeeded,
    newest_first_sort_key,
    snapshot_object_key,
)
from panelworks.operators.skew import lookup_join
from panelworks.operators.snapshots import with_run_numbers, match_objects_by_prefix
from panelworks.presets import RAW_STORE_PREFIX
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec
from panelworks.storage.scratch import materialize

logger = logging.getLogger(__name__)

LANDING_AUDIT = TableSpec(
    "reports/landing_audit",
    "object_key string, status string, fetch_id bigint, last_modified timestamp, size_bytes bigint",
)

LATEST_OBJECTS = TableSpec(
    "reports/latest_objects",
    "dataset_name string, candidates bigint, object_key string, last_modified timestamp, size_bytes bigint",
)


def landing_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the fetch log with the raw store, marking each key as 'verified', 'missing' or 'unexpected'.

    Only existence is checked. The overall result is logged, and the audit passes if no objects are missing.
    """
    inputs = Inputs(spark, input_dir)
    expected = (
        inputs.table("fetches")
        .filter(fetch_succeeded())
        .withColumn("object_key", snapshot_object_key())
    )
    actual = inputs.table("bronze_objects").filter(
        F.col("object_key").startswith(RAW_STORE_PREFIX)
    )
    status = (
        F.when(F.isnull("fetch_id"), "unexpected")
        .when(F.isnull("last_modified"), "missing")
        .otherwise("verified")
    )
    audit = expected.join(actual, "object_key", "full").withColumn("status", status)
    audit = Lake.at(spark, output_dir).table(LANDING_AUDIT).replace(audit)
    if missing_count := audit.filter(F.col("status") == "missing").count():
        logger.warning(
            "Landing audit failed: %d expected objects are missing", missing_count
        )
    else:
        logger.info("Landing audit passed: every expected object exists")
    return audit


def ingest_run_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the feeds attempted, fetched and landed in each run, and list the failed and missing feeds.

    A run is `aborted` if nothing landed, and `all_verified` if it was not aborted and every fetched feed landed.
    """
    inputs = Inputs(spark, input_dir)
    is_fetched = fetch_succeeded()
    is_stored = F.isnotnull("last_modified")
    return (
        inputs.table("fetches")
        .withColumn("object_key", snapshot_object_key())
        .join(inputs.table("bronze_objects"), "object_key", "left")
        .groupBy("snapshot_id")
        .agg(
            F.count("*").alias("attempted"),
            F.count_if(is_fetched).alias("fetched"),
            F.count_if(is_fetched & is_stored).alias("landed"),
            F.sort_array(
                F.collect_list(F.when(~is_fetched, F.col("dataset_name")))
            ).alias("failed_feeds"),
            F.sort_array(
                F.collect_list(F.when(is_fetched & ~is_stored, F.col("dataset_name")))
            ).alias("missing_feeds"),
        )
        .withColumn("aborted", F.col("landed") == 0)
        .withColumn(
            "all_verified", ~F.col("aborted") & (F.col("landed") == F.col("fetched"))
        )
    )


def latest_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each feed's most recently modified object in the raw store, and log how many feeds have none.

    The timestamp in the object key is ignored, so a re-uploaded old snapshot counts as the latest.
    """
    inputs = Inputs(spark, input_dir)
    feeds = inputs.table("feeds")
    latest_by_prefix = (
        match_objects_by_prefix(inputs.table("bronze_objects"), feeds)
        .groupBy("bronze_prefix")
        .agg(
            F.count("*").alias("candidates"),
            F.min(newest_first_sort_key("object_key", "size_bytes")).alias("newest"),
        )
    )
    latest = (
        feeds.join(latest_by_prefix, "bronze_prefix", "left")
        .fillna({"candidates": 0})
        .select("*", "newest.*")
    )
    latest = Lake.at(spark, output_dir).table(LATEST_OBJECTS).replace(latest)
    if missing_count := latest.filter(F.col("candidates") == 0).count():
        logger.warning("%d feeds have no snapshot", missing_count)
    return latest


def snapshot_visible_at_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each feed's latest object as of the start of each run.

    This is the object that cleaning would read if it did not wait for ingestion. Each object is assigned only to the
    first run in which it is visible, and a cumulative window carries the results forward to later runs.
    """
    inputs = Inputs(spark, input_dir)
    feeds = inputs.table("feeds")
    run_starts = (
        inputs.table("fetches")
        .groupBy("snapshot_id")
        .agg(F.min("fetched_at").alias("run_started_at"))
    )
    runs = materialize(
        with_run_numbers(run_starts.select("run_started_at", "snapshot_id"))
    )
    start_times = runs.agg(F.sort_array(F.collect_list("run_started_at"))).scalar()

    prior_run_count = count_below(F.col("starts"), F.col("last_modified"))
    arrivals = (
        match_objects_by_prefix(inputs.table("bronze_objects"), feeds)
        .withColumn("starts", start_times)
        .groupBy("bronze_prefix", (prior_run_count + 1).alias("run_no"))
        .agg(
            F.count("*").alias("arrived"),
            F.min(newest_first_sort_key("object_key")).alias("newest"),
        )
    )
    run_numbers = F.transform("starts", lambda _, index: index + 1)
    cumulative_window = Window.partitionBy("dataset_name").orderBy("run_no")
    timeline = (
        feeds.withColumn("starts", start_times)
        .select("dataset_name", "bronze_prefix", F.explode(run_numbers).alias("run_no"))
        .join(arrivals, ["bronze_prefix", "run_no"], "left")
        .withColumns(
            {
                "visible_objects": F.sum("arrived").over(cumulative_window),
                "newest": F.min("newest").over(cumulative_window),
            }
        )
        .fillna({"visible_objects": 0})
    )
    return lookup_join(timeline, runs, ["run_no"]).select(
        "dataset_name",
        "snapshot_id",
        "run_started_at",
        "visible_objects",
        "newest.object_key",
        "newest.last_modified",
    )
