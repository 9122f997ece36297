"""Feed health reports based on the fetch log and response headers: freshness, outages and schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from panelworks.functions.delimited import plain_fields
from panelworks.functions.snapshots import fetch_succeeded
from panelworks.functions.text import normalize_name
from panelworks.operators.skew import lookup_join
from panelworks.operators.snapshots import with_run_numbers
from panelworks.sources.responses import response_outlines
from panelworks.sources.tables import Inputs

_MICROS_PER_HOUR = 3_600_000_000


def _fetch_order_window() -> WindowSpec:
    """Return a window over each feed's fetches in order. Partitions hold one row per run, regardless of feed size."""
    return Window.partitionBy("dataset_name").orderBy("snapshot_id", "fetch_id")


def feed_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the age of each registered feed's last successful fetch, in hours and in runs.

    Failed sources are skipped, so the feature table can mix snapshots from different days. Ages are relative to the
    latest fetch in the log rather than wall-clock time.
    """
    inputs = Inputs(spark, input_dir)
    fetches = inputs.table("fetches")
    last_success = F.max(
        F.when(fetch_succeeded(), F.struct("snapshot_id", "fetched_at"))
    )
    fetch_stats = fetches.groupBy("dataset_name").agg(
        F.count("*").alias("attempts"),
        F.count_if(fetch_succeeded()).alias("successes"),
        last_success["snapshot_id"].alias("last_snapshot_id"),
        last_success["fetched_at"].alias("last_success_at"),
    )
    runs = fetches.select(F.col("snapshot_id").alias("last_snapshot_id")).distinct()
    run_count = runs.agg(F.count("*")).scalar()
    latest_fetch = fetches.agg(F.max("fetched_at")).scalar()
    stats_with_run_no = lookup_join(
        fetch_stats, with_run_numbers(runs), ["last_snapshot_id"], "left"
    )
    return (
        inputs.table("feeds")
        .join(stats_with_run_no, "dataset_name", "left")
        .fillna({"attempts": 0, "successes": 0, "run_no": 0})
        .select(
            "dataset_name",
            "attempts",
            "successes",
            "last_snapshot_id",
            "last_success_at",
            (
                (F.unix_micros(latest_fetch) - F.unix_micros("last_success_at"))
                / _MICROS_PER_HOUR
            ).alias("age_hours"),
            (run_count - F.col("run_no")).alias("runs_behind"),
        )
    )


def fetch_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group each feed's consecutive failed fetches into outages.

    `recovered_at` is the time of the next successful fetch, or null if the outage is ongoing.
    """
    window = _fetch_order_window()
    # Gaps and islands: consecutive failures share the same running count of successes.
    outage_id = F.count_if(fetch_succeeded()).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        Inputs(spark, input_dir)
        .table("fetches")
        .withColumns(
            {
                "stretch": outage_id,
                "turn": F.row_number().over(window),
                "next_at": F.lead("fetched_at").over(window),
            }
        )
        .filter(~fetch_succeeded())
        .groupBy("dataset_name", "stretch")
        .agg(
            F.min("snapshot_id").alias("first_snapshot_id"),
            F.max("snapshot_id").alias("last_snapshot_id"),
            F.count("*").alias("failures"),
            F.count_if(F.isnull("http_status")).alias("unanswered"),
            F.min_by("fetched_at", "turn").alias("started_at"),
            F.max_by("next_at", "turn").alias("recovered_at"),
        )
        .drop("stretch")
    )


def schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the fetches whose CSV header differs from the feed's previous header.

    `drift` is 'columns' if columns were added or removed, 'layout' if they were only reordered or duplicated, and
    'spelling' if the headers match after name normalization.
    """
    inputs = Inputs(spark, input_dir)
    outlines = response_outlines(inputs.table("feed_lines")).filter(
        F.isnotnull("header_no")
    )
    new_names = F.col("new_names")
    old_names = F.col("old_names")
    drift = (
        F.when(F.size("added") + F.size("removed") > 0, "columns")
        .when(new_names != old_names, "layout")
        .otherwise("spelling")
    )
    return (
        inputs.table("fetches")
        .filter(fetch_succeeded())
        .join(outlines, "fetch_id")
        .withColumn("header", plain_fields(F.col("header_line")))
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(_fetch_order_window())
                for name in ("snapshot_id", "header")
            }
        )
        .filter(F.col("header") != F.col("previous_header"))
        .withColumn("new_names", F.transform("header", normalize_name))
        .withColumn("old_names", F.transform("previous_header", normalize_name))
        .withColumn("added", F.sort_array(F.array_except(new_names, old_names)))
        .withColumn("removed", F.sort_array(F.array_except(old_names, new_names)))
        .select(
            "dataset_name",
            "snapshot_id",
            "previous_snapshot_id",
            drift.alias("drift"),
            "added",
            "removed",
        )
    )
