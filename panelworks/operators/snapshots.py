"""Select feed snapshots by snapshot ID in a records table or by key prefix in an object listing."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelworks.operators.cleaning import filter_valid_records
from panelworks.operators.pruning import selective_join, prefilter_by_values
from panelworks.operators.skew import lookup_join
from panelworks.presets import MALARIA
from panelworks.storage.scratch import materialize


def select_panel_feeds(feeds: DataFrame) -> DataFrame:
    """Return the name and measure of each feed used in the feature table."""
    return feeds.filter(F.col("measure").isin(*MALARIA.measures)).select(
        "dataset_name", "measure"
    )


def feed_run_window() -> WindowSpec:
    """Return a window partitioned by feed and ordered by run, for DataFrames with one row per feed and run."""
    return Window.partitionBy("dataset_name").orderBy("snapshot_id")


def get_latest_snapshot_ids(records: DataFrame) -> DataFrame:
    """Return the maximum `snapshot_id` for each feed."""
    # max() on a string requires a sort aggregate, so first reduce to one row per snapshot with a hash aggregate.
    # The filter on the count stops Spark from optimizing that step away as redundant.
    snapshots = (
        records.groupBy("dataset_name", "snapshot_id")
        .count()
        .filter(F.col("count") > 0)
    )
    return snapshots.groupBy("dataset_name").agg(
        F.max("snapshot_id").alias("snapshot_id")
    )


def join_to_snapshots(
    records: DataFrame, snapshots: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join records to a materialized subset of their snapshots, pruning all other runs from the scan."""
    pruned_records = prefilter_by_values(records, snapshots, "snapshot_id")
    return selective_join(
        pruned_records, snapshots, ["dataset_name", "snapshot_id"], how
    )


def get_latest_snapshot_records(records: DataFrame) -> DataFrame:
    """Return the records of each feed's latest snapshot, with no fallback to rows from older snapshots."""
    return join_to_snapshots(
        records, materialize(get_latest_snapshot_ids(records)), "left_semi"
    )


def get_current_panel_records(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the valid records of each panel feed's latest snapshot, with the feed's `measure`."""
    latest_snapshots = materialize(
        get_latest_snapshot_ids(records).join(select_panel_feeds(feeds), "dataset_name")
    )
    return filter_valid_records(join_to_snapshots(records, latest_snapshots))


def build_snapshot_calendar(records: DataFrame) -> DataFrame:
    """Return each feed's snapshots with their `run_no`, `previous_snapshot_id` and `next_snapshot_id`."""
    return (
        records.select("dataset_name", "snapshot_id")
        .distinct()
        .withColumns(
            {
                "run_no": F.row_number().over(feed_run_window()),
                "previous_snapshot_id": F.lag("snapshot_id").over(feed_run_window()),
                "next_snapshot_id": F.lead("snapshot_id").over(feed_run_window()),
            }
        )
    )


def with_run_numbers(runs: DataFrame) -> DataFrame:
    """Add a 1-based `run_no`, ordered by all columns, to a DataFrame with one row per run.

    The number of runs grows with time rather than data volume, so they can safely be sorted in a single partition.
    """
    sorted_runs = runs.agg(
        F.sort_array(F.collect_list(F.struct(*runs.columns))).alias("runs")
    )
    indexed_runs = sorted_runs.select(F.posexplode("runs").alias("index", "run"))
    return indexed_runs.select("run.*", (F.col("index") + 1).alias("run_no"))


def match_objects_by_prefix(objects: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per object and distinct `bronze_prefix` that its key starts with.

    A starts-with join would compare every object with every feed. Truncating each key to the few distinct
    prefix lengths turns it into an equi-join.
    """
    prefix_lengths = feeds.agg(F.collect_set(F.length("bronze_prefix"))).scalar()
    candidates = (
        objects.withColumn("lengths", prefix_lengths)
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("object_key"))
        .select(*objects.columns, F.left("object_key", "length").alias("bronze_prefix"))
    )
    return lookup_join(
        candidates,
        feeds.select("bronze_prefix").distinct(),
        ["bronze_prefix"],
        "left_semi",
    )
