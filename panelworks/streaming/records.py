"""Streaming jobs that derive the silver table, daily quality metrics and revised values from bronze records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.snapshots import to_utc_wall_clock
from panelworks.operators.cleaning import (
    is_complete,
    with_typed_columns,
    partition_valid_history,
    filter_valid_records,
)
from panelworks.operators.lookups import flag_aggregates
from panelworks.operators.skew import lookup_join
from panelworks.operators.snapshots import get_latest_snapshot_ids
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec
from panelworks.storage.scratch import materialize
from panelworks.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    merge_with_stored,
    run_stream,
)

LIVE_SILVER = TableSpec(
    "live/silver",
    """dataset_name string, record_no bigint, snapshot_id string, measure string,
    country string, year bigint, value double, is_aggregate_region boolean""",
    key=("dataset_name",),
)

# Tracked separately because a feed's latest snapshot may have no valid records to carry its ID.
LIVE_SILVER_SNAPSHOTS = TableSpec(
    "live/silver_snapshots",
    "dataset_name string, snapshot_id string",
    key=("dataset_name",),
)

_QUALITY_METRICS_SCHEMA = (
    "records bigint, dropped bigint, nameless bigint, last_fetched_at timestamp"
)

FEED_QUALITY = TableSpec(
    "live/feed_quality",
    f"fetch_day date, dataset_name string, {_QUALITY_METRICS_SCHEMA}",
    key=("fetch_day", "dataset_name"),
)

DAILY_QUALITY = TableSpec(
    "live/daily_quality",
    f"fetch_day date, measure string, {_QUALITY_METRICS_SCHEMA}",
    key=("fetch_day",),
)

_SERIES_KEY = ("dataset_name", "country", "year")
_POSITION_TYPE = "struct<snapshot_id: string, record_no: bigint>"

PUBLISHED_VALUES = TableSpec(
    "live/published_values",
    f"dataset_name string, country string, year bigint, value double, first_at {_POSITION_TYPE}, last_at {_POSITION_TYPE}",
    key=_SERIES_KEY,
    published=True,
    sort_by=_SERIES_KEY,
)

REVISED_VALUES = TableSpec(
    "live/revised_values",
    """dataset_name string, country string, year bigint, distinct_values bigint,
    first_published double, latest_published double, latest_snapshot_id string""",
    key=_SERIES_KEY,
    published=True,
    sort_by=_SERIES_KEY,
)


def stream_silver_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a silver table of the valid, typed rows in each feed's latest snapshot.

    Records from a newer snapshot replace the feed's rows, records from the current snapshot are appended, and
    records from an older snapshot are ignored.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake.at(spark, output_dir)
    table = lake.table(LIVE_SILVER)
    snapshot_table = lake.table(LIVE_SILVER_SNAPSHOTS)

    def refresh_silver(records: DataFrame, batch_id: int) -> None:
        accepted_snapshots = materialize(
            get_latest_snapshot_ids(records)
            .join(
                inputs.table("feeds").select("dataset_name", "measure"), "dataset_name"
            )
            .join(
                snapshot_table.read().withColumnRenamed("snapshot_id", "held_id"),
                "dataset_name",
                "left",
            )
            .filter(F.isnull("held_id") | (F.col("snapshot_id") >= F.col("held_id")))
        )
        newer_snapshots = accepted_snapshots.filter(
            ~F.col("snapshot_id").eqNullSafe(F.col("held_id"))
        )
        # Appending is the only non-idempotent step, so label the write with the batch ID to detect replays.
        label = f"batch{batch_id}"
        last_version = table.last_version()
        if last_version is None or last_version.label != label:
            rows = filter_valid_records(
                lookup_join(
                    records, accepted_snapshots, ["dataset_name", "snapshot_id"]
                )
            )
            table.patch(
                remove=newer_snapshots,
                add=flag_aggregates(rows, inputs.table("aggregate_names")),
                label=label,
            )
        snapshot_table.upsert(newer_snapshots)

    run_stream(
        inputs.stream("bronze_records", pace.files_per_batch),
        "append",
        refresh_silver,
        lake,
        "silver",
        pace,
    )
    return table.read()


def stream_daily_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain running counts of total, incomplete and empty-country records per measure and UTC fetch date.

    The stream aggregates per feed first, so only the counts are joined to the feed registry, never the records.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake.at(spark, output_dir)
    feed_quality = lake.table(FEED_QUALITY)
    daily_quality = lake.table(DAILY_QUALITY)
    counts = (
        with_typed_columns(inputs.stream("bronze_records", pace.files_per_batch))
        .groupBy(
            to_utc_wall_clock("fetched_at").cast("date").alias("fetch_day"),
            "dataset_name",
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_complete()).alias("dropped"),
            F.count_if(F.col("country") == "").alias("nameless"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )

    def upsert_metrics(updates: DataFrame, _: int) -> None:
        updates = materialize(updates)
        feed_quality.upsert(updates)
        feed_days = lookup_join(
            feed_quality.read(),
            updates.select("fetch_day").distinct(),
            ["fetch_day"],
            "left_semi",
        )
        daily_quality.upsert(
            feed_days.join(inputs.table("feeds"), "dataset_name", "left")
            .fillna({"measure": "unregistered"})
            .groupBy("fetch_day", "measure")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("records", "dropped", "nameless")
                ),
                F.max("last_fetched_at").alias("last_fetched_at"),
            )
        )

    run_stream(counts, "update", upsert_metrics, lake, "daily_quality", pace)
    return daily_quality.read()


def stream_revised_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Track the (feed, country, year) keys with multiple published values, along with the first and latest value.

    The state table has one row per key and distinct value, with the positions of its first and last occurrence.
    """
    lake = Lake.at(spark, output_dir)
    published_table = lake.table(PUBLISHED_VALUES)
    revised_table = lake.table(REVISED_VALUES)

    def aggregate_position_bounds(observations: DataFrame) -> DataFrame:
        bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        return observations.groupBy(*_SERIES_KEY, "value").agg(*bounds)

    def upsert_revisions(records: DataFrame, _: int) -> None:
        position = F.struct("snapshot_id", "record_no")
        observations = partition_valid_history(records, records.count()).withColumns(
            {"first_at": position, "last_at": position}
        )
        values = merge_with_stored(
            observations, published_table, aggregate_position_bounds
        )
        published_table.upsert(values)
        revision_stats = values.groupBy(*_SERIES_KEY).agg(
            F.count("*").alias("distinct_values"),
            F.min_by("value", "first_at").alias("first_published"),
            F.max_by("value", "last_at").alias("latest_published"),
            F.max("last_at.snapshot_id").alias("latest_snapshot_id"),
        )
        revised_table.upsert(revision_stats.filter(F.col("distinct_values") > 1))

    records = Inputs(spark, input_dir).stream("bronze_records", pace.files_per_batch)
    run_stream(records, "append", upsert_revisions, lake, "revised_values", pace)
    return revised_table.read()
