"""Streaming jobs that ingest files into the raw store and track which ones have landed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.snapshots import (
    fetch_succeeded,
    newest_first_sort_key,
    parse_snapshot_name,
    snapshot_object_key,
)
from panelworks.operators.skew import lookup_join
from panelworks.plans.backfill import land_envelopes
from panelworks.presets import RAW_STORE_PREFIX
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec
from panelworks.storage.snapshots import SNAPSHOT_KEY, SnapshotStore
from panelworks.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

FILE_QUARANTINE = TableSpec(
    "quarantine/files",
    "file_name string, last_modified timestamp, status string, body string",
    key=("file_name",),
)

SNAPSHOT_POINTERS = TableSpec(
    "live/snapshot_pointers",
    "dataset_name string, object_key string, last_modified timestamp, snapshot_count bigint, total_bytes bigint",
    key=("dataset_name",),
)

LANDING_MATCHES = TableSpec(
    "live/landing_matches",
    "fetch_id bigint, object_key string, on_time boolean, landed_at timestamp",
    key=("fetch_id",),
)


def stream_bronze_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Run the backfill as a stream: ingest each JSON snapshot once on arrival and quarantine rejected files."""
    lake = Lake.at(spark, output_dir)
    store = SnapshotStore(lake)

    def ingest_batch(envelopes: DataFrame, _: int) -> None:
        rejected = (
            land_envelopes(envelopes, store)
            .filter(F.col("status") != "landed")
            .select("file_name", "status")
        )
        lake.table(FILE_QUARANTINE).upsert(
            lookup_join(envelopes, rejected, ["file_name"])
        )

    envelopes = Inputs(spark, input_dir).stream("envelopes", pace.files_per_batch)
    run_stream(envelopes, "append", ingest_batch, lake, "bronze_landing", pace)
    return store.records().select(
        *SNAPSHOT_KEY, F.col("position").alias("record_no"), "fields"
    )


def stream_latest_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Track each feed's latest object, snapshot count and total size from storage events, without listing objects."""
    lake = Lake.at(spark, output_dir)
    table = lake.table(SNAPSHOT_POINTERS)
    pointers = (
        Inputs(spark, input_dir)
        .stream("bronze_objects", pace.files_per_batch)
        .withColumns(parse_snapshot_name("object_key", RAW_STORE_PREFIX))
        .dropna(subset="dataset_name")
        .groupBy("dataset_name")
        .agg(
            F.min(newest_first_sort_key("object_key")).alias("newest"),
            F.count("*").alias("snapshot_count"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .select("*", "newest.*")
    )
    run_stream(
        pointers,
        "update",
        lambda updates, _: table.upsert(updates),
        lake,
        "snapshot_pointers",
        pace,
    )
    return table.read()


def stream_landing_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Join the fetch log to raw store events and flag the fetches whose object landed within an hour.

    A stream-stream outer join emits an unmatched fetch only after its state expires. Instead, each fetch is
    written immediately with `on_time` false, then updated whenever a matching object arrives.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake.at(spark, output_dir)
    table = lake.table(LANDING_MATCHES)
    fetches = (
        inputs.stream("fetches", pace.files_per_batch)
        .filter(fetch_succeeded())
        .select("fetch_id", "fetched_at", snapshot_object_key().alias("object_key"))
    )
    objects = inputs.stream("bronze_objects", pace.files_per_batch).select(
        "object_key", "last_modified"
    )
    is_on_time = F.col("last_modified").between(
        F.col("fetched_at"), F.expr("fetched_at + INTERVAL 1 HOUR")
    )
    landed = fetches.join(objects, "object_key").filter(is_on_time)
    fetch_events = landed.unionByName(fetches, allowMissingColumns=True)

    def upsert_matches(batch: DataFrame, _: int) -> None:
        matches = batch.groupBy("fetch_id", "object_key").agg(
            F.max("last_modified").alias("landed_at")
        )
        table.upsert(matches.withColumn("on_time", F.isnotnull("landed_at")))

    run_stream(fetch_events, "append", upsert_matches, lake, "landing_matches", pace)
    return table.read()
