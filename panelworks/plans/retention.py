"""Snapshot retention: expire old daily full snapshots to bound storage growth.

A snapshot is removed from the manifest before its records are released, and a relocated snapshot is
registered at its new location only after the copy's row count is verified. If a run is interrupted,
every snapshot in the manifest is therefore still complete, and the next run finishes the work.

Jobs never delete data written by earlier runs. Expiry isolates obsolete records in separate folders
and lists them in `bronze/released_folders` for the storage system to clean up.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.errors import NoDataIngestedError
from panelworks.operators.snapshots import feed_run_window
from panelworks.storage.lake import Lake, TableSpec
from panelworks.storage.scratch import materialize
from panelworks.storage.snapshots import SNAPSHOT_KEY, SnapshotStore

logger = logging.getLogger(__name__)

KEEP_RUNS = 5

RETENTION_LOG = TableSpec(
    "bronze/retention",
    "dataset_name string, snapshot_id string, origin string, action string, record_count bigint",
    key=SNAPSHOT_KEY,
)

RELEASED_FOLDERS = TableSpec("bronze/released_folders", "folder string", published=True)


def with_retention_actions(manifest: DataFrame, keep_runs: int) -> DataFrame:
    """Add `action`: 'kept_recent' (in the last `keep_runs` runs), 'kept_newest' (the feed's latest) or 'expired'."""
    if keep_runs < 0:
        raise ValueError("The number of runs to keep must not be negative")
    recent_runs = (
        manifest.select("snapshot_id")
        .distinct()
        .orderBy(F.desc("snapshot_id"))
        .limit(keep_runs)
    )
    action = (
        F.when(
            F.col("snapshot_id") >= recent_runs.agg(F.min("snapshot_id")).scalar(),
            "kept_recent",
        )
        .when(F.lead("snapshot_id").over(feed_run_window()).isNull(), "kept_newest")
        .otherwise("expired")
    )
    return manifest.withColumn("action", action)


def expire_snapshots(
    store: SnapshotStore, lake: Lake, keep_runs: int = KEEP_RUNS
) -> DataFrame:
    """Expire old snapshots and return the store's full snapshot history with `action` and `stored_records`.

    Obsolete folders that this run wrote through `store` are deleted immediately. Older ones are released for cleanup.
    """
    if not store.exists():
        raise NoDataIngestedError(f"There is no snapshot store in {lake.root}")
    actions = materialize(with_retention_actions(store.manifest(), keep_runs))
    retention_log = lake.table(RETENTION_LOG)
    retention_log.upsert(actions)
    expired = actions.filter(F.col("action") == "expired")
    if expired_count := expired.count():
        store.unlist(expired)
    store.compact()
    removed = store.discard_own_leftovers()
    released = store.superseded_folders()
    lake.table(RELEASED_FOLDERS).replace(
        lake.spark.createDataFrame(released, "string").toDF("folder").coalesce(1)
    )
    logger.info(
        "%d snapshots expired; %d folders removed and %d released",
        expired_count,
        len(removed),
        len(released),
    )
    report = (
        retention_log.read()
        .join(store.stored_counts(), "origin", "left")
        .fillna({"stored_records": 0})
    )
    return report.select(*SNAPSHOT_KEY, "action", "record_count", "stored_records")


def snapshot_retention(
    spark: SparkSession, input_dir: str, keep_runs: int = KEEP_RUNS
) -> DataFrame:
    """Expire snapshots older than the last `keep_runs` runs, always retaining each feed's latest snapshot.

    `input_dir` is the lake root. Afterwards, the folders listed in `bronze/released_folders` contain exactly the
    expired records and the data orphaned by retries. These count toward `stored_records` until the storage system
    cleans them up. Do not run this job while snapshots are being ingested.
    """
    lake = Lake(spark, input_dir)
    return expire_snapshots(SnapshotStore(lake), lake, keep_runs)
