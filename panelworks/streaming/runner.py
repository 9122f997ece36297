"""Helpers for running streaming queries that write to the lake."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelworks.storage.lake import Lake, PublishedTable
from panelworks.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a file stream."""

    files_per_batch: int | None = None
    """Maximum number of files per batch, or None for all available files."""
    interval: str | None = None
    """Trigger interval, such as '1 minute'. If None, the query processes the available files and stops."""


CATCH_UP_TRIGGER = TriggerConfig()


def run_stream(
    stream: DataFrame,
    mode: str,
    apply_batch: Callable[[DataFrame, int], None],
    lake: Lake,
    name: str,
    config: TriggerConfig,
) -> None:
    """Call `apply_batch` on each micro-batch, resuming from the lake's checkpoint for `name`."""

    def apply_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_batch(batch, batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", lake.path(f"checkpoints/{name}"))
        .foreachBatch(apply_with_cleanup)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_with_stored(
    batch: DataFrame, table: PublishedTable, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate a batch together with the stored rows that match its keys.

    `combine` must accept its own output. If it only uses min and max aggregates, the merge is idempotent.
    """
    aggregated_batch = materialize(combine(batch))
    if table.last_version() is None:
        return aggregated_batch
    stored = table.rows_of(
        materialize(aggregated_batch.select(*table.spec.key).distinct())
    ).select(*aggregated_batch.columns)
    return materialize(combine(aggregated_batch.unionByName(stored)))
