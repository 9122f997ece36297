"""Backfill that re-cleans the full snapshot history, for example after a cleaning rule changes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.errors import RowCountMismatchError
from panelworks.functions.text import normalize_entity_name
from panelworks.operators.cleaning import is_complete, with_typed_columns
from panelworks.operators.lookups import flag_aggregates, with_region
from panelworks.operators.skew import repartition_by_row_count, with_position_bucket
from panelworks.plans.reporting import log_outcomes
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec

logger = logging.getLogger(__name__)

_RAW_COLUMNS = ("entity", "raw_year", "raw_value")
_PARTITION_KEY = ("dataset_name", "snapshot_id", "stretch")

# The `status=clean` partition is the typed table and `status=rejected` is the quarantine, each subpartitioned by
# snapshot. Writing them together takes one pass over the history and keeps them in sync.
RECLEANED_HISTORY = TableSpec(
    "silver/history",
    """dataset_name string, snapshot_id string, record_no bigint, country string, year bigint, value double,
    is_aggregate_region boolean, who_region string, reject_reason string,
    entity string, raw_year string, raw_value string, status string""",
    partition_by=("status", "snapshot_id"),
)


def history_reclean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the current cleaning rules to all past snapshots, quarantining rejected records.

    Returns all records. `reject_reason` is 'year', 'value' or 'both', and null for a clean record.
    """
    inputs = Inputs(spark, input_dir)
    records = inputs.table("bronze_records")
    read_count = records.count()
    # Limit partition size, since both the region join and the partitioned write sort all the rows of a task.
    repartitioned = repartition_by_row_count(
        with_position_bucket(records, "record_no"), read_count, *_PARTITION_KEY
    )
    invalid_year = F.isnull("year")
    invalid_value = F.isnull("value")
    validation_columns = {
        "status": F.when(is_complete(), "clean").otherwise("rejected"),
        "reject_reason": F.when(invalid_year & invalid_value, "both")
        .when(invalid_year, "year")
        .when(invalid_value, "value"),
        **{column: F.when(~is_complete(), F.col(column)) for column in _RAW_COLUMNS},
    }
    flagged = flag_aggregates(
        with_typed_columns(repartitioned).withColumns(validation_columns),
        inputs.table("aggregate_names"),
    )
    join_keys = records.select(normalize_entity_name("entity").alias("country"))
    enriched = with_region(flagged, inputs.table("places"), sized_by=join_keys)
    stored = (
        Lake.at(spark, output_dir)
        .table(RECLEANED_HISTORY)
        .replace(repartition_by_row_count(enriched, read_count, *_PARTITION_KEY))
    )

    written_count = log_outcomes(logger, "Records", stored).total()
    if written_count != read_count:
        raise RowCountMismatchError(
            f"{read_count} records were read, but clean and rejected ones add up to {written_count}"
        )
    return stored.drop(*_RAW_COLUMNS, "status")
