"""Silver layer: clean each feed's latest raw snapshot into typed rows, with one table per measure.

Snapshots are read from either staged JSON documents or the snapshot store.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.errors import UnusableFeedError
from panelworks.functions.delimited import column_position
from panelworks.functions.snapshots import newest_first_sort_key, parse_snapshot_name
from panelworks.operators.cleaning import (
    is_complete,
    missing_columns,
    required_header_names,
    with_typed_columns,
)
from panelworks.operators.lookups import flag_aggregates
from panelworks.operators.pruning import selective_join
from panelworks.operators.snapshots import feed_run_window
from panelworks.plans.reporting import log_outcomes
from panelworks.sources.envelopes import explode_records, parse_envelopes
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec
from panelworks.storage.scratch import materialize
from panelworks.storage.snapshots import SnapshotStore

logger = logging.getLogger(__name__)

# Each measure partition is a standalone Parquet table. All partitions are overwritten in a single operation.
SILVER = TableSpec(
    "silver/measures",
    "dataset_name string, measure string, country string, year bigint, value double, is_aggregate_region boolean",
    partition_by=("measure",),
    published=True,
)

CLEANING_REPORT = TableSpec(
    "reports/cleaning",
    """dataset_name string, measure string, snapshot_id string, status string, missing_columns array<string>,
    rows_read bigint, rows_dropped bigint, rows_kept bigint""",
)

_UNUSABLE_STATUSES = ("no_file", "unreadable", "missing_columns")
_STATUS_COLUMNS = ("snapshot_id", "status", "missing_columns")


def get_latest_files(feeds: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return each feed's last modified file, if any, flagged `superseded` if another has a later snapshot ID."""
    latest_files = (
        envelopes.withColumns(parse_snapshot_name("file_name"))
        .groupBy("dataset_name")
        .agg(
            F.min(newest_first_sort_key("file_name", "snapshot_id")).alias("newest"),
            F.max("file_name").alias("greatest"),
        )
        .select("dataset_name", "newest.file_name", "newest.snapshot_id", "greatest")
        .withColumn("superseded", F.col("greatest") > F.col("file_name"))
    )
    return feeds.select("dataset_name", "measure_column", "measure").join(
        latest_files.drop("greatest"), "dataset_name"
    )


def parse_latest_documents(feeds: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Parse and validate only the files that `get_latest_files` selects by name and modification time."""
    parsed = parse_envelopes(
        selective_join(
            envelopes, materialize(get_latest_files(feeds, envelopes)), ["file_name"]
        )
    )
    return _with_status(parsed.withColumn("record_count", F.array_size("data")))


def _with_status(snapshots: DataFrame) -> DataFrame:
    """Add `missing_columns` and a validation `status` based on `header` (null if unreadable) and `record_count`."""
    status = (
        F.when(F.isnull("header"), "unreadable")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .when(F.col("record_count") == 0, "no_rows")
        .otherwise("ready")
    )
    return snapshots.withColumn(
        "missing_columns", missing_columns(F.col("header"))
    ).withColumn("status", status)


def extract_document_cells(documents: DataFrame) -> DataFrame:
    """Extract the raw fields of each record in 'ready' documents. Any other document yields one row of nulls."""
    header = F.col("header")
    record_keys = {
        field: F.try_element_at(header, column_position(header, name))
        for field, name in required_header_names().items()
    }
    keyed_documents = documents.withColumns(
        {**record_keys, "data": F.when(F.col("status") == "ready", F.col("data"))}
    )
    records = explode_records(keyed_documents, keep_empty=True)
    return records.withColumns(
        {field: F.try_element_at("record", field) for field in record_keys}
    )


def clean_documents(inputs: Inputs, lake: Lake, strict: bool = False) -> DataFrame:
    """Rebuild the clean tables from each feed's last modified envelope and return their rows."""
    raw_records = extract_document_cells(
        parse_latest_documents(inputs.table("feeds"), inputs.table("envelopes"))
    )
    # Keep the validation status on every record so each document is parsed only once.
    columns = (
        "dataset_name",
        "measure",
        *_STATUS_COLUMNS,
        "record_count",
        "record_no",
        "country",
        "year",
        "value",
    )
    typed_records = materialize(with_typed_columns(raw_records).select(*columns))
    snapshots = typed_records.filter(F.coalesce("record_no", F.lit(1)) == 1)
    return _publish_clean_tables(
        inputs, lake, snapshots, typed_records.filter(is_complete()), strict
    )


def clean_landed_snapshots(
    inputs: Inputs, lake: Lake, strict: bool = False
) -> DataFrame:
    """Rebuild the clean tables from each feed's latest snapshot in the snapshot store and return their rows."""
    store = SnapshotStore(lake)
    feeds = inputs.table("feeds").select("dataset_name", "measure_column", "measure")
    manifest = store.manifest().withColumn(
        "is_newest", F.lead("snapshot_id").over(feed_run_window()).isNull()
    )
    latest_snapshots = (
        manifest.filter("is_newest")
        .withColumnRenamed("columns", "header")
        .join(feeds, "dataset_name")
    )
    positions = {
        field: column_position(F.col("header"), name)
        for field, name in required_header_names().items()
    }
    snapshots = materialize(_with_status(latest_snapshots).withColumns(positions))
    records = store.records(snapshots.filter(F.col("status") == "ready"))
    typed_records = with_typed_columns(
        records.withColumns(
            {field: F.try_element_at("fields", field) for field in positions}
        )
    )
    valid_records = materialize(
        typed_records.filter(is_complete()).select(
            "dataset_name", "measure", "country", "year", "value"
        )
    )
    return _publish_clean_tables(inputs, lake, snapshots, valid_records, strict)


def _publish_clean_tables(
    inputs: Inputs,
    lake: Lake,
    snapshots: DataFrame,
    valid_records: DataFrame,
    strict: bool,
) -> DataFrame:
    input_counts = snapshots.select(
        "dataset_name",
        *_STATUS_COLUMNS,
        F.col("record_count").cast("long").alias("rows_read"),
    )
    valid_counts = valid_records.groupBy("dataset_name").agg(
        F.count("*").alias("rows_kept")
    )
    report = lake.table(CLEANING_REPORT).replace(
        inputs.table("feeds")
        .join(input_counts, "dataset_name", "left")
        .join(valid_counts, "dataset_name", "left")
        .fillna({"status": "no_file", "rows_read": 0, "rows_kept": 0})
        .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))
    )
    status_counts = log_outcomes(logger, "Feeds", report)
    if strict and any(status_counts[status] for status in _UNUSABLE_STATUSES):
        feed = (
            report.filter(F.col("status").isin(*_UNUSABLE_STATUSES))
            .orderBy("dataset_name")
            .first()
        )
        detail = " ".join([feed.status, *(feed.missing_columns or [])])
        raise UnusableFeedError(f"Feed {feed.dataset_name} cannot be cleaned: {detail}")
    flagged_records = flag_aggregates(valid_records, inputs.table("aggregate_names"))
    return lake.table(SILVER).replace(
        flagged_records.orderBy("measure", "country", "year")
    )


def silver_clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the clean tables, one per measure, from each feed's last modified JSON snapshot.

    A feed without a usable snapshot is reported and yields no rows, with no fallback to older files. With `strict`,
    such a feed fails the job before any clean table is overwritten.
    """
    return clean_documents(Inputs(spark, input_dir), Lake.at(spark, output_dir), strict)


def silver_preflight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the validation status that cleaning would assign to each feed, without writing any output.

    `status` is 'no_file', 'unreadable', 'missing_columns', 'no_rows' or 'ready'. `superseded` indicates that the
    selected file was modified last but does not have the latest snapshot ID.
    """
    inputs = Inputs(spark, input_dir)
    feeds = inputs.table("feeds")
    columns = ("dataset_name", "file_name", "status", "missing_columns", "superseded")
    statuses = parse_latest_documents(feeds, inputs.table("envelopes")).select(*columns)
    report = feeds.select("dataset_name").join(statuses, "dataset_name", "left")
    return report.fillna({"status": "no_file", "superseded": False})
