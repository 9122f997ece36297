"""Row counts and volume checks for stored snapshots, before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.cleaning import is_complete, with_typed_columns
from panelworks.operators.lookups import flag_aggregates
from panelworks.operators.snapshots import feed_run_window
from panelworks.sources.tables import Inputs

_RECENT_SNAPSHOT_COUNT = 3


def cleaning_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the records that cleaning would keep, and those with an invalid year or value, per stored snapshot.

    A record can fail both checks, so `bad_year` and `bad_value` may sum to more than `rows_dropped`.
    """
    inputs = Inputs(spark, input_dir)
    typed_df = flag_aggregates(
        with_typed_columns(inputs.table("bronze_records")),
        inputs.table("aggregate_names"),
    )
    return typed_df.groupBy("dataset_name", "snapshot_id").agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.isnull("year")).alias("bad_year"),
        F.count_if(F.isnull("value")).alias("bad_value"),
        F.count_if(~is_complete()).alias("rows_dropped"),
        F.count_if(is_complete()).alias("rows_kept"),
        F.count_if(is_complete() & F.col("is_aggregate_region")).alias(
            "aggregate_rows"
        ),
    )


def snapshot_volume_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag a snapshot as `shrunk` if its record count is below 80% of the mean of the feed's previous three.

    Cleaning uses the latest snapshot as is, so a truncated download would otherwise go unnoticed.
    """
    trailing_window = feed_run_window().rowsBetween(-_RECENT_SNAPSHOT_COUNT, -1)
    trailing_records = F.sum("record_count").over(trailing_window)
    trailing_snapshots = F.count("*").over(trailing_window)
    # Use integer arithmetic so that rounding errors cannot flag a snapshot at exactly 80%.
    is_below_threshold = (
        5 * F.col("record_count") * trailing_snapshots < 4 * trailing_records
    )
    return (
        Inputs(spark, input_dir)
        .table("bronze_records")
        .groupBy("dataset_name", "snapshot_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("entity").alias("entity_count"),
        )
        .withColumns(
            {
                "trailing_mean": F.try_divide(trailing_records, trailing_snapshots),
                "shrunk": is_below_threshold.eqNullSafe(True),
            }
        )
    )
