"""Detect conflicts between feeds of the same measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.snapshots import get_current_panel_records
from panelworks.sources.tables import Inputs


def feed_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find keys shared by multiple feeds' latest snapshots, and the feeds with the lowest and highest values.

    Feeds of the same measure are unioned, so each duplicate key causes join fan-out in the next feature table build.
    """
    inputs = Inputs(spark, input_dir)
    key_columns = ("measure", "country", "year")
    return (
        get_current_panel_records(inputs.table("bronze_records"), inputs.table("feeds"))
        .groupBy(*key_columns, "dataset_name")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("feed_count"),
            F.min("low").alias("lowest_value"),
            F.min(F.struct("low", "dataset_name"))["dataset_name"].alias("lowest_feed"),
            F.max("high").alias("highest_value"),
            F.max(F.struct("high", "dataset_name"))["dataset_name"].alias(
                "highest_feed"
            ),
        )
        .filter(F.col("feed_count") > 1)
    )
