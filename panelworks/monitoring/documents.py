"""Validation checks for the staged JSON snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.snapshots import parse_snapshot_name
from panelworks.functions.text import normalize_name
from panelworks.operators.cleaning import target_name
from panelworks.operators.skew import lookup_join
from panelworks.sources.envelopes import parse_envelopes
from panelworks.sources.tables import Inputs


def envelope_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each JSON snapshot against its declared name, record count and column list."""
    header = F.col("header")

    def has_missing_fields(record: Column) -> Column:
        return F.exists(header, lambda name: F.try_element_at(record, name).isNull())

    def has_extra_fields(record: Column) -> Column:
        return F.exists(F.map_keys(record), lambda key: ~F.array_contains(header, key))

    name_matches = F.coalesce(
        parse_snapshot_name("file_name")["dataset_name"] == F.col("declared_name"),
        F.lit(False),
    )
    return parse_envelopes(Inputs(spark, input_dir).table("envelopes")).select(
        "file_name",
        "readable",
        "declared_count",
        F.array_size("data").cast("long").alias("actual_count"),
        F.when(F.col("readable"), name_matches).alias("name_matches"),
        (F.array_size(header) - F.array_size(F.array_distinct(header))).alias(
            "repeated_names"
        ),
        F.array_size(F.filter("data", has_missing_fields))
        .cast("long")
        .alias("incomplete_records"),
        F.array_size(F.filter("data", has_extra_fields))
        .cast("long")
        .alias("records_with_extras"),
    )


def header_mapping(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each JSON snapshot's raw columns to their target names, showing which columns cleaning selects.

    If several columns map to the same target, only the last is marked as `kept`.
    """
    inputs = Inputs(spark, input_dir)
    envelopes = inputs.table("envelopes").withColumns(parse_snapshot_name("file_name"))
    feeds = inputs.table("feeds").select("dataset_name", "measure_column", "measure")
    column_no = F.col("index") + 1
    target = F.get("targets", "index")
    last_target_position = (
        F.size("targets") + 1 - F.array_position(F.reverse("targets"), target)
    )
    return (
        parse_envelopes(lookup_join(envelopes, feeds, ["dataset_name"]))
        .select(
            "file_name", "header", F.transform("header", target_name).alias("targets")
        )
        .select("*", F.posexplode("header").alias("index", "raw_name"))
        .select(
            "file_name",
            column_no.alias("column_no"),
            "raw_name",
            normalize_name("raw_name").alias("normalized_name"),
            target.alias("target_name"),
            column_no.eqNullSafe(last_target_position).alias("kept"),
        )
    )
