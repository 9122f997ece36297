"""Cleaning steps that convert every bronze record from raw strings to a typed row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.numbers import parse_number, parse_whole_number
from panelworks.functions.text import normalize_entity_name
from panelworks.operators.cleaning import filter_valid_records
from panelworks.operators.lookups import flag_aggregates
from panelworks.sources.tables import Inputs

_RECORD_KEY = ("dataset_name", "snapshot_id", "record_no")


def coerce_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw year with its parsed integer, which is null for invalid or fractional input."""
    records = Inputs(spark, input_dir).table("bronze_records")
    return records.select(
        *_RECORD_KEY, "raw_year", parse_whole_number(F.col("raw_year")).alias("year")
    )


def coerce_measure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw value with its parsed number, which is null for invalid input."""
    records = Inputs(spark, input_dir).table("bronze_records")
    return records.select(
        *_RECORD_KEY, "raw_value", parse_number(F.col("raw_value")).alias("value")
    )


def trim_entity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw entity name with the trimmed name used as the join and lookup key."""
    records = Inputs(spark, input_dir).table("bronze_records")
    return records.select(
        *_RECORD_KEY, "entity", normalize_entity_name("entity").alias("country")
    )


def drop_incomplete_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the typed records that have both a year and a value."""
    return filter_valid_records(
        Inputs(spark, input_dir).table("bronze_records")
    ).select(*_RECORD_KEY, "country", "year", "value")


def flag_aggregate_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag records whose entity is an aggregate of multiple countries."""
    flagged = flag_aggregates(
        trim_entity(spark, input_dir), Inputs(spark, input_dir).table("aggregate_names")
    )
    return flagged.select(*_RECORD_KEY, "country", "is_aggregate_region")
