"""Steps that parse response lines into named fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.delimited import last_header_positions, fields_to_map
from panelworks.functions.text import normalize_name
from panelworks.operators.cleaning import target_name
from panelworks.plans.silver import extract_document_cells, parse_latest_documents
from panelworks.sources.responses import response_records, usable_responses
from panelworks.sources.tables import Inputs


def _load_responses_and_lines(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, input_dir)
    lines = inputs.table("feed_lines")
    return (
        usable_responses(inputs.table("feeds"), inputs.table("fetches"), lines),
        lines,
    )


def drop_malformed_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the response lines that ingestion accepts: those whose field count matches the header."""
    return response_records(*_load_responses_and_lines(spark, input_dir)).select(
        "fetch_id", "line_no", "line"
    )


def delimited_to_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each valid line into one row per cell, with its column name. For duplicate names, keep the last."""
    responses, lines = _load_responses_and_lines(spark, input_dir)
    records = response_records(
        responses.withColumn("positions", last_header_positions(F.col("header"))), lines
    )
    cells = F.explode(fields_to_map(F.col("fields"), F.col("positions"))).alias(
        "column_name", "text"
    )
    return records.select("fetch_id", "line_no", cells)


def snapshot_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the provenance, record count and columns that ingestion would record for each response."""
    responses, _ = _load_responses_and_lines(spark, input_dir)
    columns = F.col("header").alias("columns")
    return responses.select(
        "dataset_name",
        "snapshot_id",
        "fetched_at",
        "source_url",
        "record_count",
        columns,
    )


def normalize_column_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each response's column names: lowercase, trim and replace spaces with underscores."""
    responses, _ = _load_responses_and_lines(spark, input_dir)
    return responses.select(
        "fetch_id", "header", F.transform("header", normalize_name).alias("normalized")
    )


def rename_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each response's header to its feed's target column names. Unmapped columns keep their normalized name."""

    def resolve_column_name(raw_name: Column) -> Column:
        return F.coalesce(target_name(raw_name), normalize_name(raw_name))

    responses, _ = _load_responses_and_lines(spark, input_dir)
    return responses.select(
        "fetch_id",
        "header",
        F.transform("header", resolve_column_name).alias("renamed"),
    )


def project_configured(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the three raw string fields used for cleaning from each record in a feed's latest JSON snapshot."""
    inputs = Inputs(spark, input_dir)
    cells = extract_document_cells(
        parse_latest_documents(inputs.table("feeds"), inputs.table("envelopes"))
    )
    return cells.dropna(subset="record_no").select(
        "dataset_name", "record_no", "entity", "raw_year", "raw_value"
    )
