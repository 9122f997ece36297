"""Standalone fetch stage: export each CSV response to a staging folder as a self-describing JSON document."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.delimited import last_header_positions, fields_to_map
from panelworks.functions.snapshots import snapshot_file_name, to_utc_wall_clock
from panelworks.plans.ingest import FETCH_OUTCOME_SCHEMA, fetch_outcomes
from panelworks.plans.reporting import log_outcomes
from panelworks.sources.responses import response_records, usable_responses
from panelworks.sources.tables import Inputs
from panelworks.storage.files import read_text_files, write_text_files
from panelworks.storage.lake import Lake, TableSpec
from panelworks.storage.scratch import materialize

logger = logging.getLogger(__name__)

EXPORT_REPORT = TableSpec("reports/export", FETCH_OUTCOME_SCHEMA)

_PORTABLE_NAME_PATTERN = r"\A[\p{L}\p{N}][\p{L}\p{N} _.-]*\z"
_MAX_NAME_BYTES = 240


def export_documents(inputs: Inputs, lake: Lake) -> DataFrame:
    """Write one document per usable response to a new folder under `staging`, then read back and return them.

    Records are serialized in their source partitions and streamed to the output file, so writing never holds a
    whole document in memory. All files go directly under `documents`. Names that a file system might reject are
    replaced with a hash, and the sibling `index` table maps each file to its original name. If a run fetched a
    feed twice, only the later response is exported.
    """
    lines = inputs.table("feed_lines")
    responses = usable_responses(inputs.table("feeds"), inputs.table("fetches"), lines)
    last_lines = (
        response_records(responses, lines)
        .groupBy("fetch_id")
        .agg(F.max("line_no").alias("last_record_no"))
    )
    file_name = F.col("file_name")
    is_portable = file_name.rlike(_PORTABLE_NAME_PATTERN) & (
        F.octet_length(file_name) <= _MAX_NAME_BYTES
    )
    documents = materialize(
        responses.filter("prevails")
        .join(last_lines, "fetch_id", "left")
        .withColumns(
            {
                "file_name": snapshot_file_name(),
                "positions": last_header_positions(F.col("header")),
            }
        )
        .withColumn(
            "name",
            F.when(is_portable, file_name).otherwise(
                F.concat(F.sha2(file_name, 256), F.lit(".json"))
            ),
        )
    )

    folder = lake.path(
        f"staging/{datetime.now(UTC):%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    written_files = write_text_files(
        _render_document_lines(documents, lines),
        f"{folder}/documents",
        ["part", "line_no"],
    )
    index = documents.join(written_files, "name").select(
        "name", "file_name", F.current_timestamp().alias("last_modified")
    )
    index.write.parquet(f"{folder}/index")
    logger.info("Documents staged in %s", folder)

    outcomes = responses.withColumn(
        "status", F.when(F.col("prevails"), "exported").otherwise("superseded")
    )
    log_outcomes(
        logger,
        "Fetches",
        lake.table(EXPORT_REPORT).replace(fetch_outcomes(inputs, outcomes)),
    )
    return read_text_files(documents.drop("positions"), f"{folder}/documents", "name")


def _render_document_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Render each document as `text` lines, with its JSON prefix, records and suffix as `part` 0, 1 and 2."""
    provenance = F.struct(
        "dataset_name",
        F.date_format(
            to_utc_wall_clock("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
        ).alias("fetched_at"),
        "source_url",
        "record_count",
        F.col("header").alias("columns"),
    )
    json_prefix = F.regexp_replace(F.to_json(provenance), r"\}\z", ',"data":[')
    record = F.to_json(fields_to_map(F.col("fields"), F.col("positions")))
    separator = F.when(F.col("line_no") < F.col("last_record_no"), ",").otherwise("")

    def render_part(
        df: DataFrame, part_no: int, text: Column, line_no: Column
    ) -> DataFrame:
        line = F.concat(text, F.lit("\n")).alias("text")
        return df.select(
            "name", F.lit(part_no).alias("part"), line_no.alias("line_no"), line
        )

    return (
        render_part(documents, 0, json_prefix, F.lit(0))
        .unionByName(
            render_part(
                response_records(documents, lines),
                1,
                F.concat(record, separator),
                F.col("line_no"),
            )
        )
        .unionByName(render_part(documents, 2, F.lit("]}"), F.lit(0)))
    )


def envelope_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each CSV response to the staging area as a self-describing JSON document.

    Each document contains its provenance, record count, columns and records. If a header has duplicate column
    names, records keep the value of the last occurrence.
    """
    documents = export_documents(Inputs(spark, input_dir), Lake.at(spark, output_dir))
    return documents.select(
        "file_name",
        "dataset_name",
        "fetched_at",
        "source_url",
        "record_count",
        "header",
        "body",
    )
