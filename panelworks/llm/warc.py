"""Write web pages to WARC archives with deduplicated payloads, and read them back."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm.files import require_empty_folder
from panelworks.llm.tasks import Columns, map_partitions, or_empty, iter_chunk_slices
from panelworks.llm.warc_format import format_record, gzip_member
from panelworks.llm.warc_source import read_warc
from panelworks.operators.pruning import split_by_key_bitmap
from panelworks.operators.skew import lookup_join
from panelworks.storage.files import create_file
from panelworks.storage.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

_PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder, with one archive per task.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: pages with the lowest ID become response records, and the rest become
    revisit records that reference them. Duplicate rows therefore produce duplicate records, and a page with a null
    ID is a revisit if any identical page has an ID. A null URL is written as 'about:blank', and whitespace in URLs
    is percent-encoded. Set `gzip_level` to None to write uncompressed files.

    Returns a manifest of each `file` and its number of `records`, which is written last, to `listing` in the folder.
    """
    spark = pages.sparkSession
    uri = require_empty_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.warc{'' if gzip_level is None else '.gz'}"
        record_count = 0
        with create_file(uri, file_name) as file:
            for batch in chain([first_batch], batches):
                record_count += len(batch)
                for chunk_slice in iter_chunk_slices(batch["payload"]):
                    for page in batch[chunk_slice].to_pylist():
                        record = _format_page_record(date, **page)
                        file.write(
                            record
                            if gzip_level is None
                            else gzip_member(record, gzip_level)
                        )
        yield {"file": [file_name], "records": [record_count]}

    captures = pages.select(
        "page_id", "url", or_empty("html").cast("binary").alias("payload")
    )
    is_large = F.octet_length("payload") >= min_revisit_bytes
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    digests = materialize(
        captures.select("digest", F.when(is_large, F.col("page_id")).alias("page_id"))
    )
    originals = materialize(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    # Shuffle only the candidate duplicates. All other pages are written from their current partition.
    candidates, unique = split_by_key_bitmap(captures, originals, ["digest"])
    joined = lookup_join(candidates, originals, ["digest"], "left", sized_by=digests)
    manifest = map_partitions(
        joined.unionByName(unique, allowMissingColumns=True),
        write_partition,
        "file string, records long",
    )
    manifest.write.parquet(f"{folder}/listing")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/listing")


def read_pages(
    spark: SparkSession, folder: str, content: Column | None = None
) -> DataFrame:
    """Read the pages archived by `write_pages`, resolving each revisit record to its response.

    Returns `page_id`, `url`, `record_type`, `refers_to` (for a revisit, the page ID of its response) and `content`.
    `content` is the full payload by default, or the given expression over the `payload` column, evaluated before
    any shuffle. `refers_to` and `content` are null for a revisit whose response is not in the folder.
    """
    records = read_warc(
        spark,
        folder,
        ["record_type", "record_id", "refers_to", "target_uri", "headers", "payload"],
    )
    record_type = F.col("record_type")
    records = materialize(
        records.filter(record_type.isin(RESPONSE, REVISIT)).select(
            F.col("headers")[_PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.col("target_uri").alias("url"),
            record_type,
            F.when(record_type == RESPONSE, F.col("record_id"))
            .otherwise(F.col("refers_to"))
            .alias("original"),
            (F.col("payload") if content is None else content).alias("content"),
        )
    )
    responses = records.filter(record_type == RESPONSE)
    revisits = records.filter(record_type == REVISIT).drop("content")
    referenced = lookup_join(
        responses, revisits.select("original").distinct(), ["original"], "left_semi"
    )
    originals = referenced.select(
        "original", F.col("page_id").alias("refers_to"), "content"
    )
    resolved = lookup_join(
        revisits, originals.dropDuplicates(["original"]), ["original"], "left"
    )
    pages = resolved.unionByName(responses, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", "content")


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[_PAGE_ID_FIELD] = page_id
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original_id, digest),
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return format_record(headers, http_header if is_revisit else http_header + payload)


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    """Return a deterministic record ID, so that any task can compute the ID a revisit refers to."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"
