import gzip
import io
from collections import Counter

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelworks.llm.warc import read_pages, write_pages
from panelworks.llm.warc_format import (
    CorruptArchiveError,
    format_record,
    gzip_member,
    read_records,
)
from panelworks.llm.warc_source import WarcSource, read_warc
from tests.llm.support import collect_row_counts, random_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_RECORD_HEADERS = {"Content-Type": "application/http; msgtype=response"}
GZIPPED_PAYLOAD = gzip.compress(b"hello")

RECORDS = [
    format_record(
        {"WARC-Type": "warcinfo", "Note": "folded\r\n  line"}, b"software: test"
    ),
    format_record(
        {
            "WARC-Type": "response",
            "WARC-Target-URI": "https://a.example/",
            **HTTP_RECORD_HEADERS,
        },
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
        + b"%x\r\n%s\r\n0\r\n\r\n" % (len(GZIPPED_PAYLOAD), GZIPPED_PAYLOAD),
    ),
    format_record(
        {
            "warc-type": "response",
            "WARC-Target-URI": "http://b.example/",
            **HTTP_RECORD_HEADERS,
        },
        b"HTTP/1.0 404 Gone\r\n\r\n\r\n\r\nWARC/1.1\r\n",
    ),
    format_record({"WARC-Type": "metadata"}, b""),
]
PAYLOADS = [b"software: test", b"hello", b"\r\n\r\nWARC/1.1\r\n", b""]
ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "sized members": lambda records: b"".join(
        gzip_member(record, 6) for record in records
    ),
    "ordinary members": lambda records: b"".join(map(gzip.compress, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
}


def parse_warc_bytes(data: bytes):
    return read_records(io.BufferedReader(io.BytesIO(data)))


def make_reader(folder, **options):
    source = WarcSource({"path": str(folder), **options})
    return source.reader(StructType.fromDDL(source.schema()))


def read_payloads(reader) -> list[bytes]:
    return [
        row["payload"]
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_each_encoding_supports_reading_skipping_and_truncation_detection(packing):
    long_payload = random_text(0, 20_000).encode()
    data = ARCHIVE_ENCODERS[packing](
        [*RECORDS, *[format_record({"WARC-Type": "resource"}, long_payload)] * 2]
    )
    assert [record.payload for record in parse_warc_bytes(data)] == [
        *PAYLOADS,
        long_payload,
        long_payload,
    ]
    assert [record.http[0] for record in parse_warc_bytes(data)] == [
        None,
        200,
        404,
        None,
        None,
        None,
    ]
    assert next(parse_warc_bytes(data)).headers["note"] == "folded line"
    with pytest.raises(CorruptArchiveError):
        list(parse_warc_bytes(data[:-500]))


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(ARCHIVE_ENCODERS["sized members"](RECORDS)) == b"".join(
        RECORDS
    )


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    excluded_member = gzip_member(
        format_record({"WARC-Type": "resource"}, random_text(0, 20_000).encode()), 6
    )
    # Deliberately corrupt the second half of the gzip member.
    excluded_member = excluded_member[: len(excluded_member) // 2].ljust(
        len(excluded_member), b"\xff"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip_member(RECORDS[0], 6) + excluded_member + gzip_member(RECORDS[1], 6)
    )

    filtered_reader = make_reader(tmp_path)
    payload_filter = ds.IsNotNull(("payload",))
    assert filtered_reader.pushFilters(
        [ds.EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]
    assert read_payloads(filtered_reader) == [b"hello"]
    assert read_payloads(make_reader(tmp_path, skip_damaged="true")) == PAYLOADS[:1]
    with pytest.raises(CorruptArchiveError):
        read_payloads(make_reader(tmp_path))


def test_files_are_pruned_and_packed_into_partitions(spark, tmp_path):
    for name in ("a.warc", "b.warc", "c.warc", "d.wet", ".e.warc", "notes.txt"):
        (tmp_path / name).write_bytes(RECORDS[0])
    reader = make_reader(tmp_path, partition_bytes=2 * len(RECORDS[0]))
    reader.pushFilters([ds.Not(ds.StringEndsWith(("file",), "b.warc"))])
    file_names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert file_names == [["a.warc", "c.warc"], ["d.wet"]]


def test_filter_pushdown_matches_spark_semantics(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(ARCHIVE_ENCODERS["sized members"](RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    cases = {
        "record_type in ('response', 'metadata') and http_status < 400": [1],
        "not target_uri like 'https%'": [2],
        "target_uri is null and length(payload) > 0": [0],
        "true": [0, 1, 2, 3],
    }
    for condition, expected_indices in cases.items():
        assert [row.payload for row in records_df.filter(condition).collect()] == [
            PAYLOADS[index] for index in expected_indices
        ]
    plan = (
        records_df.filter("record_type = 'response'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BatchScan warc" in plan and "Filter " not in plan


@pytest.mark.parametrize("gzip_level", [1, None])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, as_if_huge, gzip_level
):
    shared_html = "é" * 50
    short_html = "x" * 99
    long_html = random_text(0, 100_000)
    rows = [
        *((n, "https://a.example/", shared_html) for n in range(30, 10, -1)),
        (11, "https://a.example/", shared_html),
        (None, None, shared_html),
        (1, "https://a.example/a b\r\nWARC-Type: x", short_html),
        (2, "u", short_html),
        (3, "u", None),
        (None, "u", ""),
        (4, "u", long_html),
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA).withColumns(
        {"digest": F.lit(1), "payload": F.lit(2)}
    )
    files = write_pages(pages_df, str(tmp_path), gzip_level=gzip_level).collect()
    assert sum(file.records for file in files) == len(rows)
    assert collect_row_counts(
        read_pages(spark, str(tmp_path), F.col("payload").cast("string"))
    ) == Counter(
        [
            *(
                (n, "https://a.example/", "revisit", 11, shared_html)
                for n in range(12, 31)
            ),
            *[(11, "https://a.example/", "response", None, shared_html)] * 2,
            (None, "about:blank", "revisit", 11, shared_html),
            (
                1,
                "https://a.example/a%20b%0D%0AWARC-Type:%20x",
                "response",
                None,
                short_html,
            ),
            (2, "u", "response", None, short_html),
            (3, "u", "response", None, ""),
            (None, "u", "response", None, ""),
            (4, "u", "response", None, long_html),
        ]
    )


def test_empty_input_produces_no_archives(spark, tmp_path):
    assert write_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_pages(spark, str(tmp_path)).isEmpty()
