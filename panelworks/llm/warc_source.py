"""A Spark data source for uncompressed or gzipped WARC files.

Filters on the file, record type and header columns are pushed down and evaluated against record headers,
so the payloads of non-matching records are neither decoded nor sent to Spark. In uncompressed files, and
in gzipped files that store their member sizes (as ours do), those payloads are not read at all.
"""

import operator
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelworks.llm.files import open_file
from panelworks.llm.ragged import slices_by_budget
from panelworks.llm.warc_format import CorruptArchiveError, Record, read_records
from panelworks.storage.files import resolve_filesystem
from panelworks.storage.folders import qualified_uri

_ARCHIVE_NAME_PATTERN = re.compile(r"[^._].*\.(warc|wet|wat)(\.gz)?")
_BATCH_BYTES, _HEAD_BYTES = 4 << 20, 1 << 10

# Parse depth: how much of a record must be read to get a column. Filters are evaluated in this order.
_FILE, _WARC_HEAD, _HTTP_HEAD, _PAYLOAD = range(4)


@dataclass(frozen=True)
class _ColumnSpec:
    type: str
    depth: int
    read: Callable[[Record], object] | None


def _header_column(name: str) -> _ColumnSpec:
    return _ColumnSpec("string", _WARC_HEAD, lambda record: record.headers.get(name))


COLUMNS = {
    "file": _ColumnSpec("string", _FILE, None),
    "record_type": _header_column("warc-type"),
    "record_id": _header_column("warc-record-id"),
    "target_uri": _header_column("warc-target-uri"),
    "date": _header_column("warc-date"),
    "content_type": _header_column("content-type"),
    "content_length": _ColumnSpec("long", _WARC_HEAD, lambda record: record.length),
    "payload_digest": _header_column("warc-payload-digest"),
    "refers_to": _header_column("warc-refers-to"),
    "headers": _ColumnSpec(
        "map<string, string>", _WARC_HEAD, lambda record: record.headers
    ),
    "http_status": _ColumnSpec("int", _HTTP_HEAD, lambda record: record.http[0]),
    "http_content_type": _ColumnSpec(
        "string", _HTTP_HEAD, lambda record: record.http[1].get("content-type")
    ),
    "http_headers": _ColumnSpec(
        "map<string, string>", _HTTP_HEAD, lambda record: record.http[1]
    ),
    "payload": _ColumnSpec("binary", _PAYLOAD, lambda record: record.payload),
}

_COMPARISON_FILTERS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}
_NULL_SAFE_FILTERS = {
    ds.IsNull: lambda value, _: value is None,
    ds.IsNotNull: lambda value, _: value is not None,
    ds.EqualNullSafe: lambda value, predicate: value == predicate.value,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    skip_damaged: bool = False,
) -> DataFrame:
    """Read one row per record from a file, or from all `.warc`, `.wet` and `.wat` files under a folder.

    Files may be gzipped. Only the requested `columns` are parsed, so omitting `payload` skips all payloads. Missing
    header fields are null, and the keys of `headers` and `http_headers` are lowercase. A corrupt file fails the job
    unless `skip_damaged` is set, in which case the records before the corruption are returned. An empty folder
    yields no rows.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format(WarcSource.name()).schema(_build_schema(columns))
    reader = reader.options(partition_bytes=partition_bytes, skip_damaged=skip_damaged)
    # Spark retains the filters last pushed down to a loaded source until it pushes new ones. This always-true filter
    # forces a pushdown for every query on the DataFrame, so stale filters are never reused.
    return (
        reader.load(qualified_uri(spark, path))
        .where("file is not null")
        .select(*columns)
    )


class WarcSource(ds.DataSource):
    """The `warc` data source. Supports the `partition_bytes` and `skip_damaged` options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            int(self.options.get("partition_bytes", 128 << 20)),
            self.options.get("skip_damaged", "false").lower() == "true",
        )


class WarcReader(ds.DataSourceReader):
    def __init__(
        self, uri: str, schema: pa.Schema, partition_bytes: int, skip_damaged: bool
    ):
        self._uri = uri
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._skip_damaged = skip_damaged
        self._file_filters: list[ds.Filter] = []
        self._record_filters: list[tuple[_ColumnSpec, ds.Filter]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        """Push down supported filters on top-level columns other than `payload`, and return the rest to Spark."""
        unsupported = []
        for predicate in filters:
            leaf = predicate.child if isinstance(predicate, ds.Not) else predicate
            is_supported = (
                type(leaf) in _COMPARISON_FILTERS or type(leaf) in _NULL_SAFE_FILTERS
            )
            column = COLUMNS.get(".".join(leaf.attribute)) if is_supported else None
            if column is None or column.depth == _PAYLOAD:
                unsupported.append(predicate)
            elif column.depth == _FILE:
                self._file_filters.append(predicate)
            else:
                self._record_filters.append((column, predicate))
        self._record_filters.sort(key=lambda entry: entry[0].depth)
        return unsupported

    def partitions(self) -> list[ds.InputPartition]:
        """Pack adjacent files into partitions of up to `partition_bytes`.

        Files are not splittable because WARC has no sync markers between records.
        """
        file_system, path = resolve_filesystem(self._uri)
        files = [file_system.get_file_info(path)]
        if not files[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and _ARCHIVE_NAME_PATTERN.fullmatch(file.base_name)
            ]
        sizes = {file.path: file.size for file in files}
        paths = sorted(
            path
            for path in sizes
            if all(
                _evaluate_filter(predicate, path) for predicate in self._file_filters
            )
        )
        groups = slices_by_budget(
            np.array([sizes[path] for path in paths]), self._partition_bytes
        )
        return [ds.InputPartition(paths[group]) for group in groups] or [
            ds.InputPartition([])
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                buffered_bytes += _HEAD_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        readers = {
            name: COLUMNS[name].read for name in self._schema.names if name != "file"
        }
        with open_file(resolve_filesystem(self._uri)[0], path) as file:
            try:
                for record in read_records(file):
                    if all(
                        _evaluate_filter(predicate, column.read(record))
                        for column, predicate in self._record_filters
                    ):
                        yield {"file": path} | {
                            name: read(record) for name, read in readers.items()
                        }
            except CorruptArchiveError as error:
                if not self._skip_damaged:
                    raise CorruptArchiveError(f"{path}: {error}") from error


def _evaluate_filter(predicate: ds.Filter, value: object) -> bool | None:
    """Evaluate a predicate on a value using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, ds.Not):
        result = _evaluate_filter(predicate.child, value)
        return None if result is None else not result
    if type(predicate) in _NULL_SAFE_FILTERS:
        return _NULL_SAFE_FILTERS[type(predicate)](value, predicate)
    return (
        None
        if value is None
        else _COMPARISON_FILTERS[type(predicate)](value, predicate.value)
    )


def _build_schema(columns: Sequence[str]) -> str:
    return ", ".join(
        f"{name} {COLUMNS[name].type}" for name in dict.fromkeys(("file", *columns))
    )
