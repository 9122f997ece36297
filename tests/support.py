"""Test helpers for building small input datasets and comparing results."""

import json
import math
import os
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from panelworks.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

INF, NAN = math.inf, math.nan


def sample_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_stamp(day: int) -> str:
    return f"202503{day:02d}_060000"


def run_timestamp(day: int, minutes: float = 0) -> datetime:
    """Return the start time of the run identified by `run_stamp(day)`, offset by `minutes`."""
    return datetime(2025, 3, day, 6, tzinfo=UTC) + timedelta(minutes=minutes)


def make_feed_row(
    dataset_name: str, measure: str = "deaths", column: str = "v"
) -> tuple:
    return (
        dataset_name,
        f"https://feeds.example/{dataset_name}.csv",
        f"bronze/malaria/{dataset_name}_",
        column,
        measure,
    )


def make_response_rows(fetch_id: int, *lines: str) -> list[tuple]:
    return [(fetch_id, line_no, line) for line_no, line in enumerate(lines, start=1)]


def make_snapshot_rows(dataset_name: str, day: int, *records: tuple) -> list[tuple]:
    """Rows of `bronze_records` from (entity, year, value) or (entity, year, value, code)."""
    return [
        (
            dataset_name,
            run_stamp(day),
            record_no,
            run_timestamp(day),
            entity,
            code[0] if code else None,
            year,
            value,
        )
        for record_no, (entity, year, value, *code) in enumerate(records, start=1)
    ]


def document(columns: list, *records: tuple, **overrides) -> str:
    data = [dict(zip(columns, record, strict=False)) for record in records]
    return json.dumps(
        {"record_count": len(data), "columns": columns, "data": data, **overrides},
        indent=2,
    )


def append_input_rows(folder: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Append rows to an input table as a new Parquet file."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    table_folder = Path(folder, f"{table_name}.parquet")
    table_folder.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    # Spark ignores files with a leading underscore, so a running stream never reads a partially written file.
    temp_path = table_folder / "_unfinished"
    pq.write_table(table, temp_path)
    temp_path.rename(table_folder / f"{uuid.uuid4().hex}.parquet")


def write_inputs(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `folder` and return its path. Tables default to empty."""
    for table_name in SCHEMAS.keys() | tables.keys():
        append_input_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_duckdb_query(query: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables in `folder` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> tuple:
    # Sort by non-float columns first so rounding differences do not misalign rows.
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{round(value, 9) + 0.0:.6e}" if isinstance(value, float) else ""
        for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or row lists match in any order, including duplicates, within float tolerance."""
    actual, expected = (
        sorted(
            map(_normalize_value, data.collect() if hasattr(data, "collect") else data),
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(actual)} rows against {len(expected)}; first difference: {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected) :] or expected[len(actual) :])[:3]}"
