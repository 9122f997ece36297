"""Column expressions for snapshot names, timestamps and ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelworks.presets import RAW_STORE_PREFIX


def fetch_succeeded() -> Column:
    """Check whether a download log row has an HTTP status below 400. A null status counts as a failure."""
    return F.coalesce(F.col("http_status") < 400, F.lit(False))


def snapshot_file_name() -> Column:
    """Build the file name `<dataset_name>_<snapshot_id>.json` from those two columns."""
    return F.concat("dataset_name", F.lit("_"), "snapshot_id", F.lit(".json"))


def snapshot_object_key() -> Column:
    return F.concat(F.lit(RAW_STORE_PREFIX), snapshot_file_name())


def parse_snapshot_name(
    name: Column | str, prefix: str = "", extension: str = "json"
) -> dict[str, Column]:
    """Extract `dataset_name` and `snapshot_id` from a file name. Both are null if the name does not match."""
    pattern = rf"(?s)\A\Q{prefix}\E(.+)_([0-9]{{8}}_[0-9]{{6}})\.{extension}\z"
    return {
        "dataset_name": F.nullif(F.regexp_extract(name, pattern, 1), F.lit("")),
        "snapshot_id": F.nullif(F.regexp_extract(name, pattern, 2), F.lit("")),
    }


def newest_first_sort_key(name_column: str, *extra_columns: str) -> Column:
    """Build a struct that sorts the most recently modified object first, breaking ties by ascending name."""
    return F.struct(
        (-F.unix_micros("last_modified")).alias("age"),
        name_column,
        "last_modified",
        *extra_columns,
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC if it has no offset. Return null for other text."""
    date = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time = r"[T ][0-9]{2}:[0-9]{2}"
    with_time = F.regexp_replace(text, rf"\A{date}\z", "$0T00:00")
    with_seconds = F.regexp_replace(with_time, rf"\A{date}{time}(?!:)", "$0:00")
    with_zone = F.regexp_replace(with_seconds, rf"\A{date}{time}[:.0-9]+\z", "$0Z")
    return F.when(with_time.rlike(rf"\A{date}{time}"), with_zone.try_cast("timestamp"))


def to_utc_wall_clock(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
