"""Clean raw text records: select the required columns, parse them into typed values and drop invalid rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.delimited import column_position
from panelworks.functions.numbers import parse_number, parse_whole_number
from panelworks.functions.text import WHITE_SPACE, normalize_entity_name, normalize_name
from panelworks.operators.columns import evaluate_once, require_columns
from panelworks.operators.lookups import flag_aggregates
from panelworks.operators.skew import (
    repartition_by_row_count,
    lookup_join,
    with_position_bucket,
)
from panelworks.presets import Feed


def required_header_names() -> dict[str, Column]:
    """Map each required raw column to its normalized header name. Requires the feed's `measure_column`."""
    return {
        "entity": F.lit("entity"),
        "raw_year": F.lit("year"),
        "raw_value": F.lower("measure_column"),
    }


def target_name(raw_name: Column) -> Column:
    """Return a raw column's target name, or null if it is dropped. Requires `measure_column` and `measure`."""
    name = normalize_name(raw_name)
    is_measure = name == F.lower("measure_column")
    return (
        F.when(name == "entity", "country")
        .when(name == "year", "year")
        .when(is_measure, F.col("measure"))
    )


def missing_columns(header: Column) -> Column:
    """Return the required column names missing from a header, or null if the header is null."""
    required = F.array(*required_header_names().values())
    return F.when(
        header.isNotNull(),
        F.filter(required, lambda name: column_position(header, name).isNull()),
    )


def with_typed_columns(records: DataFrame) -> DataFrame:
    """Derive `country`, `year` and `value` from `entity`, `raw_year` and `raw_value`. Invalid numbers become null."""
    parsed_df = evaluate_once(
        records,
        year=parse_whole_number(F.col("raw_year")),
        value=parse_number(F.col("raw_value")),
    )
    return parsed_df.withColumn("country", normalize_entity_name("entity"))


def is_complete() -> Column:
    """Check that `year` and `value` are non-null. Empty names and negative or infinite values are allowed."""
    return F.col("year").isNotNull() & F.col("value").isNotNull()


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Parse raw records and keep those with a non-null year and value."""
    return with_typed_columns(records).filter(is_complete())


def partition_valid_history(
    records: DataFrame,
    row_count: int,
    keys: Sequence[str] = ("dataset_name", "country", "stretch"),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Keep the valid records, add the `stretch` position bucket and repartition for in-memory aggregation.

    `row_count` is the number of raw records. The default `keys` colocate most daily copies of an observation, while
    spreading a hot key that dominates a large snapshot across partitions. The optional snapshot `calendar` is joined
    first, because a later shuffle join would discard the partitioning.
    """
    valid_df = filter_valid_records(records)
    if calendar is not None:
        valid_df = lookup_join(
            valid_df,
            calendar,
            ["dataset_name", "snapshot_id"],
            sized_by=records,
            position="record_no",
        )
    return repartition_by_row_count(
        with_position_bucket(valid_df, "record_no"), row_count, *keys
    )


def select_by_normalized_name(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns whose normalized name is a key of `renames`, in the order of `renames`.

    Keys with no matching column are skipped. If several columns share a normalized name, the last one is used.
    """
    positions = {
        name.lower().strip(WHITE_SPACE).replace(" ", "_"): index
        for index, name in enumerate(df.columns)
    }
    # Source column names may be duplicated or contain dots and backticks, so reference the columns by position.
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    target_positions = {
        new: positions[old.lower()]
        for old, new in renames.items()
        if old.lower() in positions
    }
    return positional_df.select(
        *(F.col(f"_{index}").alias(new) for new, index in target_positions.items())
    )


def clean_frame(df: DataFrame, feed: Feed, aggregate_names: DataFrame) -> DataFrame:
    """Clean a single feed that is already loaded as a DataFrame with its source column names.

    Returns `country, year, <measure>, is_aggregate_region`.
    """
    renames = {"entity": "country", "year": "year", feed.measure_column: feed.measure}
    selected_df = select_by_normalized_name(df, renames)
    require_columns(selected_df, renames.values(), feed.dataset_name)
    raw_df = selected_df.select(
        *(F.col(name).cast("string") for name in selected_df.columns)
    ).toDF(*required_header_names())
    cleaned_df = filter_valid_records(raw_df).select(
        "country", "year", F.col("value").alias(feed.measure)
    )
    return flag_aggregates(cleaned_df, aggregate_names)
