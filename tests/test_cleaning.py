"""Tests for cleaning raw snapshots into silver tables. The malformed values and documents are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelworks.errors import MissingColumnsError, UnusableFeedError
from panelworks.history.reclean import RECLEANED_HISTORY, history_reclean
from panelworks.operators.cleaning import clean_frame
from panelworks.plans.incremental import silver_upsert
from panelworks.plans.silver import CLEANING_REPORT, SILVER, silver_clean
from panelworks.presets import Feed
from tests.support import (
    assert_same_rows,
    document,
    make_feed_row,
    run_timestamp,
    sample_folder,
    make_snapshot_rows,
    run_stamp,
)

INCIDENCE_FEED = Feed("incidence", "SH_MLR_INCD_P3", "incidence_per_1000")
COLUMNS = ["entity", "year", "v"]


def test_clean_frame_normalizes_source_columns_and_values(spark):
    rows = [
        ("\tKenya ", "2000", "1.5"),
        ("Kenya", "2001.0", "1e3"),
        ("Kenya", "2002", ""),
        ("Kenya", "n/a", "7"),
        ("Kenya", "2003", "NaN"),
        ("Kenya", "2004", "1f"),
        ("Kenya", "2005.5", "1"),
        (" World ", "2000", "0"),
        ("world", "2000", "-2"),
        (None, "2000", "3"),
    ]
    raw_df = spark.createDataFrame([("1", "x", *row) for row in rows])
    raw_df = raw_df.toDF("year", "a.`b", " Entity ", "YEAR", "SH MLR INCD P3")
    cleaned_df = clean_frame(
        raw_df, INCIDENCE_FEED, spark.createDataFrame([("World",)], "country string")
    )
    assert cleaned_df.columns == [
        "country",
        "year",
        "incidence_per_1000",
        "is_aggregate_region",
    ]
    assert_same_rows(
        cleaned_df,
        [
            ("Kenya", 2000, 1.5, False),
            ("Kenya", 2001, 1000.0, False),
            ("World", 2000, 0.0, True),
            ("world", 2000, -2.0, False),
            ("", 2000, 3.0, False),
        ],
    )


def test_clean_frame_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="country, incidence_per_1000"):
        clean_frame(
            spark.range(1).toDF("Year"),
            INCIDENCE_FEED,
            spark.createDataFrame([], "country string"),
        )


def test_unusable_feeds_are_reported_and_fail_in_strict_mode(spark, inputs, lake):
    bodies = {
        "good": document(
            COLUMNS,
            ("Kenya", "2000", "1"),
            ("Kenya", "n/a", "2"),
            ("Mali", "2000", "3"),
        ),
        "empty": document(COLUMNS),
        "bare": document(["Entity"], ("Kenya",)),
        "cut": '{"columns": [',
    }
    input_dir = inputs(
        feeds=[make_feed_row(name) for name in (*bodies, "never")],
        envelopes=[
            (f"{name}_{run_stamp(1)}.json", run_timestamp(1), body)
            for name, body in bodies.items()
        ],
    )
    with pytest.raises(
        UnusableFeedError, match="bare cannot be cleaned: missing_columns year v"
    ):
        silver_clean(spark, input_dir, lake.root, strict=True)
    assert lake.table(SILVER).last_version() is None
    assert_same_rows(
        lake.table(CLEANING_REPORT).read().drop("measure"),
        [
            ("good", run_stamp(1), "ready", [], 3, 1, 2),
            ("empty", run_stamp(1), "no_rows", [], 0, 0, 0),
            ("bare", run_stamp(1), "missing_columns", ["year", "v"], 1, 1, 0),
            ("cut", run_stamp(1), "unreadable", None, 0, 0, 0),
            ("never", None, "no_file", None, 0, 0, 0),
        ],
    )


def test_each_measure_partition_is_sorted(spark, lake, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    measures = {
        row.measure
        for row in silver_clean(spark, sample_folder("sf0.001"), lake.root).collect()
    }
    assert len(measures) > 1
    for measure in measures:
        files = sorted(
            Path(lake.path(SILVER.name), f"measure={measure}").glob("*.parquet")
        )
        keys = [
            (row["country"], row["year"])
            for file in files
            for row in pq.read_table(file).to_pylist()
        ]
        assert keys and keys == sorted(keys)


def test_reclean_writes_rejected_raw_values_to_separate_partition(spark, inputs, lake):
    records = make_snapshot_rows(
        "a", 1, ("Kenya", "2000", "1"), (" Mali", "n/a", "<5")
    ) + make_snapshot_rows("a", 2, ("Mali", "2001", "2"))
    history_reclean(spark, inputs(bronze_records=records), lake.root)
    table_path = lake.table(RECLEANED_HISTORY).last_version().path
    snapshot_df = spark.read.parquet(
        f"{table_path}/status=clean/snapshot_id={run_stamp(1)}"
    )
    assert_same_rows(
        snapshot_df.select("country", "year", "value"), [("Kenya", 2000, 1.0)]
    )
    rejected_df = spark.read.parquet(f"{table_path}/status=rejected")
    raw_values_df = rejected_df.select(
        "entity", "raw_year", "raw_value", "reject_reason"
    )
    assert_same_rows(raw_values_df, [(" Mali", "n/a", "<5", "both")])


def test_upsert_merges_into_stored_series_and_is_idempotent(spark, inputs, lake):
    def upsert(*records):
        input_dir = inputs(
            feeds=[make_feed_row("a")],
            bronze_records=records,
            deaths_series=[("Kenya", 1990, 1.0)],
        )
        return silver_upsert(spark, input_dir, lake.root).select(
            "year", "value", "action"
        )

    upsert(*make_snapshot_rows("a", 1, ("Kenya", "2000", "2"), ("Kenya", "2001", "3")))
    revision = make_snapshot_rows("a", 2, ("Kenya", "2001", "4"))
    assert_same_rows(
        upsert(*revision),
        [(1990, 1.0, "kept"), (2000, 2.0, "kept"), (2001, 4.0, "updated")],
    )
    assert_same_rows(
        upsert(*revision),
        [(1990, 1.0, "kept"), (2000, 2.0, "kept"), (2001, 4.0, "unchanged")],
    )
