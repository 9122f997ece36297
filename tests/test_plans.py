"""Tests for physical plans with automatic broadcast joins disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from panelworks.operators.snapshots import get_latest_snapshot_records
from panelworks.plans.publish import CLEAN_SERIES, lake_publish
from panelworks.plans.silver import parse_latest_documents
from panelworks.sources.tables import Inputs
from tests.support import assert_same_rows, make_feed_row, make_snapshot_rows, run_stamp


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table written during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_latest_snapshot_filter_is_pushed_down_and_retains_stale_feeds(spark, inputs):
    feed_days = [("stale", 1), ("fresh", 1), ("fresh", 2), ("fresh", 3)]
    input_dir = inputs(
        bronze_records=[
            row
            for name, day in feed_days
            for row in make_snapshot_rows(name, day, ("Kenya", "2000", "1"))
        ]
    )
    latest_df = get_latest_snapshot_records(
        Inputs(spark, input_dir).table("bronze_records")
    )
    (pushed_ids,) = re.findall(
        r"bronze_records.*PushedFilters: .*?In\(snapshot_id, \[(.*?)\]",
        get_executed_plan(latest_df),
    )
    assert sorted(pushed_ids.split(",")) == [run_stamp(1), run_stamp(3)]
    assert_same_rows(
        latest_df.select("dataset_name", "snapshot_id"),
        [("stale", run_stamp(1)), ("fresh", run_stamp(3))],
    )


def test_document_bodies_are_filtered_before_shuffle(spark, awkward_dir):
    tables = Inputs(spark, awkward_dir)
    plan = get_executed_plan(
        parse_latest_documents(tables.table("feeds"), tables.table("envelopes"))
    )
    assert re.search(
        r"Exchange hashpartitioning\(file_name.*\n.*Filter .*getbit.*\n.*FileScan .*body",
        plan,
    )


def test_each_clean_series_uses_partition_pruning(spark, inputs, written_plans):
    raw_rows = [
        ("Kenya", "2000", "1"),
        ("Kenya", "2000", "1"),
        (None, "2000", "2"),
        ("Mali", None, "3"),
    ]
    published_df = lake_publish(
        spark,
        inputs(
            feeds=[make_feed_row("a")],
            bronze_records=make_snapshot_rows("a", 1, *raw_rows),
        ),
    )
    assert re.findall(
        r"PartitionFilters: [^]]*measure#\d+ = (\w+)", "".join(written_plans)
    ) == list(CLEAN_SERIES)
    series_df = published_df.filter("table_name != 'features'").select(
        "table_name", "country", "deaths"
    )
    assert_same_rows(
        series_df,
        [("deaths", "Kenya", 1.0), ("deaths", "Kenya", 1.0), ("deaths", "", 2.0)],
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
