"""Check that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from panelworks.catalog import JOBS
from panelworks.sql_definitions import load_sql
from panelworks.streaming.features import RATE_FEATURES, stream_rate_features
from panelworks.streaming.landing import FILE_QUARANTINE, stream_bronze_landing
from panelworks.streaming.records import stream_silver_refresh
from panelworks.streaming.runner import TriggerConfig
from tests.awkward_tables import TABLES
from tests.support import (
    append_input_rows,
    assert_same_rows,
    document,
    make_feed_row,
    run_timestamp,
    make_snapshot_rows,
    run_duckdb_query,
    run_stamp,
)

STREAMED_TABLES = {
    "stream_bronze_landing": ["envelopes"],
    "stream_latest_snapshot": ["bronze_objects"],
    "stream_landing_match": ["fetches", "bronze_objects"],
    "stream_silver_refresh": ["bronze_records"],
    "stream_daily_quality": ["bronze_records"],
    "stream_revised_values": ["bronze_records"],
    "stream_rate_features": ["death_rate_series"],
}


def delete_last_commit(lake):
    """Delete the last checkpoint commit to simulate a crash between write and commit, so the batch is replayed."""
    (commits_dir,) = Path(lake.path("checkpoints")).glob("*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_stream_matches_sql_after_restart_and_batch_replay(
    spark, inputs, lake, name
):
    shuffled_tables = {
        table: random.Random(5).sample(TABLES[table], len(TABLES[table]))
        for table in STREAMED_TABLES[name]
    }
    input_dir = inputs(
        **{**TABLES, **{table: rows[0::3] for table, rows in shuffled_tables.items()}}
    )
    JOBS[name](spark, input_dir, lake.root)
    delete_last_commit(lake)

    for table, rows in shuffled_tables.items():
        append_input_rows(input_dir, table, rows[1::3])
        append_input_rows(input_dir, table, rows[2::3])
    result_df = JOBS[name](
        spark, input_dir, lake.root, TriggerConfig(files_per_batch=1)
    )
    assert_same_rows(result_df, run_duckdb_query(load_sql(name), input_dir)[1])


def test_late_snapshot_does_not_overwrite_newer_snapshot_with_no_valid_records(
    spark, inputs, lake
):
    input_dir = inputs(
        feeds=[make_feed_row("a")],
        bronze_records=make_snapshot_rows("a", 1, ("Kenya", "2000", "1")),
    )
    assert stream_silver_refresh(spark, input_dir, lake.root).count() == 1
    for day, value in ((3, "n/a"), (2, "2")):
        append_input_rows(
            input_dir,
            "bronze_records",
            make_snapshot_rows("a", day, ("Kenya", "2000", value)),
        )
        assert stream_silver_refresh(spark, input_dir, lake.root).count() == 0


def test_interval_trigger_processes_late_data_until_stopped(spark, inputs, lake):
    input_dir = inputs(death_rate_series=[("Kenya", 2002, 4.0)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_rate_features,
            spark,
            input_dir,
            lake.root,
            TriggerConfig(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                assert_same_rows(
                    lake.table(RATE_FEATURES).read().select("year", "improving"),
                    [(2002, 0)],
                )
                append_input_rows(
                    input_dir, "death_rate_series", [("Kenya", 2001, 8.0)]
                )
                # An in-flight file listing may have missed the new file, so the first call can return early.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(
        future.result().select("year", "improving"), [(2001, 0), (2002, 1)]
    )


def test_invalid_files_are_quarantined_intact(spark, inputs, lake):
    # The truncated body is synthetic test data.
    valid_body = document(["v"], ("1",))
    files = {
        f"a_{run_stamp(1)}.json": valid_body,
        f"a_{run_stamp(2)}.json": valid_body[:20],
        "stray.json": valid_body,
    }
    input_dir = inputs(
        envelopes=[(name, run_timestamp(1), body) for name, body in files.items()]
    )
    stream_bronze_landing(spark, input_dir, lake.root)
    assert_same_rows(
        lake.table(FILE_QUARANTINE).read().drop("last_modified"),
        [
            (f"a_{run_stamp(2)}.json", "unreadable", valid_body[:20]),
            ("stray.json", "bad_name", valid_body),
        ],
    )
