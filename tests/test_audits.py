"""Test the daily run audits against hand-computed expected results."""

import pytest

from panelworks.catalog import JOBS
from tests.support import (
    assert_same_rows,
    make_feed_row,
    run_timestamp,
    make_response_rows,
    make_snapshot_rows,
    run_stamp,
    write_inputs,
)


def key(dataset_name: str, day: int) -> str:
    return f"bronze/malaria/{dataset_name}_{run_stamp(day)}.json"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job against a sample ingestion history.

    Feed a fails on days 2 and 3, and its first object is re-uploaded later.
    Feed b has a missing upload, followed by a failed fetch.
    """
    folder = write_inputs(
        tmp_path_factory.mktemp("runs"),
        feeds=[make_feed_row("a"), make_feed_row("b"), make_feed_row("never")],
        fetches=[
            (1, "a", run_stamp(1), run_timestamp(1), 200),
            (2, "b", run_stamp(1), run_timestamp(1, 30), 304),
            (3, "a", run_stamp(2), run_timestamp(2), 400),
            (4, "a", run_stamp(3), run_timestamp(3), None),
            (5, "a", run_stamp(4), run_timestamp(4), 200),
            (6, "b", run_stamp(4), run_timestamp(4, 60), 503),
        ],
        bronze_objects=[
            (key("a", 1), run_timestamp(5), 10),
            (key("a", 2), run_timestamp(3), 0),
            (key("a", 4), run_timestamp(4, 1), 40),
        ],
    )
    return lambda job_name: JOBS[job_name](spark, folder)


def test_landing_audit(run):
    expected = [
        (key("a", 1), "verified", 1, run_timestamp(5), 10),
        (key("a", 2), "unexpected", None, run_timestamp(3), 0),
        (key("a", 4), "verified", 5, run_timestamp(4, 1), 40),
        (key("b", 1), "missing", 2, None, None),
    ]
    assert_same_rows(run("landing_audit"), expected)


def test_reuploaded_snapshot_becomes_latest(run):
    expected = [
        ("a", 3, key("a", 1), run_timestamp(5), 10),
        ("b", 0, None, None, None),
        ("never", 0, None, None, None),
    ]
    assert_same_rows(run("latest_snapshot"), expected)


def test_run_summary_ignores_objects_from_failed_fetches(run):
    expected = [
        (run_stamp(1), 2, 2, 1, [], ["b"], False, False),
        (run_stamp(2), 1, 0, 0, ["a"], [], True, False),
        (run_stamp(3), 1, 0, 0, ["a"], [], True, False),
        (run_stamp(4), 2, 1, 1, ["b"], [], False, True),
    ]
    assert_same_rows(run("ingest_run_summary"), expected)


def test_freshness_is_relative_to_latest_fetch_across_feeds(run):
    expected = [
        ("a", 4, 2, run_stamp(4), run_timestamp(4), 1.0, 0),
        ("b", 2, 1, run_stamp(1), run_timestamp(1, 30), 72.5, 3),
        ("never", 0, 0, None, None, None, 4),
    ]
    assert_same_rows(run("feed_freshness"), expected)


def test_outages(run):
    expected = [
        ("a", run_stamp(2), run_stamp(3), 2, 1, run_timestamp(2), run_timestamp(4)),
        ("b", run_stamp(4), run_stamp(4), 1, 0, run_timestamp(4, 60), None),
    ]
    assert_same_rows(run("fetch_outages"), expected)


def test_object_is_visible_from_upload_time_inclusive(run):
    visible_df = run("snapshot_visible_at_run").filter("dataset_name = 'a'")
    expected = [
        (run_stamp(1), 0, None),
        (run_stamp(2), 0, None),
        (run_stamp(3), 1, key("a", 2)),
        (run_stamp(4), 1, key("a", 2)),
    ]
    assert_same_rows(
        visible_df.select("snapshot_id", "visible_objects", "object_key"), expected
    )


def test_schema_drift_detects_spelling_layout_and_column_changes(spark, inputs):
    headers = [
        "Entity,Year",
        '"Entity", Year',
        "ENTITY,Year",
        "Year,ENTITY",
        "Year,New Name",
    ]
    folder = inputs(
        fetches=[
            (day, "a", run_stamp(day), run_timestamp(day), 200) for day in range(1, 6)
        ],
        feed_lines=[
            row
            for day, header in enumerate(headers, start=1)
            for row in make_response_rows(day, header)
        ],
    )
    expected = [
        ("a", run_stamp(3), run_stamp(2), "spelling", [], []),
        ("a", run_stamp(4), run_stamp(3), "layout", [], []),
        ("a", run_stamp(5), run_stamp(4), "columns", ["new_name"], ["entity"]),
    ]
    assert_same_rows(JOBS["schema_drift"](spark, folder), expected)


def test_record_failing_two_checks_is_counted_as_dropped_once(spark, inputs):
    records = [
        (" World", "2001.0", "inf"),
        (None, "2001", "1"),
        ("World", "2001.5", "1"),
        ("Kenya", "n/a", "1,204"),
    ]
    folder = inputs(
        bronze_records=make_snapshot_rows("a", 1, *records),
        aggregate_names=[("World",)],
    )
    assert_same_rows(
        JOBS["cleaning_row_counts"](spark, folder),
        [("a", run_stamp(1), 4, 2, 1, 2, 2, 1)],
    )


def test_volume_alert_is_not_triggered_at_exactly_80_percent(spark, inputs):
    row_counts = {1: 5, 2: 4, 4: 3}
    records = [
        row
        for day, count in row_counts.items()
        for row in make_snapshot_rows("a", day, *[("Kenya", "2000", "1")] * count)
    ]
    expected = [
        ("a", run_stamp(1), 5, 1, None, False),
        ("a", run_stamp(2), 4, 1, 5.0, False),
        ("a", run_stamp(4), 3, 1, 4.5, True),
    ]
    assert_same_rows(
        JOBS["snapshot_volume_alerts"](spark, inputs(bronze_records=records)), expected
    )
