"""Tests for snapshot history jobs against hand-computed results."""

import pytest

from panelworks.catalog import JOBS
from tests.support import assert_same_rows, make_snapshot_rows, run_stamp, write_inputs


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job by name on a fixed snapshot history.

    Kenya's value is reformatted, removed, restored and revised. Mali's is added in the last snapshot.
    """
    records = [
        *make_snapshot_rows("a", 1, ("Kenya", "2000", "4")),
        *make_snapshot_rows(
            "a", 2, ("Kenya", "2000", "9"), (" Kenya", "2000.0", "4.0")
        ),
        *make_snapshot_rows("a", 3, ("Kenya", "2000", "n/a")),
        *make_snapshot_rows("a", 4, ("Kenya", "2000", "4")),
        *make_snapshot_rows("a", 5, ("Kenya", "2000", "4")),
        *make_snapshot_rows("a", 7, ("Kenya", "2000", "5"), ("Mali", "2000", "0")),
    ]
    input_dir = write_inputs(tmp_path_factory.mktemp("history"), bronze_records=records)
    return lambda job: JOBS[job](spark, input_dir)


def test_snapshot_diff_ignores_formatting_changes(run):
    expected = [
        ("a", run_stamp(3), "Kenya", 2000, run_stamp(2), "removed", 4.0, None),
        ("a", run_stamp(4), "Kenya", 2000, run_stamp(3), "added", None, 4.0),
        ("a", run_stamp(7), "Kenya", 2000, run_stamp(5), "revised", 4.0, 5.0),
        ("a", run_stamp(7), "Mali", 2000, run_stamp(5), "added", None, 0.0),
    ]
    assert_same_rows(run("snapshot_diff"), expected)


def test_removal_closes_version_even_if_value_is_restored(run):
    expected = [
        ("a", "Kenya", 2000, 1, 4.0, run_stamp(1), run_stamp(3), 2),
        ("a", "Kenya", 2000, 2, 4.0, run_stamp(4), run_stamp(7), 2),
        ("a", "Kenya", 2000, 3, 5.0, run_stamp(7), None, 1),
        ("a", "Mali", 2000, 1, 0.0, run_stamp(7), None, 1),
    ]
    assert_same_rows(run("value_history"), expected)


def test_duplicate_snapshot_references_first_occurrence(run):
    duplicates_df = run("unchanged_snapshots").filter(
        "first_equal_snapshot_id != snapshot_id or same_as_previous"
    )
    assert_same_rows(
        duplicates_df,
        [
            ("a", run_stamp(4), 1, run_stamp(1), False),
            ("a", run_stamp(5), 1, run_stamp(1), True),
        ],
    )


def test_revision_summary_compares_first_and_latest_values(run):
    expected = [("Kenya", 6, 1, 1, 1, 25.0, 25.0), ("Mali", 1, 1, 1, 0, None, None)]
    assert_same_rows(run("entity_revision_summary"), expected)
