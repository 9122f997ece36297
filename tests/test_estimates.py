"""Tests comparing approximate aggregations with exact results."""

import bisect
from collections import Counter, defaultdict

import pytest

from panelworks.history.summaries import approx_history_summary, frequent_entities
from panelworks.reports.regional import approx_rate_quantiles
from panelworks.sql_definitions import load_sql
from tests.support import (
    assert_same_rows,
    sample_folder,
    make_snapshot_rows,
    run_duckdb_query,
    run_stamp,
)


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_folder(request.param)


def test_history_estimates_are_within_five_percent(spark, folder):
    records = run_duckdb_query(
        "SELECT snapshot_id, dataset_name, entity, raw_year FROM bronze_records", folder
    )[1]

    def count_distinct(rows):
        return [
            len({row[2] for row in rows} - {None}),
            len({row[1:] for row in rows if None not in row}),
        ]

    summary = approx_history_summary(spark, folder).collect()
    assert {row.snapshot_id: row.records for row in summary} == Counter(
        record[0] for record in records
    )
    for snapshot_id, _, *estimates in summary:
        exact = count_distinct(
            [r for r in records if r[0] == snapshot_id]
        ) + count_distinct([r for r in records if r[0] <= snapshot_id])
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_reuses_stored_sketches_for_snapshots_missing_from_input(spark, inputs, lake):
    first_snapshot = make_snapshot_rows(
        "a", 1, ("Kenya", "2000", "1"), ("", "2000", "1"), (None, "2000", "1")
    )
    approx_history_summary(spark, inputs(bronze_records=first_snapshot), lake.root)
    second_snapshot = make_snapshot_rows(
        "a", 2, ("Kenya", "2000", "1"), ("Mali", None, "1")
    )
    summary_df = approx_history_summary(
        spark, inputs(bronze_records=second_snapshot), lake.root
    )
    assert_same_rows(
        summary_df, [(run_stamp(1), 3, 2, 2, 2, 2), (run_stamp(2), 2, 2, 1, 3, 2)]
    )


def test_frequent_entities_returns_exact_counts(spark, folder):
    counts = Counter(
        (entity or "").strip()
        for (entity,) in run_duckdb_query("SELECT entity FROM bronze_records", folder)[
            1
        ]
    )
    expected = [
        (name, count)
        for name, count in counts.items()
        if count >= 0.005 * counts.total()
    ]
    assert 0 < len(expected) < len(counts)
    assert_same_rows(frequent_entities(spark, folder, share=0.005), expected)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    finite_values_sql = f"SELECT measure, who_region, year, value FROM ({load_sql('region_lookup')}) WHERE isfinite(value)"
    for *key, value in sorted(run_duckdb_query(finite_values_sql, folder)[1]):
        groups[tuple(key)].append(value)

    rows = approx_rate_quantiles(spark, folder).collect()
    assert {row[:3]: row.value_count for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        values, tolerance = groups[row[:3]], 0.005 * row.value_count + 1
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
