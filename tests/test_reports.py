"""Tests for series reports and data quality checks, using hand-calculated expected results."""

import pytest

from panelworks.catalog import JOBS
from panelworks.presets import DEATHS
from tests.support import INF, NAN, assert_same_rows

# A country with two provinces; the northern province has two districts.
PLACES = [
    ("Land", None, "country", None, "AFRO"),
    ("North", None, "province", "Land", "AFRO"),
    ("South", None, "province", "Land", None),
    ("Hill", None, "district", "North", "AFRO"),
    ("Lake", None, "district", "North", "AFRO"),
]
DEATHS_BY_PLACE = [
    ("Land", 2000, 100.0),
    ("North", 2000, 30.0),
    ("South", 2000, 20.0),
    ("Hill", 2000, 0.0),
]


@pytest.fixture
def run(spark, inputs):
    return lambda job, **tables: JOBS[job](spark, inputs(**tables))


def series(country: str, first_year: int, *values: float | None) -> list[tuple]:
    return [
        (country, year, value) for year, value in enumerate(values, start=first_year)
    ]


def make_country_rows(*names: str) -> list[tuple]:
    return [(name, None, "country", None, "AFRO") for name in names]


def test_rollup_aggregates_each_admin_level_by_region_and_overall(run):
    rates = [*series("North", 1999, 5.0, 4.0), *series("South", 1999, 2.0, 2.0)]
    totals_df = run(
        "region_year_rollup",
        places=PLACES,
        deaths_series=DEATHS_BY_PLACE,
        death_rate_series=rates,
    )
    expected = [
        ("province", "AFRO", 2000, False, 1, 30.0, 4.0, None, 1),
        ("province", "OTHER", 2000, False, 1, 20.0, 2.0, None, 0),
        ("province", "ALL", 2000, True, 2, 50.0, 3.0, None, 1),
    ]
    assert_same_rows(
        totals_df.filter("admin_level = 'province' and year = 2000"), expected
    )


def test_parent_values_are_reconciled_with_child_totals(run):
    expected = [
        ("Land", 2000, 2, 2, 50.0, 100.0, "mismatch"),
        ("North", 2000, 2, 1, 0.0, 30.0, "incomplete"),
    ]
    assert_same_rows(
        run(
            "parent_child_reconciliation", places=PLACES, deaths_series=DEATHS_BY_PLACE
        ),
        expected,
    )


def test_hierarchy_rollup_sums_only_leaf_nodes(run):
    expected = [
        ("Land", 3, 2, 20.0),
        ("North", 2, 1, 0.0),
        ("South", 1, 1, 20.0),
        ("Hill", 1, 1, 0.0),
    ]
    assert_same_rows(
        run("hierarchy_rollup", places=PLACES, deaths_series=DEATHS_BY_PLACE).drop(
            "year"
        ),
        expected,
    )


def test_top_down_allocation_handles_all_zero_children(run):
    allocated_df = run(
        "top_down_allocation",
        places=PLACES,
        deaths_series=[*DEATHS_BY_PLACE, ("Lake", 2000, 0.0)],
    )
    expected = [
        ("Land", 0, 100.0),
        ("North", 1, 60.0),
        ("South", 1, 40.0),
        ("Hill", 2, 30.0),
        ("Lake", 2, 30.0),
    ]
    assert_same_rows(
        allocated_df.select("country", "depth", "adjusted_deaths"), expected
    )


def test_burden_ranking_breaks_ties_by_name_and_excludes_aggregates(run):
    deaths = [
        *series("B", 2000, 5.0, 3.0),
        *series("A", 2000, 5.0, 1.0),
        *series("World", 2000, 10.0, 4.0),
    ]
    places = make_country_rows("A", "B", "World")
    ranked_df = run(
        "top_burden_places",
        places=places,
        aggregate_names=[("World",)],
        deaths_series=deaths,
    )
    expected = [
        (2000, 1, "A", 5.0, 0.5, None),
        (2000, 2, "B", 5.0, 0.5, None),
        (2001, 1, "B", 3.0, 0.75, 2),
        (2001, 2, "A", 1.0, 0.25, 1),
    ]
    assert_same_rows(ranked_df.drop("admin_level", "who_region"), expected)


def test_concentration_share_thresholds_are_inclusive(run):
    deaths = [("A", 2000, 5.0), ("B", 2000, 3.0), ("C", 2000, 2.0), ("D", 2000, 0.0)]
    # The six pairwise absolute differences are 2, 3, 5, 1, 3 and 2.
    expected = [("country", 2000, 4, 10.0, 1, 2, 16 / 40)]
    assert_same_rows(
        run(
            "burden_concentration",
            places=make_country_rows(*"ABCD"),
            deaths_series=deaths,
        ),
        expected,
    )


def test_unchanged_rate_or_missing_year_ends_streak(run):
    rates = series("A", 2000, 9.0, 8.0, 7.0, 7.0, 6.0, None, 5.0, 4.0)
    expected = [
        (2001, 2002, 2, 9.0, 7.0, False),
        (2004, 2004, 1, 7.0, 6.0, False),
        (2007, 2007, 1, 5.0, 4.0, True),
    ]
    assert_same_rows(
        run("improvement_streaks", death_rate_series=rates).drop("country"), expected
    )


def test_baseline_progress_uses_compound_rate_and_same_year_world_benchmark(run):
    deaths = [
        *series("A", 2015, 100.0, 90.0, 25.0),
        *series("World", 2015, 200.0, 190.0, 180.0, 20.0),
    ]
    progress_df = run(
        "baseline_progress", deaths_series=[*deaths, *series("Free", 2015, 0.0, 1.0)]
    )
    assert_same_rows(
        progress_df.filter("country != 'World'"),
        [(DEATHS, "A", 100.0, 2017, 25.0, -75.0, -50.0, -10.0)],
    )


def test_band_transitions_use_inclusive_lower_bounds_and_skip_gaps(run):
    transitions_df = run(
        "incidence_band_transitions",
        incidence_series=series("A", 2000, 10.0, 99.0, 1.0, 0.0, -99.0, 100.0),
    )
    assert_same_rows(
        transitions_df,
        [("OTHER", 3, 3, 1, 0.5), ("OTHER", 3, 2, 1, 0.5), ("OTHER", 2, 0, 1, 1.0)],
    )


def test_duplicate_keys_fan_out_and_only_distinct_numbers_conflict(run):
    deaths = [
        ("A", 2000, 1.0),
        ("A", 2000, 1.0),
        ("A", 2000, NAN),
        ("B", 2000, 1.0),
        ("C", 2000, 1.0),
    ]
    rates = [("A", 2000, 2.0), ("A", 2000, None), ("B", 2000, 2.0), ("B", 2000, INF)]
    expected = [("A", 2000, 3, 2, 0, 6, False), ("B", 2000, 1, 2, 0, 2, True)]
    assert_same_rows(
        run("join_fanout_report", deaths_series=deaths, death_rate_series=rates),
        expected,
    )


def test_series_gaps_exclude_leading_and_trailing_nulls(run):
    deaths = series("A", 2000, None, 1.0, NAN, None, -99.0, INF, None)
    assert_same_rows(
        run("series_gaps", deaths_series=deaths), [(DEATHS, "A", 2002, 2003, 2)]
    )


def test_gap_of_any_length_is_linearly_interpolated(run):
    interpolated_df = run(
        "gap_interpolation", deaths_series=[("A", 2000, 1.0), ("A", 22_001, 40_003.0)]
    )
    expected = [
        (2000 + offset, offset, 1.0, 1.0 + 2 * offset) for offset in range(20_001)
    ]
    assert_same_rows(
        interpolated_df.drop("measure", "country"),
        [*expected, (22_001, 0, 40_003.0, 40_003.0)],
    )


def test_calendar_lags_are_null_for_missing_years(run):
    lagged_df = run(
        "calendar_lag_features", deaths_series=series("A", 2000, 6.0, None, 0.0, 2.0)
    )
    expected = [
        (2000, 6.0, None, None, None, None, None),
        (2002, 0.0, None, 6.0, None, 6.0, None),
        (2003, 2.0, 0.0, None, 6.0, 3.0, INF),
    ]
    assert_same_rows(lagged_df.drop("measure", "country"), expected)


def test_unit_error_is_flagged_as_outlier_in_five_year_series(run):
    deaths = [
        *series("A", 2000, 10.0, 11.0, 12.0, 13.0, 1012.0),
        *series("Short", 2000, 1.0, 2.0, 3.0, 900.0),
    ]
    assert_same_rows(
        run("series_outliers", deaths_series=deaths),
        [(DEATHS, "A", 2004, 1012.0, 12.0, 1.0, 674.5)],
    )


def test_doubled_implied_population_is_flagged_as_break(run):
    deaths = series("A", 2000, 10.0, 11.0, 11.0)
    rates = series("A", 2000, 1.0, 1.0, 0.5)
    breaks_df = run(
        "implied_population_breaks", deaths_series=deaths, death_rate_series=rates
    )
    assert_same_rows(breaks_df, [("A", 2002, 2_200_000.0, 1_100_000.0, 2.0)])
