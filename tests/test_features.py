"""Tests for the feature table's values, query plan, and publish and refresh jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelworks.errors import MissingColumnsError
from panelworks.history.vintages import gold_vintages
from panelworks.operators.features import build_features, build_panel_features
from panelworks.plans.daily import daily_refresh
from panelworks.plans.gold import FEATURE_SUMMARY, FEATURES, gold_features
from panelworks.plans.incremental import gold_incremental_refresh
from panelworks.plans.silver import CLEANING_REPORT
from panelworks.presets import PanelSpec
from panelworks.sources.tables import Inputs
from panelworks.sql_definitions import load_sql
from panelworks.steps.panel import sort_panel
from tests.support import (
    INF,
    assert_same_rows,
    make_feed_row,
    run_timestamp,
    make_response_rows,
    sample_folder,
    make_snapshot_rows,
    run_duckdb_query,
    run_stamp,
)

# Columns: country, year, deaths, death rate, incidence. None means the row is absent from that series.
PANEL = [
    ("Iceland", 2000, 0.0, 0.0, None),
    ("Iceland", 2001, 0.0, 0.0, None),
    ("Iceland", 2002, 5.0, 0.5, None),
    ("Iceland", 2003, 0.0, 0.0, None),
    ("Kenya", 2000, 100.0, 10.0, None),
    ("Kenya", 2001, 80.0, 8.0, 50.0),
    ("Kenya", 2003, 40.0, 9.0, None),
    ("Kenya", 2004, None, None, 30.0),
    ("Kenya", 2005, 10.0, 1.0, None),
    ("World", 2000, None, 20.0, 70.0),
]


def test_features_match_hand_computed_values(spark, inputs):
    series_tables = {
        name: [(*row[:2], row[idx]) for row in PANEL if row[idx] is not None]
        for idx, name in enumerate(
            ("deaths_series", "death_rate_series", "incidence_series"), start=2
        )
    }
    input_dir = inputs(
        **series_tables,
        places=[("Kenya", None, None, None, "AFRO")],
        aggregate_names=[("World",)],
    )
    features_df = gold_features(spark, input_dir)
    assert len(features_df.columns) == 22
    deaths_cols = (
        f"deaths_{name}" for name in ("lag1", "lag2", "lag3", "rolling3", "yoy_pct")
    )
    other_cols = ("is_aggregate_region", "who_region", "year_normalized", "improving")
    assert_same_rows(
        features_df.select("country", "year", *deaths_cols, *other_cols),
        [
            ("Iceland", 2000, None, None, None, None, None, False, "OTHER", 0.0, 0),
            ("Iceland", 2001, 0.0, None, None, 0.0, None, False, "OTHER", 0.2, 0),
            ("Iceland", 2002, 0.0, 0.0, None, 0.0, INF, False, "OTHER", 0.4, 0),
            ("Iceland", 2003, 5.0, 0.0, 0.0, 5 / 3, -100.0, False, "OTHER", 0.6, 1),
            ("Kenya", 2000, None, None, None, None, None, False, "AFRO", 0.0, 0),
            ("Kenya", 2001, 100.0, None, None, 100.0, -20.0, False, "AFRO", 0.2, 1),
            ("Kenya", 2003, 80.0, 100.0, None, 90.0, -50.0, False, "AFRO", 0.6, 0),
            ("Kenya", 2004, 40.0, 80.0, 100.0, 220 / 3, None, False, "AFRO", 0.8, 0),
            ("Kenya", 2005, None, 40.0, 80.0, 60.0, None, False, "AFRO", 1.0, 0),
            ("World", 2000, None, None, None, None, None, True, "OTHER", 0.0, 0),
        ],
    )


def test_build_panel_features_supports_custom_spec(spark):
    spec = PanelSpec(
        ("sales", "visits"),
        ("sales",),
        ("sales",),
        "sales",
        entity="shop",
        period="week",
        depth=2,
    )
    rows = [
        *(("s", week, "sales", sales) for week, sales in enumerate([4.0, 8.0, 2.0])),
        ("s", 9, "other", 1.0),
    ]
    series_df = spark.createDataFrame(
        rows, "shop string, week bigint, measure string, value double"
    )
    last_week_df = build_panel_features(series_df, spec).filter("week = 2")
    assert_same_rows(
        last_week_df.select(
            "visits",
            "sales_lag2",
            "sales_rolling2",
            "sales_yoy_pct",
            "week_normalized",
            "improving",
        ),
        [(None, 4.0, 6.0, -75.0, 1.0, 1)],
    )


def test_spec_requires_trended_measures_to_be_lagged():
    with pytest.raises(ValueError):
        PanelSpec(measures=("a", "b"), lagged=("a",), trended=("b",), target="b")


def test_join_window_and_sort_share_one_shuffle(spark, capsys):
    tables = Inputs(spark, sample_folder("sf0.001"))
    features_df = build_features(
        tables.series(), tables.table("places"), tables.table("aggregate_names")
    )
    features_df.orderBy("country", "year").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange rangepartitioning") == plan.count("Window [") == 1
    assert "hashpartitioning" not in plan
    assert "Python" not in plan


def test_feature_table_is_sorted_across_files(spark, lake, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    gold_features(spark, sample_folder("sf0.001"), lake.root)
    files = sorted(Path(lake.path(FEATURES.name)).glob("*.parquet"))
    keys = [
        (row["country"], row["year"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert keys == sorted(keys)


def test_missing_columns_error_includes_table_name(spark, tmp_path):
    spark.range(1).toDF("year").write.parquet(str(tmp_path / "deaths_series.parquet"))
    with pytest.raises(
        MissingColumnsError, match="deaths_series lacks the columns: country, deaths"
    ):
        gold_features(spark, str(tmp_path))


def test_daily_refresh_falls_back_to_earlier_snapshot_and_is_idempotent(
    spark, inputs, lake
):
    def make_daily_inputs(day, feed_b_status):
        run_fields = run_stamp(day), run_timestamp(day)
        return inputs(
            feeds=[make_feed_row("a"), make_feed_row("b", "death_rate_per_100k")],
            fetches=[(1, "a", *run_fields, 200), (2, "b", *run_fields, feed_b_status)],
            feed_lines=[
                row
                for fetch_id in (1, 2)
                for row in make_response_rows(
                    fetch_id, "entity,year,v", f"Kenya,2000,{day}"
                )
            ],
        )

    daily_refresh(spark, make_daily_inputs(1, 200), lake.root)
    second_day_dir = make_daily_inputs(2, 503)
    for _ in range(2):
        features_df = daily_refresh(spark, second_day_dir, lake.root)
        assert_same_rows(
            features_df.select("deaths", "death_rate_per_100k", "incidence_per_1000"),
            [(2.0, 1.0, None)],
        )
    source_snapshots_df = (
        lake.table(CLEANING_REPORT).read().select("dataset_name", "snapshot_id")
    )
    assert_same_rows(source_snapshots_df, [("a", run_stamp(2)), ("b", run_stamp(1))])
    assert_same_rows(lake.table(FEATURE_SUMMARY).read(), [(1, 22, 1, 2000, 2000)])


def test_incremental_refresh_patches_published_table(spark, inputs, lake):
    unchanged_rows = [("Steady", "2000", "1"), ("Steady", "2005", "2")]
    input_dir = inputs(
        feeds=[make_feed_row("a")],
        bronze_records=[
            *make_snapshot_rows(
                "a", 1, *unchanged_rows, ("Gone", "2001", "1"), ("Doubled", "2001", "1")
            ),
            *make_snapshot_rows(
                "a",
                2,
                *unchanged_rows,
                ("New", "2001", "1"),
                ("Doubled", "2001", "1"),
                ("Doubled", "2001", "1"),
            ),
        ],
    )
    expected = run_duckdb_query(load_sql("gold_incremental_refresh"), input_dir)[1]
    assert_same_rows(gold_incremental_refresh(spark, input_dir, lake.root), expected)
    assert lake.table(FEATURES).last_version().kind == "patch"
    parquet_rows = pq.read_table(lake.path(FEATURES.name)).to_pylist()
    assert_same_rows(
        [tuple(row.values()) for row in parquet_rows], [row[:-1] for row in expected]
    )
    assert_same_rows(
        gold_incremental_refresh(spark, input_dir, lake.root),
        [(*row[:-1], False) for row in expected],
    )

    gold_features(spark, inputs(deaths_series=[("Foreign", 2000, 1.0)]), lake.root)
    assert_same_rows(gold_incremental_refresh(spark, input_dir, lake.root), expected)


def test_as_of_overwrites_only_selected_vintage(spark, inputs, lake):
    def make_history_inputs(value):
        records = [
            row
            for day in (1, 2)
            for row in make_snapshot_rows("a", day, ("Kenya", "2000", value))
        ]
        return inputs(feeds=[make_feed_row("a")], bronze_records=records)

    gold_vintages(spark, make_history_inputs("1"), lake.root)
    vintages_df = gold_vintages(
        spark, make_history_inputs("2"), lake.root, as_of=run_stamp(2)
    )
    assert_same_rows(
        vintages_df.select("as_of", "deaths"),
        [(run_stamp(1), 1.0), (run_stamp(2), 2.0)],
    )


def test_new_lookup_entry_rewrites_only_affected_file(spark, inputs, lake, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        (f"place{idx:02d}", str(year), "1")
        for idx in range(40)
        for year in (2000, 2001)
    ]
    tables = {
        "feeds": [make_feed_row("a")],
        "bronze_records": make_snapshot_rows("a", 1, *rows),
    }
    gold_incremental_refresh(spark, inputs(**tables), lake.root)
    original_files = set(Path(lake.path(FEATURES.name)).glob("*.parquet"))

    updated_input_dir = inputs(
        **tables, places=[("place07", None, "country", None, "AFRO")]
    )
    features_df = gold_incremental_refresh(spark, updated_input_dir, lake.root)
    changed_df = features_df.filter("refreshed or who_region != 'OTHER'").select(
        "country", "who_region", "refreshed"
    )
    assert_same_rows(changed_df, [("place07", "AFRO", True)] * 2)
    assert pq.read_table(lake.path(FEATURES.name)).num_rows == len(rows)
    assert (
        len(original_files) > 4
        and sum(not file.exists() for file in original_files) == 1
    )


def test_sort_panel_returns_sorted_rows(spark, inputs):
    rows = [
        ("b", 2001, 1.0),
        ("a", 2010, 2.0),
        ("É", 1990, 3.0),
        ("b", 2000, 5.0),
        ("B", 2020, 4.0),
        ("b", 2000, 0.0),
    ]
    assert [
        tuple(row[:3])
        for row in sort_panel(spark, inputs(deaths_series=rows)).collect()
    ] == sorted(rows)
