"""Check that each job with a SQL definition matches the result of that query in DuckDB."""

import pytest

from panelworks.catalog import JOBS
from panelworks.sql_definitions import has_sql, load_sql
from tests.support import assert_same_rows, sample_folder, run_duckdb_query

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


def assert_matches_sql(spark, job_name, input_dir):
    result_df = JOBS[job_name](spark, input_dir)
    columns, expected = run_duckdb_query(load_sql(job_name), input_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
    return expected


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name):
    assert_matches_sql(spark, name, sample_folder("sf0.001"))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "gold_features",
            "indicator_features",
            "entity_revision_summary",
            "feature_drift",
            "burden_concentration",
        ),
    ],
)
def test_matches_sql_with_large_input_plans(spark, awkward_dir, as_if_huge, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["stream_daily_quality", "envelope_validation", "coerce_period"]
)
def test_matches_sql_in_non_utc_time_zone_with_ansi_disabled(
    spark, awkward_dir, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ansi.enabled": False,
        }
    )
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["transform_run", "panel_summary", "gold_column_profile"]
)
def test_matches_sql_on_empty_tables(spark, inputs, name):
    assert_matches_sql(spark, name, inputs())
