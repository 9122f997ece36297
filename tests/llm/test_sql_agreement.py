import pytest

from panelworks.llm import queries
from panelworks.sql_definitions import load_sql
from tests.support import assert_same_rows, sample_folder, run_duckdb_query


@pytest.mark.parametrize(
    "name", ["archived_pages", "benchmark_contamination", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, name):
    folder = sample_folder("sf0.01")
    result_df = getattr(queries, name)(spark, folder)
    columns, expected = run_duckdb_query(load_sql(name), folder)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
