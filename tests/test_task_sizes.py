"""Check that the work per task does not depend on the number of rows per byte in the input files."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from panelworks.forecasting.attribution import FEATURES, forecast_attribution
from panelworks.functions.delimited import plain_fields
from panelworks.functions.text import WHITE_SPACE
from panelworks.history.reclean import RECLEANED_HISTORY, history_reclean
from panelworks.history.revisions import (
    entity_revision_summary,
    snapshot_diff,
    value_history,
)
from panelworks.history.vintages import VINTAGES, gold_vintages
from panelworks.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    POSITION_BUCKET_ROWS,
    TASK_ROWS_SETTING,
    repartition_by_row_count,
)
from panelworks.streaming.records import stream_revised_values
from tests.support import (
    assert_same_rows,
    make_feed_row,
    run_timestamp,
    make_snapshot_rows,
    run_stamp,
)

LARGE_SNAPSHOT_ROWS = 6 * POSITION_BUCKET_ROWS


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({TASK_ROWS_SETTING: POSITION_BUCKET_ROWS // 4})


def make_large_snapshot(dataset_name: str, day: int) -> list[tuple]:
    """Return snapshot rows for a single (entity, year) key, each with its record number as the value."""
    return make_snapshot_rows(
        dataset_name,
        day,
        *(
            ("Kenya", "2000", str(record_no))
            for record_no in range(1, LARGE_SNAPSHOT_ROWS + 1)
        ),
    )


def rows_per_file(table_dir: str) -> list[int]:
    return [
        pq.read_metadata(path).num_rows for path in Path(table_dir).rglob("*.parquet")
    ]


def rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def assert_rows_distributed(sizes: list[int], total: int) -> None:
    assert sum(sizes) == total
    assert max(sizes) <= total / 2


def test_repartition_is_skipped_when_rows_fit_one_task(spark):
    df = spark.range(10)
    assert repartition_by_row_count(df, 10, "id") is df


def test_repartition_splits_by_size_above_shuffle_partition_limit(spark, configure):
    configure(
        {TASK_ROWS_SETTING: 10, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    )
    df = spark.range(0, 8000, numPartitions=8).withColumn("key", F.col("id") % 2)
    partitions = (
        repartition_by_row_count(df, 8000, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.collect_list("id"))
        .collect()
    )
    assert sorted(row_id for _, ids in partitions for row_id in ids) == list(
        range(8000)
    )
    assert max(len(ids) for _, ids in partitions) <= 2000


def test_plain_fields_never_skips_trimming_padded_lines(spark):
    lines = [
        "ab,c,,d"[:pos] + pad + "ab,c,,d"[pos:]
        for pad in ("", *WHITE_SPACE, '"')
        for pos in range(8)
    ]
    fields_df = spark.createDataFrame(lines, "string").select(
        "value", plain_fields(F.col("value"))
    )
    expected = {
        line: [field.strip(WHITE_SPACE).strip('"') for field in line.split(",")]
        for line in lines
    }
    assert dict(fields_df.collect()) == expected


@pytest.fixture
def revised_point(inputs):
    return inputs(
        bronze_records=make_large_snapshot("a", 1)
        + make_snapshot_rows("a", 2, ("Kenya", "2000", "3"))
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_buffering_before_shuffle(plan: str) -> None:
    """Assert that no sort or aggregation runs between parsing the raw columns and the first shuffle."""
    downstream_plan = plan[: plan.index("regexp_extract(raw_")]
    assert not re.search(
        "Sort|Aggregate", downstream_plan.rpartition("Exchange hashpartitioning")[2]
    )


@pytest.mark.parametrize("task_rows", [POSITION_BUCKET_ROWS, 10])
def test_snapshot_diff_repartitions_before_aggregating_and_keeps_last_record_across_buckets(
    spark, revised_point, configure, task_rows
):
    configure(
        {
            TASK_ROWS_SETTING: task_rows,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
        }
    )
    changes_df = snapshot_diff(spark, revised_point)
    assert_no_buffering_before_shuffle(get_executed_plan(changes_df))
    assert_same_rows(
        changes_df,
        [
            (
                "a",
                run_stamp(2),
                "Kenya",
                2000,
                run_stamp(1),
                "revised",
                float(LARGE_SNAPSHOT_ROWS),
                3.0,
            )
        ],
    )


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_large_revision_batch_is_repartitioned_before_aggregating(
    spark, revised_point, written_plans
):
    assert_same_rows(
        stream_revised_values(spark, revised_point),
        [("a", "Kenya", 2000, LARGE_SNAPSHOT_ROWS, 1.0, 3.0, run_stamp(2))],
    )
    assert_no_buffering_before_shuffle(written_plans[0])


def test_gbt_receives_all_training_rows_across_multiple_partitions(
    spark, inputs, configure, monkeypatch
):
    configure({TASK_ROWS_SETTING: 200})
    sizes, original_fit = [], GBTRegressor.fit

    def capture_sizes_and_fit(estimator, training_df):
        sizes.extend(rows_per_partition(training_df))
        return original_fit(estimator, training_df)

    monkeypatch.setattr(GBTRegressor, "fit", capture_sizes_and_fit)
    rates = [
        (f"Place {place}", year, float(place + year % 4))
        for place in range(40)
        for year in range(2010, 2024)
    ]
    assert forecast_attribution(
        spark, inputs(death_rate_series=rates)
    ).count() == 40 * 3 * len(FEATURES)
    assert_rows_distributed(sizes, 40 * 10)


def test_history_reclean_splits_large_file_across_tasks(spark, inputs, lake):
    cleaned_df = history_reclean(
        spark, inputs(bronze_records=make_large_snapshot("a", 1)), lake.root
    )
    assert (
        cleaned_df.filter(F.col("value") == F.col("record_no")).count()
        == LARGE_SNAPSHOT_ROWS
    )
    assert_rows_distributed(
        rows_per_file(lake.path(RECLEANED_HISTORY.name)), LARGE_SNAPSHOT_ROWS
    )


def test_revision_summary_repartitions_before_aggregating(
    spark, revised_point, written_plans
):
    assert_same_rows(
        entity_revision_summary(spark, revised_point),
        [("Kenya", LARGE_SNAPSHOT_ROWS + 1, 1, 1, 1, 200.0, 200.0)],
    )
    assert_no_buffering_before_shuffle(written_plans[0])


def test_value_history_shuffles_records_once(spark, revised_point, written_plans):
    assert_same_rows(
        value_history(spark, revised_point).select("version", "value"),
        [(1, float(LARGE_SNAPSHOT_ROWS)), (2, 3.0)],
    )
    assert written_plans[-1].count("Exchange hashpartitioning") == 1
    assert_no_buffering_before_shuffle(written_plans[-1])


def test_value_history_deduplicates_oversized_series_by_position_bucket(
    spark, revised_point, configure, written_plans
):
    configure({MAX_GROUP_ROWS_SETTING: POSITION_BUCKET_ROWS})
    assert_same_rows(
        value_history(spark, revised_point).select("version", "value"),
        [(1, float(LARGE_SNAPSHOT_ROWS)), (2, 3.0)],
    )
    assert re.search(r"Exchange hashpartitioning\(.*stretch", written_plans[-1])


@pytest.mark.parametrize(
    ("group_rows", "broadcast"), [(100, "10m"), (100, -1), (3, -1)]
)
def test_value_history_handles_duplicates_and_nulls_consistently_across_plans(
    spark, inputs, configure, group_rows, broadcast
):
    configure(
        {
            MAX_GROUP_ROWS_SETTING: group_rows,
            "spark.sql.autoBroadcastJoinThreshold": broadcast,
        }
    )
    first_snapshot = make_snapshot_rows(
        "a", 1, ("Kenya", "2000", "9"), (" Kenya", "2000", "4"), ("Kenya", "2000", None)
    )
    second_snapshot = make_snapshot_rows(
        "a", 2, ("Kenya", "2000", "4"), (None, "2000", "1")
    )
    unnumbered_rows = [
        ("a", run_stamp(3), None, run_timestamp(3), name, None, "2000", "4")
        for name in ("Kenya", "")
    ]
    records = [
        *first_snapshot,
        *first_snapshot,
        *second_snapshot,
        *unnumbered_rows,
        *make_snapshot_rows(None, 1, ("Kenya", "2000", "4")),
    ]
    expected = [
        ("a", "Kenya", 2000, 1, 4.0, run_stamp(1), run_stamp(3), 2),
        ("a", "Kenya", 2000, 2, None, run_stamp(3), None, 1),
        ("a", "", 2000, 1, 1.0, run_stamp(2), run_stamp(3), 1),
        ("a", "", 2000, 2, None, run_stamp(3), None, 1),
    ]
    assert_same_rows(value_history(spark, inputs(bronze_records=records)), expected)


def test_empty_history_has_no_versions(spark, inputs):
    assert value_history(spark, inputs()).isEmpty()


def test_vintage_parallelism_can_exceed_session_shuffle_partitions(
    spark, inputs, lake, configure
):
    configure({"spark.sql.shuffle.partitions": 1})
    raw_rows = [
        (f"Place {place}", str(year), "1")
        for place in range(500)
        for year in range(2000, 2020)
    ]
    gold_vintages(
        spark,
        inputs(
            feeds=[make_feed_row("a")],
            bronze_records=make_snapshot_rows("a", 1, *raw_rows),
        ),
        lake.root,
    )
    assert_rows_distributed(rows_per_file(lake.path(VINTAGES.name)), len(raw_rows))


def test_vintage_lookup_joins_avoid_sorting_and_keep_duplicates_and_null_entities(
    spark, inputs, configure, written_plans
):
    configure({MAX_GROUP_ROWS_SETTING: 4, "spark.sql.autoBroadcastJoinThreshold": -1})
    records = make_snapshot_rows(
        "a",
        1,
        ("Kenya", "2000", "1"),
        (None, "2001", "2"),
        ("Mali", None, "3"),
        ("Mali", "2000", None),
    )
    places = [
        ("Kenya", "KEN", "country", None, "AFRO"),
        (None, None, None, None, "EURO"),
    ]
    vintages_df = gold_vintages(
        spark,
        inputs(
            feeds=[make_feed_row("a")],
            bronze_records=[*records, records[0]],
            places=places,
        ),
    )
    assert_same_rows(
        vintages_df.select("country", "deaths", "deaths_lag1", "who_region"),
        [
            ("Kenya", 1.0, None, "AFRO"),
            ("Kenya", 1.0, 1.0, "AFRO"),
            ("", 2.0, None, "OTHER"),
        ],
    )
    (parsing_plan,) = (plan for plan in written_plans if "regexp_extract(raw_" in plan)
    assert "_salt" in parsing_plan and "Sort" not in parsing_plan
    assert "ShuffledHashJoin [country" in written_plans[-1]


def test_empty_history_has_no_vintages(spark, inputs):
    assert gold_vintages(spark, inputs(feeds=[make_feed_row("a")])).isEmpty()
