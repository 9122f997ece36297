"""Compact summaries of the raw history, each built from partial aggregates that can be merged in any order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.functions.text import normalize_entity_name
from panelworks.operators.snapshots import feed_run_window
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec

_CONTENT_COLUMNS = ("entity", "code", "raw_year", "raw_value")

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14

RUN_SKETCHES = TableSpec(
    "reports/run_sketches",
    "snapshot_id string, records bigint, entities binary, points binary",
    key=("snapshot_id",),
)


def _content_fingerprint() -> Column:
    """Aggregate a group's rows into a 128-bit fingerprint that reflects duplicates but not row order."""
    # xxhash64 skips nulls, so hash each column's null flag along with the values.
    hash_inputs = [
        *(F.isnull(column) for column in _CONTENT_COLUMNS),
        *_CONTENT_COLUMNS,
    ]
    return F.array(
        *(
            F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28, 0)"))
            for seed in (1, 2)
        )
    )


def unchanged_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each snapshot to the earliest snapshot of its feed with the same records, ignoring row order.

    A snapshot that maps to an earlier one is a duplicate and does not need to be cleaned or retained.
    """
    content_key = F.struct("record_count", "fingerprint")
    return (
        Inputs(spark, input_dir)
        .table("bronze_records")
        .groupBy("dataset_name", "snapshot_id")
        .agg(
            F.count("*").alias("record_count"),
            _content_fingerprint().alias("fingerprint"),
        )
        .withColumn(
            "same_as_previous",
            content_key.eqNullSafe(F.lag(content_key).over(feed_run_window())),
        )
        .withColumn(
            "first_equal_snapshot_id",
            F.min("snapshot_id").over(Window.partitionBy("dataset_name", content_key)),
        )
        .select(
            "dataset_name",
            "snapshot_id",
            "record_count",
            "first_equal_snapshot_id",
            "same_as_previous",
        )
    )


def build_run_sketches(records: DataFrame) -> DataFrame:
    """Compute each run's record count and HyperLogLog sketches of its entities and series points."""

    def build_sketch(*columns: str) -> Column:
        # Hashing first supports composite keys and counts empty strings, which the sketch would otherwise skip.
        has_no_nulls = ~F.array_contains(F.array(*map(F.isnull, columns)), True)
        return F.hll_sketch_agg(
            F.when(has_no_nulls, F.xxhash64(*columns)), _HLL_PRECISION
        )

    return records.groupBy("snapshot_id").agg(
        F.count("*").alias("records"),
        build_sketch("entity").alias("entities"),
        build_sketch("dataset_name", "entity", "raw_year").alias("points"),
    )


def approx_history_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate per-run and cumulative distinct counts of entities and points, to within a few percent.

    Sketches are retained for runs that are no longer in the input, so the history never has to be rescanned.
    """
    table = Lake.at(spark, output_dir).table(RUN_SKETCHES)
    table.upsert(build_run_sketches(Inputs(spark, input_dir).table("bronze_records")))
    kinds = ["entities", "points"]
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("kind").orderBy("snapshot_id")
    )
    estimates = (
        table.read()
        .unpivot(["snapshot_id", "records"], kinds, "kind", "sketch")
        .withColumns(
            {
                "own": F.hll_sketch_estimate("sketch"),
                "so_far": F.hll_sketch_estimate(cumulative_sketch),
            }
        )
    )

    def pivot_estimate(kind: str, estimate_column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(estimate_column)))

    return estimates.groupBy("snapshot_id", "records").agg(
        *(pivot_estimate(kind, "own").alias(kind) for kind in kinds),
        *(pivot_estimate(kind, "so_far").alias(f"{kind}_so_far") for kind in kinds),
    )


def frequent_entities(
    spark: SparkSession, input_dir: str, share: float = 0.0015
) -> DataFrame:
    """List the place names that account for at least `share` of all raw records, which are the likely hot keys.

    The counts are exact, since partial aggregation makes exact counting no more expensive than a sketch.
    """
    records = Inputs(spark, input_dir).table("bronze_records")
    counts = records.groupBy(normalize_entity_name("entity").alias("country")).agg(
        F.count("*").alias("estimated_records")
    )
    return counts.filter(
        F.col("estimated_records") >= share * records.agg(F.count("*")).scalar()
    )
