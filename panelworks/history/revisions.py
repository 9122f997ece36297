"""Change tracking for published values across daily full snapshots.

A series is keyed by feed and country, and a point by series and year. One shuffle by series serves all point windows.
A skewed series that is too large for one task is pre-aggregated to one value per point, snapshot and position bucket
(`stretch`), so each of its point windows holds at most one row per run and bucket.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from panelworks.functions.numbers import is_finite
from panelworks.functions.text import normalize_entity_name
from panelworks.operators.cleaning import partition_valid_history
from panelworks.operators.ordered import compute_exact_medians
from panelworks.operators.skew import (
    repartition_by_row_count,
    lookup_join,
    split_skewed_groups,
)
from panelworks.operators.snapshots import build_snapshot_calendar
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake, TableSpec
from panelworks.storage.scratch import materialize

_SERIES_KEY = ("dataset_name", "country")
_POINT_KEY = (*_SERIES_KEY, "year")

VALUE_HISTORY = TableSpec(
    "silver/value_history",
    """dataset_name string, country string, year bigint, version int, value double,
    valid_from string, valid_to string, snapshots bigint""",
)


def _transform_published_values(
    records: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate to one `value` per point and snapshot, then apply `transform`, which must treat points independently.

    The value comes from the point's last valid record, and each row includes the feed's snapshot calendar columns.
    """
    keyed = records.withColumn("country", normalize_entity_name("entity"))
    series_sizes = materialize(keyed.groupBy(*_SERIES_KEY).count())
    row_count = series_sizes.agg(F.sum("count")).first()[0] or 0
    calendar = materialize(build_snapshot_calendar(records))
    non_skewed, skewed = split_skewed_groups(
        keyed, _SERIES_KEY, F.sum("count"), sized_by=series_sizes
    )
    result = transform(
        _last_record_per_run(
            partition_valid_history(non_skewed, row_count, _SERIES_KEY, calendar)
        )
    )
    if skewed is None:
        return result
    last_record_aggs = F.max_by("value", "record_no").alias("value"), F.max(
        "record_no"
    ).alias("record_no")
    values = (
        partition_valid_history(skewed, row_count)
        .groupBy(*_POINT_KEY, "snapshot_id", "stretch")
        .agg(*last_record_aggs)
    )
    with_calendar = lookup_join(
        values, calendar, ["dataset_name", "snapshot_id"], sized_by=skewed
    )
    # Transform the two parts separately, because their union would need another shuffle.
    return result.unionByName(
        transform(
            _last_record_per_run(
                repartition_by_row_count(with_calendar, row_count, *_POINT_KEY)
            )
        )
    )


def _last_record_per_run(records: DataFrame) -> DataFrame:
    """Keep the last record for each point and run. Its `value` is set to null if it has no `record_no`."""
    next_run = F.lead("run_no").over(
        Window.partitionBy(*_POINT_KEY).orderBy("run_no", "record_no")
    )
    deduplicated = records.withColumn(
        "overruled", next_run.eqNullSafe(F.col("run_no"))
    ).filter(~F.col("overruled"))
    return deduplicated.withColumn(
        "value", F.when(F.isnotnull("record_no"), F.col("value"))
    ).drop("overruled")


def _publication_window() -> WindowSpec:
    return Window.partitionBy(*_POINT_KEY).orderBy("run_no")


def snapshot_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the values that were 'added', 'removed' or 'revised' between consecutive snapshots of a feed.

    Values are compared as numbers and names as strings, so a renamed place appears as a removal and an addition.
    """
    return _transform_published_values(
        Inputs(spark, input_dir).table("bronze_records"), _detect_changes
    )


def _detect_changes(publications: DataFrame) -> DataFrame:
    run_no = F.col("run_no")
    value = F.col("value")
    null_value = F.lit(None).cast("double")
    window = _publication_window()
    publications = publications.withColumns(
        {
            "value_before": F.when(
                F.lag(run_no).over(window) == run_no - 1, F.lag(value).over(window)
            ),
            "stays": F.lead(run_no).over(window).eqNullSafe(run_no + 1),
        }
    )
    # Each row emits its change from the previous snapshot, plus a removal if the next snapshot lacks the point.
    upsert = F.struct(
        "snapshot_id",
        "previous_snapshot_id",
        F.col("value_before").alias("old_value"),
        value.alias("new_value"),
    )
    removal = F.struct(
        F.col("next_snapshot_id").alias("snapshot_id"),
        F.col("snapshot_id").alias("previous_snapshot_id"),
        value.alias("old_value"),
        null_value.alias("new_value"),
    )
    change_type = (
        F.when(F.isnull("old_value"), "added")
        .when(F.isnull("new_value"), "removed")
        .otherwise("revised")
    )
    return (
        publications.select(
            *_POINT_KEY, F.inline(F.array(upsert, F.when(~F.col("stays"), removal)))
        )
        .dropna(subset=["snapshot_id", "previous_snapshot_id"])
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "dataset_name",
            "snapshot_id",
            "country",
            "year",
            "previous_snapshot_id",
            change_type.alias("change_type"),
            "old_value",
            "new_value",
        )
    )


def value_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store an SCD Type 2 history, with one row per point and range of consecutive snapshots with the same value.

    A gap closes a version even if the same value returns. `valid_to` is exclusive, and null for the current version.
    """
    versions = _transform_published_values(
        Inputs(spark, input_dir).table("bronze_records"), _versions
    )
    return Lake.at(spark, output_dir).table(VALUE_HISTORY).replace(versions)


def _versions(publications: DataFrame) -> DataFrame:
    window = _publication_window()
    is_unchanged = (F.lag("run_no").over(window) == F.col("run_no") - 1) & (
        F.lag("value").over(window) == F.col("value")
    )
    return (
        publications.withColumn("starts", ~is_unchanged.eqNullSafe(True))
        .withColumn("version", F.count_if("starts").over(window).cast("int"))
        .withColumn("ends", F.lead("starts", default=True).over(window))
        .filter(F.col("starts") | F.col("ends"))
        .groupBy(*_POINT_KEY, "version")
        .agg(
            F.min("value").alias("value"),
            F.min("snapshot_id").alias("valid_from"),
            F.max_by("next_snapshot_id", "run_no").alias("valid_to"),
            (F.max("run_no") - F.min("run_no") + 1).cast("long").alias("snapshots"),
        )
    )


def entity_revision_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise, per place, how many values were revised after first publication and by how much.

    Revision size is a percentage of the first value, so it is null if that value was zero.
    """
    records = Inputs(spark, input_dir).table("bronze_records")
    publication_order = F.struct("snapshot_id", "record_no")
    first, latest = F.col("first"), F.col("latest")
    points = materialize(
        partition_valid_history(records, records.count())
        .filter(is_finite("value"))
        .groupBy(*_POINT_KEY)
        .agg(
            F.count("*").alias("records"),
            F.min_by("value", publication_order).alias("first"),
            F.max_by("value", publication_order).alias("latest"),
        )
        .select(
            "country",
            "dataset_name",
            "records",
            (first != latest).alias("revised"),
            F.when(first != latest, F.abs(F.try_divide(latest, first) - 1) * 100).alias(
                "revision_pct"
            ),
        )
    )
    totals = points.groupBy("country").agg(
        F.sum("records").alias("records"),
        F.count_distinct("dataset_name").alias("feed_count"),
        F.count("*").alias("points"),
        F.count_if("revised").alias("revised_points"),
        F.max("revision_pct").alias("max_revision_pct"),
    )
    # A hot key such as World has points in every feed: too many for Spark's built-in median, which buffers them in memory.
    medians = compute_exact_medians(
        points.dropna(subset="revision_pct"), ["country"], "revision_pct"
    )
    return totals.join(
        medians.withColumnRenamed("median", "median_revision_pct"), "country", "left"
    ).select(
        "country",
        "records",
        "feed_count",
        "points",
        "revised_points",
        "median_revision_pct",
        "max_revision_pct",
    )
