"""Gold layer: publish and summarize the feature table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.features import build_features, get_feature_types
from panelworks.operators.panel import join_row_count, stack_measures
from panelworks.presets import MALARIA
from panelworks.sources.tables import SERIES_TABLES, Inputs
from panelworks.storage.lake import Lake, TableSpec

logger = logging.getLogger(__name__)

FEATURE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in get_feature_types().items()
)

FEATURES = TableSpec(
    "gold/features",
    FEATURE_SCHEMA,
    key=("country",),
    published=True,
    sort_by=("country", "year"),
)

FEATURE_SUMMARY = TableSpec(
    "reports/features",
    "row_count bigint, column_count int, country_count bigint, min_year bigint, max_year bigint",
)


def publish_features(series: DataFrame, inputs: Inputs, lake: Lake) -> DataFrame:
    """Rebuild the feature table from `series`, sorted by country and year, and return the stored table."""
    features = build_features(
        series, inputs.table("places"), inputs.table("aggregate_names")
    )
    return lake.table(FEATURES).replace(features.orderBy("country", "year"))


def write_feature_summary(features: DataFrame, lake: Lake) -> None:
    """Write and log the feature table's row, column and country counts and its year range."""
    summary = lake.table(FEATURE_SUMMARY).replace(
        _summarize_features(features, F.lit(1))
    )
    logger.info(
        "Feature table: %s rows, %s columns, %s countries, years %s to %s",
        *summary.first(),
    )


def _summarize_features(df: DataFrame, row_count: Column) -> DataFrame:
    return df.agg(
        F.coalesce(F.sum(row_count), F.lit(0)).alias("row_count"),
        F.lit(len(get_feature_types())).alias("column_count"),
        F.count_distinct("country").alias("country_count"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def gold_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feature table for the three historical archives, with their joined measures and 16 features."""
    inputs = Inputs(spark, input_dir)
    inputs.check(*SERIES_TABLES.values())
    return publish_features(inputs.series(), inputs, Lake.at(spark, output_dir))


def panel_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the shape, country count and year range of the archives' feature table without building it."""
    stacked = stack_measures(Inputs(spark, input_dir).series(), MALARIA.measures)
    key_counts = stacked.groupBy("country", "year").agg(
        join_row_count(MALARIA.measures).alias("rows")
    )
    return _summarize_features(key_counts, F.col("rows"))
