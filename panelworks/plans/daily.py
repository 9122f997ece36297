"""End-to-end pipelines. Each stage reads the previous stage's persisted output, so any stage can be retried."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelworks.plans.gold import publish_features, write_feature_summary
from panelworks.plans.ingest import ingest
from panelworks.plans.silver import clean_documents, clean_landed_snapshots
from panelworks.sources.tables import Inputs
from panelworks.storage.lake import Lake


def transform_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the staged JSON snapshots, rebuild the feature table and write its summary.

    With `strict`, the run fails if any feed cannot be cleaned.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake.at(spark, output_dir)
    return _rebuild_features(clean_documents(inputs, lake, strict), inputs, lake)


def transform_landed(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Clean the latest snapshots ingested or backfilled into a lake, then rebuild its feature table."""
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, output_dir)
    return _rebuild_features(clean_landed_snapshots(inputs, lake, strict), inputs, lake)


def daily_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    resume: bool = False,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest and clean the day's CSV responses, then rebuild the feature table.

    A feed whose latest fetch failed falls back to its previous snapshot; the cleaning report records which was used.
    `resume` skips snapshots that have already landed, and `strict` fails the run if any feed cannot be cleaned.
    """
    lake = Lake.at(spark, output_dir)
    ingest(Inputs(spark, input_dir), lake, resume, tags=tags)
    return transform_landed(spark, input_dir, lake.root, strict)


def _rebuild_features(
    clean_records: DataFrame, inputs: Inputs, lake: Lake
) -> DataFrame:
    features = publish_features(
        clean_records.select("measure", "country", "year", "value"), inputs, lake
    )
    write_feature_summary(features, lake)
    return features
