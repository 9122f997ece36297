"""Pipeline that turns raw documents into packed training sequences.

The stages filter out low-quality documents, remove near-duplicates, drop documents that overlap a
benchmark, redact live credentials, and pack the result. Every stage except the last preserves its input
columns, regardless of their names, and empty input produces empty output.

Each stage flags only a few documents, so only those are shuffled to join with its results. All other
documents pass from the stage's input to its output without a shuffle.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm.decontamination import build_index, find_passages
from panelworks.llm.jaccard import JaccardJoin
from panelworks.llm.packing import pack_documents
from panelworks.llm.quality import fit_classifier
from panelworks.llm.queries import (
    PACKED_END_ID,
    read_corpus_table,
    read_training_labels,
)
from panelworks.llm.secret_scan import LIVE, redact_secrets, scan_secrets
from panelworks.llm.tokens import Encoder
from panelworks.operators.pruning import selective_join, split_by_key_bitmap
from panelworks.session import build_session
from panelworks.storage.scratch import materialize, create_scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects. Null text is treated as empty."""
    classifier = fit_classifier(docs, read_training_labels(spark, sf_dir))
    # A valid document may share its ID with a rejected one, so re-score each candidate on its own text.
    candidates, accepted_docs = split_by_key_bitmap(
        docs, classifier.rejected(), ["doc_id"]
    )
    return accepted_docs.union(candidates.filter(classifier.accepts("text")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and one copy of each duplicate row.

    Null IDs sort last, and texts without words are never matched as near-duplicates.
    """
    components = JaccardJoin(_with_key_as_doc_id(docs)).components()
    is_near_duplicate = F.col("doc_id") != F.col("component_id")
    key_stats = components.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or(is_near_duplicate).alias("is_later")
    )
    duplicate_keys = materialize(key_stats.filter("is_later or rows > 1"))
    candidates, unique_docs = split_by_key_bitmap(
        _pack_keyed_rows(docs), duplicate_keys, ["doc_id"]
    )
    deduplicated = candidates.dropDuplicates(["doc_id"]).join(
        duplicate_keys.filter("is_later"), "doc_id", "left_anti"
    )
    return unique_docs.unionByName(deduplicated).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    passages = find_passages(
        build_index(_with_key_as_doc_id(docs)),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return _join_stage_results(
        docs, passages.select("doc_id").distinct(), "left_anti"
    ).select("row.*")


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear live and have few owners, and update `n_chars`. No documents are dropped."""
    findings = (
        scan_secrets(_with_key_as_doc_id(docs))
        .filter(F.array_contains("secrets.verdict", LIVE))
        .distinct()
    )
    redacted_text = F.col("redacted")
    redacted_row = (
        F.col("row")
        .withField("text", redacted_text)
        .withField("n_chars", F.length(redacted_text).cast("long"))
    )
    joined = _join_stage_results(docs, findings, "left").withColumn(
        "redacted", redact_secrets(F.col("row.text"), F.col("secrets"))
    )
    return joined.select(
        F.when(F.isnull("secrets"), F.col("row")).otherwise(redacted_row).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment with its token IDs and checksum."""
    return pack_documents(docs, Encoder(spark, PACKED_END_ID)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each writes `<output_dir>/<stage>`, which the next one reads.

    Without `output_dir`, results go to a scratch folder that lasts for the lifetime of the application.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _doc_key() -> Column:
    """Build a composite key that sorts like `doc_id` and distinguishes different texts with null or equal IDs."""
    return F.struct(
        F.isnull("doc_id").alias("is_null"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _with_key_as_doc_id(docs: DataFrame) -> DataFrame:
    return docs.select(_doc_key().alias("doc_id"), "text", "source")


def _pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's key, with its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(_doc_key().alias("doc_id"), F.struct("*").alias("row"))


def _join_stage_results(
    docs: DataFrame, stage_results: DataFrame, how: str
) -> DataFrame:
    """Join the documents to a stage's results on the composite document key."""
    return selective_join(
        _pack_keyed_rows(docs), materialize(stage_results), ["doc_id"], how
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the stages' results"
    )
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
