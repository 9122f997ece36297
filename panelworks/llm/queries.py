"""Queries that run each operator on a folder of tables with its production settings.

The folder contains `documents`, `labels`, `benchmark` and `pages` as `<name>.parquet`. Texts, spans and
token ids are reported as digests, which makes runs easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm import personal_data, secret_scan
from panelworks.llm.decontamination import (
    build_index,
    summarize_contamination,
    find_passages,
)
from panelworks.llm.jaccard import JaccardJoin
from panelworks.llm.language import fit_language_model, identify_languages
from panelworks.llm.packing import pack_documents
from panelworks.llm.quality import PASSING_SCORE, fit_classifier
from panelworks.llm.spans import format_spans
from panelworks.llm.token_store import read_tokens, write_tokens
from panelworks.llm.tokens import Encoder
from panelworks.llm.warc import read_pages, write_pages
from panelworks.storage.scratch import create_scratch_folder

# End-of-document token ids for packed sequences and for the token store.
PACKED_END_ID, STORED_END_ID = 1, 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels, excluding the 25% holdout set."""
    return read_corpus_table(spark, folder, "labels").filter(~_is_quality_holdout())


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and report each page's payload and record metadata."""
    output = output or create_scratch_folder(spark)
    write_pages(read_corpus_table(spark, folder, "pages"), output)
    payload_summary = F.struct(
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return read_pages(spark, output, payload_summary).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 80% training split."""
    documents_df = read_corpus_table(spark, folder, "documents")
    is_holdout = _in_fold(0, 5)
    predictions_df = identify_languages(
        documents_df, fit_language_model(documents_df.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into cost-balanced sequences of 2,048 tokens and report each segment's placement."""
    segments_df = pack_documents(
        read_corpus_table(spark, folder, "documents"), Encoder(spark, PACKED_END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    index = build_index(read_corpus_table(spark, folder, "documents"))
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return summarize_contamination(
        index, find_passages(index, read_corpus_table(spark, folder, "benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a ranker fitted on the training labels."""
    classifier = fit_classifier(
        read_corpus_table(spark, folder, "documents"),
        read_training_labels(spark, folder),
    )
    score = classifier.score(F.col("strength"))
    return classifier.ratings.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        score.alias("score"),
        (score >= PASSING_SCORE).cast("int").alias("predicted"),
        "strength",
    )


def stored_tokens(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents' token ids as directly addressable codes, then read them back and report their checksums."""
    output = output or create_scratch_folder(spark)
    write_tokens(
        read_corpus_table(spark, folder, "documents"),
        output,
        Encoder(spark, STORED_END_ID),
    )
    return read_tokens(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, with counts of email addresses, IP addresses, card numbers and phone numbers."""
    pii_spans = personal_data.find_pii_spans("text").alias("found")
    documents_df = read_corpus_table(spark, folder, "documents").select(
        "doc_id", pii_spans
    )
    return documents_df.select(
        "doc_id", *_span_summary_columns(F.col("found"), personal_data.BASE_KINDS)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates as connected components, linking documents with 5-word shingle Jaccard similarity >= 0.8."""
    return JaccardJoin(read_corpus_table(spark, folder, "documents")).components()


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's candidate secrets, with separate columns for likely live ones and those shared by many owners."""
    secrets = F.col("secrets")

    def spans_with_verdict(verdict: str) -> Column:
        return format_spans(
            F.filter(secrets, lambda secret: secret["verdict"] == verdict)
        ).alias(f"{verdict}_spans")

    return secret_scan.scan_secrets(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *_span_summary_columns(secrets, secret_scan.BASE_KINDS),
        spans_with_verdict(secret_scan.LIVE),
        spans_with_verdict(secret_scan.EXAMPLE),
    )


def _span_summary_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _is_quality_holdout() -> Column:
    return _in_fold(2, 4)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in the fold, based on the CRC32 of its id. Rows with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )
