import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelworks.llm.quality import (
    fit_classifier,
    minimise_logistic_loss,
    quantile_threshold,
)
from panelworks.llm.quality_features import FEATURES, extract_text_features
from panelworks.llm.queries import read_corpus_table, document_quality
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text, table
from tests.support import sample_folder

LABELS_SCHEMA = "doc_id long, quality int"


def test_short_text_features_are_independent_of_adjacent_rows():
    features = extract_text_features(
        pa.array(["go", "Go go go on, go on!", "", "on on"])
    )
    ratios = dict(zip(FEATURES, features[1] ** 2, strict=True))
    assert [
        ratios[name] * 39 for name in ("capitals", "spaces", "stops", "digits")
    ] == pytest.approx([1, 5, 1, 0])
    word_features = (
        "short_words",
        "stutters",
        "top_word",
        "repeated_words",
        "repeated_word_pairs",
    )
    assert [ratios[name] * 9 for name in word_features] == pytest.approx(
        [6, 2, 3, 3, 1]
    )
    assert not features[2].any()


def test_recovers_weights_from_noisy_pairwise_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_preferred = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ weights)
    )
    margins = np.where(first_preferred[:, None], differences, -differences)
    assert minimise_logistic_loss(margins, 1e-6) == pytest.approx(weights, abs=0.06)


@pytest.mark.parametrize(
    ("share", "threshold"), [(0, 0), (0.1, 1.5), (0.5, 1.5), (0.7, 3), (1, 5)]
)
def test_quantile_threshold_does_not_split_ties(share, threshold):
    assert (
        quantile_threshold(np.array([1.0, 2.0, 4.0]), np.array([1, 6, 3]), share)
        == threshold
    )


def test_classifier_accuracy_on_held_out_labels(spark):
    folder = sample_folder("sf0.01")
    rows = (
        document_quality(spark, folder)
        .join(read_corpus_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    held_out_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(held_out_correct) / len(held_out_correct) > 0.97
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_handles_edge_case_rows_and_labels(spark):
    clean_rows = [(n, random_text(n, 80)) for n in range(20)]
    spam_rows = [(n, "BUY!!! $$$ " * n) for n in range(20, 30)]
    labels = [
        *((n, int(n < 20)) for n in range(0, 30, 2)),
        (0, 1),
        (1, None),
        (None, 0),
        (777, 0),
        (9005, 1),
    ]
    documents_df = make_corpus(spark, [*clean_rows, *spam_rows, *EDGE_CASE_ROWS])
    classifier = fit_classifier(documents_df, table(spark, labels, LABELS_SCHEMA))
    accepted_ids = [
        row.doc_id for row in documents_df.filter(classifier.accepts("text")).collect()
    ]
    assert set(accepted_ids) & set(range(30)) == set(range(20))
    assert accepted_ids.count(9005) == 3
    scores = classifier.ratings.select(
        "doc_id", classifier.score(F.col("strength"))
    ).collect()
    assert len(scores) == 30 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002]


def test_accepts_all_documents_when_a_label_class_is_missing(spark):
    documents_df = make_corpus(spark, [(1, "some words"), (2, "$$$"), (3, None)])
    assert (
        documents_df.filter(
            fit_classifier(documents_df, table(spark, [(2, 0)], LABELS_SCHEMA)).accepts(
                "text"
            )
        ).count()
        == 3
    )
    assert fit_classifier(
        make_corpus(spark, []), table(spark, [], LABELS_SCHEMA)
    ).ratings.isEmpty()
