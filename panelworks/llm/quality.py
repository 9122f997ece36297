"""Quality scoring from pairwise preferences, following Bradley and Terry, "Rank analysis of incomplete block
designs" (1952).

A text's strength is a weighted sum of its features. The probability that one text is preferred to another
is the logistic function of their difference in strength, and the weights are fitted by maximum likelihood.
Strengths are only identified up to an additive constant, so the pass threshold is a quantile of the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.quality_features import FEATURES, extract_text_features
from panelworks.llm.ragged import sizes_to_offsets
from panelworks.llm.tasks import (
    Columns,
    select_id_and_text,
    map_partitions,
    or_empty,
    iter_chunk_slices,
    iter_chunks,
    get_column_type,
)
from panelworks.operators.skew import lookup_join
from panelworks.storage.scratch import materialize

# The score of a text whose strength equals the threshold.
PASSING_SCORE = 0.7

# Strengths are rounded to this many decimals. Features are in [0, 1], so this bounds the number of distinct strengths.
_DECIMALS = 3

_CHUNK_BYTES = 1 << 20
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one learned weight per entry of `FEATURES`."""

    weights: tuple[float, ...]

    def strength(self, text: Column | str) -> Column:
        """Return the log odds that the full text is preferred to empty text. Null is treated as empty."""
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def strength(texts: pa.Array) -> pa.Array:
            strengths = np.zeros(len(texts))
            for chunk_slice in iter_chunk_slices(texts, portion_bytes=_CHUNK_BYTES):
                strengths[chunk_slice] = (
                    extract_text_features(texts[chunk_slice]) * weights
                ).sum(axis=1)
            return pa.array(strengths.round(_DECIMALS))

        return strength(or_empty(text))


class Classifier(NamedTuple):
    """A ranker, its minimum passing strength, and the corpus ratings (`doc_id`, `strength`) used to calibrate it."""

    ranker: Ranker
    threshold: float
    ratings: DataFrame

    def score(self, strength: Column) -> Column:
        """Map strength to a score between 0 and 1, where `PASSING_SCORE` or higher passes."""
        log_odds = (
            strength - self.threshold + math.log(PASSING_SCORE / (1 - PASSING_SCORE))
        )
        return 1 / (1 + F.exp(-log_odds))

    def accepts(self, text: Column | str) -> Column:
        return self.score(self.ranker.strength(text)) >= PASSING_SCORE

    def rejected(self) -> DataFrame:
        """Return the ratings of corpus documents that score below `PASSING_SCORE`."""
        return self.ratings.filter(self.score(F.col("strength")) < PASSING_SCORE)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_examples: int = 5_000,
) -> Classifier:
    """Fit a ranker to `quality` labels (0 or 1) keyed by `doc_id`, and calibrate the threshold on all documents.

    The ranker is fitted on at most `max_examples` documents per label. The threshold is the exact
    `reject_fraction` quantile of all strengths; by default, the quantile with the fewest misclassified labels.
    Ties are never split: if one document with a given strength passes, they all do. Null labels and labels
    with a null or unknown id are ignored. Unless both classes are present, nothing is learned and every
    document passes.
    """
    texts_df = select_id_and_text(documents)
    labels = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    labels = materialize(labels.join(texts_df.select("doc_id").distinct(), "doc_id"))
    ranker = fit_ranker(texts_df, preferences_from_labels(labels, max_examples))
    ratings_df = materialize(
        texts_df.select("doc_id", ranker.strength("text").alias("strength"))
    )

    quality = F.col("quality")
    label_flags_df = labels.groupBy("doc_id").agg(
        F.max(quality).alias("good"), F.max(1 - quality).alias("bad")
    )
    histogram = lookup_join(ratings_df, label_flags_df, ["doc_id"], "left").groupBy(
        "strength"
    )
    histogram = (
        histogram.agg(F.count("*"), F.sum("good"), F.sum("bad"))
        .toArrow()
        .sort_by("strength")
    )
    strengths, counts, positive_counts, negative_counts = (
        column.fill_null(0).to_numpy() for column in histogram.columns
    )
    if reject_fraction is None:
        reject_fraction = _best_reject_share(
            strengths, counts, positive_counts, negative_counts
        )
    return Classifier(
        ranker, quantile_threshold(strengths, counts, reject_fraction), ratings_df
    )


def preferences_from_labels(
    labels: DataFrame, max_examples: int, pairs_per_example: int = 8
) -> DataFrame:
    """Build (`winner`, `loser`) rows pairing each quality-1 document with `pairs_per_example` of quality 0, and vice versa.

    Up to `max_examples` documents per label are sampled deterministically by id hash.
    """

    def sample_ids(quality: int) -> pa.ChunkedArray:
        ids_df = labels.filter(F.col("quality") == quality).select("doc_id")
        return (
            ids_df.orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
            .toArrow()["doc_id"]
        )

    positive_ids = sample_ids(1)
    negative_ids = sample_ids(0)
    pairs_per_shift = (
        max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    shift, idx = np.indices((pairs_per_example, pairs_per_shift)).reshape(2, -1)
    pairs = pa.table(
        {
            "winner": positive_ids.take(idx % len(positive_ids)),
            "loser": negative_ids.take((idx + shift) % len(negative_ids)),
        }
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    penalty: float = 1e-3,
) -> Ranker:
    """Fit the ranker weights to (`winner`, `loser`) pairs of `doc_id`s.

    At most `max_pairs` pairs are sampled by hash. Pairs with a null or unknown id are ignored, and features
    are averaged over documents with the same id. With no pairs, all weights are zero.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = (
        pairs.orderBy(F.xxhash64("winner", "loser"), "winner", "loser")
        .limit(max_pairs)
        .toArrow()
    )
    paired_ids = pa.table(
        {
            "doc_id": pa.chunked_array(
                [*pairs[0].chunks, *pairs[1].chunks], pairs[0].type
            ).unique()
        }
    )
    texts_df = select_id_and_text(documents).join(
        F.broadcast(documents.sparkSession.createDataFrame(paired_ids)),
        "doc_id",
        "semi",
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            yield {
                "doc_id": chunk["doc_id"],
                **dict(
                    zip(FEATURES, extract_text_features(chunk["text"]).T, strict=True)
                ),
            }

    schema = ", ".join(
        [
            f"doc_id {get_column_type(texts_df, 'doc_id')}",
            *(f"{name} double" for name in FEATURES),
        ]
    )
    feature_table = (
        map_partitions(texts_df, featurize, schema)
        .groupBy("doc_id")
        .avg(*FEATURES)
        .toArrow()
    )
    features = np.column_stack(
        [column.to_numpy() for column in feature_table.columns[1:]]
    )
    pair_indices = pa.table(
        {
            side: pc.index_in(pairs[side], feature_table["doc_id"])
            for side in pairs.column_names
        }
    ).drop_null()
    feature_diffs = (
        features[pair_indices["winner"].to_numpy()]
        - features[pair_indices["loser"].to_numpy()]
    )
    return Ranker(tuple(minimise_logistic_loss(feature_diffs, penalty).tolist()))


def minimise_logistic_loss(feature_diffs: np.ndarray, penalty: float) -> np.ndarray:
    """Find the weights w that minimise the mean of log(1 + exp(-x . w)) over rows x, using Newton's method.

    `penalty` is the L2 (ridge) regularisation coefficient, applied after scaling each feature to unit RMS.
    """
    weights = np.zeros(feature_diffs.shape[1])
    if not len(feature_diffs):
        return weights
    scales = np.sqrt((feature_diffs**2).mean(axis=0))
    scales[scales == 0] = 1
    scaled = feature_diffs / scales
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = penalty * weights - error_prob @ scaled / len(scaled)
        hessian = (scaled.T * (error_prob * (1 - error_prob))) @ scaled / len(
            scaled
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-10:
            break
    return weights / scales


def quantile_threshold(
    strengths: np.ndarray, counts: np.ndarray, reject_fraction: float
) -> float:
    """Return the threshold that rejects as much of the distribution as possible without exceeding `reject_fraction`.

    `strengths` must be ascending. The result is the midpoint of two adjacent values, or 1 beyond the first or last.
    """
    if not 0 <= reject_fraction <= 1:
        raise ValueError("The share to reject must lie between 0 and 1")
    if not len(strengths):
        return 0.0
    cut_points = np.concatenate(
        ([strengths[0] - 1], (strengths[:-1] + strengths[1:]) / 2, [strengths[-1] + 1])
    )
    return float(
        cut_points[
            np.searchsorted(np.cumsum(counts) / counts.sum(), reject_fraction, "right")
        ]
    )


def _best_reject_share(
    strengths: np.ndarray,
    counts: np.ndarray,
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
) -> float:
    """Return the reject fraction with the fewest misclassified labels, breaking ties by the widest strength gap."""
    if not positive_counts.any() or not negative_counts.any():
        return 0.0
    errors = sizes_to_offsets(positive_counts - negative_counts)[:-1]
    gaps = np.diff(strengths, prepend=strengths[0])
    first_passing = np.lexsort((-gaps, errors))[0]
    return counts[:first_passing].sum() / counts.sum()
