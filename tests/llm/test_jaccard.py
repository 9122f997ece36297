import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelworks.llm.jaccard import JaccardJoin
from panelworks.llm.prefix_tree import WeightedSets, find_similar_sets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_corpus,
    random_text,
)

ELEMENT_SETS = st.lists(
    st.tuples(st.sets(st.integers(1, 7), min_size=1), st.integers(0, 3)), max_size=12
)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, threshold: Fraction
) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_cluster(
    rows: list[tuple], width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> Counter:
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] != groups[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    members = [
        (group, doc_id)
        for group, (doc_id, _) in zip(groups, rows, strict=True)
        if doc_id is not None
    ]
    min_id_by_group = dict(sorted(members, reverse=True))
    return Counter(
        (row[0], len(shingle_set), min_id_by_group.get(group))
        for row, shingle_set, group in zip(rows, shingle_sets, groups, strict=True)
    )


def make_near_duplicates(count: int, num_words: int) -> list[tuple]:
    """Generate texts by making small word edits to earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(count)
    texts = [random_text(seed, num_words).split() for seed in range(3)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = random_text(
            rng.randrange(9), rng.randrange(3)
        ).split()
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts), strict=True))


@settings(max_examples=200, deadline=None, database=None)
@given(
    ELEMENT_SETS,
    ELEMENT_SETS,
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_pairs_match_brute_force(indexed_sets, probe_sets, threshold):
    def to_value_weighted_sets(entries) -> WeightedSets:
        elements = np.array(
            [element for members, _ in entries for element in sorted(members)], np.int64
        )
        sizes = np.array(
            [sum(members) + unique_weight for members, unique_weight in entries],
            np.int64,
        )
        return WeightedSets(
            sizes,
            np.array([len(members) for members, _ in entries], np.int64),
            elements,
            elements,
        )

    matches = find_similar_sets(
        to_value_weighted_sets(indexed_sets),
        to_value_weighted_sets(probe_sets),
        threshold,
    )
    actual_pairs = [
        (set_index, *pair)
        for set_index, *match_arrays in matches
        for pair in zip(*match_arrays, strict=True)
    ]
    assert sorted(actual_pairs) == [
        (a, b, sum(left & right))
        for a, (left, left_unique_weight) in enumerate(indexed_sets)
        for b, (right, right_unique_weight) in enumerate(probe_sets)
        if sum(left & right)
        >= threshold * (sum(left | right) + left_unique_weight + right_unique_weight)
    ]


def test_components_handle_edge_cases_and_threshold_boundary(spark):
    rows = [
        *make_near_duplicates(60, 50),
        *EDGE_CASE_ROWS,
        (100, "a b c d e f g h"),
        (101, "A\tB  c d e f g h i"),
        (102, "a b c d e f g"),
        (103, "Two words"),
        (104, "two\nWORDS "),
        (105, "two\xa0words"),
        (106, random_text(1, 29_000)),
        (107, random_text(2, 30)),
    ]
    assert collect_row_counts(
        JaccardJoin(make_corpus(spark, rows)).components()
    ) == brute_force_cluster(rows)


def test_partitioned_join_finds_all_similar_pairs(spark, as_if_huge):
    threshold, rows = Fraction(3, 4), make_near_duplicates(200, 14)
    rows += [(1000 + n, rows[0][1]) for n in range(100)]
    join = JaccardJoin(
        make_corpus(spark, rows),
        width=2,
        threshold=0.75,
        slice_sets=4,
        portion_bytes=3000,
    )
    assert collect_row_counts(join.components()) == brute_force_cluster(
        rows, 2, threshold
    )

    min_id_by_set = {
        shingles(text, 2): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    doc_shingles = [(doc_id, shingles(text, 2)) for doc_id, text in rows]
    assert collect_row_counts(join.membership()) == Counter(
        (doc_id, len(shingle_set), min_id_by_set[shingle_set])
        for doc_id, shingle_set in doc_shingles
    )
    similar_pairs = (
        pair
        for pair in combinations(min_id_by_set, 2)
        if meets_jaccard_threshold(*pair, threshold)
    )
    assert collect_row_counts(join.links()) == Counter(
        (*sorted((min_id_by_set[a], min_id_by_set[b])), len(a & b) / len(a | b))
        for a, b in similar_pairs
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_components_handle_empty_corpus_and_empty_texts(spark, rows):
    assert collect_row_counts(
        JaccardJoin(make_corpus(spark, rows)).components()
    ) == brute_force_cluster(rows)
