from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelworks.llm.decontamination import (
    build_index,
    summarize_contamination,
    find_passages,
)
from panelworks.llm.postings import Postings, build_postings
from panelworks.llm.words import ALPHANUMERIC_SPLIT_UNCASED, NO_WORD, split_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_corpus,
    random_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_find(words: list[str], window: list[str], slop: int):
    for start in (i for i, word in enumerate(words) if word == window[0]):
        remaining = list(window)
        for end, word in enumerate(
            words[start : start + len(window) + slop], start + 1
        ):
            remaining = remaining[1:] if word == remaining[0] else remaining
            if not remaining:
                yield start, end
                break


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=15), max_size=4),
    st.lists(st.text("abc", min_size=1, max_size=4), min_size=1, max_size=5),
    st.integers(0, 3),
)
def test_postings_search_matches_brute_force(texts, windows, slop):
    texts = ["abc", *texts]
    postings = Postings(
        build_postings(
            split_words(pa.array(map(" ".join, texts)), ALPHANUMERIC_SPLIT_UNCASED)
        )
    )
    terms = np.array(
        [
            [*map("abc".index, window), *[NO_WORD] * (4 - len(window))]
            for window in windows
        ]
    )
    actual = [
        match
        for batch in postings.find(terms, slop)
        for match in zip(*batch, strict=True)
    ]
    expected = [
        (window_index, doc_start + start, doc_start + end)
        for window_index, window in enumerate(windows)
        for doc_start, text in zip(postings.document_starts, texts, strict=False)
        for start, end in brute_force_find(list(text), list(window), slop)
    ]
    assert sorted(actual) == expected


def test_detects_contamination_in_edge_case_rows(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven twelve"
    words = item.split()
    rows = [
        (1, f"Well: {item.upper().replace(' ', ', ')}!"),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:])),
        (4, " ".join([*words[:5], "um", *words[5:10]])),
        (5, "Été chaud, été chaud"),
        *[(None, "été chaud")] * 2,
        (6, f"{random_text(6, 20_000)} {' '.join(words[2:])}"),
        *EDGE_CASE_ROWS,
    ]
    items = [
        (10, item),
        (10, item),
        (9, " ".join(words[1:11])),
        (11, "été-CHAUD"),
        (None, "um"),
        (12, None),
        (13, "?"),
    ]
    benchmark = table(spark, items, ITEMS_SCHEMA)
    build_index(make_corpus(spark, rows), str(tmp_path / "index"), segment_bytes=500)
    index = spark.read.parquet(str(tmp_path / "index"))

    report = summarize_contamination(
        index, find_passages(index, benchmark, block_bytes=300)
    ).collect()
    assert len(report) == len(rows)
    assert Counter((*row[:3], *row.item_ids) for row in report if row.n_hit) == {
        (1, 13, 12, 9, 10): 1,
        (4, 11, 1): 1,
        (5, 4, 2, 11): 1,
        (None, 2, 2, 11): 2,
        (6, 20_010, 10, 10): 1,
    }
    slop_matches = find_passages(index, benchmark, slop=1).filter(
        "doc_id in (2, 3, 4) and item_id = 10"
    )
    assert collect_row_counts(
        slop_matches.select("doc_id", "start_word", "end_word")
    ) == {(4, 0, 11): 1}


def test_empty_tables(spark):
    index = build_index(make_corpus(spark, [(1, "some words")]))
    assert summarize_contamination(
        index, find_passages(index, table(spark, [], ITEMS_SCHEMA))
    ).collect() == [(1, 2, 0, [])]
    index = build_index(make_corpus(spark, []))
    assert summarize_contamination(
        index, find_passages(index, table(spark, [(1, "words")], ITEMS_SCHEMA))
    ).isEmpty()
