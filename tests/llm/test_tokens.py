from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelworks.llm.addressable_codes import CHUNK_BITS, encode
from panelworks.llm.token_store import Segment, read_tokens, lookup_tokens, write_tokens
from panelworks.llm.tokens import ID_DTYPE, Encoder, LoadedTokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_corpus,
    reference_token_ids,
    random_text,
    table,
    vocabulary_path,
)

FRAGMENTS = [
    *"aZ'st .,!<|>1\t\n\x0b\x1c\x85\xa0ÉéßÿµªÍ×İΣ漢\0",
    *(
        "'RE",
        "'ll",
        "J\N{COMBINING CARON}",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_full_text(name):
    tokenizer_json = Path(vocabulary_path(name)).read_text(encoding="utf-8")
    tokenizer = LoadedTokenizer(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
        )
    )
    def assert_matches_reference(texts):
        encoded = [
            np.frombuffer(ids, ID_DTYPE).tolist()
            for ids in tokenizer.encode(pa.array(texts, pa.string()))
        ]
        assert encoded == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_matches_reference()


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("panelworks.llm.tokens._MAX_REMEMBERED_BYTES", 5000)
    tokenizer = LoadedTokenizer(Path(vocabulary_path()).read_text(encoding="utf-8"))
    texts = [random_text(seed, 100).title() for seed in range(20)]
    encoded = [
        [*np.frombuffer(tokenizer.encode(pa.array([text]))[0], ID_DTYPE).tolist(), 1]
        for text in texts
    ]
    assert encoded == reference_token_ids(texts, 1)


@pytest.mark.parametrize("chunk_bits", CHUNK_BITS)
@pytest.mark.parametrize("length", [0, 1, 64, 70_001])
def test_codes_round_trip_with_bulk_decode_and_random_access(chunk_bits, length):
    rng = np.random.default_rng(length)
    values = (rng.integers(0, 2**32, length) >> rng.integers(0, 33, length)).astype(
        np.uint32
    )
    codes = encode(values, chunk_bits)
    positions = rng.permutation(length)
    assert np.array_equal(codes.decode(), values)
    assert np.array_equal(codes.at(positions), values[positions])
    with pytest.raises(IndexError):
        codes.at(np.array([length]))


def test_segment_compresses_frequent_tokens_and_detects_corruption():
    ids = (49_000 - np.random.default_rng(0).zipf(1.5, 50_000) % 49_000).astype(
        ID_DTYPE
    )
    segment_bytes = Segment.of(pa.array([1]), ids, np.array([len(ids)]), 4).to_bytes()
    assert len(segment_bytes) < len(ids) * 1.1
    for corrupt_bytes in (segment_bytes[:-8], b"x" + segment_bytes[1:]):
        with pytest.raises(ValueError):
            Segment.over(corrupt_bytes)


def test_store_orders_by_doc_id_and_supports_point_lookups(spark, tmp_path, as_if_huge):
    rows = [*((50 - n, random_text(n, 40)) for n in range(40)), *EDGE_CASE_ROWS]
    folder = str(tmp_path / "a störe")
    write_tokens(
        make_corpus(spark, rows),
        folder,
        Encoder(spark, 2),
        chunk_bits=4,
        segment_bytes=600,
    )

    stored_rows = sorted(
        read_tokens(spark, folder).collect(), key=lambda row: row.start
    )
    ids = [tuple(np.frombuffer(row.ids, ID_DTYPE).tolist()) for row in stored_rows]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(tuple, reference_token_ids([text for _, text in rows], 2)),
        strict=True,
    )
    assert Counter(
        zip((row.doc_id for row in stored_rows), ids, strict=True)
    ) == Counter(expected)
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(tokens) for tokens in ids]
    ).tolist()
    assert len(list(Path(folder).glob("*.dac"))) > 1

    all_tokens = [
        (token, row.doc_id)
        for row, tokens in zip(stored_rows, ids, strict=True)
        for token in tokens
    ]
    valid_positions = [0, 5, 5, len(all_tokens) - 1, *range(0, len(all_tokens), 97)]
    positions_df = table(
        spark,
        [(position,) for position in (*valid_positions, -1, len(all_tokens), None)],
        "position long",
    )
    assert collect_row_counts(lookup_tokens(positions_df, folder)) == Counter(
        (position, *all_tokens[position]) for position in valid_positions
    )

    with pytest.raises(FileExistsError):
        write_tokens(make_corpus(spark, rows), folder, Encoder(spark, 2))


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    write_tokens(make_corpus(spark, []), str(tmp_path), Encoder(spark, 2))
    assert read_tokens(spark, str(tmp_path)).isEmpty()
