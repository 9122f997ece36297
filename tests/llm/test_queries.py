"""Check queries with no SQL equivalent against Python reference implementations on a full sample corpus."""

import struct
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from panelworks.llm import personal_data, queries
from tests.llm import test_personal_data
from tests.llm.support import reference_token_ids
from tests.support import sample_folder


@pytest.fixture(scope="module")
def folder():
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_packed_pieces_cover_documents_and_sequences_contiguously(spark, folder, texts):
    token_ids_by_doc = dict(
        zip(
            texts,
            reference_token_ids(list(texts.values()), queries.PACKED_END_ID),
            strict=True,
        )
    )
    pieces = queries.packed_pieces(spark, folder).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_stored_tokens_are_contiguous_and_ordered_by_doc_id(spark, folder, texts):
    expected, start = [], 0
    for doc_id, token_ids in zip(
        texts,
        reference_token_ids(list(texts.values()), queries.STORED_END_ID),
        strict=True,
    ):
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert sorted(queries.stored_tokens(spark, folder).collect()) == expected


@pytest.mark.parametrize(
    ("query", "kinds", "plain_spans"),
    [
        (
            queries.personal_data_report,
            personal_data.BASE_KINDS,
            test_personal_data.plain_spans,
        ),
    ],
)
def test_report_counts_and_spans_match_reference_patterns(
    spark, folder, texts, query, kinds, plain_spans
):
    rows = query(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == list(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        entries, counts = [":".join(map(str, span)) for span in spans], Counter(
            span[0] for span in spans
        )
        assert [row[f"n_{kind}"] for kind in kinds] == [counts[kind] for kind in kinds]
        assert row.base_sha256 == sha256(",".join(entries).encode()).hexdigest()
        assert [
            entry for entry in row.spans.split(",") if entry.partition(":")[0] in kinds
        ] == entries
