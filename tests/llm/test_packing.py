from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelworks.llm.packing import (
    SequenceSpec,
    assemble_sequences,
    balance_sequences,
    pack_documents,
)
from panelworks.llm.tokens import ID_DTYPE, Encoder
from panelworks.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_corpus,
    reference_token_ids,
    random_text,
)


def brute_force_pack(lengths, spec):
    """Reference implementation of `balance_sequences` that scans all sequences per document instead of using heaps."""
    sequences = [[] for _ in range(-(-sum(lengths) // spec.capacity))]
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        candidates = [
            index
            for index, pieces in enumerate(sequences)
            if sum(pieces) - neg_length <= spec.capacity
        ]
        if candidates:
            target = min(
                candidates,
                key=lambda index: np.cumsum([0, *map(spec.cost, sequences[index])])[-1],
            )
        elif spec.cut_to_fit or -neg_length > spec.capacity:
            target = min(range(len(sequences)), key=lambda index: sum(sequences[index]))
        else:
            target = len(sequences)
            sequences.append([])
        length = min(-neg_length, spec.capacity - sum(sequences[target]))
        yield doc_index, start, length, target, sum(sequences[target])
        sequences[target].append(length)
        if length < -neg_length:
            pending.append((neg_length + length, doc_index, start + length))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=30), st.booleans())
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(
    lengths, cut_to_fit
):
    spec = SequenceSpec(16, 2, cut_to_fit)
    placements = list(balance_sequences(lengths, spec))
    assert placements == list(brute_force_pack(lengths, spec))
    assert all(
        0 < placement.length <= spec.capacity - placement.offset
        for placement in placements
    )
    assert sum(placement.length for placement in placements) == sum(lengths)


def test_balances_by_quadratic_cost_instead_of_token_count():
    placements = list(
        balance_sequences([10, 4, 4, 4, 2], SequenceSpec(capacity=16, hidden_size=1))
    )
    assert [placement.sequence for placement in placements] == [0, 1, 1, 1, 1]


def test_packs_each_token_exactly_once_without_gaps(spark):
    rows = [*((n, random_text(n, 5 + 7 * n % 90)) for n in range(120)), *EDGE_CASE_ROWS]
    spec = SequenceSpec(capacity=100)
    encoder = Encoder(spark, 1)
    pieces_df = materialize(
        pack_documents(make_corpus(spark, rows), encoder, spec, pool_bytes=60_000)
    )

    packed_tokens = Counter()
    sequences = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, ID_DTYPE).tolist()
        assert (piece.length, piece.offset) == (
            len(ids),
            len(sequences[piece.sequence_id]),
        )
        sequences[piece.sequence_id] += ids
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
    encoded = zip(rows, reference_token_ids([text for _, text in rows], 1), strict=True)
    assert packed_tokens == Counter(
        (row[0], len(ids), *entry) for row, ids in encoded for entry in enumerate(ids)
    )
    assert max(map(len, sequences.values())) == 100
    assert 100 * len(sequences) - packed_tokens.total() < 4 * 100

    for sequence in assemble_sequences(pieces_df, spec, pad_id=7).collect():
        ids = sequences[sequence.sequence_id]
        padding = [] if len(ids).bit_count() == 1 else [7] * (100 - len(ids))
        assert np.frombuffer(sequence.ids, ID_DTYPE).tolist() == ids + padding

    assert collect_row_counts(
        pack_documents(
            make_corpus(spark, rows[::-1]).repartition(5), encoder, spec, 60_000
        )
    ) == collect_row_counts(pieces_df)


def test_empty_corpus_produces_no_pieces(spark):
    assert pack_documents(make_corpus(spark, []), Encoder(spark, 1)).isEmpty()
