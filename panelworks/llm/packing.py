"""Cost-balanced packing of documents into training sequences.

With intra-document attention masking, the cost of a sequence is the sum of its segments' linear and
quadratic terms. Greedily assigning the most expensive segments first, each to the lowest-cost sequence
with enough space, balances that cost and avoids straggler devices.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.ragged import to_binary_array
from panelworks.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    count_chunks,
    repartition_round_robin,
    select_id_and_text,
    map_groups,
    get_column_type,
)
from panelworks.llm.tokens import ID_DTYPE, Encoder


@dataclass(frozen=True)
class SequenceSpec:
    """Packing configuration: the sequence capacity and the hidden size of the target model.

    With `cut_to_fit`, a document that fits in no sequence is split to fill the one with the most free space.
    Otherwise it starts a new sequence, so only documents longer than `capacity` are split.
    """

    capacity: int = 2048
    hidden_size: int = 2048
    cut_to_fit: bool = True

    def __post_init__(self):
        if min(self.capacity, self.hidden_size) < 1:
            raise ValueError("capacity and hidden_size must be positive")

    def cost(self, length: int | Column) -> float | Column:
        """Return a segment's compute cost in tokens. A layer of width d costs 24 d^2 per token and 4 d per token pair."""
        return length + length * length / (6 * self.hidden_size)


class Placement(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    spec: SequenceSpec = SequenceSpec(),
    pool_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize the documents and assign every token to exactly one segment of a sequence.

    Returns one row per segment: `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    its `sequence_id` and `offset` in that sequence, and its token `ids` as little-endian 32-bit integers.

    Documents are hash-partitioned into pools of about `pool_bytes` of text, and each pool is packed
    independently. This mixes sources and makes the result independent of input order and partitioning.
    With `cut_to_fit`, each pool has less than one sequence of padding. Null or empty text yields a segment
    with only the end-of-document token, duplicate rows are all packed, and length ties are broken by `doc_id`.
    """
    texts_df = select_id_and_text(documents)
    num_pools = count_chunks(texts_df, pool_bytes)

    def pack_pool(pool: pa.RecordBatch) -> Columns:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, token_counts = encoder.encode(pool["text"])
        # Sorted by document, the segments are contiguous in `token_ids`.
        placements = Placement(
            *np.array(sorted(balance_sequences(token_counts.tolist(), spec))).T
        )
        return {
            "doc_id": pool["doc_id"].take(placements.document),
            "start": placements.start,
            "length": placements.length,
            "doc_tokens": token_counts[placements.document],
            "sequence_id": placements.sequence * num_pools + pool["pool"][0].as_py(),
            "offset": placements.offset,
            "ids": to_binary_array(token_ids, placements.length),
        }

    pooled_df = texts_df.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "text"), num_pools).cast("int")
    )
    schema = f"""doc_id {get_column_type(texts_df, "doc_id")}, start long, length long, doc_tokens long,
        sequence_id long, offset long, ids binary"""
    return map_groups(
        repartition_round_robin(pooled_df, "pool"), ["pool"], pack_pool, schema
    )


def balance_sequences(
    lengths: Sequence[int], spec: SequenceSpec
) -> Iterator[Placement]:
    """Assign documents in descending order of cost, each to the lowest-cost sequence with enough space."""
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    min_sequences = -(-sum(lengths) // spec.capacity)
    used_tokens = [0] * min_sequences
    costs = [0.0] * min_sequences
    # Lengths never increase, so a sequence that fits one document fits all later ones until it is assigned one.
    cost_heap: list[tuple[float, int]] = []
    usage_heap = [(0, seq_idx) for seq_idx in range(min_sequences)]
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        remaining = -neg_length
        while usage_heap and usage_heap[0][0] + remaining <= spec.capacity:
            _, seq_idx = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))
        if cost_heap or spec.cut_to_fit or remaining > spec.capacity:
            _, seq_idx = heapq.heappop(cost_heap or usage_heap)
        else:
            seq_idx = len(used_tokens)
            used_tokens.append(0)
            costs.append(0.0)
        length = min(remaining, spec.capacity - used_tokens[seq_idx])
        yield Placement(doc_idx, start, length, seq_idx, used_tokens[seq_idx])
        used_tokens[seq_idx] += length
        costs[seq_idx] += spec.cost(length)
        heapq.heappush(usage_heap, (used_tokens[seq_idx], seq_idx))
        if length < remaining:
            heapq.heappush(pending, (length - remaining, doc_idx, start + length))


def assemble_sequences(
    segments: DataFrame, spec: SequenceSpec = SequenceSpec(), pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, `cost`, segment start offsets (`boundaries`) and `ids`.

    Token ids are padded to the capacity unless their count is a power of two, which can be batched unpadded.
    """
    sequences_df = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum(spec.cost(F.col("length"))).alias("cost"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        token_ids,
        spec.capacity * ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        "cost",
        F.col("pieces.offset").alias("boundaries"),
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )
