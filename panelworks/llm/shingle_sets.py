"""Represent documents as compact, globally ordered sets of word shingles for similarity joins.

The document frequency of every shingle is computed exactly. Shingles that occur in a single document
cannot contribute to an overlap, so only their count is kept. Shingles that occur in exactly the same
documents are interchangeable, so they collapse into one *element* weighted by their count. Two long
near-duplicates therefore shrink to a few elements, and all overlap sizes are preserved.

Counting takes two shuffles. Each text chunk first groups its shingles by *pattern*, the set of documents
in the chunk that contain them, so even the most frequent shingle is emitted only once per chunk. Hash
buckets then aggregate the patterns and send a response back to each chunk. Shingles are compared by
their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from panelworks.llm.ragged import (
    find_equal_runs,
    from_binary_array,
    sizes_to_offsets,
    part_indices,
    concat_ranges,
    sum_by_part,
    to_binary_array,
    to_list_array,
)
from panelworks.llm.tasks import (
    Columns,
    count_chunks,
    repartition_round_robin,
    select_id_and_text,
    map_groups,
    map_partitions,
    iter_chunks,
    get_column_type,
)
from panelworks.llm.words import WHITESPACE_SPLIT_UNCASED, split_words
from panelworks.operators.skew import get_shuffle_partitions

# An element id stores a hash of its document set in this many low bits, and the log2 of its document frequency
# in the high bits. Sorting in ascending order therefore puts the rarest elements first.
_HOLDER_BITS = 57

_RESPONSE_DTYPE = np.dtype([("element", "<i8"), ("pattern", "<u4"), ("weight", "<u4")])
_CHUNKS_PER_BUCKET = 2

# Fields of the chunk metadata (`roster`) besides the document ids: the size of each document's shingle set, the
# number of documents in each pattern, and the indices of those documents.
_CHUNK_METADATA_FIELDS = ("sizes", "pattern_sizes", "pattern_slots")


def build_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction, chunk_bytes: int
) -> DataFrame:
    """Return one row per document with its `doc_id` and the `size` of its shingle set.

    Documents that share enough shingles with the corpus to possibly reach the threshold also get a `digest`
    (equal for equal sets), sorted `elements` with their `weights`, and a `commonness` score. `remaining` supports
    prefix filtering: any matching document must contain a prefix element, and for each of those it gives the
    total weight from that element onward.
    """
    texts = select_id_and_text(documents)
    num_buckets = max(
        count_chunks(texts, _CHUNKS_PER_BUCKET * chunk_bytes),
        get_shuffle_partitions(texts.sparkSession),
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk_index, chunk in enumerate(iter_chunks(batches, chunk_bytes)):
            yield _build_bucket_requests(
                chunk,
                TaskContext.get().partitionId() << 32 | chunk_index,
                width,
                num_buckets,
            )

    id_type = get_column_type(texts, "doc_id")
    # The metadata needed to decode a chunk's responses is sent with one of its requests, so texts are read only once.
    metadata_ddl = f"roster struct<doc_ids: array<{id_type}>, {', '.join(f'{name}: binary' for name in _CHUNK_METADATA_FIELDS)}>"
    # Sort so that a retried task produces the same chunks.
    requests = map_partitions(
        texts.sortWithinPartitions(F.xxhash64("doc_id", "text")),
        emit_requests,
        f"bucket int, portion long, shingles binary, patterns binary, holders binary, {metadata_ddl}",
    )
    requests = repartition_round_robin(requests, "bucket")
    responses = map_groups(
        requests,
        ["bucket"],
        _build_bucket_responses,
        f"portion long, answers binary, {metadata_ddl}",
    )
    return map_groups(
        responses,
        ["portion"],
        lambda group: _assemble_sets(group, threshold),
        f"""doc_id {id_type}, size long, digest binary, elements array<long>, weights array<int>,
        remaining array<long>, commonness double""",
    )


def _build_bucket_requests(
    chunk: pa.RecordBatch, chunk_id: int, width: int, num_buckets: int
) -> Columns:
    """Group a chunk's distinct shingles into one row per bucket, with their pattern ids and document counts.

    An extra final row carries the chunk metadata.
    """
    hashes, doc_indices = _hash_shingles(chunk["text"], width)
    run_starts, doc_counts = find_equal_runs(hashes)
    _, representatives, pattern_ids = np.unique(
        np.add.reduceat(_splitmix64(doc_indices), run_starts),
        return_index=True,
        return_inverse=True,
    )
    metadata_arrays = (
        np.bincount(doc_indices, minlength=len(chunk)),
        doc_counts[representatives],
        doc_indices[
            concat_ranges(run_starts[representatives], doc_counts[representatives])
        ],
    )
    blobs = (
        to_binary_array(values.astype("<u4"), [len(values)])
        for values in metadata_arrays
    )
    metadata = pa.StructArray.from_arrays(
        [to_list_array(chunk["doc_id"], [len(chunk)]), *blobs],
        ["doc_ids", *_CHUNK_METADATA_FIELDS],
    )
    bucket_ids = (hashes[run_starts] % num_buckets).astype(np.int64)
    order = np.argsort(bucket_ids * len(representatives) + pattern_ids)
    bucket_starts, bucket_sizes = find_equal_runs(bucket_ids[order])
    bucket_sizes = np.append(bucket_sizes, 0)
    return {
        "bucket": np.append(
            bucket_ids[order[bucket_starts]],
            xxh3_64_intdigest(str(chunk_id).encode()) % num_buckets,
        ),
        "portion": np.full(len(bucket_sizes), chunk_id),
        "shingles": to_binary_array(
            hashes[run_starts[order]].astype("<u8"), bucket_sizes
        ),
        "patterns": to_binary_array(pattern_ids[order].astype("<u4"), bucket_sizes),
        "holders": to_binary_array(doc_counts[order].astype("<u4"), bucket_sizes),
        "roster": pa.concat_arrays(
            [pa.nulls(len(bucket_starts), metadata.type), metadata]
        ),
    }


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs as two arrays, sorted by hash."""
    words = split_words(texts, WHITESPACE_SPLIT_UNCASED)
    # Append the empty word, since the padding in a short text's window points to the last entry.
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, [*words.vocabulary.to_pylist(), b""]), np.uint64
    )
    windows, window_counts = words.windows(width)
    hashes = np.zeros(len(windows), np.uint64)
    for codes in windows.T:
        hashes = _splitmix64(hashes ^ word_hashes[codes])
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = part_indices(window_counts)[order]
    run_starts, _ = find_equal_runs(hashes, doc_indices)
    return hashes[run_starts], doc_indices[run_starts]


def _build_bucket_responses(questions: pa.RecordBatch) -> Columns:
    """Aggregate one bucket's requests into (element, pattern, weight) records for each chunk."""
    shingles, request_sizes = from_binary_array(questions["shingles"], "<u8")
    order = np.argsort(shingles)
    _, chunk_counts = find_equal_runs(shingles[order])
    doc_frequencies = sum_by_part(
        from_binary_array(questions["holders"], "<u4")[0][order], chunk_counts
    )
    is_shared = doc_frequencies > 1
    order = order[np.repeat(is_shared, chunk_counts)]
    chunk_counts = chunk_counts[is_shared]

    request_indices = part_indices(request_sizes)[order]
    pattern_ids = from_binary_array(questions["patterns"], "<u4")[0][order]
    pattern_hashes = _splitmix64(
        _splitmix64(questions["portion"].to_numpy())[request_indices] + pattern_ids
    )
    doc_set_hashes = np.add.reduceat(
        pattern_hashes, sizes_to_offsets(chunk_counts)[:-1]
    ) >> (64 - _HOLDER_BITS)
    log_frequencies = np.log2(doc_frequencies[is_shared]).astype(np.int64)
    elements = np.repeat(
        log_frequencies << _HOLDER_BITS | doc_set_hashes.astype(np.int64), chunk_counts
    )

    order = np.lexsort((elements, request_indices))
    run_starts, weights = find_equal_runs(request_indices[order], elements[order])
    representatives = order[run_starts]
    records = np.rec.fromarrays(
        (elements[representatives], pattern_ids[representatives], weights),
        _RESPONSE_DTYPE,
    )
    record_counts = np.bincount(
        request_indices[representatives], minlength=len(questions)
    )
    has_payload = (record_counts > 0) | questions["roster"].is_valid().to_numpy(
        zero_copy_only=False
    )
    return {
        "portion": questions["portion"].filter(has_payload),
        "answers": to_binary_array(records, record_counts[has_payload]),
        "roster": questions["roster"].filter(has_payload),
    }


def _assemble_sets(responses: pa.RecordBatch, threshold: Fraction) -> Columns:
    """Build the shingle sets of a chunk's documents from its metadata and the responses of all buckets."""
    metadata = responses["roster"].drop_null()
    set_sizes, pattern_sizes, pattern_doc_indices = (
        from_binary_array(metadata.field(name), "<u4")[0].astype(np.int64)
        for name in _CHUNK_METADATA_FIELDS
    )
    records, _ = from_binary_array(responses["answers"], _RESPONSE_DTYPE)
    records = records[np.argsort(records["element"])]
    run_starts, run_lengths = find_equal_runs(records["element"])
    pattern_ids = records["pattern"][run_starts]
    doc_indices = pattern_doc_indices[
        concat_ranges(
            sizes_to_offsets(pattern_sizes)[pattern_ids], pattern_sizes[pattern_ids]
        )
    ]
    element_indices = part_indices(pattern_sizes[pattern_ids])[
        np.argsort(doc_indices, kind="stable")
    ]
    elements, weights = (
        records["element"][run_starts][element_indices],
        sum_by_part(records["weight"], run_lengths)[element_indices],
    )
    element_counts = np.bincount(doc_indices, minlength=len(set_sizes))

    min_overlap = np.maximum(
        -(-set_sizes * threshold.numerator // threshold.denominator), 1
    )
    shared_counts = sum_by_part(weights, element_counts)
    can_match = shared_counts >= min_overlap
    elements, weights = (
        elements[np.repeat(can_match, element_counts)],
        weights[np.repeat(can_match, element_counts)],
    )
    element_counts = element_counts * can_match
    element_docs = part_indices(element_counts)
    doc_offsets = sizes_to_offsets(element_counts)
    cumulative_weights = sizes_to_offsets(weights)
    remaining = (
        cumulative_weights[doc_offsets[1:]][element_docs] - cumulative_weights[:-1]
    )
    in_prefix = remaining >= min_overlap[element_docs]

    def compute_digest(doc_index: int) -> bytes:
        # A set containing shingles unique to its document cannot equal any other set, so salt its digest.
        salt = (
            f"{responses['portion'][0]}:{doc_index}"
            if shared_counts[doc_index] < set_sizes[doc_index]
            else ""
        )
        return xxh3_128_digest(
            elements[doc_offsets[doc_index] : doc_offsets[doc_index + 1]].tobytes()
            + salt.encode()
        )

    return {
        "doc_id": metadata.field("doc_ids").flatten(),
        "size": set_sizes,
        "digest": [
            compute_digest(doc_index) if is_candidate else None
            for doc_index, is_candidate in enumerate(can_match.tolist())
        ],
        "elements": to_list_array(elements, element_counts),
        "weights": to_list_array(weights, element_counts),
        "remaining": to_list_array(
            remaining[in_prefix], sum_by_part(in_prefix, element_counts)
        ),
        "commonness": sum_by_part((elements >> _HOLDER_BITS) * weights, element_counts)
        / np.maximum(set_sizes, 1),
    }


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31
