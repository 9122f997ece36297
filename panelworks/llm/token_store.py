"""Store token ids in binary files that allow random access to a token without decoding its neighbours.

A store is a folder of `part-<n>.dac` files and a Parquet table, `manifest`, which is written last. Read
in name order, the files contain the documents sorted by `doc_id`. Each file is a sequence of segments,
and the manifest has one row per segment: `file`, `byte_offset`, `byte_size`, `n_tokens` and `start`, the
global offset of its first token.

A segment consists of the magic bytes `TOKDAC01`, the array count, the array sizes in bytes, and the arrays,
each padded to a multiple of eight bytes. All numbers are little-endian. The arrays are the code chunk
size in bits, the document ids, their validity mask, the token count per document, the segment's token
ids by descending frequency, and four arrays per level of the directly addressable codes (DAC). Each
token is encoded as its frequency rank.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.llm.addressable_codes import (
    CHUNK_BITS,
    LEVEL_DTYPES,
    AddressableCodes,
    Level,
    encode,
)
from panelworks.llm.files import read_file_range, require_empty_folder
from panelworks.llm.ragged import find_equal_runs, sizes_to_offsets, to_binary_array
from panelworks.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    select_id_and_text,
    map_partitions,
    iter_chunks,
)
from panelworks.llm.tokens import ID_DTYPE, Encoder
from panelworks.operators.skew import lookup_join, repartition_by_keys
from panelworks.storage.files import create_file
from panelworks.storage.folders import qualified_uri
from panelworks.storage.scratch import materialize

_MAGIC = b"TOKDAC01"
_LONG_DTYPE = np.dtype("<i8")
_MANIFEST_SCHEMA = (
    "file string, byte_offset long, byte_size long, n_tokens long, start long"
)

# Positions are matched to segments with an equi-join on bins of this many tokens.
_TOKENS_PER_BATCH = 1 << 20


class Segment(NamedTuple):
    """A run of consecutive documents and their encoded tokens."""

    doc_ids: pa.Array
    counts: np.ndarray
    vocabulary: np.ndarray
    codes: AddressableCodes

    @classmethod
    def of(
        cls,
        doc_ids: pa.Array,
        token_ids: np.ndarray,
        counts: np.ndarray,
        chunk_bits: int,
    ) -> "Segment":
        frequencies = np.bincount(token_ids)
        vocabulary = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ]
        ranks = np.zeros(len(frequencies), np.uint32)
        ranks[vocabulary] = np.arange(len(vocabulary))
        return cls(
            doc_ids,
            counts,
            vocabulary.astype(ID_DTYPE),
            encode(ranks[token_ids], chunk_bits),
        )

    @classmethod
    def over(cls, buffer: pa.Buffer | bytes) -> "Segment":
        """Return a view of a serialized segment without copying or decoding any tokens."""
        data = np.frombuffer(buffer, np.uint8)
        if data[:8].tobytes() != _MAGIC:
            raise ValueError("This is not a segment of a token store")
        num_arrays = int(data[8:16].view(_LONG_DTYPE)[0])
        sizes = data[16 : 16 + 8 * num_arrays].view(_LONG_DTYPE)
        starts = 16 + 8 * num_arrays + sizes_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(data):
            raise ValueError("A segment of the token store is cut off")
        arrays = (
            data[start : start + size]
            for start, size in zip(starts[:-1], sizes, strict=True)
        )
        chunk_bits, doc_ids, has_id, counts, vocabulary = (
            next(arrays).view(dtype)
            for dtype in (np.uint8, _LONG_DTYPE, bool, _LONG_DTYPE, ID_DTYPE)
        )
        levels = [
            Level(chunks, *(next(arrays).view(dtype) for dtype in LEVEL_DTYPES[1:]))
            for chunks in arrays
        ]
        codes = AddressableCodes(int(counts.sum()), int(chunk_bits[0]), levels)
        return cls(pa.array(doc_ids, mask=~has_id), counts, vocabulary, codes)

    def to_bytes(self) -> bytes:
        arrays = [
            np.array([self.codes.chunk_bits], np.uint8),
            self.doc_ids.fill_null(0).to_numpy().astype(_LONG_DTYPE),
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False),
            self.counts.astype(_LONG_DTYPE),
            self.vocabulary,
            *chain.from_iterable(self.codes.levels),
        ]
        header = np.array(
            [len(arrays), *(array.nbytes for array in arrays)], _LONG_DTYPE
        )
        return _MAGIC + b"".join(
            array.tobytes() + bytes(-array.nbytes % 8) for array in (header, *arrays)
        )


def write_tokens(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    chunk_bits: int = 8,
    segment_bytes: int = CHUNK_BYTES,
) -> None:
    """Tokenize documents with integer ids and write them to a new store, one segment per `segment_bytes` of text.

    A null or empty text is stored as just the end-of-text token. Null ids sort first, ties are broken by a
    hash of the text, and duplicate rows are kept. Empty input produces an empty manifest.
    """
    if chunk_bits not in CHUNK_BITS:
        raise ValueError(f"chunk_bits must be one of {CHUNK_BITS}")
    uri = require_empty_folder(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.dac"
        byte_sizes = []
        token_counts = []
        with create_file(uri, file_name) as file:
            for chunk in iter_chunks(chain([first_batch], batches), segment_bytes):
                segment = Segment.of(
                    chunk["doc_id"], *encoder.encode(chunk["text"]), chunk_bits
                )
                byte_sizes.append(file.write(segment.to_bytes()))
                token_counts.append(segment.codes.length)
        yield {
            "file": [file_name] * len(byte_sizes),
            "byte_offset": sizes_to_offsets(byte_sizes)[:-1],
            "byte_size": byte_sizes,
            "n_tokens": token_counts,
            "start": sizes_to_offsets(token_counts)[:-1],
        }

    texts = select_id_and_text(documents).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    segments = materialize(
        map_partitions(
            texts.orderBy("doc_id", F.xxhash64("text")),
            write_partition,
            _MANIFEST_SCHEMA,
        )
    )
    # This unpartitioned window stays small because there is only one file per task.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_totals = segments.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    file_offsets = file_totals.select(
        "file",
        F.coalesce(F.sum("tokens").over(preceding_files), F.lit(0)).alias("before"),
    )
    manifest = (
        segments.join(file_offsets, "file")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("before")
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens`, and `ids` as packed 32-bit integers."""
    uri = qualified_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            segment = _open_segment(uri, entry)
            yield {
                "doc_id": segment.doc_ids,
                "start": entry["start"] + sizes_to_offsets(segment.counts)[:-1],
                "n_tokens": segment.counts,
                "ids": to_binary_array(
                    segment.vocabulary[segment.codes.decode()], segment.counts
                ),
            }

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        repartition_by_keys(_read_manifest(spark, folder), "start"),
        read_partition,
        schema,
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the `token_id` and `doc_id` at each global `position`. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    uri = qualified_uri(spark, folder)

    def lookup_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for run_start, run_length in zip(
                *find_equal_runs(batch["start"].to_numpy()), strict=True
            ):
                (entry,) = batch.slice(run_start, 1).to_pylist()
                segment = _open_segment(uri, entry)
                global_positions = (
                    batch["position"].slice(run_start, run_length).to_numpy()
                )
                local_positions = global_positions - entry["start"]
                yield {
                    "position": global_positions,
                    "token_id": segment.vocabulary[segment.codes.at(local_positions)],
                    "doc_id": segment.doc_ids.take(
                        np.searchsorted(
                            np.cumsum(segment.counts), local_positions, "right"
                        )
                    ),
                }

    position = F.col("position")
    start = F.col("start")
    last = F.col("start") + F.col("n_tokens") - 1
    bins = F.sequence(
        F.floor(start / _TOKENS_PER_BATCH), F.floor(last / _TOKENS_PER_BATCH)
    )
    segments = _read_manifest(spark, folder).withColumn("stretch", F.explode(bins))
    binned_positions = positions.select(
        position.cast("long"), F.floor(position / _TOKENS_PER_BATCH).alias("stretch")
    )
    matched = lookup_join(binned_positions, segments, ["stretch"]).filter(
        position.between(start, last)
    )
    return map_partitions(
        matched.sortWithinPartitions(position),
        lookup_partition,
        "position long, token_id long, doc_id long",
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _open_segment(folder: str, entry: dict) -> Segment:
    return Segment.over(
        read_file_range(
            f"{folder}/{entry['file']}", entry["byte_offset"], entry["byte_size"]
        )
    )
