"""Directly addressable codes, based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to
variable-length codes" (2013).

Each value is split into fixed-width bit chunks. Level k stores the k-th chunk of every value that has one,
plus a continuation bitmap marking the values with more chunks. The rank of a value's bit (the number of
set bits before it) is its index in the next level, and a rank directory provides it in constant time.
"""

from typing import NamedTuple

import numpy as np

from panelworks.llm.ragged import sizes_to_offsets

CHUNK_BITS = (1, 2, 4, 8)

_WORD_BITS = 64
# Each superblock stores one absolute rank. Relative ranks within a superblock fit in 16 bits.
_WORDS_PER_SUPERBLOCK = 1024


class Level(NamedTuple):
    """The chunks, continuation bitmap and rank directory of one level. The last level has only chunks."""

    chunks: np.ndarray
    continues: np.ndarray
    stretch_ranks: np.ndarray
    word_ranks: np.ndarray


LEVEL_DTYPES = Level(np.dtype("u1"), np.dtype("<u8"), np.dtype("<i8"), np.dtype("<u2"))


class AddressableCodes(NamedTuple):
    """A variable-length encoding of `length` unsigned 32-bit values, in which smaller values use fewer bits."""

    length: int
    chunk_bits: int
    levels: list[Level]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`. Each lookup takes a constant number of reads per level."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < self.length:
            raise IndexError(f"Positions must lie between 0 and {self.length - 1}")
        values = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        for depth, level in enumerate(self.levels):
            byte_index, shift = np.divmod(positions * self.chunk_bits, 8)
            chunks = (level.chunks[byte_index] >> shift) & ((1 << self.chunk_bits) - 1)
            values[pending] |= chunks.astype(np.uint32) << (depth * self.chunk_bits)
            if len(level.continues):
                has_next, ranks = _lookup_bits_and_ranks(level, positions)
                pending = pending[has_next]
                positions = ranks[has_next]
        return values

    def decode(self) -> np.ndarray:
        """Decode all values in one pass per level."""
        values = _unpack_chunks(self.levels[0].chunks, self.chunk_bits, self.length)
        pending = None
        for depth in range(1, len(self.levels)):
            bits = np.unpackbits(
                self.levels[depth - 1].continues.view(np.uint8), bitorder="little"
            )
            continued_indices = np.flatnonzero(bits.view(bool))
            pending = (
                continued_indices if pending is None else pending[continued_indices]
            )
            chunks = _unpack_chunks(
                self.levels[depth].chunks, self.chunk_bits, len(pending)
            )
            values[pending] |= chunks << (depth * self.chunk_bits)
        return values


def encode(values: np.ndarray, chunk_bits: int) -> AddressableCodes:
    """Encode unsigned 32-bit values. `chunk_bits` must be one of `CHUNK_BITS`."""
    codes = AddressableCodes(len(values), chunk_bits, [])
    while len(values) or not codes.levels:
        chunks = _pack_chunks(
            values.astype(np.uint8) & ((1 << chunk_bits) - 1), chunk_bits
        )
        has_next = values >= 1 << chunk_bits
        values = values[has_next] >> chunk_bits
        codes.levels.append(
            Level(
                chunks, *_build_rank_bitmap(has_next if len(values) else has_next[:0])
            )
        )
    return codes


def _build_rank_bitmap(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.packbits(
        np.pad(bits, (0, -len(bits) % _WORD_BITS)), bitorder="little"
    ).view(LEVEL_DTYPES.continues)
    ranks = sizes_to_offsets(np.bitwise_count(words))[:-1]
    superblock_ranks = ranks[::_WORDS_PER_SUPERBLOCK]
    word_ranks = (
        ranks - superblock_ranks[np.arange(len(words)) // _WORDS_PER_SUPERBLOCK]
    )
    return (
        words,
        superblock_ranks.astype(LEVEL_DTYPES.stretch_ranks),
        word_ranks.astype(LEVEL_DTYPES.word_ranks),
    )


def _lookup_bits_and_ranks(
    level: Level, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    word_index, bit_offset = np.divmod(positions, _WORD_BITS)
    words = level.continues[word_index]
    mask = np.uint64(1) << bit_offset.astype(np.uint64)
    base_ranks = (
        level.stretch_ranks[word_index // _WORDS_PER_SUPERBLOCK]
        + level.word_ranks[word_index]
    )
    return (words & mask) != 0, base_ranks + np.bitwise_count(words & (mask - 1))


def _pack_chunks(chunks: np.ndarray, chunk_bits: int) -> np.ndarray:
    chunks_per_byte = 8 // chunk_bits
    packed = chunks[::chunks_per_byte].copy()
    for offset in range(1, chunks_per_byte):
        strided_chunks = chunks[offset::chunks_per_byte]
        packed[: len(strided_chunks)] |= strided_chunks << (offset * chunk_bits)
    return packed


def _unpack_chunks(packed: np.ndarray, chunk_bits: int, count: int) -> np.ndarray:
    chunks = np.stack(
        [packed >> shift for shift in range(0, 8, chunk_bits)], axis=1
    ) & ((1 << chunk_bits) - 1)
    return chunks.ravel()[:count].astype(np.uint32)
