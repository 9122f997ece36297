"""Tokenize a batch of texts into words, dictionary-encoded as integer IDs."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelworks.llm.ragged import (
    from_binary_array,
    sizes_to_offsets,
    concat_ranges,
    to_binary_array,
)

_SPACE = ord(" ")


def _build_split_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table mapping separators to spaces. Call `.lower()` on it to also lowercase A-Z."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


# Words are delimited by ASCII whitespace.
WHITESPACE_SPLIT_CASED = _build_split_table(b" \t\n\v\f\r")
WHITESPACE_SPLIT_UNCASED = WHITESPACE_SPLIT_CASED.lower()
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_SPLIT_UNCASED = _build_split_table(
    byte for byte in range(128) if not chr(byte).isalnum()
).lower()

NO_WORD = -1


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: `codes` has each word's `vocabulary` index in order, `counts` the words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams of `width` words as rows of codes, along with the number of n-grams per text.

        A text with at least one but fewer than `width` words yields a single row padded with `NO_WORD`.
        """
        padded_lengths = np.where(self.counts > 0, np.maximum(self.counts, width), 0)
        offsets = sizes_to_offsets(padded_lengths)
        padded = np.full(offsets[-1] + width, NO_WORD, np.int32)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.codes
        ngram_counts = np.maximum(padded_lengths - width + 1, 0)
        return (
            np.lib.stride_tricks.sliding_window_view(padded, width)[
                concat_ranges(offsets[:-1], ngram_counts)
            ],
            ngram_counts,
        )


def split_words(texts: pa.Array, split_table: bytes) -> TokenizedTexts:
    """Tokenize texts using one of this module's split tables. Null texts yield no words."""
    data, sizes = from_binary_array(texts, np.uint8)
    offsets = sizes_to_offsets(sizes)
    normalized = data.tobytes().translate(split_table)
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    is_boundary = np.zeros(len(normalized) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word_start = in_word[boundaries[:-1]]
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    words = to_binary_array(
        word_bytes, np.diff(boundaries)[is_word_start]
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(boundaries[:-1][is_word_start], offsets))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)
