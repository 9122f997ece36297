"""A single segment of a positional inverted index, with phrase search over word windows.

A segment assigns consecutive positions to the words of all its documents and stores a posting list of
positions for each term.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from panelworks.llm.ragged import (
    from_binary_array,
    sizes_to_offsets,
    part_indices,
    concat_ranges,
    slices_by_budget,
    to_binary_array,
)
from panelworks.llm.words import NO_WORD, TokenizedTexts

POSTINGS_SCHEMA = "word_counts array<int>, terms binary, term_bytes binary, frequencies binary, gaps binary"

_COUNT_DTYPE = np.dtype("<u4")
_POSITION_BITS = 32

# Windows are searched in batches of about this many candidate positions.
_CANDIDATES_PER_BATCH = 1 << 19


class Stretches(NamedTuple):
    """Half-open position intervals [`start`, `end`), each associated with a `key`."""

    key: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Stretches":
        return Stretches(*(column[indexer] for column in self))

    def merged(self) -> "Stretches":
        """Merge overlapping intervals that have the same key."""
        key, start, end = self.take(np.lexsort((self.start, self.key)))
        key_offset = key << _POSITION_BITS
        running_max_end = np.maximum.accumulate(key_offset + end)
        group_starts = np.flatnonzero(
            key_offset + start >= np.concatenate(([0], running_max_end))[:-1]
        )
        return Stretches(
            key[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        )


def build_postings(words: TokenizedTexts) -> dict:
    """Build a segment's `POSTINGS_SCHEMA` columns. Positions are delta-encoded so that they compress well."""
    postings = np.sort(
        words.codes.astype(np.int64) << _POSITION_BITS | np.arange(len(words.codes))
    )
    terms, term_bytes = from_binary_array(words.vocabulary, np.uint8)
    return {
        "word_counts": words.counts.astype(np.int32),
        "terms": terms.tobytes(),
        "term_bytes": term_bytes.astype(_COUNT_DTYPE).tobytes(),
        "frequencies": np.bincount(words.codes).astype(_COUNT_DTYPE).tobytes(),
        "gaps": np.diff(postings, prepend=0).astype(_COUNT_DTYPE).tobytes(),
    }


class Postings:
    """An index segment deserialized for searching."""

    def __init__(self, segment: dict):
        self.terms = to_binary_array(
            np.frombuffer(segment["terms"], np.uint8),
            np.frombuffer(segment["term_bytes"], _COUNT_DTYPE),
        )
        self.document_starts = sizes_to_offsets(segment["word_counts"])
        self._frequencies = np.frombuffer(segment["frequencies"], _COUNT_DTYPE).astype(
            np.int64
        )
        self._list_starts = sizes_to_offsets(self._frequencies)
        self._positions = np.cumsum(
            np.frombuffer(segment["gaps"], _COUNT_DTYPE), dtype=np.uint32
        )
        # Flatten all posting lists into one sorted array, ending in a sentinel greater than any search key.
        keys = part_indices(self._frequencies) << _POSITION_BITS | self._positions
        self._keys = np.append(keys, len(self._frequencies) << _POSITION_BITS)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_starts, positions, "right") - 1

    def find(self, windows: np.ndarray, slop: int) -> Iterator[Stretches]:
        """Find in-order matches of each row of terms within a document, allowing up to `slop` intervening words.

        Each interval's key is its row index in `windows`. Rows may be right-padded with `NO_WORD`.
        """
        frequencies = np.append(self._frequencies, np.iinfo(np.int64).max)[windows]
        frequency_order = np.argsort(frequencies, axis=1, kind="stable")
        for batch in slices_by_budget(
            frequencies.min(axis=1) * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            matches = self._intersect(windows[batch], frequency_order[batch], slop)
            yield matches._replace(key=matches.key + batch.start)

    def _intersect(
        self, windows: np.ndarray, frequency_order: np.ndarray, slop: int
    ) -> Stretches:
        # Candidate starts come from the rarest term's posting list, shifted back by the term's offset in the window.
        rarest_terms = windows[np.arange(len(windows)), frequency_order[:, 0]]
        row = part_indices(self._frequencies[rarest_terms])
        start = (
            self._positions[
                concat_ranges(
                    self._list_starts[rarest_terms], self._frequencies[rarest_terms]
                )
            ]
            - frequency_order[row, 0]
        )
        row = np.repeat(row, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        row, start = row[start >= 0], start[start >= 0]
        if slop:
            row, start = np.divmod(
                np.unique(row << _POSITION_BITS | start), 1 << _POSITION_BITS
            )
        for rank in range(1, windows.shape[1]):
            offset = frequency_order[row, rank]
            term = windows[row, offset]
            within_slop = (term == NO_WORD) | (
                self._distance_to_next(term, start + offset) <= slop
            )
            row, start = row[within_slop], start[within_slop]

        # Every term is within `slop` of its expected position. Scan them in order to verify each match and find its end.
        starts_with_first_term = self._distance_to_next(windows[row, 0], start) == 0
        matches = Stretches(row, start, start + 1).take(starts_with_first_term)
        for offset in range(1, windows.shape[1]):
            term = windows[matches.key, offset]
            end = np.where(
                term == NO_WORD,
                matches.end,
                matches.end + self._distance_to_next(term, matches.end) + 1,
            )
            matches = matches._replace(end=end).take(
                end - matches.start <= offset + 1 + slop
            )
        return matches.take(
            self.document_at(matches.start) == self.document_at(matches.end - 1)
        )

    def _distance_to_next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence, or more than any segment's length if none."""
        search_keys = terms.astype(np.int64) << _POSITION_BITS | positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys
