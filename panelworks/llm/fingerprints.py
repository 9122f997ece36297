"""Text fingerprints from polynomial prefix hashes, based on Karp and Rabin, "Efficient randomized
pattern-matching algorithms" (1987).

One pass over a text's code points computes the hash of every prefix. The hash of any span can be derived
from two prefix hashes, so spans of any length are compared in constant time, and the first mismatch between
two texts is found by binary search. The three moduli give a 96-bit hash, which makes accidental collisions
negligible but does not protect against adversarial ones.

The public functions return column expressions. They treat null text as an empty string and use zero-based
code point offsets.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelworks.llm.ragged import sizes_to_offsets
from panelworks.llm.tasks import or_empty, iter_chunk_slices

# The three largest primes below 2^32, so the product of two residues fits in 64 bits. Each has its own base.
MODULI = (4_294_967_291, 4_294_967_279, 4_294_967_231)
BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

_CHUNK_BYTES = 1 << 20
_MODULI_ARRAY = np.array(MODULI, np.uint64)[:, None]


class PowerCache:
    """A cache of the modular powers of the bases, extended on demand."""

    def __init__(self):
        self._table = np.ones((len(MODULI), 1), np.uint32)

    def up_to(self, exponent: int) -> np.ndarray:
        while (num_cached := self._table.shape[1]) <= exponent:
            new_powers = (
                self._table[:, : exponent + 1 - num_cached]
                * _base_powers(num_cached)
                % _MODULI_ARRAY
            )
            self._table = np.hstack((self._table, new_powers.astype(np.uint32)))
        return self._table


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. Methods take and return one value per text."""

    def __init__(self, texts: list[str], powers: PowerCache):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._starts = sizes_to_offsets(self.lengths)[:-1]
        # Add 1 to each code point so that a trailing U+0000 still changes the hash.
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), "<u4"
        ) + np.uint64(1)
        self._total = len(code_points)
        self._powers = powers.up_to(self._total)
        self._unshift = _base_powers(-self._total)
        self._sums = np.zeros((len(MODULI), self._total + 1), np.uint32)
        for sums, weights, modulus in zip(
            self._sums, self._powers, MODULI, strict=True
        ):
            sums[1:] = (
                np.cumsum(code_points * weights[: self._total] % modulus) % modulus
            )

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each span as the sum of (code point + 1) * base^i per modulus. Spans must lie within their texts."""
        offsets = self._starts + starts
        shifted = (
            _MODULI_ARRAY + self._sums[:, offsets + lengths] - self._sums[:, offsets]
        ) % _MODULI_ARRAY
        return (
            shifted
            * self._powers[:, self._total - offsets]
            % _MODULI_ARRAY
            * self._unshift
            % _MODULI_ARRAY
        )

    def digests(self) -> list[str]:
        return [
            text_hash.tobytes().hex()
            for text_hash in self.spans(0, self.lengths).T.astype(">u4")
        ]


def fingerprint(text: Column | str) -> Column:
    """Return a hash of the text as 24 hex digits. Barring collisions, only equal texts share a fingerprint."""
    return _apply_prefix_hash_udf(
        "string", lambda hashes: pa.array(hashes.digests(), pa.string()), [text]
    )


def spans_equal(
    left: Column | str,
    left_start: Column,
    right: Column | str,
    right_start: Column,
    length: Column,
) -> Column:
    """Return whether two spans are equal; false if either is out of bounds or a start or length is null or negative."""

    def compare(
        left: PrefixHashes, right: PrefixHashes, left_start, right_start, length
    ) -> pa.Array:
        in_bounds = (length >= 0) & (
            length <= _remaining_length(left, left_start, right, right_start)
        )
        return pa.array(
            in_bounds
            & _span_hashes_equal(
                left,
                left_start * in_bounds,
                right,
                right_start * in_bounds,
                length * in_bounds,
            )
        )

    return _apply_prefix_hash_udf(
        "boolean", compare, [left, right], [left_start, right_start, length]
    )


def longest_common_extension(
    left: Column | str, left_start: Column, right: Column | str, right_start: Column
) -> Column:
    """Return the match length in code points from the given offsets, or 0 if either is null or out of bounds."""

    def compute_extension(
        left: PrefixHashes, right: PrefixHashes, left_start, right_start
    ) -> pa.Array:
        remaining = _remaining_length(left, left_start, right, right_start)
        left_start, right_start = left_start * (remaining >= 0), right_start * (
            remaining >= 0
        )
        return pa.array(
            _longest_match_length(
                lambda n: _span_hashes_equal(left, left_start, right, right_start, n),
                np.maximum(remaining, 0),
            )
        )

    return _apply_prefix_hash_udf(
        "long", compute_extension, [left, right], [left_start, right_start]
    )


def compare_texts(text: Column | str, **others: Column | str) -> Column:
    """Return a struct with the text's `fingerprint` and one comparison field per keyword argument.

    Each comparison holds the other text's `fingerprint`, the lengths of the `common_prefix` and of the
    non-overlapping `common_suffix`, and `likeness`, the fraction of the longer text that these two cover.
    `likeness` is 1 only for equal texts, including two empty ones. The edited region lies between the prefix
    and the suffix.
    """

    def compare(text_hashes: PrefixHashes, *other_hashes: PrefixHashes) -> pa.Array:
        fields = [
            pa.array(text_hashes.digests(), pa.string()),
            *(_build_comparison(text_hashes, other) for other in other_hashes),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", *others])

    comparison_type = "struct<fingerprint: string, common_prefix: long, common_suffix: long, likeness: double>"
    schema = ", ".join(
        ["fingerprint string", *(f"{name} {comparison_type}" for name in others)]
    )
    return _apply_prefix_hash_udf(schema, compare, [text, *others.values()])


def _build_comparison(left: PrefixHashes, right: PrefixHashes) -> pa.Array:
    min_lengths = np.minimum(left.lengths, right.lengths)
    max_lengths = np.maximum(left.lengths, right.lengths)
    prefix = _longest_match_length(
        lambda n: _span_hashes_equal(left, 0, right, 0, n), min_lengths
    )
    suffix = _longest_match_length(
        lambda n: _span_hashes_equal(
            left, left.lengths - n, right, right.lengths - n, n
        ),
        min_lengths - prefix,
    )
    similarity = np.where(
        max_lengths > 0, (prefix + suffix) / np.maximum(max_lengths, 1), 1.0
    )
    fields = [pa.array(right.digests(), pa.string()), prefix, suffix, similarity]
    return pa.StructArray.from_arrays(
        fields, ["fingerprint", "common_prefix", "common_suffix", "likeness"]
    )


def _longest_match_length(
    match_fn: Callable[[np.ndarray], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Binary search for each row's longest matching length, up to that row's limit."""
    low, high = np.zeros_like(limits), limits
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = match_fn(mid)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


def _span_hashes_equal(
    left: PrefixHashes,
    left_start,
    right: PrefixHashes,
    right_start,
    lengths: np.ndarray,
) -> np.ndarray:
    return (left.spans(left_start, lengths) == right.spans(right_start, lengths)).all(
        axis=0
    )


def _remaining_length(
    left: PrefixHashes,
    left_start: np.ndarray,
    right: PrefixHashes,
    right_start: np.ndarray,
) -> np.ndarray:
    """Return the shorter of the two remaining lengths; negative if either offset is out of bounds."""
    remaining = np.minimum(left.lengths - left_start, right.lengths - right_start)
    return np.where(np.minimum(left_start, right_start) >= 0, remaining, -1)


def _base_powers(exponent: int) -> np.ndarray:
    return np.array(
        [
            [pow(base, exponent, modulus)]
            for base, modulus in zip(BASES, MODULI, strict=True)
        ],
        np.uint64,
    )


def _apply_prefix_hash_udf(
    schema: str,
    func: Callable[..., pa.Array],
    text_cols: Sequence[Column | str],
    numeric_cols: Sequence[Column] = (),
) -> Column:
    """Apply `func` chunk by chunk, in an Arrow UDF, to the text columns' prefix hashes and the numeric columns."""
    num_text_cols = len(text_cols)

    @F.arrow_udf(schema)
    def prefix_hashes(*columns: pa.Array) -> pa.Array:
        powers, results = PowerCache(), []
        for row_slice in iter_chunk_slices(
            *columns[:num_text_cols], portion_bytes=_CHUNK_BYTES
        ):
            hashes = (
                PrefixHashes(column[row_slice].to_pylist(), powers)
                for column in columns[:num_text_cols]
            )
            results.append(
                func(
                    *hashes,
                    *(
                        column[row_slice].to_numpy()
                        for column in columns[num_text_cols:]
                    ),
                )
            )
        return pa.concat_arrays(results)

    return prefix_hashes(
        *map(or_empty, text_cols),
        *(F.coalesce(column.cast("long"), F.lit(-1)) for column in numeric_cols),
    )
