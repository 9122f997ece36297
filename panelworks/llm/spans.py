"""Find and replace text spans with built-in Spark functions, without a shuffle and in near-linear time.

Offsets are zero-based and measured in code points. A span's `end` is exclusive.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of context characters on each side of a match.
CONTEXT_CHARS = 40

_WIDE_CHARSET, _WIDE_BYTES = "UTF-32", 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it on every reference."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must never match the empty string.

    Each match has `start`, `end`, `text` and `context`, the surrounding text up to the adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, index: Column, end: Column) -> Column:
            before = F.right(gaps[index], F.lit(CONTEXT_CHARS))
            after = F.left(gaps[index + 1], F.lit(CONTEXT_CHARS))
            return F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
                F.concat_ws(" ", before, after).alias("context"),
            )

        ends = _prefix_scan(
            F.transform(
                matches, lambda match, index: F.length(gaps[index]) + F.length(match)
            ),
            add,
        )
        return let(
            ends,
            lambda ends: F.transform(
                matches, lambda match, index: build_span(match, index, ends[index])
            ),
        )

    def build_spans_if_any(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_if_any)


def merge_span_arrays(span_arrays: Sequence[Column]) -> Column:
    """Merge span arrays into one, sorted by `start` with ties broken by input order."""
    # The sort is stable.
    return F.array_sort(
        F.concat(*span_arrays), lambda left, right: left["start"] - right["start"]
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a `[KIND]` marker. The spans must be sorted by `start`.

    Overlapping spans are merged into one marker with the first span's kind. A null text stays null.
    """

    def redact(utf32: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve a U+FEFF that belongs to the text.
            slice_bytes = F.substring(
                utf32, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), slice_bytes), _WIDE_CHARSET)

        def build_fragment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            marker = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), marker),
            )

        length = (F.length(utf32) / _WIDE_BYTES).cast("int")
        return F.concat(
            F.array_join(F.transform(spans, build_fragment), ""),
            slice_text(F.element_at(max_ends, -1), length),
        )

    def redact_if_any(spans: Column) -> Column:
        # Fixed-width UTF-32 allows constant-time indexing, whereas UTF-8 has to be scanned from the start.
        utf32 = F.encode(text, _WIDE_CHARSET)
        max_ends = _prefix_scan(spans["end"], F.greatest)
        redacted = let(
            utf32,
            lambda utf32: let(
                max_ends, lambda max_ends: redact(utf32, spans, max_ends)
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_any)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array of non-negative integers.

    The stride doubles on each pass (Hillis-Steele), because appending one value at a time would be quadratic.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, scan_step
        )

    return let(values, scan)
