"""Prefilter a large table to reduce the data shuffled by a highly selective join."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.operators.skew import fits_broadcast, lookup_join

# Above this many values, use a min/max range filter instead of an IN list.
_MAX_IN_LIST_VALUES = 500

# Allocate about 16 bits per key, and cap the bitmap at 8 MB.
_KEYS_PER_WORD, _MAX_WORDS = 4, 1 << 20


def prefilter_by_values(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows whose `column` value is in `lookup_df`, using a filter that allows file skipping."""
    values = [
        value
        for (value,) in lookup_df.select(column)
        .distinct()
        .limit(_MAX_IN_LIST_VALUES + 1)
        .collect()
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return df.filter(F.col(column).isin(values))
    return df.filter(
        F.col(column).between(*lookup_df.agg(F.min(column), F.max(column)).first())
    )


def split_by_key_bitmap(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches of a materialized `lookup_df`.

    Uses a bitmap of hashed keys (a single-hash Bloom filter). Null is treated as a regular key, and key types must match.
    The false positive rate is about 1 in 16, and increases beyond four million keys.
    """
    num_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    bit_position = F.pmod(F.xxhash64(*keys), num_words * 64).cast("int")
    word_idx = F.shiftright(bit_position, 6)
    bit_offset = bit_position % 64
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    words = dict(lookup_df.groupBy(word_idx).agg(F.bit_or(mask)).collect())
    bitmap = F.from_json(
        F.lit(json.dumps([words.get(i, 0) for i in range(num_words)])), "array<long>"
    )
    may_match = F.getbit(F.get(bitmap, word_idx), bit_offset) == 1
    return df.filter(may_match), df.filter(~may_match)


def selective_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` against a materialized table that few rows of `df` match.

    If that table is too large to broadcast, only the rows that may match it are shuffled.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, how)
    candidates_df, unmatched_df = split_by_key_bitmap(df, lookup_df, keys)
    joined_df = lookup_join(candidates_df, lookup_df, keys, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )
