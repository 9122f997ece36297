"""Lenient number parsing, and arithmetic that uses null for missing values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelworks.functions.text import WHITE_SPACE

_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?"
_PADDED_NUMBER_PATTERN = rf"(?i)\A[{WHITE_SPACE}]*+([+-]?(?:{_DECIMAL_PATTERN}|inf(?:inity)?))[{WHITE_SPACE}]*+\z"


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal or an infinity as a double. Return null for anything else.

    A direct cast would also accept `NaN` and Java literals such as `12f` and `0x2p4`. It is used as a fast path for
    values of only digits and dots (nearly all of them), where it is safe and twice as fast as the full pattern.
    """
    is_plain = text.rlike(r"\A[0-9.]++\z")
    return (
        F.when(is_plain, text)
        .otherwise(F.regexp_extract(text, _PADDED_NUMBER_PATTERN, 1))
        .try_cast("double")
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number, such as `2001` or `2001.0`, as a 64-bit integer. Return null for anything else."""
    number = parse_number(text)
    is_whole = (number == F.rint(number)) & (number < 2.0**63)
    return F.when(text.rlike(r"\A[0-9]{1,15}\z"), text.try_cast("long")).when(
        is_whole, number.try_cast("long")
    )


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN is not, because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def total(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def product(factors: Iterable[Column]) -> Column:
    return reduce(operator.mul, factors)


def finite_mean(*values: Column) -> Column:
    """Return the row-wise mean of the finite values, or null if there are none."""
    return F.try_divide(
        total(F.when(is_finite(value), value).otherwise(0.0) for value in values),
        total(F.when(is_finite(value), 1).otherwise(0) for value in values),
    )


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change from `previous`. A change from zero is infinite, and an undefined change is null."""
    return nan_to_null(
        F.when(previous == 0, value * math.inf).otherwise(
            (F.try_divide(value, previous) - 1) * 100
        )
    )


def decrease_indicator(change: Column) -> Column:
    """Return 1 for a negative change and 0 otherwise, including for null."""
    return F.when(change < 0, 1).otherwise(0).cast("long")


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale a value so that `low` maps to 0 and `high` to 1. Return null if the bounds are equal."""
    return F.try_divide(value.cast("double") - low, high.cast("double") - low)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.pow(2, exponent).cast("int")
        return F.when(
            F.get(sorted_array, next_count - 1) < value, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        advance,
    )
