"""Column-level DataFrame operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.errors import MissingColumnsError


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> None:
    """Raise `MissingColumnsError` listing any of `names` missing from `df`, identified by `label` in the message."""
    if missing := [name for name in names if name not in df.columns]:
        raise MissingColumnsError(f"{label} lacks the columns: {', '.join(missing)}")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters on them do not re-evaluate their expressions.

    Spark pushes a predicate below a projection by inlining the projected expression once per reference.
    It cannot do this for generator output, so a single-row generator acts as an optimization barrier.
    """
    packed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.withColumn("_packed", packed).select(
        *df.columns, F.inline(F.array("_packed"))
    )
