"""Whitespace handling and name normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters, plus the four information separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    return strip(text) == ""


def normalize_entity_name(text: Column | str) -> Column:
    """Normalise a place name for use as a join key: strip whitespace, preserve case and replace null with ''."""
    return F.coalesce(strip(text), F.lit(""))


def normalize_name(name: Column | str) -> Column:
    """Lowercase and strip a column name, and replace each space with an underscore."""
    return F.replace(strip(F.lower(name)), F.lit(" "), F.lit("_"))
