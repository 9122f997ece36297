"""Parsing of CSV lines and headers, in two dialects.

The plain dialect splits on every comma, so a quoted comma produces an extra field. Ingestion uses
this dialect. The quoted dialect follows RFC 4180 within a single line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelworks.functions.text import WHITE_SPACE, normalize_name, strip

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_QUOTED_SPAN_PATTERN = r'"[^"]*+"?'
_PADDED_COMMA_PATTERN = rf',(?:[{WHITE_SPACE}"]|(?<=[{WHITE_SPACE}"],))'


def plain_fields(line: Column) -> Column:
    """Split a line on every comma, then strip surrounding whitespace and quotes from each field, in that order."""
    fields = F.split(line, ",", -1)
    # Trimming each field is slow, and most lines have nothing to trim.
    is_padded = F.concat(F.lit(","), line, F.lit(",")).rlike(_PADDED_COMMA_PATTERN)
    return F.when(
        is_padded, F.transform(fields, lambda field: F.btrim(strip(field), F.lit('"')))
    ).otherwise(fields)


def count_plain_fields(line: Column) -> Column:
    """Return the length of `plain_fields` without building the array."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def unquoted_field_count(line: Column) -> Column:
    """Count fields, treating commas that follow an odd number of quotes as literal text."""
    return count_plain_fields(F.regexp_replace(line, _QUOTED_SPAN_PATTERN, ""))


def split_quoted_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null for a malformed line."""
    matched_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_WELL_FORMED_LINE_PATTERN), matched_fields
    )


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a field of `split_quoted_fields` and unescape doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def column_position(header: Column, target_name: Column) -> Column:
    """Return the 1-based position of the last header name that normalises to `target_name`, or null if none does."""
    return F.array_max(
        F.transform(
            header,
            lambda name, index: F.when(normalize_name(name) == target_name, index + 1),
        )
    )


def last_header_positions(header: Column) -> Column:
    """Map each distinct header name to its last position, as a negative index from the end."""
    names = F.array_distinct(header)
    return F.map_from_arrays(
        names,
        F.transform(names, lambda name: -F.array_position(F.reverse(header), name)),
    )


def fields_to_map(fields: Column, positions: Column) -> Column:
    """Map header names to a line's field values, using `positions` from `last_header_positions`."""
    return F.transform_values(
        positions, lambda _, position: F.element_at(fields, position.cast("int"))
    )
