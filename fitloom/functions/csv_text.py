"""Strict RFC 4180 parsing of a CSV record stored in a string column.

``from_csv`` tolerates malformed input: it closes unterminated quotes, accepts text after a closing
quote and parses ``1d`` or ``0x1p3`` as numbers. These errors must be detected so that the records
can be quarantined.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column

# Missing-value markers, matched ignoring case and surrounding spaces.
MISSING_MARKERS = ("", "na", "n/a", "nan", "null")

# Atomic groups and possessive quantifiers keep matching linear and avoid stack overflows on long
# fields. A field with escaped (doubled) quotes matches as consecutive quoted segments.
_FIELD_PATTERN = r'(?:"[^"]*")++|(?>[^",\r\n]*)'
_INTEGER_PATTERN = r"\A(?> *[+-]?[0-9]+ *)\z"
_DECIMAL_PATTERN = r"\A(?> *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *)\z"
_MISSING_VALUE_PATTERN = rf"(?i)\A *+(?:{'|'.join(MISSING_MARKERS)}) *+\z"


def parse_leading_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving quotes and stopping before the first malformed one."""
    terminated = F.concat(column(record), F.lit(","))
    return F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD_PATTERN}),"), 1)


def is_well_formed(record: ColumnOrName, fields: ColumnOrName, n_fields: int) -> Column:
    """Return whether ``parse_leading_fields`` split the entire record into ``n_fields`` fields."""
    parsed = column(fields)
    return (F.size(parsed) == n_fields) & (F.array_join(parsed, ",") == column(record))


def unquote_field(field: ColumnOrName) -> Column:
    """Strip enclosing quotes from a ``parse_leading_fields`` field and unescape doubled quotes."""
    text = column(field)
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    return F.when(
        text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(text)


def is_missing_value(field: ColumnOrName) -> Column:
    """Return whether the field is a missing-value marker."""
    return column(field).rlike(_MISSING_VALUE_PATTERN)


def as_string(field: ColumnOrName) -> Column:
    """Return the field unchanged, or null if it is a missing-value marker."""
    return F.when(~is_missing_value(field), column(field))


def as_double(field: ColumnOrName) -> Column:
    """Parse the field as a double; null unless it is a finite decimal number in ASCII digits."""
    text = column(field)
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    # Unlike a comparison inside ``when``, ``nullif`` parses the text only once.
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def as_bigint(field: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on invalid input or overflow."""
    text = column(field)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
