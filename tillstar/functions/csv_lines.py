"""Strict parsing of a single CSV line.

Spark's CSV reader tolerates stray quotes and pads short rows. The loader needs to detect
these errors to report why a line was rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tillstar.functions.text import matches

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def has_line_break(line: Column) -> Column:
    return line.contains("\n") | line.contains("\r")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it contains a line break or a stray quote."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return (
        when(has_line_break(line), None)
        .when(~line.contains('"'), split(line, ","))
        .when(
            matches(line, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"),
            transform(quoted_fields, _unquote),
        )
    )


def field_at(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))
