"""Text normalisation and strict parsing of strings into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, upper, when

# Every character with the Unicode White_Space property. Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
TIME_PATTERN = rf"{HOUR_MINUTE_PATTERN}:[0-5]\d"

# Required format for each type, narrowest type first. Casts alone are more permissive: they
# accept padding, "NaN", "1d" and a bare year.
VALUE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "date": DATE_PATTERN,
    "timestamp": f"{DATE_PATTERN}T{TIME_PATTERN}",
}


def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Most values start and end with visible ASCII, and checking for that is much cheaper than trimming.
    """
    is_trimmed = f"{column} BETWEEN '!' AND '~' AND substring(binary({column}), -1) BETWEEN X'21' AND X'7E'"
    return expr(f"if({is_trimmed}, {column}, btrim({column}, '{WHITE_SPACE}'))")


def normalize_sku(sku: str) -> Column:
    """Trim and uppercase a SKU to get the canonical join key used across all feeds."""
    return upper(strip(sku))


def matches(text: Column, pattern: str) -> Column:
    """Return whether `text` fully matches the regex `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def try_parse(text: Column, data_type: str) -> Column:
    """Parse `text` as the SQL type `data_type`, returning null if it is invalid."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    is_well_formed = matches(text, VALUE_PATTERNS[data_type])
    return when(
        is_well_formed & is_finite(value) if data_type == "double" else is_well_formed,
        value,
    )
