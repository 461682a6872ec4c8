"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, to_binary

NULL_MARKER = "<null>"
# Fixed-width format for timestamps used in a key.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def surrogate_key(*parts: str) -> Column:
    """Build a deterministic MD5 hex key from columns or SQL expressions, cast to string and joined by '-'."""
    parts_sql = ", ".join(
        f"coalesce(string({part}), '{NULL_MARKER}')" for part in parts
    )
    return expr(f"md5(concat_ws('-', {parts_sql}))")


def pack_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Convert the given surrogate keys to 16-byte binary, since their 32 hex digits do not compress in a shuffle."""
    return df.withColumns({key: to_binary(key, lit("hex")) for key in keys})


def unpack_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Convert the given binary surrogate keys back to lowercase hex strings."""
    return df.withColumns({key: lower(F.hex(key)) for key in keys})
