"""Many-to-one joins that handle skewed join keys.

Dimensions grow with the business, so none of these joins forces a broadcast. Spark broadcasts
a side whose size is below the threshold, and otherwise shuffles and splits the skewed partitions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    lit,
    octet_length,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillstar.operators.frames import optimizer_barrier

# Each history page holds 64 versions, so four years of daily changes take 23 pages.
_PAGE_BITS = 6
_ROW_OVERHEAD_BYTES = 48
_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left`, which may have skewed keys, to `right`, which has few rows per key.

    AQE splits a skewed partition only if both sides of a join come directly from a shuffle. Without the
    optimizer barrier, a side that was just grouped or deduplicated by the join key would skip its shuffle,
    and all rows of a hot key would go to one task.
    """
    return left.join(optimizer_barrier(right, *keys), list(keys), how)


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    columns: Sequence[str],
    by: Column | None = None,
) -> DataFrame:
    """Add `columns` from the dimension row whose `key` equals `by` (default: the `key` column of `df`).

    Unmatched rows are kept with nulls. Looked-up columns replace existing columns of the same name.
    """
    right = dimension.select(col(key).alias("_match"), *columns)
    passthrough_cols = [column for column in df.columns if column not in columns]
    left = df.select(
        *passthrough_cols, (col(key) if by is None else by).alias("_match")
    )
    return skew_join(left, right, ["_match"], "left").drop("_match")


def _paginate_versions(
    versions: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Split each key's history into pages: sorted arrays of consecutive `_versions` spanning [_from, _to)."""
    valid_versions = versions.filter(
        "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to)"
    )
    version_index = row_number().over(Window.partitionBy(key).orderBy("valid_from")) - 1
    return (
        valid_versions.withColumn("_page", shiftright(version_index, _PAGE_BITS))
        .groupBy(key, "_page")
        .agg(
            sort_array(
                collect_list(
                    struct("valid_from", "valid_to", struct(*columns).alias("found"))
                )
            )
        )
        .toDF("_match", "_page", "_versions")
        .selectExpr(
            "*",
            "_versions[0].valid_from AS _from",
            "element_at(_versions, -1).valid_to AS _to",
        )
    )


def lookup_as_of(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add `columns` from the version of `key` whose [valid_from, valid_to) contains `time_col`, or nulls if none does.

    A key's versions must not overlap. A range join finds the history page covering the timestamp, and a
    binary search finds the version within it, so frequently changing keys add little cost.
    """
    join_condition = expr(
        f"{key} = _match AND _from <= {time_col} AND (_to IS NULL OR {time_col} < _to)"
    )
    pages = optimizer_barrier(_paginate_versions(versions, key, columns), "_match")
    joined = df.join(pages, join_condition, "left").withColumn("_at", lit(0))
    for bit in reversed(range(_PAGE_BITS)):
        mid = f"_at + {2**bit}"
        joined = joined.withColumn(
            "_at",
            expr(f"if(get(_versions, {mid}).valid_from <= {time_col}, {mid}, _at)"),
        )
    version = get("_versions", "_at")
    is_valid = version["valid_to"].isNull() | (col(time_col) < version["valid_to"])
    return joined.select(
        *df.columns,
        *[when(is_valid, version["found"][name]).alias(name) for name in columns],
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's effective AQE broadcast threshold in bytes, or a negative value if disabled."""
    fallback = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    threshold = (
        spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
        or fallback
    )
    number, unit = re.match(r"\s*(-?\d+)([kmgt]?)", threshold.lower()).groups()
    return int(number) * _SIZE_UNITS[unit]


def fits_broadcast(df: DataFrame, key: str) -> bool:
    """Estimate whether the `key` column plus a few numeric columns fits within the broadcast threshold.

    Iterative jobs check this once up front, since Spark cannot know the size of a result not yet computed.
    """
    row_bytes = octet_length(col(key).cast("string")) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_threshold(
        df.sparkSession
    )
