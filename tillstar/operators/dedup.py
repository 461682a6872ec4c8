"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number, xxhash64


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return the library's standard tie-breaking sort order: ascending, nulls last."""
    return [asc_nulls_last(column) for column in columns]


def _place(
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    cluster_by: Sequence[str] = (),
) -> Column:
    """Return the row number within each key group.

    Spark's fast prefix sort compares the first eight bytes of the first column, which most store IDs and SKUs
    share. Leading with a hash of the keys produces the same groups while avoiding those prefix collisions.
    """
    return row_number().over(
        Window.partitionBy(xxhash64(*(cluster_by or keys)), *keys).orderBy(*order_by)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so each map task shuffles at most
    `limit` rows for a hot key.
    """
    ranked = df.withColumn(rank_col, _place(keys, order_by))
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Each task shuffles only its first row per key.

    `cluster_by` is an optional subset of `keys`. Rows that share those values are adjacent in each output partition.
    """
    return (
        df.withColumn("_place", _place(keys, order_by, cluster_by))
        .filter("_place = 1")
        .drop("_place")
    )
