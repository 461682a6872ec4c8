"""Pairwise comparison of rows within hash buckets, in tiles of bounded size, without materializing the pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col

from tillstar.llm.arrays import run_offsets
from tillstar.llm.workers import map_partitions
from tillstar.operators.joins import skew_join, fits_broadcast
from tillstar.session import reliable_checkpoint

TILE_ROWS = 1024


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans multiple batches. The input must be sorted by tile."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        tile_ids = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_tile_start:
            yield combined[:last_tile_start]
        buffer = [combined[last_tile_start:]]
    yield from buffer


def iter_tile_sides(
    batch: pa.RecordBatch, needed: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile with more than one row.

    If the `needed` mask is given, tiles with no selected row are skipped. In a tile that compares
    a block with itself, rows have `side` 0 and appear on both sides.
    """
    side = batch["side"].to_numpy()
    offsets = run_offsets(batch["tile"].to_numpy())
    should_compare = np.diff(offsets) > 1
    if needed is not None:
        should_compare &= np.logical_or.reduceat(needed, offsets[:-1])
    for start, end in zip(offsets[:-1][should_compare], offsets[1:][should_compare]):
        yield start + np.flatnonzero(side[start:end] <= 0), start + np.flatnonzero(
            side[start:end] >= 0
        )


def compare_in_buckets(
    entries: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Run `compare` on batches of complete tiles, so that each pair of rows in a bucket is compared once.

    `entries` must have the bigint columns `bucket` and `node`, plus any columns `compare` reads. Buckets
    larger than `tile_rows` are split into blocks of about that size, and each pair of blocks forms a tile
    that can run in any task. This spreads skewed buckets across tasks without truncating them.
    """
    skewed_counts = entries.groupBy("bucket").count().filter(col("count") > tile_rows)
    skewed = reliable_checkpoint(
        skewed_counts.select("bucket", ceil(col("count") / tile_rows).alias("parts"))
    )
    if fits_broadcast(skewed, "bucket"):
        skewed = broadcast(skewed)
    replicated = skew_join(entries, skewed, ["bucket"], "left").selectExpr(
        "*",
        "pmod(xxhash64(node), nvl(parts, 1)) AS part",
        "explode(sequence(0, nvl(parts, 1) - 1)) AS facing",
    )
    tiled = replicated.selectExpr(
        "xxhash64(bucket, least(part, facing), greatest(part, facing)) AS tile",
        "tinyint(sign(part - facing)) AS side",
        *[column for column in entries.columns if column != "bucket"],
    )
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile")
    return map_partitions(
        sorted_tiles, lambda batches: map(compare, _rebatch_by_tile(batches)), schema
    )
