"""Exact frequent itemset mining with a maximum itemset size.

Candidates are extended one item at a time, and only from smaller frequent itemsets. Two optimizations
limit the quadratic cost of wide baskets (those with many items):

* An itemset with support n must occur outside the n - 1 widest baskets of any one of its items.
  Each item is therefore withheld from that many of its wide baskets. Withheld entries generate no
  candidates and are only checked against candidates from other baskets. This is prefix filtering
  (Bayardo et al., "Scaling Up All Pairs Similarity Search").
* The remaining items of a wide basket are hashed into tiles to spread the self-join across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc

from tillstar.operators.dedup import top_per_group
from tillstar.operators.frames import union_by_name, sum_columns
from tillstar.operators.joins import skew_join
from tillstar.session import reliable_checkpoint

TILE_WIDTH = 128


@dataclass(frozen=True)
class _BasketEntries:
    """The (basket, item) rows used for candidate generation, those withheld, and all rows of wide baskets."""

    proposing: DataFrame
    held: DataFrame | None = None
    wide: DataFrame | None = None


def _split_entries(
    entries: DataFrame, min_count: int, tile_width: int
) -> _BasketEntries:
    """Compute the number of `tiles` per basket and withhold each item from its widest baskets."""
    widths = (
        entries.groupBy("basket").agg(count("*").alias("width")).filter("width > 1")
    )
    tile_counts = widths.withColumn("tiles", ceil(col("width") / tile_width))
    entries = reliable_checkpoint(skew_join(entries, tile_counts, ["basket"]))
    wide = entries.filter("tiles > 1")
    if wide.isEmpty():
        return _BasketEntries(entries)
    withheld = top_per_group(
        wide, ["item"], [desc("width"), "basket"], min_count - 1, "place"
    )
    withheld = reliable_checkpoint(withheld.select("basket", "item"))
    seed_entries = union_by_name(
        [
            entries.filter("tiles = 1"),
            wide.join(withheld, ["basket", "item"], "left_anti"),
        ]
    )
    return _BasketEntries(seed_entries, withheld, wide.select("basket", "item"))


def _generate_candidates(basket_itemsets: DataFrame) -> DataFrame:
    """Generate candidates by joining a basket's frequent itemsets that differ only in their last item."""
    split_itemsets = basket_itemsets.selectExpr(
        "basket",
        "tiles",
        "slice(items, 1, size(items) - 1) AS stem",
        "element_at(items, -1) AS item",
    )
    left = split_itemsets.selectExpr("*", "pmod(xxhash64(item), tiles) AS tile")
    right = split_itemsets.selectExpr(
        "basket", "stem", "item AS added", "explode(sequence(0, tiles - 1)) AS tile"
    )
    return (
        left.join(right, ["basket", "stem", "tile"])
        .filter("item < added")
        .selectExpr("basket", "tiles", "concat(stem, array(item, added)) AS items")
    )


def _add_withheld_counts(
    counts: DataFrame, entries: _BasketEntries, min_count: int
) -> DataFrame:
    """Add support from baskets that contain a candidate but did not generate it because an item was withheld."""
    max_withheld = entries.held.groupBy("item").count().agg(F.max("count")).scalar()
    candidates = counts.filter(col("support") + max_withheld >= min_count)
    candidate_baskets = skew_join(
        candidates.selectExpr("items", "explode(items) AS item"), entries.held, ["item"]
    )
    withheld_support = (
        candidate_baskets.select("items", "basket")
        .distinct()
        .selectExpr("*", "explode(items) AS item")
        .join(entries.wide, ["basket", "item"])
        .groupBy("items", "basket")
        .count()
        .filter("count = size(items)")
        .selectExpr("items", "1L AS support")
    )
    return counts.union(withheld_support).groupBy("items").agg(*sum_columns("support"))


def frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return all itemsets of up to `max_size` items that occur in at least `min_count` baskets.

    `baskets` must have distinct (basket, item) rows. The result has the sorted `items` and their
    `support` (basket count). `tile_width` affects only how the work is partitioned.
    """
    baskets = baskets.toDF("basket", "item")
    is_frequent = col("support") >= min_count
    frequent_items = reliable_checkpoint(
        baskets.groupBy("item").agg(count("*").alias("support")).filter(is_frequent)
    )
    entries = _split_entries(
        skew_join(baskets, frequent_items, ["item"], "left_semi"), min_count, tile_width
    )
    levels = [frequent_items.selectExpr("array(item) AS items", "support")]
    basket_itemsets = entries.proposing.selectExpr(
        "basket", "tiles", "array(item) AS items"
    )
    for size in range(2, max_size + 1):
        candidates = _generate_candidates(basket_itemsets)
        counts = candidates.groupBy("items").agg(count("*").alias("support"))
        if entries.held is not None:
            counts = _add_withheld_counts(counts, entries, min_count)
        levels.append(reliable_checkpoint(counts.filter(is_frequent)))
        if size < max_size:
            basket_itemsets = reliable_checkpoint(
                skew_join(candidates, levels[-1], ["items"], "left_semi")
            )
    return union_by_name(levels)
