"""Assortment recommendations: products that a store's peers sell but the store does not.

Stores are clustered into peer groups by assortment, and each group ranks products by how many
of its stores sell them. A store's candidates are limited to the top ranks, with enough depth to exclude
its own products. This avoids all-pairs store comparisons and scoring against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    md5,
    substring,
)

from tillstar.learning.clustering import assign_clusters
from tillstar.models.positions import POSITION_KEYS
from tillstar.operators.dedup import top_per_group
from tillstar.operators.frames import union_by_name, sum_columns
from tillstar.operators.joins import skew_join
from tillstar.operators.series import rank_all
from tillstar.session import reliable_checkpoint

# A store-SKU pair is in the holdout set when its MD5 starts with one of these digits.
HOLDOUT_HASH_DIGITS = ("0", "1")
# Length of a store's feature-hashed assortment vector, independent of catalogue size.
ASSORTMENT_DIMENSIONS = 1024
# Default number of store clusters.
NUM_PEER_GROUPS = 8
# Weight of the chain-wide prior for a product, as an equivalent number of peer stores.
CHAIN_WEIGHT = 3

_CHAIN_GROUP_ID = -1
_PAGE_SIZE = 1024


def get_store_sku_pairs(daily_sales: DataFrame) -> DataFrame:
    """Return store-SKU pairs with positive net sales, flagging about an eighth as the holdout set (`hidden`)."""
    is_holdout = substring(md5(concat_ws("-", *POSITION_KEYS)), 1, 1).isin(
        *HOLDOUT_HASH_DIGITS
    )
    totals = daily_sales.groupBy(*POSITION_KEYS).agg(*sum_columns("units"))
    return totals.filter("units > 0").select(*POSITION_KEYS, is_holdout.alias("hidden"))


def _build_assortment_vectors(pairs: DataFrame) -> DataFrame:
    """Return each store's `range_size` and `range`, a unit vector built from its SKUs by signed feature hashing."""
    vector_sql = f"transform(sequence(0, {ASSORTMENT_DIMENSIONS - 1}), cell -> coalesce(cells[cell], 0) / length)"
    return (
        pairs.groupBy(
            "store_id", expr(f"pmod(hash(sku), {ASSORTMENT_DIMENSIONS}) AS cell")
        )
        .agg(
            expr("sum(if(xxhash64(sku) < 0, -1, 1)) AS value"),
            count("*").alias("range_size"),
        )
        .groupBy("store_id")
        .agg(
            expr("map_from_entries(collect_list(struct(cell, value))) AS cells"),
            expr("greatest(sqrt(sum(value * value)), 1D) AS length"),
            *sum_columns("range_size"),
        )
        .selectExpr("store_id", "range_size", f"{vector_sql} AS range")
    )


def assign_peer_groups(
    pairs: DataFrame, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Cluster stores by assortment with k-means and return each store's `range_size` and `peer_group`."""
    vectors = reliable_checkpoint(_build_assortment_vectors(pairs))
    return assign_clusters(vectors, col("range"), num_groups, "peer_group").drop(
        "range"
    )


def _explode_candidate_ranks(stores: DataFrame, top_n: int) -> DataFrame:
    """Explode each store into one row per rank (`place`), deep enough to include `top_n` SKUs it does not sell.

    Ranks are first split into pages and repartitioned, so a very large assortment is spread across many tasks.
    """
    num_partitions = int(stores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        stores.withColumn("depth", col("range_size") + top_n)
        .withColumn("page", expr(f"explode(sequence(1, depth, {_PAGE_SIZE}))"))
        .repartition(num_partitions, "store_id", "page")
        .withColumn(
            "place",
            expr(f"explode(sequence(page, least(page + {_PAGE_SIZE - 1}, depth)))"),
        )
        .drop("depth", "page")
    )


def _rank_products(pairs: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank products by `votes` within each peer group, treating the whole chain as an additional group."""
    store_count = max(stores.count(), 1)
    chain_votes = pairs.groupBy("sku").agg(
        (CHAIN_WEIGHT * count("*") / store_count).alias("votes")
    )
    peer_votes = (
        skew_join(pairs, stores, ["store_id"])
        .groupBy("peer_group", "sku")
        .count()
        .join(chain_votes, "sku")
        .selectExpr("peer_group", "sku", "count + votes AS votes")
    )
    votes = union_by_name(
        [peer_votes, chain_votes.withColumn("peer_group", lit(_CHAIN_GROUP_ID))]
    )
    return rank_all(votes, [desc("votes"), asc("sku")], "place", within=["peer_group"])


def recommend(
    pairs: DataFrame, top_n: int = 10, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """For each store in `pairs`, recommend the `top_n` highest-scoring SKUs that it does not sell.

    `score` is the share of the store's peers that sell the SKU, smoothed toward the chain-wide share.
    """
    stores = reliable_checkpoint(assign_peer_groups(pairs, num_groups))
    group_sizes = stores.groupBy("peer_group").agg(
        (count("*") - 1 + CHAIN_WEIGHT).alias("voters")
    )
    group_ids = expr(f"explode(array(peer_group, {_CHAIN_GROUP_ID}))")
    memberships = skew_join(stores, group_sizes, ["peer_group"]).withColumn(
        "peer_group", group_ids
    )
    candidates = (
        skew_join(
            _explode_candidate_ranks(memberships, top_n),
            _rank_products(pairs, stores),
            ["peer_group", "place"],
        )
        .groupBy(*POSITION_KEYS)
        .agg(expr("max(votes / voters) AS score"))
        .join(pairs, POSITION_KEYS, "left_anti")
    )
    top_candidates = top_per_group(
        candidates, ["store_id"], [desc("score"), "sku"], top_n, "product_rank"
    )
    return top_candidates.select("store_id", "product_rank", "sku", "score")


def recommend_with_holdout(
    daily_sales: DataFrame, top_n: int = 10, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Return recommendations trained without the holdout set; `is_hit` marks those that match a held-out pair."""
    pairs = reliable_checkpoint(get_store_sku_pairs(daily_sales))
    recommendations = recommend(
        pairs.filter("NOT hidden").select(*POSITION_KEYS), top_n, num_groups
    )
    evaluated = recommendations.join(pairs.filter("hidden"), POSITION_KEYS, "left")
    return evaluated.selectExpr(*recommendations.columns, "hidden IS TRUE AS is_hit")
