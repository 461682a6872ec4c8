"""Iterative graph algorithms on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, least, lit

from tillstar.operators.joins import skew_join, fits_broadcast
from tillstar.session import cached, reliable_checkpoint

# Number of iterations planned as one query before a checkpoint truncates the lineage.
_CHECKPOINT_INTERVAL = 4


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = _symmetrize_edges(edges)
    min_nodes = neighbours.groupBy("node").agg(
        least("node", F.min("other")).alias("least")
    )
    larger_neighbours = skew_join(
        neighbours.filter("other > node"), min_nodes, ["node"]
    )
    return larger_neighbours.selectExpr("other AS node", "least AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("node").agg(F.min("other").alias("least"))
    smaller_neighbours = skew_join(edges, min_nodes, ["node"])
    return smaller_neighbours.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return nodes.filter("degree > 1 AND least < node").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column undirected edge list with the smallest node of its `component`.

    Uses star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond"). The number
    of iterations is logarithmic in the length of the longest path, and no adjacency list is collected.
    Between iterations, every edge satisfies `node` > `other`.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    edges = reliable_checkpoint(edges)
    while not _is_star_forest(edges):
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
    roots = edges.selectExpr("other AS node", "other").distinct()
    return edges.union(roots).toDF("node", "component")


def _with_group_total(contribs: DataFrame, groups_fit: bool) -> DataFrame:
    """Add each group's total `share` as `pool`, using a window if every group fits in one task."""
    if groups_fit:
        return contribs.withColumn(
            "pool", F.sum("share").over(Window.partitionBy("group"))
        )
    return skew_join(
        contribs, contribs.groupBy("group").agg(F.sum("share").alias("pool")), ["group"]
    )


def co_occurrence_pagerank(
    memberships: DataFrame,
    iterations: int,
    damping: float = 0.85,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Compute weighted PageRank, where an edge's weight is the number of groups containing both nodes.

    `memberships` must have distinct (group, node) rows. Returns `node`, `strength` (the sum of its edge
    weights) and `score` for each non-isolated node. Edges are never materialized: a group contributes
    its total minus the node's own share to each node, so the cost is linear in the number of memberships.
    `rows_per_task` is the maximum group size for a single task and affects only partitioning.
    """
    memberships = memberships.toDF("group", "node")
    partner_counts = (
        memberships.groupBy("group")
        .agg(expr("count(*) - 1 AS partners"))
        .filter("partners > 0")
    )
    members = reliable_checkpoint(skew_join(memberships, partner_counts, ["group"]))
    strength = F.sum("partners").alias("strength")
    nodes = reliable_checkpoint(members.groupBy("node").agg(strength))
    can_broadcast = fits_broadcast(nodes, "node")
    groups_fit = members.filter(col("partners") >= rows_per_task).isEmpty()
    if can_broadcast and groups_fit:
        # Partition and sort once so the memberships are not shuffled again in each iteration.
        members = members.repartition("group").sortWithinPartitions("group")

    uniform_score = 1 / max(nodes.count(), 1)
    next_score = (1 - damping) * uniform_score + damping * expr("sum(pool - share)")
    scores = nodes.withColumn("score", lit(uniform_score))
    with cached(members):
        for iteration in range(1, iterations + 1):
            shares = scores.selectExpr("node", "score / strength AS share")
            contribs = skew_join(
                members, broadcast(shares) if can_broadcast else shares, ["node"]
            )
            scores = (
                _with_group_total(contribs, groups_fit)
                .groupBy("node")
                .agg(strength, next_score.alias("score"))
            )
            # Join-based group totals read the scores twice, which would double the plan size every iteration.
            if (
                not groups_fit
                or iteration % _CHECKPOINT_INTERVAL == 0
                or iteration == iterations
            ):
                scores = reliable_checkpoint(scores)
    return scores
