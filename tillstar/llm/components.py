"""Clustering of near duplicates as connected components of the similarity graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillstar.llm.workers import map_partitions
from tillstar.operators.graph import connected_components
from tillstar.operators.joins import skew_join
from tillstar.session import reliable_checkpoint

EDGES_PER_TASK = 1_000_000


def union_edges(roots: np.ndarray, lefts: np.ndarray, rights: np.ndarray) -> None:
    """Add edges to a union-find forest in place. `roots` maps each node to the smallest node in its component."""
    while (roots_differ := roots[lefts] != roots[rights]).any():
        lefts = roots[lefts[roots_differ]]
        rights = roots[rights[roots_differ]]
        np.minimum.at(roots, np.maximum(lefts, rights), np.minimum(lefts, rights))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def union_tile_edges(
    roots: np.ndarray, lefts: np.ndarray, rights: np.ndarray, adjacency: np.ndarray
) -> None:
    """Set `roots` for one tile's rows from an `adjacency` matrix of shape (len(lefts), len(rights))."""
    if adjacency.any():
        start = min(lefts[0], rights[0])
        end = max(lefts[-1], rights[-1]) + 1
        rows, columns = np.nonzero(adjacency)
        local_roots = np.arange(end - start)
        union_edges(local_roots, lefts[rows] - start, rights[columns] - start)
        roots[start:end] = start + local_roots


def _to_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [
            batch[column].to_numpy()
            for column in ("node", "other")
            for batch in edge_batches
        ]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_edges(roots, *node_indices.reshape(2, -1))
    return pa.record_batch({"node": nodes, "other": nodes[roots]})


def _contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > max_edges:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def label_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add `component_id` to `nodes`: the smallest `first_id` in the connected component of each `node`.

    `edges` must have the bigint columns `node` and `other`. Both inputs are read several times. Each task
    first contracts its own edges into star graphs, which avoids most of the distributed iterations that
    follow. `links_per_task` affects only partitioning, not the result.
    """
    coalesced = edges.coalesce(max(math.ceil(edges.count() / links_per_task), 1))
    stars = map_partitions(
        coalesced,
        lambda batches: _contract_edges(batches, links_per_task),
        "node bigint, other bigint",
    )
    members = reliable_checkpoint(
        connected_components(stars).join(nodes.select("node", "first_id"), "node")
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_labels = skew_join(members, component_ids, ["component"]).select(
        "node", "component_id"
    )
    return nodes.join(node_labels, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
