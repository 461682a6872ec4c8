"""Near-duplicate vector detection with Euclidean locality-sensitive hashing (Datar et al., p-stable distributions).

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table buckets a vector
by several quantised Gaussian projections, and vectors that share a bucket are compared by exact cosine
similarity. Most vectors have no near duplicate, so compact codes are shuffled first, and full vectors
only where the codes cannot rule out a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    posexplode,
)

from tillstar.llm.arrays import flatten_bytes, mix_bits
from tillstar.llm.buckets import TILE_ROWS, compare_in_buckets, iter_tile_sides
from tillstar.llm.components import label_components, union_tile_edges
from tillstar.llm.vector_codes import QuantizedVectors, encode
from tillstar.llm.workers import apply_batch_udf
from tillstar.operators.joins import skew_join
from tillstar.operators.sieve import sift
from tillstar.session import reliable_checkpoint

MIN_COSINE = 0.95
RECALL = 0.999

# Comparing a vector with this many unrelated ones costs about as much as shuffling it to one more table.
_FALSE_CANDIDATES_PER_BUCKET = 256
# Multiples of this step multiply and add without rounding error, so a vector gets the same buckets on any machine.
_QUANTIZATION_STEP = 2.0**-20


def _cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors, clamped to stay above 0."""
    return math.sqrt(max(2 - 2 * cosine, 1e-6))


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps two points `distance` apart to the same bin."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


@dataclass(frozen=True)
class LSHTables:
    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def plan(cls, vectors: int, min_cosine: float, recall: float) -> LSHTables:
        """Choose enough projections to keep buckets small, and enough tables to reach `recall` at `min_cosine`."""
        max_distance = _cosine_to_distance(min_cosine)
        width = 4 * max_distance
        false_positive_rate = min(_FALSE_CANDIDATES_PER_BUCKET / max(vectors, 1), 0.5)
        projections = math.ceil(
            math.log(false_positive_rate, _collision_probability(math.sqrt(2), width))
        )
        miss_probability = (
            1 - _collision_probability(max_distance, width) ** projections
        )
        return cls(
            math.ceil(math.log(1 - recall, miss_probability)), projections, width
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in each table. The vectors must have the same dimension."""
        salts, directions, shifts = _sample_hash_params(self, unit_vectors.shape[1])
        buckets = salts
        unit_vectors = _quantize(unit_vectors)
        for direction, shift in zip(directions, shifts):
            bins = np.floor(unit_vectors @ direction / self.width + shift)
            buckets = mix_bits(buckets + bins.astype(np.int64).view(np.uint64))
        return buckets.view(np.int64)


@lru_cache(maxsize=4)
def _sample_hash_params(
    hashing: LSHTables, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample a salt for each table, and a direction and a shift for each of its projections."""
    rng = np.random.default_rng([hashing.seed, dimension])
    salts = rng.integers(2**64, size=hashing.tables, dtype=np.uint64)
    directions = _quantize(
        rng.standard_normal((hashing.projections, dimension, hashing.tables))
    )
    return salts, directions, rng.random((hashing.projections, hashing.tables))


def _unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct dimension in the batch."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        values = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        values /= np.abs(values).max(axis=1, keepdims=True)
        yield indices, values / np.linalg.norm(values, axis=1, keepdims=True)


def _assign_buckets(vectors: pa.Array, hashing: LSHTables) -> pa.Array:
    buckets = np.empty((len(vectors), hashing.tables), np.int64)
    for indices, unit_vectors in _unit_vectors(vectors):
        buckets[indices] = hashing.buckets(unit_vectors)
    return pa.FixedSizeListArray.from_arrays(buckets.ravel(), hashing.tables).cast(
        pa.list_(pa.int64())
    )


def _encode_vectors(vectors: pa.Array) -> pa.Array:
    codes = np.empty(len(vectors), object)
    for indices, unit_vectors in _unit_vectors(vectors):
        codes[indices] = np.fromiter(map(bytes, encode(unit_vectors)), object)
    return pa.array(codes, pa.binary())


def _prefilter_batch(rows: pa.RecordBatch, distance: float) -> pa.RecordBatch:
    """Return the rows that, based on their codes, may have a neighbour within `distance` in their tile."""
    lengths = pc.binary_length(rows["code"]).to_numpy()
    is_candidate = np.zeros(len(rows), bool)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        same_length = rows.take(indices)
        quantized = QuantizedVectors.decode(
            flatten_bytes(same_length["code"])[0].reshape(-1, length)
        )
        for left, right in iter_tile_sides(same_length):
            may_match = quantized.may_be_within(distance, left, right) & (
                left[:, None] != right
            )
            is_candidate[indices[left]] |= may_match.any(axis=1)
            is_candidate[indices[right]] |= may_match.any(axis=0)
    return rows.select(["node", "table"]).filter(is_candidate)


def _verify_candidates(
    rows: pa.RecordBatch,
    unit_vectors: np.ndarray,
    hashing: LSHTables,
    min_cosine: float,
) -> pa.RecordBatch:
    """For each matched row, return its neighbour count within the tile and one edge that preserves connectivity.

    A pair is counted only in the first table in which it shares a bucket, so counts can be summed across tables.
    """
    node, copies, table, side = (
        rows[name].to_numpy() for name in ("node", "copies", "table", "side")
    )
    roots = np.arange(len(node))
    match_counts = np.zeros(len(node), np.int64)
    for left, right in iter_tile_sides(rows):
        is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        is_match &= (side[left, None] != 0) | (left[:, None] < right)
        if is_match.any():
            earlier_buckets = (
                hashing.buckets(unit_vectors[indices])[:, : table[left[0]]].T
                for indices in (left, right)
            )
            for left_buckets, right_buckets in zip(*earlier_buckets):
                is_match &= left_buckets[:, None] != right_buckets
            match_counts[left] += is_match @ copies[right]
            match_counts[right] += copies[left] @ is_match
            union_tile_edges(roots, left, right, is_match)
    return pa.record_batch(
        {"node": node, "other": node[roots], "partners": match_counts}
    ).filter(match_counts > 0)


def _verify_batch(
    rows: pa.RecordBatch, hashing: LSHTables, min_cosine: float
) -> pa.RecordBatch:
    by_dimension = _unit_vectors(rows["embedding"])
    return pa.concat_batches(
        [
            _verify_candidates(rows.take(indices), vectors, hashing, min_cosine)
            for indices, vectors in by_dimension
        ]
    )


def _find_similarity_edges(
    nodes: DataFrame, hashing: LSHTables, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Run `_verify_candidates` on distinct vectors, shuffling each only to the tables where it may have a match."""
    table_buckets = posexplode(
        apply_batch_udf(
            partial(_assign_buckets, hashing=hashing), "embedding", "array<bigint>"
        )
    )
    encoded = nodes.withColumn(
        "code", apply_batch_udf(_encode_vectors, "embedding", "binary")
    )
    bucketed_codes = encoded.select(
        "node", "code", table_buckets.alias("table", "bucket")
    )
    prefilter = partial(_prefilter_batch, distance=_cosine_to_distance(min_cosine))
    prefiltered = compare_in_buckets(
        bucketed_codes, prefilter, "node bigint, table int", tile_rows
    )
    candidates = reliable_checkpoint(
        prefiltered.groupBy("node").agg(collect_set("table").alias("tables"))
    )

    vectors = reliable_checkpoint(
        sift(nodes, candidates.select("node"))
        .filter("maybe_wanted")
        .join(candidates, "node")
    )
    bucketed_vectors = vectors.select(
        "node", "copies", "embedding", "tables", table_buckets.alias("table", "bucket")
    )
    entries = bucketed_vectors.filter(array_contains("tables", col("table"))).drop(
        "tables"
    )
    verify = partial(_verify_batch, hashing=hashing, min_cosine=min_cosine)
    return compare_in_buckets(
        entries, verify, "node bigint, other bigint, partners bigint", tile_rows
    )


def _map_rows_to_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each row's vec_id and `node`. Only duplicated vectors need to be joined back to the input."""
    duplicated = nodes.filter("copies > 1").select("embedding", "node")
    duplicate_rows = skew_join(
        sift(rows, duplicated.select("embedding")).filter("maybe_wanted"),
        duplicated,
        ["embedding"],
    )
    return duplicate_rows.select("vec_id", "node").union(
        nodes.filter("copies = 1").select("first_id", "node")
    )


def group_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group near-duplicate (vec_id, embedding) rows, returning vec_id, n_links, component_id and kept for each.

    `n_links` counts the other rows whose double-precision cosine similarity is at least `min_cosine`.
    `component_id` is the smallest id in the connected component, and that row is kept. Pairs below the
    threshold never match. A pair exactly at the threshold is found with probability `recall` at any input
    size, and more similar pairs with higher probability.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. Vectors of
    different dimensions never match. Duplicate rows match each other. A row with a null id can match, but
    never supplies a component id and is not kept. Empty input returns an empty result.
    """
    is_valid = "nvl(forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0), false)"
    rows = vectors.select("vec_id", "embedding")
    by_embedding = rows.filter(is_valid).groupBy("embedding")
    nodes = by_embedding.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = reliable_checkpoint(nodes.withColumn("node", monotonically_increasing_id()))

    hashing = LSHTables.plan(nodes.count(), min_cosine, recall)
    edges = reliable_checkpoint(
        _find_similarity_edges(nodes, hashing, min_cosine, tile_rows)
    )

    match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    labels = label_components(
        nodes.drop("embedding"), edges.select("node", "other")
    ).join(match_counts, "node", "left")
    labels = labels.selectExpr(
        "node", "copies - 1 + nvl(partners, 0) AS n_links", "component_id"
    )
    invalid = rows.filter(f"NOT {is_valid}").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    grouped = (
        skew_join(_map_rows_to_nodes(rows.filter(is_valid), nodes), labels, ["node"])
        .select(*invalid.columns)
        .union(invalid)
    )
    return grouped.selectExpr("*", "nvl(vec_id = component_id, false) AS kept")
