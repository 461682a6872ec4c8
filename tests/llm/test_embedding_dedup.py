from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import to_multiset, connected_components, write_table
from tillstar.llm import queries
from tillstar.llm.embedding_dedup import LSHTables, group_near_duplicate_vectors
from tillstar.llm.vector_codes import QuantizedVectors, encode

VECTORS = pa.schema(
    {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "node": pa.string(),
        "kept": pa.string(),
    }
)


def write_vectors(data_dir, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return write_table(data_dir, "embeddings", records, VECTORS)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors):
    unit_vectors = l2_normalize(vectors.astype(float))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


@pytest.mark.parametrize("tile_rows", [1024, 20])
def test_edges_and_components_match_brute_force(spark, tmp_path, tile_rows):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((200, 64)))
    cluster = rotate_to_cosine(np.repeat(base[:1], 120, axis=0), 0.995, rng)
    chain = [
        math.cos(step / 5) * np.eye(64)[0] + math.sin(step / 5) * np.eye(64)[1]
        for step in range(20)
    ]
    duplicates = np.repeat(cluster[:3], 15, axis=0)
    vectors = np.vstack(
        [
            base,
            cluster,
            chain,
            duplicates,
            7 * base[5:9],
            rotate_to_cosine(base, 0.94, rng)[9:],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)

    adjacency = brute_force_adjacency(vectors)
    components = connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    expected = [
        (i, adjacency[i].sum(), min(members), i == min(members))
        for i, members in components.items()
    ]
    embeddings_df = queries.read_table(
        spark, write_vectors(tmp_path, enumerate(vectors)), "embeddings"
    )
    assert to_multiset(
        group_near_duplicate_vectors(embeddings_df, tile_rows=tile_rows)
    ) == to_multiset(expected)


def test_high_recall_above_threshold_and_no_matches_below(spark, tmp_path):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((1500, 64)))
    above = rotate_to_cosine(base[:1000], 0.9501, rng)
    below = rotate_to_cosine(base[1000:], 0.9499, rng)
    vectors = np.vstack([base, above, below]).astype(np.float32)
    rows = sorted(
        queries.embedding_dedup(
            spark, write_vectors(tmp_path, enumerate(vectors))
        ).collect()
    )
    actual = np.array([row.n_links for row in rows])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum() == 0.99 * 2000


@pytest.mark.parametrize("size", [10**3, 10**6, 10**9])
def test_lsh_plan_maintains_recall_across_corpus_sizes(size):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((3000, 64)))
    lsh = LSHTables.plan(size, 0.95, 0.99)
    collisions = lsh.buckets(base) == lsh.buckets(rotate_to_cosine(base, 0.95, rng))
    assert collisions.any(axis=1).mean() > 0.975


@pytest.mark.parametrize("dimension", [2, 3, 64, 769])
@pytest.mark.parametrize("cosine", [0.5, 0.95, 0.99999])
def test_quantized_codes_never_prune_pairs_at_threshold(dimension, cosine):
    rng = np.random.default_rng(3)
    gaussian = rng.standard_normal((250, dimension))
    heavy_tailed = rng.standard_cauchy((250, dimension))
    base = l2_normalize(np.vstack([gaussian, heavy_tailed]))
    indices = np.arange(500)
    quantized = QuantizedVectors.decode(
        encode(np.vstack([base, rotate_to_cosine(base, cosine, rng)]))
    )
    assert (
        quantized.may_be_within(math.sqrt(2 - 2 * cosine), indices, indices + 500)
        .diagonal()
        .all()
    )


def test_quantized_codes_are_compact_and_prune_unrelated_vectors():
    codes = encode(l2_normalize(np.random.default_rng(4).standard_normal((1000, 64))))
    indices = np.arange(500)
    assert codes.nbytes == 1000 * 33
    assert (
        not QuantizedVectors.decode(codes)
        .may_be_within(math.sqrt(0.1), indices, indices + 500)
        .any()
    )


def test_edge_case_vectors(spark, tmp_path):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid = [
        (10, [1.0, 0.0]),
        (10, [1.0, -0.0]),
        (None, [3e38, 1.0]),
        (11, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    result = queries.embedding_dedup(
        spark, write_vectors(tmp_path, [*enumerate(invalid), *valid])
    )
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert to_multiset(result) == to_multiset(
        [(vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), 11]]
        + [
            (10, 2, 10, True),
            (10, 2, 10, True),
            (None, 2, 10, False),
            (None, 0, None, False),
        ]
    )


def test_empty_table(spark, tmp_path):
    assert queries.embedding_dedup(spark, write_vectors(tmp_path, [])).collect() == []
