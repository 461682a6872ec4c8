from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    to_multiset,
    lowercase_ascii,
    connected_components,
    least,
    read_rows,
    split_on_whitespace,
)
from tillstar.llm import queries, simhash
from tillstar.llm.components import label_components
from tillstar.operators.frames import literal_rows


def reference_fingerprint(text):
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    """Map each row index to the indices in its near-duplicate group, using all-pairs Hamming distance."""
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return connected_components(range(len(fingerprints)), edges)


def test_groups_match_all_pairs_reference(spark, corpus_dir):
    docs = read_rows(corpus_dir)
    fingerprints = [reference_fingerprint(row["text"]) for row in docs]
    expected = [
        (
            docs[i]["doc_id"],
            f"{fingerprints[i]:016x}",
            least(docs[j]["doc_id"] for j in group),
        )
        for i, group in reference_groups(fingerprints).items()
    ]
    result = queries.simhash_dedup(spark, corpus_dir)
    assert result.columns == ["doc_id", "fingerprint", "component_id"]
    assert to_multiset(result) == to_multiset(expected)


def test_dedup_keeps_one_unchanged_row_per_group(corpus, corpus_dir):
    docs = read_rows(corpus_dir)
    groups = set(
        map(
            frozenset,
            reference_groups(
                [reference_fingerprint(row["text"]) for row in docs]
            ).values(),
        )
    )
    deduped_df = simhash.drop_near_duplicates(corpus)
    assert deduped_df.dtypes == corpus.dtypes
    rows = deduped_df.collect()
    min_doc_ids = [least(docs[i]["doc_id"] for i in group) for group in groups]
    assert to_multiset([row.doc_id] for row in rows) == to_multiset(
        [doc_id] for doc_id in min_doc_ids
    )
    assert to_multiset(rows) <= to_multiset(corpus)


@pytest.mark.parametrize(
    ("max_distance", "segments", "tile_rows"), [(3, None, 1024), (3, 4, 7), (5, 2, 16)]
)
def test_grouping_handles_transitive_matches_and_skewed_buckets(
    spark, max_distance, segments, tile_rows
):
    rng = random.Random(1)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(400):
        flipped_bits = rng.sample(
            range(rng.choice([20, 64])), rng.randint(0, max_distance + 2)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << 63 - bit for bit in flipped_bits)
        )
    records = [
        {"doc_id": doc_id, "fingerprint": bits - 2**63}
        for doc_id, bits in enumerate(fingerprints)
    ]
    fingerprints_df = literal_rows(spark, records, "doc_id bigint, fingerprint bigint")
    grouped_df = simhash.group_fingerprints(
        fingerprints_df, max_distance, segments, tile_rows
    )
    expected = {
        doc_id: min(group)
        for doc_id, group in reference_groups(fingerprints, max_distance).items()
    }
    assert dict(grouped_df.select("doc_id", "component_id").collect()) == expected


def test_labels_components_when_edges_exceed_per_task_limit(spark):
    nodes_df = spark.range(60).selectExpr("id AS node", "100 - id AS first_id")
    edges_df = (
        spark.range(56)
        .selectExpr("id AS node", "id + 2 AS other")
        .repartition(8, "node")
    )
    components_df = label_components(nodes_df, edges_df, links_per_task=5).select(
        "node", "component_id"
    )
    assert dict(components_df.collect()) == {
        node: 44 - node % 2 for node in range(58)
    } | {58: 42, 59: 41}


def test_empty_table(spark, no_corpus_dir, documents):
    assert queries.simhash_dedup(spark, no_corpus_dir).collect() == []
    assert simhash.drop_near_duplicates(documents([])).collect() == []
