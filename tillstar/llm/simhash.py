"""Near-duplicate detection using SimHash (Charikar) and multi-index hashing (Norouzi et al.).

Two fingerprints within Hamming distance d differ by at most d // m bits in at least one of their m
segments. Each distinct fingerprint is indexed in one table per segment and probes the Hamming ball of
that radius around its own segment value. Candidate pairs are verified on all 64 bits, so the search
has no false negatives or false positives.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, struct, when, xxhash64
from xxhash import xxh64_digest

from tillstar.llm.buckets import TILE_ROWS, compare_in_buckets, iter_tile_sides
from tillstar.llm.components import label_components, union_tile_edges
from tillstar.llm.texts import text_or_empty, row_struct
from tillstar.llm.workers import apply_batch_udf
from tillstar.operators.dedup import keep_first
from tillstar.operators.frames import optimizer_barrier
from tillstar.operators.joins import skew_join, join_null_safe
from tillstar.operators.sieve import sift
from tillstar.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch) // 8
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of `text` as a long. Each bit is a strict majority vote of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than `shingle_words`
    words forms a single shingle. Null text and text with no words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return apply_batch_udf(fingerprint_batch, text_or_empty().cast("binary"), "bigint")


def _to_long_literal(bits: int) -> str:
    return f"{bits - (bits >> 63 << 64)}L"


def _build_bucket_entries(
    nodes: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    """Build each fingerprint's index entries (`stored` is true) and probe entries.

    Hamming distance is symmetric, so only the larger of two different segment values probes the other.
    """
    probe_exprs = [
        f"({_to_long_literal(2**end - 2**start)} AS mask, {_to_long_literal(sum(1 << bit for bit in flipped_bits))} AS flip)"
        for start, end in pairwise(64 * i // n_segments for i in range(n_segments + 1))
        for radius in range(max_distance // n_segments + 1)
        for flipped_bits in combinations(range(start, end), radius)
    ]
    probes = nodes.selectExpr(
        "node", f"inline(array({', '.join(probe_exprs)}))"
    ).filter("(node ^ flip) <= node")
    return probes.selectExpr(
        "xxhash64(mask, (node ^ flip) & mask) AS bucket", "node", "flip = 0 AS stored"
    )


def _find_spanning_edges(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return at most one edge per row, preserving the connected components of the verified matches."""
    nodes = rows["node"].to_numpy()
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    for left_idx, right_idx in iter_tile_sides(
        rows, needed=rows["stored"].to_numpy(False)
    ):
        union_tile_edges(
            roots,
            left_idx,
            right_idx,
            np.bitwise_count(bits[left_idx, None] ^ bits[right_idx]) <= max_distance,
        )
    return pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def group_fingerprints(
    rows: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    tile_rows: int = TILE_ROWS,
    named_by: str = "doc_id",
) -> DataFrame:
    """Cluster rows by `fingerprint` and add `component_id`, the minimum `named_by` in each connected component.

    `n_segments` and `tile_rows` only affect performance. The default uses the longest segments that a
    probe radius of 1 allows, which keeps random collisions rare among billions of fingerprints.
    """
    rows = reliable_checkpoint(rows)
    nodes = reliable_checkpoint(
        rows.groupBy(col("fingerprint").alias("node")).agg(
            F.min(named_by).alias("first_id")
        )
    )
    entries = _build_bucket_entries(
        nodes, max_distance, n_segments or max_distance // 2 + 1
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = reliable_checkpoint(
        compare_in_buckets(entries, find_edges, "node bigint, other bigint", tile_rows)
    )
    labels = label_components(nodes, edges).selectExpr(
        "node AS fingerprint", "component_id"
    )
    return skew_join(rows, labels, ["fingerprint"]).select(
        *rows.columns, "component_id"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document: doc_id, fingerprint and component_id, the minimum doc_id in its component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits; documents with
    no words are connected to each other. Duplicate rows are preserved. Rows with a null ID are matched
    as usual but ignored when taking the minimum, so component_id is null only if every ID in the
    component is null. Empty input returns an empty result.
    """
    return group_fingerprints(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint")),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` component: the one with the smallest ID.

    All columns are preserved. Null IDs sort last, and ties are broken by a hash of the whole row.
    Documents that are known to have no near-duplicates are not shuffled.
    """
    key_cols = ["doc_id", "text_hash"]
    text_hash = xxhash64("text").alias("text_hash")
    fingerprints = docs.select(
        "doc_id", text_hash, fingerprint(shingle_words).alias("fingerprint")
    )
    # Label by fingerprint so that components whose doc_ids are all null still get a component_id.
    grouped = reliable_checkpoint(
        group_fingerprints(fingerprints, max_distance, named_by="fingerprint")
    )
    duplicate_components = (
        grouped.groupBy("component_id")
        .count()
        .filter("count > 1")
        .select("component_id")
    )
    candidate_keys = reliable_checkpoint(
        sift(grouped, duplicate_components)
        .filter("maybe_wanted")
        .select(*key_cols, "component_id")
        .distinct()
    )

    flagged_docs = sift(
        docs.select("doc_id", text_hash, row_struct()), candidate_keys.select(*key_cols)
    )
    candidates = join_null_safe(
        flagged_docs.filter("maybe_wanted"),
        optimizer_barrier(candidate_keys, *key_cols),
        key_cols,
        "left",
    )
    # Prefilter false positives have no component_id, so deduplicate them on their own key.
    candidates = candidates.withColumn(
        "loner", when(isnull("component_id"), struct(*key_cols))
    )
    order = [asc_nulls_last("doc_id"), xxhash64(col("row").cast("string"))]
    deduplicated = keep_first(candidates, ["component_id", "loner"], order)
    return (
        flagged_docs.filter("NOT maybe_wanted")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
