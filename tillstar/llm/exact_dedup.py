"""Exact deduplication by progressive refinement.

Texts are equal when they are identical after lower-casing A to Z; null counts as empty. Documents
are grouped by length, those that share one by a hash of their beginning, and only those that still
share a group are normalised and hashed in full. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillstar.llm.texts import lower_ascii, text_or_empty, row_struct
from tillstar.operators.dedup import keep_first
from tillstar.operators.joins import skew_join
from tillstar.operators.sieve import sift
from tillstar.session import reliable_checkpoint

PREFIX_CHARS = 64


def text_digest() -> Column:
    """SHA-256 of the normalised text, in lower-case hex."""
    return sha2(lower_ascii(text_or_empty()), 256)


def _hash_duplicate_candidates(
    docs: DataFrame, row: Column, prefix_chars: int
) -> DataFrame:
    """Each document as `row`, with the flag `maybe_wanted` and a `digest` if it may have a copy."""
    length = octet_length(text_or_empty()).alias("length")
    prefix = xxhash64(lower_ascii(substring(text_or_empty(), 1, prefix_chars))).alias(
        "prefix"
    )
    heads = reliable_checkpoint(docs.select(length, prefix))

    def shared(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).count().filter("count > 1").select(*keys)

    same_length = sift(heads, shared(heads, "length")).filter("maybe_wanted")
    same_prefix = shared(same_length, "length", "prefix")
    sifted = sift(docs.select("doc_id", "text", length, prefix, row), same_prefix)
    digest = when(col("maybe_wanted"), unhex(text_digest()))
    return sifted.select("doc_id", "row", "maybe_wanted", digest.alias("digest"))


def mark_exact_duplicates(
    docs: DataFrame, carry: Sequence[Column] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, and the columns `carry` of the input.

    Of equal texts, the one with the largest doc_id stays. Every row counts towards `group_size`; rows
    that repeat the winning id and text are all marked as kept. A null id loses to any other, and is kept
    in a group that has no other. An empty table gives an empty result. No text is shuffled.
    """
    hashed = reliable_checkpoint(
        _hash_duplicate_candidates(docs, struct(*carry).alias("row"), prefix_chars)
    )
    alone = hashed.filter("NOT maybe_wanted").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "row"
    )
    survivors = hashed.filter("maybe_wanted")
    groups = survivors.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    marked = (
        skew_join(survivors, groups, ["digest"]).select(*alone.columns).union(alone)
    )
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "row.*"
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Exactly one row of each group of equal texts, with all its columns: the one with the largest doc_id.

    A null id loses to any other, and a hash of the whole row settles ties. Only documents that may have
    a copy are shuffled, and each task sends one row of a group however large the group is.
    """
    hashed = _hash_duplicate_candidates(docs, row_struct(), prefix_chars)
    order = [desc_nulls_last("doc_id"), xxhash64(col("row").cast("string"))]
    winners = keep_first(hashed.filter("maybe_wanted"), ["digest"], order)
    return hashed.filter("NOT maybe_wanted").union(winners).select("row.*")
