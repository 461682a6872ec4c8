"""Bloom filters for prefiltering a wide table by a set of keys without shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillstar.operators.frames import optimizer_barrier

# 16 million bits. The Bloom filter has at most this many rows of two longs, regardless of input size.
BLOOM_FILTER_WORDS = 2**18


def _word(keys: list[str], words: int) -> Column:
    return pmod(shiftright(xxhash64(*keys), 6), lit(words))


def _hash_bitmask(keys: list[str]) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), xxhash64(*keys).bitwiseAND(63).cast("int")
    )


def sift(
    rows: DataFrame, wanted: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Add a `maybe_wanted` flag marking rows that may match a row of `wanted`, with no false negatives.

    The columns of `wanted` are hashed into a fixed-size Bloom filter, which is broadcast. False positives
    increase as it fills, so use the flag only as an optimization, never in place of an exact match.
    """
    keys = wanted.columns
    bloom_filter = wanted.groupBy(_word(keys, words).alias("_word")).agg(
        bit_or(_hash_bitmask(keys)).alias("_bits")
    )
    joined = rows.withColumn("_word", _word(keys, words)).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = coalesce(
        col("_bits").bitwiseAND(_hash_bitmask(keys)) != 0, lit(False)
    )
    return joined.select(*rows.columns, might_match.alias("maybe_wanted"))


def bloom_prefilter(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the rows matching `wanted`, plus some false positives, ahead of an exact join.

    Without the optimizer barrier, Spark would push a semi or anti join below the filter and shuffle all rows.
    """
    return optimizer_barrier(
        sift(rows, wanted).filter("maybe_wanted").drop("maybe_wanted"), *wanted.columns
    )


def find_duplicate_candidates(rows: DataFrame, column: str) -> DataFrame:
    """Return all occurrences of duplicate non-null values in `column`, plus some false positives.

    Only hashes are shuffled. If any hash is duplicated, the column is scanned a second time.
    """
    hashed = rows.filter(col(column).isNotNull()).select(
        column, xxhash64(column).alias("_hash")
    )
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return sift(hashed, duplicate_hashes).filter("maybe_wanted").select(column)
