"""Source mixing with target weights that change over the course of training.

A source's schedule lists its weight at evenly spaced knots from the start of training (position 0)
to the end (position 1), with linear interpolation between them. The schedule's integral determines how
many words the source contributes in total, and its cumulative integral how many by each position. A
source's documents are sampled in a fixed pseudo-random order on every pass, and each is assigned the
position at which that cumulative count reaches its midpoint. Sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    raise_error,
    shiftright,
    size,
    spark_partition_id,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillstar.llm.places import with_location_hash
from tillstar.llm.texts import text_or_empty, row_struct, word_count
from tillstar.operators.joins import skew_join, fits_broadcast
from tillstar.operators.series import rank_all
from tillstar.operators.sieve import sift
from tillstar.session import reliable_checkpoint

MAX_PASSES = 3

# Schedules that average 5, 2 and 1: weight shifts from bulk sources to scarce ones as training progresses.
ANNEALED_WEIGHTS = ((5.5, 4.5), (2.0, 2.0), (0.5, 1.5))

# Each source's prefix sum is split into 4,096 buckets, so no single task has to process a whole large source.
_BUCKET_BITS = 12


def _source_key() -> Column:
    """Return a non-null source key that sorts by code point, with the null source last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("queue")


def _draw(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _hash_bucket(hash_col: str) -> Column:
    return shiftright(hash_col, 64 - _BUCKET_BITS).alias("piece")


def _with_prefix_sum(
    df: DataFrame, keys: list[str], order_col: str, value: Column
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` per key. `piece` must be non-decreasing in `order_col`."""

    def sum_preceding(partition_by: list[str], order_by: str, addend: Column) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(addend).over(window), lit(0))

    bucket_keys = [*keys, "piece"]
    totals = df.groupBy(*bucket_keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *bucket_keys, sum_preceding(keys, "piece", col("total")).alias("base")
    )
    prefix_sum = col("base") + sum_preceding(bucket_keys, order_col, value)
    return df.join(offsets, bucket_keys).select(*df.columns, prefix_sum.alias("before"))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = ANNEALED_WEIGHTS
) -> DataFrame:
    """Return (source, schedule) rows, assigning `schedules` round-robin to sources in code point order, null last."""
    sources = reliable_checkpoint(docs.select("source", _source_key()).distinct())
    partitioned = reliable_checkpoint(
        sources.repartitionByRange("queue").withColumn("piece", spark_partition_id())
    )
    index = (col("before") % len(schedules)).cast("int")
    choices = array(
        *[lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    return _with_prefix_sum(partitioned, [], "queue", lit(1)).select(
        "source", choices[index].alias("schedule")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each schedule and add `areas`, its cumulative integral at each knot, and `weight`, the total."""
    is_valid = expr(
        "size(schedule) > 1 AND forall(schedule, weight -> weight >= 0 AND weight < double('inf'))"
    )
    error = raise_error(
        lit("a schedule needs two or more finite weights, none of them negative")
    )
    validated = schedules.select(
        _source_key(),
        when(is_valid, col("schedule")).otherwise(error).alias("schedule"),
    )
    areas = """transform(schedule, (weight, moment) ->
        (aggregate(slice(schedule, 1, moment + 1), 0D, (total, each) -> total + each) - (schedule[0] + weight) / 2)
        / (size(schedule) - 1))"""
    return validated.withColumn("areas", expr(areas)).withColumn(
        "weight", element_at("areas", -1)
    )


def _with_targets(sources: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Add `target` by allocating the word budget by weight, redistributing any excess until no source exceeds its cap."""
    limit = col("source_size") * float(max_passes)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > limit
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * share - F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn("target", least(limit, weight * words_per_weight))
        words_per_weight = remaining_words / uncapped_weight


def _invert_schedule(words: Column) -> Column:
    """Return the position at which a source has contributed `words`, by solving a quadratic between two knots."""
    area = words / col("target") * col("weight")
    n_segments = size("schedule") - 1
    segment = (
        least(size(F.filter("areas", lambda knot_area: knot_area < area)), n_segments)
        - 1
    )
    remainder = (area - get("areas", segment)) * n_segments
    start_weight = get("schedule", segment)
    end_weight = get("schedule", segment + 1)
    weight_at_position = sqrt(
        greatest(
            start_weight**2 + 2 * (end_weight - start_weight) * remainder, lit(0.0)
        )
    )
    return (
        segment
        + coalesce(
            try_divide(2 * remainder, start_weight + weight_at_position), lit(0.0)
        )
    ) / n_segments


def _with_sampling_order(docs: DataFrame) -> DataFrame:
    """Add `turn`, the sort key within a source. It is the row's `draw` hash, rehashed for each further duplicate."""
    flagged = sift(
        docs, docs.groupBy("draw").count().filter("count > 1").select("draw")
    )
    duplicate_candidates = flagged.filter("maybe_wanted").select(
        "*", _hash_bucket("place")
    )
    numbered = _with_prefix_sum(
        duplicate_candidates, ["queue", "draw"], "place", lit(1)
    )
    rehashed = numbered.selectExpr(
        *docs.columns, "if(before = 0, draw, xxhash64(draw, before)) AS turn"
    )
    return rehashed.union(
        flagged.filter("NOT maybe_wanted").selectExpr(*docs.columns, "draw AS turn")
    )


def _with_positions(
    docs: DataFrame, schedules: DataFrame, share: float, max_passes: int
) -> DataFrame:
    """Add `source_size`, `target` and `positions`, which has one entry for each time the row is sampled."""
    entries = reliable_checkpoint(_with_sampling_order(reliable_checkpoint(docs)))
    sizes = entries.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = reliable_checkpoint(
        sizes.join(_integrate_schedules(schedules), "queue", "left").fillna(
            {"weight": 0.0}
        )
    )
    with_offsets = _with_prefix_sum(
        entries.select("*", _hash_bucket("turn")), ["queue"], "turn", col("size")
    )

    midpoints = array(
        *[
            expr(f"{epoch} * source_size + before + size / 2")
            for epoch in range(max_passes)
        ]
    )
    within_target = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    joined = skew_join(
        with_offsets, _with_targets(sources, share, max_passes), ["queue"]
    )
    positions = transform(within_target, _invert_schedule).alias("positions")
    return joined.select(*entries.columns, "source_size", "target", positions)


def _with_size_and_hash(docs: DataFrame, seed: int, payload: Column | str) -> DataFrame:
    return with_location_hash(
        docs,
        payload,
        _source_key(),
        _draw(seed),
        word_count(text_or_empty()).alias("size"),
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Return doc_id, size, source_size, target, taken and positions for each document, sorted by first position.

    `schedules` has one (source, schedule) row per source. The targets sum to `share` of all words,
    subject to at most `max_passes` over each source, and a source's sampled word count is within half a
    document of its target. Sizes are word counts, split on ASCII whitespace.

    Null is treated as a regular source, and a source without a schedule contributes nothing. Documents
    without words, including null texts, are never sampled. Ids may be null or duplicated, and each
    duplicate row counts as a separate document. Empty input returns an empty result.
    """
    planned = _with_positions(
        _with_size_and_hash(docs, seed, "doc_id"), schedules, share, max_passes
    )
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "positions",
    ]
    return planned.orderBy(
        get("positions", 0).asc_nulls_last(), "doc_id", "turn"
    ).selectExpr(*columns)


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Build the mix that `plan_mix` describes: one full row each time a document is sampled, in training order."""
    rows = _with_size_and_hash(docs, seed, row_struct())
    planned = _with_positions(rows.drop("row"), schedules, share, max_passes)
    sampled = reliable_checkpoint(
        planned.filter("size(positions) > 0").select(
            "place", "draw", "turn", "positions"
        )
    )
    exploded = rows.join(sampled, ["place", "draw"]).select(
        "row", "turn", explode("positions").alias("position")
    )
    return exploded.orderBy("position", "turn").select("row.*")


def with_sequence(stored_mix: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from a mix read back from Parquet, and add each row's `sequence` number.

    Spark does not guarantee file read order, so the training order is recovered from file names and row
    indices. Rows that are not read directly from files have no defined order and get a null `sequence`.
    """
    try:
        metadata = stored_mix.metadataColumn("_metadata")
    except AnalysisException:
        return stored_mix.select(*columns, lit(None).cast("bigint").alias("sequence"))
    indexed = stored_mix.select(
        *columns,
        metadata["file_name"].alias("_file"),
        metadata["row_index"].alias("_row"),
    )
    file_counts = reliable_checkpoint(indexed.groupBy("_file").count())
    ranked_files = rank_all(
        file_counts, [length("_file"), col("_file")], "_place", _through=col("count")
    )
    file_offsets = ranked_files.selectExpr("_file", "_through - count AS _before")
    if fits_broadcast(file_counts, "_file"):
        file_offsets = broadcast(file_offsets)
    return skew_join(indexed, file_offsets, ["_file"]).selectExpr(
        *columns, "_before + _row AS sequence"
    )
