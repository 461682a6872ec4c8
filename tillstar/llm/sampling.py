"""Size-bounded sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, when

MAX_CLASSES = 1000


def stratified_sample(
    df: DataFrame,
    label_col: str,
    sample_hash: Column,
    max_rows: int,
    power: float = 0.5,
) -> DataFrame:
    """Sample at most `max_rows` rows, selected and ordered by the 64-bit `sample_hash` regardless of partitioning.

    Each value of `label_col`, including null, gets a quota proportional to its row count raised to `power`,
    so that rare classes are represented. Quota that a small class cannot fill goes to the larger classes.
    """
    counts = (
        df.groupBy(label_col)
        .count()
        .orderBy("count", label_col)
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} classes")
    remaining_rows = float(max_rows)
    remaining_weight = sum(count**power for _, count in counts)
    rate = when(lit(False), 0.0)
    for label, count in counts:
        quota = min(count, remaining_rows * count**power / remaining_weight)
        remaining_rows = remaining_rows - quota
        remaining_weight = remaining_weight - count**power
        rate = rate.when(col(label_col).eqNullSafe(label), quota / count)
    hashed = df.withColumn("_draw", sample_hash).withColumn(
        "_chance", shiftrightunsigned("_draw", 11) / 2.0**53
    )
    sampled = hashed.filter(col("_chance") < rate).orderBy(
        col("_chance") / rate, "_draw", label_col
    )
    return sampled.limit(max_rows).select(*df.columns)
