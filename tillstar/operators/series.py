"""Scalable running totals, ranks and medians, and gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    expr,
    first,
    lead,
    lit,
    spark_partition_id,
    when,
)

from tillstar.operators.frames import union_by_name, sum_columns
from tillstar.session import reliable_checkpoint


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    **values: Column,
) -> DataFrame:
    """Add each value's running total within `keys` as `<name>`, and its grand total as `<name>_overall`.

    A plain window would send all rows of a key to one task. Instead, `bucket`, which must be
    non-decreasing along `order_by`, splits each key into buckets that are summed in parallel. Each bucket
    starts with an offset row holding the total of the preceding buckets.
    """
    df = df.withColumns({"_bucket": bucket, "_opening": lit(False), **values})
    key_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        df.groupBy(*keys, "_bucket")
        .agg(*sum_columns(*values))
        .select(
            *keys,
            "_bucket",
            lit(True).alias("_opening"),
            *[F.sum(name).over(preceding_window).alias(name) for name in values],
            *[
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in values
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {name: F.sum(name).over(running_window) for name in values}
    grand_totals = {
        f"{name}_overall": first(f"{name}_overall").over(running_window)
        for name in values
    }
    with_totals = union_by_name([df, bucket_offsets]).withColumns(
        running_sums | grand_totals
    )
    return with_totals.filter("NOT _opening").drop("_bucket", "_opening")


def rank_all(
    df: DataFrame,
    order_by: Sequence[Column],
    alias: str,
    within: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add a 1-based row number named `alias` and running totals of `values`, globally or per `within` key.

    Rows are range-partitioned evenly so that no task has to process a whole key. The partitions are
    checkpointed because resampling after a failure could produce different range boundaries.
    """
    ranges = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranked = running_totals(
        reliable_checkpoint(ranges),
        within,
        order_by,
        col("_range"),
        **{alias: lit(1)},
        **values,
    )
    return ranked.drop("_range", f"{alias}_overall")


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Compute the exact lower `median` and the `value_count` of a non-null column for each key.

    Duplicate values are pre-aggregated before the shuffle. See `running_totals` for `bucket`.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    return (
        running_totals(counts, keys, [value_col], bucket, seen=col("copies"))
        .filter("2 * seen >= seen_overall AND 2 * (seen - copies) < seen_overall")
        .select(
            *keys,
            col(value_col).alias("median"),
            col("seen_overall").alias("value_count"),
        )
    )


def forward_fill_days(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Forward-fill missing dates between each key's rows, adding `age_days` (0 for original rows).

    `df` must have one row per key and date, so each window partition is bounded by the number of days.
    """
    gap_days = datediff(
        lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), date_col
    )
    return (
        df.withColumn("_span", coalesce(gap_days, lit(1)))
        .withColumn("age_days", expr("explode(sequence(0, _span - 1))"))
        .withColumns(
            {
                date_col: date_add(date_col, "age_days"),
                "age_days": col("age_days").cast("bigint"),
            }
        )
        .drop("_span")
    )


def zero_fill_days(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add a row with `value_col` set to 0 for each missing date between a key's first and last dates."""
    filled_value = when(col("age_days") == 0, col(value_col)).otherwise(0)
    return (
        forward_fill_days(df, keys, date_col)
        .withColumn(value_col, filled_value)
        .drop("age_days")
    )
