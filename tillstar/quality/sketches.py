"""Approximate aggregations using fixed-size sketches. Shuffling sketches instead of rows avoids key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tillstar.functions.days import week_start
from tillstar.models.positions import filter_dated_sales
from tillstar.operators.frames import aggregate_grouping_sets, sum_columns

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# This many counters bound the frequency error to 0.025% of the total row count.
FREQUENCY_COUNTERS = 20_000
# Limit the merge fan-in: a scan can have a million tasks, producing too many sketches for one task to merge.
TASKS_PER_MERGE = 1000


def _aggregate_per_task_group(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each group of `TASKS_PER_MERGE` partitions as the first stage of a two-level tree aggregation."""
    return df.groupBy(expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}")).agg(
        *aggregates
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch supports few types and skips empty strings."""
    return expr(
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {DISTINCT_SKETCH_BITS})"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in a single scan."""
    summaries = [
        struct(
            count(column).alias("filled"), _distinct_sketch(column).alias("sketch")
        ).alias(column)
        for column in df.columns
    ]
    profiles = [
        struct(
            lit(column).alias("column_name"),
            expr("coalesce(sum(_rows), 0) AS row_count"),
            expr(f"coalesce(sum(_rows - {column}.filled), 0) AS null_count"),
            expr(
                f"hll_sketch_estimate(hll_union_agg({column}.sketch)) AS approx_distinct"
            ),
        )
        for column in df.columns
    ]
    partial_aggregates = _aggregate_per_task_group(
        df, count("*").alias("_rows"), *summaries
    )
    return partial_aggregates.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def daily_summaries(sales: DataFrame) -> DataFrame:
    """Compute a row count and HLL sketches of transactions and SKUs per store and calendar day."""
    return (
        filter_dated_sales(sales.filter("store_id IS NOT NULL"))
        .groupBy("store_id", "sale_date")
        .agg(
            count("*").alias("row_count"),
            _distinct_sketch("transaction_id").alias("transactions"),
            _distinct_sketch("sku").alias("skus"),
        )
    )


def distinct_rollup(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct transactions and SKUs by store and week."""
    grains = {
        "store_week": ["store_id", "week_start"],
        "store": ["store_id"],
        "week": ["week_start"],
        "total": [],
    }
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("transactions", "skus")
    ]
    with_week = summaries.withColumn("week_start", week_start("sale_date"))
    return aggregate_grouping_sets(
        with_week, grains, *sum_columns("row_count"), *estimates
    )


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of net amount per source and store."""
    group_cols = ["source_type", "store_id"]
    quantiles = percentile_approx(
        col("net_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        sales.filter("net_amount IS NOT NULL")
        .groupBy(*group_cols)
        .agg(count("*").alias("order_count"), quantiles.alias("q"))
        .selectExpr(
            *group_cols, "order_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return `item`, `count` and `total` for values whose estimated share of rows is at least `min_share`."""
    num_counters = max(FREQUENCY_COUNTERS, int(20 / min_share))
    top_k = expr(f"approx_top_k(value, {num_counters}, {num_counters}) AS tracked")
    return (
        _aggregate_per_task_group(df.select(value.alias("value")), top_k)
        .select(inline("tracked"))
        .groupBy("item")
        .agg(*sum_columns("count"))
        .withColumn("total", df.agg(count("*")).scalar())
        .filter(col("count") >= col("total") * min_share)
    )
