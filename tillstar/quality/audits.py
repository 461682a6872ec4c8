"""Data quality audits for dropped rows, late feeds and sales reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    least,
    lit,
    struct,
    upper,
    when,
    xxhash64,
)

from tillstar.functions import money
from tillstar.functions.keys import pack_keys, unpack_keys
from tillstar.functions.text import strip
from tillstar.models.facts import DIMENSION_KEYS, SALE_VALUES, unified_sales_key
from tillstar.models.staging import TRANSACTION_KEYS
from tillstar.operators.dedup import keep_first, top_per_group
from tillstar.operators.frames import optimizer_barrier, union_by_name, sum_columns
from tillstar.operators.joins import skew_join, join_null_safe
from tillstar.operators.series import lower_median

# Size tasks by row count: a task holds all its distinct rows in memory, regardless of how well they compress.
ROWS_PER_TASK = 250_000
_SAMPLES_PER_TASK = 40


def _partition_isolating_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Split `df` into non-hot and hot keys, repartitioning the former by key to about `ROWS_PER_TASK` rows per task.

    A key is hot if it would fill at least half a task. Hot keys are not repartitioned, so they are aggregated
    map-side before the shuffle. Sizes are estimated from a random sample, which affects only partitioning.
    """
    key_hash = xxhash64(*keys)
    sample_counts = (
        df.sample(min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK), seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    hot_key = when(col("count") >= _SAMPLES_PER_TASK / 2, col("key"))
    sample_size, hot_hashes = sample_counts.agg(
        F.sum("count"), collect_list(hot_key)
    ).first()
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        (sample_size or 0) // _SAMPLES_PER_TASK + 1,
    )
    return [
        df.filter(~key_hash.isin(hot_hashes)).repartition(num_partitions, *keys),
        df.filter(key_hash.isin(hot_hashes)),
    ]


def count_staging_losses(
    raw: DataFrame, cleaned: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a one-row breakdown of the raw row count into missing-key, duplicate, superseded and staged rows."""
    partial_counts = [
        subset.groupBy(*cleaned.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("kept"), count("*").alias("variants"))
        .selectExpr(
            "sum(kept) AS kept", "sum(variants) AS variants", "count(*) AS staged"
        )
        for subset in _partition_isolating_hot_keys(cleaned, keys)
    ]
    counts = union_by_name([*partial_counts, raw.selectExpr("count(*) AS raw_rows")])
    totals = counts.agg(*sum_columns(*counts.columns)).fillna(0)
    return totals.selectExpr(
        "raw_rows",
        "raw_rows - kept AS missing_key_rows",
        "kept - variants AS repeated_rows",
        "variants - staged AS superseded_rows",
        "staged AS staged_rows",
    )


def feed_completeness(raw: DataFrame, business_date: Column) -> DataFrame:
    """Classify each store and day in the feed's load date range as on time, late or missing."""
    arrivals = raw.groupBy("store_id", business_date.alias("business_date")).agg(
        count("*").alias("row_count"),
        count_if(col("load_date") > business_date).alias("late_rows"),
        F.min("load_date").alias("first_load_date"),
    )
    date_range = raw.selectExpr("sequence(min(load_date), max(load_date))").scalar()
    stores = raw.filter("store_id IS NOT NULL").select("store_id").distinct()
    expected = stores.withColumn("span", date_range).selectExpr(
        "store_id", "explode(span) AS business_date"
    )
    status = """CASE WHEN row_count = 0 THEN 'missing'
                     WHEN first_load_date > business_date THEN 'late' ELSE 'on_time' END"""
    return (
        expected.join(arrivals, ["store_id", "business_date"], "left")
        .fillna(0, ["row_count", "late_rows"])
        .withColumn("status", expr(status))
    )


def store_id_variants(*tables: DataFrame) -> DataFrame:
    """Find store IDs that differ from a more frequent ID only in case or surrounding whitespace.

    Store IDs are matched exactly everywhere, so each variant splits a store's metrics.
    """
    id_counts = (
        union_by_name(table.select("store_id") for table in tables)
        .filter("store_id IS NOT NULL")
        .groupBy("store_id")
        .agg(count("*").alias("row_count"))
    )
    id_counts = optimizer_barrier(
        id_counts.withColumn("store", upper(strip("store_id"))), "store"
    )
    canonical_ids = keep_first(
        id_counts, ["store"], [desc("row_count"), "store_id"]
    ).withColumnsRenamed({"store_id": "usual_store_id", "row_count": "usual_row_count"})
    return (
        skew_join(id_counts, canonical_ids, ["store"])
        .filter("store_id != usual_store_id")
        .drop("store")
    )


def batch_stream_mismatches(
    stream_sales: DataFrame, batch_lines: DataFrame
) -> DataFrame:
    """Find staged stream sales that are missing or different in the staged batch, with the first `issue` found.

    Each sale is compared with its best match in the batch, if any: the line of the same transaction
    with the same SKU, falling back to another line of that transaction.
    """
    issue_labels = {"store_id": "store", "quantity": "quantity", "unit_price": "price"}
    stream = stream_sales.selectExpr(
        "transaction_id", "sku", *[f"{name} AS stream_{name}" for name in issue_labels]
    )
    batch = batch_lines.selectExpr("transaction_id", "sku AS batch_sku", *issue_labels)
    same_sku = col("batch_sku") == col("sku")
    candidates = union_by_name([skew_join(batch, stream, TRANSACTION_KEYS), stream])
    best_matches = keep_first(
        candidates, TRANSACTION_KEYS, [same_sku.desc_nulls_last()]
    )

    issue = when(col("batch_sku").isNull(), "not_in_batch").when(~same_sku, "sku")
    compared_cols = []
    for column, label in issue_labels.items():
        issue = issue.when(expr(f"stream_{column} IS DISTINCT FROM {column}"), label)
        compared_cols += [
            f"stream_{column}",
            when(same_sku, col(column)).alias(f"batch_{column}"),
        ]
    return best_matches.select(
        "transaction_id", "sku", issue.alias("issue"), *compared_cols
    ).filter("issue IS NOT NULL")


def find_fact_drift(incremental: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare the incremental sales fact with a full rebuild and return each differing key with its drift type."""

    def prepare_for_diff(fact: DataFrame, name: str) -> DataFrame:
        return pack_keys(fact, "sales_key", *DIMENSION_KEYS).select(
            "sales_key",
            struct("store_key", "date_key", *SALE_VALUES).alias(name),
            col("product_key").alias(f"{name}_product"),
        )

    drift = """CASE WHEN incremental IS NULL THEN 'missing'
                    WHEN rebuilt IS NULL THEN 'leftover'
                    WHEN incremental IS DISTINCT FROM rebuilt THEN 'stale_values'
                    WHEN incremental_product IS DISTINCT FROM rebuilt_product THEN 'stale_product' END"""
    joined = prepare_for_diff(incremental, "incremental").join(
        prepare_for_diff(rebuilt, "rebuilt"), "sales_key", "full"
    )
    return (
        unpack_keys(joined, "sales_key")
        .selectExpr(
            "sales_key",
            f"{drift} AS drift",
            "incremental.net_amount AS incremental_net",
            "rebuilt.net_amount AS rebuilt_net",
        )
        .filter("drift IS NOT NULL")
    )


def find_price_outliers(
    sale_lines: DataFrame, factor: int = 3, min_lines: int = 10
) -> DataFrame:
    """Find sale lines priced above or below their product's median by more than a factor of `factor`."""
    priced_lines = sale_lines.filter("unit_price IS NOT NULL").select(
        "transaction_id", "sku", "store_id", "unit_price"
    )
    price = col("unit_price")
    median = col("median_price")
    # Prices have nine decimal places, so each bucket holds at most 100,000 distinct prices.
    medians = (
        lower_median(priced_lines, ["sku"], "unit_price", bucket=floor(price, 4))
        .filter(col("value_count") >= min_lines)
        .selectExpr("sku", "median AS median_price")
    )
    too_high = price > money.multiply_money(lit(factor), median)
    too_low = money.multiply_money(lit(factor), price) < median
    return (
        skew_join(priced_lines, medians, ["sku"])
        .filter(too_high | too_low)
        .select(
            *priced_lines.columns,
            median,
            when(too_high, "high").otherwise("low").alias("direction"),
        )
    )


def audit_sample(sales: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Return a sample stratified by source and store, with weights that scale it to the population.

    Selecting the smallest hashed keys makes the sample pseudo-random but deterministic.
    """
    strata_cols = ["source_type", "store_id"]
    keyed_sales = sales.select(
        *strata_cols, "transaction_id", unified_sales_key(), "net_amount"
    )
    sampled = top_per_group(
        keyed_sales, strata_cols, ["sales_key", "transaction_id"], per_stratum, "draw"
    ).drop("draw")
    stratum_sizes = sales.groupBy(*strata_cols).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return join_null_safe(sampled, stratum_sizes, strata_cols).withColumn(
        "weight", weight
    )
