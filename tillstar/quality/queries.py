"""Query entry points that run checks, audits and profiles on the raw tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, to_date, when

from tillstar.functions.text import normalize_sku
from tillstar.models import staging
from tillstar.models.catalog import Models
from tillstar.models.facts import DIMENSION_KEYS, batch_sales_key, unified_sales_key
from tillstar.operators.frames import prepend_literals, union_by_name
from tillstar.operators.joins import skew_join
from tillstar.quality import audits, checks, sketches, suite
from tillstar.schemas import ACCEPTED_CATEGORIES, RAW_TABLES
from tillstar.session import new_scratch_path
from tillstar.sources.raw import scan_raw
from tillstar.sources.table import Table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 30 star schema checks and return the failure count for each."""
    return suite.quality_report(Models(spark, data_dir).named(*suite.CHECKED_MODELS))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and sales keys in the raw tables and after staging."""
    models = Models(spark, data_dir)
    targets = [
        ("raw_sales", "transaction_id", models.raw_sales),
        ("raw_stream_pos", "transaction_id", models.raw_stream_pos),
        ("sales_measures", "transaction_id", models.sales_measures),
        (
            "fct_sales_unified",
            "sales_key",
            models.sales_measures.select(unified_sales_key()),
        ),
    ]
    return union_by_name(
        prepend_literals(
            checks.check_unique(df, column), model=model, column_name=column
        )
        for model, column, df in targets
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a null dimension key or primary measure."""
    models = Models(spark, data_dir)
    sales_nulls = checks.check_not_null(
        models.keyed_sales, *DIMENSION_KEYS, "net_amount"
    )
    inventory_nulls = checks.check_not_null(
        models.fct_inventory, *DIMENSION_KEYS, "units_on_hand"
    )
    # A batch sale differs between the two sales facts only in its key, so one pass checks both.
    batch_key = when(col("source_type") == "batch", batch_sales_key())
    row_keys = [
        (sales_nulls, {"fct_sales": batch_key, "fct_sales_unified": col("sales_key")}),
        (inventory_nulls, {"fct_inventory": col("inventory_key")}),
    ]
    violations = union_by_name(
        df.withColumns(keys).unpivot("column_name", list(keys), "model", "row_key")
        for df, keys in row_keys
    )
    return violations.filter("row_key IS NOT NULL").select(
        "model", "column_name", "row_key"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged SKUs and store IDs that are missing from their dimension."""
    models = Models(spark, data_dir)
    # Recounts share a SKU, so only the few stock counts with unknown SKUs need to be deduplicated.
    unmatched_inventory = staging.deduplicate_stock_counts(
        skew_join(models.clean_inventory, models.known_skus, ["sku"], "left_anti")
    )
    relationships = [
        ("stg_sales", "sku", models.stg_sales, models.known_skus),
        ("stg_stream_pos", "sku", models.stg_stream_pos, models.known_skus),
        ("stg_inventory", "sku", unmatched_inventory, models.known_skus),
        ("stg_stream_pos", "store_id", models.stg_stream_pos, models.dim_store),
    ]
    return union_by_name(
        prepend_literals(
            checks.check_relationship(child, column, parent, column),
            model=model,
            column_name=column,
        )
        for model, column, child, parent in relationships
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product categories outside the accepted set, with their product version and SKU counts."""
    product_versions = Models(spark, data_dir).dim_product
    return (
        checks.check_accepted_values(product_versions, "category", ACCEPTED_CATEGORIES)
        .groupBy("category")
        .agg(count("*").alias("row_count"), count_distinct("sku").alias("sku_count"))
    )


def check_net_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch sales with a negative net amount: returns, or discounts that exceed the line's value."""
    sales = Models(spark, data_dir).int_sales_enriched
    return checks.check_non_negative(sales, "net_amount").select(
        batch_sales_key(), "net_amount"
    )


def staging_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and staged row counts for each staging model."""
    models = Models(spark, data_dir)
    staging_specs = {
        "stg_sales": (models.raw_sales, staging.clean_sales, staging.TRANSACTION_KEYS),
        "stg_stream_pos": (
            models.raw_stream_pos,
            staging.clean_pos,
            staging.TRANSACTION_KEYS,
        ),
        "stg_inventory": (
            models.raw_inventory,
            staging.clean_inventory,
            staging.STOCK_COUNT_KEYS,
        ),
        "stg_product": (
            staging.filter_latest_load(models.raw_product_master),
            staging.clean_product,
            ["sku"],
        ),
    }
    return union_by_name(
        prepend_literals(
            audits.count_staging_losses(raw, clean(raw), keys), model=model
        )
        for model, (raw, clean, keys) in staging_specs.items()
    )


def store_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the sales and inventory feeds as on time, late or missing for each store and day."""
    models = Models(spark, data_dir)
    sales = audits.feed_completeness(models.raw_sales, to_date("sold_at"))
    inventory = audits.feed_completeness(models.raw_inventory, col("snapshot_date"))
    return union_by_name(
        [
            prepend_literals(sales, feed="sales"),
            prepend_literals(inventory, feed="inventory"),
        ]
    )


def store_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of store IDs, each with its most frequent spelling."""
    models = Models(spark, data_dir)
    return audits.store_id_variants(
        models.raw_sales, models.raw_inventory, models.raw_stream_pos
    )


def batch_stream_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stream sales that are missing or different in the authoritative daily batch files."""
    models = Models(spark, data_dir)
    return audits.batch_stream_mismatches(
        models.stg_stream_pos, models.stg_sales_by_line
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines whose price is likely a data entry error."""
    return audits.find_price_outliers(Models(spark, data_dir).stg_sales_by_line)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 sales per store and source for manual review."""
    return audits.audit_sample(Models(spark, data_dir).sales_measures)


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every raw column."""
    return union_by_name(
        prepend_literals(
            sketches.profile_columns(scan_raw(spark, data_dir, name)), table_name=name
        )
        for name in RAW_TABLES
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct transactions and SKUs by store and week from daily summaries written to `output`."""
    models = Models(spark, data_dir)
    sales = union_by_name(
        [
            staging.clean_sales(models.raw_sales),
            staging.clean_pos(models.raw_stream_pos),
        ]
    )
    summary_table = Table(
        spark, output or new_scratch_path(spark, "daily-summaries"), "sale_date"
    )
    summary_table.overwrite(sketches.daily_summaries(sales))
    return sketches.distinct_rollup(summary_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per store and source."""
    return sketches.order_value_quantiles(Models(spark, data_dir).sales_measures)


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent SKUs, including all with at least 0.2% of POS events and none with under 0.1%."""
    events = scan_raw(spark, data_dir, "raw_stream_pos")
    frequent_skus = sketches.frequent_values(
        events, normalize_sku("sku"), min_share=0.0015
    )
    return frequent_skus.toDF("sku", "approx_events", "total_events")
