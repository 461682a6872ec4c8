"""Query entry points that build each report from the raw tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.models import dimensions, staging
from tillstar.models.catalog import Models
from tillstar.reports import dashboard, revenue


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, units sold and average order value across batch and stream sales."""
    return dashboard.sales_summary(Models(spark, data_dir).sales_measures)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per day. Sales without a calendar day are grouped in the first row."""
    return dashboard.revenue_trend(Models(spark, data_dir).sales_measures)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per current product category, highest first."""
    models = Models(spark, data_dir)
    return dashboard.revenue_by_category(
        models.sales_measures, models.current_products, on="sku"
    )


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per store, highest first. Unknown stores are grouped into one row."""
    models = Models(spark, data_dir)
    return dashboard.revenue_by_store(
        models.sales_measures, models.dim_store, on="store_id"
    )


def source_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and sales count per source (batch and stream)."""
    return dashboard.source_split(Models(spark, data_dir).sales_measures)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of net revenue."""
    models = Models(spark, data_dir)
    return dashboard.category_share(
        models.sales_measures, models.current_products, on="sku"
    )


def top_products(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the top products by net revenue (10 by default, at most 50)."""
    models = Models(spark, data_dir)
    return dashboard.top_products(
        models.sales_measures, models.current_products, limit, on="sku"
    )


def inventory_risk(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the lowest-stock inventory positions in the latest snapshot (20 by default, at most 100)."""
    models = Models(spark, data_dir)
    inventory = staging.stg_inventory(dashboard.latest_snapshot(models.clean_inventory))
    return dashboard.inventory_risk(inventory, models.current_products, limit, on="sku")


def _known_stores(models: Models) -> DataFrame:
    """Return the store dimension's IDs, using the reconciled sales so that their shuffle is reused."""
    batch_sales = models.reconciled_sales.filter("source_type = 'batch'")
    return dimensions.store_ids(batch_sales, models.clean_inventory)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue with subtotals by month, category, brand and store."""
    models = Models(spark, data_dir)
    return revenue.revenue_rollup(
        models.reconciled_sales, models.current_products, _known_stores(models)
    )


def store_revenue_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store, with rolling totals and week-over-week growth."""
    models = Models(spark, data_dir)
    return revenue.store_revenue_moving(models.reconciled_sales, _known_stores(models))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each store."""
    models = Models(spark, data_dir)
    stores = _known_stores(models)
    return revenue.top_products_per_store(
        models.reconciled_sales, models.current_products, stores
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: the top 80% (A), the next 15% (B) and the remainder (C)."""
    models = Models(spark, data_dir)
    return revenue.product_abc_classes(models.reconciled_sales, models.known_skus)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's week-over-week revenue change into volume, price and product range effects."""
    models = Models(spark, data_dir)
    return revenue.revenue_bridge(models.reconciled_sales, models.current_products)
