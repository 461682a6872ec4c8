"""Query entry points that run each analysis on the raw tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import baskets, pricing, shelves, stock, stores, supply
from tillstar.models.catalog import Models
from tillstar.models.staging import COUNT_TIEBREAKERS, STOCK_COUNT_KEYS
from tillstar.session import reliable_checkpoint
from tillstar.sources.raw import scan_raw


def stockout_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily stock counts, flagging those that are null or below 20 units."""
    return stock.stockout_flags(
        Models(spark, data_dir).stg_inventory.select(
            *STOCK_COUNT_KEYS, *COUNT_TIEBREAKERS
        )
    )


def sell_through_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sell-through (units sold / units available) per store and product."""
    return stock.sell_through_weekly(Models(spark, data_dir).position_days)


def sell_through_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly sell-through to the store, category, product and chain levels."""
    models = Models(spark, data_dir)
    return stock.sell_through_rollup(
        stock.sell_through_weekly(models.position_days), models.current_products
    )


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover per store and product, and flag dead stock."""
    models = Models(spark, data_dir)
    return stock.days_of_cover(models.clean_inventory, models.daily_store_sku_sales)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive out-of-stock days per store and product."""
    return stock.stockout_episodes(Models(spark, data_dir).clean_inventory)


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit sales lost to stockouts per store and product."""
    return stock.lost_sales_estimate(Models(spark, data_dir).position_days)


def stock_movement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer deliveries and shrinkage from stock counts and the sales between them."""
    return stock.infer_stock_movements(Models(spark, data_dir).position_days)


def inventory_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily inventory series per store and product."""
    return stock.inventory_gap_fill(Models(spark, data_dir).stg_inventory)


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily demand per store and product using Croston's method for intermittent demand."""
    return stock.demand_smoothing(Models(spark, data_dir).daily_store_sku_sales)


def shipment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store shipment with its lead time and whether it was received in full."""
    models = Models(spark, data_dir)
    return supply.shipment_reconciliation(
        models.stg_inventory, models.daily_store_sku_sales
    )


def stock_record_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of shelf audits that match recorded inventory, per store and week."""
    audits = scan_raw(spark, data_dir, "shelf_audits")
    inventory = Models(spark, data_dir).clean_inventory
    return shelves.stock_record_accuracy(shelves.audited_shelves(audits, inventory))


def replenishment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whole-pack orders each store should place now to avoid a stockout before delivery."""
    models = Models(spark, data_dir)
    daily_sales = reliable_checkpoint(
        models.daily_store_sku_sales.drop("line_count", "net_amount")
    )
    demand = stock.compute_recent_demand(models.clean_inventory, daily_sales)
    shipments = supply.shipment_reconciliation(models.stg_inventory, daily_sales)
    return supply.replenishment_orders(demand, shipments, models.current_products)


def discount_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's unit sales lift on promo days."""
    return pricing.discount_lift(Models(spark, data_dir).stg_sales_by_line)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's percentage change in daily units for a 1% price increase."""
    return pricing.price_elasticity(Models(spark, data_dir).stg_sales_by_line)


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with an unusually high or low transaction count for each store."""
    return stores.store_day_anomalies(Models(spark, data_dir).stg_sales)


def store_performance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like sales index for each store, based on the products it stocks."""
    return stores.store_performance_index(Models(spark, data_dir).position_days)


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate cross-sell association rules from itemsets of 2 to 4 products found in at least 10 baskets."""
    return baskets.basket_rules(Models(spark, data_dir).stg_sales_by_line)


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products linked directly or transitively by co-purchases."""
    return baskets.product_affinity_groups(Models(spark, data_dir).stg_sales_by_line)


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.product_affinity_rank(Models(spark, data_dir).stg_sales_by_line)
