"""Dashboard reports.

Sums are computed exactly and cast to double only at the end. Each report takes a fact and its
dimension. `on` is the join key: the surrogate key by default, or the natural key to report on
staged sales without building a fact table first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc_nulls_last

from tillstar.functions.days import calendar_day
from tillstar.functions.money import safe_divide
from tillstar.operators.dedup import ascending_nulls_last
from tillstar.operators.frames import sum_columns
from tillstar.operators.joins import lookup

# (default, maximum) row limits for the two ranked reports.
TOP_PRODUCTS_LIMITS = (10, 50)
INVENTORY_RISK_LIMITS = (20, 100)

PRODUCT_LABELS = ("product_name", "sku", "brand")


def resolve_row_limit(requested: int | None, default: int, max_limit: int) -> int:
    """Return the requested limit, or `default` if it is None or zero, capped at `max_limit`."""
    if requested is not None and requested < 0:
        raise ValueError(f"a row limit cannot be negative: {requested}")
    return min(requested or default, max_limit)


def highest_revenue_first(*tiebreakers: str) -> list[Column]:
    return [desc_nulls_last("net_amount"), *ascending_nulls_last(*tiebreakers)]


def lowest_stock_first() -> list[Column]:
    """Sort by units on hand ascending, with nulls first because unknown stock is the highest risk."""
    tiebreakers = ascending_nulls_last(
        "store_id", "product_name", "sku", "category", "units_in_transit"
    )
    return [asc_nulls_first("units_on_hand"), *tiebreakers]


def _cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: col(column).cast("double") for column in columns})


def _totals_by_dimension(
    sales: DataFrame,
    dimension: DataFrame,
    on: str,
    attributes: Sequence[str],
    measures: Sequence[str] = ("net_amount",),
) -> DataFrame:
    """Sum `measures` by dimension `attributes`, pre-aggregating by join key so best sellers cannot skew the join."""
    key_totals = sales.groupBy(on).agg(*sum_columns(*measures))
    return (
        lookup(key_totals, dimension, on, attributes)
        .groupBy(*attributes)
        .agg(*sum_columns(*measures))
    )


def sales_summary(sales: DataFrame) -> DataFrame:
    """Return one row with total revenue, units sold and average order value, ignoring null amounts."""
    return sales.selectExpr(
        "double(sum(net_amount)) AS total_revenue",
        "double(sum(quantity)) AS units_sold",
        "try_divide(double(sum(net_amount)), count(net_amount)) AS avg_order_value",
    )


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Return revenue for each day with sales, in date order. Sales outside the calendar come first, with a null date."""
    daily_revenue = sales.groupBy(calendar_day("sold_at").alias("date")).agg(
        *sum_columns("net_amount")
    )
    return daily_revenue.selectExpr(
        "string(date) AS date", "double(net_amount) AS net_amount"
    ).orderBy("date")


def revenue_by_category(
    sales: DataFrame, products: DataFrame, on: str = "product_key"
) -> DataFrame:
    """Return revenue per category, highest first. Unknown products are grouped under a null category."""
    totals = _totals_by_dimension(sales, products, on, ["category"])
    return _cast_to_double(totals, "net_amount").orderBy(
        *highest_revenue_first("category")
    )


def revenue_by_store(
    sales: DataFrame, dim_store: DataFrame, on: str = "store_key"
) -> DataFrame:
    """Return revenue per store, highest first. Unknown stores are grouped under a null ID."""
    totals = _totals_by_dimension(sales, dim_store, on, ["store_id"])
    return _cast_to_double(totals, "net_amount").orderBy(
        *highest_revenue_first("store_id")
    )


def source_split(sales: DataFrame) -> DataFrame:
    """Return revenue and sales count per source."""
    totals = sales.groupBy("source_type").agg(
        *sum_columns("net_amount"), count("*").alias("row_count")
    )
    return _cast_to_double(totals, "net_amount")


def category_share(
    sales: DataFrame, products: DataFrame, on: str = "product_key"
) -> DataFrame:
    """Return revenue per category, with each category's share of the exact total."""
    totals = _totals_by_dimension(sales, products, on, ["category"])
    share = safe_divide(col("net_amount"), totals.agg(F.sum("net_amount")).scalar())
    shares = _cast_to_double(totals.withColumn("share", share), "net_amount")
    return shares.orderBy(*highest_revenue_first("category"))


def top_products(
    sales: DataFrame,
    products: DataFrame,
    limit: int | None = None,
    on: str = "product_key",
) -> DataFrame:
    """Return the top products by revenue. Unknown SKUs are ranked as a single product with null attributes."""
    totals = _totals_by_dimension(
        sales, products, on, PRODUCT_LABELS, ["quantity", "net_amount"]
    )
    ranked = _cast_to_double(totals, "quantity", "net_amount").orderBy(
        *highest_revenue_first(*PRODUCT_LABELS)
    )
    return ranked.limit(resolve_row_limit(limit, *TOP_PRODUCTS_LIMITS))


def latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Return the rows with the most recent `snapshot_date`."""
    return inventory.filter(
        col("snapshot_date") == inventory.agg(F.max("snapshot_date")).scalar()
    )


def inventory_risk(
    inventory: DataFrame,
    products: DataFrame,
    limit: int | None = None,
    on: str = "product_key",
) -> DataFrame:
    """Return the inventory positions with the lowest stock. `inventory` must include a `store_id` column."""
    attributes = ["product_name", "sku", "category"]
    measures = ["units_on_hand", "units_in_transit"]
    enriched = lookup(inventory, products, on, attributes).select(
        "store_id", *attributes, *measures
    )
    ranked = _cast_to_double(enriched, *measures).orderBy(*lowest_stock_first())
    return ranked.limit(resolve_row_limit(limit, *INVENTORY_RISK_LIMITS))
