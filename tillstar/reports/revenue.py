"""Drill-down reports built on reconciled sales, so no sale is double-counted.

Each report aggregates by natural key before joining to the dimensions, which greatly reduces the join input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, expr, lag, lit, trunc, when

from tillstar.functions import money
from tillstar.functions.days import calendar_day, week_start
from tillstar.models.positions import filter_dated_sales
from tillstar.operators.dedup import top_per_group
from tillstar.operators.frames import (
    literal_rows,
    union_by_name,
    aggregate_grouping_sets,
    sum_columns,
)
from tillstar.operators.joins import skew_join, lookup
from tillstar.operators.series import rank_all, zero_fill_days
from tillstar.reports.dashboard import highest_revenue_first
from tillstar.session import reliable_checkpoint

ROLLUP_GRAINS = {
    "month_category_brand": ["month_start", "category", "brand"],
    "month_category": ["month_start", "category"],
    "month_store": ["month_start", "store_id"],
    "month": ["month_start"],
    "store": ["store_id"],
    "total": [],
}


def revenue_rollup(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate sales count, units and revenue at each of `ROLLUP_GRAINS`. Empty input still yields a total row."""
    measures = ["row_count", "quantity", "net_amount"]
    month = trunc(calendar_day("sold_at"), "month").alias("month_start")
    totals = (
        sales.withColumn("row_count", lit(1))
        .groupBy(month, "sku", "store_id")
        .agg(*sum_columns(*measures))
    )
    totals = lookup(totals, products, "sku", ["category", "brand"])
    totals = lookup(totals, stores, "store_id", ["store_id"])
    default_total = literal_rows(
        sales.sparkSession,
        [{"grain": "total", "row_count": 0}],
        "grain string, row_count bigint",
    )
    return (
        union_by_name(
            [
                aggregate_grouping_sets(totals, ROLLUP_GRAINS, *sum_columns(*measures)),
                default_total,
            ]
        )
        .groupBy("grain", "month_start", "category", "brand", "store_id")
        .agg(*sum_columns(*measures))
    )


def store_revenue_moving(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return daily revenue per known store, with rolling 7-day and month-to-date totals and week-over-week growth."""
    daily_revenue = (
        filter_dated_sales(sales)
        .groupBy("store_id", "sale_date")
        .agg(coalesce(F.sum("net_amount"), money.zero()).alias("net_amount"))
        .join(stores.select("store_id"), "store_id")
    )
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    month_window = Window.partitionBy("store_id", trunc("sale_date", "month")).orderBy(
        "sale_date"
    )
    previous_net_7d = lag("net_7d", 7).over(store_window)
    growth = money.safe_divide(
        money.subtract_money(col("net_7d"), previous_net_7d), previous_net_7d
    )
    return (
        zero_fill_days(daily_revenue, ["store_id"], "sale_date", "net_amount")
        .withColumn("net_7d", F.sum("net_amount").over(store_window.rowsBetween(-6, 0)))
        .withColumn("net_month_to_date", F.sum("net_amount").over(month_window))
        .withColumn("week_growth", when(previous_net_7d > 0, growth))
    )


def top_products_per_store(
    sales: DataFrame, products: DataFrame, stores: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` known products by revenue for each known store."""
    sales_with_amount = sales.filter("net_amount IS NOT NULL")
    totals = sales_with_amount.groupBy("store_id", "sku").agg(
        *sum_columns("quantity", "net_amount")
    )
    enriched = skew_join(totals, products.select("sku", "product_name"), ["sku"])
    return (
        top_per_group(
            enriched, ["store_id"], highest_revenue_first("sku"), top_n, "product_rank"
        )
        .join(stores.select("store_id"), "store_id")
        .select(
            "store_id", "product_rank", "sku", "product_name", "quantity", "net_amount"
        )
    )


def product_abc_classes(
    sales: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank known products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    product_revenue = (
        sales.groupBy("sku")
        .agg(*sum_columns("net_amount"))
        .filter("net_amount > 0")
        .join(products.select("sku"), "sku")
    )
    ranked = rank_all(
        product_revenue,
        highest_revenue_first("sku"),
        "product_rank",
        earned=col("net_amount"),
    )
    running_total = col("earned")
    total = col("earned_overall")

    def is_preceding_share_below(percent: int) -> Column:
        preceding_total = money.subtract_money(running_total, col("net_amount"))
        return money.multiply_money(lit(100), preceding_total) < money.multiply_money(
            lit(percent), total
        )

    abc_class = (
        when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
    )
    return ranked.select(
        "sku",
        "net_amount",
        "product_rank",
        money.safe_divide(running_total, total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _week_over_week(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's weekly units and revenue alongside the previous week's, using 0 for no sales."""
    weekly_totals = reliable_checkpoint(
        filter_dated_sales(sales.filter("net_amount IS NOT NULL"))
        .groupBy("sku", week_start("sale_date").alias("week_start"))
        .agg(F.sum("quantity").alias("units"), *sum_columns("net_amount"))
        .join(products.select("sku", "category"), "sku", "left")
    )
    first_week, last_week = (
        weekly_totals.agg(agg_fn("week_start")).scalar() for agg_fn in (F.min, F.max)
    )
    shifted_totals = weekly_totals.withColumn("week_start", date_add("week_start", 7))
    previous_totals = shifted_totals.withColumnsRenamed(
        {"units": "previous_units", "net_amount": "previous_net"}
    )
    return (
        union_by_name([weekly_totals, previous_totals])
        .filter((col("week_start") > first_week) & (col("week_start") <= last_week))
        .groupBy("week_start", "category", "sku")
        .agg(*sum_columns("units", "net_amount", "previous_units", "previous_net"))
        .fillna(0)
    )


def revenue_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's week-over-week revenue change into volume, price and range effects.

    For products sold in both weeks, the volume effect is the change in units at the previous week's average
    price, and the price effect is the remainder. Products sold in only one week make up the range effect.
    Unknown SKUs are grouped under a null category, so the categories sum to the week's total revenue.
    """
    sold_both_weeks = expr("units > 0 AND previous_units > 0")
    revenue_change = money.subtract_money(col("net_amount"), col("previous_net"))
    volume_effect = expr("units - previous_units") * money.safe_divide(
        col("previous_net"), col("previous_units")
    )

    def sum_effect(name: str, condition: Column, amount: Column) -> Column:
        return (
            F.sum(when(condition, amount).otherwise(0))
            .cast("double")
            .alias(f"{name}_effect")
        )

    return (
        _week_over_week(sales, products)
        .groupBy("week_start", "category")
        .agg(
            *sum_columns("previous_net"),
            sum_effect("volume", sold_both_weeks, volume_effect),
            sum_effect("price", sold_both_weeks, revenue_change - volume_effect),
            sum_effect("range", ~sold_both_weeks, revenue_change),
            *sum_columns("net_amount"),
        )
    )
