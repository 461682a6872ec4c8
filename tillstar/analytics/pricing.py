"""Discount lift and price elasticity. Line items are first aggregated by product and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tillstar.functions import money
from tillstar.models.positions import filter_dated_sales


def discount_lift(line_items: DataFrame) -> DataFrame:
    """Compute each product's ratio of average units sold on promo days to that on non-promo days.

    A day is a promo day when at least half of the product's line items are discounted.
    """
    daily_sales = (
        filter_dated_sales(
            line_items.filter("quantity > 0 AND discount_amount IS NOT NULL")
        )
        .groupBy("sku", "sale_date")
        .agg(
            expr("2 * count_if(discount_amount > 0) >= count(*) AS promo"),
            expr("sum(quantity) AS units"),
            expr("sum(discount_amount) AS discount"),
        )
    )
    totals = daily_sales.groupBy("sku").agg(
        expr("count_if(promo) AS promo_days"),
        expr("count_if(NOT promo) AS plain_days"),
        expr("sum(if(promo, units, 0)) AS promo_units"),
        expr("sum(if(promo, 0, units)) AS plain_units"),
        expr("sum(if(promo, discount, 0)) AS promo_discount"),
    )
    promo_rate = try_divide("promo_units", "promo_days")
    baseline_rate = try_divide("plain_units", "plain_days")
    return totals.withColumn("lift", promo_rate / baseline_rate)


def price_elasticity(
    line_items: DataFrame, min_days: int = 10, min_spread_percent: int = 1
) -> DataFrame:
    """Fit a least-squares regression of log daily units on log daily price for each product.

    A product is included only if it has at least `min_days` days with sales, non-constant daily units,
    and a maximum daily price more than `min_spread_percent` percent above its minimum.
    """
    daily_sales = (
        filter_dated_sales(line_items.filter("quantity > 0 AND unit_price > 0"))
        .groupBy("sku", "sale_date")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(money.multiply_money(col("quantity"), col("unit_price"))).alias(
                "value"
            ),
        )
        .withColumn("price", money.safe_divide(col("value"), col("units")))
    )
    regressions = daily_sales.groupBy("sku").agg(
        expr("count(*) AS day_count"),
        expr("regr_slope(ln(units), ln(price)) AS elasticity"),
        expr("regr_intercept(ln(units), ln(price)) AS intercept"),
        expr("try_divide(var_pop(ln(price)), var_pop(ln(units))) AS variance_ratio"),
        expr("min(units) < max(units) AS units_vary"),
        expr("min_by(value, price) AS min_value"),
        expr("min_by(units, price) AS min_units"),
        expr("max_by(value, price) AS max_value"),
        expr("max_by(units, price) AS max_units"),
    )
    # Cross-multiply decimal amounts to avoid floating-point error when the spread is exactly at the threshold.
    scaled_max_price = money.multiply_money(col("min_units") * 100, col("max_value"))
    threshold = money.multiply_money(
        col("max_units") * (100 + min_spread_percent), col("min_value")
    )
    valid_df = regressions.filter(
        (col("day_count") >= min_days)
        & col("units_vary")
        & (scaled_max_price > threshold)
    )
    return valid_df.selectExpr(
        "sku",
        "day_count",
        "elasticity",
        "intercept",
        "elasticity * elasticity * variance_ratio AS r_squared",
    )
