"""Detection of phantom stock: units recorded in inventory but missing from the shelf.

An affected position stops selling while its on-hand count stays flat. Because it appears to be
in stock, it is not replenished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from tillstar.models.positions import POSITION_KEYS, filter_dated_sales
from tillstar.operators.joins import skew_join

MIN_SELLING_DAYS = 3

# Beta-binomial probability of zero sales over `silent_days` days, with a uniform prior.
_NO_SALES_PROBABILITY = """aggregate(
    sequence(0, silent_days - 1), 1D,
    (chance, n) -> chance * (known_days - selling_days + 1 + n) / (known_days + 2 + n))"""


def _summarize_sales_history(
    position_days: DataFrame, sale_lines: DataFrame
) -> DataFrame:
    """Summarize each position's history up to its last sale and count the zero-sales days since."""
    sales = filter_dated_sales(sale_lines.filter("quantity > 0"))
    trading_days = sales.selectExpr(
        "store_id", "sale_date AS day", "true AS traded"
    ).distinct()
    last_sale_date = F.max(when(col("units") > 0, col("day"))).over(
        Window.partitionBy(*POSITION_KEYS)
    )
    return (
        skew_join(position_days, trading_days, ["store_id", "day"], "left")
        .withColumn("last_sale_date", last_sale_date)
        .selectExpr(
            "*",
            "traded AND units_on_hand > 0 AS could_sell",
            "day > last_sale_date AS silent",
        )
        .groupBy(*POSITION_KEYS, "last_sale_date")
        .agg(
            expr("max(nvl2(units_on_hand, day, NULL)) AS snapshot_date"),
            expr(
                "max_by(units_on_hand, nvl2(units_on_hand, day, NULL)) AS units_on_hand"
            ),
            expr("count_if(could_sell AND silent) AS silent_days"),
            expr(
                "min_by(units_on_hand, if(could_sell AND silent, day, NULL)) AS units_at_first"
            ),
            expr("count_if(could_sell AND NOT silent) AS known_days"),
            expr("count_if(could_sell AND units > 0) AS selling_days"),
            expr("sum(if(could_sell AND units > 0, units, 0)) AS known_units"),
        )
    )


def detect_phantom_stock(
    position_days: DataFrame, sale_lines: DataFrame, max_probability: float = 0.005
) -> DataFrame:
    """Return in-stock positions whose current zero-sales streak is statistically unlikely.

    A day counts only if the position had stock and its store recorded a sale, so closures and
    missing sales files do not cause false positives. The sales rate is estimated from the days up
    to the last sale. `chance` is the probability of the streak since then, and is conservative for
    short histories. A position is excluded if its on-hand count fell by at least half of
    `expected_units`, since that shows the stock is still moving.
    """
    return (
        _summarize_sales_history(position_days, sale_lines)
        .filter(
            f"units_on_hand > 0 AND silent_days > 0 AND selling_days >= {MIN_SELLING_DAYS}"
        )
        .withColumn(
            "expected_units",
            try_divide("known_units", "known_days") * col("silent_days"),
        )
        .withColumn("chance", expr(_NO_SALES_PROBABILITY))
        .filter(col("chance") <= max_probability)
        .filter("units_at_first - units_on_hand < expected_units / 2")
        .drop("units_at_first", "known_days", "selling_days", "known_units")
    )
