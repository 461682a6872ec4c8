"""Streaming sales metrics by event time: hourly revenue and trending products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, desc, lit, window

from tillstar.functions import money
from tillstar.operators.dedup import top_per_group
from tillstar.streaming.jobs import EventJob

TREND_WINDOW = "6 hours"

_STORE_HOUR_KEYS = {"store_id": "string", "window_start": "timestamp"}
_REVENUE_MEASURES = {
    "event_count": "bigint",
    "units": "bigint",
    "net_amount": money.MONEY_TYPE,
}
_WINDOW_PRODUCT_KEYS = {"window_start": "timestamp", "sku": "string"}


class StoreRevenue(EventJob):
    """Aggregate event count, units and revenue per store and hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.totals = self.day_totals(
            "hourly_revenue", _STORE_HOUR_KEYS, _REVENUE_MEASURES
        )

    def fold(self, events: DataFrame, batch: str) -> None:
        measures = events.select(
            "store_id",
            date_trunc("hour", "event_ts").alias("window_start"),
            lit(1).alias("event_count"),
            col("qty").alias("units"),
            money.multiply_money(col("qty"), col("price").cast(money.MONEY_TYPE)).alias(
                "net_amount"
            ),
            "day",
        )
        self.totals.add(measures, batch)

    def result(self) -> DataFrame:
        return self.totals.read().drop("day")


class TrendingProducts(EventJob):
    """Rank the `top_n` products by units sold in six-hour windows that slide every hour."""

    def __init__(self, spark: SparkSession, folder: str, top_n: int = 5) -> None:
        super().__init__(spark, folder)
        self.count = top_n
        self.totals = self.day_totals(
            "window_units", _WINDOW_PRODUCT_KEYS, {"units": "bigint"}
        )

    def fold(self, events: DataFrame, batch: str) -> None:
        # Pre-aggregate by hour to avoid exploding every event into six windows.
        hour = date_trunc("hour", "event_ts").alias("hour")
        window_units = (
            events.groupBy(hour, "sku")
            .agg(F.sum("qty").alias("units"))
            .select(window("hour", TREND_WINDOW, "1 hour"), "sku", "units")
            .selectExpr(
                "window.start AS window_start",
                "sku",
                "units",
                "to_date(window.start) AS day",
            )
        )
        self.totals.add(window_units, batch)

    def result(self) -> DataFrame:
        positive_totals = self.totals.read().filter("units > 0")
        order_by = [desc("units"), "sku"]
        ranked = top_per_group(
            positive_totals, ["window_start"], order_by, self.count, "product_rank"
        )
        return ranked.select("window_start", "product_rank", "sku", "units")
