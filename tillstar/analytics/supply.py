"""Supply analytics: shipment reconciliation and replenishment orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lit,
    sqrt,
    when,
)

from tillstar.analytics.stock import COVER_WINDOW_DAYS, MISSING_COUNT_SENTINEL
from tillstar.models.positions import POSITION_KEYS, usable_counts
from tillstar.operators.frames import union_by_name
from tillstar.operators.joins import lookup

# Fallback lead time for stores with no shipment history.
DEFAULT_LEAD_DAYS = 4
# Safety stock in standard deviations of demand (z-score); gives a cycle service level of about 95%.
SERVICE_FACTOR = 1.65


def shipment_reconciliation(staged: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Reconcile shipped units with received units for each shipment that is no longer in transit.

    There is no shipment feed, so a dispatch is inferred when a position's units in transit increase between
    two counts, and an arrival when they decrease. Received units are the change in stock plus the units
    sold in between. `status` is 'complete', 'short' or 'missing'. `dispatched_on` is null for a shipment
    already in transit at the first count. Sentinel counts are skipped, so the next valid count is used.
    """
    counts = usable_counts(staged).filter(
        f"units_in_transit IS NOT NULL AND units_on_hand != {MISSING_COUNT_SENTINEL}"
    )
    sales = daily_sales.selectExpr(*POSITION_KEYS, "sale_date AS day", "units")
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("day")
    cumulative_supply = col("units_on_hand") + coalesce(
        F.sum("units").over(position_window), lit(0)
    )

    def diff(column: str) -> Column:
        return col(column) - lag(column).over(position_window)

    status_sql = """CASE WHEN received_units >= shipped_units THEN 'complete'
                     WHEN received_units > 0 THEN 'short' ELSE 'missing' END"""
    return (
        union_by_name([counts.withColumnRenamed("snapshot_date", "day"), sales])
        .withColumn("supplied", cumulative_supply)
        .filter("units_on_hand IS NOT NULL")
        .withColumns(
            {
                "shipped_units": -diff("units_in_transit"),
                "received_units": diff("supplied"),
            }
        )
        .withColumn(
            "dispatched_on",
            F.max(when(col("shipped_units") < 0, col("day"))).over(position_window),
        )
        .filter("shipped_units > 0")
        .selectExpr(
            *POSITION_KEYS,
            "day AS arrived_on",
            "dispatched_on",
            "bigint(datediff(day, dispatched_on)) AS lead_days",
            "shipped_units",
            "received_units",
            f"{status_sql} AS status",
        )
    )


def replenishment_orders(
    demand: DataFrame, shipments: DataFrame, products: DataFrame, order_days: int = 14
) -> DataFrame:
    """Compute the order quantity for each position with recent sales that is at or below its reorder point.

    `demand` is the output of `stock.compute_recent_demand`. The reorder point covers the store's mean lead
    time plus one day until the next count, with safety stock for daily demand variability. An order
    restores stock to that point plus `order_days` of demand, rounded up to whole packs.
    """
    lead_times = shipments.groupBy("store_id").agg(
        ceil(avg("lead_days")).alias("lead_days")
    )
    positions = lookup(
        demand.filter("units_28d > 0"), lead_times, "store_id", ["lead_days"]
    )
    positions = lookup(positions, products, "sku", ["pack_size"]).withColumns(
        {
            "lead_days": coalesce("lead_days", lit(DEFAULT_LEAD_DAYS)),
            "pack_size": greatest("pack_size", lit(1)),
            "available_units": expr(
                "greatest(units_on_hand, 0) + greatest(units_in_transit, 0)"
            ),
        }
    )

    daily_rate = col("units_28d") / COVER_WINDOW_DAYS
    variance = greatest(
        col("squared_units_28d") / COVER_WINDOW_DAYS - daily_rate * daily_rate, lit(0.0)
    )
    protection_days = col("lead_days") + 1
    required_units = daily_rate * protection_days + SERVICE_FACTOR * sqrt(
        variance * protection_days
    )
    cycle_units = ceil(col("units_28d") * order_days / COVER_WINDOW_DAYS)
    packs = ceil(
        (col("reorder_point") + cycle_units - col("available_units")) / col("pack_size")
    )
    return (
        positions.withColumn("reorder_point", ceil(F.round(required_units, 6)))
        .filter("available_units <= reorder_point")
        .select(
            *POSITION_KEYS,
            "snapshot_date",
            "available_units",
            "lead_days",
            "reorder_point",
            "pack_size",
            (packs * col("pack_size")).alias("order_units"),
        )
    )
