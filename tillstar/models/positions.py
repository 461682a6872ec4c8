"""Sales and inventory per position (a store and SKU pair).

All models here are restricted to dates in the business calendar. This also bounds the number of
daily rows per position, regardless of its raw row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr, inline, to_date

from tillstar.functions.days import in_calendar, week_start
from tillstar.models.staging import COUNT_TIEBREAKERS
from tillstar.operators.dedup import keep_first, ascending_nulls_last
from tillstar.operators.frames import union_by_name, sum_columns

POSITION_KEYS = ["store_id", "sku"]


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Add `sale_date` and keep only the sales within the business calendar."""
    return sales.withColumn("sale_date", to_date("sold_at")).filter(
        in_calendar(col("sale_date"))
    )


def _filter_position_lines(lines: DataFrame) -> DataFrame:
    return filter_dated_sales(lines).filter(
        "store_id IS NOT NULL AND quantity IS NOT NULL"
    )


def daily_store_sku_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sale lines by store, SKU and day. Product returns reduce the totals."""
    return (
        _filter_position_lines(lines)
        .groupBy(*POSITION_KEYS, "sale_date")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            *sum_columns("net_amount"),
        )
    )


def usable_counts(inventory: DataFrame) -> DataFrame:
    """Keep inventory rows with a non-null `units_on_hand` and a snapshot date within the business calendar."""
    return inventory.filter(
        col("units_on_hand").isNotNull() & in_calendar(col("snapshot_date"))
    )


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest stock count per position. Same-day duplicates use the same tiebreakers as staging."""
    return keep_first(
        counts,
        POSITION_KEYS,
        [desc("snapshot_date"), *ascending_nulls_last(*COUNT_TIEBREAKERS)],
    )


def position_days(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `units_on_hand` and `units` sold for each position and `day` with a stock count or a sale.

    `units_on_hand` is null on days without a count. `inventory` must be cleaned but may contain duplicates:
    the shuffle that combines it with sales also keeps the lowest count, as staging does. That shuffle is keyed
    on position and `week_start`, so weekly rollups need no further shuffle and longer ones only a small one.
    """
    stock_counts = usable_counts(inventory).selectExpr(
        *POSITION_KEYS, "snapshot_date AS day", "units_on_hand", "0L AS units"
    )
    sales = _filter_position_lines(lines).selectExpr(
        *POSITION_KEYS, "sale_date AS day", "quantity AS units"
    )
    daily_aggs = [
        expr(f"""struct(date_add(week_start, {weekday}) AS day,
                       min(if(weekday = {weekday}, units_on_hand, NULL)) AS units_on_hand,
                       sum(if(weekday = {weekday}, units, NULL)) AS units)""")
        for weekday in range(7)
    ]
    return (
        union_by_name([stock_counts, sales])
        .withColumns({"week_start": week_start("day"), "weekday": F.weekday("day")})
        .groupBy(*POSITION_KEYS, "week_start")
        .agg(array(*daily_aggs).alias("days"))
        .select(*POSITION_KEYS, "week_start", inline("days"))
        .filter("units IS NOT NULL")
    )
