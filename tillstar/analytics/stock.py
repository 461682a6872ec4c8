"""Stock analytics. Each window partition holds one position's calendar days, which bounds its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    lag,
    lit,
    row_number,
    trunc,
    when,
)

from tillstar.models.positions import POSITION_KEYS, get_latest_counts, usable_counts
from tillstar.models.staging import deduplicate_stock_counts
from tillstar.operators.frames import aggregate_grouping_sets
from tillstar.operators.joins import lookup
from tillstar.operators.series import forward_fill_days

RISK_THRESHOLD = 20
COVER_WINDOW_DAYS = 28
# Value that stores report as the stock on hand of a position they did not count.
MISSING_COUNT_SENTINEL = 99999

SELL_THROUGH_GRAINS = {
    "store": ["week_start", "store_id"],
    "category": ["week_start", "category"],
    "product": ["week_start", "category", "sku"],
    "chain": ["week_start"],
}


def stockout_flags(stock: DataFrame, threshold: int = RISK_THRESHOLD) -> DataFrame:
    """Add an `at_risk` flag that is true when stock on hand is null or below the threshold."""
    return stock.withColumn(
        "at_risk", col("units_on_hand").isNull() | (col("units_on_hand") < threshold)
    )


def _sell_through_rate() -> Column:
    rate = expr("try_divide(units_sold, double(units_sold) + closing_on_hand)")
    return when(expr("units_sold >= 0 AND closing_on_hand >= 0"), rate)


def sell_through_weekly(position_days: DataFrame) -> DataFrame:
    """Compute the sell-through rate (units sold / units available) per position and week."""
    return (
        position_days.groupBy(*POSITION_KEYS, "week_start")
        .agg(
            expr("sum(units) AS units_sold"),
            expr(
                "max_by(units_on_hand, nvl2(units_on_hand, day, NULL)) AS closing_on_hand"
            ),
        )
        .withColumn("sell_through", _sell_through_rate())
    )


def sell_through_rollup(weekly: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up the output of `sell_through_weekly` to each grain in `SELL_THROUGH_GRAINS`.

    The rate covers only measured positions: those with a non-null sell-through and a non-sentinel
    closing stock. Unmeasured positions are reported separately so that total units sold still reconcile.
    """
    is_measured = col("sell_through").isNotNull() & (
        col("closing_on_hand") != MISSING_COUNT_SENTINEL
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    totals = aggregate_grouping_sets(
        lookup(weekly, products, "sku", ["category"]),
        SELL_THROUGH_GRAINS,
        sum_if("units_sold", is_measured).alias("units_sold"),
        sum_if("closing_on_hand", is_measured).alias("closing_on_hand"),
        count_if(is_measured).alias("measured_positions"),
        count_if(~is_measured).alias("unmeasured_positions"),
        sum_if("units_sold", ~is_measured).alias("unmeasured_units"),
    )
    return totals.withColumn("sell_through", _sell_through_rate())


def compute_recent_demand(inventory: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Return each position's latest count with the trailing 28-day sum and sum of squares of daily units sold."""
    sales = daily_sales.selectExpr(
        "store_id AS sold_in", "sku AS sold_sku", "sale_date", "units"
    )
    in_window = datediff("snapshot_date", "sale_date").between(0, COVER_WINDOW_DAYS - 1)
    units = coalesce("units", lit(0))
    return (
        get_latest_counts(usable_counts(inventory))
        .join(sales, expr("store_id = sold_in AND sku = sold_sku") & in_window, "left")
        .groupBy(*POSITION_KEYS, "snapshot_date", "units_on_hand", "units_in_transit")
        .agg(
            F.sum(units).alias("units_28d"),
            F.sum(F.pow(units, 2)).alias("squared_units_28d"),
        )
    )


def days_of_cover(inventory: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Compute days of cover from each position's latest count and its trailing 28-day sales rate."""
    on_hand = col("units_on_hand").cast("double")
    units_sold = col("units_28d")

    def to_cover_days(units: Column) -> Column:
        return when(units_sold > 0, COVER_WINDOW_DAYS * units / units_sold)

    cover_columns = {
        "cover_days": to_cover_days(on_hand),
        "cover_days_with_transit": to_cover_days(
            on_hand + coalesce("units_in_transit", lit(0))
        ),
        "is_dead_stock": (on_hand > 0) & (units_sold <= 0),
    }
    return (
        compute_recent_demand(inventory, daily_sales)
        .drop("squared_units_28d")
        .withColumns(cover_columns)
    )


def _find_stockout_runs(counts: DataFrame) -> DataFrame:
    """Find runs of consecutive stockout days. Deduplication keeps the lowest count, so filtering first is safe."""
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("snapshot_date")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    run_key = date_sub("snapshot_date", row_number().over(position_window))
    return (
        deduplicate_stock_counts(counts.filter("units_on_hand <= 0"))
        .withColumn("run", run_key)
        .groupBy(*POSITION_KEYS, "run")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            count("*").alias("days_out"),
            F.max("units_in_transit").alias("max_in_transit"),
        )
        .drop("run")
    )


def stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Return each position's runs of consecutive stockout days, with the outcome of each run.

    `inventory` only needs to be cleaned. For the many in-stock days, only the presence of a count
    matters, so counted days are stored as a monthly bitmap with one bit per day.
    """
    counts = usable_counts(inventory)
    monthly_bitmaps = counts.groupBy(
        *POSITION_KEYS, trunc("snapshot_date", "month").alias("month")
    ).agg(
        expr("bit_or(shiftleft(1L, dayofmonth(snapshot_date))) AS counted"),
        F.max("snapshot_date").alias("last_count"),
    )
    next_day_counted = "month = trunc(end_date + 1, 'month') AND getbit(counted, day(end_date + 1)) = 1"
    outcome_sql = f"""CASE WHEN bool_or({next_day_counted}) THEN 'restocked'
                       WHEN max(last_count) > end_date THEN 'gap' ELSE 'open' END"""
    runs = _find_stockout_runs(counts)
    return (
        runs.join(monthly_bitmaps, POSITION_KEYS)
        .groupBy(*runs.columns)
        .agg(expr(outcome_sql).alias("outcome"))
    )


def lost_sales_estimate(position_days: DataFrame) -> DataFrame:
    """Estimate each position's lost units on out-of-stock days from its in-stock sales rate."""
    shortfall_sql = (
        "(out_days * stocked_units - out_units * stocked_days) / stocked_days"
    )
    return (
        position_days.groupBy(*POSITION_KEYS)
        .agg(
            expr("count_if(units_on_hand > 0) AS stocked_days"),
            expr("count_if(units_on_hand <= 0) AS out_days"),
            expr("sum(if(units_on_hand > 0, units, 0)) AS stocked_units"),
            expr("sum(if(units_on_hand <= 0, units, 0)) AS out_units"),
        )
        .filter("stocked_days > 0 AND out_days > 0")
        .withColumn("lost_units", expr(f"greatest({shortfall_sql}, 0D)"))
    )


def infer_stock_movements(position_days: DataFrame) -> DataFrame:
    """Return stock changes between counts that sales do not explain: receipts if positive, losses if negative."""
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("day")
    return (
        position_days.withColumn("sold_so_far", F.sum("units").over(position_window))
        .filter("units_on_hand IS NOT NULL")
        .select(
            *POSITION_KEYS,
            col("day").alias("snapshot_date"),
            lag("day").over(position_window).alias("previous_date"),
            lag("units_on_hand").over(position_window).alias("opening_units"),
            col("units_on_hand").alias("closing_units"),
            (col("sold_so_far") - lag("sold_so_far").over(position_window)).alias(
                "units_sold"
            ),
        )
        .withColumn("movement", expr("closing_units - opening_units + units_sold"))
        .filter("movement != 0")
    )


def inventory_gap_fill(staged_inventory: DataFrame) -> DataFrame:
    """Forward-fill each position's stock for every day from its first count to its last."""
    counts = usable_counts(staged_inventory).selectExpr(
        *POSITION_KEYS,
        "snapshot_date AS stock_date",
        "units_on_hand",
        "units_in_transit",
    )
    return forward_fill_days(counts, POSITION_KEYS, "stock_date")


def demand_smoothing(daily_sales: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate daily demand with Croston's method: smoothed demand size divided by smoothed demand interval.

    Exponential smoothing is computed as a weighted sum. Each day's weight decays with the number of
    later demand days, and the initial value receives the remaining weight.
    """
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("sale_date")
    unbounded_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_sales = daily_sales.filter("units > 0").withColumns(
        {
            "day_no": row_number().over(position_window),
            "demand_days": count("*").over(unbounded_window),
            "gap": datediff("sale_date", lag("sale_date").over(position_window)),
        }
    )

    def build_smoothing_sql(column: str, first_day_no: int) -> str:
        decay = f"pow({1 - alpha}D, demand_days - day_no)"
        return f"sum({column} * {decay} * if(day_no = {first_day_no}, 1D, {alpha}D))"

    return (
        numbered_sales.filter("demand_days >= 2")
        .groupBy(*POSITION_KEYS, "demand_days")
        .agg(
            expr(build_smoothing_sql("units", 1)).alias("smoothed_size"),
            expr(build_smoothing_sql("gap", 2)).alias("smoothed_gap"),
        )
        .withColumn("daily_rate", expr("smoothed_size / smoothed_gap"))
    )
