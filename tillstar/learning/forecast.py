"""A one-week forecast of daily unit sales per store and product.

Sales per position are too sparse to estimate weekly seasonality, so it is estimated per store. The
forecast is the position's recent level times its store's weekday factor, with small stores' factors
shrunk toward the chain's. All parameters are weighted sums, so training takes only a few aggregations.

The level is the position's recency-weighted sale line count times the geometric mean of units per line,
which is robust to a single bulk order. Levels are then rescaled to sum to units sold, including bulk orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    posexplode,
    try_divide,
)

from tillstar.models.positions import POSITION_KEYS
from tillstar.operators.frames import sum_columns
from tillstar.operators.joins import skew_join
from tillstar.session import reliable_checkpoint

HORIZON = range(1, 8)
# Half-life of the exponential decay applied to daily sales when estimating the level.
HALF_LIFE_DAYS = 21
# Weight of the chain-wide seasonality prior, as an equivalent number of a store's own sale lines.
CHAIN_PRIOR_LINES = 200

_TYPICAL_UNITS_PER_LINE = (
    "exp(avg(if(ahead <= 0 AND units > 0, ln(units / line_count), NULL)))"
)


def _position_history(daily_sales: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate each position's training sums up to `cutoff` and its daily units in the weeks before and after."""

    def decayed_sum_sql(column: str) -> str:
        return f"sum(if(ahead <= 0 AND units > 0, {column} * pow(2, ahead / {HALF_LIFE_DAYS}), 0))"

    def week_units_sql(first_day: int) -> str:
        return f"array({', '.join(f'sum(if(ahead = {first_day + day}, units, 0))' for day in range(7))})"

    return (
        daily_sales.withColumn("ahead", datediff("sale_date", lit(cutoff)))
        .groupBy(*POSITION_KEYS)
        .agg(
            expr("1 - min(ahead) AS days_known"),
            expr(f"{decayed_sum_sql('units')} AS recent_units"),
            expr(
                f"{decayed_sum_sql('line_count')} * coalesce({_TYPICAL_UNITS_PER_LINE}, 0) AS level"
            ),
            *[
                expr(
                    f"sum(if(ahead <= 0 AND pmod(ahead - {day}, 7) = 0, line_count, 0)) AS lines_{day}"
                )
                for day in HORIZON
            ],
            expr(f"{week_units_sql(-6)} AS week_before"),
            expr(f"{week_units_sql(1)} AS week_after"),
        )
        .filter("days_known > 0")
    )


def _store_factors(history: DataFrame) -> DataFrame:
    """Compute each store's `factors`, which convert a position's `level` into a forecast for each horizon day."""
    weekday_cols = [f"lines_{day}" for day in HORIZON]
    total_lines = expr(f"sum({' + '.join(weekday_cols)})")
    chain_shares = history.select(
        array(*[F.sum(column) / total_lines for column in weekday_cols])
    ).scalar()
    units_per_level = history.select(
        try_divide(F.sum("recent_units"), F.sum("level"))
    ).scalar()

    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    days_open = greatest(F.max("days_known"), lit(7))
    effective_weeks = (1 - F.pow(decay, days_open)) / (1 - decay) / 7
    store_totals = history.groupBy("store_id").agg(
        *sum_columns(*weekday_cols),
        total_lines.alias("lines"),
        effective_weeks.alias("recent_weeks"),
    )

    def smoothed_share(day_index: int) -> Column:
        prior = CHAIN_PRIOR_LINES * col("chain_shares")[day_index]
        return (col(weekday_cols[day_index]) + prior) / (
            col("lines") + CHAIN_PRIOR_LINES
        )

    factors = array(
        *[
            smoothed_share(i) * col("scale") / col("recent_weeks")
            for i in range(len(weekday_cols))
        ]
    )
    chain_cols = {
        "chain_shares": chain_shares,
        "scale": coalesce(units_per_level, lit(0.0)),
    }
    return store_totals.withColumns(chain_cols).select(
        "store_id", factors.alias("factors")
    )


def forecast_week(daily_sales: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the seven days after `cutoff` from sales up to and including that date.

    Each row also has the day's `actual_units`, if available, and `naive_units`, a seasonal naive
    baseline taken from one week earlier.
    """
    history = reliable_checkpoint(_position_history(daily_sales, cutoff))
    return (
        skew_join(history, _store_factors(history), ["store_id"])
        .select("*", posexplode("factors").alias("day", "factor"))
        .select(
            *POSITION_KEYS,
            date_add(lit(cutoff), col("day") + 1).alias("forecast_date"),
            expr("week_after[day] AS actual_units"),
            expr("week_before[day] AS naive_units"),
            expr("round(level * factor, 6) AS forecast_units"),
        )
    )


def forecast_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the row count and the RMSE of the model, the seasonal naive baseline and an all-zero forecast."""
    predictions = {
        "model_rmse": "forecast_units",
        "naive_rmse": "naive_units",
        "zero_rmse": "0",
    }
    rmse_exprs = [
        f"sqrt(avg(pow(double(actual_units) - {pred}, 2))) AS {metric}"
        for metric, pred in predictions.items()
    ]
    return forecast.selectExpr("count(*) AS test_rows", *rmse_exprs).first().asDict()
