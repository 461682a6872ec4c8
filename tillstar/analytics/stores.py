"""Store analytics: per-store anomaly detection and cross-store performance comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, median, weekday

from tillstar.models.positions import POSITION_KEYS, filter_dated_sales
from tillstar.operators.frames import sum_columns
from tillstar.operators.joins import skew_join, fits_broadcast
from tillstar.operators.series import zero_fill_days
from tillstar.session import cached, reliable_checkpoint

# Number of iterations planned as one query before a checkpoint truncates the lineage.
_CHECKPOINT_INTERVAL = 2


def store_day_anomalies(sales: DataFrame, max_score: float = 3.0) -> DataFrame:
    """Return store days whose transaction count is an outlier against the store's median for that weekday.

    A count's standard deviation is roughly the square root of its expected value, so the score is scaled by it.
    """
    daily_counts = (
        filter_dated_sales(sales.filter("store_id IS NOT NULL"))
        .groupBy("store_id", "sale_date")
        .agg(count("*").alias("transaction_count"))
    )
    weekday_window = Window.partitionBy("store_id", weekday("sale_date"))
    return (
        zero_fill_days(daily_counts, ["store_id"], "sale_date", "transaction_count")
        .withColumn("expected_count", median("transaction_count").over(weekday_window))
        .withColumn(
            "score",
            expr("(transaction_count - expected_count) / sqrt(expected_count + 1)"),
        )
        .filter(F.abs("score") > max_score)
    )


@contextmanager
def _factor_solver(
    positions: DataFrame, given: str, wanted: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that fits each `wanted` key's `factor` to its units, holding the `given` factors fixed.

    If the `given` keys are few enough to broadcast, no `wanted` key can have many positions. The positions
    are then repartitioned by `wanted` once and cached, so no fit needs a shuffle.
    """
    can_broadcast = fits_broadcast(positions.select(given).distinct(), given)
    prepared_positions = positions.repartition(wanted) if can_broadcast else positions
    aggregations = [
        count("*").alias("position_count"),
        *sum_columns("stocked_days", "units"),
        expr(
            "coalesce(try_divide(sum(units), sum(stocked_days * factor)), 0D) AS factor"
        ),
    ]

    def fit(factors: DataFrame) -> DataFrame:
        factors = factors.select(given, "factor")
        weighted = skew_join(
            prepared_positions,
            broadcast(factors) if can_broadcast else factors,
            [given],
        )
        return weighted.groupBy(wanted).agg(*aggregations)

    with cached(prepared_positions) if can_broadcast else nullcontext():
        yield fit


def store_performance_index(
    position_days: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute each store's sales performance index, controlling for its product mix.

    Units per in-stock day are modelled as a product rate times a store index. The two are
    fitted alternately (iterative proportional fitting), starting from an index of 1.
    """
    totals = reliable_checkpoint(
        position_days.filter("units_on_hand > 0")
        .groupBy(*POSITION_KEYS)
        .agg(count("*").alias("stocked_days"), expr("greatest(sum(units), 0) AS units"))
    )
    store_factors = totals.select("store_id").distinct().withColumn("factor", lit(1.0))
    with _factor_solver(totals, "store_id", "sku") as fit_skus, _factor_solver(
        totals, "sku", "store_id"
    ) as fit_stores:
        for iteration in range(1, iterations + 1):
            store_factors = fit_stores(fit_skus(store_factors))
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                store_factors = reliable_checkpoint(store_factors)
    return store_factors.withColumnRenamed("factor", "performance_index")
