"""Query entry points that run each model on the raw tables in `data_dir`.

Test metrics are logged and appended to the table at `output_path`, which defaults to a new
directory under the shared checkpoint directory.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.days import CALENDAR_START
from tillstar.learning import (
    assortment,
    categories,
    forecast,
    phantom,
    segments,
    stockouts,
)
from tillstar.models.catalog import Models
from tillstar.operators.frames import literal_rows
from tillstar.session import new_scratch_path
from tillstar.sources.raw import latest_load_date
from tillstar.sources.table import Table

log = logging.getLogger(__name__)


def _get_training_cutoff(raw_df: DataFrame) -> date:
    return (latest_load_date(raw_df) or CALENDAR_START) - timedelta(days=7)


def _record_scores(
    spark: SparkSession,
    model: str,
    scores: dict[str, float | None],
    output_path: str | None,
) -> None:
    table = Table(spark, output_path or new_scratch_path(spark, "model-scores"))
    records = [
        {"model": model, "metric": metric, "value": value}
        for metric, value in scores.items()
    ]
    table.append(
        literal_rows(spark, records, "model string, metric string, value double")
    )
    log.info("%s scored %s; stored in %s", model, scores, table.path)


def demand_forecast(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Hold out the last loaded week and return its forecast and actual sales per store and product."""
    models = Models(spark, data_dir)
    forecast_df = forecast.forecast_week(
        models.daily_store_sku_sales, _get_training_cutoff(models.raw_sales)
    )
    _record_scores(
        spark, "demand_forecast", forecast.forecast_errors(forecast_df), output_path
    )
    return forecast_df


def stockout_prediction(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the stockout risk and actual outcome for positions in stock one week before the last load."""
    models = Models(spark, data_dir)
    cutoff = _get_training_cutoff(models.raw_inventory)
    predictions = stockouts.predict_stockouts(models.clean_inventory, cutoff).filter(
        "ran_out IS NOT NULL"
    )
    _record_scores(
        spark,
        "stockout_prediction",
        stockouts.prediction_scores(predictions),
        output_path,
    )
    return predictions


def category_suggestion(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Suggest an accepted category for every product, to help fix those that fail category validation."""
    suggestions = categories.suggest_categories(
        Models(spark, data_dir).current_products
    )
    _record_scores(
        spark,
        "category_suggestion",
        categories.suggestion_scores(suggestions),
        output_path,
    )
    return suggestions


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by category mix and share of weekend and evening sales."""
    models = Models(spark, data_dir)
    return segments.store_segments(models.stg_sales, models.current_products)


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per store and evaluate them against held-out sales."""
    return assortment.recommend_with_holdout(
        Models(spark, data_dir).daily_store_sku_sales
    )


def phantom_stock_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that need a recount because they show stock on hand but have unexpectedly stopped selling."""
    models = Models(spark, data_dir)
    return phantom.detect_phantom_stock(models.position_days, models.stg_sales_by_line)
