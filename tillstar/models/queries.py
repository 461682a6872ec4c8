"""Query entry points that build each model from the raw tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.models.catalog import Models
from tillstar.models.staging import PRODUCT_ATTRIBUTES
from tillstar.operators.history import build_change_log
from tillstar.operators.joins import lookup_as_of


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned batch sales, deduplicated to the latest row per transaction."""
    return Models(spark, data_dir).stg_sales


def stg_sales_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned batch sales with net amounts, one row per transaction and SKU."""
    return Models(spark, data_dir).stg_sales_by_line


def stg_stream_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned POS events, deduplicated to the latest event per transaction."""
    return Models(spark, data_dir).stg_stream_pos


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned stock counts, one per store, product and day."""
    return Models(spark, data_dir).stg_inventory


def stg_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest product snapshot, cleaned and deduplicated by SKU."""
    return Models(spark, data_dir).stg_product


def sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged batch and stream sales with gross and net amounts, tagged by source."""
    return Models(spark, data_dir).sales_measures


def daily_store_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch sales aggregated by store, product and day to match the grain of stock counts."""
    return Models(spark, data_dir).daily_store_sku_sales


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store dimension, derived from staged sales and stock counts."""
    return Models(spark, data_dir).dim_store


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 product dimension, with each version's validity period."""
    return Models(spark, data_dir).dim_product


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch sales with product, store and date foreign keys."""
    return Models(spark, data_dir).fct_sales


def fct_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock counts with product, store and date foreign keys."""
    return Models(spark, data_dir).fct_inventory


def fct_sales_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified batch and stream sales fact table used by the dashboard."""
    return Models(spark, data_dir).fct_sales_unified


def sales_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its product version as of `sold_at`. `restated` flags products that have changed since."""
    models = Models(spark, data_dir)
    attributes = ["product_key", "brand", "category", "pack_size"]
    sales = lookup_as_of(
        models.stg_sales,
        models.dim_product,
        "sku",
        "sold_at",
        [*attributes, "is_current"],
    )
    restated_expr = "is_current IS FALSE AS restated"
    return sales.selectExpr(
        "transaction_id", "sku", "sold_at", *attributes, restated_expr
    )


def product_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product attribute change, with its old and new values."""
    return build_change_log(
        Models(spark, data_dir).product_history, "sku", PRODUCT_ATTRIBUTES
    )
