"""The date, store and product dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, expr, lit, to_date

from tillstar.functions.days import CALENDAR_END, CALENDAR_START, is_weekend
from tillstar.functions.keys import KEY_TIME_FORMAT, surrogate_key
from tillstar.models.staging import PRODUCT_ATTRIBUTES, clean_product
from tillstar.operators.dedup import keep_first, ascending_nulls_last
from tillstar.operators.frames import union_by_name
from tillstar.operators.history import condense_snapshots, build_scd2_history


def date_spine(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Generate one `date` row per day from `start` (inclusive) to `end` (exclusive)."""
    offsets = spark.range(0, (end - start).days, 1, 1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias("date"))


def dim_date(spine: DataFrame) -> DataFrame:
    """Build the date dimension from a date spine. Sunday is day 1 of the week."""
    return spine.select(
        surrogate_key("date").alias("date_key"),
        "date",
        expr("bigint(year(date)) AS year"),
        expr("bigint(quarter(date)) AS quarter"),
        expr("bigint(month(date)) AS month"),
        expr("bigint(dayofmonth(date)) AS day_of_month"),
        expr("bigint(dayofweek(date)) AS day_of_week"),
        expr("date_format(date, 'EEEE') AS day_name"),
        expr("date_format(date, 'MMMM') AS month_name"),
        is_weekend("date").alias("is_weekend"),
    )


def store_ids(*tables: DataFrame) -> DataFrame:
    """Return the distinct `store_id` values across all the tables."""
    return union_by_name(table.select("store_id") for table in tables).distinct()


def dim_store(*tables: DataFrame) -> DataFrame:
    """Build the store dimension from the distinct stores in `tables`, since there is no store master feed."""
    return store_ids(*tables).select(
        surrogate_key("store_id").alias("store_key"), "store_id"
    )


def _candidate_product_versions(raw: DataFrame) -> DataFrame:
    """Return the cleaned daily snapshot rows that may start a new product version."""
    return condense_snapshots(
        clean_product(raw), "sku", PRODUCT_ATTRIBUTES, "load_date"
    )


def product_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history from all daily product snapshots."""
    return build_scd2_history(
        _candidate_product_versions(raw), "sku", PRODUCT_ATTRIBUTES, "load_date"
    )


def update_product_history(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge the daily snapshots in `raw` into the existing product history.

    The snapshots are authoritative for the date range they cover. Versions that start outside that range
    are retained, so history is preserved even if the raw table holds only the latest snapshot.
    """
    min_date, max_date = (
        raw.agg(agg_func("load_date")).scalar() for agg_func in (F.min, F.max)
    )
    retained = history.filter(
        min_date.isNull() | ~to_date("valid_from").between(min_date, max_date)
    )
    incoming = _candidate_product_versions(raw).withColumn(
        "valid_from", col("load_date").cast("timestamp")
    )
    return build_scd2_history(
        union_by_name([retained, incoming]), "sku", PRODUCT_ATTRIBUTES, "valid_from"
    )


def dim_product(history: DataFrame) -> DataFrame:
    """Build the product dimension from the product history, with a surrogate key per version."""
    return history.select(
        surrogate_key("sku", f"date_format(valid_from, '{KEY_TIME_FORMAT}')").alias(
            "product_key"
        ),
        "sku",
        *PRODUCT_ATTRIBUTES,
        "valid_from",
        "valid_to",
        expr("valid_to IS NULL AS is_current"),
    )


def current_products(raw: DataFrame) -> DataFrame:
    """Return each SKU's current attributes, for consumers that do not need `product_key`.

    Uses the latest snapshot that contains the SKU, which avoids rebuilding the history.
    """
    latest_first = [desc("load_date"), *ascending_nulls_last(*PRODUCT_ATTRIBUTES)]
    return keep_first(clean_product(raw), ["sku"], latest_first).drop("load_date")
