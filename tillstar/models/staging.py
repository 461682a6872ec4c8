"""Staging models: drop rows with null keys, clean and cast columns, and deduplicate by key.

Implausible values are left for the data quality checks to report. Store and transaction IDs are never
normalized. Ties are broken on the remaining columns, so results do not depend on row order.
The cleaning functions pass any `carried` columns through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, lower

from tillstar.functions.money import exact, round_to_money_scale
from tillstar.functions.text import normalize_sku, strip
from tillstar.operators.dedup import keep_first, ascending_nulls_last

TRANSACTION_KEYS = ("transaction_id",)
SALE_LINE_KEYS = ("transaction_id", "sku")
STOCK_COUNT_KEYS = ("store_id", "sku", "snapshot_date")
PRODUCT_ATTRIBUTES = ("product_name", "brand", "category", "pack_size")

POS_TIEBREAKERS = ("store_id", "sku", "quantity", "unit_price")
SALE_TIEBREAKERS = (*POS_TIEBREAKERS, "discount_amount")
COUNT_TIEBREAKERS = ("units_on_hand", "units_in_transit")


def latest_sale_first(tiebreakers: Sequence[str] = SALE_TIEBREAKERS) -> list[Column]:
    """Return the sort order for deduplicating sales: latest first, since a later timestamp is a correction."""
    return [desc_nulls_last("sold_at"), *ascending_nulls_last(*tiebreakers)]


def _nulls_last_sort_key(*exprs: str) -> Column:
    """Build a struct that sorts by each SQL expression in turn, ascending with nulls last."""
    return F.expr(f"struct({', '.join(f'{expr} IS NULL, {expr}' for expr in exprs)})")


def sale_precedence(tiebreakers: Sequence[str] = SALE_TIEBREAKERS) -> Column:
    """Return the `latest_sale_first` order as a single sort key. The smallest key takes precedence."""
    return _nulls_last_sort_key("-unix_micros(sold_at)", *tiebreakers)


def count_precedence() -> Column:
    """Return the sort key for deduplicating stock counts. The smallest key takes precedence."""
    return _nulls_last_sort_key(*COUNT_TIEBREAKERS)


def drop_missing_keys(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. The filter is pushed down to the Parquet scan."""
    return raw.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def _normalize_sku() -> Column:
    """Normalize a SKU that is known to be non-null.

    The fallback is never used, but it marks the column as non-nullable. Joins on it then push no null filter
    below the staging shuffle, so all branches of a query can reuse that shuffle.
    """
    return coalesce(normalize_sku("sku"), lit("")).alias("sku")


def _cast_if_needed(raw: DataFrame, column: str, data_type: str) -> Column:
    """Cast `column` to `data_type` only if its type differs, since a redundant cast can prevent shuffle reuse."""
    return (
        col(column)
        if (column, data_type) in raw.dtypes
        else col(column).cast(data_type).alias(column)
    )


def clean_sales(raw: DataFrame, *carried: str) -> DataFrame:
    """Clean sale lines from the daily files and normalize the SKU. Amounts stay doubles until after deduplication."""
    return drop_missing_keys(raw, SALE_LINE_KEYS).select(
        "transaction_id",
        "store_id",
        _normalize_sku(),
        _cast_if_needed(raw, "qty", "bigint").alias("quantity"),
        round_to_money_scale("unit_price").alias("unit_price"),
        round_to_money_scale("discount").alias("discount_amount"),
        _cast_if_needed(raw, "sold_at", "timestamp"),
        *carried,
    )


def clean_pos(raw: DataFrame, *carried: str) -> DataFrame:
    """Clean raw POS events and rename their columns to match batch sales."""
    return drop_missing_keys(raw, SALE_LINE_KEYS).select(
        "transaction_id",
        "store_id",
        _normalize_sku(),
        _cast_if_needed(raw, "qty", "bigint").alias("quantity"),
        round_to_money_scale("price").alias("unit_price"),
        _cast_if_needed(raw, "event_ts", "timestamp").alias("sold_at"),
        *carried,
    )


def clean_inventory(raw: DataFrame, *carried: str) -> DataFrame:
    """Clean stock counts and normalize the SKU, without deduplicating."""
    return drop_missing_keys(raw, ["store_id", "sku"]).select(
        "store_id",
        _normalize_sku(),
        _cast_if_needed(raw, "units_on_hand", "bigint"),
        _cast_if_needed(raw, "units_in_transit", "bigint"),
        _cast_if_needed(raw, "snapshot_date", "date"),
        *carried,
    )


def clean_product(raw: DataFrame) -> DataFrame:
    """Clean product rows, keeping `load_date` as the effective date of each version."""
    return drop_missing_keys(raw, ["sku"]).select(
        _normalize_sku(),
        strip("product_name").alias("product_name"),
        strip("brand").alias("brand"),
        lower(strip("category")).alias("category"),
        _cast_if_needed(raw, "pack_size", "bigint"),
        "load_date",
    )


def cast_money_columns(sales: DataFrame) -> DataFrame:
    """Cast the `unit_price` and `discount_amount` of cleaned sales to decimal, where present."""
    money_cols = [
        column
        for column in ("unit_price", "discount_amount")
        if column in sales.columns
    ]
    return sales.withColumns({column: exact(column) for column in money_cols})


def filter_latest_load(raw: DataFrame) -> DataFrame:
    """Filter to the latest `load_date`. On a partitioned table, only that partition is read."""
    return raw.filter(col("load_date") == raw.agg(F.max("load_date")).scalar())


def latest_sales(raw: DataFrame, keys: Sequence[str] = TRANSACTION_KEYS) -> DataFrame:
    """Return the latest cleaned row per transaction, or per transaction and SKU with `keys=SALE_LINE_KEYS`."""
    return keep_first(clean_sales(raw), keys, latest_sale_first())


def latest_events(raw: DataFrame) -> DataFrame:
    """Return the latest cleaned event per transaction across the full stream history."""
    return keep_first(
        clean_pos(raw), TRANSACTION_KEYS, latest_sale_first(POS_TIEBREAKERS)
    )


def stg_sales(raw: DataFrame, keys: Sequence[str] = TRANSACTION_KEYS) -> DataFrame:
    """Return `latest_sales` with amounts cast to decimal."""
    return cast_money_columns(latest_sales(raw, keys))


def stg_stream_pos(raw: DataFrame) -> DataFrame:
    """Return `latest_events` with prices cast to decimal."""
    return cast_money_columns(latest_events(raw))


def deduplicate_stock_counts(
    counts: DataFrame, *tiebreakers: str, together: Sequence[str] = ()
) -> DataFrame:
    """Keep the lowest cleaned count per store, product and day, breaking ties by `tiebreakers` ascending."""
    return keep_first(
        counts,
        STOCK_COUNT_KEYS,
        ascending_nulls_last(*COUNT_TIEBREAKERS, *tiebreakers),
        together,
    )


def stg_inventory(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate stock counts."""
    return deduplicate_stock_counts(clean_inventory(raw))


def stg_product(raw: DataFrame) -> DataFrame:
    """Return one cleaned row per SKU from the latest product snapshot."""
    latest_snapshot = clean_product(filter_latest_load(raw)).drop("load_date")
    return keep_first(
        latest_snapshot, ["sku"], ascending_nulls_last(*PRODUCT_ATTRIBUTES)
    )
