"""Gross and net amounts, and the union and reconciliation of batch and stream sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillstar.functions import money
from tillstar.models.staging import (
    TRANSACTION_KEYS,
    cast_money_columns,
    latest_sale_first,
)
from tillstar.operators.dedup import keep_first
from tillstar.operators.frames import prepend_literals


def with_amounts(sales: DataFrame) -> DataFrame:
    """Add `gross_amount` and `net_amount` to cleaned or staged sales, and cast money columns to decimal.

    The discount applies once per line, not per unit.
    """
    gross, net = money.gross_and_net("quantity", "unit_price", "discount_amount")
    return cast_money_columns(
        sales.withColumns({"gross_amount": gross, "net_amount": net})
    )


def sales_measures(staged: DataFrame) -> DataFrame:
    """Compute gross and net amounts for staged batch sales."""
    columns = [
        "transaction_id",
        "store_id",
        "sku",
        "sold_at",
        "quantity",
        "unit_price",
        "discount_amount",
    ]
    return with_amounts(staged.select(*columns))


def with_zero_discount(events: DataFrame) -> DataFrame:
    """Set `discount_amount` to zero, since POS terminals do not report discounts."""
    return events.withColumn("discount_amount", lit(0.0))


def with_pos_measures(staged: DataFrame) -> DataFrame:
    """Compute gross and net amounts for staged stream sales."""
    return sales_measures(with_zero_discount(staged))


def with_source_type(sales: DataFrame, source_type: str) -> DataFrame:
    """Tag sales with a `source_type` of 'batch' or 'stream'."""
    return prepend_literals(sales, source_type=source_type)


def union_sales(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Union batch and stream sales, tagged with `source_type`. A sale present in both appears twice."""
    return with_source_type(batch, "batch").unionByName(
        with_source_type(stream, "stream")
    )


def reconcile_sales(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Return one row per transaction, with amounts, preferring authoritative batch rows to provisional stream rows.

    The inputs must be cleaned but may contain duplicates. A single shuffle deduplicates both within
    and across sources. Batch rows take precedence because 'batch' sorts before 'stream'.
    """
    all_sales = union_sales(batch, with_zero_discount(stream))
    return with_amounts(
        keep_first(all_sales, TRANSACTION_KEYS, ["source_type", *latest_sale_first()])
    )
