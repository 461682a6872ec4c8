"""Exact money arithmetic with nine decimal places.

Spark reduces the scale whenever a result type would exceed 38 digits of precision, as it does for
any plain operation on two amounts. These functions narrow the operands first, so an operation
either returns an exact result or raises an overflow error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, try_divide, when

MONEY_TYPE = "decimal(38,9)"
_OPERAND_TYPE = "decimal(37,9)"
_OVERFLOW_THRESHOLD = 1e29
# Within these limits, an amount in nanos (1e-9 units) is exact as a double and a line total fits in 18 digits.
_FAST_PATH_AMOUNT_LIMIT = 10**6
_FAST_PATH_COUNT_LIMIT = 900


def zero() -> Column:
    return lit(0).cast(MONEY_TYPE)


def round_to_money_scale(column: str) -> Column:
    """Round a double column to nine decimal places, half away from zero, keeping the double type.

    The rounded doubles compare exactly like the decimal amounts and are far cheaper to sort. A non-finite
    or out-of-range value fails the job. Most values are whole cents, so a cheap check skips rounding them.
    """
    return expr(
        f"""CASE WHEN abs({column}) >= {_OVERFLOW_THRESHOLD}D THEN raise_error('{column} is not a usable amount')
                 WHEN rint({column} * 100) / 100 = {column} THEN {column}
                 ELSE round({column}, 9) END"""
    )


def subtract_money(amount: Column, deduction: Column) -> Column:
    return amount.cast(_OPERAND_TYPE) - deduction.cast(_OPERAND_TYPE)


def multiply_money(quantity: Column, amount: Column) -> Column:
    """Multiply an amount by a 64-bit quantity, splitting amounts of 10+ integer digits into integer and fraction."""
    factor = quantity.cast("decimal(19,0)")
    split_product = (factor * floor(amount)).cast(_OPERAND_TYPE) + factor * pmod(
        amount, 1
    ).cast("decimal(9,9)")
    return when(
        F.abs(amount) < 10**9, factor * amount.cast("decimal(18,9)")
    ).otherwise(split_product)


def _fits_fast_path(amount: str) -> str:
    return f"abs({amount}) < {_FAST_PATH_AMOUNT_LIMIT}"


def _to_nanos(amount: str) -> str:
    return f"bigint(rint({amount} * 1e9))"


def _from_nanos(nanos: str, fast_path_condition: str, fallback: Column) -> Column:
    """Convert nanos to money on fast-path rows, else use `fallback`. Integer arithmetic is far cheaper than decimal."""
    amount = expr(f"cast({nanos} AS decimal(18,0)) * cast(1e-9 AS decimal(19,9))")
    return when(expr(fast_path_condition), amount).otherwise(fallback)


def exact(amount: str) -> Column:
    """Convert a column with at most nine decimal places (see `round_to_money_scale`) to `MONEY_TYPE`."""
    return _from_nanos(
        _to_nanos(amount), _fits_fast_path(amount), expr(f"{amount}::{MONEY_TYPE}")
    )


def gross_and_net(quantity: str, price: str, discount: str) -> tuple[Column, Column]:
    """Return gross (quantity * price) and net (gross - discount) for columns with at most nine decimal places."""
    quantity_in_range = (
        f"{quantity} BETWEEN -{_FAST_PATH_COUNT_LIMIT} AND {_FAST_PATH_COUNT_LIMIT}"
    )
    fast_path_condition = f"{quantity_in_range} AND {_fits_fast_path(price)} AND {_fits_fast_path(discount)}"
    nanos = f"{quantity} * {_to_nanos(price)}"
    gross = multiply_money(col(quantity), expr(f"{price}::{MONEY_TYPE}"))
    return (
        _from_nanos(nanos, fast_path_condition, gross),
        _from_nanos(
            f"{nanos} - {_to_nanos(discount)}",
            fast_path_condition,
            subtract_money(gross, col(discount)),
        ),
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is zero. Decimal division would keep only six places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
