from __future__ import annotations

import hashlib
import random
import sys
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import (
    BASE_DATE,
    timestamp_at,
    count,
    days_on,
    event,
    create_df,
    product,
    collect_sorted_rows,
    sale,
    write_inputs,
)
from tillstar.functions import money
from tillstar.functions.text import strip
from tillstar.models import measures, staging
from tillstar.models.catalog import Models


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    } - set(separators)
    chars = [*whitespace, *separators, "\u200b", "\ufeff", "~", "é"]
    texts = [
        "",
        *[
            template.format(char)
            for char in chars
            for template in ("{0}", "{0}a", "a{0}", "{0}a{0}b{0}")
        ],
    ]
    stripped = create_df(spark, "text string", [(text,) for text in texts]).select(
        "text", strip("text")
    )
    assert dict(stripped.collect()) == {
        text: text.strip("".join(whitespace)) for text in texts
    }


def test_multiply_money_is_exact(spark):
    quantities = [0, 3, -7, 10**9 + 7]
    amounts = [
        "1.123456789",
        "-0.000000001",
        "999999999.999999999",
        "-12345678901234.987654321",
    ]
    pairs = [(qty, Decimal(amount)) for amount in amounts for qty in quantities]
    df = create_df(
        spark,
        f"number bigint, amount {money.MONEY_TYPE}",
        [*pairs, (2**63 - 1, Decimal("1.5"))],
    )
    result_df = df.select("*", money.multiply_money(col("number"), col("amount")))
    with localcontext(Context(prec=60)):
        for qty, amount, result in result_df.collect():
            assert result == qty * amount


@pytest.mark.parametrize("stage", [staging.latest_sales, staging.stg_sales])
def test_line_amounts_are_exact_for_typical_and_large_values(spark, stage):
    rng = random.Random(11)
    boundary_values = [
        0.0,
        999_999.999999999,
        999_999.9999999996,
        1e6,
        -999_999.999999999,
        1_000_000.000000001,
    ]
    amounts = [
        *boundary_values * 50,
        *[rng.uniform(-1, 1) * 10 ** rng.randint(-9, 12) for _ in range(2000)],
    ]
    quantities = [0, 1, 3, 900, -900, 901, 10**9 + 7]
    line_items = {
        str(n): (rng.choice(quantities), *rng.choices(amounts, k=2))
        for n in range(4000)
    }
    raw_rows = [
        sale(key, qty=qty, price=price, discount=disc)
        for key, (qty, price, disc) in line_items.items()
    ]
    result_rows = measures.sales_measures(
        stage(create_df(spark, "raw_sales", raw_rows))
    ).collect()
    assert len(result_rows) == len(line_items)
    with localcontext(Context(prec=60, rounding=ROUND_HALF_UP)):
        for row in result_rows:
            qty, *raw_amounts = line_items[row.transaction_id]
            price, discount = (
                Decimal(repr(value)).quantize(Decimal("1e-9")) for value in raw_amounts
            )
            assert row[-4:] == (price, discount, qty * price, qty * price - discount)


@pytest.mark.parametrize("price", [float("nan"), float("-inf"), 1e29])
def test_invalid_amount_raises(spark, price):
    with pytest.raises(PySparkException):
        staging.stg_sales(
            create_df(spark, "raw_sales", [sale("t", price=price)])
        ).collect()


def test_amounts_round_half_away_from_zero_to_nine_decimals(spark):
    raw_df = create_df(
        spark, "raw_sales", [sale("t", price=1.1234567885, discount=-0.0000000005)]
    )
    staged_rows = collect_sorted_rows(
        staging.stg_sales(raw_df), "unit_price", "discount_amount"
    )
    assert staged_rows == [(Decimal("1.123456789"), Decimal("-0.000000001"))]


def test_deduplication_keeps_latest_record_per_transaction_or_line_item(spark):
    line_items = [
        sale("t", "a", qty=1),
        sale("t", " A", qty=2, time=timestamp_at("11:00")),
        sale("t", "B", time=None),
    ]
    raw_df = create_df(spark, "raw_sales", [*line_items, sale(None), sale("u", None)])
    assert collect_sorted_rows(staging.stg_sales(raw_df), "sku", "quantity") == [
        ("A", 2)
    ]
    assert collect_sorted_rows(
        staging.stg_sales(raw_df, staging.SALE_LINE_KEYS), "sku", "quantity"
    ) == [("A", 2), ("B", 1)]


def test_inventory_deduplication_keeps_lowest_count_and_its_in_transit_units(spark):
    recounts = [
        count(9, in_transit=0),
        count(5, in_transit=6),
        count(5, in_transit=None),
        count(None),
    ]
    staged_df = staging.stg_inventory(create_df(spark, "raw_inventory", recounts))
    assert collect_sorted_rows(staged_df) == [("S1", "A", 5, 6, BASE_DATE)]


def test_facts_keep_unmatched_rows_and_join_current_product_version(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_sales=[sale("t"), sale("u", "unknown", store=None, time=None)],
        raw_stream_pos=[event("t", store="pop-up")],
        raw_product_master=[product("A"), product("A", days_on(1), pack=6)],
    )
    fact_df = Models(spark, data_dir).fct_sales_unified
    current_product_key = md5("A-2026-03-03 00:00:00.000000")
    date_key = md5("2026-03-02")
    assert set(
        collect_sorted_rows(
            fact_df, "sales_key", "product_key", "store_key", "date_key"
        )
    ) == {
        (md5("t-A-batch"), current_product_key, md5("S1"), date_key),
        (md5("t-A-stream"), current_product_key, None, date_key),
        (md5("u-UNKNOWN-batch"), None, None, None),
    }


def test_empty_data_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Models(spark, str(tmp_path)).named("stg_sales")
