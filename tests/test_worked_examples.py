"""Tests for analytics queries on small inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from itertools import count as counter

import pytest

from tests.support import (
    BASE_DATE,
    assert_rows_equal,
    timestamp_at,
    count,
    days_on,
    create_df,
    product,
    collect_sorted_rows,
    sale,
    write_inputs,
)
from tillstar.analytics.baskets import product_affinity_groups
from tillstar.cli import find_queries

_TRANSACTION_IDS = counter()


def make_sale_on_day(day: int, qty: int, sku: str = "A", **fields):
    """Build a single-line transaction dated `day` days after `BASE_DATE`, a Monday."""
    return sale(
        f"t{next(_TRANSACTION_IDS)}",
        sku,
        qty=qty,
        time=timestamp_at("10:00", days_on(day)),
        **fields,
    )


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        find_queries()[name](spark, write_inputs(tmp_path, **tables))
    )


def test_days_of_cover(result_of):
    sales = [
        make_sale_on_day(-28, 100),
        make_sale_on_day(-27, 4),
        make_sale_on_day(0, 3),
        make_sale_on_day(1, 100),
    ]
    inventory = [
        count(50, days_on(-1)),
        count(14, in_transit=7),
        count(5, sku="B", in_transit=None),
    ]
    assert result_of("days_of_cover", raw_sales=sales, raw_inventory=inventory) == [
        ("S1", "A", BASE_DATE, 14, 7, 7, 56.0, 84.0, False),
        ("S1", "B", BASE_DATE, 5, None, 0, None, None, True),
    ]


def test_stockout_episodes(result_of):
    stock = {0: 0, 1: -1, 2: 5, 3: 0, 5: 0, 6: 0}
    inventory = [
        count(units, days_on(day), in_transit=day) for day, units in stock.items()
    ]
    assert [
        row[2:] for row in result_of("stockout_episodes", raw_inventory=inventory)
    ] == [
        (BASE_DATE, days_on(1), 2, 1, "restocked"),
        (days_on(3), days_on(3), 1, 3, "gap"),
        (days_on(5), days_on(6), 2, 6, "open"),
    ]


def test_lost_sales_estimate(result_of):
    inventory = [
        count(units, days_on(day)) for day, units in enumerate([9, 5, 0, 0, 0])
    ]
    sales = [
        make_sale_on_day(0, 3),
        make_sale_on_day(1, 4),
        make_sale_on_day(2, 1),
        make_sale_on_day(9, 50),
    ]
    assert result_of(
        "lost_sales_estimate", raw_sales=sales, raw_inventory=inventory
    ) == [("S1", "A", 2, 3, 7, 1, 9.5)]


def test_demand_smoothing(result_of):
    # Smoothed demand sizes are 10, 11, 10 and smoothed intervals are 2, 2.5. Returns do not count as demand.
    sales = [
        make_sale_on_day(0, 10),
        make_sale_on_day(2, 20),
        make_sale_on_day(3, -1),
        make_sale_on_day(9, 1),
    ]
    assert_rows_equal(
        result_of("demand_smoothing", raw_sales=sales), [("S1", "A", 3, 10.0, 2.5, 4.0)]
    )


def test_discount_lift(result_of):
    half_discounted = [make_sale_on_day(0, 8, discount=1.5), make_sale_on_day(0, 4)]
    one_third_discounted = [
        make_sale_on_day(1, 1, discount=0.25),
        make_sale_on_day(1, 2),
        make_sale_on_day(1, 2),
    ]
    sales = [*half_discounted, *one_third_discounted, make_sale_on_day(2, 3)]
    assert result_of("discount_lift", raw_sales=sales) == [("A", 1, 2, 12, 8, 1.5, 3.0)]


def test_price_elasticity(result_of):
    prices = [1.0, 2.0, 4.0, 8.0] * 3
    sales = [
        make_sale_on_day(day, int(64 / price**2), price=price)
        for day, price in enumerate(prices)
    ]
    short_history_sales = [
        make_sale_on_day(day, day + 1, "B", price=price)
        for day, price in enumerate(prices[:9])
    ]
    regressions = result_of("price_elasticity", raw_sales=sales + short_history_sales)
    assert_rows_equal(regressions, [("A", 12, -2.0, math.log(64), 1.0)])


def test_store_revenue_moving(result_of):
    # The first sale is on the last day of February.
    rows = result_of(
        "store_revenue_moving",
        raw_sales=[
            make_sale_on_day(-2, 4),
            make_sale_on_day(-1, 2),
            make_sale_on_day(5, 8),
        ],
    )
    assert [row[1] for row in rows] == [days_on(day) for day in range(-2, 6)]
    zero_sales_days = [(0, 15, 5, None)] * 5
    assert [row[2:] for row in rows] == [
        (10, 10, 10, None),
        (5, 15, 5, None),
        *zero_sales_days,
        (20, 25, 25, 1.5),
    ]


def test_store_day_anomalies(result_of):
    baseline_count = 15
    count_overrides = {7: 0, 8: 31, 9: 27}
    sales = [
        make_sale_on_day(day, 1)
        for day in range(21)
        for _ in range(count_overrides.get(day, baseline_count))
    ]
    assert result_of("store_day_anomalies", raw_sales=sales) == [
        ("S1", days_on(7), 0, 15.0, -3.75),
        ("S1", days_on(8), 31, 15.0, 4.0),
    ]


def test_store_performance_index(result_of):
    # The product sells 9 units over 3 in-stock days, so the baseline is 3 units per day.
    inventory = [
        count(5),
        count(5, days_on(1)),
        count(5, store="S2"),
        count(0, days_on(1), store="S2"),
    ]
    sales = [
        make_sale_on_day(0, 3),
        make_sale_on_day(0, 6, store="S2"),
        make_sale_on_day(1, 40, store="S2"),
    ]
    indexes = result_of(
        "store_performance_index", raw_sales=sales, raw_inventory=inventory
    )
    assert_rows_equal(indexes, [("S1", 1, 2, 3, 0.5), ("S2", 1, 1, 6, 2.0)])


def test_product_abc_classes(result_of):
    revenues = {"P": 65, "Q": 15, "R": 15, "S": 5, "RETURNED": -9}
    sales = [
        make_sale_on_day(0, revenue, sku, price=1.0)
        for sku, revenue in revenues.items()
    ]
    assert result_of(
        "product_abc_classes",
        raw_sales=sales,
        raw_product_master=map(product, revenues),
    ) == [
        ("P", 65, 1, 0.65, "A"),
        ("Q", 15, 2, 0.8, "A"),
        ("R", 15, 3, 0.95, "B"),
        ("S", 5, 4, 1.0, "C"),
    ]


def test_sell_through_rollup_accounts_for_every_unit_sold(result_of):
    sales = [
        make_sale_on_day(0, 6),
        make_sale_on_day(1, 4, "UNCOUNTED"),
        make_sale_on_day(2, 3, "PLACEHOLDER"),
    ]
    inventory = [count(30), count(18, days_on(6)), count(99999, sku="PLACEHOLDER")]
    rows = result_of(
        "sell_through_rollup",
        raw_sales=sales,
        raw_inventory=inventory,
        raw_product_master=[product("A")],
    )
    assert [
        (row[0], row[3], *row[5:]) for row in rows if row[0] in ("category", "chain")
    ] == [
        ("category", "oral_care", 6, 18, 1, 0, 0, 0.25),
        ("category", None, 0, 0, 0, 2, 7, None),
        ("chain", None, 6, 18, 1, 2, 7, 0.25),
    ]


def test_store_id_variants(result_of):
    sales = [
        make_sale_on_day(0, 1, store=store) for store in ("S1", "S1", "s1", "S2", None)
    ]
    assert result_of(
        "store_id_variants",
        raw_sales=sales,
        raw_inventory=[count(1), count(1, store="S1\u00a0")],
    ) == [
        ("S1\u00a0", 1, "S1", 3),
        ("s1", 1, "S1", 3),
    ]


def test_stock_record_accuracy(result_of):
    recorded_stock = {
        "EXACT": 5,
        "PHANTOM": 8,
        "SURPLUS": -2,
        "SHORT": 4,
        "SKIPPED": 3,
        "PLACEHOLDER": 99999,
    }
    audited_stock = [
        ("EXACT", 0),
        (" exact", 5),
        ("PHANTOM", 0),
        ("SURPLUS", 1),
        ("SHORT", 3),
        ("SKIPPED", -1),
    ]
    audited_stock += [("PLACEHOLDER", 2), ("UNKNOWN", 2)]
    audits = [
        (audit_id, "S1", sku, BASE_DATE, units)
        for audit_id, (sku, units) in enumerate(audited_stock)
    ]
    inventory = [count(units, sku=sku) for sku, units in recorded_stock.items()]
    assert result_of(
        "stock_record_accuracy", shelf_audits=audits, raw_inventory=inventory
    ) == [("S1", BASE_DATE, 4, 1, 1, 9, 1, 0.25)]


def test_identical_baskets_of_30000_skus_are_grouped_without_enumerating_pairs(spark):
    large_baskets = spark.range(90_000).selectExpr(
        "string(id % 3) AS transaction_id", "format_string('K%05d', id DIV 3) AS sku"
    )
    extra_rows = [
        (basket, sku) for basket in "xyz" for sku in ("K00007", "PARTNER")
    ] + [("x", "RARE"), ("x", "RARE-TOO")]
    line_items = large_baskets.union(
        create_df(spark, "transaction_id string, sku string", extra_rows)
    ).selectExpr("*", "1 AS quantity")
    groups = (
        product_affinity_groups(line_items)
        .groupBy("group_sku", "group_size", "link_count")
        .count()
    )
    assert collect_sorted_rows(groups) == [
        ("K00000", 30_001, 1, 1),
        ("K00000", 30_001, 29_999, 29_999),
        ("K00000", 30_001, 30_000, 1),
        ("RARE", 1, 0, 1),
        ("RARE-TOO", 1, 0, 1),
    ]
