"""Tests for the supply and revenue analyses, based on worked examples."""

from __future__ import annotations

from tests.support import (
    BASE_DATE,
    timestamp_at,
    count,
    days_on,
    product,
    collect_sorted_rows,
    sale,
    write_inputs,
)
from tillstar.analytics.queries import replenishment_orders, shipment_reconciliation
from tillstar.reports.queries import revenue_bridge


def make_sale_on_day(day: int, qty: int, sku: str = "A", price: float = 2.0):
    return sale(
        f"{sku}-{day}",
        sku,
        qty=qty,
        price=price,
        time=timestamp_at("10:00", days_on(day)),
    )


def test_shipments_are_reconciled_against_received_stock(spark, tmp_path):
    # Day offset -> (units on hand, units in transit)
    stock = {
        0: (5, 6),
        1: (11, 0),
        2: (11, 24),
        5: (26, 0),
        6: (26, 12),
        8: (26, 0),
        9: (26, 12),
    }
    inventory = [
        count(on_hand, days_on(day), in_transit=in_transit)
        for day, (on_hand, in_transit) in stock.items()
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_inventory=inventory,
        raw_sales=[
            make_sale_on_day(2, 9),
            make_sale_on_day(4, 2),
            make_sale_on_day(5, 3),
        ],
    )
    assert collect_sorted_rows(
        shipment_reconciliation(spark, data_dir).drop("store_id", "sku")
    ) == [
        (days_on(1), None, None, 6, 6, "complete"),
        (days_on(5), days_on(2), 3, 24, 20, "short"),
        (days_on(8), days_on(6), 2, 12, 0, "missing"),
    ]


def test_replenishment_covers_lead_time_plus_two_weeks_in_whole_packs(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_sales=[
            make_sale_on_day(-days_ago, 2, sku)
            for days_ago in range(28)
            for sku in "AB"
        ],
        raw_inventory=[
            count(7, in_transit=None),
            count(7, sku="B", in_transit=4),
            count(0, sku="UNSOLD"),
        ],
        raw_product_master=[product("A", pack=6)],
    )
    assert collect_sorted_rows(replenishment_orders(spark, data_dir)) == [
        ("S1", "A", BASE_DATE, 7, 4, 10, 6, 36)
    ]


def test_revenue_bridge_separates_volume_price_and_assortment_effects(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_sales=[
            make_sale_on_day(0, 10),
            make_sale_on_day(7, 15, price=1.5),
            make_sale_on_day(0, 1, "DROPPED"),
            make_sale_on_day(7, 4, "NEW"),
        ],
        raw_product_master=[product(sku) for sku in ("A", "DROPPED", "NEW")],
    )
    assert collect_sorted_rows(revenue_bridge(spark, data_dir)) == [
        (days_on(7), "oral_care", 22, 10.0, -7.5, 6.0, 30.5)
    ]


def test_revenue_bridge_groups_unknown_skus_under_null_category(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_sales=[
            make_sale_on_day(0, 10, "X"),
            make_sale_on_day(7, 15, "X"),
            make_sale_on_day(7, 1, "Y"),
        ],
    )
    assert collect_sorted_rows(revenue_bridge(spark, data_dir)) == [
        (days_on(7), None, 20, 10.0, 0.0, 2.0, 32)
    ]


def test_sentinel_count_is_not_treated_as_received_stock(spark, tmp_path):
    inventory = [
        count(5, in_transit=24),
        count(99999, days_on(1)),
        count(20, days_on(2)),
    ]
    shipments = shipment_reconciliation(
        spark, write_inputs(tmp_path, raw_inventory=inventory)
    )
    assert collect_sorted_rows(shipments, "arrived_on", "received_units", "status") == [
        (days_on(2), 15, "short")
    ]
