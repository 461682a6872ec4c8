"""Tests for the landing zone and line validation. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import (
    BASE_DATE,
    days_on,
    create_df,
    product,
    collect_sorted_rows,
    sale,
)
from tillstar.plans.loads import load_day, load_raw_partitions
from tillstar.schemas import INVENTORY, PRODUCT_MASTER, SALES
from tillstar.sources.landing import Landing
from tillstar.sources.loader import FeedTables
from tillstar.sources.validation import parse_lines

TIME = "2026-04-06T09:30:00"
VALIDATION_CASES = {
    f"t,s,k,-9223372036854775808,5.,-1E+3,{TIME}": (None, None),
    f'"","a,""b""",\\,"7","",,"{TIME}"': (None, None),
    f't,s,"{"x," * 50_000}",1,1,0,{TIME}': (None, None),
    f't,s,"open,1,1,0,{TIME}': ("syntax", None),
    f't,s, "padded",1,1,0,{TIME}': ("syntax", None),
    f't,s,"a"b,1,1,0,{TIME}': ("syntax", None),
    f't,s,"a\\"b",1,1,0,{TIME}': ("syntax", None),
    f"t,s,k,1,1,0,{TIME}\r": ("syntax", None),
    f"t,s,k,x,1,0,{TIME},": ("field_count", None),
    " ": ("field_count", None),
    f"t,s,k,1.0,x,0,{TIME}": ("bad_value", "qty"),
    f"t,s,k,9223372036854775808,1,0,{TIME}": ("bad_value", "qty"),
    f"t,s,k,\u0663,1,0,{TIME}": ("bad_value", "qty"),
    f"t,s,k,1,1 ,0,{TIME}": ("bad_value", "unit_price"),
    f"t,s,k,1,1d,0,{TIME}": ("bad_value", "unit_price"),
    f"t,s,k,1,1,1e999,{TIME}": ("bad_value", "discount"),
    "t,s,k,1,1,0,2026-04-06 09:30:00": ("bad_value", "sold_at"),
    "t,s,k,1,1,0,2026-04-31T09:30:00": ("bad_value", "sold_at"),
    SALES.header.upper(): ("bad_value", "qty"),
}


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that simulates a store delivery by writing an inventory file with the given stock counts."""

    def write_inventory_file(day, *on_hand, folder="", filename="inventory.csv"):
        path = tmp_path / "landing" / "inventory" / str(day) / folder / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "\r\n".join(
                [INVENTORY.header, *[f"S1,A,{units},0,{day}" for units in on_hand]]
            )
        )

    return write_inventory_file


def test_parse_lines_reports_first_validation_error(spark):
    lines_df = create_df(
        spark,
        "line_text string",
        [(text,) for text in [*VALIDATION_CASES, "", SALES.header]],
    )
    parsed_rows = parse_lines(lines_df, SALES).collect()
    assert {
        row.line_text: (row.reason, row.bad_column) for row in parsed_rows
    } == VALIDATION_CASES
    quoted_row = next(row for row in parsed_rows if row.qty == 7)
    assert quoted_row[1:8] == (
        None,
        'a,"b"',
        "\\",
        7,
        None,
        None,
        datetime.fromisoformat(TIME),
    )


def test_daily_load_overwrites_table_unless_file_is_missing(
    spark, landing, warehouse, deliver
):
    tables = FeedTables(spark, warehouse, INVENTORY)
    deliver(BASE_DATE, 1, "one")
    deliver(days_on(1), 2, 2)
    for day in (BASE_DATE, days_on(1), days_on(1)):
        assert load_day(landing, warehouse, day) == [INVENTORY]
    assert load_day(landing, warehouse, days_on(2)) == []
    assert (
        collect_sorted_rows(tables.raw.read(), "units_on_hand", "load_date")
        == [(2, days_on(1))] * 2
    )
    assert tables.quarantine.read().isEmpty()


def test_correction_overwrites_only_affected_partition(
    spark, landing, warehouse, deliver
):
    raw_table = FeedTables(spark, warehouse, INVENTORY).raw
    deliver(BASE_DATE, 1)
    deliver(days_on(1), 2)
    load_raw_partitions(landing, warehouse, INVENTORY)
    original_files = raw_table.read([BASE_DATE]).inputFiles()

    deliver(days_on(1), 3, folder="delivery-2")
    assert load_raw_partitions(landing, warehouse, INVENTORY) == [days_on(1)]
    assert load_raw_partitions(landing, warehouse, INVENTORY) == []
    assert collect_sorted_rows(raw_table.read(), "units_on_hand") == [(1,), (3,)]
    assert raw_table.read([BASE_DATE]).inputFiles() == original_files


def test_sales_round_trip_through_csv(spark, landing, warehouse):
    sales = [
        sale("t", ' a,"b" ', price=1e-9, discount=12345678.25),
        sale("u", qty=None, time=None),
    ]
    landing.write_csv(SALES, create_df(spark, "raw_sales", sales))
    load_day(landing, warehouse, BASE_DATE)
    assert collect_sorted_rows(FeedTables(spark, warehouse, SALES).raw.read()) == sales
    assert collect_sorted_rows(landing.read_csv(SALES)) == sales


def test_second_export_overwrites_only_affected_dates(spark, landing):
    first_batch = [product("A"), product("B", days_on(1))]
    second_batch = [
        product(
            "sku", name="product_name", brand="brand", category="category", pack=None
        )
    ]
    for rows in (first_batch, second_batch):
        landing.write_csv(PRODUCT_MASTER, create_df(spark, "raw_product_master", rows))
    assert collect_sorted_rows(landing.read_csv(PRODUCT_MASTER)) == [
        first_batch[1],
        *second_batch,
    ]
    assert (
        collect_sorted_rows(landing.read_csv(PRODUCT_MASTER, BASE_DATE)) == second_batch
    )
    plain_reader = spark.read.options(header=True, recursiveFileLookup=True)
    assert collect_sorted_rows(
        plain_reader.csv(f"{landing.root}/product_master/{BASE_DATE}"), "sku"
    ) == [("sku",)]
    assert collect_sorted_rows(plain_reader.csv(landing.root), "sku") == [
        ("B",),
        ("sku",),
    ]


def test_every_delivery_is_loaded_in_ascending_order(
    landing, warehouse, deliver, monkeypatch
):
    load_calls, original_load = [], FeedTables.load

    def load_spy(tables, lines, deliveries):
        load_calls.append([(delivery.day, delivery.number) for delivery in deliveries])
        original_load(tables, lines, deliveries)

    monkeypatch.setattr(FeedTables, "load", load_spy)
    for day, folder in (
        (BASE_DATE, "delivery-10"),
        (BASE_DATE, "delivery-9"),
        (BASE_DATE, ""),
        (days_on(1), ""),
    ):
        deliver(day, 1, folder=folder)
    load_raw_partitions(landing, warehouse, INVENTORY)
    assert load_calls == [
        [(BASE_DATE, 1), (days_on(1), 1)],
        [(BASE_DATE, 9)],
        [(BASE_DATE, 10)],
    ]
