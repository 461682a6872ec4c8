"""Tests for loading files by header column name."""

from __future__ import annotations

from tests.support import BASE_DATE, days_on, collect_sorted_rows
from tillstar.plans.loads import load_by_column_name, load_day
from tillstar.schemas import INVENTORY
from tillstar.sources.by_header import column_names
from tillstar.sources.landing import Landing
from tillstar.sources.loader import FeedTables


def test_sanitizes_duplicate_empty_and_reserved_column_names():
    assert column_names('" SKU ",sku,,Load_Date,"a,b"', ["sku"]) == [
        "sku",
        "sku_",
        "_",
        "Load_Date_",
        "a,b",
    ]


def test_schema_evolution_handles_added_dropped_and_reordered_columns(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    warehouse_dir = str(tmp_path / "warehouse")
    tables = FeedTables(spark, warehouse_dir, INVENTORY)

    def write_landing_file(day_offset, name, *lines):
        path = tmp_path / "landing" / "inventory" / str(days_on(day_offset)) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\r\n".join(lines), "utf-8")

    write_landing_file(0, "headless.csv", f"S1,A,1,0,{BASE_DATE}")
    write_landing_file(
        1, "a.csv", "\ufeffunits_on_hand,sku,store_id", "2,B,S1", "many,B,S1"
    )
    write_landing_file(
        1,
        "b.csv",
        "sku,shelf no. `1`,reason,load_date",
        f"C,7,1.5,{BASE_DATE}",
        "D,,2,",
    )
    write_landing_file(2, "c.csv", "REASON,sku", "3,E")
    load_by_column_name(landing, warehouse_dir)
    version = tables.raw.version
    load_by_column_name(landing, warehouse_dir)
    assert tables.raw.version == version
    write_landing_file(3, "usual.csv", INVENTORY.header, "S1,F,4,0,")
    load_day(landing, warehouse_dir, days_on(3), keep_history=True)

    raw_df = tables.raw.read()
    assert raw_df.dtypes[6:] == [
        ("shelf no. `1`", "bigint"),
        ("reason", "double"),
        ("load_date_", "date"),
    ]
    assert collect_sorted_rows(
        raw_df.drop("store_id", "units_in_transit", "snapshot_date", "load_date")
    ) == [
        ("A", 1, None, None, None),
        ("B", 2, None, None, None),
        ("C", None, 7, 1.5, BASE_DATE),
        ("D", None, None, 2.0, None),
        ("E", None, None, 3.0, None),
        ("F", 4, None, None, None),
    ]
    assert collect_sorted_rows(tables.quarantine.read(), "line_text", "bad_column") == [
        ("many,B,S1", "units_on_hand")
    ]
