"""End-to-end CLI tests that simulate an operator's workflow over two days."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    BASE_DATE,
    MORNING,
    timestamp_at,
    count,
    days_on,
    payload,
    collect_sorted_rows,
    write_file,
    write_inputs,
)
from tillstar.cli import find_queries, main
from tillstar.models.catalog import Models
from tillstar.plans.build import Warehouse
from tillstar.schemas import PRODUCT_MASTER, SALES


def run(*args) -> None:
    main(list(map(str, args)))


def test_list_describes_every_query(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_queries().keys()


def test_query_saves_full_result(spark, sample_dir, tmp_path):
    run("query", "source_split", sample_dir, "--save", tmp_path / "split")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "split")), "source_type"
    ) == [("batch",), ("stream",)]


def test_two_day_workflow_with_raw_tables_overwritten_daily(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    queue_dir = tmp_path / "queue"
    warehouse_dir = tmp_path / "warehouse"
    for day, pack_size in ((BASE_DATE, 1), (days_on(1), 6)):
        sale_line = f"t{pack_size},S1,a,{pack_size},2.5,0,{day}T10:00:00"
        product_line = f"A,Soap,Acme,,{pack_size}"
        for feed, line in ((SALES, sale_line), (PRODUCT_MASTER, product_line)):
            path = landing_dir / feed.name / str(day) / f"{feed.name}.csv"
            path.parent.mkdir(parents=True)
            path.write_text(f"{feed.header}\n{line}\n")
        run("load-day", landing_dir, warehouse_dir, day)
        run("build", warehouse_dir, "--keep-sales", "--strict")
    assert "inventory: no file" in capsys.readouterr().out

    raw_df, fact_df, products_df = (
        Warehouse(spark, str(warehouse_dir))
        .read("raw_sales", "fct_sales", "dim_product")
        .values()
    )
    assert collect_sorted_rows(raw_df, "qty") == [(6,)]
    assert collect_sorted_rows(fact_df, "quantity") == [(1,), (6,)]
    assert collect_sorted_rows(products_df, "pack_size", "valid_to") == [
        (1, timestamp_at("00:00", days_on(1))),
        (6, None),
    ]

    run("dashboard", warehouse_dir, tmp_path / "site")
    (summary_path,) = tmp_path.glob("site/edition-000001/sales_summary/part-*.json")
    assert json.loads(summary_path.read_text())["total_revenue"] == 15

    write_file(
        queue_dir / "0.parquet", "pos_messages", [(1, MORNING, payload("live-sale"))]
    )
    run("live", "fact", queue_dir, warehouse_dir, tmp_path / "live")
    assert (
        products_df.filter("is_current").first().product_key in capsys.readouterr().out
    )


def test_recount_is_merged_into_inventory_fact(spark, tmp_path):
    inventory_rows = [
        count(9),
        count(7, loaded=days_on(1)),
        count(8, loaded=days_on(2)),
        count(5, days_on(2)),
    ]
    warehouse = Warehouse(spark, write_inputs(tmp_path, raw_inventory=inventory_rows))
    for name, df in (
        Models(spark, warehouse.folder).named("dim_product", "dim_date").items()
    ):
        warehouse.store(name, df)
    for day_offset, expected_on_hand in enumerate([[(9,)], [(7,)], [(5,), (7,)]]):
        run("merge-stock", tmp_path, tmp_path / "stock", days_on(day_offset))
        assert (
            collect_sorted_rows(warehouse.table("stock").read(), "units_on_hand")
            == expected_on_hand
        )


def write_sales_delivery(landing_dir, *lines: str, folder: str = "") -> None:
    path = landing_dir / SALES.name / str(BASE_DATE) / folder / "sales.csv"
    path.parent.mkdir(parents=True)
    path.write_text("\n".join(lines))


def test_run_day_then_check_and_publish_marts(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    write_sales_delivery(landing_dir, f"t,S1,UNLISTED,3,2.5,0,{BASE_DATE}T10:00:00")
    run("run-day", landing_dir, warehouse_dir, BASE_DATE)
    capsys.readouterr()
    run("check", warehouse_dir)
    assert "product_key" in capsys.readouterr().out
    run("publish-marts", warehouse_dir, tmp_path / "marts", "trial")
    assert collect_sorted_rows(
        spark.sql("SELECT sale_date, quantity FROM trial_marts.sales_star_extract")
    ) == [(BASE_DATE, 3)]


def test_corrected_file_with_different_schema_updates_merged_facts(
    spark, empty_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for name, df in Models(spark, empty_dir).named("dim_product", "dim_date").items():
        warehouse.store(name, df)
    for delivery_dir, qty in (("", 1), ("delivery-2", 9)):
        write_sales_delivery(
            landing_dir, "qty,sku,transaction_id", f"{qty},A,t", folder=delivery_dir
        )
        run("load-by-header", landing_dir, warehouse.folder)
        run("merge-sales", warehouse.folder, f"{warehouse.folder}/merged", BASE_DATE)
    run("restate", warehouse.folder, f"{warehouse.folder}/restated")
    for table in ("merged", "restated/fct_sales"):
        assert collect_sorted_rows(warehouse.table(table).read(), "quantity") == [(9,)]


def test_unknown_query_is_rejected(sample_dir):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", sample_dir)
