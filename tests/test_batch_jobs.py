"""Tests that batch jobs match their SQL definitions, recover from crashes and are idempotent."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    BASE_DATE,
    assert_matches_definition,
    timestamp_at,
    crash_before_commit,
    connect_duckdb,
    days_on,
    create_df,
    collect_sorted_rows,
    sale,
    write_inputs,
)
from tillstar.definitions import build_definition_sql
from tillstar.models.catalog import Models
from tillstar.models.facts import INVENTORY_COLUMNS, SALES_COLUMNS
from tillstar.plans import incremental, queries
from tillstar.plans.build import Warehouse
from tillstar.reports.dashboard import TOP_PRODUCTS_LIMITS, resolve_row_limit
from tillstar.schemas import FEEDS, POS_EVENT


@pytest.mark.parametrize(
    "name, table, version",
    [
        ("daily_batch_ingest", "raw_sales", 1),
        ("raw_partition_load", "raw_sales", 2),
        ("landing_rejects", "output", 1),
        ("product_snapshot_merge", "output", 2),
        ("fct_sales_incremental", "output", 2),
        ("fct_sales_late_merge", "output", 2),
        ("fct_inventory_late_merge", "output", 2),
        ("fct_sales_reconciled", "output", 2),
    ],
)
def test_job_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, tmp_path, name, table, version
):
    job = getattr(queries, name)
    output_dir = str(tmp_path / "output")
    with crash_before_commit(table, version):
        job(spark, awkward_dir, output_dir)
    recovered_df = job(spark, awkward_dir, output_dir)
    assert_matches_definition(recovered_df, name, awkward_dir)
    assert collect_sorted_rows(
        job(spark, awkward_dir, output_dir)
    ) == collect_sorted_rows(recovered_df)


@pytest.mark.parametrize(
    "name", ["landing_export", "sales_star_extract", "incremental_drift_audit"]
)
def test_job_matches_its_definition(spark, awkward_dir, name):
    assert_matches_definition(
        getattr(queries, name)(spark, awkward_dir), name, awkward_dir
    )


def test_warehouse_build_materializes_models_and_registers_views(
    spark, awkward_dir, tmp_path
):
    summary_df = queries.warehouse_build(spark, awkward_dir, str(tmp_path))
    assert_matches_definition(summary_df, "warehouse_build", awkward_dir)
    assert_matches_definition(spark.table("stg_product"), "stg_product", awkward_dir)
    columns_by_table = {
        "fct_sales": SALES_COLUMNS,
        "fct_inventory": INVENTORY_COLUMNS,
        "quality_report": ["*"],
    }
    for name, df in Warehouse(spark, str(tmp_path)).read(*columns_by_table).items():
        assert_matches_definition(df.select(*columns_by_table[name]), name, awkward_dir)


def expected_raw_tables(input_dir: str) -> dict[str, list[tuple]]:
    """Return the expected rows of each raw table after pending files and messages are loaded."""
    statements = {
        feed.table: f"""
            SELECT * FROM {feed.table}
            WHERE load_date NOT IN (SELECT file_date FROM landing_lines WHERE feed = '{feed.name}')
            UNION ALL
            SELECT {feed.header}, load_date FROM ({build_definition_sql("loaded_lines")}) WHERE feed = '{feed.name}'"""
        for feed in FEEDS.values()
    }
    new_events_sql = f"SELECT {', '.join(POS_EVENT)} FROM ({build_definition_sql('pos_stream_ingest')})"
    statements["raw_stream_pos"] = (
        f"SELECT * FROM raw_stream_pos UNION ALL {new_events_sql}"
    )
    with connect_duckdb(input_dir) as connection:
        return {
            name: connection.sql(statement).fetchall()
            for name, statement in statements.items()
        }


def test_refresh_recovers_from_crash_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "warehouse")
    with crash_before_commit("raw_stream_pos", version=2):
        queries.end_to_end_refresh(spark, awkward_dir, output_dir)
    with crash_before_commit("dim_product"):
        queries.end_to_end_refresh(spark, awkward_dir, output_dir)
    report_df = queries.end_to_end_refresh(spark, awkward_dir, output_dir)

    expected_dir = write_inputs(
        tmp_path / "expected", **expected_raw_tables(awkward_dir)
    )
    assert_matches_definition(report_df, "daily_category_revenue", expected_dir)
    for name, df in (
        Warehouse(spark, output_dir).read("dim_product", "quality_report").items()
    ):
        assert_matches_definition(df, name, expected_dir)


def test_only_load_date_merge_includes_late_arriving_rows(spark, empty_dir, tmp_path):
    dimensions = Models(spark, empty_dir).named("dim_product", "dim_date")
    watermark_table = incremental.sales_table(spark, str(tmp_path / "by_mark"))
    load_date_table = incremental.sales_table(spark, str(tmp_path / "by_load"))
    first_batch = [sale("t", qty=5)]
    second_batch = [
        sale("t", qty=4, loaded=days_on(1)),
        sale("late", qty=2, time=timestamp_at("09:00"), loaded=days_on(1)),
        sale("new", qty=3, time=timestamp_at("10:01"), loaded=days_on(1)),
    ]
    for day, rows in (
        (BASE_DATE, first_batch),
        (days_on(1), first_batch + second_batch),
    ):
        raw_df = create_df(spark, "raw_sales", rows)
        incremental.merge_newer_sales(watermark_table, raw_df, **dimensions)
        incremental.merge_new_loads(load_date_table, raw_df, **dimensions, through=day)
    assert collect_sorted_rows(watermark_table.read(), "quantity") == [(3,), (5,)]
    assert collect_sorted_rows(load_date_table.read(), "quantity") == [(2,), (3,), (4,)]


def test_row_limits():
    assert [
        resolve_row_limit(requested, *TOP_PRODUCTS_LIMITS)
        for requested in (None, 0, 3, 51)
    ] == [10, 10, 3, 50]
    with pytest.raises(ValueError, match="negative"):
        resolve_row_limit(-1, *TOP_PRODUCTS_LIMITS)
