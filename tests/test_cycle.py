"""Tests for the daily run, its data quality violations, and publishing marts to the catalog."""

from __future__ import annotations

from decimal import Decimal
from urllib.parse import unquote

import pytest

from tests.support import (
    BASE_DATE,
    assert_matches_definition,
    crash_before_commit,
    connect_duckdb,
    days_on,
    in_order,
    landing_lines,
    collect_sorted_rows,
    sale,
    write_inputs,
)
from tillstar.definitions import build_definition_sql
from tillstar.models.catalog import Models
from tillstar.plans import cycle, marts, queries
from tillstar.plans.build import Warehouse
from tillstar.quality.suite import ROW_KEYS, STAR_CHECKS
from tillstar.schemas import FEEDS
from tillstar.sources.landing import Landing

REBUILT_MODELS = (
    "dim_date",
    "dim_product",
    "dim_store",
    "fct_inventory",
    "fct_sales_unified",
)
VIOLATION_PREDICATES = {
    "unique": "{column} IN (SELECT {column} FROM stored_{model} GROUP BY 1 HAVING count(*) > 1)",
    "not_null": "{column} IS NULL",
    "relationships": "{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM stored_{parent})",
    "accepted_values": "{column} NOT IN {accepted}",
    "non_negative": "{column} < 0",
}


def run_day_in_sql(sql, day) -> None:
    """Update the `stored_*` tables to their expected state after the run for `day`."""
    for feed in FEEDS.values():
        loaded_rows_sql = f"SELECT {feed.header}, load_date FROM loaded WHERE feed = '{feed.name}' AND load_date <= '{day}'"
        latest_date_sql = f"SELECT max(file_date) FROM landing_lines WHERE feed = '{feed.name}' AND file_date <= '{day}'"
        sql(
            f"CREATE OR REPLACE TABLE stored_{feed.table} AS {loaded_rows_sql} AND load_date = ({latest_date_sql})"
        )
        sql(
            f"CREATE OR REPLACE VIEW {feed.table} AS {loaded_rows_sql if 'product' in feed.name else f'FROM stored_{feed.table}'}"
        )
    for name in REBUILT_MODELS:
        sql(f"CREATE OR REPLACE TABLE stored_{name} AS {build_definition_sql(name)}")
    sql(f"CREATE OR REPLACE TABLE newer AS {build_definition_sql('fct_sales')}")
    sql("CREATE TABLE IF NOT EXISTS stored_fct_sales AS FROM newer LIMIT 0")
    watermark_sql = "(SELECT max(sold_at) FROM stored_fct_sales)"
    sql(
        f"DELETE FROM newer WHERE {watermark_sql} IS NOT NULL AND (sold_at > {watermark_sql}) IS NOT TRUE"
    )
    sql("DELETE FROM stored_fct_sales WHERE sales_key IN (SELECT sales_key FROM newer)")
    sql("INSERT INTO stored_fct_sales FROM newer")


def find_violations_in_sql(sql) -> list[tuple]:
    return [
        (check.model, check.column, check.kind, *row)
        for check in STAR_CHECKS
        for row in sql(
            f"SELECT {ROW_KEYS[check.model]}, {check.column}::VARCHAR FROM stored_{check.model} "
            f"WHERE {VIOLATION_PREDICATES[check.kind].format(**vars(check))}"
        ).fetchall()
    ]


def build_log_entry_in_sql(sql, model: str, violations: list[tuple]) -> tuple:
    columns = sql(f"FROM stored_{model}").columns
    net_amount_sql = "sum(net_amount)" if "net_amount" in columns else "NULL"
    expired_product_filter = "product_key IN (SELECT product_key FROM stored_dim_product WHERE NOT is_current)"
    stale_count_sql = (
        f"count(*) FILTER ({expired_product_filter})"
        if "product_key" in columns
        else "0"
    )
    model_violations = [row for row in violations if row[0] == model]
    value_violations = [
        (column, kind, value)
        for _, column, kind, _, value in model_violations
        if kind in ("unique", "accepted_values")
    ]
    failure_count = (
        len(model_violations) - len(value_violations) + len(set(value_violations))
    )
    return (
        model,
        *sql(
            f"SELECT count(*), {net_amount_sql}, {stale_count_sql} FROM stored_{model}"
        ).fetchall()[0],
        failure_count,
    )


def test_daily_run_log_and_violations_match_sql_reference(spark, awkward_dir, tmp_path):
    with connect_duckdb(awkward_dir) as connection:
        sql, expected_log = connection.sql, []
        sql(f"CREATE TABLE loaded AS {build_definition_sql('loaded_lines')}")
        for (day,) in sql(
            "SELECT DISTINCT file_date FROM landing_lines ORDER BY 1"
        ).fetchall():
            run_day_in_sql(sql, day)
            violations = find_violations_in_sql(sql)
            expected_log += [
                (day, *build_log_entry_in_sql(sql, model, violations))
                for model in cycle.LOGGED_TABLES
            ]
    assert collect_sorted_rows(
        queries.daily_cycle(spark, awkward_dir, str(tmp_path))
    ) == in_order(expected_log)
    assert collect_sorted_rows(
        queries.stored_check_failures(spark, awkward_dir, str(tmp_path))
    ) == in_order(violations)


def test_interrupted_run_resumes_and_reports_violations_for_earlier_sale(
    spark, tmp_path
):
    files = {
        ("sales", BASE_DATE, 1): [f"old,CLOSED,A,1,0,0.000000001,{BASE_DATE}T10:00:00"],
        ("product_master", BASE_DATE, 1): ["A,Soap,Acme,home_care,1"],
        ("sales", days_on(1), 1): [f"new,S1,A,2,2.5,0,{days_on(1)}T10:00:00"],
        ("product_master", days_on(1), 1): ["A,Soap,Acme,home_care,6"],
    }
    input_dir = write_inputs(tmp_path / "input", landing_lines=landing_lines(files))
    output_dir = str(tmp_path / "output")
    with crash_before_commit("run_log", version=2):
        queries.daily_cycle(spark, input_dir, output_dir)
    assert collect_sorted_rows(
        queries.daily_cycle(spark, input_dir, output_dir)
        .filter("model = 'fct_sales'")
        .drop("model")
    ) == [
        (BASE_DATE, 1, Decimal("-1e-9"), 0, 1),
        (days_on(1), 2, Decimal("4.999999999"), 1, 2),
    ]
    failures = collect_sorted_rows(
        queries.stored_check_failures(spark, input_dir, output_dir),
        "column_name",
        "check_name",
        "bad_value",
    )
    assert [row[:2] for row in failures] == [
        ("net_amount", "non_negative"),
        ("store_key", "relationships"),
    ]
    assert failures[0][2] == "-0.000000001"
    with pytest.raises(ValueError, match="already run"):
        cycle.run_day(
            Landing(spark, f"{output_dir}/landing"),
            Warehouse(spark, output_dir),
            BASE_DATE,
        )


def test_no_input_files_produces_empty_results(spark, empty_dir):
    assert queries.daily_cycle(spark, empty_dir).isEmpty()
    assert queries.stored_check_failures(spark, empty_dir).isEmpty()


def test_published_marts_expose_only_latest_edition_in_sql(
    spark, awkward_dir, tmp_path
):
    report = queries.publish_named_marts(
        spark, awkward_dir, str(tmp_path / "o'clock marts")
    ).collect()
    row_counts = {(row.edition, row.table_name): row.row_count for row in report}
    assert 0 < row_counts[1, "fct_sales"] < row_counts[2, "fct_sales"]
    for name in marts.MARTS:
        published_df = spark.sql(f"SELECT * FROM dev_marts.{name}")
        assert_matches_definition(published_df, name, awkward_dir)
        (mart_dir,) = {
            unquote(file).rpartition("/")[0] for file in published_df.inputFiles()
        }
        assert spark.read.parquet(mart_dir).count() == row_counts[2, name]


def test_failed_publish_preserves_previous_edition(spark, tmp_path):
    star_tables = Models(
        spark, write_inputs(tmp_path / "input", raw_sales=[sale("t")])
    ).named(*marts.STAR)
    marts.publish_marts(spark, star_tables, "test", str(tmp_path / "marts"))
    failing_overrides = {
        "fct_sales": star_tables["fct_sales"].limit(0),
        "dim_store": star_tables["dim_store"].filter("int(store_id) > 0"),
    }
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        marts.publish_marts(
            spark, star_tables | failing_overrides, "test", str(tmp_path / "marts")
        )
    assert collect_sorted_rows(
        spark.sql("SELECT quantity FROM test_marts.fct_sales")
    ) == [(1,)]
