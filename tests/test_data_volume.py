"""Check that batch jobs do not shuffle entire fact tables or incompressible keys."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import md5
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import (
    BASE_DATE,
    timestamp_at,
    count,
    days_on,
    event,
    landing_lines,
    product,
    collect_sorted_rows,
    sale,
    settings,
    write_inputs,
)
from tillstar.models.catalog import Models
from tillstar.plans import marts, queries
from tillstar.quality import audits

STRING_ROW_KEYS = {"sales_key:string", "inventory_key:string", "row_key:string"}


class Exchange(NamedTuple):
    is_broadcast: bool
    columns: set[str]
    below: str

    @property
    def is_sifted(self) -> bool:
        return "_bits" in self.below


def find_exchanges(node) -> Iterator[Exchange]:
    """Yield the exchanges in a physical plan, excluding those inside cached relations."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from find_exchanges(node.executedPlan())
    if name in ("Exchange", "BroadcastExchange"):
        columns = (
            node.schema()
            .catalogString()
            .removeprefix("struct<")
            .removesuffix(">")
            .split(",")
        )
        yield Exchange(name != "Exchange", set(columns), node.toString())
    children = node.children()
    for index in range(children.size()):
        yield from find_exchanges(children.apply(index))


@pytest.fixture
def exchanges(spark, monkeypatch) -> Iterator[list[Exchange]]:
    """Capture exchanges for each write, persist and checkpoint, with auto-broadcast off to simulate large tables."""
    captured = []

    def spy_on(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            df = self if cls is DataFrame else self._df
            captured.extend(
                find_exchanges(df.select("*")._jdf.queryExecution().executedPlan())
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrameWriter, "parquet")
    spy_on(DataFrame, "persist")
    spy_on(DataFrame, "checkpoint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield captured


def exchanges_with_columns(
    exchanges: list[Exchange], columns: set[str]
) -> list[set[str]]:
    """Return the column set of each exchange that includes any of `columns` and has no Bloom prefilter."""
    assert exchanges
    return [
        exchange.columns
        for exchange in exchanges
        if exchange.columns & columns and not exchange.is_sifted
    ]


@pytest.fixture
def shop(tmp_path) -> str:
    """Write two daily loads, where the second corrects a sale and inventory counts from the first."""
    next_day = days_on(1)
    return write_inputs(
        tmp_path / "shop",
        raw_sales=[
            sale("kept"),
            sale("fixed", qty=2),
            sale("fixed", qty=3, time=timestamp_at("11:00"), loaded=next_day),
        ],
        raw_stream_pos=[event("fixed", qty=4), event("live", qty=5, store="UNKNOWN")],
        raw_inventory=[
            count(9),
            count(7, loaded=next_day),
            count(6, sku="B"),
            count(8, sku="B", loaded=next_day),
        ],
        raw_product_master=[product("A"), product("B")],
    )


def test_restatement_shuffles_only_fact_rows_that_may_change(
    spark, tmp_path, exchanges
):
    files = {
        ("product_master", days_on(1), 1): ["A,Mint Paste,Acme,oral_care,1"],
        ("product_master", days_on(1), 2): ["B,Mint Paste,Acme,oral_care,6"],
        ("sales", days_on(1), 1): [f"beaten,S1,A,4,1,0,{days_on(1)}T10:00:00"],
        ("sales", days_on(1), 2): [f"added,S1,A,5,1,0,{days_on(1)}T10:00:00"],
    }
    input_dir = write_inputs(
        tmp_path,
        raw_sales=[sale("kept"), sale("rekeyed", "B", qty=2), sale("beaten", qty=3)],
        raw_inventory=[count(8), count(9, sku="B")],
        raw_product_master=[product("A"), product("B")],
        landing_lines=landing_lines(files),
    )
    changes = collect_sorted_rows(
        queries.corrected_file_restatement(spark, input_dir),
        "change_type",
        "old_units",
        "new_units",
    )
    assert changes == [
        ("insert", None, 5),
        ("update", 2, 2),
        ("update", 4, 3),
        ("update", 9, 9),
    ]
    assert exchanges_with_columns(exchanges, STRING_ROW_KEYS) == []


def test_mart_publishing_and_metrics_do_not_shuffle_string_keys(spark, shop, exchanges):
    report_df = queries.publish_named_marts(spark, shop, environment="narrow").filter(
        "edition = 2"
    )
    assert collect_sorted_rows(
        report_df.filter("table_name = 'sales_star_extract'"),
        "distinct_keys",
        "unit_total",
    ) == [(4, 13)]
    assert exchanges_with_columns(exchanges, STRING_ROW_KEYS) == []


def test_mart_metrics_are_exact_with_duplicate_and_null_keys(spark, shop, tmp_path):
    star_tables = Models(spark, shop).named(*marts.STAR)
    sales_df = star_tables["fct_sales"]
    null_key_df = sales_df.selectExpr("string(NULL)", *sales_df.columns[1:])
    marts.publish_marts(
        spark,
        star_tables | {"fct_sales": sales_df.union(sales_df).union(null_key_df)},
        "twice",
        str(tmp_path),
    )
    metrics_df = marts.compute_mart_metrics(spark, "twice").filter(
        "table_name = 'fct_sales'"
    )
    assert collect_sorted_rows(metrics_df, "row_count", "distinct_keys") == [(6, 2)]


def test_end_to_end_refresh_avoids_full_table_shuffles(spark, shop, exchanges):
    assert collect_sorted_rows(
        queries.end_to_end_refresh(spark, shop), "source_type", "quantity"
    ) == [("batch", 4), ("stream", 9)]
    assert (
        exchanges_with_columns(exchanges, STRING_ROW_KEYS | {"discount:double"}) == []
    )
    assert any(
        "value:string" in exchange.columns and exchange.is_sifted
        for exchange in exchanges
    )


def count_staging_shuffles(exchanges: list[Exchange]) -> int:
    """Count the shuffles that partition by transaction_id."""
    return sum(
        "transaction_id" in exchange.below.splitlines()[0] for exchange in exchanges
    )


def test_warehouse_build_and_summary_stage_each_source_once(
    spark, shop, tmp_path, exchanges
):
    queries.warehouse_build(spark, shop).write.parquet(str(tmp_path / "summary"))
    assert count_staging_shuffles(exchanges) == 2
    assert exchanges_with_columns(exchanges, STRING_ROW_KEYS) == []


def test_drift_audit_compares_binary_keys(spark, tmp_path, exchanges):
    sales = [
        sale("first"),
        sale("late", qty=2, time=timestamp_at("09:00"), loaded=days_on(1)),
    ]
    drift_df = queries.incremental_drift_audit(
        spark, write_inputs(tmp_path / "input", raw_sales=sales)
    )
    drift_df.write.parquet(str(tmp_path / "drift"))
    assert collect_sorted_rows(drift_df) == [
        (md5(b"late-A").hexdigest(), "missing", None, 5)
    ]
    assert exchanges_with_columns(exchanges, STRING_ROW_KEYS) == []


def test_reconciliation_shuffles_only_conflicting_fact_rows(spark, shop, exchanges):
    fact_df = queries.fct_sales_reconciled(spark, shop)
    assert collect_sorted_rows(fact_df, "source_type", "quantity") == [
        ("batch", 1),
        ("batch", 3),
        ("stream", 5),
    ]
    assert collect_sorted_rows(
        fact_df.filter("store_key IS NULL"), "transaction_id"
    ) == [("live",)]
    assert exchanges_with_columns(exchanges, STRING_ROW_KEYS) == []


def test_daily_cycle_avoids_full_broadcast_of_string_product_keys(
    spark, tmp_path, exchanges
):
    files = {
        ("product_master", BASE_DATE, 1): ["A,Soap,Acme,home_care,1"],
        ("inventory", BASE_DATE, 1): [f"S1,A,9,0,{BASE_DATE}"],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        queries.daily_cycle(
            spark, write_inputs(tmp_path, landing_lines=landing_lines(files))
        )
    broadcasts = [
        exchange
        for exchange in exchanges
        if exchange.is_broadcast
        and "is_current" in exchange.below
        and not exchange.is_sifted
    ]
    full_broadcast_columns = [
        exchange.columns
        for exchange in broadcasts
        if "NOT is_current" not in exchange.below
    ]
    assert full_broadcast_columns == [{"_match:string", "product_key:binary"}] * 2


def test_catch_up_runs_stage_stream_once(spark, tmp_path, exchanges):
    files = {
        ("product_master", day, 1): ["A,Soap,Acme,home_care,1"]
        for day in (BASE_DATE, days_on(1))
    }
    input_dir = write_inputs(
        tmp_path,
        landing_lines=landing_lines(files),
        raw_stream_pos=[event("t"), event("t")],
    )
    assert collect_sorted_rows(
        queries.daily_cycle(spark, input_dir).filter("model = 'fct_sales_unified'"),
        "row_count",
    ) == [(1,), (1,)]
    assert (
        count_staging_shuffles(
            [exchange for exchange in exchanges if "event_ts" in exchange.below]
        )
        == 1
    )


def test_late_sales_merge_does_not_shuffle_fact_table(spark, shop, exchanges):
    fact_df = queries.fct_sales_late_merge(spark, shop)
    assert collect_sorted_rows(fact_df, "transaction_id", "quantity", "merged_on") == [
        ("fixed", 3, days_on(1)),
        ("kept", 1, BASE_DATE),
    ]
    assert exchanges_with_columns(exchanges, STRING_ROW_KEYS) == []


def test_dashboard_builds_facts_without_shuffling_string_keys(spark, shop, exchanges):
    overview_df = queries.dashboard_refresh(spark, shop)
    assert collect_sorted_rows(
        overview_df.filter("report = 'inventory_risk'"), "label", "amount"
    ) == [("A", 7), ("B", 6)]
    assert exchanges_with_columns(exchanges, STRING_ROW_KEYS) == []


def test_dashboard_shuffles_binary_keys_instead_of_ids_and_aggregates_products_once(
    spark, shop, exchanges
):
    overview_df = queries.dashboard_refresh(spark, shop)
    assert collect_sorted_rows(
        overview_df.filter("report = 'top_products'"), "label", "amount"
    ) == [("A", 32.5)]
    assert collect_sorted_rows(
        overview_df.filter("report = 'revenue_by_category'"), "label", "amount"
    ) == [("oral_care", 32.5)]
    day_shuffle_columns, sku_shuffle_columns = exchanges_with_columns(
        exchanges, {"sales_key:binary"}
    )
    assert (
        "transaction_id:string" not in day_shuffle_columns | sku_shuffle_columns
        and "sku:string" not in day_shuffle_columns
    )
    (aggregate_columns,) = [
        exchange.columns
        for exchange in exchanges
        if "partial_sum(net_amount" in exchange.below
    ]
    assert "product_key:binary" in aggregate_columns


def test_incremental_sales_upsert_does_not_shuffle_fact_table(spark, shop, exchanges):
    assert collect_sorted_rows(
        queries.fct_sales_incremental(spark, shop), "quantity"
    ) == [(1,), (3,)]
    assert all(
        columns == {"sales_key:string"}
        for columns in exchanges_with_columns(exchanges, STRING_ROW_KEYS)
    )


@pytest.mark.parametrize("size", [3_000, 12_000])
def test_loss_audit_scales_partitions_with_row_count_and_handles_hot_key(
    spark, monkeypatch, size
):
    monkeypatch.setattr(audits, "ROWS_PER_TASK", 100)
    raw_df = spark.range(size).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 3) AS key", "id % 2 AS units"
    )
    losses_df = audits.count_staging_losses(raw_df, raw_df, ["key"])
    plan_exchanges = find_exchanges(losses_df._jdf.queryExecution().executedPlan())
    (num_partitions,) = {
        int(match[1])
        for exchange in plan_exchanges
        if (match := re.search(r"(\d+)\), REPARTITION_BY_NUM", exchange.below))
    }
    assert size / num_partitions < 120
    one_third = size // 3
    assert collect_sorted_rows(losses_df) == [
        (size, 0, one_third - 2, one_third + 1, one_third + 1)
    ]


def test_late_inventory_merge_does_not_shuffle_fact_table(spark, shop, exchanges):
    assert collect_sorted_rows(
        queries.fct_inventory_late_merge(spark, shop), "units_on_hand"
    ) == [(6,), (7,)]
    assert exchanges_with_columns(exchanges, {"store_key:string"}) == []
