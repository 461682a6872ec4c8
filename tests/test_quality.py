"""Test data quality checks on injected violations and compare approximate metrics with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from tests.support import connect_duckdb, create_df, collect_sorted_rows
from tillstar.definitions import build_definition_sql
from tillstar.quality import queries, sketches
from tillstar.quality.suite import STAR_CHECKS, Check, quality_report


def exact(input_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(statement).fetchall()


def approx_cardinality(distinct_count: int):
    return pytest.approx(distinct_count, rel=0.05, abs=2)


def test_star_schema_has_thirty_distinct_checks():
    assert (
        len({(check.model, check.column, check.kind) for check in STAR_CHECKS})
        == len(STAR_CHECKS)
        == 30
    )


def test_each_check_type_reports_its_failure_count(spark):
    fact_rows = [
        ("a", 1),
        ("a", 1),
        ("a", -1),
        ("x", -1),
        ("x", 0),
        (None, None),
        (None, 2),
        ("", 2),
    ]
    models = {
        "fact": create_df(spark, "key string, amount int", fact_rows),
        "parent": create_df(
            spark, "key string", [("a",), ("a",), ("unused",), (None,)]
        ),
        "empty": create_df(spark, "key string", []),
    }
    expected = {
        Check("fact", "key", "unique"): 2,
        Check("fact", "key", "not_null"): 2,
        Check("fact", "key", "relationships", parent="parent"): 3,
        Check("fact", "key", "accepted_values", accepted=("a",)): 2,
        Check("fact", "amount", "non_negative"): 2,
        Check("empty", "key", "relationships", parent="parent"): 0,
    }
    assert collect_sorted_rows(quality_report(models, list(expected))) == sorted(
        (check.model, check.column, check.kind, failures, not failures)
        for check, failures in expected.items()
    )


def test_row_is_counted_in_every_check_it_fails(spark):
    fact_df = create_df(
        spark,
        "key string, amount int",
        [(None, -1), (None, -1), (None, None), ("0,1", -1), ("0,1", 1)],
    )
    expected = {
        Check("fact", "key", "not_null"): 3,
        Check("fact", "amount", "not_null"): 1,
        Check("fact", "amount", "non_negative"): 3,
        Check("fact", "key", "unique"): 1,
    }
    report_df = quality_report({"fact": fact_df}, list(expected))
    assert collect_sorted_rows(
        report_df, "column_name", "check_name", "failures"
    ) == sorted(
        (check.column, check.kind, failures) for check, failures in expected.items()
    )


def test_raw_profile(spark, awkward_dir):
    profile = queries.approx_raw_profile(spark, awkward_dir).collect()
    assert len(profile) == 26
    for table, column, *metrics in profile:
        statement = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        ((row_count, null_count, distinct_count),) = exact(awkward_dir, statement)
        assert metrics == [row_count, null_count, approx_cardinality(distinct_count)]


def test_distinct_rollup(spark, awkward_dir):
    statement = f"""
        SELECT ['store_week', 'store', 'week', 'total'][grouping(store_id, week) + 1], store_id, week,
               count(*), count(DISTINCT transaction_id), count(DISTINCT sku)
        FROM (SELECT *, date_trunc('week', sold_at)::DATE AS week
              FROM (FROM ({build_definition_sql("clean_sales")}) UNION ALL BY NAME FROM ({build_definition_sql("clean_pos")})))
        WHERE store_id IS NOT NULL AND year(sold_at) BETWEEN 2024 AND 2027
        GROUP BY CUBE (store_id, week)"""
    expected = {
        row[:3]: (row[3], approx_cardinality(row[4]), approx_cardinality(row[5]))
        for row in exact(awkward_dir, statement)
    }
    estimates = queries.approx_distinct_rollup(spark, awkward_dir).collect()
    assert len(estimates) == len(expected)
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_order_value_quantiles(spark, awkward_dir):
    statement = f"""
        SELECT source_type, store_id, list(net_amount ORDER BY net_amount)
        FROM ({build_definition_sql("sales_measures")}) WHERE net_amount IS NOT NULL GROUP BY ALL"""
    groups = {
        (source, store): amounts
        for source, store, amounts in exact(awkward_dir, statement)
    }
    for source, store, row_count, *quantiles in queries.approx_order_value_quantiles(
        spark, awkward_dir
    ).collect():
        amounts = [float(amount) for amount in groups.pop((source, store))]
        rank_tolerance = 0.002 * row_count + 1
        assert row_count == len(amounts)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * row_count
                <= max_rank + rank_tolerance
            )
    assert not groups


def test_frequent_skus(spark, awkward_dir):
    event_counts = dict(
        exact(
            awkward_dir,
            f"SELECT sku, count(*) FROM ({build_definition_sql('clean_pos')}) GROUP BY sku",
        )
    )
    total = sum(event_counts.values())
    actual = queries.approx_frequent_skus(spark, awkward_dir).collect()
    assert {row.sku for row in actual} >= {
        sku for sku in event_counts if event_counts[sku] >= 0.002 * total
    }
    for sku, estimate, total_events in actual:
        assert event_counts[sku] >= 0.001 * total
        assert (estimate, total_events) == (
            pytest.approx(event_counts[sku], abs=0.0005 * total),
            total,
        )


def test_partition_sketches_are_merged_in_two_levels(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    skewed_sku_expr = "string(if(id % 3 = 0, 0, id)) AS sku"
    df = spark.range(0, 90_000, 1, 8).selectExpr(skewed_sku_expr, "nullif(id, 7) AS id")
    assert collect_sorted_rows(sketches.profile_columns(df)) == [
        ("id", 90_000, 1, approx_cardinality(89_999)),
        ("sku", 90_000, 0, approx_cardinality(60_001)),
    ]
    frequent_df = sketches.frequent_values(df, col("sku"), min_share=0.0015)
    assert collect_sorted_rows(frequent_df) == [
        ("0", pytest.approx(30_000, abs=45), 90_000)
    ]


def test_approx_queries_on_empty_tables(spark, empty_dir):
    assert queries.approx_frequent_skus(spark, empty_dir).collect() == []
    assert {
        row[2:] for row in queries.approx_raw_profile(spark, empty_dir).collect()
    } == {(0, 0, 0)}
