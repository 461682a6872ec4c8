"""Compare read-only queries with their SQL definitions. Jobs that write data are tested separately."""

from __future__ import annotations

import pytest

from tests.support import run_and_capture_plans, assert_matches_definition
from tillstar.cli import find_queries
from tillstar.definitions import list_definition_names
from tillstar.models.catalog import Models

QUERIES = find_queries()
READ_ONLY_QUERIES = [
    *[
        name
        for name in list_definition_names("models", "reports", "quality", "analytics")
        if name in QUERIES
    ],
    "landing_schema_inference",
]
ORDERED_QUERIES = {
    "revenue_trend",
    "revenue_by_category",
    "revenue_by_store",
    "top_products",
    "inventory_risk",
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_matches_sql_definition(spark, awkward_dir, name):
    result, plans = run_and_capture_plans(lambda: QUERIES[name](spark, awkward_dir))
    assert_matches_definition(
        result, name, awkward_dir, ordered=name in ORDERED_QUERIES
    )
    assert not [operator for operator in SLOW_OPERATORS if operator in plans]


@pytest.mark.parametrize(
    "name",
    [
        "sales_summary",
        "category_share",
        "revenue_rollup",
        "quality_report",
        "staging_loss_audit",
        "store_feed_completeness",
        "product_abc_classes",
        "product_affinity_groups",
    ],
)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert_matches_definition(QUERIES[name](spark, empty_dir), name, empty_dir)


def test_dim_date_matches_sql_definition(spark, empty_dir):
    assert_matches_definition(Models(spark, empty_dir).dim_date, "dim_date", empty_dir)
