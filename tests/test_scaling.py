"""Query plan requirements for large and skewed tables, tested with scaled-down thresholds."""

from __future__ import annotations

import pytest

from tests.support import (
    BASE_DATE,
    assert_matches_definition,
    get_physical_plan,
    settings,
)
from tillstar.analytics.queries import sell_through_weekly, store_performance_index
from tillstar.models import facts, queries
from tillstar.models.catalog import Models
from tillstar.operators.itemsets import frequent_itemsets
from tillstar.operators.joins import fits_broadcast
from tillstar.quality.queries import price_outliers
from tillstar.reports.queries import category_share, revenue_rollup, top_products
from tillstar.session import configure

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df) -> str:
    """Execute the query and return its final physical plan, excluding AQE's initial plans."""
    df.collect()
    lines, skip_depth = [], None
    for line in get_physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        lines.append(line)
    return "\n".join(lines)


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Write skewed inputs where one SKU has a third of the sales and one store has another third."""
    data_dir = tmp_path_factory.mktemp("skewed")
    sales = spark.range(0, 30_000, 1, 4).selectExpr(
        "md5(string(id)) AS transaction_id",
        "concat('S', if(id % 3 = 1, 0, id % 499)) AS store_id",
        "concat('K', if(id % 3 = 0, 0, id % 997)) AS sku",
        "1L AS qty",
        "2.5D AS unit_price",
        "0D AS discount",
        f"timestamp'{BASE_DATE}' AS sold_at",
        f"date'{BASE_DATE}' AS load_date",
    )
    sales.write.parquet(f"{data_dir}/raw_sales.parquet")
    sales.select("sku", "load_date").distinct().write.parquet(
        f"{data_dir}/raw_product_master.parquet"
    )
    sales.select("store_id", "sku", "load_date").write.parquet(
        f"{data_dir}/raw_inventory.parquet"
    )
    return str(data_dir)


def store_lookup(spark, folder):
    models = Models(spark, folder)
    return facts.lookup_store(models.stg_sales, models.dim_store)


@pytest.mark.parametrize(
    "query",
    [queries.fct_sales, queries.sales_product_as_of, store_lookup, price_outliers],
)
def test_uses_skew_join_when_broadcast_is_disabled(spark, skewed_dir, query):
    with settings(spark, NO_BROADCAST_CONF):
        assert "skew=true" in get_executed_plan(query(spark, skewed_dir))


def test_staging_pushes_down_filters_and_deduplicates_before_shuffle(spark, sample_dir):
    after_shuffle, before_shuffle = get_physical_plan(
        queries.stg_sales(spark, sample_dir)
    ).split("Exchange")
    assert "WindowGroupLimit" in after_shuffle and "WindowGroupLimit" in before_shuffle
    assert (
        "PushedFilters: [IsNotNull(transaction_id), IsNotNull(sku)]" in before_shuffle
    )
    assert "load_date" not in before_shuffle


@pytest.mark.parametrize(
    "query", [queries.fct_sales_unified, category_share, revenue_rollup, price_outliers]
)
def test_query_branches_share_single_sales_scan(spark, sample_dir, query):
    scans = [
        line
        for line in get_executed_plan(query(spark, sample_dir)).splitlines()
        if "FileScan" in line
    ]
    assert sum("raw_sales" in scan for scan in scans) == 1


def test_weekly_sell_through_shuffles_inventory_once(spark, sample_dir):
    assert (
        get_physical_plan(sell_through_weekly(spark, sample_dir)).count(
            "Exchange hashpartitioning(store_id"
        )
        == 1
    )


def test_top_products_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(top_products(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_frequent_itemsets_avoids_quadratic_cost_on_large_baskets(spark):
    large_baskets = spark.range(60_000).selectExpr(
        "-1 - id % 2 AS basket", "id DIV 2 AS item"
    )
    singleton_baskets = spark.range(30_000).selectExpr("id AS basket", "id AS item")
    pair_basket = spark.range(2).selectExpr("-3L AS basket", "id AS item")
    itemsets = frequent_itemsets(
        large_baskets.union(singleton_baskets).union(pair_basket),
        min_count=3,
        max_size=2,
    )
    assert [tuple(row) for row in itemsets.filter("size(items) = 2").collect()] == [
        ([0, 1], 3)
    ]


@pytest.mark.parametrize(
    "limit, fits", [("10MB", True), ("10485760b", True), ("1k", False), ("-1", False)]
)
def test_fits_broadcast_compares_measured_size_to_threshold(spark, limit, fits):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert fits_broadcast(spark.range(100), "id") is fits


def test_store_performance_index_is_unchanged_without_broadcast(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        indexes = store_performance_index(spark, awkward_dir)
    assert_matches_definition(indexes, "store_performance_index", awkward_dir)


def test_configure_preserves_cluster_settings(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "16m"}):
        assert configure(spark).conf.get("spark.sql.files.openCostInBytes") == "16m"
