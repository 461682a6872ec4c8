"""Check that each ML model outperforms a baseline on held-out data, with no leakage into training."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from tests.support import (
    timestamp_at,
    count,
    connect_duckdb,
    days_on,
    create_df,
    in_order,
    product,
    collect_sorted_rows,
    sale,
    write_inputs,
)
from tillstar.definitions import build_definition_sql
from tillstar.learning import assortment, categories, forecast, queries, stockouts
from tillstar.learning.clustering import assign_clusters
from tillstar.models.catalog import Models
from tillstar.schemas import ACCEPTED_CATEGORIES
from tillstar.sources.table import Table

# One week before the last load date in the sample data.
CUTOFF = date(2026, 3, 29)


def query_sql_definition(input_dir: str, name: str, columns: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({build_definition_sql(name)})"
        ).fetchall()


def daily_units(input_dir: str) -> dict[tuple, int]:
    rows = query_sql_definition(
        input_dir, "daily_store_sku_sales", "store_id, sku, sale_date, units"
    )
    return {(store, sku, (day - CUTOFF).days): units for store, sku, day, units in rows}


def read_stored_scores(spark, scores_dir) -> dict[str, float]:
    return dict(
        collect_sorted_rows(Table(spark, str(scores_dir)).read(), "metric", "value")
    )


def test_forecast_beats_both_baselines(spark, awkward_dir, tmp_path):
    rows = queries.demand_forecast(spark, awkward_dir, str(tmp_path)).collect()
    units = defaultdict(int, daily_units(awkward_dir))
    train_pairs = {(store, sku) for store, sku, day_offset in units if day_offset <= 0}
    assert in_order(
        (*row[:2], (row.forecast_date - CUTOFF).days, *row[3:5]) for row in rows
    ) == in_order(
        (
            store,
            sku,
            horizon,
            units[store, sku, horizon],
            units[store, sku, horizon - 7],
        )
        for store, sku in train_pairs
        for horizon in range(1, 8)
    )
    actual, naive, predicted = np.array([row[3:] for row in rows], dtype=float).T
    model_rmse, naive_rmse, zero_rmse = (
        np.sqrt(np.mean((actual - prediction) ** 2))
        for prediction in (predicted, naive, 0)
    )
    assert predicted.min() >= 0
    assert model_rmse <= min(0.9 * naive_rmse, 0.95 * zero_rmse)
    assert read_stored_scores(spark, tmp_path)["model_rmse"] == pytest.approx(
        model_rmse
    )


def test_forecast_has_no_leakage_from_test_week(spark, sample_dir):
    daily_sales_df = Models(spark, sample_dir).daily_store_sku_sales
    with_future, without_future = (
        collect_sorted_rows(forecast.forecast_week(df, CUTOFF).drop("actual_units"))
        for df in (daily_sales_df, daily_sales_df.filter(col("sale_date") <= CUTOFF))
    )
    assert with_future == without_future


def test_forecast_scales_linearly_with_quantities(spark, sample_dir):
    daily_sales_df = Models(spark, sample_dir).daily_store_sku_sales
    unscaled_df, scaled_df = (
        forecast.forecast_week(
            daily_sales_df.withColumn("units", daily_sales_df.units * n), CUTOFF
        )
        for n in (1, 24)
    )
    expected = [24 * row[-1] for row in collect_sorted_rows(unscaled_df)]
    assert [row[-1] for row in collect_sorted_rows(scaled_df)] == pytest.approx(
        expected, abs=1e-4
    )
    errors = forecast.forecast_errors(scaled_df)
    assert errors["model_rmse"] <= min(
        0.9 * errors["naive_rmse"], 0.95 * errors["zero_rmse"]
    )


def test_stockout_risk_treats_large_drops_as_demand_and_ignores_sentinel_values(
    spark, sample_dir
):
    stock_fn_by_sku = {
        "FAST": lambda days_ago: 9000 + 6000 * days_ago,
        "IDLE": lambda days_ago: 99999 if days_ago % 7 == 3 else 9000,
    }
    extra_rows = [
        count(stock_fn_by_sku[sku](days_ago), CUTOFF - timedelta(days_ago), sku=sku)
        for sku in stock_fn_by_sku
        for days_ago in range(14)
    ]
    inventory_df = Models(spark, sample_dir).clean_inventory.union(
        create_df(spark, "raw_inventory", extra_rows).drop("load_date")
    )
    rows = stockouts.predict_stockouts(inventory_df, CUTOFF).collect()
    risk_by_sku = {row.sku: row.risk for row in rows}
    assert (
        risk_by_sku["IDLE"]
        < np.median([row.risk for row in rows])
        < risk_by_sku["FAST"]
    )


def test_stockout_risk_ranks_actual_stockouts_higher(spark, awkward_dir, tmp_path):
    rows = queries.stockout_prediction(spark, awkward_dir, str(tmp_path)).collect()
    stock_at_cutoff = {}
    future_stock = defaultdict(list)
    for store, sku, units, _, day in query_sql_definition(
        awkward_dir, "usable_counts", "*"
    ):
        if day == CUTOFF and units > 0:
            stock_at_cutoff[store, sku] = units
        elif 1 <= (day - CUTOFF).days <= 7:
            future_stock[store, sku].append(units)
    expected = [
        (*key, units, min(future_stock[key]) <= 0)
        for key, units in stock_at_cutoff.items()
        if future_stock[key]
    ]
    assert in_order(row[:4] for row in rows) == in_order(expected)

    positive_scores, negative_scores = (
        [row.risk for row in rows if row.ran_out is label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert all(0 <= row.risk <= 1 for row in rows)
    assert auc >= 0.85
    assert read_stored_scores(spark, tmp_path)["auc"] == pytest.approx(auc, abs=0.01)


def test_stockout_risk_ignores_inventory_after_cutoff(spark, sample_dir):
    inventory_df = Models(spark, sample_dir).clean_inventory
    with_future, without_future = (
        {row[:2]: row.risk for row in stockouts.predict_stockouts(df, CUTOFF).collect()}
        for df in (inventory_df, inventory_df.filter(col("snapshot_date") <= CUTOFF))
    )
    assert without_future and with_future == pytest.approx(without_future)


def test_category_suggestions_meet_holdout_accuracy_threshold(
    spark, awkward_dir, tmp_path
):
    rows = queries.category_suggestion(spark, awkward_dir, str(tmp_path)).collect()
    versions = query_sql_definition(
        awkward_dir, "dim_product", "sku, category, is_current"
    )
    assert in_order(row[:2] for row in rows) == in_order(
        row[:2] for row in versions if row[2]
    )
    for sku, category, split_name, suggestion in rows:
        expected_split = (
            "test" if hashlib.md5(sku.encode()).hexdigest()[0] in "012" else "train"
        )
        assert split_name == (
            expected_split if category in ACCEPTED_CATEGORIES else "unlabelled"
        )
        assert suggestion in ACCEPTED_CATEGORIES
    accuracy = np.mean(
        [
            row.category == row.suggested_category
            for row in rows
            if row.split_name == "test"
        ]
    )
    assert accuracy >= 0.7
    assert read_stored_scores(spark, tmp_path)["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize(
    "category, suggestion", [("toys", None), ("home_care", "home_care")]
)
def test_category_suggestions_with_zero_or_one_class(spark, category, suggestion):
    rows = [
        product("A", name=None, brand=None, category=category),
        product("B", category=None),
    ]
    suggestions_df = categories.suggest_categories(
        create_df(spark, "raw_product_master", rows)
    )
    assert (
        collect_sorted_rows(suggestions_df, "suggested_category") == [(suggestion,)] * 2
    )


def test_store_segments_explain_at_least_half_of_variance(spark, sample_dir):
    rows = queries.store_segments(spark, sample_dir).collect()
    feature_predicates = [f"category = '{name}'" for name in ACCEPTED_CATEGORIES]
    feature_predicates += ["isodow(sold_at) > 5", "hour(sold_at) >= 17"]
    statement = f"""
        SELECT store_id, [{", ".join(f"count(*) FILTER ({predicate}) / count(*)" for predicate in feature_predicates)}]
        FROM ({build_definition_sql("stg_sales")})
        LEFT JOIN (FROM ({build_definition_sql("dim_product")}) WHERE is_current) USING (sku)
        WHERE store_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY store_id HAVING count(*) >= 30"""
    with connect_duckdb(sample_dir) as connection:
        assert {row.store_id: list(row[1:6]) for row in rows} == dict(
            connection.sql(statement).fetchall()
        )

    def compute_sum_of_squares(stores) -> float:
        return len(stores) * np.var([row[1:6] for row in stores], axis=0).sum()

    assert {row.segment for row in rows} == {0, 1, 2, 3}
    assert (
        sum(
            compute_sum_of_squares([row for row in rows if row.segment == n])
            for n in range(4)
        )
        <= compute_sum_of_squares(rows) / 2
    )


@pytest.mark.parametrize("points", [[0.5] * 3, [0.0] * 50 + [0.001, 0.002, 9.0]])
def test_clustering_assigns_one_cluster_per_distinct_point(spark, points):
    points_df = create_df(spark, "x double", [(x,) for x in points])
    assignments = set(
        collect_sorted_rows(assign_clusters(points_df, array("x"), 4, "cluster"))
    )
    assert sorted(assignments) == [
        (x, cluster_id) for cluster_id, x in enumerate(sorted(set(points)))
    ]


def test_recommendations_beat_random_baseline_on_held_out_products(spark, sample_dir):
    totals = defaultdict(int)
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    for (store, sku, _), units in daily_units(sample_dir).items():
        totals[store, sku] += units
    for store, sku in (pair for pair, units in totals.items() if units > 0):
        is_holdout = hashlib.md5(f"{store}-{sku}".encode()).hexdigest()[0] in "01"
        (holdout_skus if is_holdout else train_skus)[store].add(sku)
    catalogue = set().union(*train_skus.values())

    rows = queries.assortment_recommendations(spark, sample_dir).collect()
    expected_random_hits = 0
    for store, store_skus in train_skus.items():
        candidates = catalogue - store_skus
        recommendations = sorted(
            (row for row in rows if row.store_id == store),
            key=lambda row: (-row.score, row.sku),
        )
        assert [row.product_rank for row in recommendations] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.sku for row in recommendations} & candidates) == len(
            recommendations
        )
        assert all(
            row.is_hit == (row.sku in holdout_skus[store]) for row in recommendations
        )
        expected_random_hits += (
            len(recommendations)
            * len(holdout_skus[store] & candidates)
            / max(len(candidates), 1)
        )
    assert sum(row.is_hit for row in rows) >= 1.5 * expected_random_hits


def test_recommends_remaining_skus_for_store_with_nearly_full_catalogue(spark):
    pairs = [
        *[("wide", f"K{index:04}") for index in range(2500)],
        ("narrow", "Y"),
        ("narrow", "Z"),
    ]
    recommendations_df = assortment.recommend(
        create_df(spark, "store_id string, sku string", pairs)
    )
    assert collect_sorted_rows(
        recommendations_df.filter("store_id = 'wide'"), "product_rank", "sku"
    ) == [(1, "Y"), (2, "Z")]


def test_phantom_stock_detection_excludes_other_causes_of_zero_sales(spark, tmp_path):
    # Map each (store, SKU) to its days with sales and a function returning its stock on a given day.
    scenarios = {
        ("S1", "STEADY"): (range(30), lambda day: 50),
        ("S1", "PHANTOM"): (range(20), lambda day: 50),
        ("S1", "SOLD-OUT"): (range(20), lambda day: 20 - day),
        ("S1", "SLOW"): (range(0, 21, 10), lambda day: 50),
        ("S1", "UNRECORDED"): (range(20), lambda day: 50 - day),
        ("closed", "STEADY"): (range(20), lambda day: 50),
    }
    sales, inventory = [], []
    for (store, sku), (sale_days, stock_fn) in scenarios.items():
        sales += [
            sale(
                f"{store}-{day}",
                sku,
                store=store,
                time=timestamp_at("10:00", days_on(day)),
            )
            for day in sale_days
        ]
        inventory += [
            count(stock_fn(day), days_on(day), store=store, sku=sku)
            for day in range(30)
        ]
    input_dir = write_inputs(tmp_path, raw_sales=sales, raw_inventory=inventory)
    flagged_df = queries.phantom_stock_detection(spark, input_dir)
    assert collect_sorted_rows(flagged_df, "store_id", "sku", "silent_days") == [
        ("S1", "PHANTOM", 10)
    ]
