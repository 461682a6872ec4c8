"""Daily pipeline for a warehouse whose raw tables retain only the latest file.

The product history and the batch sales fact are updated incrementally. The other models are rebuilt from the
day's files, and all are validated. A run log records each table's size and quality metrics after each run.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.functions.money import MONEY_TYPE
from tillstar.models.catalog import Models
from tillstar.operators.frames import (
    prepend_literals,
    literal_rows,
    union_by_name,
    sum_columns,
)
from tillstar.operators.joins import skew_join
from tillstar.operators.sieve import bloom_prefilter
from tillstar.plans.build import FACTS, Warehouse, build_warehouse
from tillstar.plans.loads import load_day
from tillstar.schemas import FEEDS, SALES
from tillstar.session import cached
from tillstar.sources.landing import Landing
from tillstar.sources.loader import FeedTables
from tillstar.sources.table import Table

LOGGED_TABLES = (
    *(feed.table for feed in FEEDS.values()),
    "dim_product",
    "dim_store",
    *FACTS,
)

_LOG_COLUMNS = {
    "run_day": "date",
    "model": "string",
    "row_count": "bigint",
    "net_total": MONEY_TYPE,
    "outdated_rows": "bigint",
    "failures": "bigint",
}


def run_log(warehouse: Warehouse) -> Table:
    """Return the run log table.

    For each run and table, it records the row count, net amount, number of rows referencing a closed
    product version, and quality check failures.
    """
    return Table(
        warehouse.spark, f"{warehouse.folder}/run_log", "run_day", _LOG_COLUMNS
    )


def _compute_run_metrics(warehouse: Warehouse, quality_report: DataFrame) -> DataFrame:
    tables = warehouse.read(
        *[name for name in LOGGED_TABLES if warehouse.table(name).exists()]
    )
    all_rows = union_by_name(
        prepend_literals(df, model=name) for name, df in tables.items()
    )
    closed_keys = tables["dim_product"].filter("NOT is_current").select("product_key")
    product_refs = all_rows.filter("product_key IS NOT NULL").select(
        "model", "product_key"
    )
    outdated_refs = skew_join(
        bloom_prefilter(product_refs, closed_keys),
        closed_keys,
        ["product_key"],
        "left_semi",
    )
    metric_dfs = [
        literal_rows(
            warehouse.spark, [{"model": name} for name in LOGGED_TABLES], "model string"
        ),
        all_rows.selectExpr("model", "1 AS row_count", "net_amount AS net_total"),
        outdated_refs.selectExpr("model", "1 AS outdated_rows"),
        quality_report.filter(col("model").isin(*LOGGED_TABLES)),
    ]
    count_cols = ["row_count", "outdated_rows", "failures"]
    return (
        union_by_name(metric_dfs)
        .groupBy("model")
        .agg(*sum_columns(*count_cols, "net_total"))
        .fillna(0, count_cols)
    )


def run_day(landing: Landing, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Load one day's CSV files, build and validate the marts, and return the quality report.

    A feed with no file keeps its existing rows, and failed checks do not abort the run. The log is written
    last and rerunning the latest day is idempotent, so an interrupted run can simply be restarted.
    """
    spark = warehouse.spark
    log_table = run_log(warehouse)
    if run_date < max(log_table.days(), default=run_date):
        raise ValueError(f"the warehouse has already run a day after {run_date}")
    if not load_day(landing, warehouse.folder, run_date):
        sales_tables = FeedTables(spark, warehouse.folder, SALES)
        sales_tables.adopt(sales_tables.raw.read([]))
    report = build_warehouse(
        Models(spark, warehouse.folder), warehouse, incremental=True
    )
    log_table.replace_days(
        [run_date],
        prepend_literals(_compute_run_metrics(warehouse, report), run_day=run_date),
    )
    return report


def run_pending_days(
    landing: Landing, warehouse: Warehouse, run_dates: Iterable[date]
) -> None:
    """Run the pipeline for each of `run_dates` after the last completed run, in chronological order.

    The staged stream events are cached and reused across runs as long as no new events arrive.
    """
    last_run_date = max(run_log(warehouse).days(), default=date.min)
    pending_dates = sorted(
        run_date for run_date in run_dates if run_date > last_run_date
    )
    cache_events = len(pending_dates) > 1 and warehouse.table("raw_stream_pos").exists()
    with (
        cached(Models(warehouse.spark, warehouse.folder).latest_events)
        if cache_events
        else nullcontext()
    ):
        for run_date in pending_dates:
            run_day(landing, warehouse, run_date)
