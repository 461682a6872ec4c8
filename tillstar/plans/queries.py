"""Batch job entry points. Each runs on the tables in `data_dir` and returns its output as a DataFrame.

All data is written under `output`, which defaults to a new folder in the shared checkpoint directory.
Reusing the `output` of an earlier call reruns the job against the same tables.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.functions.days import CALENDAR_START
from tillstar.models import dimensions, facts
from tillstar.models.catalog import Models
from tillstar.operators.frames import prepend_literals, union_by_name
from tillstar.operators.history import history_as_of, label_changes
from tillstar.plans import build, cycle, incremental, loads, marts, publish, refresh
from tillstar.plans.restatement import RestatedFacts
from tillstar.quality.audits import find_fact_drift
from tillstar.schemas import FEEDS, PRODUCT_MASTER, SALES, Feed
from tillstar.session import (
    cached,
    reliable_checkpoint,
    new_scratch_path,
    run_concurrently,
)
from tillstar.sources import validation
from tillstar.sources.landing import Landing
from tillstar.sources.loader import FeedTables
from tillstar.sources.raw import latest_load_date, parquet_path, scan_raw
from tillstar.sources.table import Table, distinct_days
from tillstar.streaming import ingest

# The incremental jobs run this many days before the latest load: a backfill, then two updates.
RUN_DAY_OFFSETS = (7, 1, 0)


def _deliver(lines: DataFrame, output: str) -> Landing:
    landing = Landing(lines.sparkSession, f"{output}/landing")
    landing.write_lines(lines)
    return landing


def _get_run_dates(raw: DataFrame) -> list[date]:
    latest_date = latest_load_date(raw) or CALENDAR_START
    return [latest_date - timedelta(days=offset) for offset in RUN_DAY_OFFSETS]


def daily_batch_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Overwrite the raw tables with one day's CSV files (default: the latest), and return the loaded rows."""
    output = output or new_scratch_path(spark, "daily-ingest")
    lines = scan_raw(spark, data_dir, "landing_lines")
    run_day = run_day or lines.agg(F.max("file_date")).first()[0] or CALENDAR_START
    landing = _deliver(lines.filter(col("file_date") == run_day), output)
    loaded_feeds = loads.load_day(landing, output, run_day)
    df = union_by_name(
        prepend_literals(
            FeedTables(spark, output, feed).raw.read(
                None if feed in loaded_feeds else []
            ),
            feed=feed.name,
        )
        for feed in FEEDS.values()
    )
    return df.select(*dict.fromkeys(["feed", "load_date", *df.columns]))


def raw_partition_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the date partition of each pending sales file, and return the raw sales history."""
    output = output or new_scratch_path(spark, "partition-load")
    tables = FeedTables(spark, output, SALES)
    lines = scan_raw(spark, data_dir, "landing_lines").filter(col("feed") == SALES.name)
    history = scan_raw(spark, data_dir, SALES.table)
    landing, _ = run_concurrently(
        spark, lambda: _deliver(lines, output), lambda: tables.adopt(history)
    )
    loads.load_raw_partitions(landing, output, SALES)
    return tables.raw.read()


def landing_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine landing CSV lines that cannot be loaded, each with its rejection reason."""
    quarantine = Table(
        spark, output or new_scratch_path(spark, "quarantine"), "file_date"
    )
    quarantine.overwrite(
        validation.find_rejects(scan_raw(spark, data_dir, "landing_lines"))
    )
    return quarantine.read()


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's column types and flag differences from the declared schema."""
    return validation.infer_schemas(scan_raw(spark, data_dir, "landing_lines"))


def landing_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw product table as daily CSV files, and return the rows read back from them."""
    landing = Landing(spark, output or new_scratch_path(spark, "export"))
    landing.write_csv(PRODUCT_MASTER, scan_raw(spark, data_dir, PRODUCT_MASTER.table))
    return landing.read_csv(PRODUCT_MASTER)


def product_snapshot_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest snapshot into the product history, and return each version with its change type."""
    models = Models(spark, data_dir)
    as_of = latest_load_date(models.raw_product_master) or CALENDAR_START
    history = incremental.history_table(
        spark, output or new_scratch_path(spark, "product-history")
    )
    if not history.exists():
        earlier_snapshots = models.raw_product_master.filter(col("load_date") < as_of)
        history.overwrite(dimensions.product_history(earlier_snapshots))
    incremental.merge_product_snapshot(history, models.stg_product, as_of)
    return label_changes(history.read(), "sku", as_of)


def fct_sales_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the sales fact in three high-watermark runs, each limited to loads up to its run date."""
    models = Models(spark, data_dir)
    fact = incremental.sales_table(
        spark, output or new_scratch_path(spark, "incremental-sales")
    )
    with cached(models.product_history) as history:
        for day in _get_run_dates(models.raw_sales):
            loaded_sales = models.raw_sales.filter(col("load_date") <= day)
            products = dimensions.dim_product(history_as_of(history, day))
            incremental.merge_newer_sales(fact, loaded_sales, products, models.dim_date)
    return fact.read().select(*facts.SALES_COLUMNS)


def incremental_drift_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the differences between the high-watermark incremental fact and a full rebuild."""
    return find_fact_drift(
        fct_sales_incremental(spark, data_dir, output),
        Models(spark, data_dir).fct_sales,
    )


def fct_sales_late_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the sales fact in three runs by load date, capturing late-arriving rows and corrections."""
    models = Models(spark, data_dir)
    fact = incremental.sales_table(
        spark, output or new_scratch_path(spark, "late-merge")
    )
    with cached(models.dim_product) as products:
        for day in _get_run_dates(models.raw_sales):
            incremental.merge_new_loads(
                fact, models.raw_sales, products, models.dim_date, through=day
            )
    return fact.read().select("transaction_id", *facts.SALES_COLUMNS, "merged_on")


def fct_inventory_late_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the inventory fact in three incremental runs, capturing late-arriving files and recounts."""
    models = Models(spark, data_dir)
    fact = incremental.stock_table(
        spark, output or new_scratch_path(spark, "stock-merge")
    )
    with cached(models.dim_product) as products:
        for day in _get_run_dates(models.raw_inventory):
            incremental.merge_new_counts(
                fact, models.raw_inventory, products, models.dim_date, through=day
            )
    return fact.read().select(*facts.INVENTORY_COLUMNS)


def fct_sales_reconciled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a fact from provisional stream sales, then upsert the authoritative batch sales."""
    models = Models(spark, data_dir)
    fact = incremental.sales_table(
        spark, output or new_scratch_path(spark, "reconciled-sales")
    )
    with cached(models.latest_sales), cached(models.dim_product) as products, cached(
        models.dim_store
    ) as stores:
        combined_sales = facts.union_latest_sales(
            models.latest_sales, models.latest_events, stores
        )
        for source in ("stream", "batch"):
            sales = facts.prepare_sales_by_day(
                combined_sales.filter(col("source_type") == source),
                products,
                models.dim_date,
            )
            incremental.merge_reconciled(
                fact, facts.as_unified_fact(sales), grouped=True
            )
    return fact.read().select("transaction_id", *facts.UNIFIED_COLUMNS)


def sales_star_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a denormalized table of all sales with their date, store and product attributes, for BI tools."""
    models = Models(spark, data_dir)
    denormalized = facts.denormalize_sales(
        models.sales_measures,
        models.current_products,
        models.dim_store,
        models.dim_date,
    )
    extract = incremental.sales_table(
        spark, output or new_scratch_path(spark, "star-extract")
    )
    extract.overwrite(denormalized)
    return extract.read()


def warehouse_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and validate all twelve models, and return each one's row count, totals and failed checks."""
    models = Models(spark, data_dir)
    warehouse = build.Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    with cached(models.latest_sales), cached(models.latest_events):
        quality_report = build.build_warehouse(models, warehouse)
        built_models = models.named(*build.VIEWS) | warehouse.read(
            *build.DIMENSIONS, *build.FACTS
        )
        return reliable_checkpoint(build.build_summary(built_models, quality_report))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top_limit: int | None = None,
    risk_limit: int | None = publish.DASHBOARD_RISK_ROWS,
) -> DataFrame:
    """Build the star schema once, publish the seven reports from it, and return them in one DataFrame."""
    warehouse = build.Warehouse(spark, output or new_scratch_path(spark, "dashboard"))
    build.build_star(Models(spark, data_dir), warehouse, publish.DASHBOARD_FACTS)
    reports = publish.build_dashboard_reports(warehouse, top_limit, risk_limit)
    return publish.build_overview(
        publish.publish_reports(spark, reports, f"{warehouse.folder}/dashboard")
    )


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest pending files and messages, build and validate the models, and return the revenue report."""
    warehouse = build.Warehouse(spark, output or new_scratch_path(spark, "refresh"))
    landing, _ = run_concurrently(
        spark,
        lambda: _deliver(scan_raw(spark, data_dir, "landing_lines"), warehouse.folder),
        lambda: refresh.copy_missing_raw_tables(warehouse, data_dir),
    )
    return refresh.refresh(warehouse, landing, parquet_path(data_dir, "pos_messages"))


def _deliver_and_run_pending_days(warehouse: build.Warehouse, data_dir: str) -> None:
    lines = scan_raw(warehouse.spark, data_dir, "landing_lines")
    cycle.run_pending_days(
        _deliver(lines, warehouse.folder), warehouse, distinct_days(lines, "file_date")
    )


def daily_cycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process pending files into a new warehouse day by day, and return its tables' state after each run."""
    warehouse = build.Warehouse(spark, output or new_scratch_path(spark, "daily-cycle"))
    events = ingest.event_table(spark, f"{warehouse.folder}/raw_stream_pos")
    ingest.adopt_events(events, scan_raw(spark, data_dir, "raw_stream_pos"))
    _deliver_and_run_pending_days(warehouse, data_dir)
    return cycle.run_log(warehouse).read()


def stored_check_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the rows that fail a data quality check in the marts built by the daily runs."""
    warehouse = build.Warehouse(
        spark, output or new_scratch_path(spark, "check-failures")
    )
    _deliver_and_run_pending_days(warehouse, data_dir)
    if not cycle.run_log(warehouse).exists():
        cycle.run_day(
            Landing(spark, f"{warehouse.folder}/landing"), warehouse, CALENDAR_START
        )
    return build.write_check_failures(warehouse)


def publish_named_marts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = "dev",
) -> DataFrame:
    """Publish the marts to the catalog before and after the latest load, and return metrics for both versions."""
    output = output or new_scratch_path(spark, "marts")
    latest_date = (
        latest_load_date(scan_raw(spark, data_dir, SALES.table)) or CALENDAR_START
    )
    metrics = []
    with cached(Models(spark, data_dir).latest_events):
        for version, loaded_before in enumerate([latest_date, None], 1):
            marts.build_and_publish(
                Models(spark, data_dir, loaded_before), environment, output
            )
            metrics.append(
                reliable_checkpoint(
                    prepend_literals(
                        marts.compute_mart_metrics(spark, environment), edition=version
                    )
                )
            )
    return union_by_name(metrics)


def corrected_file_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the facts from each day's first delivery, merge the corrections, and return the changed rows."""
    output = output or new_scratch_path(spark, "restatement")
    landing = _deliver(scan_raw(spark, data_dir, "landing_lines"), output)
    restated = RestatedFacts(spark, output, f"{output}/facts")

    def load_first_deliveries(feed: Feed) -> None:
        tables = FeedTables(spark, output, feed)
        tables.adopt(scan_raw(spark, data_dir, feed.table))
        loads.load_deliveries(
            landing,
            tables,
            [landing.deliveries(feed, day)[0] for day in landing.days(feed)],
        )

    if not restated.changes.exists():
        run_concurrently(
            spark, *[partial(load_first_deliveries, feed) for feed in FEEDS.values()]
        )
        restated.update()
    run_concurrently(
        spark,
        *[
            partial(loads.load_raw_partitions, landing, output, feed)
            for feed in FEEDS.values()
        ],
    )
    restated.update()
    return restated.changes.read()
