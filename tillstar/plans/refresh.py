"""End-to-end pipeline from pending files and messages to the revenue report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillstar.models.catalog import Models
from tillstar.models.facts import star_join
from tillstar.operators.frames import sum_columns
from tillstar.plans.build import Warehouse, build_warehouse
from tillstar.plans.loads import load_raw_partitions
from tillstar.schemas import FEEDS
from tillstar.session import run_concurrently
from tillstar.sources.landing import Landing
from tillstar.sources.loader import FeedTables
from tillstar.sources.raw import scan_raw
from tillstar.streaming import ingest
from tillstar.streaming.messages import MessageSource


def copy_missing_raw_tables(warehouse: Warehouse, raw_folder: str) -> None:
    """Copy existing raw tables into a warehouse that does not have them yet."""
    spark, folder = warehouse.spark, warehouse.folder
    events = ingest.event_table(spark, f"{folder}/raw_stream_pos")
    copy_events = partial(
        ingest.adopt_events, events, scan_raw(spark, raw_folder, "raw_stream_pos")
    )
    copy_feeds = [
        partial(
            FeedTables(spark, folder, feed).adopt,
            scan_raw(spark, raw_folder, feed.table),
        )
        for feed in FEEDS.values()
    ]
    run_concurrently(spark, copy_events, *copy_feeds)


def daily_category_revenue(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales count, units and revenue by date, source and product category."""
    sales, products = warehouse.read("fct_sales_unified", "dim_product").values()
    sales_by_product = sales.groupBy("sale_date", "source_type", "product_key").agg(
        count("*").alias("row_count"), *sum_columns("quantity", "net_amount")
    )
    return (
        star_join(sales_by_product, dim_product=products)
        .groupBy("sale_date", "source_type", "category")
        .agg(*sum_columns("row_count", "quantity", "net_amount"))
    )


def refresh(
    warehouse: Warehouse, landing: Landing, messages: MessageSource
) -> DataFrame:
    """Load new files and messages, rebuild and validate the models, and return the revenue report.

    Loads track their progress and the build fully overwrites its tables, so the job is safe to
    rerun after a failure at any point.
    """
    spark, folder = warehouse.spark, warehouse.folder

    def ingest_messages() -> None:
        events_path = f"{folder}/raw_stream_pos"
        dead_letter_path = f"{folder}/pos_messages-dlq"
        ingest.start_pos_ingest(
            spark, messages, events_path, dead_letter_path
        ).awaitTermination()

    load_feeds = [
        partial(load_raw_partitions, landing, folder, feed) for feed in FEEDS.values()
    ]
    run_concurrently(spark, ingest_messages, *load_feeds)
    build_warehouse(Models(spark, folder), warehouse)
    return daily_category_revenue(warehouse)
