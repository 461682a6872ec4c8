"""Load landing files as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, concat_ws, expr, struct, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.frames import prepend_literals, literal_rows, union_by_name
from tillstar.plans.loads import load_deliveries, pending_deliveries
from tillstar.schemas import FEEDS, Feed
from tillstar.sources.files import File
from tillstar.sources.landing import Delivery, Landing, with_delivery_metadata
from tillstar.sources.loader import FeedTables
from tillstar.streaming.runner import CATCH_UP, Pace, start_job

# The column summed to produce each feed's control total.
CONTROL_COLUMNS = {
    "sales": "qty",
    "inventory": "units_on_hand",
    "product_master": "pack_size",
}


def _load_arrivals(
    landing: Landing, tables: FeedTables, lines: DataFrame, batch: str
) -> None:
    """Load lines from newly discovered files. Loads overwrite whole date partitions, so replays are idempotent.

    A higher-numbered delivery overwrites its partition. Any other file, such as an extra part or a
    re-export, triggers a reload of its date if the current delivery no longer matches the raw table.
    """
    loaded = tables.deliveries()
    by_delivery = (
        lines.groupBy("file_date", "delivery", "file")
        .count()
        .groupBy("file_date", "delivery")
    )
    rows = sorted(by_delivery.agg(collect_list("file")).collect())
    latest = {
        day: Delivery(day, number, tuple(File(*file) for file in files))
        for day, number, files in rows
    }
    new_deliveries = [
        delivery
        for day, delivery in latest.items()
        if day not in loaded or delivery.number > loaded[day]
    ]
    if new_deliveries:
        keys = [f"{delivery.day}/{delivery.number}" for delivery in new_deliveries]
        tables.load(
            lines.filter(concat_ws("/", "file_date", "delivery").isin(keys)).drop(
                "file"
            ),
            new_deliveries,
        )
    other_days = [
        day for day, delivery in latest.items() if delivery not in new_deliveries
    ]
    load_deliveries(landing, tables, pending_deliveries(landing, tables, other_days))


def start_landing_watch(
    spark: SparkSession, landing: str, warehouse: str, pace: Pace = CATCH_UP
) -> list[StreamingQuery]:
    """Start one query per feed that loads each new file under `landing` into the warehouse's raw table."""

    def start_feed_query(feed: Feed) -> StreamingQuery:
        # Ignore files removed by a re-export; the replacement files trigger a reload of that date.
        reader = pace.reader(spark, {"line_text": "string"}).options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        lines = with_delivery_metadata(reader.text(f"{landing}/{feed.name}/*")).filter(
            "file_date IS NOT NULL"
        )
        file = struct(
            "_metadata.file_name",
            "_metadata.file_size",
            unix_millis("_metadata.file_modification_time"),
        )
        tables = FeedTables(spark, warehouse, feed)
        process_batch = partial(_load_arrivals, Landing(spark, landing), tables)
        return start_job(
            lines.withColumn("file", file),
            f"{tables.raw.path}/_checkpoint",
            pace,
            process_batch,
        )

    return [start_feed_query(feed) for feed in FEEDS.values()]


def _load_report_entries(spark: SparkSession, warehouse: str, feed: Feed) -> DataFrame:
    tables = FeedTables(spark, warehouse, feed)
    deliveries = [
        {"file_date": day, "delivery": number}
        for day, number in tables.deliveries().items()
    ]
    units_expr = f"{CONTROL_COLUMNS[feed.name]} AS units"
    entries = [
        literal_rows(spark, deliveries, "file_date date, delivery int"),
        tables.raw.read().selectExpr(
            "load_date AS file_date", "true AS loaded", "sku", units_expr
        ),
        tables.quarantine.read().selectExpr("file_date", "false AS loaded"),
    ]
    return prepend_literals(union_by_name(entries), feed=feed.name)


def build_load_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the current delivery, loaded and rejected row counts, and control totals per feed and date."""
    return (
        union_by_name(
            _load_report_entries(spark, warehouse, feed) for feed in FEEDS.values()
        )
        .groupBy("feed", "file_date")
        .agg(
            expr("max(delivery) AS delivery"),
            expr("count_if(loaded) AS loaded_rows"),
            expr("count_if(NOT loaded) AS rejected_rows"),
            expr("count(DISTINCT sku) AS distinct_skus"),
            expr("coalesce(sum(units), 0) AS unit_total"),
        )
    )
