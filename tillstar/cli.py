"""Command-line interface: `python -m tillstar <command>`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.models.catalog import Models
from tillstar.plans import build, cycle, incremental, loads, marts, publish, refresh
from tillstar.plans.restatement import RestatedFacts
from tillstar.schemas import FEEDS, INVENTORY, SALES
from tillstar.session import build_session
from tillstar.sources.landing import Landing
from tillstar.sources.loader import FeedTables
from tillstar.sources.raw import scan_raw
from tillstar.sources.table import Table
from tillstar.streaming import ingest, replay
from tillstar.streaming.arrivals import build_load_report, start_landing_watch
from tillstar.streaming.health import FeedHealth
from tillstar.streaming.jobs import MessageJob
from tillstar.streaming.live_fact import LiveSalesFact
from tillstar.streaming.live_sales import StoreRevenue, TrendingProducts
from tillstar.streaming.live_stock import LowStockAlerts
from tillstar.streaming.runner import Pace, await_all
from tillstar.streaming.sessions import StoreSessions

QUERY_PACKAGES = (
    "models",
    "reports",
    "quality",
    "analytics",
    "learning",
    "plans",
    "streaming",
)

# Streaming jobs whose only input is the POS messages.
STANDALONE_JOBS = {
    "revenue": StoreRevenue,
    "trending": TrendingProducts,
    "sessions": StoreSessions,
    "health": FeedHealth,
}


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"tillstar.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_queries() -> None:
    """Show all queries and what they return."""
    for name, query in find_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def run_query(name: str, data: str, save: str | None) -> None:
    """Run one query, and show its first rows or save the full result."""
    result = find_queries()[name](build_session(), data)
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=60)


def load_day(landing: str, warehouse: str, day: date, keep_history: bool) -> None:
    """Load one day's CSV files into the raw tables."""
    spark = build_session()
    loaded = loads.load_day(Landing(spark, landing), warehouse, day, keep_history)
    for feed in FEEDS.values():
        tables = FeedTables(spark, warehouse, feed)
        rows, rejects = (
            table.read([day]).count() for table in (tables.raw, tables.quarantine)
        )
        print(
            f"{feed.name}: {rows} rows loaded, {rejects} set aside"
            if feed in loaded
            else f"{feed.name}: no file"
        )


def load_by_headers(landing: str, warehouse: str) -> None:
    """Load all new CSV files by header column name, evolving the raw table schemas as needed."""
    spark = build_session()
    loads.load_by_column_name(Landing(spark, landing), warehouse)
    build_load_report(spark, warehouse).orderBy("file_date", ascending=False).show()


def watch_landing(landing: str, warehouse: str, every: str | None) -> None:
    """Load CSV files into the raw tables as they arrive."""
    await_all(start_landing_watch(build_session(), landing, warehouse, Pace(every)))


def export_feed(feed: str, data: str, landing: str) -> None:
    """Export a feed's raw table as daily CSV files."""
    spark = build_session()
    Landing(spark, landing).write_csv(
        FEEDS[feed], scan_raw(spark, data, FEEDS[feed].table)
    )


def ingest_pos(
    messages: str, table: str, dead_letters: str | None, every: str | None
) -> None:
    """Ingest POS messages into the raw event table, routing invalid ones to the dead-letter table."""
    ingest.start_pos_ingest(
        build_session(), messages, table, dead_letters, Pace(every)
    ).awaitTermination()


def replay_dead_letters(dead_letters: str, table: str) -> None:
    """Repair dead letters and replay them into the event table. Run only while ingest is stopped."""
    spark = build_session()
    dead_letter_df = ingest.dead_letter_table(spark, dead_letters).read()
    replay.replay_dead_letters(
        dead_letter_df, ingest.event_table(spark, table)
    ).groupBy("outcome").count().show()


def _create_streaming_job(
    job: str, warehouse: build.Warehouse, output: str
) -> MessageJob:
    spark = warehouse.spark
    if job == "fact":
        return LiveSalesFact(spark, output, **warehouse.read(*build.DIMENSIONS))
    if job == "low-stock":
        return LowStockAlerts(
            spark, output, Models(spark, warehouse.folder).clean_inventory
        )
    return STANDALONE_JOBS[job](spark, output)


def follow_messages(
    job: str, messages: str, warehouse: str, output: str, every: str | None
) -> None:
    """Run a streaming job over the POS messages and show its result."""
    streaming_job = _create_streaming_job(
        job, build.Warehouse(build_session(), warehouse), output
    )
    streaming_job.start(messages, Pace(every)).awaitTermination()
    streaming_job.result().show(truncate=60)


def build_models(
    warehouse: str, raw: str | None, keep_sales: bool, strict: bool
) -> None:
    """Build the star schema from the raw tables, run the data checks, and show any failures."""
    spark = build_session()
    models = Models(spark, raw or warehouse)
    _show_failures(
        build.build_warehouse(
            models, build.Warehouse(spark, warehouse), incremental=keep_sales
        ),
        strict,
    )


def run_day(landing: str, warehouse: str, day: date, strict: bool) -> None:
    """Run the daily pipeline from CSV files to validated marts, updating the product history and the sales fact."""
    spark = build_session()
    _show_failures(
        cycle.run_day(Landing(spark, landing), build.Warehouse(spark, warehouse), day),
        strict,
    )


def check_marts(warehouse: str) -> None:
    """Run the data checks on the built marts, store the failing rows, and show failure counts."""
    failures = build.write_check_failures(build.Warehouse(build_session(), warehouse))
    failures.groupBy("model", "column_name", "check_name").count().show(
        100, truncate=False
    )


def publish_marts(warehouse: str, site: str, environment: str) -> None:
    """Publish the built marts as plain Parquet tables in the catalog namespace <environment>_marts."""
    spark = build_session()
    marts.publish_marts(
        spark, build.Warehouse(spark, warehouse).read(*marts.STAR), environment, site
    )


def _show_failures(report: DataFrame, strict: bool) -> None:
    failed_checks = report.filter("NOT passed")
    failed_checks.show(100, truncate=False)
    if strict and not failed_checks.isEmpty():
        raise SystemExit("data checks failed")


def merge_sales(warehouse: str, table: str, day: date) -> None:
    """Merge the sales loaded up to a given day into a fact table, including late-arriving rows and corrections."""
    spark = build_session()
    dimensions = build.Warehouse(spark, warehouse).read("dim_product", "dim_date")
    versions = FeedTables(spark, warehouse, SALES).versions()
    sales = scan_raw(spark, warehouse, SALES.table)
    fact = incremental.sales_table(spark, table)
    incremental.merge_new_loads(
        fact, sales, **dimensions, through=day, versions=versions
    )


def merge_stock(warehouse: str, table: str, day: date) -> None:
    """Merge the stock counts loaded up to a given day into a fact table, reading only the affected snapshot dates."""
    spark = build_session()
    dimensions = build.Warehouse(spark, warehouse).read("dim_product", "dim_date")
    versions = FeedTables(spark, warehouse, INVENTORY).versions()
    counts = scan_raw(spark, warehouse, INVENTORY.table)
    fact = incremental.stock_table(spark, table)
    incremental.merge_new_counts(
        fact, counts, **dimensions, through=day, versions=versions
    )


def restate_facts(warehouse: str, output: str) -> None:
    """Apply new and corrected loads to both batch fact tables, and record every changed row."""
    restated = RestatedFacts(build_session(), warehouse, output)
    restated.update()
    restated.changes.last_written().groupBy("model", "change_type").count().show()


def publish_dashboard(
    warehouse: str, site: str, top_limit: int | None, risk_limit: int
) -> None:
    """Write the seven dashboard reports of a built warehouse as JSON."""
    spark = build_session()
    reports = publish.build_dashboard_reports(
        build.Warehouse(spark, warehouse), top_limit, risk_limit
    )
    publish.publish_reports(spark, reports, site)


def refresh_all(landing: str, messages: str, warehouse: str, raw: str | None) -> None:
    """Load pending files and messages, rebuild and validate the models, and show revenue."""
    spark = build_session()
    tables = build.Warehouse(spark, warehouse)
    if raw:
        refresh.copy_missing_raw_tables(tables, raw)
    report = refresh.refresh(tables, Landing(spark, landing), messages)
    report.orderBy("sale_date", ascending=False).show(truncate=False)


def compact_table(table: str) -> None:
    """Compact a stored table's small files, and list its unused folders."""
    stored_table = Table(build_session(), table)
    stored_table.compact()
    for folder in stored_table.unused_folders():
        print(folder)


_COMMANDS = {
    "list": (list_queries, []),
    "query": (run_query, ["name", "data", "--save"]),
    "load-day": (load_day, ["landing", "warehouse", "day", "--keep-history"]),
    "load-by-header": (load_by_headers, ["landing", "warehouse"]),
    "watch-landing": (watch_landing, ["landing", "warehouse", "--every"]),
    "export": (export_feed, ["feed", "data", "landing"]),
    "ingest-pos": (ingest_pos, ["messages", "table", "--dead-letters", "--every"]),
    "replay": (replay_dead_letters, ["dead_letters", "table"]),
    "live": (follow_messages, ["job", "messages", "warehouse", "output", "--every"]),
    "build": (build_models, ["warehouse", "--raw", "--keep-sales", "--strict"]),
    "run-day": (run_day, ["landing", "warehouse", "day", "--strict"]),
    "check": (check_marts, ["warehouse"]),
    "publish-marts": (publish_marts, ["warehouse", "site", "environment"]),
    "restate": (restate_facts, ["warehouse", "output"]),
    "merge-sales": (merge_sales, ["warehouse", "table", "day"]),
    "merge-stock": (merge_stock, ["warehouse", "table", "day"]),
    "dashboard": (
        publish_dashboard,
        ["warehouse", "site", "--top-limit", "--risk-limit"],
    ),
    "refresh": (refresh_all, ["landing", "messages", "warehouse", "--raw"]),
    "compact": (compact_table, ["table"]),
}
_ARGUMENTS = {
    "data": {"help": "folder of the input tables"},
    "day": {"type": date.fromisoformat, "help": "run day, as yyyy-mm-dd"},
    "dead_letters": {"help": "folder of the invalid messages"},
    "environment": {"help": "such as dev or prod"},
    "feed": {"choices": list(FEEDS)},
    "job": {"choices": [*STANDALONE_JOBS, "fact", "low-stock"]},
    "landing": {"help": "landing zone of the CSV files"},
    "messages": {"help": "Parquet file or folder of POS messages"},
    "name": {
        "choices": list(find_queries()),
        "metavar": "name",
        "help": "see the command 'list'",
    },
    "output": {"help": "folder for the job's tables and checkpoint"},
    "site": {"help": "folder that receives the editions"},
    "table": {"help": "folder of the stored table"},
    "warehouse": {"help": "folder of the warehouse's tables"},
    "--dead-letters": {"help": "folder for invalid messages (default: <messages>-dlq)"},
    "--every": {
        "help": "keep running at an interval such as '30 seconds' (default: catch up and end)"
    },
    "--keep-history": {
        "action": "store_true",
        "help": "replace only that day, not the whole tables",
    },
    "--keep-sales": {
        "action": "store_true",
        "help": "add newer sales to fct_sales instead of rebuilding it",
    },
    "--raw": {"help": "folder of raw tables kept outside the warehouse"},
    "--risk-limit": {
        "type": int,
        "default": publish.DASHBOARD_RISK_ROWS,
        "help": "rows of low stock",
    },
    "--save": {"help": "new folder to write the result to, as Parquet"},
    "--strict": {"action": "store_true", "help": "exit with an error if a check fails"},
    "--top-limit": {"type": int, "help": "rows of top products"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="A retail warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    arguments = vars(_build_parser().parse_args(argv))
    handler = arguments.pop("run")
    handler(**arguments)
