"""Load daily CSV files into the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from tillstar.schemas import FEEDS, Feed
from tillstar.session import run_concurrently
from tillstar.sources.by_header import load_by_header
from tillstar.sources.landing import Delivery, Landing
from tillstar.sources.loader import FeedTables


def load_raw_truncate(landing: Landing, warehouse: str, feed: Feed, day: date) -> bool:
    """Overwrite a feed's raw table with one day's file. If there is no file, do nothing and return False."""
    delivery = landing.latest_delivery(feed, day)
    if delivery is None:
        return False
    tables = FeedTables(landing.spark, warehouse, feed)
    tables.load(landing.read_lines([delivery]), [delivery], dropping=tables.days())
    return True


def load_deliveries(
    landing: Landing, tables: FeedTables, deliveries: Sequence[Delivery]
) -> None:
    """Overwrite each delivery's date partition, batching by delivery number in ascending order."""
    for number in sorted({delivery.number for delivery in deliveries}):
        batch = [delivery for delivery in deliveries if delivery.number == number]
        tables.load(landing.read_lines(batch), batch)


def pending_deliveries(
    landing: Landing, tables: FeedTables, days: Sequence[date]
) -> list[Delivery]:
    """Return each day's deliveries numbered above the loaded one, or else its latest if the version changed."""
    loaded_numbers = tables.deliveries()
    loaded_versions = tables.versions()
    pending = []
    for day in days:
        deliveries = landing.deliveries(tables.feed, day)
        newer = [
            delivery
            for delivery in deliveries
            if day not in loaded_numbers or delivery.number > loaded_numbers[day]
        ]
        pending += newer or [
            delivery
            for delivery in deliveries[-1:]
            if delivery.version != loaded_versions.get(day)
        ]
    return pending


def load_raw_partitions(
    landing: Landing, warehouse: str, feed: Feed, day: date | None = None
) -> list[date]:
    """Load files into a raw table that keeps history, and return the overwritten partition dates.

    By default, load every day with a delivery that is new, was resent or has an additional file.
    If `day` is given, load only that day, even if nothing has changed.
    """
    tables = FeedTables(landing.spark, warehouse, feed)
    if day is None:
        pending = pending_deliveries(landing, tables, landing.days(feed))
    else:
        pending = (
            pending_deliveries(landing, tables, [day])
            or landing.deliveries(feed, day)[-1:]
        )
    load_deliveries(landing, tables, pending)
    return sorted({delivery.day for delivery in pending})


def load_by_column_name(landing: Landing, warehouse: str) -> None:
    """Load every feed's new or changed days in order, matching columns by name, into tables that keep history."""

    def load_feed(feed: Feed) -> None:
        tables = FeedTables(landing.spark, warehouse, feed)
        for delivery in pending_deliveries(landing, tables, landing.days(feed)):
            load_by_header(landing, tables, delivery)

    run_concurrently(
        landing.spark, *[partial(load_feed, feed) for feed in FEEDS.values()]
    )


def load_day(
    landing: Landing, warehouse: str, day: date, keep_history: bool = False
) -> list[Feed]:
    """Load each feed's file for `day`, and return the feeds that had one.

    Each file overwrites its entire raw table, or only that day's partition if `keep_history` is set.
    Feeds load concurrently, and a failure in one does not block the others.
    """
    load_fn = load_raw_partitions if keep_history else load_raw_truncate
    feeds = list(FEEDS.values())
    results = run_concurrently(
        landing.spark,
        *[partial(load_fn, landing, warehouse, feed, day) for feed in feeds],
    )
    return [feed for feed, loaded in zip(feeds, results, strict=True) if loaded]
