"""Ingest POS messages into the raw event table and the dead-letter table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_trunc, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.dedup import keep_first
from tillstar.operators.frames import union_by_name
from tillstar.schemas import POS_EVENT, POS_MESSAGE
from tillstar.session import cached, run_concurrently
from tillstar.sources.merge import upsert
from tillstar.sources.table import Table
from tillstar.streaming.messages import (
    MessageSource,
    drop_accepted_payloads,
    parse_pos_events,
    read_pos_stream,
    route_dead_letters,
)
from tillstar.streaming.runner import CATCH_UP, Pace, start_job

EVENT_KEY = ("transaction_id", "window_start")
_PUBLISH_ORDER = ("publish_ts", "message_id")
_EVENT_COLUMNS = {
    **POS_EVENT,
    "message_id": "bigint",
    "publish_ts": "timestamp",
    "window_start": "timestamp",
    "publish_date": "date",
}


def event_table(spark: SparkSession, path: str) -> Table:
    """Return the raw event table, which stores each event with its source message's metadata."""
    return Table(spark, path, "publish_date", _EVENT_COLUMNS)


def dead_letter_table(spark: SparkSession, path: str) -> Table:
    """Return the dead-letter table, which stores invalid messages exactly as received."""
    return Table(spark, path, "publish_date", {**POS_MESSAGE, "publish_date": "date"})


def default_dead_letter_path(source: MessageSource) -> str:
    """Return the default dead-letter path, `<source>-dlq`, next to the message source."""
    if isinstance(source, DataFrame):
        raise ValueError(
            "a stream without a path needs an explicit place for its dead letters"
        )
    return f"{source.rstrip('/')}-dlq"


def adopt_events(table: Table, events: DataFrame) -> None:
    """Seed an event table with previously ingested events, unless it already exists."""
    if not table.exists():
        table.append(union_by_name([table.read(), events]))


def with_publish_window(events: DataFrame) -> DataFrame:
    """Add the one-minute window and the date of each event's broker publish timestamp."""
    return events.withColumns(
        {
            "window_start": date_trunc("minute", "publish_ts"),
            "publish_date": to_date("publish_ts"),
        }
    )


def deduplicate_per_minute(events: DataFrame) -> DataFrame:
    """Keep the earliest message per transaction and publish minute."""
    return keep_first(with_publish_window(events), EVENT_KEY, _PUBLISH_ORDER)


def _upsert_events(table: Table, events: DataFrame, batch: str) -> None:
    deduplicated = deduplicate_per_minute(events)
    publish_order = struct(*_PUBLISH_ORDER)
    upsert(
        table,
        deduplicated,
        EVENT_KEY,
        precedence=publish_order,
        key_time="window_start",
        batch=batch,
    )


def _append_dead_letters(table: Table, rejects: DataFrame, batch: str) -> None:
    table.append(rejects.withColumn("publish_date", to_date("publish_ts")), batch)


def start_pos_ingest(
    spark: SparkSession,
    source: MessageSource,
    output: str,
    dead_letter_path: str | None = None,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Ingest messages from `source` into the event table at `output`, creating it if needed.

    Only the earliest message per transaction and publish minute is kept. Invalid messages are
    written unchanged to `dead_letter_path`, which defaults to `<source>-dlq`.
    """
    target_table = event_table(spark, output)
    dlq_table = dead_letter_table(
        spark, dead_letter_path or default_dead_letter_path(source)
    )

    def process_batch(parsed: DataFrame, batch: str) -> None:
        with cached(parsed):
            events, rejects = route_dead_letters(parsed)
            run_concurrently(
                spark,
                partial(_upsert_events, target_table, events, batch),
                partial(_append_dead_letters, dlq_table, rejects, batch),
            )

    parsed_stream = drop_accepted_payloads(
        parse_pos_events(read_pos_stream(spark, source, pace))
    )
    return start_job(parsed_stream, f"{output}/_checkpoint", pace, process_batch)


def start_dead_letters(
    spark: SparkSession,
    source: MessageSource,
    dead_letter_path: str | None = None,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Stream only the invalid messages from `source` to the dead-letter table, preserving bytes and duplicates."""
    dlq_table = dead_letter_table(
        spark, dead_letter_path or default_dead_letter_path(source)
    )
    _, rejects = route_dead_letters(
        parse_pos_events(read_pos_stream(spark, source, pace))
    )
    return start_job(
        rejects,
        f"{dlq_table.path}/_checkpoint",
        pace,
        partial(_append_dead_letters, dlq_table),
    )
