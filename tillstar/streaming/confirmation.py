"""Reconcile streaming POS events with the official sales records, regardless of arrival order."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.days import calendar_day
from tillstar.operators.frames import union_by_name
from tillstar.operators.joins import skew_join
from tillstar.schemas import RAW_TABLES
from tillstar.session import cached
from tillstar.sources.merge import upsert
from tillstar.sources.spans import TimeCoverage
from tillstar.sources.table import Table, distinct_days
from tillstar.streaming.runner import CATCH_UP, Pace, start_job, stream_parquet

# Maximum time difference for a sales row to confirm an event with the same transaction ID.
TOLERANCE_MICROS = 5 * 60 * 10**6

_EVENT_KEYS = ["transaction_id", "event_ts"]
_MATCH_COLUMNS = {
    "transaction_id": "string",
    "event_ts": "timestamp",
    "first_load_date": "date",
    "day": "date",
}


def _tolerance_bounds(ts_col: str) -> tuple[Column, Column]:
    """Return the earliest and latest timestamps that can match `ts_col`."""
    micros = unix_micros(ts_col)
    return timestamp_micros(micros - TOLERANCE_MICROS), timestamp_micros(
        micros + TOLERANCE_MICROS
    )


def _time_bucket(ts_col: Column | str) -> Column:
    """Return the bucket start. Buckets are one tolerance window wide, so a window spans two adjacent buckets."""
    micros = unix_micros(ts_col)
    return micros - pmod(micros, 2 * TOLERANCE_MICROS)


def _read_within_tolerance(
    table: Table, table_ts_cols: list[str], df: DataFrame, ts_col: str
) -> DataFrame:
    """Read a superset of the table rows with any of `table_ts_cols` within tolerance of a `ts_col` value in `df`."""
    days = distinct_days(
        df, explode(array(*map(calendar_day, _tolerance_bounds(ts_col))))
    )
    coverage = TimeCoverage.of(df, ts_col, calendar_day(ts_col))
    return table.read(days).filter(
        reduce(or_, [coverage.holds(name, TOLERANCE_MICROS) for name in table_ts_cols])
    )


def sale_slots(sales: DataFrame) -> DataFrame:
    """Return the first and last sale time per transaction, time bucket and load date, which suffices for matching."""
    bucket_cols = [
        _time_bucket("sold_at").alias("slot"),
        calendar_day("sold_at").alias("day"),
    ]
    return sales.groupBy("transaction_id", *bucket_cols, "load_date").agg(
        F.min("sold_at").alias("first_sold"), F.max("sold_at").alias("last_sold")
    )


def confirm_events(events: DataFrame, sale_buckets: DataFrame) -> DataFrame:
    """Return each distinct event with the `first_load_date` of a matching sale, or null if unmatched.

    Each event joins to two time buckets per load date rather than to every sales row, which avoids
    join fan-out when thousands of rows share a transaction ID.
    """
    earliest, latest = _tolerance_bounds("event_ts")
    within_tolerance = (col("last_sold") >= earliest) & (col("first_sold") <= latest)
    return (
        events.select(
            *_EVENT_KEYS,
            explode(array(_time_bucket(earliest), _time_bucket(latest))).alias("slot"),
        )
        .distinct()
        .join(sale_buckets, ["transaction_id", "slot"], "left")
        .groupBy(*_EVENT_KEYS)
        .agg(F.min(when(within_tolerance, col("load_date"))).alias("first_load_date"))
    )


class BatchConfirmation:
    """Track which POS events the daily sales files have confirmed, and the confirmation lag in days."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.slots = Table(spark, f"{folder}/sale_slots", "day")
        self.matches = Table(spark, f"{folder}/matches", "day", _MATCH_COLUMNS)

    def _step(self, batch_df: DataFrame, batch: str) -> None:
        """Store the new sales, then match the new events and any stored events affected by those sales."""
        with cached(batch_df):
            sales, events = batch_df.filter("event_ts IS NULL"), batch_df.filter(
                "event_ts IS NOT NULL"
            )
            self.slots.append(sale_slots(sales), batch)
            if self.matches.exists():
                candidates = _read_within_tolerance(
                    self.matches, ["event_ts"], sales, "sold_at"
                )
                affected_events = skew_join(
                    candidates,
                    sales.select("transaction_id").distinct(),
                    ["transaction_id"],
                )
                events = union_by_name([events, affected_events])
            matches = confirm_events(
                events,
                _read_within_tolerance(
                    self.slots, ["first_sold", "last_sold"], events, "event_ts"
                ),
            )
            upsert(
                self.matches,
                matches.withColumn("day", calendar_day("event_ts")),
                _EVENT_KEYS,
                precedence=struct(col("first_load_date").isNull(), "first_load_date"),
                key_time="event_ts",
                batch=batch,
            )

    def start(
        self, events_source: str, sales_source: str, pace: Pace = CATCH_UP
    ) -> StreamingQuery:
        """Start streaming landed POS events and raw sales rows. Each source is a Parquet file or folder."""
        events = stream_parquet(
            self.spark, events_source, RAW_TABLES["raw_stream_pos"], pace
        )
        sales = stream_parquet(self.spark, sales_source, RAW_TABLES["raw_sales"], pace)
        combined_stream = union_by_name(
            [
                events.select(*_EVENT_KEYS).dropna(),
                sales.filter("sku IS NOT NULL")
                .select("transaction_id", "sold_at", "load_date")
                .dropna(),
            ]
        )
        return start_job(
            combined_stream, f"{self.folder}/_checkpoint", pace, self._step
        )

    def result(self) -> DataFrame:
        return self.matches.read().selectExpr(
            *_EVENT_KEYS,
            "first_load_date IS NOT NULL AS confirmed",
            "first_load_date",
            "bigint(datediff(first_load_date, event_ts)) AS days_to_confirm",
        )
