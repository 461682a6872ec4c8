"""Hourly health metrics for the POS feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, to_date, when

from tillstar.operators.frames import union_by_name
from tillstar.session import cached
from tillstar.sources.merge import insert_if_absent
from tillstar.streaming.jobs import MessageJob
from tillstar.streaming.messages import parse_pos_events, timing

_VOLUME_METRICS = ("deliveries", "messages", "payload_bytes")
_TIMESTAMP_ERROR_METRICS = ("late", "ahead", "untimed")
_ERROR_METRICS = ("rejected", *_TIMESTAMP_ERROR_METRICS)

_SEEN_COLUMNS = {
    "message_id": "bigint",
    "publish_ts": "timestamp",
    "payload_bytes": "int",
    "verdict": "string",
}
_METRIC_COLUMNS = dict.fromkeys([*_VOLUME_METRICS, *_ERROR_METRICS], "bigint")


class FeedHealth(MessageJob):
    """Track total deliveries, plus payload size and error counts of deduplicated messages, per publish hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = self.day_table("messages", _SEEN_COLUMNS)
        self.totals = self.day_totals(
            "hourly_health", {"window_start": "timestamp"}, _METRIC_COLUMNS
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_pos_events(messages).select(
            "message_id",
            "publish_ts",
            octet_length("payload").alias("payload_bytes"),
            when(col("is_valid"), timing()).otherwise("rejected").alias("verdict"),
            to_date("publish_ts").alias("day"),
        )

    def step(self, batch_df: DataFrame, batch: str) -> None:
        window_exprs = ["date_trunc('hour', publish_ts) AS window_start", "day"]
        error_exprs = [
            f"int(verdict = '{metric}') AS {metric}" for metric in _ERROR_METRICS
        ]
        with cached(batch_df):
            new_messages = insert_if_absent(
                self.seen, batch_df, list(_SEEN_COLUMNS), "publish_ts", batch
            )
            per_delivery = batch_df.selectExpr(*window_exprs, "1 AS deliveries")
            per_message = new_messages.selectExpr(
                *window_exprs, "1 AS messages", "payload_bytes", *error_exprs
            )
            self.totals.add(union_by_name([per_delivery, per_message]).fillna(0), batch)

    def result(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "window_start",
            *_VOLUME_METRICS,
            "rejected",
            "rejected / messages AS reject_rate",
            *_TIMESTAMP_ERROR_METRICS,
        )
