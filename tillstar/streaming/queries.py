"""Query wrappers that run each streaming job over the tables in `data_dir` and return its stored output.

Tables and checkpoints are written under `output`, which defaults to a new folder in the shared
checkpoint folder. Reusing an earlier run's `output` resumes that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.models.catalog import Models
from tillstar.schemas import POS_EVENT
from tillstar.session import reliable_checkpoint, new_scratch_path, run_concurrently
from tillstar.sources.landing import Landing
from tillstar.sources.raw import parquet_path, scan_raw
from tillstar.streaming import arrivals, ingest, replay
from tillstar.streaming.confirmation import BatchConfirmation
from tillstar.streaming.health import FeedHealth
from tillstar.streaming.live_sales import StoreRevenue, TrendingProducts
from tillstar.streaming.live_stock import LowStockAlerts


def _get_message_queue_path(data_dir: str) -> str:
    return parquet_path(data_dir, "pos_messages")


def pos_stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest POS messages and return one event per transaction and publish minute."""
    output = output or new_scratch_path(spark, "pos-ingest")
    events = ingest.event_table(spark, f"{output}/raw_stream_pos")
    dead_letter_path = f"{output}/pos_messages-dlq"
    ingest.start_pos_ingest(
        spark, _get_message_queue_path(data_dir), events.path, dead_letter_path
    ).awaitTermination()
    return events.read().select(*dict.fromkeys([*ingest.EVENT_KEY, *POS_EVENT]))


def pos_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the malformed messages with their original payloads hex-encoded."""
    table = ingest.dead_letter_table(
        spark, f"{output or new_scratch_path(spark, 'dead-letters')}/pos_messages-dlq"
    )
    ingest.start_dead_letters(
        spark, _get_message_queue_path(data_dir), table.path
    ).awaitTermination()
    return table.read().select(
        "message_id", "publish_ts", F.hex("payload").alias("payload_hex")
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest messages on top of the existing events, then repair the dead letters and return each one's outcome."""
    output = output or new_scratch_path(spark, "replay")
    events = ingest.event_table(spark, f"{output}/raw_stream_pos")
    dead_letters = ingest.dead_letter_table(spark, f"{output}/pos_messages-dlq")
    ingest.adopt_events(events, scan_raw(spark, data_dir, "raw_stream_pos"))
    ingest.start_pos_ingest(
        spark, _get_message_queue_path(data_dir), events.path, dead_letters.path
    ).awaitTermination()
    return replay.replay_dead_letters(dead_letters.read(), events)


def stream_batch_confirmation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether an official sales row confirms each landed POS event, and the confirmation lag in days."""
    job = BatchConfirmation(spark, output or new_scratch_path(spark, "confirmation"))
    events_path = parquet_path(data_dir, "raw_stream_pos")
    sales_path = parquet_path(data_dir, "raw_sales")
    job.start(events_path, sales_path).awaitTermination()
    return job.result()
