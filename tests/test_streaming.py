"""Tests for streaming jobs. Results must not depend on arrival order, batching, crashes or restarts."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pytest

from tests.support import (
    MORNING,
    assert_matches_definition,
    timestamp_at,
    count,
    crash_before_commit,
    days_on,
    event,
    create_df,
    payload,
    read_input,
    collect_sorted_rows,
    write_file,
    write_inputs,
)
from tillstar.schemas import INPUT_TABLES
from tillstar.streaming import ingest, queries
from tillstar.streaming.live_sales import StoreRevenue, TrendingProducts
from tillstar.streaming.live_stock import LowStockAlerts

OVERFLOW_PAYLOADS = [
    payload("dear", price=1e30),
    payload("many", qty=2**63 - 1),
    payload("back", qty=-(2**63)),
]


class IncrementalInputs:
    """A copy of the input tables where `streamed_tables` arrive in three batches of randomly ordered rows."""

    def __init__(self, source: str, folder: Path, streamed_tables: list[str]) -> None:
        self.folder = folder
        self.rows = {name: read_input(source, name) for name in streamed_tables}
        for rows in self.rows.values():
            random.Random(5).shuffle(rows)
        folder.mkdir()
        for name in INPUT_TABLES.keys() - streamed_tables:
            shutil.copy(f"{source}/{name}.parquet", folder)

    def arrive(self, batch_index: int) -> str:
        for name, rows in self.rows.items():
            write_file(
                self.folder / f"{name}.parquet" / f"{batch_index}.parquet",
                name,
                rows[batch_index::3],
            )
        return str(self.folder)


class MessageSpool:
    """A file-backed message queue that writes one file per `publish` call."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)
        self.sent = 0

    def publish(self, time_of_day: str, *payloads: bytes) -> None:
        messages = [
            (self.sent + offset, timestamp_at(time_of_day), data)
            for offset, data in enumerate(payloads)
        ]
        write_file(Path(self.path) / f"{self.sent}.parquet", "pos_messages", messages)
        self.sent += len(messages)


@pytest.fixture
def queue(tmp_path) -> MessageSpool:
    return MessageSpool(tmp_path / "queue")


@pytest.mark.parametrize(
    "name, last_table",
    [
        ("pos_stream_ingest", "raw_stream_pos"),
        ("pos_dead_letters", "pos_messages-dlq"),
        ("stream_batch_confirmation", "matches"),
    ],
)
def test_result_is_unaffected_by_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, name, last_table
):
    streamed_tables = (
        ["raw_stream_pos", "raw_sales"]
        if name == "stream_batch_confirmation"
        else ["pos_messages"]
    )
    inputs = IncrementalInputs(awkward_dir, tmp_path / "input", streamed_tables)
    job = getattr(queries, name)
    output_dir = str(tmp_path / "output")
    job(spark, inputs.arrive(0), output_dir)
    with crash_before_commit(last_table, version=2):
        job(spark, inputs.arrive(1), output_dir)
    assert_matches_definition(
        job(spark, inputs.arrive(2), output_dir), name, awkward_dir
    )


def test_late_arriving_return_retracts_alert(spark, queue, tmp_path):
    inventory = create_df(spark, "raw_inventory", [count(22, days_on(-1))])
    job = LowStockAlerts(spark, str(tmp_path / "job"), inventory)
    queue.publish("10:30", payload("sale", qty=3, time=timestamp_at("10:30")))
    job.start(queue.path).awaitTermination()
    assert collect_sorted_rows(job.result()) == [
        ("S1", "A", 22, timestamp_at("10:30"), 19)
    ]
    queue.publish("10:31", payload("return", qty=-1, time=timestamp_at("10:00")))
    job.start(queue.path).awaitTermination()
    assert job.result().isEmpty()


def test_low_stock_job_keeps_state_across_restarts_and_alerts_once(
    spark, queue, tmp_path
):
    inventory = create_df(spark, "raw_inventory", [count(23, days_on(-1))])
    for time_of_day in ("09:00", "12:00", "15:00"):
        queue.publish(
            time_of_day, payload(time_of_day, qty=2, time=timestamp_at(time_of_day))
        )
        job = LowStockAlerts(spark, str(tmp_path / "job"), inventory)
        job.start(queue.path).awaitTermination()
    assert collect_sorted_rows(job.result()) == [
        ("S1", "A", 23, timestamp_at("12:00"), 19)
    ]
    assert collect_sorted_rows(job.levels.read(), "units_sold") == [(6,)]


def test_dead_letter_path_defaults_to_source_path_with_dlq_suffix(
    spark, queue, tmp_path
):
    queue.publish("10:00", b"\xff", payload("t"))
    ingest.start_pos_ingest(
        spark, queue.path, str(tmp_path / "events")
    ).awaitTermination()
    assert collect_sorted_rows(
        ingest.dead_letter_table(spark, f"{queue.path}-dlq").read(), "payload"
    ) == [(b"\xff",)]


@pytest.mark.parametrize("job_class", [StoreRevenue, TrendingProducts])
def test_numeric_overflow_is_quarantined_without_failing_job(
    spark, queue, tmp_path, job_class
):
    job = job_class(spark, str(tmp_path / "job"))
    queue.publish("10:00", payload("t"), *OVERFLOW_PAYLOADS)
    job.start(queue.path).awaitTermination()
    assert set(collect_sorted_rows(job.result(), "units")) == {(1,)}
    assert collect_sorted_rows(job.set_aside.read(), "verdict") == [
        ("oversized",)
    ] * len(OVERFLOW_PAYLOADS)


# Synthetic malformed payloads, each with its expected replay outcome and repairs.
MALFORMED_PAYLOADS = [
    (payload("a").replace(b'"', b"'"), "replayed", "single_quotes"),
    (b"[" + payload("b") + b"]", "replayed", "array_wrapper"),
    (payload("c") * 2, "replayed", "sent_twice"),
    (payload("d") + b" EOT", "replayed", "trailing_text"),
    (payload("e")[:-1] + b', "note": "cr\xe8me"}', "replayed", "latin_1"),
    (payload("f").replace(b'"sku"', b'"SKU"'), "replayed", "key_case"),
    (payload("g", qty="One", price="2,5"), "replayed", "decimal_comma,quantity_text"),
    (payload("h")[:-6], "replayed", "cut_off,unknown_time"),
    (payload("a") + b" again", "already_counted", "trailing_text"),
    (payload("landed") + b" EOT", "already_counted", "trailing_text"),
    (
        payload("accepted", time=timestamp_at("10:01")) + b" EOT",
        "superseded",
        "trailing_text",
    ),
    (payload("b", "OTHER-LINE") + b" EOT", "superseded", "trailing_text"),
    (payload("i", price=12.75).partition(b"75")[0] + b"7", "unrepairable", None),
    (payload("j", store=None), "unrepairable", None),
    (payload("k") + payload("l"), "unrepairable", None),
    (b"", "unrepairable", None),
]


def test_replay_repairs_recoverable_payloads_without_duplicating_sales(spark, tmp_path):
    dead_letters = [
        (message_id, MORNING, data)
        for message_id, (data, *_) in enumerate(MALFORMED_PAYLOADS)
    ]
    messages = [*dead_letters, *dead_letters, (100, MORNING, payload("accepted"))]
    data_dir = write_inputs(
        tmp_path / "input", pos_messages=messages, raw_stream_pos=[event("landed")]
    )
    expected = sorted(
        [*map(event, [*"abcdefg", "landed", "accepted"]), event("h", time=None)]
    )
    for _ in range(2):
        report = queries.dead_letter_replay(spark, data_dir, str(tmp_path))
        outcomes = collect_sorted_rows(report, "message_id", "outcome", "repairs")
        assert outcomes == [
            (message_id, *outcome)
            for message_id, (_, *outcome) in enumerate(MALFORMED_PAYLOADS)
        ]
        events = ingest.event_table(spark, str(tmp_path / "raw_stream_pos")).read()
        assert collect_sorted_rows(events, *INPUT_TABLES["raw_stream_pos"]) == expected


def test_replay_writes_one_event_per_transaction_and_minute(spark, tmp_path):
    messages = [
        (minute, timestamp_at(f"10:0{minute}"), payload("t", qty=minute) + b" EOT")
        for minute in (1, 2)
    ]
    report = queries.dead_letter_replay(
        spark, write_inputs(tmp_path / "input", pos_messages=messages), str(tmp_path)
    )
    assert collect_sorted_rows(report, "outcome", "qty") == [
        ("replayed", 1),
        ("replayed", 2),
    ]
