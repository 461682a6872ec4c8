"""Tests for table storage and merge operations."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    BASE_DATE,
    timestamp_at,
    crash_before_commit,
    days_on,
    create_df,
    corrupt_input_files,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tillstar.sources import table as tables
from tillstar.sources.key_days import KeyPartitionIndex
from tillstar.sources.merge import (
    IncrementalTotals,
    insert_if_absent,
    read_overlapping_rows,
    upsert,
)
from tillstar.sources.table import Table

NEXT_DAY = days_on(1)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "stock"), "day")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "id string, units bigint, day date", values)


def test_interrupted_write_preserves_previous_version(spark, table, rows):
    table.append(rows(("a", 1, BASE_DATE), ("b", 2, None)))
    with crash_before_commit("stock", version=2):
        table.overwrite(rows(("c", 3, BASE_DATE)))
    assert collect_sorted_rows(Table(spark, table.path).read()) == [
        ("a", 1, BASE_DATE),
        ("b", 2, None),
    ]
    assert len(table.unused_folders()) == 1


def test_self_overwrite_preserves_reader_snapshot(table, rows):
    table.append(rows(("a", 1, BASE_DATE)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("units", col("units") + 1))
    assert collect_sorted_rows(snapshot_df, "units") == [(1,)]
    assert collect_sorted_rows(table.read(), "units") == [(2,)]


def test_append_rejects_schema_mismatch(table, rows):
    table.append(rows(("a", 1, BASE_DATE)))
    with pytest.raises(ValueError, match="holds"):
        table.append(rows(("b", 1, BASE_DATE)).drop("units"))


def test_upsert_moves_row_between_partitions_without_rewriting_others(table, rows):
    table.append(rows(("a", 5, BASE_DATE), ("b", 5, BASE_DATE), ("c", 5, None)))
    null_partition_files = table.read([None]).inputFiles()
    upsert(
        table,
        rows(("a", 4, NEXT_DAY), ("c", 6, BASE_DATE), ("d", 9, BASE_DATE)),
        ["id"],
        precedence=col("units"),
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", 4, NEXT_DAY),
        ("b", 5, BASE_DATE),
        ("c", 5, None),
        ("d", 9, BASE_DATE),
    ]
    assert table.read([None]).inputFiles() == null_partition_files


def test_upsert_with_explicit_days_prunes_other_partitions(table, rows):
    table.append(rows(("a", 5, BASE_DATE), ("b", 5, None), ("c", 5, NEXT_DAY)))
    corrupt_input_files(table.read([NEXT_DAY]))
    upsert(
        table,
        rows(("a", 4, BASE_DATE), ("b", 3, None)),
        ["id"],
        precedence=col("units"),
        days=[BASE_DATE, None],
    )
    assert collect_sorted_rows(table.read([BASE_DATE, None])) == [
        ("a", 4, BASE_DATE),
        ("b", 3, None),
    ]


def test_successive_upserts_do_not_repeatedly_rewrite_unchanged_rows(table, rows):
    table.append(rows(("a", 1, BASE_DATE), ("b", 1, BASE_DATE)))
    upsert(table, rows(("b", 2, BASE_DATE), ("c", 1, BASE_DATE)), ["id"])
    unchanged_rows = collect_sorted_rows(table.located().filter("id = 'a'"))
    upsert(table, rows(("c", 2, BASE_DATE), ("d", 1, BASE_DATE)), ["id"])
    assert collect_sorted_rows(table.read(), "id", "units") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
        ("d", 1),
    ]
    assert collect_sorted_rows(table.located().filter("id = 'a'")) == unchanged_rows


def test_upsert_reads_only_partitions_with_matching_keys(table, rows):
    table.append(rows(("a", 5, BASE_DATE), ("old", 5, None)))
    upsert(table, rows(("b", 5, NEXT_DAY)), ["id"])
    corrupt_input_files(table.read([None]))
    upsert(table, rows(("a", 1, days_on(2)), ("b", 2, days_on(2))), ["id"])
    assert collect_sorted_rows(table.read(map(days_on, range(3)))) == [
        ("a", 1, days_on(2)),
        ("b", 2, days_on(2)),
    ]


def test_key_index_is_not_shuffled_and_reflects_other_writes(spark, table, rows):
    table.append(rows(("a", 5, BASE_DATE)))
    upsert(table, rows(("b", 5, BASE_DATE)), ["id"])
    table.append(rows(("c", 5, NEXT_DAY)))
    with KeyPartitionIndex(table, ["id"]).opened() as key_index, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        matched_df = key_index.matching(rows(("c", 1, None)))
        assert "Bucketed: true" in get_physical_plan(matched_df)
        assert get_physical_plan(matched_df).count("Exchange") == 1
        assert collect_sorted_rows(matched_df, "day") == [(NEXT_DAY,)]


def test_late_arriving_row_adds_only_its_timestamp_to_scan_filter(spark, table):
    def create_timestamp_df(*timestamps):
        return create_df(
            spark, "time timestamp, day date", [(ts, ts.date()) for ts in timestamps]
        )

    times_of_day = [
        f"{hour:02}:{minute_tens}0" for hour in range(24) for minute_tens in range(6)
    ]
    table.append(
        create_timestamp_df(
            *[
                timestamp_at(time, day)
                for day in (BASE_DATE, NEXT_DAY)
                for time in times_of_day
            ]
        )
    )
    late_ts = timestamp_at("03:10")
    start_ts = timestamp_at("20:00", NEXT_DAY)
    end_ts = timestamp_at("20:20", NEXT_DAY)
    overlap_df = read_overlapping_rows(
        table, create_timestamp_df(late_ts, start_ts, end_ts), "time"
    )
    assert collect_sorted_rows(overlap_df, "time") == [
        (late_ts,),
        (start_ts,),
        (timestamp_at("20:10", NEXT_DAY),),
        (end_ts,),
    ]
    assert "PushedFilters: [Or(" in get_physical_plan(overlap_df)


def test_incremental_totals_are_idempotent_and_bound_folder_count(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_TIER", 3)
    totals = IncrementalTotals(
        spark, str(tmp_path), {"id": "string", "day": "date"}, {"units": "bigint"}
    )
    for batch_id in range(19):
        for _ in range(2):
            totals.add(
                rows(("a", 1, BASE_DATE), ("a", 2, BASE_DATE)), f"job/{batch_id}"
            )
        assert len(totals.table.folders) <= 6
    assert collect_sorted_rows(totals.table.read(), "units") == [(3,), (27,), (27,)]
    assert collect_sorted_rows(totals.read(), "id", "units") == [("a", 57)]


def test_compaction_preserves_rows_and_replay_idempotency(table, rows):
    def insert_batch(batch_id: str, *ids: str) -> list[tuple]:
        batch_df = rows(*[(key, 1, BASE_DATE) for key in ids]).withColumn(
            "time", lit(timestamp_at("10:00"))
        )
        return collect_sorted_rows(
            insert_if_absent(table, batch_df, ["id"], "time", batch_id), "id"
        )

    assert insert_batch("job/0", "a", "a") == [("a",)]
    assert insert_batch("job/1", "a", "b") == [("b",)]
    assert insert_batch("job/2", "b", "c") == [("c",)]
    table.compact()
    assert insert_batch("job/2", "b", "c") == [("c",)]
    assert collect_sorted_rows(table.read(), "id") == [("a",), ("b",), ("c",)]
    assert len(table.read().inputFiles()) == 2
    assert len(table.unused_folders()) == 2
