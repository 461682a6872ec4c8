"""Check that unchanged daily snapshots are condensed map-side, before the shuffle."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import days_on, create_df, settings
from tillstar.operators.history import condense_snapshots

SNAPSHOT_SCHEMA = "id string, size int, day date"


def get_shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan, upstream first."""
    children = node.children()
    child_counts = [
        row_count
        for index in range(children.size())
        for row_count in get_shuffle_row_counts(children.apply(index))
    ]
    return (
        [*child_counts, node.metrics().apply("shuffleRecordsWritten").value()]
        if node.nodeName() == "Exchange"
        else child_counts
    )


def test_snapshots_are_combined_map_side_across_weeks(spark, tmp_path):
    num_keys, path = 50, str(tmp_path / "snapshots")
    rows = [
        (f"k{n}", n, days_on(7 * week)) for week in range(8) for n in range(num_keys)
    ]
    create_df(spark, SNAPSHOT_SCHEMA, rows).coalesce(1).write.parquet(path)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        condensed_df = condense_snapshots(
            spark.read.parquet(path), "id", ["size"], "day"
        )
        assert sorted(map(tuple, condensed_df.collect())) == sorted(rows)
    assert (
        num_keys
        <= get_shuffle_row_counts(condensed_df._jdf.queryExecution().executedPlan())[0]
        <= 2 * num_keys
    )


@pytest.mark.parametrize("first", [date(1969, 10, 1), date(2026, 2, 11)])
def test_long_history_keeps_only_changes_and_monday_snapshots(spark, first):
    size_by_day = {first + timedelta(days=n): n // 10 for n in range(200)}
    conflicting_rows = [
        ("k", size + delta, day)
        for day, size in size_by_day.items()
        for delta in (0, 1)
    ]
    condensed_df = condense_snapshots(
        create_df(spark, SNAPSHOT_SCHEMA, [*conflicting_rows, ("k", -1, None)]),
        "id",
        ["size"],
        "day",
    )
    expected = [
        ("k", size, day)
        for day, size in size_by_day.items()
        if day.weekday() == 0 or (day - first).days % 10 == 0
    ]
    assert sorted(map(tuple, condensed_df.collect())) == expected
