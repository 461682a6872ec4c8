"""Compare the generic operators with brute-force reference implementations on random data."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import asc, col, desc, floor

from tests.support import (
    BASE_DATE,
    timestamp_at,
    days_on,
    create_df,
    in_order,
    collect_sorted_rows,
    settings,
)
from tillstar.operators.graph import co_occurrence_pagerank, connected_components
from tillstar.operators.history import (
    condense_snapshots,
    history_as_of,
    build_scd2_history,
    merge_scd2_snapshot,
)
from tillstar.operators.itemsets import frequent_itemsets
from tillstar.operators.joins import lookup_as_of
from tillstar.operators.series import lower_median, rank_all

HISTORY_SCHEMA = "id string, size int, valid_from timestamp, valid_to timestamp"


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture
def baskets(dice) -> list[list[str]]:
    return [
        sorted(dice.sample("ABCDEFGHIJKL", dice.choice([1, 1, 2, 3, 4, 9, 12])))
        for _ in range(40)
    ]


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, "basket int, item string", rows)


@pytest.mark.parametrize("tile_width", [3, 128])
def test_frequent_itemsets(spark, baskets, tile_width):
    counts = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(basket, size)
    )
    expected = {items: support for items, support in counts.items() if support >= 8}
    assert max(map(len, expected)) == 3 and len(expected) < len(counts)
    actual = frequent_itemsets(
        make_basket_items(spark, baskets), 8, 3, tile_width
    ).collect()
    assert sorted((tuple(items), support) for items, support in actual) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "broadcast_limit, rows_per_task", [("10MB", 100), ("-1", 100), ("-1", 3)]
)
def test_pagerank(spark, baskets, broadcast_limit, rows_per_task):
    weights = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    strength = Counter(node for node, _ in weights.elements())
    scores = dict.fromkeys(strength, 1 / len(strength))
    for _ in range(5):
        contributions = {
            node: sum(scores[n] * weights[n, node] / strength[n] for n in scores)
            for node in scores
        }
        scores = {
            node: 0.15 / len(scores) + 0.85 * contribution
            for node, contribution in contributions.items()
        }

    items_df = make_basket_items(spark, [*baskets, ["loner"]])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = co_occurrence_pagerank(
            items_df, 5, rows_per_task=rows_per_task
        ).collect()
    assert {row.node: row.strength for row in actual} == strength
    assert {row.node: row.score for row in actual} == pytest.approx(scores)


def test_connected_components_on_path_and_star_graphs(spark, dice):
    nodes = dice.sample(range(1000), 200)
    paths = [nodes[:120], nodes[120:122], nodes[122:150]]
    star_nodes = nodes[150:]
    edges = [pair for path in paths for pair in zip(path, path[1:])] + [
        (star_nodes[0], node) for node in star_nodes
    ]
    expected = [
        (node, min(component))
        for component in [*paths, star_nodes]
        for node in component
    ]
    assert collect_sorted_rows(
        connected_components(create_df(spark, "a int, b int", edges * 2))
    ) == sorted(expected)


def test_rank_all_across_range_partitions(spark, dice):
    rows = [(row_id, dice.randint(-5, 20)) for row_id in range(300)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(amount for _, amount in sorted_rows))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        amounts_df = create_df(spark, "id int, amount int", rows)
        ranked_df = rank_all(
            amounts_df, [desc("amount"), asc("id")], "place", total=col("amount")
        )
        actual = collect_sorted_rows(ranked_df, "place", "id", "total", "total_overall")
    assert actual == [
        (n + 1, sorted_rows[n][0], running_totals[n], running_totals[-1])
        for n in range(len(rows))
    ]


def test_lower_median(spark, dice):
    groups = {
        size: [dice.randint(-30, 30) for _ in range(size)] for size in (1, 2, 7, 8, 200)
    }
    values_df = create_df(
        spark,
        "size int, value int",
        [(size, value) for size in groups for value in groups[size]],
    )
    medians_df = lower_median(
        values_df, ["size"], "value", bucket=floor(col("value") / 10)
    )
    assert collect_sorted_rows(medians_df) == [
        (size, statistics.median_low(groups[size]), size) for size in groups
    ]


def test_incremental_scd2_merge_matches_full_rebuild(spark, dice):
    days = [days_on(offset) for offset in range(4)]
    rows = [
        (key, dice.choice([1, 1, 2, None]), day)
        for day in days
        for key in dice.sample("abcdefgh", 6)
    ]
    snapshots_df = create_df(spark, "id string, size int, day date", rows)
    full_history_df = build_scd2_history(snapshots_df, "id", ["size"], "day")

    versions = []
    for day in days:
        current_df = snapshots_df.filter(col("day") == day)
        versions = collect_sorted_rows(
            merge_scd2_snapshot(
                create_df(spark, HISTORY_SCHEMA, versions),
                current_df,
                "id",
                ["size"],
                day,
            )
        )
        assert versions == collect_sorted_rows(history_as_of(full_history_df, day))
    assert versions == collect_sorted_rows(
        merge_scd2_snapshot(
            create_df(spark, HISTORY_SCHEMA, versions), current_df, "id", ["size"], day
        )
    )


def test_condense_snapshots_preserves_changes_with_duplicates_and_gaps(spark, dice):
    days = [days_on(offset) for offset in range(-10, 30)]
    rows = [
        (key, dice.choice([1, 2, 2, 3, None]), day)
        for day in days
        for key in dice.choices("abcde", k=9)
    ]
    candidate_sizes = defaultdict(list)
    for key, size, day in rows:
        candidate_sizes[key, day].append(size)
    deduplicated = {
        key_and_day: min(sizes, key=lambda size: (size is None, size))
        for key_and_day, sizes in candidate_sizes.items()
    }
    expected = {
        (key, size, day)
        for (key, day), size in deduplicated.items()
        if day.weekday() == 0
        or deduplicated.get((key, day - timedelta(days=1)), "absent") != size
    }
    condensed_df = condense_snapshots(
        create_df(spark, "id string, size int, day date", rows), "id", ["size"], "day"
    )
    assert collect_sorted_rows(condensed_df) == in_order(expected)
    assert len(expected) < len(deduplicated)


def test_scd2_merge_rejects_change_older_than_current_version(spark):
    history_df = create_df(
        spark, HISTORY_SCHEMA, [("a", 1, timestamp_at("12:00"), None)]
    )
    current_df = create_df(spark, "id string, size int", [("a", 2)])
    with pytest.raises(PySparkException, match="must be later"):
        merge_scd2_snapshot(history_df, current_df, "id", ["size"], BASE_DATE).collect()


def test_as_of_lookup_handles_gaps_and_multi_page_histories(spark, dice):
    def hours_to_timestamp(offset):
        return (
            None if offset is None else timestamp_at("00:00") + timedelta(hours=offset)
        )

    history = []
    for key, num_versions in {
        "one": 1,
        "full page": 64,
        "page and one": 65,
        "long": 300,
    }.items():
        start = 0
        for size in range(num_versions):
            end = start + dice.choice([0, 1, 3] if key == "long" else [1, 2])
            is_open = size == num_versions - 1 and key != "full page"
            history.append(
                (
                    key,
                    size,
                    hours_to_timestamp(start),
                    None if is_open else hours_to_timestamp(end),
                )
            )
            start = end + dice.choice([0, 0, 1])
    dice.shuffle(history)
    keys = {version[0] for version in history} | {"unknown", None}
    probes = [
        (key, hours_to_timestamp(offset))
        for key in keys
        for offset in [None, *range(-1, 600)]
    ]

    def get_size_as_of(key, time):
        candidates = [
            version
            for version in history
            if version[0] == key and time and version[2] <= time
        ]
        return next(
            (size for _, size, _, end in candidates if end is None or time < end), None
        )

    probes_df = create_df(spark, "id string, time timestamp", probes)
    history_df = create_df(spark, HISTORY_SCHEMA, history)
    expected = in_order((*probe, get_size_as_of(*probe)) for probe in probes)
    assert (
        collect_sorted_rows(lookup_as_of(probes_df, history_df, "id", "time", ["size"]))
        == expected
    )
