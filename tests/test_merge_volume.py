"""Check that merge conflict resolution shuffles data in proportion to the conflicting rows, not the load size."""

from __future__ import annotations

import pytest

from tests.support import (
    timestamp_at,
    count,
    days_on,
    product,
    collect_sorted_rows,
    sale,
    write_inputs,
)
from tillstar.operators import sieve
from tillstar.plans import queries
from tillstar.sources import merge

LARGE_ROW_COUNT = 2_000
SMALL_ROW_COUNT = 40


@pytest.fixture(autouse=True)
def small_sieve(monkeypatch) -> None:
    """Shrink the Bloom filter to 512 bits so test loads saturate it as tens of millions of rows would at full size."""
    monkeypatch.setattr(sieve.sift, "__defaults__", (8,))


@pytest.fixture
def joined(monkeypatch) -> list[int]:
    """Capture the row count on each side of the conflict detection joins."""
    row_counts, find_conflicts = [], merge._contests

    def find_conflicts_spy(target_df, source_df, *args):
        row_counts.extend([target_df.count(), source_df.count()])
        return find_conflicts(target_df, source_df, *args)

    monkeypatch.setattr(merge, "_contests", find_conflicts_spy)
    return row_counts


@pytest.fixture
def busy_shop(tmp_path) -> str:
    """Write two large sales loads, where the second corrects one sale from the first."""
    second_load_kwargs = {"time": timestamp_at("11:00"), "loaded": days_on(1)}
    sales = [sale(f"old{n}") for n in range(LARGE_ROW_COUNT)] + [
        sale(f"new{n}", **second_load_kwargs) for n in range(LARGE_ROW_COUNT)
    ]
    return write_inputs(
        tmp_path,
        raw_sales=[*sales, sale("old0", qty=3, **second_load_kwargs)],
        raw_product_master=[product("A")],
    )


def test_large_late_sales_load_joins_only_corrections(spark, busy_shop, joined):
    fact_df = queries.fct_sales_late_merge(spark, busy_shop)
    assert collect_sorted_rows(fact_df.groupBy("quantity").count()) == [
        (1, 2 * LARGE_ROW_COUNT - 1),
        (3, 1),
    ]
    assert 0 < max(joined) < SMALL_ROW_COUNT


def test_large_incremental_sales_load_shuffles_only_replaced_rows(
    spark, busy_shop, joined, monkeypatch
):
    shuffled_row_counts = []
    original_amend = merge.amend

    def amend_spy(df, key_filter, *args):
        shuffled_row_counts.append(sieve.bloom_prefilter(df, key_filter).count())
        return original_amend(df, key_filter, *args)

    monkeypatch.setattr(merge, "amend", amend_spy)
    fact_df = queries.fct_sales_incremental(spark, busy_shop)
    assert collect_sorted_rows(fact_df.groupBy("quantity").count()) == [
        (1, 2 * LARGE_ROW_COUNT - 1),
        (3, 1),
    ]
    assert 0 < max(shuffled_row_counts) < SMALL_ROW_COUNT
    assert 0 < max(joined) < SMALL_ROW_COUNT


def test_large_inventory_load_joins_only_rows_for_existing_dates(
    spark, tmp_path, joined
):
    next_day = days_on(1)
    inventory = [
        count(9, days_on(day), store=f"S{n}")
        for day in (0, 1)
        for n in range(LARGE_ROW_COUNT)
    ]
    recounts = [count(7, loaded=next_day), count(12, store="S2", loaded=next_day)]
    null_date_rows = [count(5, None), count(4, None, loaded=next_day)]
    fact_df = queries.fct_inventory_late_merge(
        spark,
        write_inputs(tmp_path, raw_inventory=inventory + recounts + null_date_rows),
    )
    assert collect_sorted_rows(fact_df.groupBy("units_on_hand").count()) == [
        (4, 1),
        (7, 1),
        (9, 2 * LARGE_ROW_COUNT - 1),
    ]
    assert 0 < max(joined) < SMALL_ROW_COUNT
