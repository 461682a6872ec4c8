"""Merge incoming rows into a date-partitioned table.

Only directories containing changed rows are rewritten. Each merge commits once, and passing `batch`
makes it idempotent on replay (see `Table`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstar.operators.frames import sum_columns
from tillstar.operators.sieve import bloom_prefilter, sift
from tillstar.session import cached, reliable_checkpoint
from tillstar.sources.key_days import KeyPartitionIndex, prefilter_by_index
from tillstar.sources.spans import TimeCoverage
from tillstar.sources.table import Day, Table, distinct_days, distinct_folders


def read_overlapping_rows(table: Table, rows: DataFrame, time: str) -> DataFrame:
    """Read the existing rows within the `time` ranges covered by `rows`, including their `_folder`."""
    coverage = TimeCoverage.of(rows, time, table.day_column)
    return table.located(coverage.days).filter(coverage.holds(time))


def amend(
    rows: DataFrame,
    wanted: DataFrame,
    day: str,
    change: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply the transformation `change`, which must affect only rows that match a row in `wanted`.

    Most other rows bypass the shuffle, and input grouped by `day` stays grouped.
    """
    unmatched_df = sift(rows, wanted).filter("NOT maybe_wanted").drop("maybe_wanted")
    return unmatched_df.unionByName(
        change(bloom_prefilter(rows, wanted)).hint("rebalance", day)
    )


def _in_existing_partition(table: Table) -> Column:
    day = col(table.day_column)
    existing_days = table.days()
    return day.isin(sorted(existing_days - {None})) | (
        day.isNull() & lit(None in existing_days)
    )


def _contests(
    stored: DataFrame, rows: DataFrame, keys: list[str], precedence: Column | None
) -> DataFrame:
    """Return the keys on both sides, with the existing row's `_folder` and whether it is superseded (`_beaten`)."""
    if precedence is None:
        return stored.join(rows, keys, "left_semi").select(
            *keys, "_folder", lit(True).alias("_beaten")
        )
    source_df = rows.select(*keys, precedence.alias("_challenger"))
    is_superseded = col("_challenger") < precedence
    return stored.join(source_df, keys).select(
        *keys, "_folder", is_superseded.alias("_beaten")
    )


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    precedence: Column | None = None,
    key_time: str | None = None,
    days: Iterable[Day] | None = None,
    keeps_day: bool = False,
    withdrawn: Column | None = None,
    batch: str | None = None,
    notes: dict | None = None,
    grouped: bool = False,
) -> None:
    """Insert `rows`, replacing existing rows with the same key. Keys in `rows` must be unique and non-null.

    With `precedence`, an incoming row replaces an existing one only if its value is lower. Existing rows
    matching `withdrawn` are deleted first. The search for matches is limited to the time ranges of the key
    column `key_time` in `rows`, or to the given `days`, or else to the partitions found by `KeyPartitionIndex`.
    Set `keeps_day` if keys never move between partitions, to skip matching for rows in new partitions.

    Large loads should be `grouped` by day, so that only potentially conflicting rows are shuffled rather
    than the whole load and the rewritten directories. The Bloom filter for those rows uses only the keys on
    both sides, since all the keys of a large load would saturate it and let every row through.
    """
    if table.has_batch(batch):
        return
    if not table.exists():
        table.append(rows, batch, notes, grouped)
        return
    keys, notes = list(keys), dict(notes or {})
    is_retained = lit(True) if withdrawn is None else ~withdrawn
    folders_with_deletes = (
        set()
        if withdrawn is None
        else distinct_folders(table.located().filter(withdrawn))
    )

    def exclude_keys(df: DataFrame, excluded: DataFrame) -> DataFrame:
        def anti_join(candidates: DataFrame) -> DataFrame:
            return candidates.join(excluded, keys, "left_anti")

        return (
            amend(df, excluded.select(*keys), table.day_column, anti_join)
            if grouped
            else anti_join(df)
        )

    def rewrite_folders(
        folders: set[str], superseded: DataFrame, upserts: DataFrame
    ) -> None:
        retained = exclude_keys(
            table.read_folders(folders | folders_with_deletes).filter(is_retained),
            superseded,
        )
        table.replace_folders(
            folders | folders_with_deletes, retained, upserts, batch, notes, grouped
        )

    with cached(rows):
        source = rows.filter(_in_existing_partition(table)) if keeps_day else rows
        index_hits = None
        if key_time is None and days is None:
            with KeyPartitionIndex(table, keys).opened() as key_index:
                # Checkpoint because a cache would be refreshed when the rows are indexed, and then match them all.
                index_hits = reliable_checkpoint(key_index.matching(rows))
                days = distinct_days(index_hits, "day")
                notes |= key_index.add(rows)
        target = (
            read_overlapping_rows(table, rows, key_time)
            if key_time
            else table.located(days)
        ).filter(is_retained)
        if index_hits is not None:
            target, source = prefilter_by_index(
                index_hits, target, keys
            ), prefilter_by_index(index_hits, source, keys)
        elif grouped:
            target = bloom_prefilter(target, source.select(*keys))
        with cached(_contests(target, source, keys, precedence)) as conflicts:
            superseded = conflicts.filter("_beaten")
            upserts = (
                rows
                if precedence is None
                else exclude_keys(rows, conflicts.filter("NOT _beaten"))
            )
            rewrite_folders(distinct_folders(superseded), superseded, upserts)


def insert_if_absent(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    key_time: str,
    batch: str | None = None,
) -> DataFrame:
    """Append one row per key not already in the table and return the inserted rows, including on replay.

    Rows with the same key must have the same `key_time`. Only existing rows around those timestamps are read,
    so the cost scales with batch size and duplicates are detected however late they arrive.
    """
    if not table.has_batch(batch):
        new_rows = rows.dropDuplicates(list(keys))
        if table.exists():
            new_rows = new_rows.join(
                read_overlapping_rows(table, rows, key_time), list(keys), "left_anti"
            )
        table.append(new_rows, batch)
    return table.last_written()


class IncrementalTotals:
    """Persisted sums of `measures` grouped by `keys`, both of which map column names to SQL types.

    The table is partitioned by `day` if that is one of the keys. Each batch appends its own partial sums,
    which are aggregated on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: dict[str, str],
        measures: dict[str, str],
    ) -> None:
        self._keys, self._measures = keys, measures
        self.table = Table(
            spark,
            path,
            "day" if "day" in keys else None,
            keys | measures,
            fold=self._summed,
        )

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._keys).agg(*sum_columns(*self._measures))

    def add(self, rows: DataFrame, batch: str | None = None) -> None:
        self.table.append(self._summed(rows), batch)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the totals, optionally filtered by a semi join on all columns of `only`."""
        partial_sums = self.table.read()
        return self._summed(
            partial_sums
            if only is None
            else partial_sums.join(only, only.columns, "left_semi")
        )
