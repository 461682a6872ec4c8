"""A bucketed index that maps a table's key hashes to its date partitions.

A merge joins incoming rows against this index instead of the full table. The bucketed side needs no shuffle,
and only matching partitions are then read. The index is append-only and written before the data, so an
interrupted write or a hash collision can cause false positives but never false negatives.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillstar.operators.frames import optimizer_barrier
from tillstar.operators.sieve import sift
from tillstar.sources.files import Folder
from tillstar.sources.table import Table


def prefilter_by_index(
    index_entries: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key may be in `index_entries`. Follow with an exact join to remove false positives."""
    flagged = sift(
        rows.withColumn("_key_hash", xxhash64(*keys)),
        index_entries.selectExpr("key_hash AS _key_hash"),
    )
    return optimizer_barrier(
        flagged.filter("maybe_wanted").select(*rows.columns), *keys
    )


class KeyPartitionIndex:
    """Key-to-partition index for `table`, rebuilt after any write that did not update the index.

    The bucket count is the session's shuffle partition count at the time the index is built.
    """

    def __init__(self, table: Table, keys: Sequence[str]) -> None:
        self._table = table
        self._name = f"key_days_{uuid.uuid4().hex}"
        metadata = table.notes.get("key_days", {})
        self._is_complete = (metadata.get("version"), metadata.get("keys")) == (
            table.version,
            list(keys),
        )
        buckets = int(table.spark.conf.get("spark.sql.shuffle.partitions"))
        self._layout = (
            metadata
            if self._is_complete
            else {"folder": self._name, "buckets": buckets, "keys": list(keys)}
        )

    @contextmanager
    def opened(self) -> Iterator[KeyPartitionIndex]:
        """Temporarily register the index as an external table, rebuilding it if stale.

        Registration is needed because Spark reads bucketing metadata only from the catalog.
        """
        spark = self._table.spark
        folder = Folder(spark, f"{self._table.path}/_keys/{self._layout['folder']}")
        spark.sql(
            f"""CREATE TABLE {self._name} (key_hash bigint, day date) USING parquet
                CLUSTERED BY (key_hash) INTO {self._layout["buckets"]} BUCKETS LOCATION {folder.sql_location()}"""
        )
        try:
            if not self._is_complete:
                self.add(self._table.read())
            yield self
        finally:
            spark.sql(f"DROP TABLE {self._name}")

    def _entries(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            xxhash64(*self._layout["keys"]), self._table.day_column
        ).toDF("key_hash", "day")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the index entries (`key_hash`, `day`) whose hash matches a key in `rows`."""
        lookup_entries = self._entries(rows).hint("shuffle_hash")
        return self._table.spark.table(self._name).join(
            lookup_entries, "key_hash", "left_semi"
        )

    def add(self, rows: DataFrame) -> dict:
        """Index rows that the table's next write may add, and return the metadata to commit with that write."""
        self._entries(rows).repartition(
            self._layout["buckets"], "key_hash"
        ).write.insertInto(self._name)
        return {"key_days": self._layout | {"version": self._table.version + 1}}
