"""Load a feed's text lines into its raw table and quarantine malformed lines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillstar.operators.frames import union_by_name
from tillstar.schemas import RAW_TABLES, Feed
from tillstar.session import cached
from tillstar.sources.landing import Delivery
from tillstar.sources.table import Day, Table, is_grouped_by_day
from tillstar.sources.validation import (
    parse_lines,
    select_valid_rows,
    select_rejected_lines,
)

_REJECT_COLUMNS = {
    "file_date": "date",
    "delivery": "int",
    "line_text": "string",
    "reason": "string",
    "bad_column": "string",
}


class FeedTables:
    """A feed's raw and quarantine tables in a warehouse directory, both partitioned by file date."""

    def __init__(self, spark: SparkSession, warehouse: str, feed: Feed) -> None:
        self.feed = feed
        columns = RAW_TABLES[feed.table]
        self.raw = Table(
            spark, f"{warehouse}/{feed.table}", "load_date", columns, clustered=True
        )
        self.quarantine = Table(
            spark, f"{warehouse}/rejected_{feed.name}", "file_date", _REJECT_COLUMNS
        )

    def _by_day(self, metadata_key: str) -> dict:
        return {
            date.fromisoformat(day): value
            for day, value in self.raw.notes.get(metadata_key, {}).items()
        }

    def deliveries(self) -> dict[date, int]:
        """Return the delivery number loaded for each day."""
        return self._by_day("deliveries")

    def versions(self) -> dict[date, str]:
        """Return the delivery version loaded for each day, which downstream jobs use to detect reloads."""
        return self._by_day("versions")

    def days(self) -> set[Day]:
        """Return every day that has rows, rejected lines or a loaded delivery."""
        return self.raw.days() | self.quarantine.days() | set(self.deliveries())

    def adopt(self, rows: DataFrame) -> None:
        """Bootstrap the raw table from historical rows, in any order, unless it already exists."""
        if not self.raw.exists():
            table = Table(self.raw.spark, self.raw.path, "load_date")
            table.append(rows, grouped=is_grouped_by_day(rows, "load_date"))

    def load(
        self,
        lines: DataFrame,
        deliveries: Sequence[Delivery],
        dropping: Iterable[Day] = (),
    ) -> None:
        """Parse `lines`, overwrite the deliveries' date partitions, and drop the partitions in `dropping`."""
        text_if_rejected = when(col("reason").isNotNull(), col("line_text"))
        with cached(
            parse_lines(lines, self.feed).withColumn("line_text", text_if_rejected)
        ) as parsed:
            self.store(
                select_valid_rows(parsed, self.feed),
                select_rejected_lines(parsed, self.feed),
                deliveries,
                dropping,
            )

    def store(
        self,
        valid_df: DataFrame,
        rejected_df: DataFrame,
        deliveries: Sequence[Delivery],
        dropping: Iterable[Day] = (),
    ) -> None:
        """Write already parsed data, replacing partitions as `load` does. `valid_df` may omit or add columns.

        The raw table holds the delivery metadata and commits last, so an interrupted load
        is retried in full.
        """
        days = {*dropping, *(delivery.day for delivery in deliveries)}

        def merge_metadata(metadata_key: str, updates: dict) -> dict:
            retained = {
                day: value
                for day, value in self._by_day(metadata_key).items()
                if day not in days
            }
            return {
                metadata_key: {
                    str(day): value for day, value in (retained | updates).items()
                }
            }

        metadata = merge_metadata(
            "deliveries", {delivery.day: delivery.number for delivery in deliveries}
        )
        metadata |= merge_metadata(
            "versions", {delivery.day: delivery.version for delivery in deliveries}
        )
        self.quarantine.replace_days(days, rejected_df)
        self.raw.replace_days(
            days, union_by_name([self.raw.read([]), valid_df]), notes=metadata
        )
