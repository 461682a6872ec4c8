"""Time ranges covered by a batch, expressed as a predicate that can be pushed down to the Parquet scan."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, timestamp_micros, unix_micros

from tillstar.functions.days import CALENDAR_START
from tillstar.sources.table import Day

# To limit predicate size, only this many of the widest gaps are skipped. Narrower gaps are scanned.
_MAX_SKIPPED_GAPS = 15


@dataclass(frozen=True)
class TimeCoverage:
    """The days and time ranges, in epoch microseconds, that cover all timestamps in a batch."""

    days: set[Day]
    spans: list[tuple[int, int]]

    @classmethod
    def of(cls, rows: DataFrame, time_col: str, day_col: Column | str) -> TimeCoverage:
        """Compute coverage from hourly min/max timestamps, so a late row does not pull in the intervening period."""
        micros = unix_micros(time_col)
        by_hour = rows.filter(micros.isNotNull()).groupBy(
            day_col, hour(time_col), col(time_col) < CALENDAR_START
        )
        bounds = sorted(
            by_hour.agg(F.min(micros), F.max(micros)).collect(), key=lambda row: row[-2]
        )
        if not bounds:
            return cls(set(), [])
        starts = [row[-2] for row in bounds]
        ends = list(accumulate((row[-1] for row in bounds), max))
        gaps_widest_first = sorted(
            range(1, len(bounds)), key=lambda i: ends[i - 1] - starts[i]
        )
        splits = [0, *sorted(gaps_widest_first[:_MAX_SKIPPED_GAPS]), len(bounds)]
        return cls(
            {row[0] for row in bounds},
            [(starts[start], ends[stop - 1]) for start, stop in pairwise(splits)],
        )

    def holds(self, time_col: str, margin_micros: int = 0) -> Column:
        """Return a predicate that is true when `time_col` is inside any range or within `margin_micros` of one."""

        def to_timestamp(micros: int) -> Column:
            return timestamp_micros(lit(micros))

        bounds = [
            (to_timestamp(start - margin_micros), to_timestamp(end + margin_micros))
            for start, end in self.spans
        ]
        return reduce(
            or_, [col(time_col).between(*span) for span in bounds], lit(False)
        )
