"""The landing zone: daily CSV files in `<feed>/<yyyy-MM-dd>/` directories.

Files directly under a date directory are its first delivery. Corrections go in `delivery-<n>`
subdirectories, and the highest number supersedes all lower ones. A delivery may contain any number
of files, so large deliveries can be written and read in parallel. Data overwritten by an export is
archived under `_replaced/`, which readers ignore.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substring_index, translate, when

from tillstar.functions.csv_lines import has_line_break
from tillstar.operators.frames import literal_rows
from tillstar.schemas import FEEDS, RAW_TABLES, Feed, to_ddl
from tillstar.session import configure
from tillstar.sources.files import File, Folder

_DAY_PATTERN = r"\d{4}-\d\d-\d\d"
_DELIVERY_PREFIX = "delivery-"
_DELIVERY_PATTERN = rf"{_DELIVERY_PREFIX}(-?\d+)"

# Escape quotes by doubling them, treat backslashes as literals, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Delivery:
    """The files that make up one version of a feed's data for a day."""

    day: date
    number: int
    files: tuple[File, ...]

    @property
    def version(self) -> str:
        """A fingerprint that changes when a file is added to the delivery or redelivered."""
        file_metadata = sorted(
            (name.rpartition("/")[2], *rest) for name, *rest in self.files
        )
        return f"{self.number}-{hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:16]}"


def with_delivery_metadata(rows: DataFrame) -> DataFrame:
    """Add `file_date` and `delivery` columns derived from each row's landing file path.

    This runs for every line, so it avoids regular expressions and failing casts, both of which are slow.
    """

    def parent_dir_name(levels_up: int) -> Column:
        return substring_index(
            substring_index("_metadata.file_path", "/", -1 - levels_up), "/", 1
        )

    is_correction = parent_dir_name(1).startswith(_DELIVERY_PREFIX)
    number = substring_index(parent_dir_name(1), _DELIVERY_PREFIX, -1).try_cast("int")
    day = (
        when(is_correction, parent_dir_name(2))
        .otherwise(parent_dir_name(1))
        .try_cast("date")
    )
    delivery = when(is_correction, number).otherwise(1)
    return rows.select(day.alias("file_date"), delivery.alias("delivery"), "*")


def _format_csv_field(column: str, data_type: str) -> Column:
    """Format a column for a CSV feed. Spark's default timestamp format would add a time zone and milliseconds."""
    if data_type != "timestamp":
        return col(column)
    return translate(col(column).cast("string"), " ", "T").alias(column)


def _format_file_line(text: Column) -> Column:
    """Escape a line so that its validation result is unchanged when it is read back from a file.

    A line with an embedded line break is malformed. To keep it a single malformed line, it is written as
    an unterminated quoted field with its line breaks escaped. A line that starts with a byte order
    mark is preceded by an empty line, since readers strip the BOM from the start of a file.
    """
    escaped = text
    for character, replacement in (('"', '""'), ("\r", r"\r"), ("\n", r"\n")):
        escaped = F.replace(escaped, lit(character), lit(replacement))
    return (
        when(has_line_break(text), concat(lit('"'), escaped))
        .when(text.startswith("\ufeff"), concat(lit("\n"), text))
        .otherwise(text)
    )


class Landing:
    """Reads and writes feed deliveries in the landing zone under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self._folder = Folder(spark, root)
        self.root = self._folder.root

    def days(self, feed: Feed) -> list[date]:
        """List the dates that have a directory for this feed, in ascending order."""
        return [
            date.fromisoformat(name)
            for name in self._folder.children(feed.name)
            if re.fullmatch(_DAY_PATTERN, name)
        ]

    def deliveries(self, feed: Feed, day: date) -> list[Delivery]:
        """List a day's deliveries in ascending order of delivery number."""
        files_by_number = defaultdict(list)
        for file in self._folder.files(f"{feed.name}/{day}"):
            correction_match = re.fullmatch(_DELIVERY_PATTERN, file.name.split("/")[2])
            files_by_number[int(correction_match[1]) if correction_match else 1].append(
                file
            )
        return [
            Delivery(day, number, tuple(sorted(files)))
            for number, files in sorted(files_by_number.items())
        ]

    def latest_delivery(self, feed: Feed, day: date) -> Delivery | None:
        """Return a day's highest-numbered delivery, or None if no file has arrived."""
        return next(reversed(self.deliveries(feed, day)), None)

    def latest_deliveries(self, feed: Feed) -> list[Delivery]:
        """Return the latest delivery for each day that has one."""
        return [
            delivery
            for day in self.days(feed)
            if (delivery := self.latest_delivery(feed, day))
        ]

    def _paths(self, deliveries: Iterable[Delivery | None]) -> list[str]:
        return [
            f"{self.root}/{file.name}"
            for delivery in deliveries
            if delivery
            for file in delivery.files
        ]

    def read_lines(self, deliveries: Iterable[Delivery]) -> DataFrame:
        """Read raw lines for validation, with columns `file_date`, `delivery` and `line_text`."""
        return with_delivery_metadata(
            self.spark.read.schema("line_text string").text(self._paths(deliveries))
        )

    def by_first_line(self, delivery: Delivery) -> dict[str, Delivery]:
        """Group a delivery's files by their first line."""
        files_by_line = defaultdict(list)
        for file in delivery.files:
            files_by_line[self._folder.first_line(file.name)].append(file)
        return {
            line: replace(delivery, files=tuple(files))
            for line, files in files_by_line.items()
        }

    def read_csv(self, feed: Feed, day: date | None = None) -> DataFrame:
        """Read typed rows for one day or all days from files known to be well formed, such as exports.

        Unlike the line-by-line loader, this supports multiline quoted fields and fails on a malformed row.
        """
        deliveries = (
            self.latest_deliveries(feed)
            if day is None
            else [self.latest_delivery(feed, day)]
        )
        paths = self._paths(deliveries)
        if not paths:
            return literal_rows(self.spark, [], to_ddl(RAW_TABLES[feed.table]))
        reader = self.spark.read.schema(to_ddl(feed.columns)).options(
            **_CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
        )
        return with_delivery_metadata(reader.csv(paths)).select(
            *feed.columns, col("file_date").alias("load_date")
        )

    def write_csv(self, feed: Feed, rows: DataFrame) -> None:
        """Export rows to one directory per `load_date`, archiving and replacing any existing one."""
        fields = [
            _format_csv_field(column, data_type)
            for column, data_type in feed.columns.items()
        ]
        with self._folder.draft() as staging_dir:
            by_day = rows.select(*fields, "load_date").hint("rebalance", "load_date")
            by_day.write.partitionBy("load_date").options(**_CSV_OPTIONS).csv(
                f"{self.root}/{staging_dir}"
            )
            for folder, (day,) in self._partitions(staging_dir, depth=1):
                day_folder = f"{feed.name}/{day}"
                if self._folder.exists(day_folder):
                    self._folder.move(
                        day_folder, f"_replaced/{day_folder}/{uuid.uuid4().hex}"
                    )
                self._folder.move(folder, day_folder)

    def write_lines(self, lines: DataFrame) -> None:
        """Write text lines (`feed`, `file_date`, `delivery`, `line_id`, `line_text`) as landing files."""
        partition_cols = ["feed", "file_date", "delivery"]
        sorted_lines = (
            lines.filter(col("feed").isin(*FEEDS))
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols, "line_id")
            .select(*partition_cols, _format_file_line(col("line_text")))
        )
        with self._folder.draft() as staging_dir:
            sorted_lines.write.partitionBy(*partition_cols).text(
                f"{self.root}/{staging_dir}"
            )
            for folder, (feed, day, number) in self._partitions(
                staging_dir, depth=len(partition_cols)
            ):
                for part, name in enumerate(self._folder.children(folder)):
                    self._folder.move(
                        f"{folder}/{name}",
                        f"{folder}/{feed}{f'-{part}' if part else ''}.csv",
                    )
                self._deliver(folder, feed, day, int(number))

    def _partitions(self, folder: str, depth: int) -> Iterator[tuple[str, list[str]]]:
        """Yield each leaf directory of a partitioned write with its partition values."""
        if depth == 0:
            yield folder, []
            return
        for child in self._folder.children(folder):
            for leaf_dir, values in self._partitions(f"{folder}/{child}", depth - 1):
                yield leaf_dir, [child.partition("=")[2], *values]

    def _deliver(self, staging_dir: str, feed: str, day: str, number: int) -> None:
        """Publish a staged delivery with an atomic rename, so file watchers never see a partial delivery.

        Does nothing if the delivery already exists.
        """
        day_folder = f"{feed}/{day}"
        if any(
            delivery.number == number
            for delivery in self.deliveries(FEEDS[feed], date.fromisoformat(day))
        ):
            return
        is_first = number == 1 and not self._folder.exists(day_folder)
        self._folder.move(
            staging_dir,
            day_folder if is_first else f"{day_folder}/{_DELIVERY_PREFIX}{number}",
        )
