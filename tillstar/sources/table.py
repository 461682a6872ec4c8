"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are written, and fails if
the job also reads that folder. Instead, each write goes to a new folder and is committed by
creating a small version file that lists the table's active folders. If a job fails midway, the
previous version remains current. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    spark_partition_id,
    substring_index,
)

from tillstar.operators.frames import literal_rows
from tillstar.schemas import to_ddl, quoted
from tillstar.session import configure, run_concurrently
from tillstar.sources.files import Folder

Day = date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Streaming writes compact this many same-tier folders of a partition into one folder of the next tier.
# This keeps both the folder count and write amplification logarithmic.
FOLDERS_PER_TIER = 8

# Hexadecimal keys and IDs dominate table size. Zstandard halves them, while Snappy saves nothing.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def distinct_days(df: DataFrame, day: Column | str) -> set[Day]:
    """Collect the distinct dates in `df` for partition pruning."""
    return {row[0] for row in df.select(day).distinct().collect()}


def distinct_folders(df: DataFrame) -> set[str]:
    """Collect the distinct `_folder` values of rows read with `Table.located`."""
    return {row[0] for row in df.select("_folder").distinct().collect()}


def is_grouped_by_day(df: DataFrame, day: str) -> bool:
    """Return whether writing without a shuffle would produce at most a few files per task and per day."""
    task_days = df.select(spark_partition_id().alias("_task"), day).distinct()
    n_files, n_tasks, n_days = task_days.agg(
        count("*"), count_distinct("_task"), count_distinct(day)
    ).first()
    return n_files <= 2 * (n_tasks + n_days)


def _parse_tier(folder: str) -> int:
    match = re.search(r"-tier(\d+)", folder)
    return int(match[1]) if match else 0


def _parse_partition_day(folder: str) -> Day:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


@dataclass(frozen=True)
class _TableVersion:
    """Manifest of a table version: folders `added` by the latest write and `kept` from earlier writes."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    day_column: str | None = None
    kept: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    batch: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return self.kept + self.added


class Table:
    """A versioned Parquet table, optionally partitioned by the date column `day_column`.

    If `columns` (name to SQL type) is given, the table reads as empty before its first write. Rows are
    shuffled by day before writing, unless `clustered` indicates that they are already grouped by day.
    Pass `grouped` to skip the shuffle for a single write.
    Compaction applies `fold`, which may merge rows that would otherwise be merged on read.

    Every write accepts two optional arguments. `batch` is the micro-batch ID; replaying the last
    committed batch is a no-op. `notes` is lightweight metadata, such as progress, committed atomically
    with the rows. Micro-batch writes also compact the small folders left by earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = None,
        columns: dict[str, str] | None = None,
        clustered: bool = False,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.spark = configure(spark)
        self._clustered = clustered
        self._fold = fold
        self._folder = Folder(spark, path)
        self._known = _TableVersion(columns=columns or {}, day_column=day_column)

    @property
    def path(self) -> str:
        return self._folder.root

    @property
    def day_column(self) -> str | None:
        return self._current().day_column

    @property
    def notes(self) -> dict[str, Any]:
        return self._current().notes

    @property
    def version(self) -> int:
        return self._current().number

    @property
    def folders(self) -> list[str]:
        return self._current().folders

    def exists(self) -> bool:
        return self.version > 0

    def has_batch(self, batch: str | None) -> bool:
        """Return whether `batch` is the last committed micro-batch, which indicates a replay."""
        return batch is not None and self._current().batch == batch

    def days(self) -> set[Day]:
        """Return the partition dates that contain rows."""
        return {_parse_partition_day(folder) for folder in self._current().folders}

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `days`. Later writes do not affect the result."""
        return self.located(days).drop("_folder")

    def read_newest(self) -> DataFrame:
        """Read the partitions that can contain the latest row: the most recent date and the null partition."""
        return self.read({None, max(self.days() - {None}, default=None)})

    def located(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Return the same rows as `read`, with each row's source folder in a `_folder` column."""
        folders = self._current().folders
        if days is not None:
            selected_days = set(days)
            folders = [
                folder
                for folder in folders
                if _parse_partition_day(folder) in selected_days
            ]
        return self._scan(folders)

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data folders."""
        return self._scan(sorted(folders)).drop("_folder")

    def last_written(self) -> DataFrame:
        """Read the rows added by the latest write."""
        return self.read_folders(self._current().added)

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        notes: dict | None = None,
        grouped: bool = False,
    ) -> None:
        """Append rows, creating the table if it does not exist."""
        self._commit(df, self._current().folders, batch, notes, grouped=grouped)

    def overwrite(
        self,
        df: DataFrame,
        batch: str | None = None,
        notes: dict | None = None,
        grouped: bool = False,
    ) -> None:
        """Replace all rows with `df`, which may be derived from this table."""
        self._commit(df, [], batch, notes, grouped=grouped)

    def replace_days(
        self,
        days: Iterable[Day],
        df: DataFrame,
        batch: str | None = None,
        notes: dict | None = None,
    ) -> None:
        """Atomically drop the partitions for `days` and append `df`. Other partitions are not rewritten."""
        dropped_days = set(days)
        kept = [
            folder
            for folder in self._current().folders
            if _parse_partition_day(folder) not in dropped_days
        ]
        self._commit(df, kept, batch, notes)

    def replace_folders(
        self,
        folders: set[str],
        retained_df: DataFrame,
        new_df: DataFrame,
        batch: str | None = None,
        notes: dict | None = None,
        grouped: bool = False,
    ) -> None:
        """Atomically replace the contents of `folders` with `retained_df` and append `new_df`.

        New rows are the most likely to be replaced again soon. They are written to separate
        folders so that the next replacement does not have to rewrite the older rows.
        """
        kept = [folder for folder in self._current().folders if folder not in folders]
        self._commit(
            new_df,
            kept,
            batch,
            notes,
            carried=[retained_df] if folders else [],
            grouped=grouped,
        )

    def compact(self) -> None:
        """Compact partitions fragmented by small writes, without changing the data.

        The latest write is excluded because a replay of its micro-batch still needs it.
        """
        if fragmented_folders := self._crowded(self._current().kept, 2):
            self._merge_folders(fragmented_folders)

    def unused_folders(self) -> list[str]:
        """List the data folders that were replaced or never committed.

        They are not deleted here because a reader may still be using an older version. They are
        safe to delete once all currently running jobs have finished.
        """
        used, unused = set(self._current().folders), []
        for write_dir in (
            name for name in self._folder.children() if name.startswith("write=")
        ):
            partitions = (
                [f"{write_dir}/{day}" for day in self._folder.children(write_dir)]
                if self.day_column
                else []
            )
            if used.isdisjoint([write_dir, *partitions]):
                unused.append(write_dir)
            else:
                unused += [folder for folder in partitions if folder not in used]
        return [f"{self.path}/{folder}" for folder in unused]

    def _current(self) -> _TableVersion:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a directory listing."""
        latest, step = self._known.number, 1
        while step:
            if self._folder.exists(_version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest > self._known.number:
            self._known = _TableVersion(
                **json.loads(self._folder.read_text(_version_file(latest)))
            )
        return self._known

    def _publish(self, version: _TableVersion) -> None:
        """Commit a version file. Fails if another writer has already committed that version number."""
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version

    def _scan(self, folders: list[str]) -> DataFrame:
        columns = self._known.columns
        if not columns:
            raise FileNotFoundError(f"no table at {self.path}")
        if not folders:
            return literal_rows(
                self.spark, [], to_ddl({**columns, "_folder": "string"})
            )
        depth = folders[0].count("/") + 1
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -1 - depth), "/", depth
        )
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        df = reader.parquet(*[f"{self.path}/{name}" for name in folders])
        return df.select(*map(quoted, columns), folder.alias("_folder"))

    def _crowded(self, folders: Iterable[str], min_folders: int) -> set[str]:
        """Group `folders` by partition and return those in groups of at least `min_folders`."""
        by_day = defaultdict(list)
        for folder in folders:
            by_day[
                _parse_partition_day(folder) if self._known.day_column else None
            ].append(folder)
        return {
            folder
            for group in by_day.values()
            if len(group) >= min_folders
            for folder in group
        }

    def _merge_folders(self, folders: set[str]) -> None:
        current = self._current()
        merged = self._write_files(
            self._fold(self.read_folders(folders)), max(map(_parse_tier, folders)) + 1
        )
        kept = [folder for folder in current.kept if folder not in folders]
        self._publish(replace(current, number=current.number + 1, kept=kept + merged))

    def _compact_full_tiers(self, tier: int = 0) -> None:
        tier_folders = (
            folder for folder in self._current().kept if _parse_tier(folder) == tier
        )
        if folders_to_compact := self._crowded(tier_folders, FOLDERS_PER_TIER):
            self._merge_folders(folders_to_compact)
            self._compact_full_tiers(tier + 1)

    def _write_files(
        self, df: DataFrame, tier: int = 0, grouped: bool = False
    ) -> list[str]:
        target = f"write=v{self._known.number + 1}-tier{tier}-{uuid.uuid4().hex[:12]}"
        day_column = self._known.day_column
        if day_column is None:
            df.write.options(**PARQUET_OPTIONS).parquet(f"{self.path}/{target}")
            return [target]
        if not (grouped or self._clustered):
            # Rebalance so that small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", day_column)
        df.write.options(**PARQUET_OPTIONS).partitionBy(day_column).parquet(
            f"{self.path}/{target}"
        )
        return [f"{target}/{partition}" for partition in self._folder.children(target)]

    def _commit(
        self,
        df: DataFrame,
        kept: list[str],
        batch: str | None,
        notes: dict | None,
        carried: Sequence[DataFrame] = (),
        grouped: bool = False,
    ) -> None:
        """Write `df`, rewrite any existing rows in `carried`, and commit them with the `kept` folders.

        `df` may add columns to the schema; these read as null for existing rows.
        """
        if self.has_batch(batch):
            return
        previous = self._current()
        columns = dict(df.dtypes)
        if (kept or carried) and not previous.columns.items() <= columns.items():
            raise ValueError(f"{self.path} holds {previous.columns}, not {columns}")
        writes = [
            partial(self._write_files, part, grouped=grouped) for part in (df, *carried)
        ]
        added, *rewritten = run_concurrently(self.spark, *writes)
        version = _TableVersion(
            number=previous.number + 1,
            columns=previous.columns if columns == previous.columns else columns,
            day_column=previous.day_column,
            kept=list(chain(kept, *rewritten)),
            added=added,
            batch=batch or previous.batch,
            notes=previous.notes | (notes or {}),
        )
        self._publish(version)
        if batch:
            self._compact_full_tiers()
