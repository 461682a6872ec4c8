"""Header-based CSV loading that handles schema drift: added, dropped or reordered columns."""

from __future__ import annotations

import csv
from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.operators.frames import prepend_literals, union_by_name
from tillstar.schemas import Feed
from tillstar.session import cached
from tillstar.sources.landing import Delivery, Landing
from tillstar.sources.loader import FeedTables
from tillstar.sources.validation import (
    infer_schemas,
    parse_lines,
    select_valid_rows,
    select_rejected_lines,
)

# Names that source columns cannot use in a raw table.
_RESERVED_COLUMNS = {"", "load_date", "write", "_folder", "_metadata"}


def column_names(header: str, known_columns: Iterable[str]) -> list[str]:
    """Parse column names from a header, trimming whitespace and matching known columns case-insensitively.

    Reserved or duplicate names are suffixed with underscores until they no longer collide.
    """
    canonical_names = {name.lower(): name for name in known_columns}
    names = []
    for field in next(csv.reader([header]), []):
        name = field.strip()
        while name.lower() in _RESERVED_COLUMNS | {
            used_name.lower() for used_name in names
        }:
            name += "_"
        names.append(canonical_names.get(name.lower(), name))
    return names


def _positional_layout(feed: Feed, data_types: Iterable[str]) -> Feed:
    """Build a layout with positional names so source columns cannot collide with internal ones."""
    return Feed(
        feed.name,
        {
            f"field_{position}": data_type
            for position, data_type in enumerate(data_types)
        },
    )


def _infer_column_types(
    lines: DataFrame, feed: Feed, names: list[str]
) -> dict[str, str]:
    layout = _positional_layout(feed, ["string"] * len(names))
    schemas = infer_schemas(prepend_literals(lines, feed=feed.name), [layout])
    inferred_types = dict(schemas.select("column_name", "inferred_type").collect())
    return {
        name: inferred_types.get(field, "string")
        for name, field in zip(names, layout.columns, strict=True)
    }


def load_by_header(landing: Landing, tables: FeedTables, delivery: Delivery) -> None:
    """Overwrite a delivery's date partition, adding any new columns to the raw table's schema.

    Existing columns keep their types and are null for files that omit them. New columns get the narrowest
    type that fits their values. A file whose first line names none of the feed's columns is treated as
    headerless and read in the declared column order. Lines that do not match their file's layout are quarantined.
    """
    feed, types, valid_dfs, rejected_dfs = (
        tables.feed,
        dict(tables.raw.read([]).dtypes),
        [],
        [],
    )
    with ExitStack() as stack:
        for header, file_group in landing.by_first_line(delivery).items():
            names = column_names(header, types)
            if feed.columns.keys().isdisjoint(names):
                header, names = feed.header, list(feed.columns)
            lines = landing.read_lines([file_group]).filter(col("line_text") != header)
            if not types.keys() >= set(names):
                types = _infer_column_types(lines, feed, names) | types
            layout = _positional_layout(feed, [types[name] for name in names])
            parsed = stack.enter_context(cached(parse_lines(lines, layout)))
            valid_dfs.append(
                select_valid_rows(parsed, layout).toDF(*names, "load_date")
            )
            rejected_dfs.append(
                select_rejected_lines(parsed, layout).replace(
                    list(layout.columns), names, "bad_column"
                )
            )
        tables.store(union_by_name(valid_dfs), union_by_name(rejected_dfs), [delivery])
