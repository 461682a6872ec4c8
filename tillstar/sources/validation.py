"""Validate a feed's text lines against its schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from tillstar.functions.csv_lines import field_at, split_fields
from tillstar.functions.text import VALUE_PATTERNS, try_parse
from tillstar.operators.frames import optimizer_barrier, union_by_name
from tillstar.schemas import FEEDS, Feed


def _is_data_line(feed: Feed) -> Column:
    """Exclude empty lines and headers, which repeat in concatenated files. They are neither loaded nor rejected."""
    return ~col("line_text").isin("", feed.header)


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each data line into the feed's typed columns, with a rejection `reason` for invalid lines.

    The reason is 'syntax', 'field_count' or 'bad_value'. For 'bad_value', `bad_column` is the first invalid column.
    """
    raw_values = {
        name: field_at("_fields", position)
        for position, name in enumerate(feed.columns)
    }
    invalid_columns = [
        when(col(name).isNull() & value.isNotNull(), name)
        for name, value in raw_values.items()
    ]
    field_count_matches = size("_fields") == len(feed.columns)
    reason = (
        when(col("_fields").isNull(), "syntax")
        .when(~field_count_matches, "field_count")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    parsed = (
        lines.filter(_is_data_line(feed))
        .withColumn("_fields", split_fields(col("line_text")))
        .withColumns(
            {
                name: try_parse(raw_values[name], dtype)
                for name, dtype in feed.columns.items()
            }
        )
        .withColumn("bad_column", when(field_count_matches, coalesce(*invalid_columns)))
        .select(*lines.columns, *feed.columns, reason.alias("reason"), "bad_column")
    )
    return optimizer_barrier(parsed, "reason")


def select_valid_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid parsed lines in the schema of the feed's raw table."""
    return parsed.filter("reason IS NULL").select(
        *feed.columns, col("file_date").alias("load_date")
    )


def select_rejected_lines(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid lines with their original text and rejection reason."""
    return parsed.filter("reason IS NOT NULL").drop(*feed.columns)


def _filter_by_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.filter(col("feed") == feed.name)


def find_rejects(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation across all known feeds."""
    return union_by_name(
        select_rejected_lines(parse_lines(_filter_by_feed(lines, feed), feed), feed)
        for feed in FEEDS.values()
    )


def _explode_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Explode each line into one row per column. Unusable lines yield nulls so their file is still reported."""
    fields = when(_is_data_line(feed), split_fields(col("line_text")))
    complete_fields = when(size("_fields") == len(feed.columns), col("_fields"))
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("declared_type"),
            field_at(complete_fields, position).alias("value"),
        )
        for position, (name, dtype) in enumerate(feed.columns.items())
    ]
    split_lines = _filter_by_feed(lines, feed).withColumn("_fields", fields)
    return split_lines.select(
        "feed", "file_date", "delivery", inline(array(*column_structs))
    )


def _narrowest_type(text: Column) -> Column:
    """Return the first type that `text` parses as. Numbers and times start with a sign or digit, so sort below ':'."""
    narrowest = when(text >= ":", "string")
    for dtype in VALUE_PATTERNS:
        narrowest = narrowest.when(try_parse(text, dtype).isNotNull(), dtype)
    return narrowest.when(text.isNotNull(), "string")


def infer_schemas(
    lines: DataFrame, feeds: Iterable[Feed] = FEEDS.values()
) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, and flag drift from the declared type."""
    group_keys = ["feed", "file_date", "delivery", "column_name"]
    value_count = F.count("kind")
    type_counts = {
        "bigint": expr("count_if(kind = 'bigint')"),
        "double": expr("count_if(kind IN ('bigint', 'double'))"),
        "date": expr("count_if(kind = 'date')"),
        "timestamp": expr("count_if(kind = 'timestamp')"),
    }
    candidates = [
        when((value_count > 0) & (count == value_count), dtype)
        for dtype, count in type_counts.items()
    ]
    valid_counts = [
        when(col("declared_type") == dtype, count)
        for dtype, count in type_counts.items()
    ]
    return (
        union_by_name(_explode_fields(lines, feed) for feed in feeds)
        .withColumn("kind", _narrowest_type(col("value")))
        .groupBy(*group_keys, "declared_type")
        .agg(
            value_count.alias("value_count"),
            coalesce(*candidates, lit("string")).alias("inferred_type"),
            (value_count - coalesce(*valid_counts, value_count)).alias("unfit_count"),
        )
        .select(
            *group_keys, "value_count", "inferred_type", "declared_type", "unfit_count"
        )
        .withColumn("drifted", col("unfit_count") > 0)
    )
