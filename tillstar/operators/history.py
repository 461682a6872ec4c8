"""SCD Type 2 history: one row per version of an entity, valid from `valid_from` until `valid_to`.

An entity missing from a snapshot is treated as unchanged, and comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    date_sub,
    datediff,
    expr,
    inline,
    lag,
    lead,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    when,
)

from tillstar.operators.dedup import keep_first, ascending_nulls_last

# Number of whole weeks that fit in a 64-bit mask at one bit per day.
_SPAN_WEEKS = 9
_REFERENCE_MONDAY = date(1970, 1, 5)


def _timestamp_literal(as_of: date) -> Column:
    """Convert `as_of` to a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    return lit(as_of.isoformat()).cast("timestamp")


def _collapse_to_weekly_bitmasks(
    df: DataFrame, columns: Sequence[str], date_col: str
) -> DataFrame:
    """Return the distinct rows per `_week`, with a `_days` bitmask of the weekdays on which they occur.

    With larger snapshots, a task is less likely to hold two days of the same week, which limits partial
    aggregation. Rows are therefore aggregated over several weeks and split by week only after the shuffle.
    """
    offset = pmod(datediff(date_col, lit(_REFERENCE_MONDAY)), lit(7 * _SPAN_WEEKS))
    return (
        df.select(
            *columns, date_sub(date_col, offset).alias("_span"), offset.alias("_offset")
        )
        .groupBy(*columns, "_span")
        .agg(expr("bit_or(shiftleft(1L, _offset)) AS _days"))
        .selectExpr("*", f"explode(sequence(0, {7 * (_SPAN_WEEKS - 1)}, 7)) AS _offset")
        .selectExpr(
            *columns,
            "date_add(_span, _offset) AS _week",
            "int(shiftright(_days, _offset) & 127) AS _days",
        )
        .filter("_days != 0")
    )


def condense_snapshots(
    df: DataFrame, key: str, tracked_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Keep the lowest-sorting row per key and date, dropping repeats of the previous day within a week.

    Daily snapshots are mostly duplicates, so identical rows in a week are collapsed into one row with
    a day bitmask before sorting. Only the lowest-sorting row for each bitmask can be selected,
    which limits even a hot key to 127 rows per week.
    """
    weekly_bitmasks = _collapse_to_weekly_bitmasks(df, [key, *tracked_cols], date_col)
    order_by = ascending_nulls_last(*tracked_cols)
    preceding_window = (
        Window.partitionBy(key, "_week")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keep_first(weekly_bitmasks, [key, "_week", "_days"], order_by)
        .repartition(key)
        .withColumn("_lost", bit_or("_days").over(preceding_window))
        .selectExpr(
            "*",
            "_days & ~coalesce(_lost, 0) AS _won",
            "explode(sequence(0, 6)) AS _weekday",
        )
        .filter("getbit(_won & ~shiftleft(_won, 1), _weekday) = 1")
        .selectExpr(key, *tracked_cols, f"date_add(_week, _weekday) AS {date_col}")
    )


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Build the SCD2 history in a single pass, equivalent to merging the snapshots in order.

    `snapshots` must have one row per key and `time_col`, so each window partition is bounded by the
    number of snapshots.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    values = struct(*tracked_cols)
    return (
        snapshots.select(
            key, *tracked_cols, col(time_col).cast("timestamp").alias("valid_from")
        )
        .withColumn("_unchanged", values.eqNullSafe(lag(values).over(window)))
        .filter("NOT _unchanged")
        .select(
            key,
            *tracked_cols,
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )


def merge_scd2_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Merge a snapshot with one row per key into the SCD2 history.

    The job fails if `as_of` is not later than the `valid_from` of a version it closes.
    """
    as_of_ts = _timestamp_literal(as_of)
    stored = history.filter("valid_to IS NULL").select(
        key, struct(*tracked_cols).alias("stored"), "valid_from"
    )
    incoming = snapshot.select(key, struct(*tracked_cols).alias("incoming"))
    is_changed = expr("incoming IS NOT NULL AND incoming IS DISTINCT FROM stored")
    out_of_order_error = raise_error(
        lit("as_of must be later than the versions it closes")
    )
    closed_at = when(col("valid_from") >= as_of_ts, out_of_order_error).otherwise(
        as_of_ts
    )

    def build_version(values_col: str, valid_from: Column, valid_to: Column) -> Column:
        return struct(
            col(values_col).alias("values"),
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
        )

    existing_version = build_version(
        "stored", col("valid_from"), when(is_changed, closed_at)
    )
    new_version = when(
        is_changed, build_version("incoming", as_of_ts, lit(None).cast("timestamp"))
    )
    return (
        stored.join(incoming, key, "full")
        .select(key, inline(array(existing_version, new_version)))
        .filter(col("values").isNotNull())
        .select(key, "values.*", "valid_from", "valid_to")
        .unionByName(history.filter("valid_to IS NOT NULL"))
    )


def history_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the history at `as_of`, dropping later versions and reopening those current at that time."""
    as_of_ts = _timestamp_literal(as_of)
    closed_at = when(col("valid_to") <= as_of_ts, col("valid_to"))
    return history.filter(col("valid_from") <= as_of_ts).withColumn(
        "valid_to", closed_at
    )


def label_changes(history: DataFrame, key: str, as_of: date) -> DataFrame:
    """Add a `change_type` column describing how the merge at `as_of` affected each version."""
    as_of_ts = _timestamp_literal(as_of)
    is_first = row_number().over(Window.partitionBy(key).orderBy("valid_from")) == 1
    insert_type = when(is_first, f"new_{key}").otherwise("new_version")
    change_type = when(col("valid_from") == as_of_ts, insert_type).when(
        col("valid_to") == as_of_ts, "closed"
    )
    return history.withColumn("change_type", change_type.otherwise("kept"))


def build_change_log(
    history: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per attribute change between consecutive versions, with old and new values as strings."""
    previous = lag(struct("valid_from", *tracked_cols)).over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            col(f"previous.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in tracked_cols
    ]
    return (
        history.withColumn("previous", previous)
        .filter("previous IS NOT NULL")
        .select(
            key,
            col("valid_from").alias("changed_at"),
            inline(array(*comparisons)),
            datediff("valid_from", "previous.valid_from")
            .cast("bigint")
            .alias("days_since_previous"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
