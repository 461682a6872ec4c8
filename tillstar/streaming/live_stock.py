"""Alert when streaming sales reduce an inventory position below the risk threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, desc, lit, min_by, timestamp_micros

from tillstar.analytics.stock import RISK_THRESHOLD
from tillstar.models.positions import POSITION_KEYS, get_latest_counts
from tillstar.operators.dedup import keep_first
from tillstar.operators.frames import union_by_name, sum_columns
from tillstar.operators.joins import skew_join
from tillstar.operators.series import running_totals
from tillstar.sources.merge import IncrementalTotals
from tillstar.sources.table import Table
from tillstar.streaming.jobs import EventJob

_OPENING_COLUMNS = {"store_id": "string", "sku": "string", "opening_units": "bigint"}
_COUNT_COLUMNS = {**_OPENING_COLUMNS, "snapshot_date": "date"}
_ALERT_COLUMNS = {
    **_OPENING_COLUMNS,
    "alert_ts": "timestamp",
    "units_left": "bigint",
    "revision": "int",
}


def get_monitored_positions(
    inventory: DataFrame, threshold: int = RISK_THRESHOLD
) -> DataFrame:
    """Return each position's latest stock count, keeping only those at or above `threshold`."""
    counts = get_latest_counts(
        inventory.filter("snapshot_date IS NOT NULL AND units_on_hand IS NOT NULL")
    )
    not_at_risk = counts.filter(col("units_on_hand") >= threshold)
    return not_at_risk.selectExpr(
        *POSITION_KEYS, "snapshot_date", "units_on_hand AS opening_units"
    )


def _filter_events_after_count(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Join events to their positions and keep those dated after the opening stock count."""
    return skew_join(events, positions, POSITION_KEYS).filter(
        "to_date(event_ts) > snapshot_date"
    )


def find_low_stock_alerts(
    recent_events: DataFrame, levels: DataFrame, threshold: int = RISK_THRESHOLD
) -> DataFrame:
    """Return each `alert_ts` at which a recent event left its position below `threshold`, with `units_left`.

    `recent_events` must contain all events from each level's `since` onward, already counted in its `units_sold`.
    Point-in-time stock is the current stock plus subsequent sales, so earlier events are not needed.
    """
    events = _filter_events_after_count(recent_events, levels).filter(
        "event_ts >= since"
    )
    qty_by_ts = events.groupBy(*_OPENING_COLUMNS, "units_sold", "event_ts").agg(
        *sum_columns("qty")
    )
    units_left = "opening_units - units_sold + (sold_overall - sold) AS units_left"
    return (
        running_totals(
            qty_by_ts,
            POSITION_KEYS,
            ["event_ts"],
            date_trunc("minute", "event_ts"),
            sold=col("qty"),
        )
        .selectExpr(*_OPENING_COLUMNS, "event_ts AS alert_ts", units_left)
        .filter(col("units_left") < threshold)
    )


def get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the earliest low-stock alert for each position."""
    return alerts.groupBy(*_OPENING_COLUMNS).agg(
        F.min("alert_ts").alias("alert_ts"),
        min_by("units_left", "alert_ts").alias("units_left"),
    )


def _get_latest_revisions(alerts: DataFrame) -> DataFrame:
    return keep_first(alerts, POSITION_KEYS, [desc("revision")])


class LowStockAlerts(EventJob):
    """Maintain at most one alert per position. Out-of-order events can update or retract an alert.

    Opening counts are read from the cleaned `inventory` on the first run and persisted, so restarts
    use the same baseline. To use newer counts, start a job in a new folder.
    Each micro-batch recomputes only the positions it affects, starting from its earliest event for each.
    Changes are appended as revisions; a retraction is a revision with a null `alert_ts`.
    """

    def __init__(self, spark: SparkSession, folder: str, inventory: DataFrame) -> None:
        super().__init__(spark, folder)
        self.alerts = Table(
            spark,
            f"{folder}/alerts",
            columns=_ALERT_COLUMNS,
            fold=_get_latest_revisions,
        )
        self.levels = IncrementalTotals(
            spark, f"{folder}/levels", _COUNT_COLUMNS, {"units_sold": "bigint"}
        )
        self.watched = Table(spark, f"{folder}/watched")
        if not self.watched.exists():
            self.watched.overwrite(get_monitored_positions(inventory))

    def fold(self, events: DataFrame, batch: str) -> None:
        min_day, min_micros = events.selectExpr(
            "min(day)", "unix_micros(min(event_ts))"
        ).first()
        if min_day is None:
            return
        self.levels.add(
            _filter_events_after_count(events, self.watched.read()).withColumnRenamed(
                "qty", "units_sold"
            ),
            batch,
        )

        affected_positions = events.groupBy(*POSITION_KEYS).agg(
            F.min("event_ts").alias("since")
        )
        levels = self.levels.read(only=affected_positions.select(*POSITION_KEYS)).join(
            affected_positions, POSITION_KEYS
        )
        recent_days = [day for day in self.events.days() if day >= min_day]
        recent_events = self.events.read(recent_days).filter(
            col("event_ts") >= timestamp_micros(lit(min_micros))
        )
        existing_alerts = _get_latest_revisions(
            self.alerts.read().join(affected_positions, POSITION_KEYS)
        )
        alerts_to_recheck = existing_alerts.filter("alert_ts >= since").select(
            *_OPENING_COLUMNS
        )
        revised = get_earliest_alerts(
            union_by_name(
                [alerts_to_recheck, find_low_stock_alerts(recent_events, levels)]
            )
        )
        changes = revised.join(
            existing_alerts.filter("alert_ts < since"), POSITION_KEYS, "left_anti"
        )
        self.alerts.append(
            changes.withColumn("revision", lit(self.alerts.version + 1)), batch
        )

    def result(self) -> DataFrame:
        return (
            _get_latest_revisions(self.alerts.read())
            .filter("alert_ts IS NOT NULL")
            .drop("revision")
        )
