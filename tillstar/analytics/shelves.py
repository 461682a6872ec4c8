"""Shelf audits: physical counts compared with recorded inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillstar.analytics.stock import MISSING_COUNT_SENTINEL
from tillstar.functions.days import week_start
from tillstar.functions.text import normalize_sku
from tillstar.models.positions import POSITION_KEYS, usable_counts
from tillstar.operators.frames import union_by_name


def audited_shelves(audits: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return `units_found` and `units_on_hand` for each position and `day` with both an audit and a stock count.

    `inventory` only needs to be cleaned. Audits are more likely to undercount than overcount, so duplicate
    audits resolve to the maximum, while duplicate stock counts resolve to the minimum. A negative
    `units_found` and the sentinel count both mean that no count was taken.
    """
    sku = normalize_sku("sku").alias("sku")
    audited = audits.filter("units_found >= 0").select(
        "store_id", sku, col("audit_date").alias("day"), "units_found"
    )
    recorded = usable_counts(inventory).withColumnRenamed("snapshot_date", "day")
    return (
        union_by_name(
            [audited, recorded.join(audited, [*POSITION_KEYS, "day"], "left_semi")]
        )
        .groupBy(*POSITION_KEYS, "day")
        .agg(
            F.max("units_found").alias("units_found"),
            F.min("units_on_hand").alias("units_on_hand"),
        )
        .filter(col("units_on_hand") != MISSING_COUNT_SENTINEL)
    )


def stock_record_accuracy(shelves: DataFrame) -> DataFrame:
    """Aggregate `audited_shelves` into inventory record accuracy and unit discrepancies per store and week.

    A phantom shelf is empty but has recorded stock. Negative recorded stock is treated as zero.
    """
    return (
        shelves.withColumn(
            "shortfall", expr("greatest(units_on_hand, 0) - units_found")
        )
        .groupBy("store_id", week_start("day").alias("week_start"))
        .agg(
            expr("count(*) AS audited_shelves"),
            expr("count_if(shortfall = 0) AS exact_shelves"),
            expr("count_if(shortfall > 0 AND units_found = 0) AS phantom_shelves"),
            expr("sum(greatest(shortfall, 0)) AS missing_units"),
            expr("sum(greatest(-shortfall, 0)) AS surplus_units"),
        )
        .withColumn("accuracy", expr("exact_shelves / audited_shelves"))
    )
