"""Restate fact tables from corrected files and maintain a row-level change log."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillstar.functions.days import CALENDAR_START
from tillstar.models import dimensions
from tillstar.models.catalog import Models
from tillstar.models.facts import INVENTORY_COLUMNS, SALES_COLUMNS
from tillstar.operators.frames import prepend_literals, union_by_name
from tillstar.operators.sieve import sift
from tillstar.plans import incremental
from tillstar.schemas import INVENTORY, PRODUCT_MASTER, SALES, Feed
from tillstar.session import cached, run_concurrently
from tillstar.sources.loader import FeedTables
from tillstar.sources.table import Table

# Per fact: its columns (key first), and a mapping from shared change log names to fact columns.
_TRACKED_COLUMNS = {
    "fct_sales": (
        SALES_COLUMNS,
        {"product_key": "product_key", "units": "quantity", "net": "net_amount"},
    ),
    "fct_inventory": (
        INVENTORY_COLUMNS,
        {"product_key": "product_key", "units": "units_on_hand"},
    ),
}
# Columns on which a fact row matches any row that can replace it.
_DEDUP_KEYS = {
    "fct_sales": ["transaction_id"],
    "fct_inventory": ["snapshot_date", "inventory_key"],
}


def _filter_change_candidates(
    model: str, before: DataFrame, after: DataFrame, is_newly_merged: Column
) -> list[DataFrame]:
    """Prefilter the before and after snapshots of a fact to drop most unchanged rows.

    A row can differ only if it, or a row with the same deduplication key, comes from a newly merged
    load, or if its product key changed. Both snapshots use the same Bloom filters, so any other row
    is kept in both or in neither.
    """
    combined = union_by_name([before, after])
    rekeyed_skus = (
        combined.select("sku", "product_key")
        .distinct()
        .groupBy("sku")
        .count()
        .filter("count > 1")
        .select("sku")
    )

    def prefilter(df: DataFrame) -> DataFrame:
        for column in _DEDUP_KEYS[model]:
            affected_keys = combined.filter(is_newly_merged).select(column)
            df = sift(df, affected_keys).withColumnRenamed(
                "maybe_wanted", f"_shares_{column}"
            )
        matches_affected_key = " AND ".join(
            f"_shares_{column}" for column in _DEDUP_KEYS[model]
        )
        return sift(df, rekeyed_skus).filter(
            f"maybe_wanted OR ({matches_affected_key})"
        )

    return [prefilter(before), prefilter(after)]


def fact_changes(model: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each inserted, deleted or updated fact key with its old and new values."""
    (key, *compare_cols), output_cols = _TRACKED_COLUMNS[model]
    old, new = (
        df.select(col(key).alias("row_key"), struct(*compare_cols).alias(state))
        for state, df in (("old", before), ("new", after))
    )
    change_type_expr = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type"
    value_exprs = [
        f"{state}.{column} AS {state}_{name}"
        for name, column in output_cols.items()
        for state in ("old", "new")
    ]
    changed = old.join(new, "row_key", "full").filter("old IS DISTINCT FROM new")
    return prepend_literals(
        changed.selectExpr("row_key", change_type_expr, *value_exprs), model=model
    )


class RestatedFacts:
    """Batch fact tables in `folder`, maintained to match a full rebuild from the raw tables in `warehouse`.

    The raw tables must retain history. Every update after the first appends its changed rows to `changes`.
    """

    def __init__(self, spark: SparkSession, warehouse: str, folder: str) -> None:
        self.spark, self.warehouse = spark, warehouse
        self.history = incremental.history_table(spark, f"{folder}/product_snapshot")
        self.facts = {
            "fct_sales": incremental.sales_table(spark, f"{folder}/fct_sales"),
            "fct_inventory": incremental.stock_table(spark, f"{folder}/fct_inventory"),
        }
        self.changes = Table(spark, f"{folder}/fact_changes")

    def _loads(self, feed: Feed) -> tuple[date, dict[date, str]]:
        """Return a feed's latest load date and the version of each loaded day."""
        tables = FeedTables(self.spark, self.warehouse, feed)
        return max(tables.days(), default=CALENDAR_START), tables.versions()

    def update(self) -> None:
        """Merge new and reloaded days. If interrupted, the next update completes the remaining work."""
        models = Models(self.spark, self.warehouse)
        product_versions = {
            str(day): version for day, version in self._loads(PRODUCT_MASTER)[1].items()
        }
        products_changed = product_versions != self.changes.notes.get(
            "product_versions"
        )
        if products_changed:
            self.history.overwrite(models.product_history)
        products = dimensions.dim_product(self.history.read())

        def update_fact(name: str, feed: Feed, merge_fn) -> None:
            fact = self.facts[name]
            needs_new_keys = products_changed and fact.exists()
            merge_fn(
                fact,
                getattr(models, feed.table),
                products,
                models.dim_date,
                *self._loads(feed),
            )
            if needs_new_keys:
                incremental.restate_product_keys(fact, products)

        with cached(products):
            run_concurrently(
                self.spark,
                partial(update_fact, "fct_sales", SALES, incremental.merge_new_loads),
                partial(
                    update_fact,
                    "fct_inventory",
                    INVENTORY,
                    incremental.merge_new_counts,
                ),
            )
        metadata = {
            "product_versions": product_versions,
            "folders": {name: fact.folders for name, fact in self.facts.items()},
            "progress": {name: fact.notes for name, fact in self.facts.items()},
        }
        self.changes.append(
            union_by_name(self._unrecorded_changes(name) for name in self.facts),
            notes=metadata,
        )

    def _unrecorded_changes(self, name: str) -> DataFrame:
        """Return changes since the last change log commit, comparing only added or removed folders."""
        fact = self.facts[name]
        metadata = self.changes.notes
        current_folders = set(fact.folders)
        previous_folders = set(metadata.get("folders", {}).get(name, current_folders))
        is_newly_merged = incremental.merged_since(
            fact, metadata.get("progress", {}).get(name, {})
        )
        before = fact.read_folders(previous_folders - current_folders)
        after = fact.read_folders(current_folders - previous_folders)
        return fact_changes(
            name, *_filter_change_candidates(name, before, after, is_newly_merged)
        )
