"""Incremental updates for the product history and fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from tillstar.functions.days import calendar_day
from tillstar.models import facts, staging
from tillstar.operators.dedup import keep_first
from tillstar.operators.history import merge_scd2_snapshot
from tillstar.operators.joins import skew_join
from tillstar.operators.sieve import bloom_prefilter
from tillstar.schemas import PRODUCT_MASTER
from tillstar.session import cached
from tillstar.sources.merge import amend, upsert
from tillstar.sources.table import Table, distinct_days, distinct_folders


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the SCD Type 2 product history table."""
    columns = {
        **PRODUCT_MASTER.columns,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    }
    return Table(spark, path, columns=columns)


def sales_table(spark: SparkSession, path: str) -> Table:
    """Return a sales fact table partitioned by `sale_date`."""
    return Table(spark, path, "sale_date")


def stock_table(spark: SparkSession, path: str) -> Table:
    """Return an inventory fact table partitioned by `stock_date`."""
    return Table(spark, path, "stock_date")


def merge_product_snapshot(history: Table, products: DataFrame, as_of: date) -> None:
    """Merge a staged product snapshot into the SCD Type 2 history, as of a date or timestamp."""
    history.overwrite(
        merge_scd2_snapshot(
            history.read(), products, "sku", staging.PRODUCT_ATTRIBUTES, as_of
        )
    )


def filter_after_watermark(
    df: DataFrame, target: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return rows strictly after the target's maximum `timestamp_col`, or all rows if it has none.

    The watermark is applied as a literal so that Parquet statistics can be used to skip older files.
    """
    watermark = target.agg(unix_micros(F.max(timestamp_col))).first()[0]
    return (
        df
        if watermark is None
        else df.filter(col(timestamp_col) > timestamp_micros(lit(watermark)))
    )


def merge_newer_sales(
    fact: Table, raw_sales: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> None:
    """Upsert sales newer than the fact table's high watermark, matching on `sales_key`.

    The watermark misses late-arriving rows, and a single future-dated sale blocks further loading;
    `merge_new_loads` has neither limitation. Filtering before staging gives the same result
    because staging keeps the latest row per transaction.
    """
    if fact.exists():
        raw_sales = filter_after_watermark(raw_sales, fact.read_newest(), "sold_at")
    sales = facts.prepare_sales_by_day(
        staging.latest_sales(raw_sales), dim_product, dim_date, facts.batch_sales_key()
    )
    upsert(
        fact,
        facts.as_batch_fact(sales).select(*facts.SALES_COLUMNS, "sale_date"),
        ["sales_key"],
        grouped=True,
    )


@dataclass(frozen=True)
class _MergeBacklog:
    """Predicates on `load_date` that select the loads to merge, and the progress metadata to commit."""

    due: Column
    unmerged: Column
    reloaded: Column | None
    notes: dict

    @classmethod
    def of(
        cls, fact: Table, through: date, versions: Mapping[date, str] | None
    ) -> _MergeBacklog | None:
        """Return the backlog, or None if the fact is merged up to `through` and no load version has changed."""
        merged_through = date.fromisoformat(
            fact.notes.get("merged_through", str(date.min))
        )
        through, load_date = max(through, merged_through), col("load_date")
        merged_versions = fact.notes.get("merged_versions", {})
        current_versions = {
            day: version for day, version in (versions or {}).items() if day <= through
        }
        reloaded_days = [
            day
            for day in current_versions
            if day <= merged_through
            and current_versions[day] != merged_versions.get(str(day))
        ]
        if through == merged_through and not reloaded_days:
            return None
        return cls(
            due=load_date <= through,
            unmerged=((load_date > str(merged_through)) & (load_date <= through))
            | load_date.isin(reloaded_days),
            reloaded=load_date.isin(reloaded_days) if reloaded_days else None,
            notes={
                "merged_through": str(through),
                "merged_versions": merged_versions
                | {str(day): version for day, version in current_versions.items()},
            },
        )


def merged_since(fact: Table, previous_metadata: Mapping) -> Column:
    """Return a predicate matching each `load_date` merged or re-merged since `previous_metadata` was committed."""
    previous_versions = previous_metadata.get("merged_versions", {})
    current_versions = fact.notes.get("merged_versions", {})
    reloaded_days = [
        date.fromisoformat(day)
        for day, version in current_versions.items()
        if version != previous_versions.get(day)
    ]
    return (
        col("load_date") > previous_metadata.get("merged_through", str(date.min))
    ) | col("load_date").isin(reloaded_days)


def merge_new_loads(
    fact: Table,
    raw_sales: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    through: date,
    versions: Mapping[date, str] | None = None,
) -> None:
    """Upsert pending raw sales loads up to and including the load date `through`.

    An incoming sale replaces its transaction's row if it ranks higher under staging's deduplication
    rules, so the fact matches a full rebuild even with late-arriving rows. Progress is committed
    atomically with the data.

    `versions` (see `FeedTables`) identifies reloaded days. Their stored rows are deleted and the affected
    transactions are deduplicated again across all loads, so previously superseded rows can be restored.
    """
    backlog = _MergeBacklog.of(fact, through, versions)
    if backlog is None:
        return
    pending = raw_sales.filter(backlog.unmerged)
    if backlog.reloaded is not None:
        affected_keys = (
            fact.read().filter(backlog.reloaded).select(*staging.TRANSACTION_KEYS)
        )
        candidates = bloom_prefilter(raw_sales.filter(backlog.due), affected_keys)
        pending = pending.unionByName(
            skew_join(candidates, affected_keys, staging.TRANSACTION_KEYS, "left_semi")
        )
    order_by = [*staging.latest_sale_first(), "load_date"]
    deduplicated = keep_first(
        staging.clean_sales(pending, "load_date"), staging.TRANSACTION_KEYS, order_by
    )
    upsert(
        fact,
        facts.as_batch_fact(
            facts.prepare_sales_by_day(deduplicated, dim_product, dim_date)
        ).withColumn("merged_on", lit(through)),
        staging.TRANSACTION_KEYS,
        precedence=staging.sale_precedence(),
        withdrawn=backlog.reloaded,
        notes=backlog.notes,
        grouped=True,
    )


def merge_new_counts(
    fact: Table,
    raw_inventory: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    through: date,
    versions: Mapping[date, str] | None = None,
) -> None:
    """Upsert pending or reloaded inventory counts, as `merge_new_loads` does for sales.

    A lower recount replaces the stored count, as in a full rebuild. A count never moves between date
    partitions, so only the partitions covered by these loads are read, regardless of history length.
    Only counts for existing partitions are compared with stored rows.
    """
    backlog = _MergeBacklog.of(fact, through, versions)
    if backlog is None:
        return
    stock_date = calendar_day("snapshot_date")
    is_pending = backlog.unmerged
    if backlog.reloaded is not None:
        affected_days = distinct_days(
            fact.read().filter(backlog.reloaded), "stock_date"
        )
        is_undated = stock_date.isNull() & lit(None in affected_days)
        is_pending |= backlog.due & (
            col("snapshot_date").isin(affected_days - {None}) | is_undated
        )
    pending = raw_inventory.filter(is_pending)
    counts = staging.clean_inventory(pending, "load_date")
    upsert(
        fact,
        facts.as_stock_fact(
            facts.prepare_stock_by_day(counts, dim_product, dim_date, "load_date")
        ),
        ["inventory_key"],
        precedence=staging.count_precedence(),
        days=distinct_days(pending, stock_date),
        keeps_day=True,
        withdrawn=backlog.reloaded,
        notes=backlog.notes,
        grouped=True,
    )


def restate_product_keys(fact: Table, dim_product: DataFrame) -> None:
    """Update a fact's product keys to the current versions, rewriting only folders with stale keys.

    Rows for other products in those folders are copied without a shuffle.
    """
    rekey = partial(facts.lookup_current_product, dim_product=dim_product)

    def find_stale_keys(df: DataFrame, *extra_cols: str) -> DataFrame:
        stored_keys = df.selectExpr(
            *extra_cols, "sku", "product_key AS stored_key"
        ).distinct()
        return rekey(stored_keys).filter("product_key IS DISTINCT FROM stored_key")

    with cached(find_stale_keys(fact.read()).select("sku")) as stale_skus:
        if folders := distinct_folders(
            find_stale_keys(bloom_prefilter(fact.located(), stale_skus), "_folder")
        ):
            rekeyed = amend(
                fact.read_folders(folders), stale_skus, fact.day_column, rekey
            )
            fact.replace_folders(folders, rekeyed, fact.read([]), grouped=True)


def merge_reconciled(
    fact: Table, keyed_sales: DataFrame, grouped: bool = False
) -> None:
    """Upsert one source's keyed sales into a fact table with one row per transaction.

    Batch rows take precedence over stream rows; within a source, staging's deduplication rules apply.
    Set `grouped` if the sales are already grouped by day, to write them without repartitioning.
    """
    precedence = struct(col("source_type") != "batch", staging.sale_precedence())
    upsert(
        fact,
        facts.with_sale_date(keyed_sales),
        staging.TRANSACTION_KEYS,
        precedence=precedence,
        grouped=grouped,
    )
