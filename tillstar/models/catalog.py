"""Catalog of the models built from one set of raw tables, and their dependencies."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.models import dimensions, facts, measures, positions, staging
from tillstar.sources.raw import scan_raw


class Models:
    """Expose the models built from the raw tables in `folder` as lazy DataFrames.

    Nothing is materialized, and only the raw tables that a model depends on have to exist. If
    `loaded_before` is set, only daily files with an earlier `load_date` are included.
    """

    def __init__(
        self, spark: SparkSession, folder: str, loaded_before: date | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.loaded_before = loaded_before

    def _daily_loads(self, table_name: str) -> DataFrame:
        df = scan_raw(self.spark, self.folder, table_name)
        return (
            df.filter(col("load_date") < self.loaded_before)
            if self.loaded_before
            else df
        )

    def named(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested models keyed by name, in the order given."""
        return {name: getattr(self, name) for name in names}

    @cached_property
    def raw_sales(self) -> DataFrame:
        return self._daily_loads("raw_sales")

    @cached_property
    def raw_stream_pos(self) -> DataFrame:
        return scan_raw(self.spark, self.folder, "raw_stream_pos")

    @cached_property
    def raw_inventory(self) -> DataFrame:
        return self._daily_loads("raw_inventory")

    @cached_property
    def raw_product_master(self) -> DataFrame:
        return self._daily_loads("raw_product_master")

    @cached_property
    def latest_sales(self) -> DataFrame:
        """Deduplicated batch sales. All batch transaction models depend on this, so it is the one to cache."""
        return staging.latest_sales(self.raw_sales)

    @cached_property
    def latest_events(self) -> DataFrame:
        """Deduplicated POS events. This is the DataFrame to cache for the stream models."""
        return staging.latest_events(self.raw_stream_pos)

    @cached_property
    def stg_sales(self) -> DataFrame:
        return staging.cast_money_columns(self.latest_sales)

    @cached_property
    def stg_sales_by_line(self) -> DataFrame:
        lines = staging.latest_sales(self.raw_sales, staging.SALE_LINE_KEYS)
        return measures.with_amounts(lines).drop("gross_amount")

    @cached_property
    def stg_stream_pos(self) -> DataFrame:
        return staging.stg_stream_pos(self.raw_stream_pos)

    @cached_property
    def clean_inventory(self) -> DataFrame:
        return staging.clean_inventory(self.raw_inventory)

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return staging.stg_inventory(self.raw_inventory)

    @cached_property
    def stg_product(self) -> DataFrame:
        return staging.stg_product(self.raw_product_master)

    @cached_property
    def int_sales_enriched(self) -> DataFrame:
        return measures.sales_measures(self.latest_sales)

    @cached_property
    def int_stream_enriched(self) -> DataFrame:
        return measures.with_pos_measures(self.latest_events)

    @cached_property
    def sales_measures(self) -> DataFrame:
        return measures.union_sales(self.int_sales_enriched, self.int_stream_enriched)

    @cached_property
    def reconciled_sales(self) -> DataFrame:
        batch = staging.clean_sales(self.raw_sales)
        stream = staging.clean_pos(self.raw_stream_pos)
        return measures.reconcile_sales(batch, stream)

    @cached_property
    def daily_store_sku_sales(self) -> DataFrame:
        return positions.daily_store_sku_sales(self.stg_sales_by_line)

    @cached_property
    def position_days(self) -> DataFrame:
        return positions.position_days(self.clean_inventory, self.stg_sales_by_line)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(dimensions.date_spine(self.spark))

    @cached_property
    def dim_store(self) -> DataFrame:
        # Deduplicating stock counts never removes a store, so skip it to avoid shuffling the largest table.
        return dimensions.dim_store(self.latest_sales, self.clean_inventory)

    @cached_property
    def product_history(self) -> DataFrame:
        return dimensions.product_history(self.raw_product_master)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.product_history)

    @cached_property
    def current_products(self) -> DataFrame:
        return dimensions.current_products(self.raw_product_master)

    @cached_property
    def known_skus(self) -> DataFrame:
        return staging.clean_product(self.raw_product_master).select("sku").distinct()

    @cached_property
    def keyed_sales(self) -> DataFrame:
        """Unified fact rows that still include their natural keys and unit price."""
        return facts.union_sales_with_keys(
            self.int_sales_enriched,
            self.int_stream_enriched,
            self.dim_product,
            self.dim_store,
            self.dim_date,
        )

    @cached_property
    def fct_sales(self) -> DataFrame:
        return facts.fct_sales(self.int_sales_enriched, self.dim_product, self.dim_date)

    @cached_property
    def fct_sales_unified(self) -> DataFrame:
        return self.keyed_sales.select(*facts.UNIFIED_COLUMNS)

    @cached_property
    def fct_inventory(self) -> DataFrame:
        return facts.fct_inventory(
            self.clean_inventory, self.dim_product, self.dim_date
        )
