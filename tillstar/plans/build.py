"""Build the star schema from the raw tables and run data quality checks on it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tillstar.functions.money import MONEY_TYPE
from tillstar.models import dimensions, facts, measures
from tillstar.models.catalog import Models
from tillstar.operators.frames import union_by_name
from tillstar.plans.incremental import merge_newer_sales
from tillstar.quality import suite
from tillstar.session import cached, run_concurrently
from tillstar.sources.table import Table

VIEWS = (
    "stg_sales",
    "stg_stream_pos",
    "stg_inventory",
    "stg_product",
    "int_sales_enriched",
    "int_stream_enriched",
)
DIMENSIONS = ("dim_product", "dim_store", "dim_date")
# Maps each fact table to its date partition column.
FACTS = {
    "fct_sales": "sale_date",
    "fct_sales_unified": "sale_date",
    "fct_inventory": "stock_date",
}


class Warehouse:
    """Reads and writes the model tables stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", FACTS.get(name))

    def read(self, *names: str) -> dict[str, DataFrame]:
        """Read the given tables into DataFrames keyed by name, preserving order."""
        return {name: self.table(name).read() for name in names}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back for downstream steps."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()


def _write_product_tables(models: Models, warehouse: Warehouse) -> DataFrame:
    """Update the stored product history and rebuild the product dimension from it."""
    snapshot = warehouse.table("product_snapshot")
    if snapshot.exists():
        snapshot.overwrite(
            dimensions.update_product_history(
                snapshot.read(), models.raw_product_master
            )
        )
    else:
        snapshot.overwrite(models.product_history)
    return warehouse.store("dim_product", dimensions.dim_product(snapshot.read()))


def _write_sales_facts(
    warehouse: Warehouse, names: Sequence[str], sales: DataFrame
) -> None:
    """Overwrite one or both sales fact tables from the same `facts.prepare_sales_by_day` output."""

    def write_fact(name: str) -> None:
        warehouse.table(name).overwrite(
            facts.as_sales_fact(name, sales, "sale_date"), grouped=True
        )

    with cached(sales) if len(names) > 1 else nullcontext():
        run_concurrently(
            warehouse.spark, *[partial(write_fact, name) for name in names]
        )


def build_star(
    models: Models,
    warehouse: Warehouse,
    fact_names: Sequence[str] = tuple(FACTS),
    incremental: bool = False,
) -> None:
    """Write the product history and dimensions, then build the given fact tables against those dimensions.

    With `incremental`, newer sales are merged into the existing batch sales fact instead of rebuilding it.
    Use this when the raw tables hold only the latest day.
    """
    with cached(models.latest_sales):
        products, stores, dates = run_concurrently(
            warehouse.spark,
            partial(_write_product_tables, models, warehouse),
            partial(warehouse.store, "dim_store", models.dim_store),
            partial(warehouse.store, "dim_date", models.dim_date),
        )
        steps, sales_facts_to_rebuild = [], []
        for name in fact_names:
            if name == "fct_inventory":
                inventory = facts.build_inventory_fact(
                    models.clean_inventory, products, dates
                )
                steps.append(
                    partial(warehouse.table(name).overwrite, inventory, grouped=True)
                )
            elif name == "fct_sales" and incremental:
                steps.append(
                    partial(
                        merge_newer_sales,
                        warehouse.table(name),
                        models.raw_sales,
                        products,
                        dates,
                    )
                )
            else:
                sales_facts_to_rebuild.append(name)
        if sales_facts_to_rebuild:
            if "fct_sales_unified" in sales_facts_to_rebuild:
                sales = facts.union_latest_sales(
                    models.latest_sales, models.latest_events, stores
                )
                sales_key = (
                    None
                    if "fct_sales" in sales_facts_to_rebuild
                    else facts.unified_sales_key()
                )
            else:
                sales, sales_key = (
                    measures.with_source_type(models.latest_sales, "batch"),
                    facts.batch_sales_key(),
                )
            sales_by_day = facts.prepare_sales_by_day(sales, products, dates, sales_key)
            steps.append(
                partial(
                    _write_sales_facts, warehouse, sales_facts_to_rebuild, sales_by_day
                )
            )
        run_concurrently(warehouse.spark, *steps)


def build_warehouse(
    models: Models, warehouse: Warehouse, incremental: bool = False
) -> DataFrame:
    """Register the staging models as temp views, write the star schema, and run the quality checks.

    Returns the stored `quality_report`. Failed checks never remove or modify rows.
    """
    for name, df in models.named(*VIEWS).items():
        df.createOrReplaceTempView(name)
    build_star(models, warehouse, incremental=incremental)
    report = suite.quality_report(warehouse.read(*suite.CHECKED_MODELS), stored=True)
    return warehouse.store("quality_report", report)


def write_check_failures(warehouse: Warehouse) -> DataFrame:
    """Run the quality checks on the existing marts and overwrite `check_failures` with the failing rows."""
    return warehouse.store(
        "check_failures", suite.find_failing_rows(warehouse.read(*suite.CHECKED_MODELS))
    )


def _sum_available_column(
    df: DataFrame, candidate_cols: Sequence[str], data_type: str
) -> Column:
    """Sum the first candidate column present in `df`, or return a null of `data_type` if there is none."""
    available_cols = [column for column in candidate_cols if column in df.columns]
    return F.sum(available_cols[0]) if available_cols else lit(None).cast(data_type)


def control_totals(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for a model's total units and net amount."""
    units = _sum_available_column(df, ["quantity", "units_on_hand"], "bigint")
    return [
        units.alias("unit_total"),
        _sum_available_column(df, ["net_amount"], MONEY_TYPE).alias("net_total"),
    ]


def build_summary(
    built_models: Mapping[str, DataFrame], quality_report: DataFrame
) -> DataFrame:
    """Return the row count, control totals and number of failed checks for each built model."""
    metrics = union_by_name(
        df.select(
            lit(name).alias("model"), count("*").alias("row_count"), *control_totals(df)
        )
        for name, df in built_models.items()
    )
    failed_check_counts = quality_report.groupBy("model").agg(
        expr("count_if(NOT passed) AS failed_checks")
    )
    return metrics.join(failed_check_counts, "model", "left").fillna(0, "failed_checks")
