"""Publish the dashboard reports as JSON."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tillstar.functions.keys import pack_keys
from tillstar.models.facts import star_join
from tillstar.operators.frames import prepend_literals, union_by_name, sum_columns
from tillstar.operators.series import rank_all
from tillstar.plans.build import Warehouse
from tillstar.reports import dashboard
from tillstar.session import reliable_checkpoint, run_concurrently
from tillstar.sources.files import Folder

DASHBOARD_FACTS = ("fct_sales_unified", "fct_inventory")
# Maximum number of inventory risk rows the dashboard can display.
DASHBOARD_RISK_ROWS = 15


def build_dashboard_reports(
    warehouse: Warehouse,
    top_limit: int | None = None,
    risk_limit: int | None = DASHBOARD_RISK_ROWS,
) -> dict[str, DataFrame]:
    """Build all seven reports from the same versions of the stored facts and dimensions.

    Map-side aggregation by product becomes less effective as product cardinality grows, so the
    shuffle runs once, on packed keys, and the two reports that need it share the result.
    """
    sales, products, stores = warehouse.read(
        "fct_sales_unified", "dim_product", "dim_store"
    ).values()
    inventory = warehouse.table("fct_inventory").read_newest()
    stock = pack_keys(
        star_join(dashboard.latest_snapshot(inventory), dim_store=stores), "product_key"
    )
    products = pack_keys(products, "product_key")
    sales_by_product = reliable_checkpoint(
        pack_keys(sales, "product_key")
        .groupBy("product_key")
        .agg(*sum_columns("quantity", "net_amount"))
    )
    return {
        "sales_summary": dashboard.sales_summary(sales),
        "revenue_trend": dashboard.revenue_trend(sales),
        "revenue_by_category": dashboard.revenue_by_category(
            sales_by_product, products
        ),
        "revenue_by_store": dashboard.revenue_by_store(sales, stores),
        "top_products": dashboard.top_products(sales_by_product, products, top_limit),
        "source_split": dashboard.source_split(sales),
        "inventory_risk": dashboard.inventory_risk(stock, products, risk_limit),
    }


def _next_edition(folder: Folder) -> str:
    versions = [
        int(name.removeprefix("edition-"))
        for name in folder.children()
        if name.startswith("edition-")
    ]
    return f"edition-{max(versions, default=0) + 1:06d}"


def publish_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the reports to `<output_dir>/edition-<n>/<report>/`, and return DataFrames over the written files.

    A version becomes visible only after all its reports are written; the highest number is the latest.
    """
    folder = Folder(spark, output_dir)
    with folder.draft() as staging_dir:
        write_tasks = [
            partial(
                df.write.json,
                f"{folder.root}/{staging_dir}/{name}",
                ignoreNullFields=False,
            )
            for name, df in reports.items()
        ]
        run_concurrently(spark, *write_tasks)
        version_dir = _next_edition(folder)
        folder.move(staging_dir, version_dir)
    return {
        name: spark.read.json(f"{folder.root}/{version_dir}/{name}", schema=df.schema)
        for name, df in reports.items()
    }


def build_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into one DataFrame with columns `report`, `row_no`, `label` and `amount`."""

    def rank_small_report(
        name: str,
        order_by: list[Column | str],
        label_col: str,
        amount_col: str = "net_amount",
    ) -> DataFrame:
        """Rank in a single partition, for reports bounded by the calendar or a row limit."""
        row_no = row_number().over(Window.orderBy(*order_by))
        return prepend_literals(
            reports[name].select(row_no, label_col, amount_col), report=name
        )

    def rank_large_report(name: str, label_col: str) -> DataFrame:
        """Rank by revenue across partitions, for reports with an unbounded row count."""
        ranked = rank_all(
            reports[name], dashboard.highest_revenue_first(label_col), "row_no"
        )
        return prepend_literals(
            ranked.select("row_no", label_col, "net_amount"), report=name
        )

    summary = reports["sales_summary"]
    stack_args = ", ".join(
        f"{row_no}, '{name}', {name}" for row_no, name in enumerate(summary.columns, 1)
    )
    report_dfs = [
        prepend_literals(
            summary.selectExpr(f"stack({len(summary.columns)}, {stack_args})"),
            report="sales_summary",
        ),
        rank_small_report("revenue_trend", ["date"], "date"),
        rank_large_report("revenue_by_category", "category"),
        rank_large_report("revenue_by_store", "store_id"),
        rank_small_report(
            "top_products",
            dashboard.highest_revenue_first(*dashboard.PRODUCT_LABELS),
            "sku",
        ),
        rank_small_report("source_split", ["source_type"], "source_type"),
        rank_small_report(
            "inventory_risk", dashboard.lowest_stock_first(), "sku", "units_on_hand"
        ),
    ]
    return union_by_name(
        df.toDF("report", "row_no", "label", "amount") for df in report_dfs
    )
