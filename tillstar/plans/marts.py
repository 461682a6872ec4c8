"""Publish the marts as catalog tables that any SQL client can query by name.

Each run writes plain Parquet to new folders, then switches each table's location in a single catalog
operation. A table therefore always points to a complete version, even if the job is interrupted.
Previous versions are retained for queries that are still reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillstar.functions.keys import pack_keys, unpack_keys
from tillstar.models import facts
from tillstar.models.catalog import Models
from tillstar.operators.frames import prepend_literals, union_by_name
from tillstar.operators.sieve import find_duplicate_candidates
from tillstar.plans.build import DIMENSIONS, control_totals
from tillstar.schemas import to_ddl, quoted
from tillstar.session import cached, run_concurrently
from tillstar.sources.files import Folder
from tillstar.sources.table import PARQUET_OPTIONS

_FACT_COLUMNS = {
    "fct_sales": facts.SALES_COLUMNS,
    "fct_inventory": facts.INVENTORY_COLUMNS,
    "fct_sales_unified": facts.UNIFIED_COLUMNS,
}
STAR = (*DIMENSIONS, *_FACT_COLUMNS)
MARTS = (*STAR, "sales_star_extract")


def marts_namespace(environment: str) -> str:
    return quoted(f"{environment}_marts")


def _register_external_table(table_name: str, df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    location = Folder(spark, path).sql_location()
    if not spark.catalog.tableExists(table_name):
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(dict(df.dtypes))}) USING parquet LOCATION {location}"
        )
    elif spark.table(table_name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
    else:
        raise ValueError(
            f"{table_name} has other columns than the new edition; drop it to publish these"
        )


def _build_sales_extract(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    sales = pack_keys(star_tables["fct_sales_unified"], "sales_key", "product_key")
    denormalized = facts.star_join(
        sales,
        pack_keys(star_tables["dim_product"], "product_key"),
        star_tables["dim_store"],
        star_tables["dim_date"],
    )
    return facts.select_extract_columns(unpack_keys(denormalized, "sales_key"))


def publish_marts(
    spark: SparkSession,
    star_tables: Mapping[str, DataFrame],
    environment: str,
    folder: str,
) -> None:
    """Write the `STAR` tables and a denormalized extract to `folder`, registered as `<environment>_marts.<name>`."""
    version_dir = f"edition-{uuid.uuid4().hex}"
    paths = {name: f"{folder}/{name}/{version_dir}" for name in MARTS}

    def write_mart(name: str, df: DataFrame) -> DataFrame:
        if name in _FACT_COLUMNS:
            # A partitioned table cannot be relocated atomically, so sort by date to allow data skipping instead.
            df = df.select(*_FACT_COLUMNS[name]).sortWithinPartitions("date_key")
        df.write.options(**PARQUET_OPTIONS).parquet(paths[name])
        return spark.read.schema(df.schema).parquet(paths[name])

    written = dict(
        zip(
            STAR,
            run_concurrently(
                spark, *[partial(write_mart, name, star_tables[name]) for name in STAR]
            ),
            strict=True,
        )
    )
    written["sales_star_extract"] = write_mart(
        "sales_star_extract", _build_sales_extract(written)
    )

    location = Folder(spark, folder).sql_location()
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {marts_namespace(environment)} LOCATION {location}"
    )
    for name, df in written.items():
        _register_external_table(
            f"{marts_namespace(environment)}.{name}", df, paths[name]
        )


def build_and_publish(models: Models, environment: str, folder: str) -> None:
    """Build and publish all marts, sharing one product lookup between the two sales facts."""
    with cached(models.latest_sales), cached(models.dim_product), cached(
        models.dim_store
    ):
        combined_sales = facts.union_latest_sales(
            models.latest_sales, models.latest_events, models.dim_store
        )
        with cached(
            facts.with_packed_product_key(combined_sales, models.dim_product)
        ) as sales:
            sales_with_date = facts.lookup_date(sales, models.dim_date, "sold_at")
            sales_facts = {
                name: facts.as_sales_fact(name, sales_with_date)
                for name in facts.SALES_FACTS
            }
            publish_marts(
                models.spark,
                sales_facts | models.named(*DIMENSIONS, "fct_inventory"),
                environment,
                folder,
            )


def compute_mart_metrics(spark: SparkSession, environment: str) -> DataFrame:
    """Return the row count, key statistics and control totals of each mart, read through the catalog."""

    def compute_metrics(df: DataFrame) -> DataFrame:
        key = df.columns[0]
        key_metrics = [count(key).alias("distinct_keys"), F.min(key).alias("min_key")]
        duplicate_count = (
            find_duplicate_candidates(df, key)
            .agg(count(key) - count_distinct(key))
            .scalar()
        )
        totals = df.agg(
            count("*").alias("row_count"), *key_metrics, *control_totals(df)
        )
        return totals.withColumn(
            "distinct_keys", col("distinct_keys") - duplicate_count
        )

    return union_by_name(
        prepend_literals(
            compute_metrics(spark.table(f"{marts_namespace(environment)}.{name}")),
            table_name=name,
        )
        for name in MARTS
    )
