"""Read input tables by name from a base directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schemas import INPUT_TABLES, RAW_TABLES, to_ddl
from tillstar.session import configure
from tillstar.sources.files import Folder
from tillstar.sources.table import Table


def parquet_path(base_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table, which may be a single file or a directory."""
    return f"{base_dir}/{name}.parquet"


def scan_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table from plain Parquet at `<name>.parquet`, falling back to the warehouse table at `<name>`.

    A feed with no deliveries yet returns an empty DataFrame, provided at least one raw table exists.
    """
    if name not in INPUT_TABLES:
        raise ValueError(
            f"unknown table {name!r}; expected one of {', '.join(INPUT_TABLES)}"
        )
    columns = INPUT_TABLES[name]
    if Folder(spark, parquet_path(base_dir, name)).exists():
        return (
            configure(spark)
            .read.schema(to_ddl(columns))
            .parquet(parquet_path(base_dir, name))
        )
    if not any(
        Table(spark, f"{base_dir}/{table_name}").exists()
        for table_name in [name, *RAW_TABLES]
    ):
        raise FileNotFoundError(f"no table {name} in {base_dir}")
    return Table(spark, f"{base_dir}/{name}", columns=columns).read().select(*columns)


def latest_load_date(raw_df: DataFrame) -> date | None:
    """Return the latest `load_date` in a raw table, or None if the table is empty."""
    return raw_df.agg(F.max("load_date")).first()[0]
