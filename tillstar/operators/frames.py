"""Helper functions for building and transforming DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literals(df: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return df.select(*[lit(value).alias(name) for name, value in literals.items()], "*")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows with the lineage of `columns` hidden from the optimizer.

    This stops predicate pushdown from duplicating an expensive expression in each downstream filter,
    and stops downstream joins from reusing an existing partitioning on these columns.
    """
    other_cols = [column for column in df.columns if column not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(*df.columns)


def literal_rows(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan, so no Python worker is needed."""
    records_array = from_json(
        lit(json.dumps(records, default=str)), f"array<struct<{schema}>>"
    )
    return (
        spark.range(0, 1, 1, 1).filter(lit(bool(records))).select(inline(records_array))
    )


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at several named grains in one pass. The `grain` column distinguishes subtotals from null groups."""
    columns = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grain
        )

    grain_labels = [
        when(grouping_id() == get_grouping_id(grain), name)
        for name, grain in grains.items()
    ]
    totals = df.groupingSets(list(grains.values()), *columns).agg(
        *aggregates, coalesce(*grain_labels).alias("grain")
    )
    return totals.select("grain", *totals.columns[:-1])
