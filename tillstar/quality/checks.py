"""Individual data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count, explode, when


def _value_counts(df: DataFrame, column: str, alias: str) -> DataFrame:
    non_null = df.filter(col(column).isNotNull())
    return non_null.groupBy(col(column).alias(alias)).agg(count("*").alias("row_count"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicate non-null `key_value` with its `row_count`."""
    return _value_counts(df, column, "key_value").filter("row_count > 1")


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of `columns`, once per null column, identified by `column_name`."""
    null_columns = array(*[when(col(column).isNull(), column) for column in columns])
    violations = df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
    return violations.select(
        explode(array_compact(null_columns)).alias("column_name"), "*"
    )


def check_relationship(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null foreign key not found in the parent as `missing_value`, with its `row_count`."""
    parent_keys = parent.select(col(parent_column).alias("missing_value"))
    return _value_counts(child, child_column, "missing_value").join(
        parent_keys, "missing_value", "left_anti"
    )


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return rows where `column` is not in `values`. Nulls pass."""
    return df.filter(~col(column).isin(*values))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is negative. Nulls pass."""
    return df.filter(col(column) < 0)
