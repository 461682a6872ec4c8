"""Data quality checks for the star schema, and a report that runs any number of checks in one query."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tillstar.operators.frames import (
    prepend_literals,
    literal_rows,
    union_by_name,
    sum_columns,
)
from tillstar.operators.joins import skew_join
from tillstar.operators.sieve import find_duplicate_candidates
from tillstar.quality import checks as single
from tillstar.schemas import ACCEPTED_CATEGORIES

# Failures per distinct value, given its row count in the checked model (`holders`) and in the parent (`parents`).
_FAILURES_PER_VALUE = {
    "unique": "if(holders > 1, 1, 0)",
    "not_null": "holders",
    "relationships": "if(parents = 0, holders, 0)",
    "accepted_values": "if(holders > 0, 1, 0)",
    "non_negative": "holders",
}
# These check kinds only count rows, so they share one value per row: the list of check numbers that the row fails.
_ROW_KINDS = ("not_null", "non_negative")
_ROW_CHECKS = "_row_checks"


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. `parent` names the referenced model, matched on the same column name."""

    model: str
    column: str
    kind: str
    parent: str | None = None
    accepted: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.kind not in _FAILURES_PER_VALUE:
            raise ValueError(f"unknown kind of check: {self.kind!r}")

    def offends(self) -> Column | None:
        """Return a predicate matching rows that violate the rule, or None if the check depends on other rows."""
        value = col(self.column)
        predicates = {
            "not_null": value.isNull(),
            "non_negative": value < 0,
            "accepted_values": ~value.isin(*self.accepted),
        }
        return predicates.get(self.kind)

    def evidence(self) -> Column:
        """Return the value to count as a string, or null if the row cannot violate the rule."""
        value = col(self.column).cast("string")
        is_violation = self.offends()
        return value if is_violation is None else when(is_violation, value)


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [Check(model, column, "unique"), Check(model, column, "not_null")]


def _foreign_key_checks(fact: str) -> list[Check]:
    parents = {
        "product_key": "dim_product",
        "store_key": "dim_store",
        "date_key": "dim_date",
    }
    return [
        check
        for column, parent in parents.items()
        for check in (
            Check(fact, column, "not_null"),
            Check(fact, column, "relationships", parent),
        )
    ]


STAR_CHECKS = (
    *_primary_key_checks("dim_store", "store_key"),
    Check("dim_store", "store_id", "not_null"),
    *_primary_key_checks("dim_date", "date_key"),
    *_primary_key_checks("dim_date", "date"),
    *_primary_key_checks("dim_product", "product_key"),
    Check("dim_product", "sku", "not_null"),
    Check("dim_product", "category", "accepted_values", accepted=ACCEPTED_CATEGORIES),
    *_primary_key_checks("fct_sales", "sales_key"),
    *_foreign_key_checks("fct_sales"),
    Check("fct_sales", "net_amount", "not_null"),
    Check("fct_sales", "net_amount", "non_negative"),
    *_primary_key_checks("fct_inventory", "inventory_key"),
    *_foreign_key_checks("fct_inventory"),
    Check("fct_inventory", "units_on_hand", "not_null"),
)
ROW_KEYS = {
    "dim_store": "store_key",
    "dim_date": "date_key",
    "dim_product": "product_key",
    "fct_sales": "sales_key",
    "fct_inventory": "inventory_key",
}
CHECKED_MODELS = tuple(ROW_KEYS)


def _values_to_check(
    models: Mapping[str, DataFrame], checks: Mapping[int, Check]
) -> DataFrame:
    """Unpivot each `value` to count, flagged as from the checked model (`holders`) or its parent (`parents`)."""
    value_exprs: dict[tuple[str, str], dict[str, Column]] = defaultdict(dict)
    failure_exprs: dict[str, list[Column]] = defaultdict(list)
    for check_no, check in checks.items():
        if check.kind in _ROW_KINDS:
            failure_exprs[check.model].append(when(check.offends(), str(check_no)))
        else:
            value_exprs[check.model, "holders"][str(check_no)] = check.evidence()
        if check.parent:
            value_exprs[check.parent, "parents"][str(check_no)] = check.evidence()
    for model, exprs in failure_exprs.items():
        value_exprs[model, "holders"][_ROW_CHECKS] = when(
            coalesce(*exprs).isNotNull(), concat_ws(",", *exprs)
        )
    return union_by_name(
        models[model]
        .withColumns(value_cols)
        .unpivot([], list(value_cols), "check_no", "value")
        .filter("value IS NOT NULL")
        .selectExpr(
            "*",
            f"{int(role == 'holders')} AS holders",
            f"{int(role == 'parents')} AS parents",
        )
        for (model, role), value_cols in value_exprs.items()
    )


def _prefiltered_values_to_check(
    models: Mapping[str, DataFrame], checks: Mapping[int, Check]
) -> DataFrame:
    """Like `_values_to_check`, but keep only duplicate candidates for uniqueness checks."""
    unique_checks = {
        check_no: check
        for check_no, check in checks.items()
        if check.kind == "unique" and not check.parent
    }
    other_checks = {
        check_no: check
        for check_no, check in checks.items()
        if check_no not in unique_checks
    }
    value_dfs = [_values_to_check(models, other_checks)] if other_checks else []
    if unique_checks:
        keys = _values_to_check(models, unique_checks).select(struct("*").alias("key"))
        value_dfs.append(find_duplicate_candidates(keys, "key").select("key.*"))
    return union_by_name(value_dfs)


def quality_report(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] = STAR_CHECKS,
    stored: bool = False,
) -> DataFrame:
    """Return one row per check, with its number of `failures` and whether it `passed`.

    Every check reduces to counting rows per value, so each fact is scanned once and all checks
    share one pre-aggregated shuffle, with no fact-to-dimension join. Materialized (`stored`) models
    are cheap to rescan, so their uniqueness checks shuffle only keys with duplicate hashes.
    """
    check_values = (_prefiltered_values_to_check if stored else _values_to_check)(
        models, dict(enumerate(checks))
    )
    when_clauses = " ".join(
        f"WHEN '{i}' THEN {_FAILURES_PER_VALUE[check.kind]}"
        for i, check in enumerate(checks)
    )
    failure_counts = (
        check_values.groupBy("check_no", "value")
        .agg(*sum_columns("holders", "parents"))
        .withColumn(
            "check_no",
            expr(
                f"explode(split(if(check_no = '{_ROW_CHECKS}', value, check_no), ','))"
            ),
        )
        .groupBy("check_no")
        .agg(expr(f"sum(CASE check_no {when_clauses} END) AS failures"))
    )
    check_metadata = literal_rows(
        check_values.sparkSession,
        [
            {
                "check_no": str(i),
                "model": check.model,
                "column_name": check.column,
                "check_name": check.kind,
            }
            for i, check in enumerate(checks)
        ],
        "check_no string, model string, column_name string, check_name string",
    )
    return (
        check_metadata.join(failure_counts, "check_no", "left")
        .selectExpr(
            "model", "column_name", "check_name", "coalesce(failures, 0) AS failures"
        )
        .withColumn("passed", col("failures") == 0)
    )


def _find_model_violations(
    models: Mapping[str, DataFrame], model: str, checks: Sequence[Check]
) -> DataFrame:
    """Find a model's violations. Row-level checks share one scan; the others semi-join on their invalid values."""
    df = models[model]

    def build_violation(check: Check) -> Column:
        names = [
            lit(check.column).alias("column_name"),
            lit(check.kind).alias("check_name"),
        ]
        values = [
            col(ROW_KEYS[model]).alias("row_key"),
            col(check.column).cast("string").alias("bad_value"),
        ]
        return struct(*names, *values).alias("offence")

    def find_key_violations(check: Check) -> DataFrame:
        if check.parent:
            invalid_keys = single.check_relationship(
                df, check.column, models[check.parent], check.column
            )
        else:
            invalid_keys = single.check_unique(df, check.column)
        return skew_join(
            df, invalid_keys.toDF(check.column, "holders"), [check.column], "left_semi"
        ).select(build_violation(check))

    violation_exprs = [
        when(check.offends(), build_violation(check))
        for check in checks
        if check.offends() is not None
    ]
    row_violations = df.select(
        explode(array_compact(array(*violation_exprs))).alias("offence")
    )
    return union_by_name(
        [
            row_violations,
            *[
                find_key_violations(check)
                for check in checks
                if check.offends() is None
            ],
        ]
    ).select("offence.*")


def find_failing_rows(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one record per star schema check and failing row, with the row key and the invalid value as a string."""
    return union_by_name(
        prepend_literals(
            _find_model_violations(
                models, model, [check for check in STAR_CHECKS if check.model == model]
            ),
            model=model,
        )
        for model in CHECKED_MODELS
    )
