"""Product category classification from product name and brand."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    ln,
    lower,
    md5,
    regexp_extract_all,
    struct,
    substring,
    when,
)

from tillstar.operators.frames import sum_columns
from tillstar.operators.joins import skew_join
from tillstar.schemas import ACCEPTED_CATEGORIES
from tillstar.session import reliable_checkpoint

# A product is held out for testing when the MD5 of its SKU starts with one of these digits.
TEST_HASH_DIGITS = ("0", "1", "2")
# Additive smoothing: the pseudocount added to every term in every category.
SMOOTHING = 0.5


def _assign_split() -> Column:
    hash_split = when(
        substring(md5("sku"), 1, 1).isin(*TEST_HASH_DIGITS), "test"
    ).otherwise("train")
    return when(col("category").isin(*ACCEPTED_CATEGORIES), hash_split).otherwise(
        "unlabelled"
    )


def _extract_terms() -> Column:
    """Tokenize the full product name into words and append the brand as an extra term."""
    name, brand = (
        lower(coalesce(column, lit(""))) for column in ("product_name", "brand")
    )
    return array_append(
        regexp_extract_all(name, lit(r"(\p{L}+)")), concat(lit("brand="), brand)
    )


def suggest_categories(products: DataFrame) -> DataFrame:
    """Predict each product's `suggested_category` with naive Bayes, fitted on rows whose `split_name` is 'train'.

    The model is a DataFrame of term counts, so there is no limit on vocabulary size.
    """
    products = reliable_checkpoint(
        products.select(
            "sku",
            "category",
            _assign_split().alias("split_name"),
            _extract_terms().alias("terms"),
        )
    )
    class_counts = dict(
        products.filter("split_name = 'train'").groupBy("category").count().collect()
    )
    if not class_counts:
        return products.drop("terms").withColumn(
            "suggested_category", lit(None).cast("string")
        )
    sku_terms = products.select(
        "sku", "category", "split_name", explode(array_distinct("terms")).alias("term")
    )
    count_exprs = [
        count_if(col("category") == label).alias(label) for label in class_counts
    ]
    term_counts = reliable_checkpoint(
        sku_terms.filter("split_name = 'train'").groupBy("term").agg(*count_exprs)
    )
    totals = term_counts.agg(
        count("*").alias("terms"), *sum_columns(*class_counts)
    ).first()

    def log_posterior(label: str) -> Column:
        # Decimal sums are order-independent, so identical products get identical suggestions.
        log_likelihood = ln(
            (col(label) + SMOOTHING) / (totals[label] + SMOOTHING * totals.terms)
        )
        return coalesce(F.sum(log_likelihood.cast("decimal(18,9)")), lit(0)) + math.log(
            class_counts[label]
        )

    scores = [
        struct(log_posterior(label).alias("score"), lit(label).alias("category"))
        for label in class_counts
    ]
    prediction = array_max(array(*scores))["category"].alias("suggested_category")
    return (
        skew_join(sku_terms, term_counts, ["term"], "left")
        .groupBy("sku", "category", "split_name")
        .agg(prediction)
    )


def suggestion_scores(suggestions: DataFrame) -> dict[str, float | None]:
    """Return the row count and classification accuracy of the test split."""
    test_df = suggestions.filter("split_name = 'test'")
    accuracy = "avg(double(suggested_category = category)) AS accuracy"
    return test_df.selectExpr("count(*) AS test_rows", accuracy).first().asDict()
