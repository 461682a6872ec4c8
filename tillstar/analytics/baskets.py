"""Market basket analysis, with no limit on basket size."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    xxhash64,
)

from tillstar.operators.graph import co_occurrence_pagerank, connected_components
from tillstar.operators.itemsets import frequent_itemsets
from tillstar.operators.joins import skew_join, lookup
from tillstar.session import reliable_checkpoint


def get_basket_items(line_items: DataFrame) -> DataFrame:
    """Return the SKUs purchased in each transaction, excluding returns and blank SKUs."""
    return line_items.filter("quantity > 0 AND sku != ''").select(
        "transaction_id", "sku"
    )


def _with_support(
    df: DataFrame, itemsets: DataFrame, itemset_expr: str, output_col: str
) -> DataFrame:
    """Add the support (basket count) of the itemset given by `itemset_expr` as `output_col`."""
    return lookup(
        df,
        itemsets.withColumnRenamed("support", output_col),
        "items",
        [output_col],
        by=expr(itemset_expr),
    )


def basket_rules(
    line_items: DataFrame, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Generate cross-sell association rules, using each member of a frequent itemset as the consequent."""
    items = reliable_checkpoint(get_basket_items(line_items))
    itemsets = frequent_itemsets(items, min_baskets, max_size)
    rules = (
        itemsets.filter("size(items) > 1")
        .selectExpr("items", "explode(items) AS consequent", "support")
        .selectExpr(
            "array_remove(items, consequent) AS antecedent", "consequent", "support"
        )
    )
    rules = _with_support(rules, itemsets, "antecedent", "antecedent_support")
    rules = _with_support(rules, itemsets, "array(consequent)", "consequent_support")
    total_baskets = items.agg(count_distinct("transaction_id")).scalar()
    confidence = col("support") / col("antecedent_support")
    return rules.select(
        array_join("antecedent", "|").alias("antecedent"),
        "consequent",
        col("support").alias("basket_count"),
        confidence.alias("confidence"),
        (confidence / (col("consequent_support") / total_baskets)).alias("lift"),
    )


def build_affinity_edges(
    items: DataFrame, min_baskets: int, min_jaccard: Fraction
) -> DataFrame:
    """Return SKU pairs with at least `min_baskets` shared baskets and `min_jaccard` Jaccard similarity."""
    itemsets = frequent_itemsets(items, min_baskets, max_size=2)
    pairs = itemsets.filter("size(items) = 2")
    pairs = pairs.selectExpr("items[0] AS sku", "get(items, 1) AS other", "support")
    pairs = _with_support(pairs, itemsets, "array(sku)", "sku_support")
    pairs = _with_support(pairs, itemsets, "array(other)", "other_support")
    union_size = expr("sku_support + other_support - support")
    meets_threshold = (
        col("support") * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    return pairs.filter(meets_threshold).select("sku", "other")


def _group_equivalent_skus(items: DataFrame, min_baskets: int) -> DataFrame:
    """Map each SKU to the representative (`leader`) and size (`twins`) of its equivalence class.

    SKUs are equivalent if they appear in exactly the same baskets. They link to each other and share all other
    neighbors, so the smallest SKU can represent the class. Basket sets are compared by a 128-bit hash.
    A SKU in fewer than `min_baskets` baskets cannot have edges and forms a singleton class.
    """
    basket_hash = struct(
        *[bit_xor(xxhash64(lit(salt), "transaction_id")) for salt in range(2)]
    )
    skus = reliable_checkpoint(
        items.groupBy("sku").agg(
            basket_hash.alias("baskets"), count("*").alias("support")
        )
    )
    frequent_skus = skus.filter(col("support") >= min_baskets)
    sku_classes = frequent_skus.groupBy("baskets").agg(
        F.min("sku").alias("leader"), count("*").alias("twins")
    )
    infrequent_skus = skus.filter(col("support") < min_baskets).selectExpr(
        "sku", "sku AS leader", "1L AS twins"
    )
    return (
        skew_join(frequent_skus, sku_classes, ["baskets"])
        .select(*infrequent_skus.columns)
        .union(infrequent_skus)
    )


def product_affinity_groups(
    line_items: DataFrame,
    min_baskets: int = 3,
    min_jaccard: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Group products into connected components of the affinity graph, each identified by its smallest SKU."""
    items = reliable_checkpoint(get_basket_items(line_items))
    skus = reliable_checkpoint(_group_equivalent_skus(items, min_baskets))
    representatives = skus.filter("sku = leader").select("sku", "twins")
    representative_items = skew_join(
        items, representatives, ["sku"], "left_semi"
    ).select(*items.columns)
    edges = reliable_checkpoint(
        build_affinity_edges(representative_items, min_baskets, min_jaccard)
    )

    neighbors = skew_join(
        edges.selectExpr("stack(2, sku, other, other, sku) AS (leader, sku)"),
        representatives,
        ["sku"],
    )
    neighbor_counts = neighbors.groupBy("leader").agg(F.sum("twins").alias("partners"))
    components = connected_components(edges).toDF("leader", "group_sku")
    assignments = skew_join(
        skus, neighbor_counts.join(components, "leader"), ["leader"], "left"
    ).selectExpr(
        "sku",
        "coalesce(group_sku, leader) AS group_sku",
        "twins - 1 + coalesce(partners, 0) AS link_count",
    )
    group_sizes = assignments.groupBy("group_sku").agg(count("*").alias("group_size"))
    return skew_join(assignments, group_sizes, ["group_sku"]).select(
        "sku", "group_sku", "group_size", "link_count"
    )


def product_affinity_rank(line_items: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return co_occurrence_pagerank(
        get_basket_items(line_items), iterations
    ).withColumnRenamed("node", "sku")
