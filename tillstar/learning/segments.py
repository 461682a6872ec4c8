"""Store segmentation by category mix and time of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, hour

from tillstar.functions.days import is_weekend
from tillstar.learning.clustering import assign_clusters
from tillstar.operators.joins import lookup
from tillstar.schemas import ACCEPTED_CATEGORIES
from tillstar.session import reliable_checkpoint

EVENING_HOUR = 17


def build_store_profiles(
    sales: DataFrame, products: DataFrame, min_sales: int = 30
) -> DataFrame:
    """Compute category, weekend and evening sales shares for each store with at least `min_sales` sales."""
    store_sku_counts = (
        sales.filter("store_id IS NOT NULL AND sold_at IS NOT NULL")
        .groupBy("store_id", "sku")
        .agg(
            count("*").alias("sales"),
            count_if(is_weekend("sold_at")).alias("weekend"),
            count_if(hour("sold_at") >= EVENING_HOUR).alias("evening"),
        )
    )
    numerators = {
        category: f"if(category = '{category}', sales, 0)"
        for category in ACCEPTED_CATEGORIES
    }
    numerators |= {"weekend": "weekend", "evening": "evening"}
    shares = [
        expr(f"sum({numerator}) / sum(sales) AS {name}_share")
        for name, numerator in numerators.items()
    ]
    return (
        lookup(store_sku_counts, products, "sku", ["category"])
        .groupBy("store_id")
        .agg(*shares, F.sum("sales").alias("all_sales"))
        .filter(col("all_sales") >= min_sales)
        .drop("all_sales")
    )


def store_segments(
    sales: DataFrame, products: DataFrame, n_segments: int = 4
) -> DataFrame:
    """Return each store's profile with a `segment` assigned by k-means on the unscaled shares."""
    profiles = reliable_checkpoint(build_store_profiles(sales, products))
    return assign_clusters(
        profiles, array(*profiles.columns[1:]), n_segments, "segment"
    )
