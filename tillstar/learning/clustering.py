"""K-means clustering with multiple restarts to reduce sensitivity to initialization."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit

from tillstar.session import cached, run_concurrently


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return model.summary.clusterSizes.count(0), model.summary.trainingCost


def assign_clusters(
    df: DataFrame, features: Column, k: int, output_col: str, n_init: int = 4
) -> DataFrame:
    """Cluster on `features`, an array of doubles, and add the cluster ID (0 to k - 1) as `output_col`.

    Fits `n_init` models and selects the one with the fewest empty clusters, then the lowest cost.
    IDs follow the sort order of the centroids. `df` is read more than once, so checkpoint it.
    """
    if df.isEmpty():
        return df.withColumn(output_col, lit(0))
    points = df.withColumn("_point", array_to_vector(features))
    # The block solver fails if there are fewer distinct points than clusters.
    estimators = [
        KMeans(
            featuresCol="_point",
            predictionCol=output_col,
            k=k,
            seed=seed,
            initSteps=3,
            solver="row",
        )
        for seed in range(n_init)
    ]
    with cached(points):
        models = run_concurrently(
            df.sparkSession,
            *[partial(estimator.fit, points) for estimator in estimators],
        )
        best_model = min(models, key=_model_selection_key)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        best_model.transform(points)
        .withColumn(output_col, get(cluster_ids, output_col))
        .drop("_point")
    )
