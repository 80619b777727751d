"""Cluster ZIP codes by their distribution of complaint categories."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    count,
    expr,
    isnotnull,
    lit,
    sqrt,
    zip_with,
)

from hearthlake.domain import CATEGORIES
from hearthlake.session import run_concurrently
from hearthlake.storage.scratch import materialize

# k-means can converge to a poor local optimum, so fit with this many seeds and keep the lowest-cost model.
KMEANS_RESTARTS = 4


def _category_array_sql(template: str) -> str:
    """Build a SQL array expression by formatting `template` for each category."""
    return (
        "array("
        + ", ".join(
            template.format(name=name, place=index)
            for index, name in enumerate(CATEGORIES)
        )
        + ")"
    )


def zip_profiles(requests: DataFrame) -> DataFrame:
    """Return each ZIP code's `requests` count and `profile`, its share of requests in each of `CATEGORIES`."""
    shares = expr(
        _category_array_sql("count_if(complaint_category = '{name}') / count(*)")
    )
    return (
        requests.where(isnotnull("zip"))
        .groupBy("zip")
        .agg(count("*").alias("requests"), shares.alias("profile"))
    )


def _with_cluster(profiles: DataFrame, num_clusters: int) -> DataFrame:
    features = array_to_vector("profile")
    distinct_profiles = materialize(profiles.groupBy("profile").count()).withColumn(
        "features", features
    )
    num_clusters = min(num_clusters, distinct_profiles.count())
    if num_clusters < 2:
        return profiles.withColumn("cluster_no", lit(0))
    make_kmeans = partial(
        KMeans,
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster_no",
        solver="row",
    )
    models = run_concurrently(
        profiles.sparkSession,
        [
            partial(make_kmeans(seed=seed).fit, distinct_profiles)
            for seed in range(KMEANS_RESTARTS)
        ],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.withColumn("features", features))


def cluster_zips(requests: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each ZIP code's k-means `cluster_no` and the Euclidean `distance` from its profile to the centroid."""
    assignments = _with_cluster(materialize(zip_profiles(requests)), num_clusters)
    centroids = assignments.groupBy("cluster_no").agg(
        expr(_category_array_sql("avg(profile[{place}])")).alias("mean")
    )
    squared_diffs = zip_with(
        "profile", "mean", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
        "distance"
    )
    # Safe to broadcast: one row per cluster.
    return assignments.join(broadcast(centroids), "cluster_no").select(
        "zip", "requests", "cluster_no", distance
    )
