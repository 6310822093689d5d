"""K-means with caller-supplied initial cluster assignments, which `pyspark.ml` does not support.

Each iteration is a single aggregation that returns k rows and never increases the sum of squared
distances. The result is therefore never worse than the initial assignment and needs no random seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, count_if, desc, expr, lit

Centroids = list[tuple[float, ...]]


def nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's `cluster` index."""
    candidates = []
    for cluster, centroid in enumerate(centroids):
        deltas = [
            f"({feature} - {coordinate!r}D)"
            for feature, coordinate in zip(features, centroid)
        ]
        distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
        candidates.append(f"named_struct('distance', {distance}, 'cluster', {cluster})")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _find_farthest_point(
    df: DataFrame, features: Sequence[str], centroids: Centroids
) -> tuple[float, ...] | None:
    distances_df = df.select(
        *features, nearest_centroid(features, centroids).distance.alias("distance")
    )
    farthest = (
        distances_df.filter("distance > 1e-24")
        .orderBy(desc("distance"), *features)
        .first()
    )
    return farthest and tuple(farthest[:-1])


def fit_centroids(
    df: DataFrame,
    features: Sequence[str],
    initial_cluster: Column,
    k: int,
    tolerance: float = 0.01,
    max_steps: int = 1_000,
) -> Centroids:
    """Run k-means from `initial_cluster` until the fraction of reassigned points is at most `tolerance`.

    An empty cluster is reinitialised at the point farthest from its nearest centroid, so the result has
    `k` centroids unless there are fewer distinct points. Raises `ArithmeticError` if the clusters do not
    converge within `max_steps` iterations.
    """
    centroids: Centroids = []
    previous, current = lit(-1), initial_cluster
    for _ in range(max_steps):
        cluster_stats = sorted(
            df.select(
                *features,
                current.alias("cluster"),
                (current != previous).alias("moved"),
            )
            .groupBy("cluster")
            .agg(
                count("*").alias("size"),
                count_if("moved").alias("moved"),
                *map(avg, features),
            )
            .collect()
        )
        converged = sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        )
        if converged and len(cluster_stats) == len(centroids):
            return centroids
        centroids = [tuple(row[-len(features) :]) for row in cluster_stats]
        while len(centroids) < k and (
            point := _find_farthest_point(df, features, centroids)
        ):
            centroids.append(point)
        previous = current
        current = nearest_centroid(features, centroids).cluster
    raise ArithmeticError(f"The clusters did not settle in {max_steps} steps")
