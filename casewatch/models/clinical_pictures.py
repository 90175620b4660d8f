"""K-means clustering of probable cases by symptom profile."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from casewatch.functions import codes
from casewatch.layout import NO, SYMPTOMS, YES
from casewatch.workspace import materialize

Centroids = list[list[float]]


def symptom_clusters(cases: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return the case count and cluster of each symptom pattern that has no missing answers."""
    patterns = materialize(
        cases.filter(codes.is_probable())
        .groupBy(
            codes.answer_bitmask(SYMPTOMS, YES).alias("bits"),
            codes.answer_bitmask(SYMPTOMS, NO).alias("no"),
        )
        .agg(count("*").alias("weight"))
        .filter(f"bit_count(bits | no) = {len(SYMPTOMS)}")
    )
    symptoms = codes.format_bitmask(col("bits"), SYMPTOMS).alias("symptoms")
    clustered_df = weighted_k_means(patterns, len(SYMPTOMS), n_clusters)
    return clustered_df.select(symptoms, col("weight").alias("n_cases"), "cluster_no")


def weighted_k_means(points: DataFrame, n_dims: int, k: int) -> DataFrame:
    """Assign a cluster_no to distinct binary vectors, each given as a `bits` bitmask with an integer `weight`.

    Lloyd's algorithm is initialized with the lowest-cost split on a few dimensions, so the result is never worse
    than that split. Each iteration is a single integer aggregation, which makes the result deterministic.
    An empty cluster is reseeded with the point that has the largest weighted squared distance.
    """
    centroids = _initial_centroids(points, n_dims, k)
    seen = []
    while centroids not in seen:
        seen.append(centroids)
        assigned_df = points.withColumn("nearest", _nearest_centroid(centroids))
        max_cost_point = expr(
            "max((weight * nearest.distance AS cost, bits)) AS costliest"
        )
        clusters = sorted(
            assigned_df.groupBy("nearest.cluster_no")
            .agg(_centroid(n_dims), max_cost_point)
            .collect()
        )
        centroids = [cluster.centre for cluster in clusters] or centroids
        cost, bits = max((cluster.costliest for cluster in clusters), default=(0, 0))
        if len(centroids) < k and cost > 0:
            centroids.append([bits >> dim & 1 for dim in range(n_dims)])
    return points.withColumn("cluster_no", _nearest_centroid(centroids)["cluster_no"])


def _initial_centroids(points: DataFrame, n_dims: int, k: int) -> Centroids:
    masks = (
        str(sum(1 << dim for dim in dims))
        for dims in combinations(range(n_dims), math.ceil(math.log2(k)))
    )
    best_split = (
        points.selectExpr("*", f"explode(array({', '.join(masks)})) AS mask")
        .groupBy("mask", expr("bits & mask"))
        .agg(F.sum("weight").alias("size"), _centroid(n_dims))
        .groupBy("mask")
        .agg(
            expr(
                "sum(bigint(1000 * size * aggregate(centre, 0D, (sum, p) -> sum + p * (1 - p)))) AS cost"
            ),
            expr("sort_array(collect_list((size, centre)), false).centre AS centres"),
        )
        .orderBy("cost", "mask")
        .first()
    )
    return best_split.centres[:k] if best_split else [[0.0] * n_dims]


def _centroid(n_dims: int) -> Column:
    means = (
        f"sum(weight * getbit(bits, {dim})) / sum(weight)" for dim in range(n_dims)
    )
    return expr(f"array({', '.join(means)}) AS centre")


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its cluster_no."""
    squared_diffs = (
        [f"pow(getbit(bits, {dim}) - {mean}D, 2)" for dim, mean in enumerate(centroid)]
        for centroid in centroids
    )
    candidates = (
        f"({' + '.join(terms)} AS distance, {i} AS cluster_no)"
        for i, terms in enumerate(squared_diffs)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")
