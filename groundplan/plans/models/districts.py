"""Cluster districts by land use mix so that each can be compared with its peers."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_json, struct, to_json, xxhash64
from pyspark.sql.types import StructField, StructType

from groundplan.operators.ordering import with_position
from groundplan.operators.skew import join_key_aggregates
from groundplan.plans.models.training import repartition_deterministically
from groundplan.session import (
    materialize,
    materialize_counting,
    materialize_with_metrics,
)
from groundplan.sources.tables import read_table

# How much farther a district may be from its assigned centroid than from the nearest one.
_TOLERANCE = 0.001
_MAX_ITERATIONS = 300
_MAX_STARTS = 20
_CENTROID_AGGREGATES = {"n_uses": "count(*)", "squared_length": "sum(centre * centre)"}


def _build_district_profiles(shares: DataFrame) -> DataFrame:
    """Return each district's shares as a sparse vector struct with one dimension per type."""
    use_index, n_uses = materialize_counting(
        with_position(shares.select("use").distinct(), ["use"])
    )
    entries = expr("sort_array(collect_list(struct(position, share))) AS entries")
    profile_sql = f"struct(0 AS type, {n_uses} AS size, entries.position AS indices, entries.share AS values) AS profile"
    return (
        join_key_aggregates(shares, use_index, ["use"])
        .groupBy("district")
        .agg(entries)
        .selectExpr("district", profile_sql)
    )


def _has_converged(model: KMeansModel) -> bool:
    """Return whether the fit converged, or its cluster means are near enough the centroids to meet ``_TOLERANCE``."""
    if model.summary.numIter < _MAX_ITERATIONS:
        return True
    means = (
        model.summary.predictions.groupBy("label")
        .agg(Summarizer.mean(col("features")))
        .collect()
    )
    return all(
        math.dist(mean, model.clusterCenters()[label]) <= _TOLERANCE / 2
        for label, mean in means
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Assign each district a ``label``, producing ``k`` clusters unless there are fewer distinct profiles."""
    if profiles.select("profile").distinct().limit(k + 1).count() <= k:
        return profiles.select("district", xxhash64("profile").alias("label"))
    # Parsing JSON is the only way to build a sparse vector without leaving the JVM.
    parsed = from_json(
        to_json(struct("profile")), StructType([StructField("profile", VectorUDT())])
    )
    vectors = profiles.select("district", parsed["profile"].alias("features"))
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
            predictionCol="label",
        )
        model = kmeans.fit(vectors)
        assignments, metrics = materialize_with_metrics(
            model.transform(vectors).drop("features"), n="size(collect_set(label))"
        )
        if metrics["n"] == k and _has_converged(model):
            return assignments
    raise RuntimeError(
        f"k-means left a cluster empty or did not settle from each of {_MAX_STARTS} starts"
    )


def cluster_districts(prepared: DataFrame, k: int = 5) -> DataFrame:
    """Cluster districts by k-means on each type's share of their built area.

    Clusters are numbered from 0, ordered by their minimum ``district`` value. ``distance`` is the Euclidean distance
    from a district to its cluster centroid, and ``top_share`` is the share of the district's largest type.
    """
    areas = (
        prepared.filter("building_area > 0")
        .groupBy("district", "type")
        .agg(F.sum("building_area").alias("area"))
    )
    shares = materialize(
        areas.selectExpr(
            "district",
            "xxhash64(type) AS use",
            "area / sum(area) OVER (PARTITION BY district) AS share",
        )
    )
    assignments = _assign_clusters(
        repartition_deterministically(_build_district_profiles(shares), "district"), k
    )

    # Safe to collect: one row per cluster.
    clusters = (
        assignments.groupBy("label")
        .agg(F.min("district").alias("first"), count("*").alias("size"))
        .collect()
    )
    clusters.sort(key=lambda cluster: cluster.first)
    cluster_id_sql = f"int(array_position(array({', '.join(f'{cluster.label}L' for cluster in clusters)}), label) - 1)"
    cluster_size_sql = (
        f"array({', '.join(f'{cluster.size}D' for cluster in clusters)})[cluster]"
    )
    clustered_shares = shares.join(
        assignments.selectExpr("district", f"{cluster_id_sql} AS cluster"), "district"
    )
    centroids = clustered_shares.groupBy("cluster", "use").agg(
        expr(f"sum(share) / {cluster_size_sql} AS centre")
    )
    centroids = centroids.selectExpr(
        "*",
        *(
            f"{sql} OVER (PARTITION BY cluster) AS {name}"
            for name, sql in _CENTROID_AGGREGATES.items()
        ),
    )
    # Each type missing from a district adds the square of its centroid share to the squared distance.
    missing_types_sql = "if(count(*) = max(n_uses), 0D, greatest(max(squared_length) - sum(centre * centre), 0D))"
    return (
        join_key_aggregates(clustered_shares, centroids, ["cluster", "use"])
        .groupBy("district")
        .agg(
            F.max("share").alias("top_share"),
            F.max("cluster").alias("cluster"),
            expr(
                f"sqrt(sum(pow(share - centre, 2)) + {missing_types_sql}) AS distance"
            ),
        )
    )


def run_cluster_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the districts in ``prepared_records`` into five clusters."""
    return cluster_districts(read_table(spark, data_dir, "prepared_records"))
