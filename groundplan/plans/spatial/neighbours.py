"""Adjacency and proximity analysis: adjacent parcels, nearest buildings, complexes and settlement clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from groundplan.functions.arrow import evaluate_once
from groundplan.functions.relations import CONTACT_DISTANCE, intersects, shared_length
from groundplan.operators.components import with_component_totals
from groundplan.operators.grid import Grid
from groundplan.operators.layers import (
    DATASET_JOIN_KEYS,
    CRS_JOIN_KEYS,
    as_layer,
    deduplicate_shapes,
    select_georeferenced,
    expand_shapes_to_features,
    with_centre,
)
from groundplan.operators.nearest import find_nearest_with_other_owner
from groundplan.operators.piles import build_connectivity_edges
from groundplan.operators.proximity import cluster_dbscan, join_within_radius
from groundplan.operators.spatial_join import spatial_self_join
from groundplan.session import materialize
from groundplan.sources.tables import read_features, read_table

_DELIVERY_GRID = Grid(DATASET_JOIN_KEYS)


def find_parcel_neighbours(
    parcels: DataFrame, length_threshold: float = 0.01
) -> DataFrame:
    """Build the adjacency graph: parcel pairs with exactly coincident boundary segments, and their shared length."""

    def filter_adjacent(candidates: DataFrame) -> DataFrame:
        length = evaluate_once(
            shared_length("first_geometry", "second_geometry"), "shared_length"
        )
        return candidates.select("*", length).filter(
            col("shared_length") > length_threshold
        )

    return spatial_self_join(
        select_georeferenced(parcels), _DELIVERY_GRID, filter_adjacent
    )


def find_nearest_building(buildings: DataFrame) -> DataFrame:
    """Find each building's nearest neighbour in its dataset, at any distance, excluding rows with the same ``oid``."""
    building_key = expr("coalesce('oid ' || oid, 'row ' || feature_id)")
    nearest = find_nearest_with_other_owner(
        select_georeferenced(buildings, "oid"), _DELIVERY_GRID, building_key
    )
    return nearest.withColumn(
        "distance", expr(f"if(distance < {CONTACT_DISTANCE}, 0D, distance)")
    )


def find_building_complexes(buildings: DataFrame) -> DataFrame:
    """Group touching or overlapping buildings into complexes (e.g. terraces), keyed by their minimum ``feature_id``."""
    features = select_georeferenced(buildings)
    building_shapes = materialize(deduplicate_shapes(features, DATASET_JOIN_KEYS))
    complexes = with_component_totals(
        building_shapes.select("feature_id", "shape", "n_copies", "area"),
        "feature_id",
        build_connectivity_edges(building_shapes, _DELIVERY_GRID, intersects),
        F.min("feature_id").alias("complex_id"),
        F.sum("n_copies").alias("n_buildings"),
        expr("sum(n_copies * area) AS complex_area"),
    )
    complex_columns = ("complex_id", "n_buildings", "complex_area")
    return expand_shapes_to_features(
        features, DATASET_JOIN_KEYS, complexes.select("shape", *complex_columns)
    ).select("feature_id", *complex_columns)


def cluster_settlements(
    buildings: DataFrame, radius: float = 30.0, min_neighbours: int = 5
) -> DataFrame:
    """Run DBSCAN on building centres, across datasets, to separate built-up areas from isolated buildings."""
    return cluster_dbscan(
        with_centre(as_layer(select_georeferenced(buildings))),
        CRS_JOIN_KEYS,
        radius,
        min_neighbours,
    )


def compute_neighbourhood_density(
    buildings: DataFrame, parcels: DataFrame, radius: float = 100.0
) -> DataFrame:
    """Compute the count, total area and median floors of buildings centred within ``radius`` of each parcel's centre.

    Floor counts below 1 are treated as invalid and excluded from the median.
    """
    building_points = (
        with_centre(as_layer(select_georeferenced(buildings, "anzahlgs")))
        .groupBy(
            *DATASET_JOIN_KEYS,
            "x",
            "y",
            expr("if(anzahlgs >= 1, anzahlgs, NULL) AS floors"),
        )
        .agg(count("*").alias("n"), F.sum("area").alias("area"))
    )
    parcel_centres = with_centre(
        deduplicate_shapes(select_georeferenced(parcels), DATASET_JOIN_KEYS)
    )
    parcel_centres = materialize(
        parcel_centres.select("feature_id", "shape", *DATASET_JOIN_KEYS, "x", "y")
    )
    neighbourhood_stats = (
        join_within_radius(parcel_centres, building_points, DATASET_JOIN_KEYS, radius)
        .groupBy(col("centre_feature_id").alias("feature_id"), "point_floors")
        .agg(F.sum("point_n").alias("n"), F.sum("point_area").alias("area"))
        .groupBy("feature_id")
        .agg(
            F.sum("n").alias("n"),
            F.sum("area").alias("area"),
            expr("percentile(point_floors, 0.5, n) AS median"),
        )
    )
    stats_by_shape = parcel_centres.join(
        neighbourhood_stats, "feature_id", "left"
    ).select("shape", "n", "area", "median")
    return expand_shapes_to_features(
        select_georeferenced(parcels), DATASET_JOIN_KEYS, stats_by_shape
    ).selectExpr(
        "feature_id",
        "coalesce(n, 0) AS n_buildings",
        "coalesce(area, 0D) AS built_area",
        "median AS median_floors",
    )


def run_parcel_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adjacency graph of ``parcel_features``."""
    return find_parcel_neighbours(read_table(spark, data_dir, "parcel_features"))


def run_nearest_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours in ``building_features``."""
    return find_nearest_building(read_table(spark, data_dir, "building_features"))


def run_building_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the complexes in ``building_features``."""
    return find_building_complexes(read_table(spark, data_dir, "building_features"))


def run_settlement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``building_features`` with DBSCAN, requiring five buildings within 30 m for a core point."""
    return cluster_settlements(read_table(spark, data_dir, "building_features"))


def run_neighbourhood_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute building density within 100 m of each parcel centre in the feature tables."""
    return compute_neighbourhood_density(*read_features(spark, data_dir))
