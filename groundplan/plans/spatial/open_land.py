"""Vacant land analysis. Uses the feature tables because the prepared table omits parcels without buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from groundplan.functions.geometry import is_usable
from groundplan.functions.relations import shared_length
from groundplan.functions.text import has_text
from groundplan.operators.clearance import clear_area
from groundplan.operators.components import with_component_totals
from groundplan.operators.grid import Grid
from groundplan.operators.layers import (
    DATASET_JOIN_KEYS,
    deduplicate_shapes,
    select_georeferenced,
    expand_shapes_to_features,
)
from groundplan.operators.ordering import keep_max_per_key
from groundplan.operators.piles import build_connectivity_edges
from groundplan.operators.skew import join_key_aggregates
from groundplan.operators.spatial_join import (
    join_intersecting_interiors,
    join_overlapping,
)
from groundplan.schemas import CURRENT_DAY
from groundplan.session import materialize, materialize_all
from groundplan.sources.tables import read_features

_DELIVERY_GRID = Grid(DATASET_JOIN_KEYS)


def _find_vacant_outlines(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return the distinct parcel shapes that no building overlaps, excluding datasets with no buildings."""
    building_shapes, parcel_shapes = materialize_all(
        *(
            deduplicate_shapes(select_georeferenced(df), DATASET_JOIN_KEYS)
            for df in (buildings, parcels)
        )
    )
    occupied = join_intersecting_interiors(
        building_shapes, parcel_shapes, _DELIVERY_GRID
    ).selectExpr("parcel_feature_id AS feature_id")
    vacant = parcel_shapes.join(occupied.distinct(), "feature_id", "left_anti")
    return join_key_aggregates(
        vacant, building_shapes.select(*DATASET_JOIN_KEYS).distinct(), DATASET_JOIN_KEYS
    )


def find_vacant_parcels(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return parcels that no building overlaps. Datasets with no buildings are excluded, as vacancy is unknown."""
    vacant = _find_vacant_outlines(buildings, parcels).select("shape", "area")
    return expand_shapes_to_features(
        select_georeferenced(parcels, "oid", "gemarkung", "flaeche"),
        DATASET_JOIN_KEYS,
        vacant,
    ).selectExpr(
        "feature_id",
        "day",
        "oid",
        "gemarkung AS district",
        "flaeche AS registered_area",
        "area AS measured_area",
    )


def find_vacant_land_assemblies(
    buildings: DataFrame, parcels: DataFrame, length_threshold: float = 0.01
) -> DataFrame:
    """Group adjacent vacant parcels into sites, keyed by their minimum ``feature_id``.

    Parcels are adjacent if they share more than ``length_threshold`` metres of boundary.
    """
    vacant = materialize(_find_vacant_outlines(buildings, parcels))
    sites = with_component_totals(
        vacant.select("feature_id", "shape", "n_copies", "area"),
        "feature_id",
        build_connectivity_edges(
            vacant,
            _DELIVERY_GRID,
            lambda left, right: shared_length(left, right) > length_threshold,
        ),
        F.min("feature_id").alias("site_id"),
        F.sum("n_copies").alias("n_parcels"),
        expr("sum(n_copies * area) AS site_area"),
    )
    site_columns = ("site_id", "n_parcels", "site_area")
    return expand_shapes_to_features(
        select_georeferenced(parcels),
        DATASET_JOIN_KEYS,
        sites.select("shape", *site_columns),
    ).select("feature_id", *site_columns)


def _get_latest_shapes(features: DataFrame, *attributes: str) -> DataFrame:
    """Keep the latest row with a usable geometry per ``oid``, day and dataset, then deduplicate the shapes."""
    features_with_oid = select_georeferenced(
        features.filter("oid IS NOT NULL"), "oid", *attributes
    )
    latest = keep_max_per_key(
        features_with_oid.filter(is_usable("geometry")),
        ["oid", "day", "dataset"],
        ["feature_id"],
    )
    return deduplicate_shapes(latest, [*DATASET_JOIN_KEYS, *attributes]).drop("shape")


def compute_potential_with_vacant_land(
    buildings: DataFrame, parcels: DataFrame, vacancy_threshold: float = 0.01
) -> DataFrame:
    """Compute each district's land-to-built-area ratio, including vacant parcels and parts of straddling buildings."""
    building_shapes, parcel_shapes = materialize_all(
        _get_latest_shapes(buildings),
        _get_latest_shapes(parcels, "gemarkung").filter(has_text("gemarkung")),
    )
    built_area_by_parcel = (
        join_overlapping(building_shapes, parcel_shapes, _DELIVERY_GRID, more_than=0.0)
        .groupBy(col("parcel_feature_id").alias("feature_id"))
        .agg(expr("sum(overlap_area * building_n_copies) AS built"))
    )
    return (
        parcel_shapes.join(built_area_by_parcel, "feature_id", "left")
        .fillna({"built": 0.0})
        .groupBy("day", col("gemarkung").alias("district"))
        .agg(
            F.sum("n_copies").alias("n_parcels"),
            expr(
                f"sum(if(built <= {float(vacancy_threshold)!r}D, n_copies, 0)) AS n_vacant"
            ),
            expr("sum(n_copies * area) AS land_area"),
            expr("sum(n_copies * built) AS built_area"),
        )
        .selectExpr(
            "*", "if(n_vacant < n_parcels, land_area / built_area, NULL) AS area_ratio"
        )
    )


def buildable_area(
    buildings: DataFrame,
    parcels: DataFrame,
    day: str = CURRENT_DAY,
    setback: float = 3.0,
) -> DataFrame:
    """Estimate the area of each parcel that is at least ``setback`` from its boundary and from every building."""
    buildings, parcels = (
        select_georeferenced(features.filter(col("day") == day))
        for features in (buildings, parcels)
    )
    building_shapes, parcel_shapes = (
        deduplicate_shapes(features, DATASET_JOIN_KEYS)
        for features in (buildings, parcels)
    )
    areas = clear_area(parcel_shapes, building_shapes, _DELIVERY_GRID, setback).select(
        "shape", "area", "clear_area"
    )
    return expand_shapes_to_features(parcels, DATASET_JOIN_KEYS, areas).selectExpr(
        "feature_id", "area AS measured_area", "clear_area AS buildable_area"
    )


def run_vacant_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vacant parcels in the feature tables."""
    return find_vacant_parcels(*read_features(spark, data_dir))


def run_vacant_land_assemblies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent vacant parcels in the feature tables into sites."""
    return find_vacant_land_assemblies(*read_features(spark, data_dir))


def run_potential_with_vacant_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's land-to-built-area ratio from the feature tables."""
    return compute_potential_with_vacant_land(*read_features(spark, data_dir))


def run_buildable_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buildable area of each parcel in the current snapshot with a 3 m setback."""
    return buildable_area(*read_features(spark, data_dir))
