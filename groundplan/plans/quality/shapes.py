"""Geometry validation and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from groundplan.functions.arrow import evaluate_once
from groundplan.functions.geometry import geometry_problem, salvage
from groundplan.functions.relations import overlap_area
from groundplan.operators.grid import Grid
from groundplan.operators.layers import (
    DATASET_JOIN_KEYS,
    CRS_JOIN_KEYS,
    as_layer,
    deduplicate_shapes,
    select_georeferenced,
    with_extent,
)
from groundplan.operators.overlay import build_planar_partition, rebuild_simple_rings
from groundplan.operators.spatial_join import (
    FIRST_AND_SECOND,
    box_intersection_area,
    spatial_self_join,
    filter_by_overlap_area,
)
from groundplan.session import materialize
from groundplan.sources.tables import read_features, read_table

# Floating-point tolerances for comparing areas (in square metres) and ratios.
_AREA_TOLERANCE = 1e-5
_SHARE_TOLERANCE = 1e-12


def _find_invalid_features(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    columns = ("feature_id", *DATASET_JOIN_KEYS, "oid", "geometry")
    features = buildings.selectExpr("'building' AS layer", *columns).union(
        parcels.selectExpr("'parcel'", *columns)
    )
    return features.select(
        "*", evaluate_once(geometry_problem("geometry"), "problem")
    ).filter("problem IS NOT NULL")


def validate_geometries(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return features with a missing, malformed or self-intersecting geometry, each with its first ``problem``."""
    return _find_invalid_features(buildings, parcels).select(
        "layer", "feature_id", "problem"
    )


def repair_geometries(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Rebuild each invalid geometry as a valid MultiPolygon where possible; see :func:`with_repairs`.

    Open rings are closed, truncated geometries keep their remaining points, and self-intersecting rings are split
    at their intersections, preserving all enclosed area. Unrepairable features are returned with a null geometry.
    """
    invalid = _find_invalid_features(buildings, parcels)
    invalid = materialize(
        invalid.withColumns(
            {"geometry": salvage("geometry"), "case": monotonically_increasing_id()}
        )
    )
    rebuilt = rebuild_simple_rings(
        invalid.filter("geometry IS NOT NULL").selectExpr(
            "`case` AS feature_id", "geometry"
        )
    )
    repairs = invalid.drop("geometry").join(
        rebuilt.toDF("case", "geometry"), "case", "left"
    )
    return with_extent(repairs).selectExpr(
        "layer",
        "feature_id",
        *DATASET_JOIN_KEYS,
        "oid",
        "problem",
        "geometry IS NOT NULL AS repaired",
        "geometry",
        "area",
    )


def with_repairs(features: DataFrame, repairs: DataFrame, layer: str) -> DataFrame:
    """Apply repaired geometries to the ``building`` or ``parcel`` features, for use in a join or backfill."""
    repaired = (
        repairs.filter(col("layer") == layer)
        .filter("repaired")
        .selectExpr("feature_id", "geometry AS repair")
    )
    patched = features.join(repaired, "feature_id", "left").withColumn(
        "geometry", coalesce("repair", "geometry")
    )
    return patched.select(*features.columns)


def find_registered_area_mismatches(
    parcels: DataFrame, abs_tolerance: float = 1.0, rel_tolerance: float = 0.05
) -> DataFrame:
    """Find parcels whose registered and measured areas differ beyond both the absolute (m²) and relative tolerances."""
    measured = as_layer(parcels.filter("flaeche IS NOT NULL")).selectExpr(
        "feature_id",
        "oid",
        "gemarkung AS district",
        "flaeche AS registered_area",
        "area AS measured_area",
        "flaeche - area AS difference",
    )
    return measured.filter(
        F.abs("difference")
        > greatest(lit(abs_tolerance), col("measured_area") * rel_tolerance)
    )


def find_overlapping_parcels(
    parcels: DataFrame, area_threshold: float = 0.01
) -> DataFrame:
    """Find overlapping parcel pairs within a dataset snapshot. Buildings in an overlap are double-counted."""

    def filter_overlaps(candidates: DataFrame) -> DataFrame:
        return filter_by_overlap_area(
            candidates, FIRST_AND_SECOND, area_threshold
        ).selectExpr(
            "*",
            "try_divide(overlap_area, least(first_area, second_area)) AS share_of_smaller",
            "coalesce(first_oid = second_oid, false) AS same_oid",
        )

    return spatial_self_join(
        select_georeferenced(parcels, "oid"),
        Grid(DATASET_JOIN_KEYS),
        filter_overlaps,
        ["oid"],
    )


def find_duplicate_footprints(
    buildings: DataFrame, iou_threshold: float = 0.5
) -> DataFrame:
    """Find building pairs from any datasets with different ids and intersection over union above ``iou_threshold``."""

    def filter_by_iou(candidates: DataFrame) -> DataFrame:
        overlap_upper_bound = least(
            box_intersection_area(FIRST_AND_SECOND), "first_area", "second_area"
        )
        prefiltered = candidates.filter("first_oid != second_oid")
        prefiltered = prefiltered.filter(
            overlap_upper_bound > greatest("first_area", "second_area") * iou_threshold
        )
        return (
            prefiltered.select(
                "*",
                evaluate_once(
                    overlap_area("first_geometry", "second_geometry"), "common"
                ),
            )
            .selectExpr(
                "*",
                "try_divide(common, first_area + second_area - common) AS similarity",
                "first_dataset = second_dataset AS same_dataset",
            )
            .filter(col("similarity") > iou_threshold + _SHARE_TOLERANCE)
            .drop("common")
        )

    buildings_with_oid = select_georeferenced(
        buildings.filter("oid IS NOT NULL"), "oid"
    )
    return spatial_self_join(
        buildings_with_oid, Grid(CRS_JOIN_KEYS), filter_by_iou, ["oid", "dataset"]
    )


def clean_parcel_coverage(parcels: DataFrame, max_gap_width: float = 0.5) -> DataFrame:
    """Rebuild the parcels of each dataset snapshot as a planar partition, removing overlaps and sliver gaps.

    Overlaps go to the smaller parcel, which preserves nested parcels, and duplicate geometries keep the first. An
    enclosed gap narrower than ``max_gap_width`` is merged into the parcel with the longest shared boundary. Every
    usable parcel with a CRS gets a row whose ``change`` is unchanged, trimmed, extended or absorbed.
    """
    features = select_georeferenced(parcels, "oid")
    shapes = materialize(
        deduplicate_shapes(features, DATASET_JOIN_KEYS).drop("shape", "n_copies")
    )
    cleaned = build_planar_partition(
        shapes, Grid(DATASET_JOIN_KEYS), "-area", max_gap_width
    )
    cleaned = with_extent(cleaned).select("feature_id", "geometry", "area")
    change_sql = f"""CASE WHEN area IS NULL THEN 'absorbed' WHEN area < original_area - {_AREA_TOLERANCE} THEN 'trimmed'
        WHEN area > original_area + {_AREA_TOLERANCE} THEN 'extended' ELSE 'unchanged' END"""
    id_columns = ("feature_id", *DATASET_JOIN_KEYS, "oid")
    return (
        as_layer(features)
        .selectExpr(*id_columns, "area AS original_area")
        .join(cleaned, "feature_id", "left")
        .selectExpr(
            *id_columns,
            f"{change_sql} AS change",
            "original_area",
            "coalesce(area, 0D) AS area",
            "geometry",
        )
    )


def run_validate_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both decoded layers."""
    return validate_geometries(*read_features(spark, data_dir))


def run_repair_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair both decoded layers."""
    return repair_geometries(*read_features(spark, data_dir))


def run_registered_area_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered area mismatches in ``parcel_features``."""
    return find_registered_area_mismatches(
        read_table(spark, data_dir, "parcel_features")
    )


def run_overlapping_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping parcels in ``parcel_features``."""
    return find_overlapping_parcels(read_table(spark, data_dir, "parcel_features"))


def run_duplicate_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate footprints in ``building_features``."""
    return find_duplicate_footprints(read_table(spark, data_dir, "building_features"))


def run_clean_parcel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove overlaps and sliver gaps from ``parcel_features``."""
    return clean_parcel_coverage(read_table(spark, data_dir, "parcel_features"))
