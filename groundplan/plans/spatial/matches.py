"""Building-to-parcel spatial joins in the source CRS, and analysis of unmatched buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from groundplan.functions.arrow import expand_struct
from groundplan.functions.geometry import BBOX_COLUMNS
from groundplan.functions.relations import (
    CONTACT_DISTANCE,
    boundary_distance,
    containment,
)
from groundplan.operators.grid import CELL_SIZE_DEGREES, Grid
from groundplan.operators.layers import (
    DATASET_JOIN_KEYS,
    CRS_JOIN_KEYS,
    as_layer,
    deduplicate_shapes,
    select_georeferenced,
    reprojected,
    expand_to_feature_pairs,
    with_extent,
    with_coordinate_system,
)
from groundplan.operators.skew import join_key_aggregates
from groundplan.operators.spatial_join import (
    BUILDING_AND_PARCEL,
    join_intersecting_interiors,
    join_nested_boxes,
    join_overlapping,
    join_within,
    anti_join_within,
)
from groundplan.plans.quality.shapes import repair_geometries, with_repairs
from groundplan.session import materialize, materialize_all, run_concurrently
from groundplan.sources.tables import read_features, read_table

_DELIVERY_GRID = Grid(DATASET_JOIN_KEYS)
_PAIR_KEY = ("building_feature_id", "parcel_feature_id")


def match_buildings_within_parcels(
    buildings: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Join each building to every containing parcel in the same dataset, flagging boundary contact."""

    def filter_contained(candidates: DataFrame) -> DataFrame:
        return candidates.select(
            "*", expand_struct(containment("building_geometry", "parcel_geometry"))
        ).filter("within")

    building_layer, parcel_layer = (
        as_layer(select_georeferenced(features, "oid"))
        for features in (buildings, parcels)
    )
    return join_nested_boxes(
        building_layer,
        materialize(parcel_layer),
        _DELIVERY_GRID,
        BUILDING_AND_PARCEL,
        filter_contained,
    ).selectExpr(
        *_PAIR_KEY,
        "building_oid AS building_identifier",
        "parcel_oid AS parcel_identifier",
        "touches_boundary",
    )


def match_after_repair(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Repair invalid geometries, run :func:`match_buildings_within_parcels` and report each side's original problem."""
    repairs = materialize(repair_geometries(buildings, parcels).filter("repaired"))
    layers = dict(zip(BUILDING_AND_PARCEL, (buildings, parcels)))
    matches = match_buildings_within_parcels(
        *(with_repairs(features, repairs, name) for name, features in layers.items())
    )
    columns = matches.columns
    for name in layers:
        problems = repairs.filter(col("layer") == name).select("feature_id", "problem")
        matches = matches.join(
            problems.toDF(f"{name}_feature_id", f"{name}_problem"),
            f"{name}_feature_id",
            "left",
        )
    return matches.select(*columns, "building_problem", "parcel_problem")


def find_cross_dataset_matches(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Join buildings with no containing parcel in their own dataset to containing parcels in other datasets."""
    parcel_shapes = materialize(
        deduplicate_shapes(select_georeferenced(parcels), DATASET_JOIN_KEYS)
    )
    unmatched = materialize(
        anti_join_within(
            as_layer(select_georeferenced(buildings)), parcel_shapes, _DELIVERY_GRID
        )
    )
    pairs = join_within(
        unmatched,
        as_layer(select_georeferenced(parcels, "gemarkung")),
        Grid(CRS_JOIN_KEYS),
    )
    return pairs.filter("building_dataset != parcel_dataset").selectExpr(
        *_PAIR_KEY, "building_dataset", "parcel_dataset", "parcel_gemarkung AS district"
    )


def apportion_straddling_buildings(
    buildings: DataFrame, parcels: DataFrame, overlap_threshold: float = 0.01
) -> DataFrame:
    """Apportion each building with no containing parcel across the parcels it overlaps, weighted by overlap area."""
    parcel_shapes = materialize(
        deduplicate_shapes(select_georeferenced(parcels), DATASET_JOIN_KEYS)
    )
    unmatched = materialize(
        anti_join_within(
            as_layer(select_georeferenced(buildings)), parcel_shapes, _DELIVERY_GRID
        )
    )
    overlaps = join_overlapping(
        unmatched, parcel_shapes, _DELIVERY_GRID, overlap_threshold
    ).drop("parcel_feature_id")
    pairs = expand_to_feature_pairs(
        overlaps, DATASET_JOIN_KEYS, parcel=select_georeferenced(parcels)
    )
    return pairs.selectExpr(
        *_PAIR_KEY, "overlap_area", "try_divide(overlap_area, building_area) AS share"
    )


def find_unmatched_buildings(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return the buildings dropped by the containment join, with the first ``reason`` that applies.

    In order: no_shape, no_system, no_parcels (none in its dataset), crosses (partially overlaps a parcel) and outside.
    """
    parcel_shapes = materialize(
        deduplicate_shapes(select_georeferenced(parcels), DATASET_JOIN_KEYS).drop(
            "shape", "n_copies"
        )
    )
    buildings_with_extent = with_extent(
        buildings.select("feature_id", *DATASET_JOIN_KEYS, "oid", "geometry")
    )
    unmatched = materialize(
        anti_join_within(buildings_with_extent, parcel_shapes, _DELIVERY_GRID)
    )
    crossing = join_intersecting_interiors(
        unmatched.filter("area IS NOT NULL"), parcel_shapes, _DELIVERY_GRID
    )
    crossing = crossing.selectExpr(
        "building_feature_id AS feature_id", "true AS crosses"
    ).distinct()
    datasets_with_parcels = parcel_shapes.selectExpr(
        *DATASET_JOIN_KEYS, "true AS has_parcels"
    ).distinct()
    reason_sql = """CASE WHEN area IS NULL THEN 'no_shape' WHEN srid IS NULL THEN 'no_system'
        WHEN has_parcels IS NULL THEN 'no_parcels' WHEN crosses THEN 'crosses' ELSE 'outside' END"""
    return (
        join_key_aggregates(unmatched, datasets_with_parcels, DATASET_JOIN_KEYS, "left")
        .join(crossing, "feature_id", "left")
        .selectExpr("feature_id", "day", "dataset", "oid", f"{reason_sql} AS reason")
    )


def find_reprojection_match_changes(
    buildings: DataFrame, parcels: DataFrame, coordinate_systems: DataFrame
) -> DataFrame:
    """Return matches ``lost`` or ``gained`` because the prepare job joins in degrees rather than in the source CRS.

    Reprojection distorts long edges by micrometres, enough to move a wall that lies on a parcel boundary across it.
    """
    buildings, parcels = select_georeferenced(buildings), select_georeferenced(parcels)
    shapes = materialize_all(
        *(
            deduplicate_shapes(features, DATASET_JOIN_KEYS)
            for features in (buildings, parcels)
        )
    )
    source_layers = [
        with_coordinate_system(layer, coordinate_systems).filter("system IS NOT NULL")
        for layer in shapes
    ]
    reprojected_layers = [
        reprojected(layer.drop(*BBOX_COLUMNS, "area")) for layer in source_layers
    ]
    source_matches, reprojected_matches = run_concurrently(
        buildings.sparkSession,
        lambda: join_within(*source_layers, _DELIVERY_GRID),
        lambda: join_within(
            *reprojected_layers, Grid(DATASET_JOIN_KEYS, CELL_SIZE_DEGREES)
        ),
    )
    shape_keys = ("building_shape", "parcel_shape")
    changed = (
        source_matches.selectExpr(*shape_keys, "building_area", "-1 AS gain")
        .union(
            reprojected_matches.selectExpr(*shape_keys, "building_area", "1 AS gain")
        )
        .groupBy(*shape_keys)
        .agg(F.sum("gain").alias("gain"), F.max("building_area").alias("building_area"))
        .filter("gain != 0")
    )
    return expand_to_feature_pairs(
        changed, DATASET_JOIN_KEYS, building=buildings, parcel=parcels
    ).selectExpr(
        *_PAIR_KEY, "if(gain > 0, 'gained', 'lost') AS change", "building_area"
    )


def measure_building_setbacks(
    buildings: DataFrame, parcels: DataFrame, min_setback: float = 3.0
) -> DataFrame:
    """Measure each building's distance to each containing parcel's boundary, flagging those below ``min_setback``."""
    pairs = join_within(
        as_layer(select_georeferenced(buildings, "funktion")),
        as_layer(select_georeferenced(parcels)),
        _DELIVERY_GRID,
    )
    return (
        pairs.withColumn(
            "gap", boundary_distance("building_geometry", "parcel_geometry")
        )
        .selectExpr(
            *_PAIR_KEY,
            "building_funktion AS type",
            f"if(gap < {CONTACT_DISTANCE}, 0D, gap) AS setback",
        )
        .withColumn("too_close", col("setback") < min_setback)
    )


def run_buildings_within_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match buildings to their containing parcels in the feature tables."""
    return match_buildings_within_parcels(*read_features(spark, data_dir))


def run_matches_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair geometries in the feature tables, then match buildings to parcels."""
    return match_after_repair(*read_features(spark, data_dir))


def run_cross_dataset_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match buildings in the feature tables to parcels across dataset borders."""
    return find_cross_dataset_matches(*read_features(spark, data_dir))


def run_straddling_building_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion the buildings in the feature tables that straddle parcel boundaries."""
    return apportion_straddling_buildings(*read_features(spark, data_dir))


def run_unmatched_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched buildings in the feature tables, with a reason for each."""
    return find_unmatched_buildings(*read_features(spark, data_dir))


def run_reprojection_match_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matches in the feature tables before and after reprojection."""
    return find_reprojection_match_changes(
        *read_features(spark, data_dir),
        read_table(spark, data_dir, "coordinate_systems"),
    )


def run_building_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the buildings in the feature tables against a 3 m minimum setback."""
    return measure_building_setbacks(*read_features(spark, data_dir))
