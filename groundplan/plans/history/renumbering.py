"""Detect buildings that reappear under a new identifier, so that they are not counted as new construction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnan, isnotnull, struct, when

from groundplan.functions.geometry import is_usable
from groundplan.operators.grid import Grid
from groundplan.operators.layers import deduplicate_shapes, with_shape_id
from groundplan.operators.skew import join_key_aggregates
from groundplan.operators.spatial_join import (
    box_intersection_area,
    filter_by_overlap_area,
)
from groundplan.session import materialize, materialize_all
from groundplan.sources.tables import read_table

_TRANSITION_KEY = ["dataset", "day", "srid"]
_SIDES = ("old", "new")
# Round the similarity so equal geometries score exactly 1 and exact halves 0.5, regardless of ring start vertex.
_DIGITS = 13


def _find_removed_and_added(buildings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the footprints of IDs removed and added between consecutive snapshots, both keyed by the later ``day``."""
    dataset_window = "OVER (PARTITION BY dataset ORDER BY day)"
    delivery_days = buildings.select("dataset", "day").distinct()
    delivery_days = delivery_days.selectExpr(
        "*",
        f"lag(day) {dataset_window} AS day_before",
        f"lead(day) {dataset_window} AS day_after",
    )
    usable_footprint = when(
        isnotnull("srid") & is_usable("geometry"),
        struct("feature_id", "srid", "geometry"),
    )
    daily_buildings = (
        buildings.filter("oid IS NOT NULL")
        .withColumn("drawn", usable_footprint)
        .groupBy("dataset", "oid", "day")
    )
    daily_buildings = join_key_aggregates(
        daily_buildings.agg(F.max("drawn").alias("drawn")),
        delivery_days,
        ["dataset", "day"],
    )

    building_window = "OVER (PARTITION BY dataset, oid ORDER BY day)"
    changes = daily_buildings.selectExpr(
        "*",
        f"NOT day_after <=> lead(day) {building_window} AS vanishes",
        f"NOT day_before <=> lag(day) {building_window} AS appears",
    )
    changes = materialize(changes.filter("drawn IS NOT NULL AND (vanishes OR appears)"))
    removed = changes.filter("vanishes").selectExpr(
        "dataset", "day_after AS day", "oid", "drawn.*"
    )
    return removed, changes.filter("appears").select("dataset", "day", "oid", "drawn.*")


def find_renumbered_buildings(
    buildings: DataFrame, similarity_threshold: float = 0.5
) -> DataFrame:
    """Match each identifier removed from a dataset to the newly added identifiers with a similar footprint.

    ``similarity`` is the intersection over union (IoU). An identifier's footprint on a given day comes from its
    last usable row. One identifier can have multiple matches.
    """
    sides = _find_removed_and_added(buildings)
    candidates = Grid(_TRANSITION_KEY).boxes_meeting(
        *materialize_all(
            *(deduplicate_shapes(side, _TRANSITION_KEY) for side in sides)
        ),
        _SIDES,
    )
    prefiltered = candidates.filter(
        box_intersection_area(_SIDES)
        > similarity_threshold * greatest("old_area", "new_area")
    )
    similarity = expr(
        f"round(overlap_area / (old_area + new_area - overlap_area), {_DIGITS})"
    )
    matches = filter_by_overlap_area(prefiltered, _SIDES, 0.0).withColumn(
        "similarity", similarity
    )
    matches = matches.filter(
        (col("similarity") > similarity_threshold) & ~isnan("similarity")
    )
    for prefix, side in zip(_SIDES, sides):
        identifiers = with_shape_id(side, _TRANSITION_KEY).selectExpr(
            f"shape AS {prefix}_shape", f"oid AS {prefix}_oid"
        )
        matches = join_key_aggregates(matches, identifiers, [f"{prefix}_shape"])
    return matches.select("dataset", "day", "old_oid", "new_oid", "similarity")


def run_renumbered_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the renumbered buildings in ``survey_buildings``."""
    return find_renumbered_buildings(read_table(spark, data_dir, "survey_buildings"))
