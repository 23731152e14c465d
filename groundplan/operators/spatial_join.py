"""Exact spatial joins between layers: a grid index finds candidate pairs and a spatial predicate refines them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from groundplan.functions import relations
from groundplan.functions.arrow import evaluate_once
from groundplan.functions.geometry import BBOX_COLUMNS
from groundplan.functions.masks import may_lie_within, sparse_mask
from groundplan.functions.text import fingerprint
from groundplan.operators.grid import Grid, GridJoinSide
from groundplan.operators.layers import deduplicate_shapes, expand_to_feature_pairs
from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize

BUILDING_AND_PARCEL = ("building", "parcel")
FIRST_AND_SECOND = ("first", "second")


def _geometry_columns(prefixes: tuple[str, str]) -> list[str]:
    return [f"{prefix}_geometry" for prefix in prefixes]


def box_intersection_area(prefixes: tuple[str, str]) -> Column:
    """Return the overlap area of two intersecting bounding boxes, a cheap upper bound on the geometries' overlap."""
    a, b = prefixes
    width, height = (
        f"(least({a}_{axis}max, {b}_{axis}max) - greatest({a}_{axis}min, {b}_{axis}min))"
        for axis in "xy"
    )
    return expr(f"{width} * {height}")


def join_nested_boxes(
    inner: DataFrame,
    outer: DataFrame,
    grid: Grid,
    prefixes: tuple[str, str],
    refine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join on bounding box containment and apply ``refine``, which must keep only pairs with inner within outer.

    If the grid statistics show many duplicate outer geometries, they are deduplicated before testing. An outer
    geometry that covers little of its bounding box is tested only against the inner geometries near it.
    """

    def join_and_refine(indexed_outer: GridJoinSide) -> DataFrame:
        pairs = grid.boxes_within(inner, indexed_outer, prefixes).filter(
            may_lie_within(*prefixes)
        )
        return refine(pairs.drop(f"{prefixes[1]}_mask"))

    indexed_outer = grid.settle(outer.withColumn("mask", sparse_mask()))
    if not indexed_outer.has_many_copies:
        return join_and_refine(indexed_outer)
    hashed_outer = outer.withColumn("digest", fingerprint(*grid.scope, "geometry"))
    distinct_shapes = hashed_outer.groupBy(
        "digest", *grid.scope, "geometry", *BBOX_COLUMNS
    ).agg(F.min("feature_id").alias("feature_id"))
    pairs = join_and_refine(
        grid.settle(materialize(distinct_shapes.withColumn("mask", sparse_mask())))
    )
    prefixed_columns = {
        column: f"{prefixes[1]}_{column}"
        for column in hashed_outer.columns
        if column not in grid.scope
    }
    hashed_outer = hashed_outer.select(*prefixed_columns).toDF(
        *prefixed_columns.values()
    )
    join_key = prefixed_columns.pop("digest")
    return join_key_aggregates(
        pairs.drop(*prefixed_columns.values()), hashed_outer, [join_key]
    )


def join_within(
    inner: DataFrame,
    outer: DataFrame,
    grid: Grid,
    prefixes: tuple[str, str] = BUILDING_AND_PARCEL,
) -> DataFrame:
    """Return the pairs whose inner geometry is within the outer one. Boundaries may touch; there is no tolerance."""
    is_within = relations.within(*_geometry_columns(prefixes))
    return join_nested_boxes(
        inner, outer, grid, prefixes, lambda candidates: candidates.filter(is_within)
    )


def anti_join_within(inner: DataFrame, outer: DataFrame, grid: Grid) -> DataFrame:
    """Return the rows of ``inner`` not within any geometry of ``outer``, including those without a usable geometry."""
    matched = join_within(
        inner.filter("area IS NOT NULL"), outer, grid, ("inner", "outer")
    )
    return inner.join(
        matched.selectExpr("inner_feature_id AS feature_id"), "feature_id", "left_anti"
    )


def join_intersecting_interiors(
    left: DataFrame,
    right: DataFrame,
    grid: Grid,
    prefixes: tuple[str, str] = BUILDING_AND_PARCEL,
) -> DataFrame:
    """Return one row per pair whose interiors intersect, using an exact predicate."""
    candidates = grid.boxes_meeting(left, right, prefixes).filter(
        box_intersection_area(prefixes) > 0
    )
    return candidates.filter(relations.interiors_meet(*_geometry_columns(prefixes)))


def filter_by_overlap_area(
    candidates: DataFrame, prefixes: tuple[str, str], more_than: float
) -> DataFrame:
    """Keep the pairs whose intersection area, added as ``overlap_area``, exceeds ``more_than``."""
    prefiltered = candidates.filter(box_intersection_area(prefixes) > more_than)
    with_overlap = prefiltered.select(
        "*",
        evaluate_once(
            relations.overlap_area(*_geometry_columns(prefixes)), "overlap_area"
        ),
    )
    return with_overlap.filter(col("overlap_area") > more_than)


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    grid: Grid,
    more_than: float,
    prefixes: tuple[str, str] = BUILDING_AND_PARCEL,
) -> DataFrame:
    """Return one row per pair whose intersection area, added as ``overlap_area``, exceeds ``more_than``."""
    return filter_by_overlap_area(
        grid.boxes_meeting(left, right, prefixes), prefixes, more_than
    )


def spatial_self_join(
    features: DataFrame,
    grid: Grid,
    refine: Callable[[DataFrame], DataFrame],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Self-join a feature table, testing each pair of distinct geometries only once.

    ``refine`` receives the candidate pairs, with columns prefixed ``first_`` and ``second_`` in no particular order,
    and returns the matching pairs, optionally with extra columns. The result has one row per pair of different
    features, with the smaller ID in ``first_feature_id``, plus the extra columns.
    """
    dedup_keys = [*grid.scope, *attributes]
    distinct_shapes = materialize(deduplicate_shapes(features, dedup_keys))
    shape_columns = [
        column for column in distinct_shapes.columns if column not in grid.scope
    ]
    prefixed_columns = [
        col(column).alias(f"{prefix}_{column}")
        for prefix in FIRST_AND_SECOND
        for column in shape_columns
    ]
    self_pairs = distinct_shapes.filter("n_copies > 1").select(
        *grid.scope, *prefixed_columns
    )
    candidates = grid.boxes_meeting_each_other(distinct_shapes).unionByName(self_pairs)

    matched = refine(candidates)
    extra_columns = [
        column for column in matched.columns if column not in candidates.columns
    ]
    ids_sql = "first_feature_id, second_feature_id"
    return (
        expand_to_feature_pairs(
            matched.select("first_shape", "second_shape", *extra_columns),
            dedup_keys,
            first=features,
            second=features,
        )
        .filter("first_shape != second_shape OR first_feature_id < second_feature_id")
        .selectExpr(
            f"least({ids_sql}) AS first_feature_id",
            f"greatest({ids_sql}) AS second_feature_id",
            *extra_columns,
        )
    )
