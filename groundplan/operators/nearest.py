"""Exact nearest-neighbour search between shapes, with no distance limit.

Most shapes have a nearby neighbour and are matched by one short-range join. The rest use a top-down search of a
grid pyramid, pruned to the cells that contain a shape with a different owner and could contain the nearest one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, xxhash64

from groundplan.functions.arrow import evaluate_once
from groundplan.functions.relations import distance
from groundplan.operators.grid import Grid, padded
from groundplan.operators.layers import deduplicate_shapes, expand_shapes_to_features
from groundplan.session import materialize, materialize_counting

# The finest cell size is four times the initial search radius, and each level is four times coarser than the last.
_LEVELS = 6
_CELL = ["column", "row"]
_SIDES = ("first", "second")


def _other_owner_id_sql(owner: str, members: str) -> str:
    """Return SQL for the id of one of ``members`` with a different owner, or null if there is none."""
    low, high = f"{members}.low", f"{members}.high"
    return f"CASE WHEN {low}.owner != {owner} THEN {low}.id WHEN {high}.owner != {owner} THEN {high}.id END"


def _box_distance_sql(a: str, b: str) -> str:
    """Return SQL for a lower bound on the distance between two shapes, from their ``box`` structs."""
    dx, dy = (
        f"greatest({a}.{axis}min - {b}.{axis}max, {b}.{axis}min - {a}.{axis}max, 0)"
        for axis in "xy"
    )
    return f"hypot({dx}, {dy})"


def _find_nearest_candidates(
    candidates: DataFrame, reach: str, query_sides: tuple[str, ...]
) -> DataFrame:
    """For each shape on ``query_sides``, find the ``nearest`` candidate within ``reach`` with a different owner."""
    neighbour_ids = {
        side: _other_owner_id_sql(f"{side}_members.low.owner", f"{other_side}_members")
        for side, other_side in (_SIDES, _SIDES[::-1])
        if side in query_sides
    }
    stack_args = ", ".join(
        f"{side}_feature_id, {neighbour_id}"
        for side, neighbour_id in neighbour_ids.items()
    )
    return (
        candidates.filter(f"{_box_distance_sql('first_box', 'second_box')} <= {reach}")
        .filter(f"coalesce({', '.join(neighbour_ids.values())}) IS NOT NULL")
        .select(
            "*",
            evaluate_once(distance("first_geometry", "second_geometry"), "distance"),
        )
        .filter(f"distance <= {reach}")
        .selectExpr(
            "distance", f"stack({len(query_sides)}, {stack_args}) AS (feature_id, id)"
        )
        .filter("id IS NOT NULL")
        .groupBy("feature_id")
        .agg(expr("min(struct(distance, id)) AS nearest"))
    )


def _build_grid_pyramid(
    shapes: DataFrame, scope: Sequence[str], cell_size: float
) -> list[DataFrame]:
    """Build the pyramid levels bottom-up from the shapes, keying each node by its parent's ``column`` and ``row``.

    Each node has a bounding box (``hull``) and min/max owner hashes (``least``, ``most``). The root cell is unbounded.
    """
    owner_hashes = "xxhash64(members.low.owner), xxhash64(members.high.owner)"
    cell_indices = (
        f"floor({axis}min / {float(cell_size)!r}D) AS {name}"
        for axis, name in zip("xy", _CELL)
    )
    node_stats = (
        "box AS hull",
        f"least({owner_hashes}) AS least",
        f"greatest({owner_hashes}) AS most",
    )
    levels = [
        shapes.selectExpr(*scope, *cell_indices, *node_stats, "feature_id AS node")
    ]
    bbox = "struct(min(hull.xmin) AS xmin, min(hull.ymin) AS ymin, max(hull.xmax) AS xmax, max(hull.ymax) AS ymax)"
    aggregates = [
        expr(f"{bbox} AS hull"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
    ]
    for level in range(1, _LEVELS + 1):
        cells = materialize(levels[-1].groupBy(*scope, *_CELL).agg(*aggregates))
        parent = (
            f"if({level < _LEVELS}, shiftright({name}, 2), 0L) AS {name}"
            for name in _CELL
        )
        levels.append(
            cells.selectExpr(
                *scope, *parent, "hull", "least", "most", "struct(column, row) AS node"
            )
        )
    return levels


def far_candidates(
    lonely: DataFrame, shapes: DataFrame, scope: Sequence[str], cell_size: float
) -> DataFrame:
    """Return each unmatched shape's nearest-neighbour candidates with another owner, as ``feature_id`` and ``node``."""
    query_columns = ["feature_id", *scope, "box", "owner"]
    frontier = lonely.withColumn("owner", xxhash64("members.low.owner"))
    frontier = frontier.selectExpr(
        *query_columns,
        "struct(0L AS column, 0L AS row) AS node",
        "double('inf') AS reach",
    )
    dx, dy = (
        f"greatest(box.{axis}max - hull.{axis}min, hull.{axis}max - box.{axis}min)"
        for axis in "xy"
    )
    within_bound = f"{_box_distance_sql('box', 'hull')} <= reach"
    for nodes in reversed(_build_grid_pyramid(shapes, scope, cell_size)):
        children = frontier.select(*query_columns, "reach", "node.*").join(
            nodes, [*scope, *_CELL]
        )
        children = children.filter(
            f"(least != owner OR most != owner) AND {within_bound}"
        )
        upper_bound = expr(f"min(hypot({dx}, {dy})) OVER (PARTITION BY feature_id)")
        frontier = children.withColumn("reach", upper_bound).filter(within_bound)
    return frontier.select("feature_id", "node")


def find_nearest_with_other_owner(
    features: DataFrame, grid: Grid, owner: Column, initial_radius: float = 16.0
) -> DataFrame:
    """Find each usable feature's ``nearest_feature_id`` with another ``owner`` in its scope, and the ``distance``.

    ``owner`` must not be null. Both results are null where there is no such feature. ``initial_radius`` is the search
    radius of the first join; it affects performance only.
    """
    features = features.withColumn("owner", owner)
    member = "struct(owner, feature_id AS id)"
    members = expr(f"struct(min({member}) AS low, max({member}) AS high) AS members")
    shapes = deduplicate_shapes(features, grid.scope, members)
    shapes = materialize(
        shapes.selectExpr("*", "struct(xmin, ymin, xmax, ymax) AS box")
    )

    near_matches = _find_nearest_candidates(
        grid.boxes_meeting_each_other(padded(shapes, initial_radius / 2)),
        f"{float(initial_radius)!r}D",
        _SIDES,
    )
    is_unmatched = "nearest IS NULL AND members.low.owner = members.high.owner"
    results, n_unmatched = materialize_counting(
        shapes.join(near_matches, "feature_id", "left"), is_unmatched
    )
    if n_unmatched:
        pairs = far_candidates(
            results.filter(is_unmatched), shapes, grid.scope, 4 * initial_radius
        )
        pairs = pairs.toDF(*(f"{side}_feature_id" for side in _SIDES))
        for side in _SIDES:
            columns = (
                f"{name} AS {side}_{name}"
                for name in ("feature_id", "geometry", "box", "members")
            )
            pairs = pairs.join(shapes.selectExpr(*columns), f"{side}_feature_id")
        far_matches = _find_nearest_candidates(pairs, "double('inf')", ("first",)).toDF(
            "feature_id", "far"
        )
        results = results.join(far_matches, "feature_id", "left").withColumn(
            "nearest", coalesce("nearest", "far")
        )

    duplicate_id = _other_owner_id_sql("owner", "members")
    return expand_shapes_to_features(
        features, grid.scope, results.select("shape", "members", "nearest")
    ).selectExpr(
        "feature_id",
        f"coalesce({duplicate_id}, nearest.id) AS nearest_feature_id",
        f"if({duplicate_id} IS NULL, nearest.distance, 0D) AS distance",
    )
