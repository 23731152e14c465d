"""Polygon overlay using joins, windows and aggregates over edges, so that no task holds a whole district.

Each shape is paired with itself and its neighbours to find where coverage changes on either side of its edges.
A window along each edge turns those changes into segments, or *pieces* (``x0``, ``y0``, ``x1``, ``y1``), with known
left and right coverage. Only the segments on a result's boundary are collected and assembled into rings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lead,
    monotonically_increasing_id,
    struct,
)

from groundplan.functions import wkb
from groundplan.functions.arrow import expand_struct
from groundplan.functions.geometry import BBOX_COLUMNS, measures
from groundplan.functions.outlines import (
    cover_changes,
    polygons_from_pieces,
    rings_from_pieces,
)
from groundplan.functions.relations import within
from groundplan.operators.components import with_component
from groundplan.operators.grid import Grid
from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize

_PIECE = ["x0", "y0", "x1", "y1"]
# Shuffle a shape's edges in sections so that their repeated keys and shared vertices compress well.
_EDGES_PER_SECTION = 32
_EDGE = ["feature_id", "edge", "section"]
_BY_EDGE = f"PARTITION BY {', '.join(_EDGE)}"
_ALONG_EDGE = f"{_BY_EDGE} ORDER BY dx * x, dy * y"
_IS_FORWARD = "(x0 < x1 OR x0 = x1 AND y0 < y1)"


def _reverse_unless(condition: str) -> list[str]:
    """Return SQL for a segment's coordinates, with its endpoints swapped where the condition is false."""
    return [
        f"if({condition}, {original}, {swapped}) AS {original}"
        for original, swapped in zip(_PIECE, _PIECE[2:] + _PIECE[:2])
    ]


def _repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition into all shuffle partitions so that AQE does not coalesce them before the rows fan out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _compute_coverage_changes(
    shapes: DataFrame, keys: Sequence[str], grid: Grid | None, label: str = "feature_id"
) -> DataFrame:
    """Compute each shape's coverage changes from itself and, given a grid, its neighbours, labelled in ``other``.

    The changes along an edge share a partition and are followed by a zero-change sentinel at the edge's endpoint.
    """
    pairs = shapes.selectExpr(
        *keys,
        "feature_id",
        "geometry",
        f"{label} AS other",
        "geometry AS other_geometry",
    )
    if grid:
        symmetric_pairs = ", ".join(
            f"{side}_feature_id, {side}_geometry, {other_side}_{label}, {other_side}_geometry"
            for side, other_side in (("first", "second"), ("second", "first"))
        )
        pairs = pairs.union(
            grid.boxes_meeting_each_other(shapes).selectExpr(
                *keys, f"stack(2, {symmetric_pairs})"
            )
        )
    changes = pairs.select(
        *keys,
        "feature_id",
        "other",
        inline(cover_changes("geometry", "other_geometry")),
    )
    changes = _repartition_for_fanout(
        changes.selectExpr("*", f"edge div {_EDGES_PER_SECTION} AS section"),
        "feature_id",
        "section",
    )
    # Adding the endpoint rows after the shuffle nearly halves the number of rows shuffled.
    stack_endpoints = (
        "stack(2, x, y, `left`, `right`, end_x, end_y, 0, 0) AS (x, y, `left`, `right`)"
    )
    return changes.selectExpr(
        *keys, *_EDGE, "other", "dx", "dy", stack_endpoints
    ).filter("x IS NOT NULL")


def _extract_boundary_pieces(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct segments between covered and uncovered areas, with the covered side on the left."""
    vertices = changes.groupBy(*keys, *_EDGE, "dx", "dy", "x", "y").agg(
        F.sum("left").alias("left"), F.sum("right").alias("right")
    )
    segments = vertices.selectExpr(
        *keys,
        "x AS x0",
        "y AS y0",
        *(f"lead({axis}) OVER ({_ALONG_EDGE}) AS {axis}1" for axis in "xy"),
        *(
            f"sum(`{side}`) OVER ({_ALONG_EDGE} ROWS UNBOUNDED PRECEDING) AS on_{side}"
            for side in ("left", "right")
        ),
    ).filter("x1 IS NOT NULL AND (on_left = 0) != (on_right = 0)")
    # The coverage difference across a segment equals its number of coincident edges. Weight them to count as one.
    weight = f"if({_IS_FORWARD}, 1, -1) / (on_left + on_right) AS share"
    borders = segments.selectExpr(*keys, *_reverse_unless(_IS_FORWARD), weight)
    borders = (
        borders.groupBy(*keys, *_PIECE)
        .agg(expr("rint(sum(share)) AS direction"))
        .filter("direction != 0")
    )
    return borders.selectExpr(*keys, *_reverse_unless("direction > 0"))


def _build_polygons(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    outlines = segments.groupBy(*keys).agg(
        collect_list(struct(*_PIECE)).alias("pieces")
    )
    return outlines.select(*keys, polygons_from_pieces("pieces").alias("geometry"))


def _with_walk_id(segments: DataFrame, grid: Grid) -> DataFrame:
    """Add ``walk``, an id shared by consecutive segments around the face on their left. Requires a ``piece`` id."""
    start_cell, end_cell = (
        f"hash(floor(x{n} / {grid.cell_size!r}D), floor(y{n} / {grid.cell_size!r}D))"
        for n in (0, 1)
    )
    # Most segments have both endpoints in one cell, so they are shuffled once and colocated with their successor.
    cell_segments = segments.selectExpr(
        "*", f"explode(array_distinct(array({start_cell}, {end_cell}))) AS cell"
    )
    half_edges = _repartition_for_fanout(cell_segments, "cell", *grid.scope).selectExpr(
        "*", "explode(array(false, true)) AS arrives"
    )
    half_edges = half_edges.selectExpr(
        *half_edges.drop(*_PIECE).columns, *_reverse_unless("arrives")
    ).filter(f"cell = {end_cell}")
    # To keep the face on the left, an incoming segment continues along the next half-edge clockwise at the vertex.
    vertex_window = Window.partitionBy("cell", *grid.scope, "x1", "y1").orderBy(
        expr("atan2(y0 - y1, x0 - x1)").desc()
    )
    successor = coalesce(
        lead("piece").over(vertex_window), F.first("piece").over(vertex_window)
    )
    linked = (
        half_edges.withColumn("onward", successor)
        .filter("arrives")
        .select(*segments.columns, "onward")
    )
    return with_component(linked, "piece", "onward", "walk")


def _assign_holes_to_shells(rings: DataFrame, grid: Grid) -> DataFrame:
    """Map each hole's ``feature_id`` to the smallest ``shell`` that contains it."""
    boxes = rings.select("feature_id", *grid.scope, *BBOX_COLUMNS, "area", "is_shell")
    pairs = grid.boxes_within(
        boxes.filter("NOT is_shell"),
        grid.settle(boxes.filter("is_shell")),
        ("hole", "shell"),
    )
    shell = "struct(shell_area, shell_feature_id AS id)"
    is_largest = (
        f"{shell} = max({shell}) OVER (PARTITION BY hole_feature_id) AS is_largest"
    )
    pairs = pairs.selectExpr(
        "hole_feature_id AS feature_id", f"{shell} AS shell", is_largest
    )
    # The largest candidate must contain the hole if no other does, so skip its expensive containment test.
    outlines = rings.select("feature_id", "geometry")
    verified = pairs.filter("NOT is_largest").join(outlines, "feature_id")
    verified = verified.join(
        outlines.toDF("id", "outline"), expr("id = shell.id")
    ).filter(within("geometry", "outline"))
    enclosing = pairs.filter("is_largest").union(verified.select(*pairs.columns))
    return enclosing.groupBy("feature_id").agg(F.min("shell")["id"].alias("shell"))


def _concat_wkb_aggregates(
    geometry_type: int, part: str, first: str = "true"
) -> list[Column]:
    """Return aggregates that concatenate WKB parts after a little-endian header and sum their area and perimeter."""
    count_hex = " || ".join(
        f"lpad(hex(shiftright(count(*), {8 * byte_index}) & 255), 2, '0')"
        for byte_index in range(4)
    )
    parts = (
        f"sort_array(collect_list(struct(NOT {first}, string({part}) AS bytes))).bytes"
    )
    geometry = f"unhex('01{geometry_type:02x}000000' || {count_hex}) || binary(array_join({parts}, '')) AS geometry"
    return [
        expr(geometry),
        F.sum("area").alias("area"),
        F.sum("perimeter").alias("perimeter"),
    ]


def dissolve(layer: DataFrame, grid: Grid) -> DataFrame:
    """Union the shapes in each scope into a MultiPolygon ``geometry`` with its ``area`` and ``perimeter``.

    No snapping is applied. Rings are built independently, and the only per-scope step is concatenating their WKB.
    """
    segments = _extract_boundary_pieces(
        _compute_coverage_changes(layer, grid.scope, grid), grid.scope
    )
    segments = _with_walk_id(
        materialize(segments.withColumn("piece", monotonically_increasing_id())), grid
    )
    walks = segments.groupBy(*grid.scope, "walk").agg(
        collect_list(struct(*_PIECE)).alias("pieces")
    )
    rings = walks.select(*grid.scope, inline(rings_from_pieces("pieces")))
    rings = rings.select("*", expand_struct(measures("geometry")))
    rings = materialize(rings.withColumn("feature_id", monotonically_increasing_id()))

    nested = rings.join(_assign_holes_to_shells(rings, grid), "feature_id", "left")
    nested = nested.withColumn("area", expr("if(shell IS NULL, area, -area)"))
    polygons = nested.groupBy(*grid.scope, coalesce("shell", "feature_id"))
    polygons = polygons.agg(
        *_concat_wkb_aggregates(
            wkb.POLYGON, "substring(geometry, 10)", first="isnull(shell)"
        )
    )
    return polygons.groupBy(*grid.scope).agg(
        *_concat_wkb_aggregates(wkb.MULTIPOLYGON, "geometry")
    )


def rebuild_simple_rings(shapes: DataFrame) -> DataFrame:
    """Rebuild each shape as simple rings using the nonzero winding rule. Shapes that enclose no area are dropped."""
    keys = ["source_id"]
    changes = _compute_coverage_changes(
        shapes.withColumn("source_id", col("feature_id")), keys, grid=None
    )
    return _build_polygons(
        _extract_boundary_pieces(changes, keys), keys
    ).withColumnRenamed("source_id", "feature_id")


def _extract_owner_borders(layer: DataFrame, grid: Grid) -> DataFrame:
    """Return segments whose ``left_owner`` and ``right_owner`` (the covering shapes of highest ``claim``) differ."""
    changes = _compute_coverage_changes(layer, grid.scope, grid, label="claim")
    changes = changes.selectExpr("*", f"dense_rank() OVER ({_ALONG_EDGE}) AS stop")
    claim_window = f"{_BY_EDGE}, other ORDER BY stop"
    intervals = changes.selectExpr(
        "*",
        f"coalesce(lead(stop) OVER ({claim_window}), stop) AS next_stop",
        *(
            f"if(sum(`{side}`) OVER ({claim_window}) != 0, other, NULL) AS on_{side}"
            for side in ("left", "right")
        ),
    )
    # Segment n spans stops n to n + 1. Each row ends one segment, starts the next and covers those up to next_stop.
    exploded = intervals.selectExpr(
        "*", "explode(sequence(stop - 1, greatest(stop, next_stop - 1))) AS piece"
    )
    segments = exploded.groupBy(*_EDGE, "piece", *grid.scope).agg(
        *(
            expr(f"max({axis}) FILTER (WHERE stop = piece + {end}) AS {axis}{end}")
            for end in (0, 1)
            for axis in "xy"
        ),
        *(
            expr(
                f"(max(on_{side}) FILTER (WHERE piece >= stop AND piece < next_stop)).feature_id AS {side}_owner"
            )
            for side in ("left", "right")
        ),
    )
    owners = (
        f"if({_IS_FORWARD}, left_owner, right_owner) AS left_owner",
        f"if({_IS_FORWARD}, right_owner, left_owner) AS right_owner",
    )
    borders = segments.filter("NOT left_owner <=> right_owner")
    return borders.selectExpr(
        *grid.scope, *_reverse_unless(_IS_FORWARD), *owners
    ).distinct()


def _fill_slivers(borders: DataFrame, grid: Grid, max_width: float) -> DataFrame:
    """Merge each enclosed gap with mean width below ``max_width`` into the neighbour with the longest shared border."""
    gap_borders = borders.filter(
        "left_owner IS NULL OR right_owner IS NULL"
    ).selectExpr(
        "piece",
        *grid.scope,
        *_reverse_unless("left_owner IS NULL"),
        "coalesce(left_owner, right_owner) AS neighbour",
    )
    gap_borders = _with_walk_id(gap_borders, grid).withColumnRenamed("walk", "gap")

    gap_owners = (
        gap_borders.groupBy("gap", "neighbour")
        .agg(
            expr("sum(hypot(x1 - x0, y1 - y0)) AS length"),
            expr("sum((x0 - x1) * (y0 + y1) / 2) AS area"),
        )
        .groupBy("gap")
        .agg(
            expr("max(struct(length, neighbour)).neighbour AS heir"),
            expr("2 * sum(area) / sum(length) AS width"),
        )
        .filter(f"width >= 0 AND width < {float(max_width)!r}D")
    )
    filled = borders.join(
        join_key_aggregates(gap_borders, gap_owners, ["gap"]).select("piece", "heir"),
        "piece",
        "left",
    )
    return filled.withColumns(
        {side: coalesce(side, "heir") for side in ("left_owner", "right_owner")}
    )


def build_planar_partition(
    layer: DataFrame, grid: Grid, priority: str, max_gap_width: float
) -> DataFrame:
    """Rebuild a layer so that its shapes do not overlap and neighbours share their vertices.

    Overlaps are assigned to the shape with the highest ``priority``, an SQL expression, then the greatest
    ``feature_id``. Sliver gaps are filled. Returns the ``feature_id`` and ``geometry`` of shapes that remain non-empty.
    """
    borders = _extract_owner_borders(
        layer.selectExpr("*", f"struct({priority} AS priority, feature_id) AS claim"),
        grid,
    )
    borders = materialize(borders.withColumn("piece", monotonically_increasing_id()))
    borders = _fill_slivers(borders, grid, max_gap_width).filter(
        "NOT left_owner <=> right_owner"
    )
    sides = "left_owner, x0, y0, x1, y1, right_owner, x1, y1, x0, y0"
    outlines = borders.selectExpr(
        f"stack(2, {sides}) AS (feature_id, x0, y0, x1, y1)"
    ).filter("feature_id IS NOT NULL")
    return _build_polygons(outlines, ["feature_id"])
