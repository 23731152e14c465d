"""Functions of one WKB column. Unless it says otherwise, each gives null for a geometry that is not usable.

A usable geometry decodes completely as a two-dimensional Polygon or MultiPolygon, has no empty part, and has only
closed rings of four or more finite points. It may cross itself.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

from groundplan.functions import wkb
from groundplan.functions.arrow import (
    arrow_column_function,
    counts_to_offsets,
    offsets_to_parent_indices,
    struct_array,
)
from groundplan.functions.edges import (
    Edges,
    boxes_intersect,
    segment_bounds,
    orientation_sign,
)

BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
_EXTENT_SCHEMA = "xmin double, ymin double, xmax double, ymax double, area double"


def _extent(shapes: wkb.Shapes) -> dict[str, np.ndarray]:
    return {**dict(zip(BBOX_COLUMNS, shapes.boxes)), "area": shapes.areas}


@arrow_column_function(_EXTENT_SCHEMA)
def extent(geometry: pa.Array) -> pa.Array:
    """The bounding box and the planar area, with holes subtracted."""
    shapes = wkb.decode(geometry)
    return struct_array(shapes.is_null, **_extent(shapes))


@arrow_column_function(
    f"{_EXTENT_SCHEMA}, largest_area double, perimeter double, centroid_x double, centroid_y double,"
    " n_polygons int, n_holes int, n_points int"
)
def measures(geometry: pa.Array) -> pa.Array:
    """The :func:`extent`, the area of the largest polygon, the perimeter, the centroid and counts of the parts."""
    shapes = wkb.decode(geometry)
    x0, y0, x1, y1 = shapes.local_steps
    signed_triangles = (x0 * y1 - x1 * y0) * np.sign(
        shapes.ring_shares * shapes.ring_areas
    )[shapes.steps[0]]
    flat = shapes.areas == 0

    def centroid(
        values: np.ndarray, low: np.ndarray, step_sums: np.ndarray
    ) -> pa.Array:
        ring_start = values[shapes.ring_offsets[:-1]] - low[shapes.shape_of_ring]
        moments = (
            shapes.sum_by_ring(step_sums * signed_triangles) / 6
            + ring_start * shapes.ring_shares
        )
        return pa.array(
            low + shapes.sum_by_shape(moments) / np.where(flat, 1, shapes.areas),
            mask=flat,
        )

    largest = np.full(len(shapes), -np.inf)
    polygon_areas = np.add.reduceat(shapes.ring_shares, shapes.polygon_offsets[:-1])
    np.maximum.at(
        largest, offsets_to_parent_indices(shapes.shape_offsets), polygon_areas
    )
    n_polygons = np.diff(shapes.shape_offsets)
    return struct_array(
        shapes.is_null,
        **_extent(shapes),
        largest_area=largest,
        perimeter=shapes.sum_by_shape(shapes.sum_by_ring(np.hypot(x1 - x0, y1 - y0))),
        centroid_x=centroid(shapes.x, shapes.boxes[0], x0 + x1),
        centroid_y=centroid(shapes.y, shapes.boxes[1], y0 + y1),
        n_polygons=n_polygons.astype(np.int32),
        n_holes=(shapes.n_rings - n_polygons).astype(np.int32),
        n_points=np.diff(shapes.point_offsets).astype(np.int32),
    )


@arrow_column_function("boolean")
def is_usable(geometry: pa.Array) -> pa.Array:
    """Whether the geometry is usable; never null."""
    return pa.array(~wkb.decode(geometry).is_null)


def _has_self_intersection(shapes: wkb.Shapes) -> np.ndarray:
    """Whether two edges of one ring meet other than at the common end of consecutive edges."""
    edges = Edges(shapes)
    boxes = segment_bounds(edges.lines)
    owners = offsets_to_parent_indices(edges.offsets)
    edges_in_ring = np.bincount(edges.ring)
    crosses = np.zeros(len(shapes), bool)
    for one, two in edges.search(
        owners, lambda edge, box: boxes_intersect(boxes.take(edge, axis=1), box)
    ):
        rivals = (one < two) & (edges.ring[one] == edges.ring[two])
        one, two = one[rivals], two[rivals]
        near = boxes_intersect(boxes.take(one, axis=1), boxes.take(two, axis=1))
        one, two = one[near], two[near]
        a = edges.lines.take(one, axis=1)
        b = edges.lines.take(two, axis=1)
        start = orientation_sign(a, b[:2])
        end = orientation_sign(a, b[2:])
        meet = (start * end <= 0) & (
            orientation_sign(b, a[:2]) * orientation_sign(b, a[2:]) <= 0
        )
        doubles_back = (
            (start == 0)
            & (end == 0)
            & (((a[2:] - a[:2]) * (b[2:] - b[:2])).sum(axis=0) < 0)
        )
        consecutive = (two - one == 1) | (
            two - one == edges_in_ring[edges.ring[one]] - 1
        )
        crosses[owners[one[np.where(consecutive, doubles_back, meet)]]] = True
    return crosses


@arrow_column_function("string")
def geometry_problem(geometry: pa.Array) -> pa.Array:
    """The first of missing, not_polygon, undecodable, empty, bad_ring and self_crossing that applies, or null."""
    shapes, problems = wkb.decode_and_validate(geometry)
    problems[_has_self_intersection(shapes)] = len(wkb.INVALID_REASONS)
    return pa.array([*wkb.INVALID_REASONS, "self_crossing"]).take(problems)


@arrow_column_function("binary")
def as_multipolygon(geometry: pa.Array) -> pa.Array:
    """The same points in the same order, as a MultiPolygon that is little-endian throughout."""
    return wkb.encode(wkb.decode(geometry), as_multi=True)


def _is_little_endian_polygon(geometry: Column) -> Column:
    return substring(geometry, 1, 5) == lit(struct.pack("<BI", 1, wkb.POLYGON))


def promote_to_multipolygon(geometry: Column) -> Column:
    """:func:`as_multipolygon` without leaving the JVM, for geometry known to be usable and little-endian."""
    header = lit(struct.pack("<BII", 1, wkb.MULTIPOLYGON, 1))
    return when(
        _is_little_endian_polygon(geometry), concat(header, geometry)
    ).otherwise(geometry)


def geometry_kind(geometry: Column) -> Column:
    """``Polygon`` or ``MultiPolygon``, for geometry known to be usable and little-endian."""
    return when(_is_little_endian_polygon(geometry), "Polygon").otherwise(
        "MultiPolygon"
    )


def empty_multipolygon() -> Column:
    """A constant WKB MultiPolygon without any polygon."""
    return lit(struct.pack("<BII", 1, wkb.MULTIPOLYGON, 0))


def rectangle(xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """A constant WKB rectangle."""
    corners = (xmin, ymin, xmax, ymin, xmax, ymax, xmin, ymax, xmin, ymin)
    return lit(struct.pack("<BIII10d", 1, wkb.POLYGON, 1, 5, *corners))


def _format_shortest_decimals(values: np.ndarray) -> pa.Array:
    text = pa.array(values).cast(pa.string())
    # Arrow changes to exponents at other magnitudes than WKT writers commonly do.
    extreme = (np.abs(values) < 1e-4) | (np.abs(values) >= 1e10)
    respelt = [repr(value).removesuffix(".0") for value in values[extreme].tolist()]
    return (
        pc.replace_with_mask(text, pa.array(extreme), pa.array(respelt))
        if respelt
        else text
    )


@arrow_column_function("string")
def as_text(geometry: pa.Array) -> pa.Array:
    """WKT of the stored kind and point order. Each number is the shortest that reads back as the same double."""
    shapes = wkb.decode(geometry)
    text = pc.binary_join_element_wise(
        _format_shortest_decimals(shapes.x), _format_shortest_decimals(shapes.y), " "
    )
    for offsets in (shapes.ring_offsets, shapes.polygon_offsets):
        text = pc.binary_join_element_wise(
            "(", pc.binary_join(pa.ListArray.from_arrays(offsets, text), ", "), ")", ""
        )
    polygons = pc.binary_join(
        pa.ListArray.from_arrays(shapes.shape_offsets, text), ", "
    )
    is_multi = pa.array(shapes.is_multi, mask=shapes.is_null)
    opening = pc.if_else(is_multi, "MULTIPOLYGON (", "POLYGON ")
    closing = pc.if_else(is_multi, ")", "")
    return pc.binary_join_element_wise(opening, polygons, closing, "")


@arrow_column_function(
    "array<struct<polygon_no: int, ring_no: int, point_no: int, x: double, y: double>>"
)
def points_of(geometry: pa.Array) -> pa.Array:
    """Every stored point with its place, counted from 0. A geometry that is not usable has none."""
    shapes = wkb.decode(geometry)
    ring = offsets_to_parent_indices(shapes.ring_offsets)
    polygon = offsets_to_parent_indices(shapes.polygon_offsets)[ring]
    points = struct_array(
        polygon_no=(polygon - shapes.shape_offsets[shapes.shape_of_ring[ring]]).astype(
            np.int32
        ),
        ring_no=(ring - shapes.polygon_offsets[polygon]).astype(np.int32),
        point_no=(np.arange(len(ring)) - shapes.ring_offsets[ring]).astype(np.int32),
        x=shapes.x,
        y=shapes.y,
    )
    return pa.ListArray.from_arrays(shapes.point_offsets, points)


@arrow_column_function("array<struct<x0: double, y0: double, x1: double, y1: double>>")
def edges_of(geometry: pa.Array, *, keep_points: bool = False) -> pa.Array:
    """The :class:`Edges`, directed so that the shape is on their left. A geometry that is not usable has none."""
    edges = Edges(wkb.decode(geometry), keep_points)
    x0, y0, x1, y1 = edges.lines
    return pa.ListArray.from_arrays(
        edges.offsets, struct_array(x0=x0, y0=y0, x1=x1, y1=y1)
    )


@arrow_column_function("binary")
def salvage(geometry: pa.Array) -> pa.Array:
    """Make a usable geometry of whatever points can be read: drop those that are not finite and close each ring.

    A ring left with under three corners is dropped, a shell together with its holes. Null if nothing remains.
    """
    raw = wkb.read_rings(geometry)
    finite = np.isfinite(raw.x) & np.isfinite(raw.y)
    x, y, ring = (
        raw.x[finite],
        raw.y[finite],
        offsets_to_parent_indices(counts_to_offsets(raw.sizes))[finite],
    )
    first = np.flatnonzero(np.diff(ring, prepend=-1))
    last = np.flatnonzero(np.diff(ring, append=-1))
    is_open = (x[first] != x[last]) | (y[first] != y[last])
    x, y, ring = (
        np.insert(values, last[is_open] + 1, values[first[is_open]])
        for values in (x, y, ring)
    )

    sizes = np.bincount(ring, minlength=len(raw.sizes))
    keep = sizes >= wkb.MIN_RING_POINTS
    keep &= keep[raw.is_shell][np.cumsum(raw.is_shell) - 1]
    rings = (sizes[keep], raw.is_shell[keep], raw.owners[keep])
    return wkb.encode(
        wkb.Shapes.from_rings(x[keep[ring]], y[keep[ring]], *rings, len(geometry))
    )
