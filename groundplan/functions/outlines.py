"""Row-level overlay steps: noding (splitting edges at intersections) and polygonising the resulting segments."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from groundplan.functions import wkb
from groundplan.functions.arrow import (
    arrow_column_function,
    counts_to_offsets,
    struct_array,
    expand_ranges,
)
from groundplan.functions.edges import Edges, boxes_intersect
from groundplan.functions.relations import GeometryPairs

Point = tuple[float, float]


def _crossing_point(edge: np.ndarray, other: np.ndarray) -> Point:
    """Return the exact intersection rounded to the nearest doubles, so both edges split at an identical point."""
    x0, y0, x1, y1, u0, v0, u1, v1 = map(Fraction, (*edge, *other))
    t = ((u0 - x0) * (v1 - v0) - (v0 - y0) * (u1 - u0)) / (
        (x1 - x0) * (v1 - v0) - (y1 - y0) * (u1 - u0)
    )
    return float(x0 + t * (x1 - x0)), float(y0 + t * (y1 - y0))


@arrow_column_function(
    "array<struct<edge: int, dx: byte, dy: byte, x: double, y: double, end_x: double, end_y: double,"
    " left: int, right: int>>"
)
def cover_changes(geometry: pa.Array, other: pa.Array) -> pa.Array:
    """Return the points along each edge of ``geometry`` where coverage by ``other`` changes on either side.

    ``dx`` and ``dy`` are the signs of the edge's direction. A running sum of ``left`` and ``right`` in that direction
    gives each side's winding number. An edge's last entry also holds its endpoint in ``end_x`` and ``end_y``.
    """
    return GeometryPairs.decode(geometry, other).in_parts(_compute_coverage_changes)


def _compute_coverage_changes(pairs: GeometryPairs) -> pa.Array:
    crossings, (pair, lines) = pairs.crossings, pairs.edges
    changes = np.stack([crossings.left_change, crossings.right_change])
    start_coverage = np.stack([pairs.cover_at_start(change) for change in changes])

    # Overlapping edges must be split at the same points, so also split at the other shape's collinear vertices.
    between = (
        (crossings.other[:2] - crossings.own[:2])
        * (crossings.own[2:] - crossings.other[:2])
    ).sum(axis=0) > 0
    is_split = crossings.is_midway | (crossings.is_collinear & between)
    query = crossings.own[:, is_split]
    other = crossings.other[:, is_split]
    sides = crossings.sides[:, is_split]
    split_points = np.where(sides[0] == 0, other[:2], other[2:])
    for index in np.flatnonzero(sides.all(axis=0)):
        split_points[:, index] = _crossing_point(query[:, index], other[:, index])

    covered_at_start = np.flatnonzero(start_coverage.any(axis=0))
    edge = np.concatenate([covered_at_start, crossings.line[is_split]])
    order = np.argsort(edge, kind="stable")
    edge = edge[order]
    x, y = np.concatenate([lines[:2, covered_at_start], split_points], axis=1).take(
        order, axis=1
    )
    deltas = np.concatenate(
        [start_coverage[:, covered_at_start], changes[:, is_split]], axis=1
    )
    left, right = deltas.take(order, axis=1).astype(np.int32)
    dx, dy = np.sign(lines[2:, edge] - lines[:2, edge]).astype(np.int8)
    edge_no = (edge - np.searchsorted(pair, pair[edge])).astype(np.int32)
    is_last = np.diff(edge, append=-1) != 0
    end_x, end_y = (pa.array(values[edge], mask=~is_last) for values in lines[2:])
    entries = struct_array(
        edge=edge_no,
        dx=dx,
        dy=dy,
        x=x,
        y=y,
        end_x=end_x,
        end_y=end_y,
        left=left,
        right=right,
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(pair[edge], minlength=len(pairs))), entries
    )


def nest_rings(
    x: np.ndarray,
    y: np.ndarray,
    sizes: np.ndarray,
    shape_idx: np.ndarray,
    count: int,
    *,
    clockwise_shells: bool,
) -> wkb.Shapes:
    """Assemble rings into polygons. Each hole is assigned to its smallest enclosing shell, or else becomes a shell."""
    ring_idx = np.arange(len(sizes))
    rings = wkb.Shapes.from_rings(
        x, y, sizes, np.ones(len(sizes), bool), ring_idx, len(sizes)
    )
    is_shell = rings.ring_areas < 0 if clockwise_shells else rings.ring_areas > 0
    shape_ring_offsets = np.searchsorted(shape_idx, np.arange(count + 1))

    candidates = []
    for hole in np.flatnonzero(~is_shell):
        same_shape = slice(
            shape_ring_offsets[shape_idx[hole]], shape_ring_offsets[shape_idx[hole] + 1]
        )
        is_larger = is_shell[same_shape] & (
            rings.areas[same_shape] >= rings.areas[hole]
        )
        shells = ring_idx[same_shape][
            is_larger
            & boxes_intersect(rings.boxes[:, same_shape], rings.boxes[:, hole])
        ]
        candidates += [(hole, shell) for shell in sorted(shells, key=rings.areas.item)]

    parent = ring_idx.copy()
    if candidates:
        hole, shell = np.transpose(candidates)
        edges = Edges(rings)
        is_inside = GeometryPairs(edges, hole, edges, shell).interiors_meet()
        matched_holes, smallest_idx = np.unique(hole[is_inside], return_index=True)
        parent[matched_holes] = shell[is_inside][smallest_idx]
    order = np.lexsort((parent != ring_idx, parent))
    _, point = expand_ranges(rings.ring_offsets[order], rings.ring_offsets[order + 1])
    return wkb.Shapes.from_rings(
        x[point],
        y[point],
        sizes[order],
        (parent == ring_idx)[order],
        shape_idx[order],
        count,
    )


def _turn_angle(start: Point, vertex: Point, end: Point) -> float:
    dx = vertex[0] - start[0]
    dy = vertex[1] - start[1]
    ex = end[0] - vertex[0]
    ey = end[1] - vertex[1]
    return math.atan2(dx * ey - dy * ex, dx * ex + dy * ey)


def _trace_rings(pieces: list[list[float]]) -> Iterator[list[Point]]:
    """Traverse directed segments, taking the leftmost turn at junctions and closing a ring when a vertex repeats."""
    adjacency: dict[Point, list[Point]] = defaultdict(list)
    for x0, y0, x1, y1 in sorted(pieces):
        adjacency[x0, y0].append((x1, y1))
    for start in list(adjacency):
        path, path_index = [start], {start: 0}
        while successors := adjacency[path[-1]]:
            if len(successors) > 1 and len(path) > 1:
                successors.sort(
                    key=lambda successor: _turn_angle(path[-2], path[-1], successor)
                )
            point = successors.pop()
            if point not in path_index:
                path_index[point] = len(path)
                path.append(point)
                continue
            ring = [*path[path_index[point] :], point]
            while path[-1] != point:
                del path_index[path.pop()]
            if len(ring) >= wkb.MIN_RING_POINTS:
                yield ring


def _trace_ring_arrays(pieces: pa.Array) -> tuple[np.ndarray, ...]:
    """Trace rings from each row's segments (x0, y0, x1, y1) and return (x, y, ring sizes, row indices)."""
    lines = np.column_stack([field.to_numpy() for field in pieces.flatten().flatten()])
    offsets = counts_to_offsets(pieces.value_lengths().fill_null(0).to_numpy())
    points, sizes, row_idx = [], [], []
    for row in range(len(pieces)):
        for ring in _trace_rings(lines[offsets[row] : offsets[row + 1]].tolist()):
            points += ring
            sizes.append(len(ring))
            row_idx.append(row)
    return *np.reshape(points, (-1, 2)).T, np.array(sizes, int), np.array(row_idx, int)


@arrow_column_function("binary")
def polygons_from_pieces(pieces: pa.Array) -> pa.Array:
    """Assemble an array of directed segments (interior on the left) into a MultiPolygon."""
    return wkb.encode(
        nest_rings(*_trace_ring_arrays(pieces), len(pieces), clockwise_shells=False),
        as_multi=True,
    )


@arrow_column_function("array<struct<geometry: binary, is_shell: boolean>>")
def rings_from_pieces(pieces: pa.Array) -> pa.Array:
    """Assemble an array of directed segments (interior on the left) into rings, each encoded as its own Polygon."""
    x, y, sizes, row_idx = _trace_ring_arrays(pieces)
    rings = wkb.Shapes.from_rings(
        x, y, sizes, np.ones(len(sizes), bool), np.arange(len(sizes)), len(sizes)
    )
    entries = struct_array(geometry=wkb.encode(rings), is_shell=rings.ring_areas > 0)
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row_idx, minlength=len(pieces))), entries
    )
