"""Exact edge intersection tests for pairs of shapes, on which all spatial predicates are built.

Edges are oriented with the shape's interior on their left. Along the infinite line through an edge, each crossing
with an edge of the other shape changes that shape's winding number on the line's left and right sides by one.
Containment, overlap and union are all derived from these winding numbers, which need only determinant signs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from groundplan.functions.arrow import counts_to_offsets, expand_ranges
from groundplan.functions.wkb import Shapes

# Relative error bound of a double-precision 2x2 determinant, and the factor for splitting a double into high/low parts
# (Shewchuk, Adaptive Precision Floating-Point Arithmetic and Fast Robust Geometric Predicates, 1997).
_DETERMINANT_ERROR = 2.0**-51
_SPLITTER = 2.0**27 + 1

_FAN_OUT = 12
_EDGE_PAIRS_PER_CHUNK = 1 << 15


def _product_error(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the exact rounding error of ``a * b``: the true product minus the floating-point result."""
    a_high, b_high = (
        value * _SPLITTER - (value * _SPLITTER - value) for value in (a, b)
    )
    a_low, b_low = a - a_high, b - b_high
    return a_low * b_low - (a * b - a_high * b_high - a_low * b_high - a_high * b_low)


def orientation_sign(line: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return 1 if the point (x, y) is left of the line (x0, y0, x1, y1), -1 if right, and 0 if exactly collinear."""
    direction = line[2:] - line[:2]
    to_point = point - line[:2]
    det_left = direction[0] * to_point[1]
    det_right = direction[1] * to_point[0]
    side = (det_left > det_right).astype(np.int8) - (det_left < det_right)
    uncertain = np.flatnonzero(
        np.abs(det_left - det_right) < _DETERMINANT_ERROR * np.abs(det_left + det_right)
    )
    uncertain = uncertain[(point[:, uncertain] != line[2:, uncertain]).any(axis=0)]
    if uncertain.size:
        # Subtracting nearby coordinates is exact, so tied products can be compared by their rounding errors.
        # Fall back to rational arithmetic in the few cases where the subtraction is inexact.
        origin = np.tile(line[:2, uncertain], (2, 1))
        ends = np.concatenate([line[2:, uncertain], point[:, uncertain]])
        dx, dy, px, py = deltas = ends - origin
        error_sign = np.sign(_product_error(dx, py) - _product_error(dy, px))
        side[uncertain] = np.where(side[uncertain] == 0, error_sign, side[uncertain])
        inexact = ((ends - deltas != origin) | (deltas + origin != ends)).any(axis=0)
        for index in uncertain[inexact]:
            x0, y0, x1, y1, x, y = map(Fraction, (*line[:, index], *point[:, index]))
            side[index] = np.sign((x1 - x0) * (y - y0) - (y1 - y0) * (x - x0))
    return side


def segment_bounds(lines: np.ndarray) -> np.ndarray:
    """Return the bounds (xmin, ymin, xmax, ymax) of each segment (x0, y0, x1, y1). Arrays have one column per item."""
    return np.concatenate(
        [np.minimum(lines[:2], lines[2:]), np.maximum(lines[:2], lines[2:])]
    )


def boxes_intersect(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return whether the bounding boxes overlap or touch."""
    return (a[0] <= b[2]) & (b[0] <= a[2]) & (a[1] <= b[3]) & (b[1] <= a[3])


def _line_may_intersect_box(line: np.ndarray, box: np.ndarray) -> np.ndarray:
    """Return False only if the infinite line definitely does not intersect the bounding box."""
    det_left = (line[2] - line[0]) * (box[1::2] - line[1])
    det_right = (line[3] - line[1]) * (box[0::2] - line[0])
    tol = _DETERMINANT_ERROR * (np.abs(det_left) + np.abs(det_right)).sum(axis=0)
    return (det_left.min(axis=0) - det_right.max(axis=0) <= tol) & (
        det_right.min(axis=0) - det_left.max(axis=0) <= tol
    )


class Edges:
    """The edges of a batch of shapes in ring order, excluding zero-length edges.

    With ``keep_points``, a ring that collapses to a single point is kept as a minimum-length edge.
    """

    def __init__(self, shapes: Shapes, keep_points: bool = False) -> None:
        ring, point = shapes.steps
        x, y = shapes.x, shapes.y
        has_length = (x[point] != x[point + 1]) | (y[point] != y[point + 1])
        keep_mask = (
            has_length | (shapes.sum_by_ring(has_length) == 0)[ring]
            if keep_points
            else has_length
        )
        ring, point = ring[keep_mask], point[keep_mask]
        is_reversed = ((shapes.ring_areas < 0) == shapes.is_shell)[ring]
        start = point + is_reversed
        end = point + ~is_reversed
        self.shapes = shapes
        self.ring = ring
        self.lines = np.stack([x[start], y[start], x[end], y[end]])
        np.nextafter(
            self.lines[2], np.inf, out=self.lines[2], where=~has_length[keep_mask]
        )
        self.offsets = counts_to_offsets(
            np.bincount(shapes.shape_of_ring[ring], minlength=len(shapes))
        )

    def of(self, shape_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges of the given shapes as (position in ``shape_idx``, segment coordinates)."""
        parent_idx, edge_idx = expand_ranges(
            self.offsets[shape_idx], self.offsets[shape_idx + 1]
        )
        return parent_idx, self.lines.take(edge_idx, axis=1)

    @cached_property
    def _run_boxes(self) -> list[tuple[int, np.ndarray]]:
        """Bounding box hierarchy over ranges of consecutive edges, coarsest level first."""
        levels = []
        node_size = _FAN_OUT
        boxes = segment_bounds(self.lines)
        while node_size < np.diff(self.offsets).max(initial=0):
            starts = np.arange(0, boxes.shape[1], _FAN_OUT)
            mins = np.minimum.reduceat(boxes[:2], starts, 1)
            maxs = np.maximum.reduceat(boxes[2:], starts, 1)
            boxes = np.concatenate([mins, maxs])
            levels.insert(0, (node_size, boxes))
            node_size *= _FAN_OUT
        return levels

    def search(
        self,
        shape_idx: np.ndarray,
        box_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (position in ``shape_idx``, edge index) pairs in chunks of bounded size.

        Edge ranges of large shapes are pruned where ``box_filter(positions, boxes)`` is false, which avoids
        comparing every edge of one shape with every edge of the other.
        """
        ranges = np.stack(
            [
                np.arange(len(shape_idx)),
                self.offsets[shape_idx],
                self.offsets[shape_idx + 1],
            ]
        )
        for node_size, boxes in self._run_boxes:
            needs_split = ranges[2] - ranges[1] > node_size
            query_idx, start, stop = ranges[:, needs_split]
            parent, node = expand_ranges(
                start // node_size, (stop - 1) // node_size + 1
            )
            is_candidate = box_filter(query_idx[parent], boxes.take(node, axis=1))
            parent = parent[is_candidate]
            offset = node[is_candidate] * node_size
            splits = [
                query_idx[parent],
                np.maximum(start[parent], offset),
                np.minimum(stop[parent], offset + node_size),
            ]
            ranges = np.concatenate([ranges[:, ~needs_split], splits], axis=1)
        chunk_ids = np.cumsum(ranges[2] - ranges[1]) // _EDGE_PAIRS_PER_CHUNK
        for query_idx, start, stop in np.split(
            ranges, np.flatnonzero(np.diff(chunk_ids)) + 1, axis=1
        ):
            range_idx, edge_idx = expand_ranges(start, stop)
            yield query_idx[range_idx], edge_idx


@dataclass(frozen=True)
class Crossings:
    """Intersections of the infinite lines through query edges with other shapes' edges; one entry per intersection."""

    line: np.ndarray  # index of the query edge
    own: np.ndarray  # coordinates of the query edge
    other: np.ndarray  # coordinates of the intersected edge
    sides: (
        np.ndarray
    )  # orientation of the intersected edge's start and end relative to the line
    progress: (
        np.ndarray
    )  # whether the query edge's start and end are after (1), at (0) or before (-1) the intersection

    @classmethod
    def find(cls, lines: np.ndarray, edges: Edges, shape_idx: np.ndarray) -> Crossings:
        """Intersect each line with its shape in ``shape_idx``. Edges outside that shape's bounds are never covered."""
        candidates = np.flatnonzero(
            boxes_intersect(
                segment_bounds(lines), edges.shapes.boxes.take(shape_idx, axis=1)
            )
        )
        lines, chunks = lines.take(candidates, axis=1), []
        for line, edge in edges.search(
            shape_idx[candidates],
            lambda idx, box: _line_may_intersect_box(lines.take(idx, axis=1), box),
        ):
            query, other = lines.take(line, axis=1), edges.lines.take(edge, axis=1)
            sides = np.stack(
                [orientation_sign(query, other[:2]), orientation_sign(query, other[2:])]
            )
            hits = np.flatnonzero(sides[0] * sides[1] <= 0)
            query, other, sides = (
                values.take(hits, axis=1) for values in (query, other, sides)
            )
            progress = np.sign(sides[0] - sides[1]) * np.stack(
                [orientation_sign(other, query[:2]), orientation_sign(other, query[2:])]
            )
            chunks.append((candidates[line[hits]], query, other, sides, progress))
        return cls(
            *(np.concatenate(field_chunks, axis=-1) for field_chunks in zip(*chunks))
        )

    @cached_property
    def left_change(self) -> np.ndarray:
        """Winding number change on the line's left side: 1 on entering the other shape, -1 on exiting, else 0."""
        return (self.sides[0] > 0).astype(np.int8) - (self.sides[1] > 0)

    @cached_property
    def right_change(self) -> np.ndarray:
        """Winding number change on the line's right side: 1 on entering the other shape, -1 on exiting, else 0."""
        return (self.sides[0] >= 0).astype(np.int8) - (self.sides[1] >= 0)

    @cached_property
    def is_behind(self) -> np.ndarray:
        """Whether the intersection is at or before the query edge's start, so the change applies to the whole edge."""
        return self.progress[0] >= 0

    @cached_property
    def is_midway(self) -> np.ndarray:
        """Whether the intersection is strictly between the query edge's endpoints."""
        return (self.progress[0] < 0) & (self.progress[1] > 0)

    @cached_property
    def is_collinear(self) -> np.ndarray:
        """Whether the other edge is collinear with the query edge."""
        return ~self.sides.any(axis=0)

    @cached_property
    def is_contact(self) -> np.ndarray:
        """Whether the two finite segments share at least one point."""
        return (self.progress[0] * self.progress[1] <= 0) & boxes_intersect(
            segment_bounds(self.own), segment_bounds(self.other)
        )


def distance_to_segment(point: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Return the planar distance from each point (x, y) to its segment (x0, y0, x1, y1)."""
    direction = line[2:] - line[:2]
    from_start = point - line[:2]
    from_end = point - line[2:]
    projects_inside = ((direction * from_start).sum(axis=0) > 0) & (
        (direction * from_end).sum(axis=0) < 0
    )
    endpoint_distance = np.sqrt(
        np.minimum((from_start**2).sum(axis=0), (from_end**2).sum(axis=0))
    )
    abs_cross = np.abs(direction[0] * from_start[1] - direction[1] * from_start[0])
    return np.divide(
        abs_cross,
        np.sqrt((direction**2).sum(axis=0)),
        out=endpoint_distance,
        where=projects_inside,
    )
