"""Exact spatial predicates and measures on two geometry columns, used to refine spatial join candidates."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

from groundplan.functions.arrow import (
    arrow_column_function,
    counts_to_offsets,
    struct_array,
)
from groundplan.functions.edges import (
    Crossings,
    Edges,
    boxes_intersect,
    segment_bounds,
    distance_to_segment,
)
from groundplan.functions.wkb import decode

# Distances below this tolerance are reported as 0: the geometries touch to within coordinate precision.
CONTACT_DISTANCE = 1e-6

_EDGES_PER_PART = 1 << 16
_FULL_COVERAGE_THRESHOLD = 1 - 1e-9
_to_fractions = np.frompyfunc(Fraction, 1, 1)


@dataclass(frozen=True)
class GeometryPairs:
    """Geometry pairs, evaluated along the first geometry's edges. ``first`` and ``second`` index their batches."""

    first_edges: Edges
    first: np.ndarray
    second_edges: Edges
    second: np.ndarray

    @classmethod
    def decode(
        cls, first: pa.Array, second: pa.Array, keep_points: bool = False
    ) -> GeometryPairs:
        """Pair two WKB columns row by row. Geometries duplicated by a join are decoded only once."""
        sides = []
        for values in (first, second):
            encoded = values.dictionary_encode(null_encoding="encode")
            sides += [
                Edges(decode(encoded.dictionary), keep_points),
                encoded.indices.to_numpy(),
            ]
        return cls(*sides)

    def __len__(self) -> int:
        return len(self.first)

    def only(self, rows: np.ndarray) -> GeometryPairs:
        """Return the pairs selected by ``rows``."""
        return GeometryPairs(
            self.first_edges, self.first[rows], self.second_edges, self.second[rows]
        )

    def in_parts(
        self, func: Callable[[GeometryPairs], np.ndarray | pa.Array]
    ) -> pa.Array:
        """Apply ``func`` to chunks with a bounded number of edges, returning one value per pair.

        Each pair is evaluated on its own copy of its edges. Without chunking, a large geometry would be held in
        memory once for every pair it belongs to.
        """
        sizes = (
            np.diff(self.first_edges.offsets)[self.first]
            + np.diff(self.second_edges.offsets)[self.second]
        )
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _EDGES_PER_PART)) + 1
        return pa.concat_arrays(
            [
                pa.array(func(self.only(rows)))
                for rows in np.split(np.arange(len(self)), starts)
            ]
        )

    def swapped(self) -> GeometryPairs:
        """Return the same pairs with the first and second geometries swapped."""
        return GeometryPairs(
            self.second_edges, self.second, self.first_edges, self.first
        )

    @cached_property
    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """The edges of the first geometries, as (pair indices, segments)."""
        return self.first_edges.of(self.first)

    @cached_property
    def crossings(self) -> Crossings:
        """The intersections of the lines through :attr:`edges` with the second geometries."""
        pair_idx, segments = self.edges
        return Crossings.find(segments, self.second_edges, self.second[pair_idx])

    def cover_at_start(self, change: np.ndarray) -> np.ndarray:
        """Return the second geometry's winding number on one side of each edge, just after its start point."""
        return np.bincount(
            self.crossings.line, change * self.crossings.is_behind, len(self.edges[0])
        )

    def _has(self, edges: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that contain any of the selected edges."""
        return np.bincount(self.edges[0][edges], minlength=len(self)) > 0

    def _changes_midway(self, change: np.ndarray) -> np.ndarray:
        return self._has(self.crossings.line[self.crossings.is_midway & (change != 0)])

    def _is_ever_covered(self, change: np.ndarray) -> np.ndarray:
        return self._has(self.cover_at_start(change) > 0) | self._changes_midway(change)

    def boundaries_touch(self) -> np.ndarray:
        """Test whether the two boundaries share a point."""
        return self._has(self.crossings.line[self.crossings.is_contact])

    def within(self) -> np.ndarray:
        """Test containment: the interior side of every edge is fully covered, and no uncovered area is enclosed."""
        inner_change = self.crossings.left_change
        starts_covered = self.cover_at_start(inner_change) > 0
        has_overlap = self._has(starts_covered) & (
            self.first_edges.shapes.areas[self.first] > 0
        )
        is_within = (
            has_overlap
            & ~self._has(~starts_covered)
            & ~self._changes_midway(inner_change)
        )
        # If the second geometry has multiple rings, the first may enclose a hole or cross from one ring to another.
        is_ambiguous = has_overlap & (self.second_edges.shapes.n_rings[self.second] > 1)
        if is_ambiguous.any():
            is_within[is_ambiguous] = self.only(is_ambiguous)._is_all_covered(
                is_within[is_ambiguous]
            )
        return is_within

    def _is_all_covered(self, is_boundary_covered: np.ndarray) -> np.ndarray:
        """Test whether the second geometry fully covers the first.

        True if the first's boundary is covered and no edge of the second has the first on its exterior side, or if
        their exact intersection area equals the area of the first.
        """
        swapped = self.swapped()
        covered = is_boundary_covered & ~swapped._is_ever_covered(
            swapped.crossings.right_change
        )
        recheck, rest = ~covered, self.only(~covered)
        recheck[recheck] = (
            rest.overlap_area()
            > self.first_edges.shapes.areas[rest.first] * _FULL_COVERAGE_THRESHOLD
        )
        if recheck.any():
            pairs = self.only(recheck)
            origin = np.zeros((2, recheck.sum()), int)
            overlap = pairs._swept_area(
                origin, _to_fractions
            ) + pairs.swapped()._swept_area(origin, _to_fractions)
            x0, y0, x1, y1 = _to_fractions(pairs.edges[1])
            covered[recheck] = overlap >= pairs._total(
                pairs.edges[0], (x0 * y1 - x1 * y0) / 2
            )
        return covered

    def interiors_meet(self) -> np.ndarray:
        """Test whether either geometry covers part of the interior side of an edge of the other."""
        has_overlap = self._is_ever_covered(self.crossings.left_change)
        swapped = self.only(~has_overlap).swapped()
        has_overlap[~has_overlap] = swapped._is_ever_covered(
            swapped.crossings.left_change
        )
        return has_overlap

    def intersect(self) -> np.ndarray:
        """Test whether the boundaries share a point or one geometry contains the other."""
        intersecting = self.boundaries_touch()
        intersecting[~intersecting] = self.only(~intersecting).interiors_meet()
        return intersecting

    def _total(self, pair_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self), values.dtype)
        np.add.at(totals, pair_idx, values)
        return totals

    def _swept_area(
        self,
        origin: np.ndarray,
        convert: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> np.ndarray:
        """Return the shoelace sum over the covered parts of the edges. Parts covered on only one side count half."""
        crossings = self.crossings
        weight = convert(crossings.is_behind.astype(float))
        own = convert(crossings.own[:, crossings.is_midway])
        other = convert(crossings.other[:, crossings.is_midway])
        dx, dy = other[2:] - other[:2]
        start_dist, end_dist = np.abs(
            dx * (own[1::2] - other[1]) - dy * (own[0::2] - other[0])
        )
        weight[crossings.is_midway] = end_dist / np.where(
            end_dist > 0, start_dist + end_dist, 1
        )
        pair_idx = self.edges[0][crossings.line]
        x0, y0, x1, y1 = convert(
            crossings.own - np.tile(origin.take(pair_idx, axis=1), (2, 1))
        )
        return self._total(
            pair_idx,
            weight
            * (crossings.left_change + crossings.right_change)
            * (x0 * y1 - x1 * y0)
            / 4,
        )

    def overlap_area(self) -> np.ndarray:
        """Compute the intersection area from the parts of each boundary that the other geometry covers."""
        first = self.first_edges.shapes
        second = self.second_edges.shapes
        swapped = self.swapped()
        origin = np.maximum(first.boxes[:2, self.first], second.boxes[:2, self.second])
        area = self._swept_area(origin) + swapped._swept_area(origin)
        has_overlap = [
            side._is_ever_covered(side.crossings.left_change)
            for side in (self, swapped)
        ]
        smaller_area = np.minimum(first.areas[self.first], second.areas[self.second])
        return np.where(
            has_overlap[0] | has_overlap[1],
            np.fmax(np.fmin(area, smaller_area), 0.0),
            0.0,
        )

    def _vertex_gap(self) -> np.ndarray:
        """Return the minimum distance from a vertex of the first geometry to an edge of the second."""
        pair_idx, segments = self.edges
        points = segments[:2]
        min_distance, squared_bound = np.full((2, len(self)), np.inf)

        def may_contain_nearest(vertex: np.ndarray, box: np.ndarray) -> np.ndarray:
            below = box[:2] - points[:, vertex]
            above = points[:, vertex] - box[2:]
            np.minimum.at(
                squared_bound,
                pair_idx[vertex],
                (np.minimum(below, above) ** 2).sum(axis=0),
            )
            return (np.maximum(below, above).clip(min=0) ** 2).sum(
                axis=0
            ) <= squared_bound[pair_idx[vertex]]

        for vertex, edge in self.second_edges.search(
            self.second[pair_idx], may_contain_nearest
        ):
            distances = distance_to_segment(
                points.take(vertex, axis=1), self.second_edges.lines.take(edge, axis=1)
            )
            np.minimum.at(min_distance, pair_idx[vertex], distances)
        return min_distance

    def gap(self, in_contact: np.ndarray) -> pa.Array:
        """Return the distance between the boundaries, or 0 for pairs flagged by ``in_contact``."""
        distances = np.zeros(len(self))
        disjoint_pairs = self.only(~in_contact)
        distances[~in_contact] = np.minimum(
            disjoint_pairs._vertex_gap(), disjoint_pairs.swapped()._vertex_gap()
        )
        return pa.array(distances, mask=np.isinf(distances))


@arrow_column_function("boolean")
def within(inner: pa.Array, outer: pa.Array) -> pa.Array:
    """Test whether the interiors intersect and no point of ``inner`` is outside ``outer``. Boundaries may touch."""
    return GeometryPairs.decode(inner, outer).in_parts(GeometryPairs.within)


@arrow_column_function("within boolean, touches_boundary boolean")
def containment(inner: pa.Array, outer: pa.Array) -> pa.Array:
    """Test whether ``inner`` is :func:`within` ``outer``, and whether their boundaries share a point."""
    pairs = GeometryPairs.decode(inner, outer)
    return pairs.in_parts(
        lambda chunk: struct_array(
            within=chunk.within(), touches_boundary=chunk.boundaries_touch()
        )
    )


@arrow_column_function("boolean")
def interiors_meet(first: pa.Array, second: pa.Array) -> pa.Array:
    """Test whether the geometries share any area, however small. Boundary contact alone does not count."""
    return GeometryPairs.decode(first, second).in_parts(GeometryPairs.interiors_meet)


@arrow_column_function("boolean")
def intersects(first: pa.Array, second: pa.Array) -> pa.Array:
    """Test whether the geometries share at least one point."""
    return GeometryPairs.decode(first, second, keep_points=True).in_parts(
        GeometryPairs.intersect
    )


@arrow_column_function("double")
def overlap_area(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the planar area of the intersection of the geometries."""
    return GeometryPairs.decode(first, second).in_parts(GeometryPairs.overlap_area)


def _canonicalize_line(
    x0: float, y0: float, x1: float, y1: float
) -> tuple[str, bool, float]:
    """Return the infinite line's exact equation, whether it is steep, and its length per unit of its dominant axis."""
    x = Fraction(x0)
    y = Fraction(y0)
    dx = Fraction(x1) - Fraction(x0)
    dy = Fraction(y1) - Fraction(y0)
    if abs(dy) > abs(dx):
        return f"x = {dx / dy} y + {x - dx / dy * y}", True, math.hypot(1, dx / dy)
    return f"y = {dy / dx} x + {y - dy / dx * x}", False, math.hypot(1, dy / dx)


@arrow_column_function(
    "array<struct<line: string, start: double, stop: double, scale: double>>"
)
def shared_stretches(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the segments where the boundaries coincide exactly. The boundaries need not share a vertex.

    Each segment appears once, even if a ring retraces it. It spans ``start`` to ``stop`` on its ``line``, and
    ``scale`` is the length per unit of that interval.
    """
    return GeometryPairs.decode(first, second).in_parts(_find_shared_segments)


def _find_shared_segments(pairs: GeometryPairs) -> pa.Array:
    crossings = pairs.crossings
    own_bounds = segment_bounds(crossings.own)
    other_bounds = segment_bounds(crossings.other)
    low = np.maximum(own_bounds[:2], other_bounds[:2])
    high = np.minimum(own_bounds[2:], other_bounds[2:])
    segments = []
    for index in np.flatnonzero(crossings.is_collinear & (high > low).any(axis=0)):
        line, is_steep, scale = _canonicalize_line(*crossings.own[:, index])
        axis = int(is_steep)
        segments.append(
            [
                pairs.edges[0][crossings.line[index]],
                line,
                low[axis, index],
                high[axis, index],
                scale,
            ]
        )
    merged: list[list] = []
    for segment in sorted(segments):
        if merged and merged[-1][:2] == segment[:2] and segment[2] <= merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], segment[3])
        else:
            merged.append(segment)
    counts = np.bincount([segment[0] for segment in merged], minlength=len(pairs))
    schema = pa.struct(
        {"line": pa.string()} | dict.fromkeys(("start", "stop", "scale"), pa.float64())
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts),
        pa.array([tuple(segment[1:]) for segment in merged], schema),
    )


def shared_length(first: Column | str, second: Column | str) -> Column:
    """Return the total length of the segments from :func:`shared_stretches`."""
    segments = shared_stretches(first, second)
    return aggregate(
        segments, lit(0.0), lambda acc, x: acc + (x["stop"] - x["start"]) * x["scale"]
    )


@arrow_column_function("double")
def distance(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the minimum planar distance between the geometries; 0 if they touch, overlap or one contains the other."""
    return GeometryPairs.decode(first, second, keep_points=True).in_parts(_distance)


def _distance(pairs: GeometryPairs) -> pa.Array:
    intersecting = boxes_intersect(
        pairs.first_edges.shapes.boxes[:, pairs.first],
        pairs.second_edges.shapes.boxes[:, pairs.second],
    )
    intersecting[intersecting] = pairs.only(intersecting).intersect()
    return pairs.gap(intersecting)


@arrow_column_function("double")
def boundary_distance(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the minimum planar distance between the two boundaries, including holes."""
    return GeometryPairs.decode(first, second).in_parts(
        lambda chunk: chunk.gap(chunk.boundaries_touch())
    )
