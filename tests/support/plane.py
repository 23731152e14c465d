"""Brute-force planar geometry using exact fractions. A shape is a list of polygons, each a list of closed rings."""

from __future__ import annotations

import io
import math
import struct
from bisect import bisect_left
from fractions import Fraction
from functools import cache, cached_property
from itertools import groupby, pairwise

import numpy as np


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def closed_ring(*points):
    return [*points, points[0]]


def polygon(*rings, order="<"):
    parts = [struct.pack(f"{order}BII", order == "<", 3, len(rings))]
    for ring in rings:
        parts += [
            struct.pack(f"{order}I", len(ring)),
            *(struct.pack(f"{order}dd", *point) for point in ring),
        ]
    return b"".join(parts)


def multipolygon(*polygons, order="<"):
    header = struct.pack(f"{order}BII", order == "<", 6, len(polygons))
    return header + b"".join(polygon(*rings, order=order) for rings in polygons)


def _read_polygons(stream, kinds=(3, 6)):
    order = {b"\0": ">", b"\1": "<"}[stream.read(1)]
    geometry_type, count = struct.unpack(f"{order}II", stream.read(8))
    if geometry_type not in kinds:
        raise KeyError(geometry_type)
    if geometry_type == 6:
        return [_read_polygons(stream, kinds=(3,))[0] for _ in range(count)]
    ring_sizes = (struct.unpack(f"{order}I", stream.read(4))[0] for _ in range(count))
    return [
        [
            [struct.unpack(f"{order}dd", stream.read(16)) for _ in range(size)]
            for size in ring_sizes
        ]
    ]


def structural_problem(wkb):
    if wkb is None:
        return "missing"
    if (
        len(wkb) >= 5
        and wkb[0] <= 1
        and int.from_bytes(wkb[1:5], "little" if wkb[0] else "big") not in (3, 6)
    ):
        return "not_polygon"
    stream = io.BytesIO(wkb)
    try:
        polygons = _read_polygons(stream)
    except (KeyError, struct.error):
        return "undecodable"
    if stream.read():
        return "undecodable"
    if not polygons or not all(polygons):
        return "empty"
    if any(
        len(r) < 4 or r[0] != r[-1] or not np.isfinite(r).all()
        for rings in polygons
        for r in rings
    ):
        return "bad_ring"
    return None


@cache
def shape_of(wkb):
    """Decode WKB into a Shape, or return None if it is missing or structurally invalid."""
    return None if structural_problem(wkb) else Shape(_read_polygons(io.BytesIO(wkb)))


def orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def signed_area(ring):
    return sum(orientation(ring[0], a, b) for a, b in pairwise(ring[1:])) / 2


def bounds(points):
    xs, ys = zip(*points)
    return float(min(xs)), float(min(ys)), float(max(xs)), float(max(ys))


def box_distance(a, b):
    return math.hypot(
        max(a[0] - b[2], b[0] - a[2], 0), max(a[1] - b[3], b[1] - a[3], 0)
    )


def _segments_intersect(one, two):
    return (
        orientation(*one, two[0]) * orientation(*one, two[1]) <= 0
        and orientation(*two, one[0]) * orientation(*two, one[1]) <= 0
    )


class Shape:
    def __init__(self, polygons):
        self.polygons = polygons
        self.rings = [ring for rings in polygons for ring in rings]
        self.points = [point for ring in self.rings for point in ring]
        self.box = bounds(self.points)
        self.centre = ((self.box[0] + self.box[2]) / 2, (self.box[1] + self.box[3]) / 2)

    @cached_property
    def exact_rings(self):
        """Rings with Fraction coordinates and consecutive duplicate points removed.

        Shells are oriented anticlockwise and holes clockwise.
        """
        result = []
        for rings in self.polygons:
            for ring_index, ring in enumerate(rings):
                exact = [(Fraction(x), Fraction(y)) for (x, y), _ in groupby(ring)]
                result.append(
                    exact
                    if (signed_area(exact) > 0) == (ring_index == 0)
                    else exact[::-1]
                )
        return result

    @cached_property
    def edges(self):
        return [edge for ring in self.exact_rings for edge in pairwise(ring)]

    @cached_property
    def edge_array(self):
        return np.array(self.edges, float).reshape(-1, 2, 2)

    @cached_property
    def exact_area(self):
        return sum(map(signed_area, self.exact_rings))

    @property
    def area(self):
        return float(self.exact_area)

    @property
    def perimeter(self):
        return sum(math.dist(*edge) for ring in self.rings for edge in pairwise(ring))

    def edges_near(self, bbox):
        low = self.edge_array.min(axis=1)
        high = self.edge_array.max(axis=1)
        return np.flatnonzero(((low <= bbox[2:]) & (high >= bbox[:2])).all(axis=1))

    @cached_property
    def crosses_itself(self):
        for ring in (Shape([[ring]]) for ring in self.rings):
            for i, edge in enumerate(ring.edges):
                for j in ring.edges_near(bounds(edge)):
                    is_adjacent = j - i in (1, len(ring.edges) - 1)
                    if j > i and (
                        _overlap_length if is_adjacent else _segments_intersect
                    )(edge, ring.edges[j]):
                        return True
        return False

    def covers(self, points):
        """Return a point-in-polygon mask by casting a ray rightwards from each point and counting edge crossings."""
        (x0, y0), (x1, y1) = self.edge_array.transpose(1, 2, 0)
        x, y = points[:, :1], points[:, 1:]
        is_left = (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0)
        return (((y0 > y) != (y1 > y)) & (is_left == (y1 > y0))).sum(axis=1) % 2 == 1

    def boundary_gaps(self, points):
        """Return the distance from each point to the boundary."""
        return distances_to_segments(points, self.edge_array)

    def mapped(self, transform):
        return Shape([[transform(ring) for ring in rings] for rings in self.polygons])


def distances_to_segments(points, segments):
    start = segments[:, 0]
    direction = segments[:, 1] - segments[:, 0]
    offset = np.asarray(points, float)[:, None] - start
    t = (
        (offset * direction).sum(axis=2)
        / np.maximum((direction * direction).sum(axis=1), 1e-300)
    ).clip(0, 1)
    return np.linalg.norm(offset - t[..., None] * direction, axis=2).min(axis=1)


def _clip(ring, a, b):
    """Clip a ring to the half-plane left of the directed line from a to b."""
    clipped = []
    for (p, side_p), (q, side_q) in pairwise(
        (point, orientation(a, b, point)) for point in ring
    ):
        if side_p >= 0:
            clipped.append(p)
        if side_p * side_q < 0:
            t = side_p / (side_p - side_q)
            clipped.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
    return clipped + clipped[:1]


@cache
def overlap(first, second):
    """Return the intersection area by clipping one shape against a fan triangulation of the other."""
    if box_distance(first.box, second.box) > 0:
        return 0
    clip_shape, subject_shape = sorted(
        (first, second), key=lambda shape: len(shape.points)
    )
    total = 0
    for ring in clip_shape.exact_rings:
        for a, b in pairwise(ring[1:-1]):
            sign = np.sign(orientation(ring[0], a, b))
            for subject_ring in subject_shape.exact_rings if sign else []:
                for edge in pairwise(closed_ring(ring[0], a, b)[::sign]):
                    subject_ring = _clip(subject_ring, *edge)
                total += sign * Fraction(signed_area(subject_ring))
    return total


def within(inner, outer):
    a, b = inner.box, outer.box
    bbox_within = a[0] >= b[0] and a[1] >= b[1] and a[2] <= b[2] and a[3] <= b[3]
    return bbox_within and 0 < inner.exact_area == overlap(inner, outer)


def _edge_pairs(first, second):
    for edge in (first.edges[i] for i in first.edges_near(second.box)):
        yield from ((edge, second.edges[j]) for j in second.edges_near(bounds(edge)))


def _overlap_length(one, two):
    if orientation(*one, two[0]) or orientation(*one, two[1]):
        return 0.0
    start = max(min(one), min(two))
    stop = min(max(one), max(two))
    return math.dist(start, stop) if start < stop else 0.0


def boundaries_touch(first, second):
    return any(_segments_intersect(*pair) for pair in _edge_pairs(first, second))


def intersects(first, second):
    return box_distance(first.box, second.box) == 0 and (
        boundaries_touch(first, second) or overlap(first, second) > 0
    )


@cache
def shared_length(first, second):
    """Return the length of the shared boundary.

    Splitting the overlaps at every endpoint leaves segments that are either identical or non-overlapping,
    so they can be deduplicated before summing.
    """
    overlaps = [
        sorted([*e1, *e2])[1:3]
        for e1, e2 in _edge_pairs(first, second)
        if _overlap_length(e1, e2)
    ]
    endpoints = sorted({endpoint for segment in overlaps for endpoint in segment})
    split_points = (
        [
            p
            for p in endpoints[
                bisect_left(endpoints, a) : bisect_left(endpoints, b) + 1
            ]
            if not orientation(a, b, p)
        ]
        for a, b in overlaps
    )
    return sum(
        math.dist(*segment)
        for segment in {
            segment for points in split_points for segment in pairwise(points)
        }
    )


def boundary_distance(first, second):
    if boundaries_touch(first, second):
        return 0.0
    return float(
        min(
            first.boundary_gaps(second.points).min(),
            second.boundary_gaps(first.points).min(),
        )
    )


def distance(first, second):
    return 0.0 if intersects(first, second) else boundary_distance(first, second)


def groups_of(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return components


def transverse_mercator_inverse(crs):
    """Return a function that reprojects a ring from Transverse Mercator to longitude/latitude.

    It avoids a series expansion by numerically inverting the meridian arc integral at a complex latitude.
    """
    flattening = 1 / crs["inverse_flattening"]
    e2 = flattening * (2 - flattening)
    e, (nodes, weights) = math.sqrt(e2), np.polynomial.legendre.leggauss(16)

    def arc_derivative(lat):
        return (1 - e2) * (1 - e2 * np.sin(lat) ** 2) ** -1.5

    def reproject(ring):
        x, y = np.transpose(ring)
        arc = (y - crs["false_northing"]) + 1j * (x - crs["false_easting"])
        lat = arc = arc / (crs["semi_major"] * crs["scale_factor"])
        for _ in range(4):
            length = (
                lat
                / 2
                * (arc_derivative(np.outer(lat, (nodes + 1) / 2)) * weights).sum(axis=1)
            )
            lat = lat - (length - arc) / arc_derivative(lat)
        mercator = np.arctanh(np.sin(lat)) - e * np.arctanh(e * np.sin(lat))
        lat = lat.real
        for _ in range(10):
            lat = np.arctan(np.sinh(mercator.real + e * np.arctanh(e * np.sin(lat))))
        return list(
            zip(
                (np.degrees(mercator.imag) + crs["central_meridian"]).tolist(),
                np.degrees(lat).tolist(),
            )
        )

    return reproject
