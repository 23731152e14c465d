"""Project geometries to Web Mercator and clip them to tile columns and rows."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa

from groundplan.functions import wkb
from groundplan.functions.arrow import arrow_column_function, struct_array
from groundplan.functions.geometry import BBOX_COLUMNS

WEB_MERCATOR_LIMIT = 85.05
TILE_EXTENT = 4096

_SHAPE_SCHEMA = "geometry binary, xmin double, ymin double, xmax double, ymax double"


@arrow_column_function(_SHAPE_SCHEMA)
def to_world_tile(geometry: pa.Array) -> pa.Array:
    """Project longitude and latitude to zoom 0 tile coordinates, which increase eastward and southward."""
    shapes = wkb.decode(geometry)
    x = (shapes.x + 180) / 360
    y = (1 - np.arcsinh(np.tan(np.radians(shapes.y))) / np.pi) / 2
    projected = replace(shapes, x=x * TILE_EXTENT, y=y * TILE_EXTENT)
    return struct_array(
        geometry=wkb.encode(projected), **dict(zip(BBOX_COLUMNS, projected.boxes))
    )


def _clip_to_half_plane(
    points: np.ndarray, ring: np.ndarray, axis: int, limit: float, side: int
) -> tuple[np.ndarray, ...]:
    """Apply one Sutherland-Hodgman clipping step to closed rings.

    Return the clipped points, their ring indices, and the ring index of each edge that exits the half-plane.
    """
    inside = side * (points[axis] - limit) > 0
    is_edge = ring[:-1] == ring[1:]
    retained = np.flatnonzero(is_edge & inside[:-1])
    cross_idx = np.flatnonzero(is_edge & (inside[:-1] != inside[1:]))
    inner = points[:, cross_idx + ~inside[cross_idx]]
    outer = points[:, cross_idx + inside[cross_idx]]
    intersections = outer + (inner - outer) * (
        (limit - outer[axis]) / (inner[axis] - outer[axis])
    )
    intersections[axis] = limit
    exit_rings = ring[cross_idx[inside[cross_idx]]]
    edge_idx = np.concatenate([retained, cross_idx])
    order = np.argsort(edge_idx, kind="stable")
    points = np.hstack([points[:, retained], intersections])[:, order]
    ring = ring[edge_idx[order]]
    starts = np.flatnonzero(np.diff(ring, prepend=-1))
    ends = np.flatnonzero(np.diff(ring, append=-1)) + 1
    return (
        np.insert(points, ends, points[:, starts], axis=1),
        np.insert(ring, ends, ring[starts]),
        exit_rings,
    )


@arrow_column_function(f"{_SHAPE_SCHEMA}, area double, is_tangled boolean")
def tile_strip(
    geometry: pa.Array, zoom_in: pa.Array, number: pa.Array, *, axis: int
) -> pa.Array:
    """Zoom in by ``zoom_in`` levels and clip to the tile column (axis 0) or row (axis 1) at index ``number``.

    Output coordinates are relative to the strip's edge. ``is_tangled`` flags geometries that exit the strip more
    than once on the same side: their area is correct, but their rings may self-overlap along that side. The result
    is null if the clipped geometry is empty.
    """
    shapes = wkb.decode(geometry)
    ring = np.repeat(np.arange(len(shapes.is_shell)), np.diff(shapes.ring_offsets))
    shape_idx = shapes.shape_of_ring[ring]
    points = np.stack([shapes.x, shapes.y]) * 2.0 ** zoom_in.to_numpy()[shape_idx]
    points[axis] -= number.to_numpy()[shape_idx] * TILE_EXTENT
    may_self_overlap = np.zeros(len(shapes), bool)
    for limit, side in ((0, 1), (TILE_EXTENT, -1)):
        points, ring, exit_rings = _clip_to_half_plane(points, ring, axis, limit, side)
        may_self_overlap |= (
            np.bincount(shapes.shape_of_ring[exit_rings], minlength=len(shapes)) > 1
        )

    ring_sizes = np.bincount(ring, minlength=len(shapes.is_shell))
    is_valid_ring = ring_sizes >= wkb.MIN_RING_POINTS
    is_valid_ring &= is_valid_ring[shapes.is_shell][np.cumsum(shapes.is_shell) - 1]
    rings = (
        ring_sizes[is_valid_ring],
        shapes.is_shell[is_valid_ring],
        shapes.shape_of_ring[is_valid_ring],
    )
    clipped = wkb.Shapes.from_rings(
        *points[:, is_valid_ring[ring]], *rings, len(shapes)
    )
    fields = {
        "geometry": wkb.encode(clipped, as_multi=True),
        **dict(zip(BBOX_COLUMNS, clipped.boxes)),
    }
    return struct_array(
        clipped.is_null, **fields, area=clipped.areas, is_tangled=may_self_overlap
    )
