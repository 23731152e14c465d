"""Simplify polygons to a tolerance, vectorized over all rings in a batch."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa

from groundplan.functions import wkb
from groundplan.functions.arrow import (
    arrow_column_function,
    offsets_to_parent_indices,
    struct_array,
    expand_ranges,
)
from groundplan.functions.edges import distance_to_segment


def _select_retained_points(shapes: wkb.Shapes, tolerance: float) -> np.ndarray:
    """Repeatedly drop every second removable point until none is removable, and return the retained indices."""
    points = np.stack([shapes.x, shapes.y])
    ring_of_point = offsets_to_parent_indices(shapes.ring_offsets)
    is_endpoint = np.zeros(len(ring_of_point), bool)
    is_endpoint[shapes.ring_offsets[:-1]] = is_endpoint[shapes.ring_offsets[1:] - 1] = (
        True
    )
    retained = np.arange(len(ring_of_point))
    is_pending = ~is_endpoint
    while (candidates := np.flatnonzero(is_pending[retained])).size:
        prev_idx = retained[candidates - 1]
        next_idx = retained[candidates + 1]
        seg_idx, skipped = expand_ranges(prev_idx + 1, next_idx)
        segments = np.concatenate(
            [
                points.take(prev_idx[seg_idx], axis=1),
                points.take(next_idx[seg_idx], axis=1),
            ]
        )
        exceeds_tolerance = (
            distance_to_segment(points.take(skipped, axis=1), segments) > tolerance
        )
        is_required = (
            np.bincount(seg_idx[exceeds_tolerance], minlength=len(candidates)) > 0
        )
        is_pending[retained[candidates[is_required]]] = False

        # Dropping a point invalidates its neighbours' checks, so drop only every second point of a consecutive run,
        # without going below the minimum ring size.
        candidates = candidates[~is_required]
        run_start = np.maximum.accumulate(
            np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
        )
        candidates = candidates[(candidates - run_start) % 2 == 0]
        ring = ring_of_point[retained[candidates]]
        max_removals = (
            np.diff(np.searchsorted(retained, shapes.ring_offsets))
            - wkb.MIN_RING_POINTS
        )
        is_pending[retained[candidates]] = False
        candidates = candidates[
            np.arange(len(candidates)) - np.searchsorted(ring, ring)
            < max_removals[ring]
        ]

        neighbours = np.concatenate(
            [retained[candidates - 1], retained[candidates + 1]]
        )
        is_pending[neighbours] = ~is_endpoint[neighbours]
        retained = np.delete(retained, candidates)
    return retained


@arrow_column_function("geometry binary, n_points_before int, n_points_after int")
def simplified(geometry: pa.Array, *, tolerance: float) -> pa.Array:
    """Simplify each ring to a subsequence of its points from which no further point can be dropped.

    Every dropped point stays within ``tolerance`` of the segment that replaces it, and each ring keeps its first
    point, its closing point and at least four points in total.
    """
    shapes = wkb.decode(geometry)
    retained = _select_retained_points(shapes, tolerance)
    result = replace(
        shapes,
        x=shapes.x[retained],
        y=shapes.y[retained],
        ring_offsets=np.searchsorted(retained, shapes.ring_offsets),
    )
    return struct_array(
        shapes.is_null,
        geometry=wkb.encode(result),
        n_points_before=np.diff(shapes.point_offsets).astype(np.int32),
        n_points_after=np.diff(result.point_offsets).astype(np.int32),
    )
