"""Coarse occupancy bitmaps over bounding boxes, used to prune candidates without transferring the full geometry."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, octet_length, when

from groundplan.functions import wkb
from groundplan.functions.arrow import (
    arrow_column_function,
    counts_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
)
from groundplan.functions.edges import Edges

_MASK_SIZE = 32
# WKB size of a simple quadrilateral. Most parcels are quadrilaterals, which are not worth decoding for a bitmap.
_SMALL_GEOMETRY_BYTES = 93
# Pad cells by this fraction of their size so that rounding errors never exclude a cell.
_MARGIN = 1e-3


def _to_cell_indices(positions: np.ndarray) -> np.ndarray:
    return positions.clip(0, _MASK_SIZE - 1).astype(np.int64)


@arrow_column_function("array<long>")
def _mask(geometry: pa.Array) -> pa.Array:
    """Rasterise each sparse shape to one bitmask per grid row, with bits set for boundary and interior cells."""
    shapes = wkb.decode(geometry)
    box_areas = (shapes.boxes[2:] - shapes.boxes[:2]).prod(axis=0)
    is_sparse = (4 * np.abs(shapes.areas) < box_areas) & np.isfinite(box_areas)
    edges = Edges(wkb.decode(geometry.filter(is_sparse)))
    shape_idx, boxes = offsets_to_parent_indices(edges.offsets), edges.shapes.boxes
    origin, box_size = (
        np.tile(values[:, shape_idx], (2, 1))
        for values in (boxes[:2], boxes[2:] - boxes[:2])
    )
    lines = (edges.lines - origin) / box_size * _MASK_SIZE
    edge, row = expand_ranges(
        _to_cell_indices(lines[1::2].min(axis=0) - _MARGIN),
        _to_cell_indices(lines[1::2].max(axis=0) + _MARGIN) + 1,
    )
    (x0, y0, x1, y1), shape_idx = lines[:, edge], shape_idx[edge]
    scan_y = row + np.array([[-2 * _MARGIN], [0.5], [1 + 2 * _MARGIN]])
    x = x0 + (x1 - x0) * ((scan_y - y0) / np.where(y1 == y0, 1e-30, y1 - y0)).clip(0, 1)

    boundary, winding = np.zeros(
        (2, len(edges.shapes), _MASK_SIZE, _MASK_SIZE + 1), np.int32
    )
    np.add.at(boundary, (shape_idx, row, _to_cell_indices(x.min(axis=0) - _MARGIN)), 1)
    np.add.at(
        boundary, (shape_idx, row, _to_cell_indices(x.max(axis=0) + _MARGIN) + 1), -1
    )
    np.add.at(
        winding,
        (shape_idx, row, _to_cell_indices(x[1])),
        (y0 > scan_y[1]).astype(np.int32) - (y1 > scan_y[1]),
    )
    occupied = (
        boundary.cumsum(axis=2, dtype=np.int32) | winding.cumsum(axis=2, dtype=np.int32)
    )[:, :, :_MASK_SIZE] != 0
    row_masks = np.packbits(occupied, bitorder="little").view("<u4").astype(np.int64)
    return pa.ListArray.from_arrays(
        counts_to_offsets(is_sparse * _MASK_SIZE), row_masks
    )


def sparse_mask() -> Column:
    """Return a bitmap if ``geometry`` fills little of its bounding box (e.g. a winding street), else an empty array."""
    return _mask(
        when(octet_length("geometry") > _SMALL_GEOMETRY_BYTES, col("geometry"))
    )


def may_lie_within(inner: str, outer: str) -> Column:
    """Return false if the outer ``mask`` is unset along the inner box's bottom or top (its shape touches both)."""

    def cell_sql(side: str) -> str:
        min_col = f"{outer}_{side[0]}min"
        max_col = f"{outer}_{side[0]}max"
        return f"int(least(greatest(try_divide({inner}_{side} - {min_col}, {max_col} - {min_col}) * {_MASK_SIZE}, 0), {_MASK_SIZE - 1}))"

    column_mask = (
        f"(shiftleft(2L, {cell_sql('xmax')}) - shiftleft(1L, {cell_sql('xmin')}))"
    )
    occupied = " AND ".join(
        f"(get({outer}_mask, {cell_sql(side)}) & {column_mask}) != 0"
        for side in ("ymin", "ymax")
    )
    return expr(f"size({outer}_mask) = 0 OR {occupied}")
