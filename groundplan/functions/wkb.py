"""Vectorised conversion between batches of WKB polygons and flat coordinate arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from groundplan.functions.arrow import (
    counts_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
)

# WKB type codes, and the sizes in bytes of a geometry header, a ring header and a point.
POLYGON = 3
MULTIPOLYGON = 6
_HEADER_BYTES = 9
_RING_HEADER_BYTES = 4
_POINT_BYTES = 16
MIN_RING_POINTS = 4

# Reasons a geometry is invalid, in order of precedence. ``decode_and_validate`` returns indices into this tuple.
INVALID_REASONS = (None, "missing", "not_polygon", "undecodable", "empty", "bad_ring")


@dataclass(frozen=True)
class Shapes:
    """A columnar batch of shapes. Each offset array indexes the level below; a shape without polygons is null."""

    x: np.ndarray
    y: np.ndarray
    ring_offsets: np.ndarray
    polygon_offsets: np.ndarray
    shape_offsets: np.ndarray
    is_multi: np.ndarray

    @classmethod
    def from_rings(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        sizes: np.ndarray,
        is_shell: np.ndarray,
        shape_idx: np.ndarray,
        count: int,
    ) -> Shapes:
        """Build ``count`` shapes from rings sorted by shape index, each shell followed by its holes."""
        n_polygons = np.bincount(shape_idx[is_shell], minlength=count)
        polygon_offsets = np.append(np.flatnonzero(is_shell), len(sizes))
        return cls(
            x,
            y,
            counts_to_offsets(sizes),
            polygon_offsets,
            counts_to_offsets(n_polygons),
            n_polygons > 1,
        )

    def __len__(self) -> int:
        return len(self.is_multi)

    @cached_property
    def is_null(self) -> np.ndarray:
        return np.diff(self.shape_offsets) == 0

    @cached_property
    def is_shell(self) -> np.ndarray:
        mask = np.zeros(len(self.ring_offsets) - 1, bool)
        mask[self.polygon_offsets[:-1]] = True
        return mask

    @cached_property
    def n_rings(self) -> np.ndarray:
        return np.diff(self.polygon_offsets[self.shape_offsets])

    @cached_property
    def point_offsets(self) -> np.ndarray:
        """Offsets of each shape into the coordinate arrays."""
        return self.ring_offsets[self.polygon_offsets[self.shape_offsets]]

    @cached_property
    def shape_of_ring(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_rings)

    @cached_property
    def steps(self) -> tuple[np.ndarray, np.ndarray]:
        """The edges of all rings, as (ring index, start point index)."""
        return expand_ranges(self.ring_offsets[:-1], self.ring_offsets[1:] - 1)

    @cached_property
    def local_steps(self) -> tuple[np.ndarray, ...]:
        """Edge coordinates (x0, y0, x1, y1) relative to the ring's first point, to preserve precision in products."""
        ring, point = self.steps
        x = self.x[self.ring_offsets[ring]]
        y = self.y[self.ring_offsets[ring]]
        return (
            self.x[point] - x,
            self.y[point] - y,
            self.x[point + 1] - x,
            self.y[point + 1] - y,
        )

    @cached_property
    def ring_areas(self) -> np.ndarray:
        """Signed ring areas from the shoelace formula, positive for anticlockwise rings."""
        x0, y0, x1, y1 = self.local_steps
        return self.sum_by_ring(x0 * y1 - x1 * y0) / 2

    @cached_property
    def ring_shares(self) -> np.ndarray:
        """Each ring's area contribution: positive for shells and negative for holes, regardless of winding order."""
        return np.where(self.is_shell, 1, -1) * np.abs(self.ring_areas)

    @cached_property
    def areas(self) -> np.ndarray:
        return self.sum_by_shape(self.ring_shares)

    @cached_property
    def boxes(self) -> np.ndarray:
        """Bounding boxes as rows xmin, ymin, xmax and ymax, with one column per shape."""
        boxes = np.zeros((4, len(self)))
        starts = self.point_offsets[:-1][~self.is_null]
        boxes[:, ~self.is_null] = [
            ufunc.reduceat(coords, starts)
            for ufunc in (np.minimum, np.maximum)
            for coords in (self.x, self.y)
        ]
        return boxes

    def sum_by_ring(self, edge_values: np.ndarray) -> np.ndarray:
        """Sum per-edge values by ring."""
        return np.bincount(
            self.steps[0], edge_values, len(self.ring_offsets) - 1
        ).astype(float)

    def sum_by_shape(self, ring_values: np.ndarray) -> np.ndarray:
        """Sum per-ring values by shape."""
        return np.bincount(self.shape_of_ring, ring_values, len(self)).astype(float)


@dataclass(frozen=True)
class RawRings:
    """Unvalidated rings parsed from a batch of WKB values. A truncated ring keeps the points that could be read."""

    x: np.ndarray
    y: np.ndarray
    sizes: np.ndarray
    is_shell: np.ndarray
    owners: np.ndarray
    is_multi: np.ndarray
    problems: np.ndarray


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` value at byte offset ``i``."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def _read(
    data: np.ndarray, dtype: str, positions: np.ndarray, big_endian: np.ndarray
) -> np.ndarray:
    values = unaligned_view(data, dtype)[positions]
    values[big_endian] = values[big_endian].byteswap()
    return values


def _read_header(
    data: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (is big-endian, type code, number of parts). The type code is -1 if the byte order is invalid."""
    big_endian = data[positions] == 0
    type_code, count = (
        _read(data, "<u4", positions + offset, big_endian).astype(np.int64)
        for offset in (1, 5)
    )
    return big_endian, np.where(data[positions] <= 1, type_code, -1), count


def read_rings(values: pa.Array) -> RawRings:
    """Parse all WKB values together, one ring per value per iteration, and record structural errors."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )
    content = np.frombuffer(values.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ]
    data = np.concatenate([content, np.zeros(2 * _HEADER_BYTES, np.uint8)])
    start = offsets[:-1] - offsets[0]
    end = offsets[1:] - offsets[0]
    missing = values.is_null().to_numpy(zero_copy_only=False)

    big_endian, type_code, count = _read_header(data, start)
    is_multi = type_code == MULTIPOLYGON
    not_polygon = (end - start >= 5) & ~np.isin(type_code, (-1, POLYGON, MULTIPOLYGON))
    cursor = start + is_multi * _HEADER_BYTES
    polygons_left = np.where(is_multi, count, 1)
    rings_left = np.zeros(len(values), np.int64)
    invalid = missing | not_polygon
    empty = polygons_left == 0

    ring_chunks = [np.zeros((5, 0), np.int64)]
    active = np.flatnonzero(~invalid & ~empty & (cursor < end))
    while active.size:
        at_shell = rings_left[active] == 0
        rows = active[at_shell]
        big_endian[rows], type_code, rings_left[rows] = _read_header(data, cursor[rows])
        cursor[rows] += _HEADER_BYTES
        polygons_left[rows] -= 1
        invalid[rows] = type_code != POLYGON
        empty[rows] |= rings_left[rows] == 0

        has_ring = ~invalid[active] & (rings_left[active] > 0)
        rows = active[has_ring]
        declared_size = _read(data, "<u4", cursor[rows], big_endian[rows]).astype(
            np.int64
        )
        coords_pos = cursor[rows] + _RING_HEADER_BYTES
        actual_size = np.clip(
            (end[rows] - coords_pos) // _POINT_BYTES, 0, declared_size
        )
        ring_chunks.append(
            np.stack(
                [rows, coords_pos, actual_size, at_shell[has_ring], big_endian[rows]]
            )
        )
        cursor[rows] = coords_pos + declared_size * _POINT_BYTES
        rings_left[rows] -= 1
        active = active[
            ~invalid[active]
            & (cursor[active] < end[active])
            & (rings_left[active] + polygons_left[active] > 0)
        ]

    rings = np.concatenate(ring_chunks, axis=1)
    shape_idx, coords_pos, sizes, is_shell, needs_swap = rings[
        :, np.argsort(rings[0], kind="stable")
    ]
    ring, point = expand_ranges(np.zeros_like(sizes), sizes)
    x, y = (
        _read(
            data,
            "<f8",
            coords_pos[ring] + point * _POINT_BYTES + offset,
            needs_swap[ring] == 1,
        )
        for offset in (0, 8)
    )
    invalid |= (cursor != end) | (rings_left + polygons_left > 0)
    reason_codes = np.select([missing, not_polygon, invalid, empty], [1, 2, 3, 4], 0)
    return RawRings(x, y, sizes, is_shell == 1, shape_idx, is_multi, reason_codes)


def decode_and_validate(values: pa.Array) -> tuple[Shapes, np.ndarray]:
    """Decode a WKB batch and return the shapes with each value's index into ``INVALID_REASONS`` (0 if valid)."""
    raw = read_rings(values)
    offsets = counts_to_offsets(raw.sizes)
    ring_of_point = offsets_to_parent_indices(offsets)
    is_valid_ring = raw.sizes >= MIN_RING_POINTS
    first = offsets[:-1][is_valid_ring]
    last = offsets[1:][is_valid_ring] - 1
    is_valid_ring[is_valid_ring] = (raw.x[first] == raw.x[last]) & (
        raw.y[first] == raw.y[last]
    )
    is_valid_ring[ring_of_point[~(np.isfinite(raw.x) & np.isfinite(raw.y))]] = False

    has_bad_ring = np.bincount(raw.owners[~is_valid_ring], minlength=len(values)) > 0
    reason_codes = np.where(
        (raw.problems == 0) & has_bad_ring,
        INVALID_REASONS.index("bad_ring"),
        raw.problems,
    )
    ring_mask = reason_codes[raw.owners] == 0
    point_mask = ring_mask[ring_of_point]
    shapes = Shapes.from_rings(
        raw.x[point_mask],
        raw.y[point_mask],
        raw.sizes[ring_mask],
        raw.is_shell[ring_mask],
        raw.owners[ring_mask],
        len(values),
    )
    shapes.is_multi[:] = raw.is_multi
    return shapes, reason_codes


def decode(values: pa.Array) -> Shapes:
    """Decode a batch of WKB in either byte order. Invalid values become null shapes."""
    return decode_and_validate(values)[0]


def encode(shapes: Shapes, as_multi: bool = False) -> pa.Array:
    """Encode shapes as little-endian WKB, preserving geometry types unless ``as_multi`` forces MultiPolygon."""
    is_multi = (shapes.is_multi | as_multi) & ~shapes.is_null
    sizes = np.diff(shapes.ring_offsets)
    shells = shapes.polygon_offsets[:-1]
    multi_first_rings = shapes.polygon_offsets[shapes.shape_offsets[:-1][is_multi]]
    n_bytes = _RING_HEADER_BYTES + sizes * _POINT_BYTES
    n_bytes[shells] += _HEADER_BYTES
    n_bytes[multi_first_rings] += _HEADER_BYTES
    byte_offsets = counts_to_offsets(n_bytes)
    ring_pos = byte_offsets[1:] - sizes * _POINT_BYTES - _RING_HEADER_BYTES

    data = np.zeros(byte_offsets[-1], np.uint8)
    uint32_view = unaligned_view(data, "<u4")
    float64_view = unaligned_view(data, "<f8")
    for header_pos, type_code, count in (
        (
            byte_offsets[multi_first_rings],
            MULTIPOLYGON,
            np.diff(shapes.shape_offsets)[is_multi],
        ),
        (ring_pos[shells] - _HEADER_BYTES, POLYGON, np.diff(shapes.polygon_offsets)),
    ):
        data[header_pos], uint32_view[header_pos + 1], uint32_view[header_pos + 5] = (
            1,
            type_code,
            count,
        )
    uint32_view[ring_pos] = sizes
    ring, point = expand_ranges(np.zeros_like(sizes), sizes)
    point_pos = ring_pos[ring] + _RING_HEADER_BYTES + point * _POINT_BYTES
    float64_view[point_pos], float64_view[point_pos + 8] = shapes.x, shapes.y

    validity = np.packbits(~shapes.is_null, bitorder="little")
    buffers = (
        validity,
        byte_offsets[shapes.polygon_offsets[shapes.shape_offsets]],
        data,
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(shapes), [*map(pa.py_buffer, buffers)]
    ).cast(pa.binary())
