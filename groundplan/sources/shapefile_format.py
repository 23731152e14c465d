"""Binary parsing of polygon shapefiles (ESRI Shapefile Technical Description, 1998) and their dBASE III tables."""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from groundplan.functions import wkb
from groundplan.functions.arrow import counts_to_offsets, expand_ranges
from groundplan.functions.outlines import nest_rings

DEFAULT_ENCODING = "iso8859-1"

# The file code, the shape types (null; Polygon, PolygonZ, PolygonM) and the fixed sizes in bytes.
_FILE_CODE = 9994
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
_FILE_HEADER_BYTES = 100
_RECORD_HEADER_BYTES = 8
_INDEX_ENTRY_BYTES = 8
_POLYGON_HEADER_BYTES = 44
_DBF_ENTRY_BYTES = 32
_END_OF_FIELDS = 0x0D
_DELETED_FLAG = ord("*")


class MalformedFileError(ValueError):
    """Raised when a file violates the format or is shorter than its header declares."""


def _require(condition: bool) -> None:
    if not condition:
        raise MalformedFileError


def _read_declared_size(file: BinaryIO, file_size: int) -> int:
    _require(file_size >= _FILE_HEADER_BYTES)
    file_code, n_words = struct.unpack_from(">i20xI", file.read(_FILE_HEADER_BYTES))
    _require(file_code == _FILE_CODE and _FILE_HEADER_BYTES <= 2 * n_words <= file_size)
    return 2 * n_words


def _check_shape(content: bytes) -> None:
    (shape_type,) = struct.unpack_from("<i", content)
    if shape_type == _NULL_SHAPE:
        return
    _require(shape_type in _POLYGON_SHAPES and len(content) >= _POLYGON_HEADER_BYTES)
    n_parts, n_points = struct.unpack_from("<II", content, _POLYGON_HEADER_BYTES - 8)
    _require(_POLYGON_HEADER_BYTES + 4 * n_parts + 16 * n_points <= len(content))
    part_offsets = [
        *struct.unpack_from(f"<{n_parts}I", content, _POLYGON_HEADER_BYTES),
        n_points,
    ]
    _require(part_offsets[0] == 0 and part_offsets == sorted(set(part_offsets)))


def describe_shp(file: BinaryIO, file_size: int, records_per_block: int) -> dict:
    """Validate every record in one streaming pass, and return the record count and split offsets."""
    end = _read_declared_size(file, file_size)
    offset = _FILE_HEADER_BYTES
    n_records = 0
    split_offsets = []
    while offset < end:
        if n_records % records_per_block == 0:
            split_offsets.append(offset)
        length = 2 * int.from_bytes(file.read(_RECORD_HEADER_BYTES)[4:])
        offset = offset + _RECORD_HEADER_BYTES + length
        n_records = n_records + 1
        _require(length >= 4 and offset <= end)
        _check_shape(file.read(length))
    return {"n_records": n_records, "cuts": [*split_offsets, end]}


def describe_shx(file: BinaryIO, file_size: int) -> dict:
    """Count the entries of an index file."""
    n_records, remainder = divmod(
        _read_declared_size(file, file_size) - _FILE_HEADER_BYTES, _INDEX_ENTRY_BYTES
    )
    _require(remainder == 0)
    return {"n_records": n_records}


def read_indexed_spans(shp: pa.NativeFile, shx: pa.NativeFile) -> np.ndarray | None:
    """Return the byte range of each indexed record, or None if the records fill the file contiguously and in order."""
    end = _read_declared_size(shp, shp.size())
    n_records = describe_shx(shx, shx.size())["n_records"]
    starts, lengths = (
        2
        * np.frombuffer(shx.read(n_records * _INDEX_ENTRY_BYTES), ">u4")
        .astype(np.int64)
        .reshape(-1, 2)
        .T
    )
    stops = starts + _RECORD_HEADER_BYTES + lengths
    _require((starts >= _FILE_HEADER_BYTES).all() and (stops <= shp.size()).all())
    _require(_FILE_HEADER_BYTES + (stops - starts).sum() < 2**33)
    is_in_order = np.array_equal(
        np.append(starts, end), np.append(_FILE_HEADER_BYTES, stops)
    )
    return None if is_in_order else np.column_stack([starts, stops])


def reorder_records(shp: pa.NativeFile, spans: np.ndarray) -> Iterator[bytes]:
    """Yield the chunks of a ``.shp`` file containing only the records at ``spans``, in that order."""
    header = bytearray(shp.read_at(_FILE_HEADER_BYTES, 0))
    struct.pack_into(">I", header, 24, (_FILE_HEADER_BYTES + np.diff(spans).sum()) // 2)
    yield bytes(header)
    # Coalesce contiguous records into reads of up to about 1 MB.
    is_boundary = (spans[1:, 0] != spans[:-1, 1]) | (np.diff(spans[:, 0] >> 20) != 0)
    for run in np.split(spans, np.flatnonzero(is_boundary) + 1) if len(spans) else []:
        yield shp.read_at(run[-1, 1] - run[0, 0], run[0, 0])


def describe_dbf(file: BinaryIO, file_size: int, records_per_block: int) -> dict:
    """Parse the header and return the record count, the fields with their in-record offsets, and the split offsets."""
    _require(file_size > _DBF_ENTRY_BYTES)
    n_records, header_size, record_size = struct.unpack_from(
        "<4xIHH", file.read(_DBF_ENTRY_BYTES)
    )
    end = header_size + n_records * record_size
    _require(header_size > _DBF_ENTRY_BYTES and end <= file_size)
    descriptors = file.read(header_size - _DBF_ENTRY_BYTES)
    fields = []
    offset = 1
    while descriptors[0] != _END_OF_FIELDS:
        _require(len(descriptors) > _DBF_ENTRY_BYTES)
        name, field_type, width, decimals = struct.unpack_from("<11sc4xBB", descriptors)
        name = name.partition(b"\0")[0].decode(DEFAULT_ENCODING).strip(" ")
        field_type = field_type.decode(DEFAULT_ENCODING)
        fields.append(
            {
                "field": name,
                "field_type": field_type,
                "width": width,
                "decimals": decimals,
                "offset": offset,
            }
        )
        descriptors = descriptors[_DBF_ENTRY_BYTES:]
        offset = offset + width
    _require(offset <= record_size)
    return {
        "n_records": n_records,
        "fields": fields,
        "cuts": [*range(header_size, end, records_per_block * record_size), end],
    }


def resolve_encoding(label: str) -> str:
    """Resolve a ``.cpg`` label such as ``UTF-8``, ``ANSI 1252`` or ``88591`` to a codec, or the default if unknown."""
    codec_name = re.sub(
        r"^(?:ansi|oem)?\s*(?=[0-9]+$)", "cp", label.strip().lower()
    ).replace("cp8859", "iso8859-")
    try:
        b" ".decode(codec_name, "replace")
    except (LookupError, ValueError):
        return DEFAULT_ENCODING
    return codecs.lookup(codec_name).name


def decode_shapes(records: bytes) -> pa.Array:
    """Convert consecutive, already validated ``.shp`` records to WKB. Z and M values are ignored."""
    offsets, offset = [], 0
    while offset < len(records):
        offset += _RECORD_HEADER_BYTES
        offsets.append(offset)
        offset += 2 * int.from_bytes(records[offset - 4 : offset])

    data = np.frombuffer(records, np.uint8)
    content_offsets = np.array(offsets, np.int64)
    ints = wkb.unaligned_view(data, "<i4")
    doubles = wkb.unaligned_view(data, "<f8")
    non_null_idx = np.flatnonzero(ints[content_offsets] != _NULL_SHAPE)
    part_array_offsets = content_offsets[non_null_idx] + _POLYGON_HEADER_BYTES
    n_parts = ints[part_array_offsets - 8]
    n_points = ints[part_array_offsets - 4]
    part_shape_idx, part_idx = expand_ranges(np.zeros_like(n_parts), n_parts)
    point_offsets = counts_to_offsets(n_points)
    ring_sizes = np.diff(
        point_offsets[part_shape_idx]
        + ints[part_array_offsets[part_shape_idx] + 4 * part_idx],
        append=point_offsets[-1],
    )
    point_shape_idx, point_idx = expand_ranges(np.zeros_like(n_points), n_points)
    coord_offsets = (part_array_offsets + 4 * n_parts)[point_shape_idx] + 16 * point_idx
    x = doubles[coord_offsets]
    y = doubles[coord_offsets + 8]
    return wkb.encode(
        nest_rings(
            x,
            y,
            ring_sizes,
            non_null_idx[part_shape_idx],
            len(content_offsets),
            clockwise_shells=True,
        )
    )


def live_record_mask(table: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows in a matrix of dBASE records that are not flagged as deleted."""
    return table[:, 0] != _DELETED_FLAG


def decode_field(
    table: np.ndarray, field: dict | None, encoding: str
) -> list[str | None]:
    """Decode one field of a matrix of dBASE records to trimmed strings; None if missing, blank or overflowed."""
    if field is None or field["width"] == 0:
        return [None] * len(table)
    values = (
        table[:, field["offset"] : field["offset"] + field["width"]]
        .view(f"S{field['width']}")
        .ravel()
        .tolist()
    )
    fill_chars = b" " if field["field_type"] == "C" else b" *"
    return [
        (
            value.strip(b" ").decode(encoding, "replace")
            if value.strip(fill_chars)
            else None
        )
        for value in values
    ]
