"""Write and read shapefiles and archives, one record at a time."""

from __future__ import annotations

import io
import posixpath
import re
import struct
import warnings
import zipfile
import zlib
from collections import defaultdict
from datetime import date
from itertools import accumulate, pairwise

from tests.support import plane

BUILDINGS = "GebaeudeBauwerk"
PARCELS = "Flurstueck"
FIELDS = {
    BUILDINGS: [
        ("OID", "C", 20),
        ("AKTUALIT", "D", 8),
        ("FUNKTION", "C", 30),
        ("ANZAHLGS", "N", 6),
        ("LAGEBEZTXT", "C", 30),
    ],
    PARCELS: [
        *(
            (name, "C", 30)
            for name in (
                "OID",
                "IDFLURST",
                "LAGEBEZTXT",
                "FLSTKENNZ",
                "GEMARKUNG",
                "GEMEINDE",
            )
        ),
        ("AKTUALIT", "C", 30),
        ("FLAECHE", "N", 12),
    ],
}


def geographic_wkt(
    datum="D_ETRS_1989", spheroid="6378137.0,298.257222101", datum_shift=""
):
    return (
        f'GEOGCS["Made up",DATUM["{datum}",SPHEROID["Made up",{spheroid}]{datum_shift}],PRIMEM["Greenwich",0.0],'
        'UNIT["Degree",0.0174532925199433]]'
    )


def projected_wkt(projection, base_crs=None, unit=1.0, **parameters):
    params_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    return f'PROJCS["Made up",{base_crs or geographic_wkt()},PROJECTION["{projection}"],{params_wkt}UNIT["Unit",{unit}]]'


UTM_32 = projected_wkt(
    "Transverse_Mercator",
    False_Easting=500000.0,
    False_Northing=0.0,
    Central_Meridian=9.0,
    Scale_Factor=0.9996,
)


def _shape_record(rings, with_heights):
    if rings is None:
        return struct.pack("<i", 0)
    points = [point for ring in rings for point in ring]
    starts = list(accumulate(map(len, rings), initial=0))[:-1]
    header = struct.pack(
        "<i4dii",
        15 if with_heights else 5,
        *plane.bounds(points),
        len(rings),
        len(points),
    )
    body = struct.pack(f"<{len(starts)}i", *starts) + b"".join(
        struct.pack("<dd", *point) for point in points
    )
    return header + body + struct.pack("<d", 7.0) * (len(points) + 2) * with_heights


def _add_header(body):
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


def make_layer_files(
    stem, records, prj=UTM_32, encoding="UTF-8", fields=None, with_heights=False
):
    """Build a shapefile layer as a mapping of filename to content.

    Each record holds ``rings`` (written as given), field values and an optional ``deleted`` flag.
    """
    fields = fields or FIELDS[stem]
    shp = shx = b""
    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + sum(width for *_, width in fields),
    )
    dbf += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), dtype.encode(), width)
        for name, dtype, width in fields
    )
    dbf += b"\r"
    for record_no, record in enumerate(records, 1):
        content = _shape_record(record.get("rings"), with_heights)
        shx += struct.pack(">ii", 50 + len(shp) // 2, len(content) // 2)
        shp += struct.pack(">ii", record_no, len(content) // 2) + content
        values = (
            record.get(name, "").encode(encoding or "latin-1").ljust(width)
            for name, _, width in fields
        )
        dbf += (b"*" if record.get("deleted") else b" ") + b"".join(values)
    files = {"shp": _add_header(shp), "shx": _add_header(shx), "dbf": dbf + b"\x1a"}
    files |= {
        extension: text.encode()
        for extension, text in (("prj", prj), ("cpg", encoding))
        if text
    }
    return {f"{stem}.{extension}": content for extension, content in files.items()}


def simulate_in_place_edit(layer, stem):
    """Return an equivalent layer with its .shp records stored in reverse order and separated by unused bytes."""
    shp, body, index = layer[f"{stem}.shp"], b"", b""
    for offset, n_words in reversed(
        list(struct.iter_unpack(">ii", layer[f"{stem}.shx"][100:]))
    ):
        body += b"\xff" * 6
        index = struct.pack(">ii", 50 + len(body) // 2, n_words) + index
        body += shp[2 * offset : 2 * (offset + n_words) + 8]
    return layer | {f"{stem}.shp": _add_header(body), f"{stem}.shx": _add_header(index)}


def archive(members):
    """Build an uncompressed ZIP from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            zip_file.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def read_archive_entries(download):
    """Return (info, content) for each archive entry, with None as the content of corrupt entries.

    Return None if the download failed or is not a valid ZIP.
    """
    if (download["http_status"] or 400) >= 400:
        return None
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(download["content"] or b""))
    except zipfile.BadZipFile:
        return None

    def read_entry(entry):
        try:
            return zip_file.read(entry)
        except (zipfile.BadZipFile, zlib.error, EOFError):
            return None

    return [(entry, read_entry(entry)) for entry in zip_file.infolist()]


def split_name(path):
    stem, extension = posixpath.splitext(posixpath.basename(path))
    return stem, extension[1:].lower()


def unpack_downloads(downloads):
    """Return the expected raw zone as a mapping of path to (content, download), keeping each path's latest version."""
    zone = {}
    for download in sorted(downloads, key=lambda row: (row["fetched_at"], row["url"])):
        for entry, content in read_archive_entries(download) or []:
            if content is not None and split_name(entry.filename)[0] in FIELDS:
                parts = (
                    part
                    for part in entry.filename.split("/")
                    if part not in ("", ".", "..")
                )
                zone["/".join([f"day={download['day']}", *parts])] = content, download
    return zone


def parse_registry_date(text):
    if text and re.fullmatch(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None
    return None


def _strip_header(content):
    file_code, n_words = struct.unpack_from(">i20xi", content)
    if file_code != 9994 or not 100 <= 2 * n_words <= len(content):
        raise struct.error
    return content[100 : 2 * n_words]


def _assemble_polygons(rings):
    shapes = [plane.Shape([[ring]]) for ring in rings]
    polygons = {
        shape: [*shape.rings] for shape in shapes if plane.signed_area(shape.points) < 0
    }
    shells = sorted(polygons, key=lambda shell: shell.area)
    for hole in (shape for shape in shapes if shape not in shells):
        polygons.setdefault(
            next((shell for shell in shells if plane.within(hole, shell)), hole), []
        ).extend(hole.rings)
    return plane.Shape([polygons[shape] for shape in shapes if shape in polygons])


def _read_shapes(body):
    shapes, stream = [], io.BytesIO(body)
    while header := stream.read(8):
        content = stream.read(2 * struct.unpack(">ii", header)[1])
        if struct.unpack_from("<i", content) == (0,):
            shapes.append(None)
            continue
        n_parts, n_points = struct.unpack_from("<ii", content, 36)
        points = [
            struct.unpack_from("<dd", content, 44 + 4 * n_parts + 16 * n)
            for n in range(n_points)
        ]
        ring_offsets = [*struct.unpack_from(f"<{n_parts}i", content, 44), n_points]
        shapes.append(
            _assemble_polygons(
                [points[start:stop] for start, stop in pairwise(ring_offsets)]
            )
        )
    return shapes


def _parse_field_value(name, text):
    if name == "AKTUALIT":
        return parse_registry_date(text)
    if name in ("FLAECHE", "ANZAHLGS"):
        number = float(text) if re.fullmatch(r"-?[0-9.]+", text) else None
        return (
            number
            if name == "FLAECHE" or number is None or number.is_integer()
            else None
        )
    return text or None


class Layer:
    """A shapefile layer parsed from a mapping of extension to a list of file contents."""

    def __init__(self, folder, stem, files):
        self.folder = folder
        self.stem = stem
        self.records = None
        self.fields = []
        self.prj = files["prj"][0].decode() if files["prj"] else None
        self.status = self._read(files) or self._fitness()

    def _read(self, files):
        if any(len(files[extension]) != 1 for extension in ("shp", "shx", "dbf")):
            return "missing_file"
        (shp,), (shx,), (dbf,) = files["shp"], files["shx"], files["dbf"]
        try:
            shapes = _read_shapes(_strip_header(shp))
            n_indexed = len(_strip_header(shx)) // 8
            n_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
            for offset in range(32, header_size - 1, 32):
                name, dtype, width, decimals = struct.unpack_from(
                    "<11sc4xBB", dbf, offset
                )
                self.fields.append(
                    (name.rstrip(b"\0").decode(), dtype.decode(), width, decimals)
                )
            record_format = "c" + "".join(f"{width}s" for _, _, width, _ in self.fields)
            rows = [
                struct.unpack_from(record_format, dbf, header_size + n * record_size)
                for n in range(n_records)
            ]
        except struct.error:
            return "damaged"
        if not len(shapes) == n_indexed == n_records:
            return "count_mismatch"
        encoding = files["cpg"][0].decode() if files["cpg"] else "latin-1"
        self.records = []
        for record_no, (shape, (deletion_flag, *values)) in enumerate(
            zip(shapes, rows), 1
        ):
            decoded = {
                field[0]: value.decode(encoding).strip(" ")
                for field, value in zip(self.fields, values)
            }
            parsed = {
                name.lower(): _parse_field_value(name, decoded.get(name, ""))
                for name, *_ in FIELDS[self.stem]
            }
            self.records.append(
                {
                    "record_no": record_no,
                    "deleted": deletion_flag == b"*",
                    "shape": shape,
                    **parsed,
                }
            )
        return None

    def _fitness(self):
        if self.prj is None:
            return "no_system"
        if not (self.prj.startswith("GEOGCS") or "Transverse_Mercator" in self.prj):
            return "other_system"
        missing = {name for name, *_ in FIELDS[self.stem]} - {
            name for name, *_ in self.fields
        }
        return "missing_field" if missing else "ok"

    @property
    def live(self):
        return [record for record in self.records or [] if not record["deleted"]]

    def in_degrees(self):
        """Return non-deleted records that have a shape, adding the shape in longitude/latitude as ``converted``."""
        reproject = list
        if not self.prj.startswith("GEOGCS"):
            crs = {
                name.lower(): float(value)
                for name, value in re.findall(r'PARAMETER\["(\w+)",(.*?)\]', self.prj)
            }
            spheroid = re.search(r'SPHEROID\[".*?",(.*?),(.*?)\]', self.prj).groups()
            crs["semi_major"], crs["inverse_flattening"] = map(float, spheroid)
            reproject = plane.transverse_mercator_inverse(crs)
        return [
            record | {"converted": record["shape"].mapped(reproject)}
            for record in self.live
            if record["shape"]
        ]


def read_layers(zone):
    """Read the building and parcel layers from a mapping of path to content."""
    grouped = defaultdict(lambda: defaultdict(list))
    for path, content in zone.items():
        stem, extension = split_name(path)
        if stem in FIELDS:
            grouped[path.rpartition("/")[0], stem][extension].append(content)
    return {key: Layer(*key, files) for key, files in grouped.items()}


def write_zone(folder, zone):
    for path, content in zone.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
