"""Edge-case rows for every table. All data is synthetic, including the deliberately corrupted files.

Most shapes lie on a small lattice, so shared edges, touching corners and duplicate geometries are common.
"""

from __future__ import annotations

import math
import random
import struct
from datetime import UTC, date, datetime, timedelta
from itertools import count

from tests.support import files
from tests.support.plane import box, closed_ring, multipolygon, polygon

EAST, NORTH = 470_000, 5_900_000
DAYS = ("20240201", "20240501", "20240801")
NOON = datetime(2024, 8, 1, 12, tzinfo=UTC)
DISTRICTS = (
    "007",
    "7",
    "A/B: c=5%",
    " Padded ",
    "padded",
    "Müller",
    "Mu\u0308ller",
    "_hidden",
    "..",
    "{a,b}*",
)
DATES = (
    "20240229",
    "2023-12-31",
    "2023-02-29",
    "2024-0101",
    " 20240101",
    "00000101",
    None,
)
TYPES = ("Wohnhaus", "wohnhaus", "Garage", "Garage ", "", None)

BOW_TIE = polygon(closed_ring((0, 0), (4, 4), (4, 0), (0, 4)))
INVALID_GEOMETRIES = {
    "missing": [None],
    "not_polygon": [
        struct.pack("<BIdd", 1, 1, 2.0, 3.0),
        struct.pack(">BII", 0, 1003, 0),
    ],
    "undecodable": [
        b"",
        b"\x07junk junk",
        polygon(box(0, 0, 1, 1))[:-3],
        polygon(box(0, 0, 1, 1)) + b"\0",
    ],
    "empty": [polygon(), multipolygon(), multipolygon([box(0, 0, 1, 1)], [])],
    "bad_ring": [
        polygon(box(0, 0, 1, 1)[:-1]),
        polygon(closed_ring((0, 0), (1, 1))),
        polygon(box(0, 0, 9, 9), []),
        polygon(closed_ring((0, 0), (1, 0), (math.nan, 1))),
    ],
}


def random_lattice_shape(rng, reach, size):
    """Return a random valid shape with integer coordinates, as a list of polygons."""
    w, h = rng.randint(3, size), rng.randint(3, size)
    shape = rng.choice(
        [
            [[box(0, 0, w, h)]],
            [[box(0, 0, 1, 1)]],
            [[closed_ring((0, 0), (w, rng.randint(0, 1)), (rng.randint(0, w), h))]],
            [
                [
                    closed_ring(
                        (0, 0),
                        (w, 0),
                        (w, h),
                        (w - 1, h),
                        (w - 1, 1),
                        (1, 1),
                        (1, h),
                        (0, h),
                    )
                ]
            ],
            [[closed_ring((0, 0), (1, 0), (1, 0), (w, 0), (w, 1), (1, 1), (0, h))]],
            [[box(0, 0, w, h), box(1, 1, w - 1, h - 1)]],
            [[box(0, 0, w, h), closed_ring((0, 1), (2, 1), (1, 2))]],
            [[box(0, 0, 1, 1)], [box(1, 1, w, h)]],
            [[box(0, 0, 1, h)], [box(2, 0, w, h)]],
        ]
    )
    x = rng.randint(0, reach)
    y = rng.randint(0, reach)
    return [
        [[(x + u, y + v) for u, v in ring][:: rng.choice((1, -1))] for ring in rings]
        for rings in shape
    ]


def to_map_coordinates(ring, scale=1):
    return [(EAST + scale * x, NORTH + scale * y) for x, y in ring]


def _to_wkb(rng, shape, scale=1):
    polygons = [[to_map_coordinates(ring, scale) for ring in rings] for rings in shape]
    byte_order = rng.choice("<<>")
    return (
        polygon(*polygons[0], order=byte_order)
        if len(shape) == 1
        else multipolygon(*polygons, order=byte_order)
    )


def _make_circle(radius, n_vertices):
    angles = (2 * math.pi * n / n_vertices for n in range(n_vertices))
    return closed_ring(
        *(
            (
                round(radius * math.cos(a) * 64) / 64,
                round(radius * math.sin(a) * 64) / 64,
            )
            for a in angles
        )
    )


def _make_features(rng, size, scale, make_attributes):
    ids = count(1)

    def make_feature(geometry, dataset, day=DAYS[-1], **overrides):
        feature_id = next(ids)
        row = {
            "feature_id": feature_id,
            "day": day,
            "dataset": f"made-up/{dataset}",
            "oid": rng.choice(
                [f"X{feature_id}"] * 6 + [f"X{rng.randint(1, 20)}", "X1", None, " "]
            ),
            "aktualit": rng.choice(DATES),
            "lagebeztxt": rng.choice(["Weg 1", "", None]),
            "srid": rng.choice([25832] * 12 + [32632, 1234, None]),
            "geometry": geometry,
            "received_at": NOON
            + timedelta(hours=12 * rng.choice([-1, 0, 1, 58, 59, 60])),
        }
        return row | make_attributes() | overrides

    rows = [
        make_feature(
            _to_wkb(rng, random_lattice_shape(rng, 24, size), scale), "lattice", day
        )
        for day in DAYS
        for _ in range(45)
    ]
    rows += [
        make_feature(
            _to_wkb(rng, random_lattice_shape(rng, 24, size), scale), "next door"
        )
        for _ in range(15)
    ]
    rows += [
        make_feature(row["geometry"], "lattice", row["day"])
        for row in rows[:135:9]
        for _ in range(3)
    ]
    rows += [
        make_feature(geometry, "lattice")
        for geometries in INVALID_GEOMETRIES.values()
        for geometry in geometries
    ]
    rows += [
        make_feature(BOW_TIE, "lattice"),
        make_feature(_to_wkb(rng, [[box(0, 0, 5, 5)]]), f"alone {size}", srid=25832),
    ]
    outliers = [[[box(-w, -w, w, w)]] for w in (2**-9, 2**-4, 0.5, 40, 700, 9000)]
    outliers += [
        [[box(offset, offset, offset + 6, offset + 4)]]
        for offset in (90, 400, 5000, -70_000)
    ]
    outliers += [[[_make_circle(30 * size, 200), _make_circle(20, 40)]]]
    return rows + [
        make_feature(_to_wkb(rng, shape), "extremes", srid=25832) for shape in outliers
    ]


def _make_prepared_records(rng):
    footprints = [
        polygon(box(7.6, 47.47, 7.6001, 47.4701)),
        polygon(box(-1e-05, 0, 8, 0.5), box(1, 0.1, 2, 0.2)),
    ]
    footprints += [
        multipolygon([box(7, 47, 7.5, 47.5)]),
        multipolygon([box(7, 47, 7.5, 47.5)], [box(8, 47, 9, 48)]),
    ]
    rows = [
        {
            "building_identifier": rng.choice(
                [f"B{rng.randint(1, 40)}"] * 5 + ["B1", "B1 ", "b1", "", None]
            ),
            "parcel_identifier": rng.choice(
                [f"P{rng.randint(1, 25)}FL"] * 5 + ["P1FL", None]
            ),
            "geometry": rng.choice(footprints),
            "building_area": rng.choice([None, 0.0, 8.0, 8.0, 16.0, 120.5]),
            "num_floors": rng.choice([None, -1, 0, 2, 99]),
            "on_parcel": rng.choice([None, "P1", "P2"]),
            "parcel_area": rng.choice([None, 0.0, -5.0, 400.0, 1000.25]),
            "location_text": rng.choice(
                [None, "", ' a "b"\\\t\r\n\u2028 ', "\U0001f3e0 " * 30]
            ),
            "cadastral_identifier": rng.choice([None, "0012"]),
            "district": rng.choice(DISTRICTS),
            "municipal": rng.choice([None, "Stadt", "stadt"]),
            "building_date": rng.choice([None, date(2020, 2, 29), date(1900, 1, 1)]),
            "type": rng.choice(TYPES),
            "day": rng.choice(DAYS),
        }
        for _ in range(240)
    ]
    rows += [
        rows[0] | {"district": "No areas", "building_area": None, "type": building_type}
        for building_type in TYPES
    ]
    rows += [
        rows[1] | {"district": "Tied", "building_area": 0.0, "type": building_type}
        for building_type in TYPES
    ]
    rows += [
        rows[2]
        | {"day": DAYS[-1], "parcel_identifier": "Long", "location_text": "x" * 40_000}
    ]
    return rows + rows[:30]


def _make_stored_buildings():
    surrounding_shape = multipolygon(
        [box(7.5, 47.4, 7.7, 47.5), box(7.55, 47.45, 7.65, 47.49)]
    )
    shapes = [
        None,
        surrounding_shape,
        multipolygon([closed_ring((7.57, 47.48), (7.585, 47.495), (7.57, 47.495))]),
    ]
    bboxes = [
        (7.5, 47.4, 7.7, 47.5),
        (7.57, 47.45, 7.58, 47.46),
        (7.58, 47.46, 7.59, 47.47),
    ]
    bboxes += [(1, 86, 2, 87), (-1, -1, 1, 1)]
    shapes += [multipolygon([box(*bbox)]) for bbox in bboxes]
    return [
        {
            "identifier": f"B{n * 7}",
            "geometry": shape,
            "area": [None, 4.0][n % 2],
            "on_parcel": [None, "P1"][n % 2],
        }
        | {
            "type": TYPES[n % len(TYPES)],
            "num_floors": n,
            "synced_at": datetime(2023, 3, 26, 2, 30),
        }
        for n, shape in enumerate(shapes)
    ]


def make_dataset_files(district="Überall", **options):
    """Build small building and parcel layers with holes, islands, deleted records, null shapes and malformed values."""

    def make_shell(*bbox):
        return to_map_coordinates(box(*bbox))[::-1]

    def make_hole(*bbox):
        return to_map_coordinates(box(*bbox))

    nested = [
        make_hole(44, 44, 46, 46),
        make_hole(30, 30, 60, 60),
        make_shell(0, 0, 90, 90),
        make_shell(40, 40, 50, 50),
    ]
    parcels = [
        {
            "rings": nested,
            "OID": "P1",
            "GEMARKUNG": district,
            "FLAECHE": "7296.5",
            "FLSTKENNZ": "007",
            "AKTUALIT": "?",
        },
        {
            "rings": [make_shell(0, 0, 20, 20)],
            "OID": " P2",
            "GEMARKUNG": district,
            "FLAECHE": "************",
        },
        {"rings": [make_shell(100, 0, 120, 20)], "OID": "P3"},
        {
            "rings": [make_shell(0, 0, 200, 200)],
            "OID": "P4",
            "GEMARKUNG": district,
            "deleted": True,
        },
        {"OID": "P5", "GEMARKUNG": district},
    ]
    building = {
        "rings": [make_shell(2, 2, 9, 9)],
        "OID": "B1",
        "FUNKTION": "Büro",
        "ANZAHLGS": "3.00",
        "AKTUALIT": "20240229",
    }
    buildings = [building, building | {"deleted": True}, building, {"OID": "B2"}]
    for n, bbox in enumerate(
        [(31, 31, 35, 35), (41, 41, 43, 43), (85, 5, 95, 9), (101, 1, 105, 5)], 3
    ):
        buildings.append(
            {
                "rings": [make_shell(*bbox)],
                "OID": f"B{n}",
                "ANZAHLGS": "2.5",
                "AKTUALIT": "20230229",
            }
        )
    building_files = files.make_layer_files(files.BUILDINGS, buildings, **options)
    return building_files | files.make_layer_files(files.PARCELS, parcels, **options)


def make_raw_zone():
    """Return a mapping of path to content with several valid dataset variants and one dataset per failure mode."""
    valid = make_dataset_files()
    empty = files.make_layer_files(files.PARCELS, [])
    shp = valid["Flurstueck.shp"]
    conic_wkt = files.projected_wkt(
        "Lambert_Conformal_Conic", Standard_Parallel_1=48.0, Standard_Parallel_2=54.0
    )
    datasets = {
        "sound": valid
        | {
            "FlurstueckAlt.shp": b"",
            "Flurstueck.shp.xml": b"",
            ".shp": b"",
            "Flurstueck": b"",
        },
        "deep/er/sound": make_dataset_files(encoding=None, with_heights=True),
        "_odd: name%20": {
            name[:-3] + name[-3:].upper(): content for name, content in valid.items()
        },
        "no records": valid | empty,
        "one layer": empty,
        "two indexes": valid | {"Flurstueck.SHX": valid["Flurstueck.shx"]},
        "cut off": valid
        | {
            "Flurstueck.shp": shp[:-9],
            "GebaeudeBauwerk.dbf": valid["GebaeudeBauwerk.dbf"][:-9],
        },
        "empty file": valid | {"Flurstueck.shx": b""},
        "bad record": valid
        | {"Flurstueck.shp": shp[:148] + struct.pack("<i", 9999) + shp[152:]},
        "uneven": valid | {"Flurstueck.dbf": empty["Flurstueck.dbf"]},
        "no system": make_dataset_files(prj=None),
        "conic": make_dataset_files(prj=conic_wkt),
        "few fields": make_dataset_files(
            fields=[("OID", "C", 9), ("funktion", "C", 9)]
        ),
    }
    return {
        f"day={DAYS[-1]}/{folder}/{name}": dataset[name]
        for folder, dataset in datasets.items()
        for name in dataset
    }


def make_download(name, members, hour=0, status=200, day=DAYS[-1]):
    content = (
        members
        if members is None or isinstance(members, bytes)
        else files.archive(members)
    )
    url = f"https://made-up.example/{name}"
    fetched_at = NOON + timedelta(hours=hour)
    return {
        "url": url,
        "day": day,
        "fetched_at": fetched_at,
        "http_status": status,
        "content": content,
    }


def _make_downloads():
    def make_members(folder, **options):
        return [
            (f"{folder}/{name}", content)
            for name, content in make_dataset_files(**options).items()
        ]

    duplicate_members = [
        ("twice/", b""),
        ("twice/Flurstueck.txt", b"first"),
        ("twice/./Flurstueck.txt", b"second"),
        ("a.txt", b""),
    ]
    corrupt_zip = files.archive(
        [("twice/Flurstueck.txt", b"checksum"), ("twice/Flurstueck.qix", b"")]
    )
    corrupt_zip = corrupt_zip.replace(b"checksum", b"mismatch")
    return [
        *[make_download("a", make_members("made up", district="Alt"))] * 2,
        make_download("a", make_members("made up", district="Neu"), hour=1),
        make_download("b", make_members("../../größer") + make_members("/absolute//x")),
        make_download("c", duplicate_members),
        make_download("bb", [("twice/Flurstueck.txt", b"smaller url")]),
        make_download("d", corrupt_zip, hour=5),
        make_download("e", []),
        make_download("f", b"<html>Error</html>"),
        make_download("g", files.archive(duplicate_members)[:-30]),
        make_download("h", None),
        make_download("i", None, status=None),
        make_download("j", make_members("never"), status=503),
        make_download("j", make_members("made up"), day=DAYS[0]),
    ]


def make_tables():
    """Return synthetic rows keyed by table name."""
    rng = random.Random(1)

    def make_building_attributes():
        return {
            "funktion": rng.choice(TYPES),
            "anzahlgs": rng.choice([None, -1, 0, 1, 2, 5, 99]),
        }

    def make_parcel_attributes():
        district = rng.choice([*DISTRICTS[3:7], "007", "007", " ", None])
        return {"gemarkung": district, "flaeche": rng.choice([None, 0.0, 16.5])}

    return {
        "building_features": _make_features(rng, 4, 4, make_building_attributes),
        "parcel_features": _make_features(rng, 12, 4, make_parcel_attributes),
        "prepared_records": _make_prepared_records(rng),
        "stored_buildings": _make_stored_buildings(),
        "stored_parcels": [
            {"identifier": key, "synced_at": datetime(2023, 1, 1)}
            for key in ("P1FL", "P1FL ", "P99FL")
        ],
        "raw_files": [
            {
                "path": path,
                "content": content,
                "modified_at": NOON + timedelta(days=rng.randint(0, 90)),
            }
            for path, content in make_raw_zone().items()
        ],
        "archive_downloads": _make_downloads(),
        "coordinate_systems": [],
        "survey_buildings": _make_features(rng, 4, 4, make_building_attributes),
        "survey_parcels": _make_features(rng, 12, 4, make_parcel_attributes),
        "legacy_files": [],
    }
