"""Tests for the prepare jobs, single-layer jobs and end-to-end refresh."""

from functools import partial
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import udf

from groundplan.operators import layers as layer_steps
from groundplan.plans import refresh
from groundplan.plans.failures import FailedInputsError
from groundplan.plans.prepare import layers, snapshots
from groundplan.sinks.prepared_store import PreparedStore
from groundplan.sources.tables import read_features, read_table
from tests.support import files, made_up, plane
from tests.support.tables import (
    DataFolder,
    assert_rows,
    features,
    frame,
    group_rows,
    collect_rows,
)
from tests.test_projection import PROJECTION_CASES

BOUNDS_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")


def parcel_attributes(parcel):
    return {
        "location_text": parcel["lagebeztxt"],
        "cadastral_identifier": parcel["flstkennz"],
        "district": parcel["gemarkung"],
        "municipal": parcel["gemeinde"],
    }


def expected_matches(buildings, parcels):
    return [
        {
            "building_feature_id": b.get("feature_id"),
            "parcel_feature_id": p.get("feature_id"),
            "day": b.get("day"),
            "building_identifier": b["oid"],
            "building_area": b["shape"].area,
            "num_floors": b["anzahlgs"],
            "type": b["funktion"],
            "building_date": b["aktualit"],
            "parcel_identifier": p["oid"],
            "on_parcel": p["idflurst"],
            "parcel_area": p["flaeche"],
            **parcel_attributes(p),
            **dict(zip(BOUNDS_COLUMNS, b["converted"].box)),
        }
        for b, p in product(buildings, parcels)
        if plane.within(b["converted"], p["converted"])
    ]


def filter_has_district(rows):
    return [row for row in rows if (row["district"] or "").strip(" ")]


def expected_prepared_records(raw_files):
    raw_layers = files.read_layers(
        {
            path: content
            for path, content in raw_files.items()
            if path.startswith("day=20240801/")
        }
    )
    valid_layers = {
        key: layer.in_degrees()
        for key, layer in raw_layers.items()
        if layer.status == "ok"
    }
    folders = {
        folder
        for folder, _ in valid_layers
        if all((folder, stem) in valid_layers for stem in files.FIELDS)
    }
    return filter_has_district(
        row
        for f in folders
        for row in expected_matches(
            valid_layers[f, files.BUILDINGS], valid_layers[f, files.PARCELS]
        )
    )


def test_prepare_snapshot(spark, data):
    expected = expected_prepared_records(
        {row["path"]: row["content"] for row in data.rows["raw_files"]}
    )
    assert_rows(
        snapshots.run_prepare_snapshot(spark, data.path).drop("geometry"),
        expected,
        tolerance=1e-9,
    )


def test_many_small_districts_use_few_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    parcels, buildings = [], []
    for n, district in enumerate(["", *(f"District {n}" for n in range(40))]):
        x = 500_000 + 20 * n
        parcels += [
            {"rings": [plane.box(x, 0, x + 20, 20)[::-1]], "GEMARKUNG": district}
        ]
        buildings += [
            {"rings": [plane.box(x + 5, 5, x + 9, 9)[::-1]], "OID": oid}
            for oid in ("B", "B", "")
        ]
    layer_files = files.make_layer_files(
        files.BUILDINGS, buildings
    ) | files.make_layer_files(files.PARCELS, parcels)
    raw_files = {
        f"day=20240801/town/{name}": content for name, content in layer_files.items()
    }
    folder = DataFolder(
        tmp_path,
        {
            "raw_files": [
                {"path": path, "content": raw_files[path]} for path in raw_files
            ]
        },
    )

    records = snapshots.run_prepare_snapshot(spark, folder.path)
    assert_rows(
        records.drop("geometry"), expected_prepared_records(raw_files), tolerance=1e-9
    )
    assert records.count() == 120 and records.rdd.getNumPartitions() <= 8


def test_prepare_from_folder_reports_skipped_inputs(spark, tmp_path):
    files.write_zone(tmp_path / "raw", made_up.make_raw_zone())
    args = (spark, f"{tmp_path}/raw", f"{tmp_path}/prepared", "20240801")
    prepared = snapshots.prepare_snapshot(*args)
    expected = expected_prepared_records(made_up.make_raw_zone())
    assert prepared.n_without_district == 3
    skipped = {
        row["folder"].partition("/")[2]: row["building_status"]
        for row in collect_rows(prepared.failures)
    }
    assert len(skipped) == 9 and (skipped["one layer"], skipped["conic"]) == (
        "missing_layer",
        "other_system",
    )
    with pytest.raises(FailedInputsError):
        snapshots.prepare_snapshot(*args, strict=True)
    assert_rows(
        PreparedStore(spark, f"{tmp_path}/prepared").read().drop("geometry", "day"),
        expected,
    )


def make_dataset_at(prj, x, y):
    """Build layer files for a parcel around (x, y) and a tiny building with a corner there, between off-parcel records."""
    unit = 1e-7 if prj.startswith("GEOGCS") else 0.01
    footprints = [
        [plane.box(x + n * unit, y, x + (n + 1) * unit, y + unit)[::-1]]
        for n in (900, 0, 990, 999)
    ]
    parcel = {
        "rings": [
            plane.box(x - 99 * unit, y - 99 * unit, x + 99 * unit, y + 99 * unit)[::-1]
        ],
        "GEMARKUNG": "Here",
    }
    buildings = files.make_layer_files(
        files.BUILDINGS,
        [{"rings": rings, "OID": f"B{n}"} for n, rings in enumerate(footprints)],
        prj,
    )
    return files.simulate_in_place_edit(
        buildings, files.BUILDINGS
    ) | files.make_layer_files(files.PARCELS, [parcel], prj)


@pytest.mark.parametrize("as_table", [False, True])
def test_prepare_reprojects_edited_layers_from_any_supported_crs(
    spark, tmp_path, as_table
):
    datasets = {
        name: make_dataset_at(prj, *point)
        for name, (prj, point, _) in PROJECTION_CASES.items()
    }
    index = (base_dataset := make_dataset_at(files.UTM_32, 500_000, 0))[
        f"{files.PARCELS}.shx"
    ]
    datasets["beyond"] = base_dataset | {
        f"{files.PARCELS}.shx": index[:100] + b"\0\1\0\0" + index[104:]
    }
    datasets["local"] = make_dataset_at(
        'LOCAL_CS["Site",LOCAL_DATUM["Site",0],UNIT["Meter",1.0]]', 0, 0
    )
    raw_files = {
        f"day=20240801/{name}/{file}": dataset[file]
        for name, dataset in datasets.items()
        for file in dataset
    }
    files.write_zone(tmp_path / "raw", raw_files)
    table = frame(
        spark,
        "legacy_files",
        [{"path": path, "content": content} for path, content in raw_files.items()],
    )
    prepared = snapshots.prepare_any_system(
        spark, table if as_table else f"{tmp_path}/raw", f"{tmp_path}/prepared"
    )

    rows = collect_rows(prepared.records)
    assert [row["building_identifier"] for row in rows] == ["B1"] * len(
        PROJECTION_CASES
    )
    corners = np.array([plane.shape_of(row["geometry"]).points[0] for row in rows])
    assert all(
        np.abs(corners - expected).max(axis=1).min() < 1e-6
        for _, _, expected in PROJECTION_CASES.values()
    )
    assert sorted(prepared.failures.collect()) == [
        ("day=20240801/beyond", "ok", "damaged"),
        ("day=20240801/local", "other_system", "other_system"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        snapshots.backfill_prepared_snapshots,
        layers.reproject_layer,
        layers.load_parcel_outlines,
    ],
)
def test_each_geometry_is_reprojected_once(spark, data, tmp_path, monkeypatch, job):
    n_reprojected = spark.sparkContext.accumulator(0)
    original_to_lon_lat = layer_steps.to_lon_lat
    counting_udf = udf(lambda geometry: n_reprojected.add(1) or geometry, "binary")
    monkeypatch.setattr(
        layer_steps,
        "to_lon_lat",
        lambda geometry, crs: original_to_lon_lat(counting_udf(geometry), crs),
    )
    shapes = [plane.polygon(made_up.to_map_coordinates(plane.box(0, 0, 9, 9))), b"junk"]
    table_names = ["building_features"] * (
        job is snapshots.backfill_prepared_snapshots
    ) + ["parcel_features"]
    input_dfs = [
        features(spark, shapes, name, oid="A", gemarkung="Here") for name in table_names
    ]
    job(*input_dfs, read_table(spark, data.path, "coordinate_systems"), str(tmp_path))
    assert n_reprojected.value == len(shapes) * len(input_dfs)


def test_backfill(spark, valid_data, tmp_path):
    buildings, parcels = (
        group_rows(rows, "day", "dataset") for rows in valid_data.in_degrees
    )
    pairs = [
        row
        for key in buildings
        for row in expected_matches(buildings[key], parcels[key])
    ]
    expected = [
        row | {"building_date": files.parse_registry_date(row["building_date"])}
        for row in filter_has_district(pairs)
    ]
    crs_df = read_table(spark, valid_data.path, "coordinate_systems")
    prepared = snapshots.backfill_prepared_snapshots(
        *read_features(spark, valid_data.path), crs_df, str(tmp_path)
    )
    rows = collect_rows(prepared.records)
    for row in rows:
        row |= dict(zip(BOUNDS_COLUMNS, plane.shape_of(row.pop("geometry")).box))
    assert_rows(rows, expected, tolerance=1e-9)
    assert prepared.n_without_district == len(pairs) - len(expected) > 0

    quarantined = [
        row
        | {
            "layer": layer,
            "reason": "unknown_system" if row["shape"] else "bad_geometry",
        }
        for layer, layer_rows in (
            ("building", valid_data.buildings),
            ("parcel", valid_data.parcels),
        )
        for row in layer_rows
        if not row["shape"]
        or row["srid"]
        not in (crs["srid"] for crs in valid_data.rows["coordinate_systems"])
    ]
    assert_rows(
        prepared.failures.select("layer", "feature_id", "geometry", "reason"),
        quarantined,
    )


def test_join_in_source_crs_keeps_buildings_on_parcel_boundary(spark, data, tmp_path):
    def make_rectangle(*bounds):
        return plane.polygon(made_up.to_map_coordinates(plane.box(*bounds)))

    buildings = features(
        spark,
        [make_rectangle(10, 0, 20, 8), make_rectangle(10, 32, 20, 40)],
        "building_features",
    )
    parcels = features(spark, [make_rectangle(0, 0, 50, 40)], gemarkung="A")
    args = (buildings, parcels, read_table(spark, data.path, "coordinate_systems"))
    lon_lat_matches, source_crs_matches = (
        collect_rows(
            snapshots.backfill_prepared_snapshots(*args, str(tmp_path), join_in).records
        )
        for join_in in ("degrees", "source")
    )
    assert (len(lon_lat_matches), len(source_crs_matches)) == (
        1,
        2,
    ) and lon_lat_matches[0] in source_crs_matches


def test_refresh_is_idempotent(spark, data, tmp_path):
    raw_files = {
        path: content
        for path, (content, _) in files.unpack_downloads(
            data.rows["archive_downloads"]
        ).items()
    }
    expected = []
    for (district,), rows in group_rows(
        expected_prepared_records(raw_files), "district"
    ).items():
        areas = {
            land_type: sum(row["building_area"] for row in group)
            for (land_type,), group in group_rows(rows, "type").items()
        }
        dominant_type = min(
            (-area, land_type is None, land_type) for land_type, area in areas.items()
        )[2]
        parcel_areas = [
            row["parcel_area"] for row in rows if row["parcel_area"] is not None
        ]
        identifiers = {row["building_identifier"] for row in rows} - {None}
        expected.append(
            {
                "district": district,
                "n_records": len(rows),
                "n_buildings": len(identifiers),
            }
            | {
                "most_popular_land_type": dominant_type,
                "total_building_area": areas[dominant_type],
            }
            | {
                "area_ratio": (
                    sum(parcel_areas) / sum(areas.values()) if parcel_areas else None
                )
            }
        )
    archives = frame(spark, "archive_downloads", data.rows["archive_downloads"])
    first, second = (
        refresh.refresh_from_archives(archives, str(tmp_path)) for _ in range(2)
    )
    assert_rows(first.report, expected)
    assert_rows(second.report, expected)
    assert [load["n_inserted"] for load in first.loads] == [
        load["n_updated"] for load in second.loads
    ]
    assert spark.table("cadastre.buildings").count() == first.loads[0]["n_rows"] > 0


@pytest.mark.parametrize("n_copies", [0, 2])
def test_refresh_reads_written_snapshot_once(spark, tmp_path, monkeypatch, n_copies):
    n_read = spark.sparkContext.accumulator(0)
    original_read = PreparedStore.read
    counting_udf = udf(lambda district: n_read.add(1) or True, "boolean")
    monkeypatch.setattr(
        PreparedStore,
        "read",
        lambda *args: original_read(*args).filter(counting_udf("district")),
    )
    monkeypatch.setattr(
        refresh,
        "Warehouse",
        partial(refresh.Warehouse, namespace=f"read_once_{n_copies}"),
    )

    downloads = made_up.make_tables()["archive_downloads"] * n_copies
    expected = expected_prepared_records(
        {
            path: content
            for path, (content, _) in files.unpack_downloads(downloads).items()
        }
    )
    result = refresh.refresh_from_archives(
        frame(spark, "archive_downloads", downloads), str(tmp_path)
    )
    assert sum(row["n_records"] for row in collect_rows(result.report)) == len(expected)
    for load in result.loads:
        assert load["n_rows"] == len(
            {row[f"{load['entity']}_identifier"] for row in expected} - {None}
        )
    assert n_read.value == len(expected)


def test_measure_footprints(spark, data):
    expected = []
    for row in data.buildings:
        measures = dict.fromkeys(
            ["area", "perimeter", "centroid_x", "centroid_y", "n_polygons", "n_holes"]
        )
        if shape := row["shape"]:
            moments = (
                sum(
                    (a[n] + b[n]) * plane.orientation((0, 0), a, b)
                    for a, b in shape.edges
                )
                for n in (0, 1)
            )
            centroid = (
                moment / 6 / shape.exact_area if shape.exact_area else None
                for moment in moments
            )
            counts = len(shape.polygons), len(shape.rings) - len(shape.polygons)
            measures = dict(
                zip(measures, (shape.area, shape.perimeter, *centroid, *counts))
            )
        expected.append(row | measures)
    assert_rows(
        layers.run_measure_footprints(spark, data.path), expected, tolerance=1e-10
    )


def test_reproject_parcels(spark, data):
    expected = [
        {
            "feature_id": parcel["feature_id"],
            "polygon_no": i,
            "ring_no": j,
            "point_no": k,
            "lon": lon,
            "lat": lat,
        }
        | {"source": (parcel["srid"], parcel["shape"].polygons[i][j][k])}
        for parcel in sorted(data.in_degrees[1], key=lambda row: row["feature_id"])
        for i, rings in enumerate(parcel["converted"].polygons)
        for j, ring in enumerate(rings)
        for k, (lon, lat) in enumerate(ring)
    ]
    rows = sorted(
        collect_rows(layers.run_reproject_parcels(spark, data.path)),
        key=lambda row: list(row.values()),
    )
    assert_rows(rows, expected, ordered=True, tolerance=1e-12)
    results = sorted(
        (point["source"], row["lon"], row["lat"]) for point, row in zip(expected, rows)
    )
    assert all(
        previous == current
        for previous, current in pairwise(results)
        if previous[0] == current[0]
    )


def test_load_parcel_outlines(spark, data):
    parcels_by_oid = group_rows(
        (row for row in data.in_degrees[1] if row["oid"] is not None), "oid"
    )
    latest = {
        oid: max(rows, key=lambda row: (row["day"], row["feature_id"]))
        for (oid,), rows in parcels_by_oid.items()
    }
    rows = collect_rows(layers.run_load_parcel_outlines(spark, data.path))
    for row in rows:
        assert row["geometry"][:5] == plane.multipolygon()[:5]
        points = plane.shape_of(row.pop("geometry")).points
        np.testing.assert_allclose(
            points, latest[row["identifier"]]["converted"].points, rtol=0, atol=1e-12
        )
    expected = [
        {
            "identifier": oid,
            "source_day": p["day"],
            "area": p["flaeche"],
            "n_polygons": len(p["shape"].polygons),
        }
        | parcel_attributes(p)
        | dict(zip(BOUNDS_COLUMNS, p["converted"].box))
        for oid, p in latest.items()
    ]
    assert_rows(rows, expected)


def test_conform_building_layer(spark, data):
    known_srids = {row["srid"] for row in data.rows["coordinate_systems"]}
    expected = []
    for row in data.buildings:
        error_flags = {
            "no_identifier": not (row["oid"] or "").strip(" "),
            "bad_geometry": not row["shape"],
            "unknown_system": row["srid"] not in known_srids,
        }
        status = next(filter(error_flags.get, error_flags), "accepted")
        parsed_date = files.parse_registry_date(row["aktualit"])
        expected.append(
            row
            | {
                "status": status,
                "identifier": row["oid"],
                "type": row["funktion"],
                "num_floors": row["anzahlgs"],
            }
            | {
                "building_date": parsed_date,
                "bad_date": row["aktualit"] is not None and parsed_date is None,
            }
            | {
                "geometry": (
                    plane.multipolygon(*row["shape"].polygons)
                    if status == "accepted"
                    else None
                )
            }
        )
    assert_rows(layers.run_conform_building_layer(spark, data.path), expected)
