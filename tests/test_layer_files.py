"""Tests for reading shapefiles from a table of files and from a directory."""

from collections import Counter

import pytest

from groundplan.plans.ingest import layer_files
from groundplan.sources import raw_zone
from groundplan.sources.raw_zone import raw_files
from groundplan.sources.shapefiles import IS_READABLE, validate_layers, read_records
from groundplan.sources.tables import read_table
from tests.support import files, made_up, plane
from tests.support.tables import assert_rows, frame, collect_rows


@pytest.fixture(scope="module")
def layers(data):
    return list(
        files.read_layers(
            {row["path"]: row["content"] for row in data.rows["raw_files"]}
        ).values()
    )


@pytest.fixture(scope="module")
def raw_dir(data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    files.write_zone(
        folder, {row["path"]: row["content"] for row in data.rows["raw_files"]}
    )
    return str(folder)


@pytest.fixture(params=["table", "folder"])
def raw(request, spark, data, raw_dir):
    return (
        raw_dir
        if request.param == "folder"
        else read_table(spark, data.path, "raw_files")
    )


def expected_geometry_columns(shape):
    if shape is None:
        return dict.fromkeys(
            expected_geometry_columns(plane.Shape([[plane.box(0, 0, 1, 1)]]))
        )
    return {
        "geometry": (
            plane.multipolygon(*shape.polygons)
            if len(shape.polygons) > 1
            else plane.polygon(*shape.rings)
        ),
        "n_polygons": len(shape.polygons),
        "n_holes": len(shape.rings) - len(shape.polygons),
        "n_points": len(shape.points),
        "area": shape.area,
        "largest_area": max(plane.Shape([rings]).area for rings in shape.polygons),
        "min_x": shape.box[0],
        "min_y": shape.box[1],
    }


def expected_records(layers, stem):
    matching_layers = (layer for layer in layers if layer.stem == stem)
    return [
        {"folder": layer.folder} | record | expected_geometry_columns(record["shape"])
        for layer in matching_layers
        for record in layer.live
    ]


def test_scan_buildings(spark, data, layers):
    assert_rows(
        layer_files.run_scan_building_shapefiles(spark, data.path),
        expected_records(layers, files.BUILDINGS),
    )


def test_scan_parcels(spark, data, layers):
    assert_rows(
        layer_files.run_scan_parcel_shapefiles(spark, data.path),
        expected_records(layers, files.PARCELS),
    )


def test_block_size_does_not_affect_records(spark, raw, layers):
    zone = raw_files(spark, raw)
    readable_df = validate_layers(zone, [files.PARCELS], records_per_block=2).filter(
        IS_READABLE
    )
    assert_rows(
        read_records(zone, readable_df, [files.PARCELS]).drop("stem"),
        expected_records(layers, files.PARCELS),
    )


def test_audit(spark, raw, layers):
    expected = []
    for layer in layers:
        counts = {
            "n_records": len(layer.records or []),
            "n_deleted": len(layer.records or []) - len(layer.live),
            "n_null_shapes": sum(record["shape"] is None for record in layer.live),
        }
        expected.append(
            vars(layer) | (dict.fromkeys(counts) if layer.records is None else counts)
        )
    assert len({layer.status for layer in layers}) == 7
    assert_rows(layer_files.audit_layer_files(spark, raw), expected)


def test_discovers_datasets_in_directory(spark, data, raw_dir):
    assert_rows(
        layer_files.discover_datasets(spark, raw_dir),
        data.stated_by("plans/ingest/datasets.sql"),
    )


def test_schema_drift(spark, data, layers):
    readable_layers = [layer for layer in layers if layer.records is not None]
    field_counts = Counter(
        (layer.stem, *field) for layer in readable_layers for field in set(layer.fields)
    )
    expected = [
        dict(zip(("stem", "field", "field_type", "width", "decimals"), key))
        | {
            "n_layers": n_layers,
            "share": n_layers / sum(layer.stem == key[0] for layer in readable_layers),
        }
        | {"standard": key[1] in (name for name, *_ in files.FIELDS[key[0]])}
        for key, n_layers in field_counts.items()
    ]
    assert_rows(layer_files.run_layer_schema_drift(spark, data.path), expected)


def test_reproject_any_system_preserves_all_records(spark, data, layers):
    result = collect_rows(layer_files.run_reproject_any_system(spark, data.path))
    rows_by_key = {
        (row["folder"], row["stem"], row["record_no"]): row for row in result
    }
    assert len(rows_by_key) == sum(len(layer.live) for layer in layers)
    for layer in layers:
        for record in layer.live:
            row = rows_by_key[layer.folder, layer.stem, record["record_no"]]
            assert row["status"] == (
                "no_system"
                if not layer.prj
                else "converted" if record["shape"] else "no_shape"
            )
        for record in layer.in_degrees() if layer.status == "ok" else []:
            reprojected = plane.shape_of(
                rows_by_key[layer.folder, layer.stem, record["record_no"]]["geometry"]
            )
            assert reprojected.box == pytest.approx(record["converted"].box, abs=1e-11)
    assert "lambert_conformal_conic" in {
        row["method"] for row in rows_by_key.values() if row["geometry"]
    }


def test_reads_hand_encoded_shapefile(spark, tmp_path):
    zero, two = "0000000000000000", "0000000000000040"
    header = (
        "0000270a"
        + "00" * 20
        + "{:08x}"
        + "e8030000"
        + "05000000"
        + zero * 2
        + two * 2
        + zero * 4
    )
    triangle = zero + zero + zero + two + two + zero + zero + zero
    record = (
        "00000001"
        + "00000038"
        + "05000000"
        + zero * 2
        + two * 2
        + "01000000"
        + "04000000"
        + "00000000"
        + triangle
    )
    dbf_field = "4f4944" + "00" * 8 + "43" + "00" * 4 + "03" + "00" * 15
    dbf = (
        "03180801"
        + "01000000"
        + "4100"
        + "0400"
        + "00" * 20
        + dbf_field
        + "0d"
        + "20803720"
    )
    contents = {
        "shp": header.format(110) + record,
        "shx": header.format(54) + "0000003200000038",
        "dbf": dbf,
    }
    rows = [
        {"path": f"x/Flurstueck.{ext}", "content": bytes.fromhex(hex_text)}
        for ext, hex_text in contents.items()
    ]
    raw_df = frame(
        spark,
        "raw_files",
        [*rows, {"path": "x/Flurstueck.cpg", "content": b"ANSI 1252\r\n"}],
    )
    (parcel,) = collect_rows(
        layer_files.scan_shapefiles(spark, raw_df, files.PARCELS, str(tmp_path))
    )
    assert (parcel["oid"], parcel["geometry"]) == (
        "€7",
        plane.polygon(plane.closed_ring((0, 0), (0, 2), (2, 0))),
    )


def test_unreadable_layers_are_reported(spark, tmp_path):
    files.write_zone(tmp_path / "raw", made_up.make_raw_zone())
    layer_files.scan_shapefiles(
        spark, f"{tmp_path}/raw", files.BUILDINGS, f"{tmp_path}/report"
    )
    expected = {
        "folder": "day=20240801/cut off",
        "stem": files.BUILDINGS,
        "status": "damaged",
    }
    assert_rows(spark.read.parquet(f"{tmp_path}/report/commit=*"), [expected])


def test_large_directory_listing_is_parallelized(spark, tmp_path, monkeypatch):
    dataset_files = {
        f"day=20240801/land/town {i}/Flurstueck.shp": b"" for i in range(2000)
    }
    files.write_zone(tmp_path, dataset_files | {"_ledger/hidden": b""})
    original_materialize = raw_zone.materialize_counting
    level_results = []
    monkeypatch.setattr(
        raw_zone,
        "materialize_counting",
        lambda *args: level_results.append(original_materialize(*args))
        or level_results[-1],
    )
    assert {
        row.path for row in raw_zone.list_files(spark, str(tmp_path)).collect()
    } == set(dataset_files)
    assert (
        level_results[-1][0].selectExpr("spark_partition_id()").distinct().count() == 4
    )
