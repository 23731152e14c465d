"""Tests for coordinate reprojection against worked examples from Snyder (1987) and EPSG Guidance Note 7-2."""

import pytest
from pyspark.sql.functions import col

from groundplan.functions.projection import to_lon_lat
from groundplan.functions.systems import resolve_datum_shift, with_parsed_crs
from tests.support import plane
from tests.support.files import UTM_32, geographic_wkt, projected_wkt

CLARKE = geographic_wkt(spheroid="6378206.4,294.9786982")
AIRY = geographic_wkt(spheroid="6377563.396,299.3249646")
US_FOOT = 1200 / 3937


def degrees(whole_degrees, minutes, seconds=0.0):
    return whole_degrees + minutes / 60 + seconds / 3600


# Each case is (CRS WKT, source point, expected WGS 84 longitude and latitude).
PROJECTION_CASES = {
    "UTM on the central meridian": (UTM_32, (500_000, 5_880_000), (9, 53.069483145)),
    "transverse Mercator with an origin": (
        projected_wkt(
            "Transverse_Mercator",
            AIRY,
            latitude_of_origin=49,
            central_meridian=-2,
            scale_factor=0.9996012717,
            false_easting=400_000,
            false_northing=-100_000,
        ),
        (577_274.99, 69_740.50),
        (0.5, 50.5),
    ),
    "conic with two parallels, in feet": (
        projected_wkt(
            "Lambert_Conformal_Conic_2SP",
            CLARKE,
            US_FOOT,
            Latitude_Of_Origin=degrees(27, 50),
            Central_Meridian=-99,
            Standard_Parallel_1=degrees(28, 23),
            Standard_Parallel_2=degrees(30, 17),
            False_Easting=2_000_000,
        ),
        (2_963_503.91, 254_759.80),
        (-96, 28.5),
    ),
    "conic with one parallel": (
        projected_wkt(
            "Lambert_Conformal_Conic_1SP",
            CLARKE,
            latitude_of_origin=18,
            central_meridian=-77,
            false_easting=250_000,
            false_northing=150_000,
        ),
        (255_966.58, 142_493.51),
        (-degrees(76, 56, 37.26), degrees(17, 55, 55.80)),
    ),
    "Albers": (
        projected_wkt(
            "Albers",
            CLARKE,
            Standard_Parallel_1=29.5,
            Standard_Parallel_2=45.5,
            Latitude_Of_Origin=23,
            Central_Meridian=-96,
        ),
        (1_885_472.73, 1_535_925.00),
        (-75, 35),
    ),
    "azimuthal equal area": (
        projected_wkt(
            "Lambert_Azimuthal_Equal_Area",
            latitude_of_center=52,
            longitude_of_center=10,
            false_easting=4_321_000,
            false_northing=3_210_000,
        ),
        (3_962_799.45, 2_999_718.85),
        (5, 50),
    ),
    "Mercator": (
        projected_wkt(
            "Mercator",
            geographic_wkt(spheroid="6378245,298.3"),
            Standard_Parallel_1=42,
            Central_Meridian=51,
        ),
        (165_704.29, 5_171_848.07),
        (53, 53),
    ),
    "web Mercator": (
        projected_wkt("Mercator_Auxiliary_Sphere").replace(",", ",\n  "),
        (-11_169_055.58, 2_800_000.00),
        (-degrees(100, 20), degrees(24, 22, 54.433)),
    ),
    "geographic": (geographic_wkt(), (8.25, 53.5), (8.25, 53.5)),
    "geographic with a stated shift": (
        geographic_wkt(
            "WGS_1972", "6378135,298.26", ",TOWGS84[0,0,4.5,0,0,0.554,0.219]"
        ),
        (4, 55),
        (degrees(4, 0, 0.554), degrees(55, 0, 0.090)),
    ),
}


def reproject_points(spark, cases):
    rows = [
        (wkt, plane.polygon(plane.box(x, y, x + 1, y + 1))) for wkt, (x, y), *_ in cases
    ]
    layers = with_parsed_crs(spark.createDataFrame(rows, "prj string, geometry binary"))
    reprojected_df = layers.select(
        to_lon_lat(
            "geometry", col("system").withField("to_wgs84", resolve_datum_shift())
        ).geometry
    )
    return [
        wkb and plane.shape_of(wkb).points[0]
        for wkb in reprojected_df.toArrow()[0].to_pylist()
    ]


def test_reprojection_matches_worked_examples_within_tolerance(spark):
    for name, point in zip(
        PROJECTION_CASES, reproject_points(spark, PROJECTION_CASES.values())
    ):
        assert point == pytest.approx(PROJECTION_CASES[name][2], abs=1.5e-7), name


def test_known_datum_is_shifted_without_explicit_towgs84(spark):
    bessel = "6377397.155,299.1528128"
    shift = ",TOWGS84[598.1,73.7,418.2,0.202,0.045,-2.455,6.7]"
    crs_wkts = geographic_wkt("D_Deutsches_Hauptdreiecksnetz", bessel), geographic_wkt(
        "Other", bessel, shift
    )
    inferred, explicit = reproject_points(spark, [(wkt, (9, 50)) for wkt in crs_wkts])
    assert inferred == explicit == pytest.approx((8.9989, 49.9989), abs=1e-4)


def test_unsupported_crs_returns_null(spark):
    assert (
        reproject_points(
            spark,
            [(wkt, (1, 1)) for wkt in (projected_wkt("Krovak"), "", "PROJCS[", None)],
        )
        == [None] * 4
    )
