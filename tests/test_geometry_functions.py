"""Test the geometry column functions against hand-computed cases and brute-force reference implementations."""

import random
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from groundplan.functions import geometry, relations, wkb
from groundplan.functions.edges import orientation_sign
from tests.support import made_up, plane
from tests.support.plane import box, closed_ring, multipolygon, polygon

SQUARE = polygon(box(0, 0, 10, 10))
RING = polygon(box(0, 0, 10, 10), box(4, 4, 6, 6))
U_SHAPE = polygon(
    closed_ring((0, 0), (10, 0), (10, 10), (6, 10), (6, 4), (4, 4), (4, 10), (0, 10))
)
TOUCHING_HOLE = closed_ring((0, 1), (2, 1), (1, 2))

CONTAINMENT_CASES = {
    "plain": (polygon(box(1, 1, 3, 3)), SQUARE, True),
    "shared edges": (polygon(box(0, 0, 3, 3)), SQUARE, True),
    "equal": (polygon(box(0, 0, 10, 10)[::-1], order=">"), SQUARE, True),
    "equal with a hole": (RING, RING, True),
    "crossing": (polygon(box(8, 1, 12, 3)), SQUARE, False),
    "crossing by one bit": (polygon(box(8, 1, np.nextafter(10, 11), 3)), RING, False),
    "touching from outside": (polygon(box(10, 0, 12, 2)), SQUARE, False),
    "touching the hole": (polygon(box(2, 4, 4, 6)), RING, True),
    "in the hole": (polygon(box(4.5, 4.5, 5.5, 5.5)), RING, False),
    "filling the hole": (polygon(box(4, 4, 6, 6)), RING, False),
    "covering the hole": (polygon(box(3, 3, 7, 7)), RING, False),
    "covering a pinhole": (
        SQUARE,
        polygon(box(0, 0, 10, 10), box(4, 4, 4 + 1e-9, 4 + 1e-9)),
        False,
    ),
    "courtyard around the hole": (
        polygon(box(2, 2, 8, 8), box(3, 3, 7, 7)),
        RING,
        True,
    ),
    "both with a hole on the wall": (
        polygon(box(0, 0, 3, 3), TOUCHING_HOLE),
        polygon(box(0, 0, 9, 9), TOUCHING_HOLE),
        True,
    ),
    "bridging a notch": (polygon(box(2, 6, 8, 8)), U_SHAPE, False),
    "all pieces inside": (
        multipolygon([box(1, 6, 3, 8)], [box(7, 6, 9, 8)]),
        U_SHAPE,
        True,
    ),
    "one piece outside": (
        multipolygon([box(1, 1, 2, 2)], [box(11, 1, 12, 2)]),
        SQUARE,
        False,
    ),
    "across two adjoining pieces": (
        polygon(box(1, 1, 7, 2)),
        multipolygon([box(0, 0, 3, 9)], [box(3, 0, 9, 5)]),
        True,
    ),
    "missing": (None, SQUARE, False),
    "empty": (polygon(), SQUARE, False),
    "without area": (polygon(closed_ring((1, 1), (2, 2), (3, 3))), SQUARE, False),
}


def evaluate(spark, function, *columns):
    table = pa.table(
        {f"c{i}": pa.array(values, pa.binary()) for i, values in enumerate(columns)}
    )
    return (
        spark.createDataFrame(table)
        .select(function(*map(col, table.column_names)))
        .toArrow()[0]
        .to_pylist()
    )


def test_containment_cases(spark):
    inner, outer, expected = zip(*CONTAINMENT_CASES.values())
    assert dict(
        zip(CONTAINMENT_CASES, evaluate(spark, relations.within, inner, outer))
    ) == dict(zip(CONTAINMENT_CASES, expected))


@pytest.mark.parametrize(
    ("function", "brute_force"),
    [
        (relations.within, plane.within),
        (relations.interiors_meet, lambda a, b: plane.overlap(a, b) > 0),
        (relations.intersects, plane.intersects),
        (relations.overlap_area, plane.overlap),
        (relations.shared_length, plane.shared_length),
        (relations.distance, plane.distance),
        (relations.boundary_distance, plane.boundary_distance),
    ],
)
def test_relations_match_brute_force_on_lattice_shapes(spark, function, brute_force):
    rng = random.Random(5)
    left = [
        multipolygon(*made_up.random_lattice_shape(rng, reach=4, size=4))
        for _ in range(600)
    ]
    right = [
        multipolygon(*made_up.random_lattice_shape(rng, reach=2, size=8))
        for _ in range(600)
    ]
    expected = [
        float(brute_force(plane.shape_of(a), plane.shape_of(b)))
        for a, b in zip(left, right)
    ]
    assert list(map(float, evaluate(spark, function, left, right))) == pytest.approx(
        expected, abs=1e-9
    )


def test_ring_collapsed_to_point_has_location_but_no_interior(spark):
    degenerate_polygons = [polygon([point] * 4) for point in ((2, 2), (13, 14))]
    assert evaluate(
        spark, relations.distance, degenerate_polygons, [SQUARE] * 2
    ) == pytest.approx([0, 5])
    assert evaluate(spark, relations.intersects, [SQUARE] * 2, degenerate_polygons) == [
        True,
        False,
    ]
    assert evaluate(
        spark, relations.interiors_meet, degenerate_polygons, [SQUARE] * 2
    ) == [False, False]


coordinates = st.floats(-1e8, 1e8).filter(
    lambda value: value == 0 or abs(value) > 1e-30
)


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(st.tuples(*[coordinates] * 4), st.integers(-16, 32))
def test_orientation_sign_is_exact_for_nearly_collinear_points(line, offset_sevenths):
    start = np.array(line[:2])
    end = np.array(line[2:])
    point = start + (end - start) * offset_sevenths / 7
    exact_orientation = plane.orientation(
        *([*map(Fraction, vertex)] for vertex in (start, end, point))
    )
    assert orientation_sign(np.array(line)[:, None], point[:, None]) == np.sign(
        exact_orientation
    )


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.binary(max_size=5), st.integers(0, 300)),
        max_size=4,
    )
)
def test_corrupt_wkb_is_reported_without_raising(mutations):
    # Simulate corruption by replacing a byte range of a valid geometry with random bytes.
    valid_wkb = multipolygon([box(0, 0, 9, 9), box(1, 1, 2, 2)], [box(10, 0, 11, 1)])
    values = [
        valid_wkb[:offset] + replacement + valid_wkb[offset + n_removed :]
        for offset, replacement, n_removed in mutations
    ]
    _, reason_codes = wkb.decode_and_validate(pa.array([b"skipped", *values])[1:])
    assert [wkb.INVALID_REASONS[code] for code in reason_codes] == list(
        map(plane.structural_problem, values)
    )


def test_geometry_problem_returns_invalid_reason(spark):
    cases = made_up.INVALID_GEOMETRIES | {
        None: [
            SQUARE,
            RING,
            polygon(closed_ring((0, 0), (1, 0), (1, 0), (2, 0), (0, 2), (0, 0))),
            polygon(box(0, 0, 2, 2), box(1, 1, 3, 3)),
        ],
        "self_crossing": [
            made_up.BOW_TIE,
            polygon(closed_ring((0, 0), (4, 0), (2, 0), (2, 2))),
            polygon(closed_ring((0, 0), (4, 0), (4, 4), (2, 0), (0, 4))),
            polygon(closed_ring((0, 0), (1, 1), (2, 2))),
            polygon(closed_ring((0, 0), (1, 1), (1, 1))),
        ],
    }
    expected, values = zip(
        *(
            (reason, value)
            for reason, geometries in cases.items()
            for value in geometries
        )
    )
    assert evaluate(spark, geometry.geometry_problem, values) == list(expected)


def test_measures_are_invariant_to_winding_byte_order_and_translation(spark):
    rings = [box(0, 0, 10, 10), box(1, 1, 3, 3)]
    translated_rings = [
        [(x + 32_500_000.125, y + 5_900_000.25) for x, y in ring[::-1]]
        for ring in rings
    ]
    original, translated = evaluate(
        spark,
        geometry.measures,
        [polygon(*rings), multipolygon(translated_rings, order=">")],
    )
    assert (
        original["area"] == translated["area"] == 96
        and original["perimeter"] == translated["perimeter"] == 48
    )
    assert (
        original["centroid_x"]
        == translated["centroid_x"] - 32_500_000.125
        == (500 - 8) / 96
    )


def test_wkt_matches_duckdb(spark):
    values = [
        RING,
        multipolygon(
            [box(8, 53, 8.5, 53.1)], [box(-1e-05, 0.0001, 32480000, 1e12)], order=">"
        ),
        None,
    ]
    expected = [
        duckdb.execute("SELECT ST_AsText(ST_GeomFromWKB(?::BLOB))", [value]).fetchone()[
            0
        ]
        for value in values
    ]
    assert evaluate(spark, geometry.as_text, values) == expected


def test_multipolygon_conversions_are_equivalent(spark):
    promoted = multipolygon([box(0, 0, 10, 10), box(4, 4, 6, 6)])
    for function in (geometry.as_multipolygon, geometry.promote_to_multipolygon):
        assert evaluate(spark, function, [RING, promoted, None]) == [
            promoted,
            promoted,
            None,
        ]


@pytest.mark.parametrize(
    "function",
    [geometry.measures, geometry.as_text, geometry.as_multipolygon, geometry.salvage],
)
def test_batch_without_valid_geometries_returns_nulls(spark, function):
    assert evaluate(spark, function, [None, b"", polygon()]) == [None] * 3
