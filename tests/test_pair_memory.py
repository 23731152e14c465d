"""Tests that Python worker memory stays bounded when many buildings are paired with one high-vertex parcel."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from groundplan.functions import outlines, relations
from groundplan.functions.arrow import arrow_column_function
from groundplan.plans.spatial.matches import measure_building_setbacks
from tests.support.plane import box, closed_ring, polygon

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Synthetic 2,000 x 100 metre parcel with one hole and a vertex at every metre of its southern boundary.
LARGE_PARCEL = polygon(
    closed_ring(*((x, 0) for x in range(2001)), (2000, 100), (0, 100)),
    box(10, 80, 20, 90),
)

PAIR_FUNCTIONS = [
    relations.within,
    relations.containment,
    relations.interiors_meet,
    relations.intersects,
    relations.overlap_area,
    relations.shared_stretches,
    relations.distance,
    relations.boundary_distance,
    outlines.cover_changes,
]


def make_buildings(count):
    """Return synthetic buildings on ``LARGE_PARCEL`` with southern setbacks cycling from 0 to 4 metres."""
    return [
        polygon(box(10 + 2 * n, n % 5, 11 + 2 * n, n % 5 + 5)) for n in range(count)
    ]


def measure_peak_bytes(function, count):
    columns = pa.array(make_buildings(count)), pa.array([LARGE_PARCEL] * count)
    tracemalloc.start()
    try:
        function.__wrapped__(*columns)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def default_batches(spark):
    """Unset the Arrow batch size config for one test and restore it afterwards."""
    original_value = spark.conf.get(MAX_BATCH_BYTES_KEY, None)
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    if original_value is not None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, original_value)


@pytest.mark.parametrize(
    "function",
    [
        relations.within,
        relations.containment,
        relations.overlap_area,
        relations.boundary_distance,
    ],
)
def test_peak_memory_does_not_scale_with_buildings_per_parcel(function):
    assert measure_peak_bytes(function, 800) < 1.5 * measure_peak_bytes(function, 100)


@pytest.mark.parametrize("function", PAIR_FUNCTIONS)
def test_results_are_independent_of_chunk_size(function, monkeypatch):
    buildings = [
        *make_buildings(6),
        polygon(box(5, -3, 8, 3)),
        polygon(box(12, 82, 14, 84)),
        polygon(),
        None,
    ]
    left, right = map(
        pa.array,
        zip(*product(buildings, [LARGE_PARCEL, polygon(box(0, 0, 20, 20)), None])),
    )
    monkeypatch.setattr(relations, "_EDGES_PER_PART", 1 << 30)
    expected = function.__wrapped__(left, right)
    for edges_per_chunk in (1, 5000):
        monkeypatch.setattr(relations, "_EDGES_PER_PART", edges_per_chunk)
        assert function.__wrapped__(left, right).equals(expected)


def test_repeated_geometries_are_sent_in_small_arrow_batches(spark, default_batches):
    @arrow_column_function("long")
    def batch_bytes(geometry):
        return pa.array(np.full(len(geometry), geometry.nbytes))

    sizes = (
        spark.range(400, numPartitions=1)
        .select(batch_bytes(lit(LARGE_PARCEL)))
        .collect()
    )
    assert len(sizes) == 400 and max(sizes)[0] < 3 << 20


def test_explicit_session_batch_size_is_preserved(spark, default_batches):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "16m")
    relations.within("inner", "outer")
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "16m"


def test_measures_setback_for_every_building_on_large_parcel(spark):
    schema = "feature_id long, day string, dataset string, srid int, funktion string, geometry binary"
    buildings, parcels = (
        spark.createDataFrame(
            [
                (n, "20240801", "estate", 25832, None, wkb)
                for n, wkb in enumerate(shapes)
            ],
            schema,
        )
        for shapes in (make_buildings(300), [LARGE_PARCEL])
    )
    actual = measure_building_setbacks(buildings, parcels).collect()
    assert sorted(actual) == [(n, 0, None, n % 5, n % 5 < 3) for n in range(300)]
