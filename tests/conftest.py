"""Fixtures for a shared Spark session and data folders that combine sample tables with synthetic edge cases."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from groundplan.session import build_session
from tests.support import made_up, plane
from tests.support.tables import DataFolder


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR whose tables are used",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data(request, tmp_path_factory):
    sample_dir = f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--sample')}"
    rows = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist() + synthetic
        for name, synthetic in made_up.make_tables().items()
    }
    return DataFolder(tmp_path_factory.mktemp("data"), rows)


@pytest.fixture(scope="session")
def valid_data(data, tmp_path_factory):
    """Return the layers without self-intersecting geometries, for which spatial predicates are undefined."""
    rows = {"coordinate_systems": data.rows["coordinate_systems"]}
    for name in ("building_features", "parcel_features"):
        shapes = ((row, plane.shape_of(row["geometry"])) for row in data.rows[name])
        rows[name] = [
            row for row, shape in shapes if not (shape and shape.crosses_itself)
        ]
    return DataFolder(tmp_path_factory.mktemp("valid"), rows)
