"""Build small test tables and compare results with expected rows or DuckDB output."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import cached_property
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from groundplan.schemas import TABLES
from tests.support import plane


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def frame(spark, name, rows):
    """Create a DataFrame with the named table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def features(spark, geometries, name="parcel_features", **overrides):
    """Create a single-delivery DataFrame from the given geometries, with feature IDs starting at 0."""
    base_row = {"day": "20240801", "dataset": "made-up", "srid": 25832} | overrides
    return frame(
        spark,
        name,
        [
            base_row | {"feature_id": i, "geometry": wkb}
            for i, wkb in enumerate(geometries)
        ],
    )


def collect_rows(result):
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_rows(result, expected, ordered=False, tolerance=1e-7):
    """Assert that the result matches the expected rows on the result's columns, with a tolerance for floats."""
    actual = collect_rows(result)
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []
    float_columns = [
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    ]

    def sort_key(row):
        exact_keys = (
            (row[name] is None, 0 if row[name] is None else row[name])
            for name in columns
            if name not in float_columns
        )
        return [
            *exact_keys,
            *(
                (round(float(row[name] or 0), 6), row[name] is None)
                for name in float_columns
            ),
        ]

    if not ordered:
        actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for name in columns:
            if name in float_columns and None not in (
                actual_row[name],
                expected_row[name],
            ):
                is_close = math.isclose(
                    actual_row[name],
                    expected_row[name],
                    rel_tol=tolerance / 1000,
                    abs_tol=tolerance,
                )
                assert is_close, (name, actual_row, expected_row)
            else:
                assert actual_row[name] == expected_row[name], (
                    name,
                    actual_row,
                    expected_row,
                )


class DataFolder:
    """Test tables written as Parquet and also kept in memory as Python rows for the reference implementations."""

    def __init__(self, folder, rows):
        self.path, self.rows = str(folder), {}
        for name, table_rows in rows.items():
            table = make_arrow_table(name, table_rows)
            pq.write_table(table, f"{folder}/{name}.parquet")
            self.rows[name] = table.to_pylist()

    def sql(self, query):
        with duckdb.connect() as connection:
            for name in self.rows:
                connection.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            return pa.table(connection.sql(query)).to_pylist()

    def stated_by(self, sql_file):
        """Run one of the library's SQL files in DuckDB and return the rows."""
        return self.sql(
            files("groundplan").joinpath(sql_file).read_text(encoding="utf-8")
        )

    def with_shapes(self, name):
        return [
            row | {"shape": plane.shape_of(row["geometry"])} for row in self.rows[name]
        ]

    @cached_property
    def buildings(self):
        return self.with_shapes("building_features")

    @cached_property
    def parcels(self):
        return self.with_shapes("parcel_features")

    @cached_property
    def in_degrees(self):
        """The buildings and parcels that can be reprojected to degrees, each with its ``converted`` shape."""
        transforms = {
            row["srid"]: plane.transverse_mercator_inverse(row)
            for row in self.rows["coordinate_systems"]
        }
        reprojectable = (
            [row for row in filter_georeferenced(rows) if row["srid"] in transforms]
            for rows in (self.buildings, self.parcels)
        )
        return [
            [
                row | {"converted": row["shape"].mapped(transforms[row["srid"]])}
                for row in rows
            ]
            for rows in reprojectable
        ]


def filter_georeferenced(rows):
    return [row for row in rows if row["shape"] and row["srid"] is not None]


def find_candidate_pairs(left, right, keys=("day", "dataset", "srid"), reach=0.0):
    """Yield pairs of georeferenced rows that match on ``keys`` and whose bounding boxes are at most ``reach`` apart."""
    right_by_key = group_rows(filter_georeferenced(right), *keys)
    for left_row in filter_georeferenced(left):
        for right_row in right_by_key[tuple(left_row[key] for key in keys)]:
            if (
                plane.box_distance(left_row["shape"].box, right_row["shape"].box)
                <= reach
            ):
                yield left_row, right_row


def find_self_join_pairs(rows, **options):
    """Self-join ``rows`` with :func:`find_candidate_pairs`, yielding each unordered pair once."""
    return (
        (left, right)
        for left, right in find_candidate_pairs(rows, rows, **options)
        if left["feature_id"] < right["feature_id"]
    )


def final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
