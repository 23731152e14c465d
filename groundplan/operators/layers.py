"""Layer transformations: computing extents, reprojecting and deduplicating shapes.

A *layer* is a DataFrame with ``feature_id``, a usable ``geometry``, its bounding box and its planar ``area``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, when

from groundplan.functions.arrow import evaluate_once, expand_struct
from groundplan.functions.geometry import BBOX_COLUMNS, extent, is_usable
from groundplan.functions.projection import to_lon_lat
from groundplan.functions.systems import crs_from_lookup
from groundplan.functions.text import fingerprint
from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize

# Stored coordinates are comparable within one snapshot and CRS; rows from one delivery also share a dataset.
CRS_JOIN_KEYS = ("day", "srid")
DATASET_JOIN_KEYS = ("day", "dataset", "srid")

LON_LAT_BBOX_COLUMNS = dict(
    zip(BBOX_COLUMNS, ("min_lon", "min_lat", "max_lon", "max_lat"))
)


def with_extent(features: DataFrame) -> DataFrame:
    """Add the bounding box and area, which are null where the geometry is not usable."""
    return features.select("*", expand_struct(extent("geometry")))


def as_layer(features: DataFrame) -> DataFrame:
    """Filter to rows with a usable geometry, and add its bounding box and area."""
    return with_extent(features).filter("area IS NOT NULL")


def select_georeferenced(features: DataFrame, *attributes: Column | str) -> DataFrame:
    """Select the id, dataset join keys, geometry and given attributes of features with a non-null ``srid``."""
    return features.filter("srid IS NOT NULL").select(
        "feature_id", *DATASET_JOIN_KEYS, "geometry", *attributes
    )


def with_centre(layer: DataFrame) -> DataFrame:
    """Add the bounding box centre as ``x`` and ``y``."""
    return layer.selectExpr("*", "xmin / 2 + xmax / 2 AS x", "ymin / 2 + ymax / 2 AS y")


def deduplicate_shapes(
    features: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return a layer deduplicated on ``keys`` and geometry.

    Comparing distinct shapes instead of features avoids quadratic cost for heavily duplicated geometries.
    ``feature_id`` is the smallest id among the ``n_copies`` duplicates; ``shape`` is the join key back to all of them.
    """
    deduplicated = features.groupBy(*keys, "geometry").agg(
        F.min("feature_id").alias("feature_id"),
        count("*").alias("n_copies"),
        *aggregates,
    )
    return as_layer(with_shape_id(deduplicated, keys))


def with_shape_id(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``shape``, a fingerprint shared by the features that :func:`deduplicate_shapes` treats as duplicates."""
    return features.withColumn("shape", fingerprint(*keys, "geometry"))


def expand_shapes_to_features(
    features: DataFrame,
    keys: Sequence[str],
    shape_results: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join the results for each ``shape`` from :func:`deduplicate_shapes` back to the original features."""
    return join_key_aggregates(
        with_shape_id(features, keys).drop("geometry"), shape_results, ["shape"], how
    )


def expand_to_feature_pairs(
    pairs: DataFrame, keys: Sequence[str], **sides: DataFrame
) -> DataFrame:
    """Expand distinct shape pairs to feature pairs, joining each ``<side>_shape`` to every ``<side>_feature_id``."""
    for side, features in sides.items():
        shape_lookup = with_shape_id(features, keys).select("shape", "feature_id")
        pairs = join_key_aggregates(
            pairs,
            shape_lookup.toDF(f"{side}_shape", f"{side}_feature_id"),
            [f"{side}_shape"],
        )
    return pairs


def with_coordinate_system(
    features: DataFrame, coordinate_systems: DataFrame
) -> DataFrame:
    """Add ``system``, the CRS for the row's ``srid``, or null if it is not in the lookup table."""
    # Safe to broadcast: the CRS lookup table is a fixed registry that does not grow with the data.
    crs_lookup = broadcast(
        coordinate_systems.select("srid", crs_from_lookup().alias("system"))
    )
    return features.join(crs_lookup, "srid", "left")


def with_lon_lat(features: DataFrame) -> DataFrame:
    """Reproject ``geometry`` from each row's ``system``, adding its bounding box in degrees and area in source units."""
    attributes = [
        column for column in features.columns if column not in ("geometry", "system")
    ]
    return features.select(*attributes, expand_struct(to_lon_lat("geometry", "system")))


def reprojected(features: DataFrame) -> DataFrame:
    """Return a layer of the rows that :func:`with_lon_lat` reprojects successfully."""
    return with_lon_lat(features).filter("area IS NOT NULL")


def split_reprojected(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reproject each shape once. Return the :func:`reprojected` layer and unchanged rejected rows with a ``reason``."""
    converted = features.select(
        "*", evaluate_once(to_lon_lat("geometry", "system"), "_converted")
    )
    converted = converted.withColumns(
        {
            "geometry": when(isnull("_converted"), col("geometry")),
            "system": isnotnull("system"),
        }
    )
    converted = materialize(converted)
    attributes = (
        column for column in features.columns if column not in ("geometry", "system")
    )
    reason = when(~is_usable("geometry"), "bad_geometry").when(
        ~col("system"), "unknown_system"
    )
    rejected = converted.filter("_converted IS NULL").withColumn(
        "reason", reason.otherwise("outside_system")
    )
    layer = converted.filter("_converted IS NOT NULL").select(
        *attributes, "_converted.*"
    )
    return layer, rejected.drop("system", "_converted")
