"""Distance joins and clustering for points (``x``, ``y``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from groundplan.operators.components import with_component_totals
from groundplan.operators.grid import CELL_SIZE_METRES, Grid, padded
from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize

# At this resolution, all points in a cell are neighbours, and no neighbour is more than two cells away.
_CELLS_PER_RADIUS = 1.5
_FORWARD_CELL_OFFSETS = [
    (dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]


def _within_radius_sql(dx: str, dy: str, radius: float) -> str:
    return f"({dx}) * ({dx}) + ({dy}) * ({dy}) <= {float(radius) ** 2!r}D"


def join_within_radius(
    centres: DataFrame, points: DataFrame, scope: Sequence[str], radius: float
) -> DataFrame:
    """Join each centre to every point at most ``radius`` away, prefixing their columns ``centre_`` and ``point_``."""

    def with_bbox(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "x AS xmin", "y AS ymin", "x AS xmax", "y AS ymax")

    grid = Grid(
        scope, cell_size=max(2.0 * radius, CELL_SIZE_METRES / 2), finest_level=0
    )
    pairs = grid.boxes_within(
        with_bbox(points),
        grid.settle(padded(with_bbox(centres), radius)),
        ("point", "centre"),
    )
    return pairs.filter(
        _within_radius_sql("point_x - centre_x", "point_y - centre_y", radius)
    )


def _link_dense_cells(
    dense: DataFrame, scope: Sequence[str], radius: float
) -> DataFrame:
    """Return pairs of dense cells with neighbouring points. The semi join stops at each point's first match."""
    cell_keys = [*scope, "column", "row"]
    targets = dense.groupBy(*cell_keys, col("cell").alias("target")).agg(
        *(
            expr(f"{agg_func}({axis}) AS {axis}{agg_func}")
            for axis in "xy"
            for agg_func in ("min", "max")
        )
    )
    forward_cells = ", ".join(
        f"struct(try_add(column, {x}) AS column, try_add(row, {y}) AS row)"
        for x, y in _FORWARD_CELL_OFFSETS
    )
    probes = join_key_aggregates(
        dense.selectExpr(*scope, "cell", "x", "y", f"inline(array({forward_cells}))"),
        targets,
        cell_keys,
    )
    probes = probes.filter(
        _within_radius_sql(
            "greatest(xmin - x, x - xmax, 0)", "greatest(ymin - y, y - ymax, 0)", radius
        )
    )
    target_points = dense.selectExpr("cell AS home", "x AS home_x", "y AS home_y")
    has_neighbour = expr(
        f"target = home AND {_within_radius_sql('x - home_x', 'y - home_y', radius)}"
    )
    return probes.join(target_points, has_neighbour, "left_semi").select(
        "cell", "target"
    )


def cluster_dbscan(
    points: DataFrame, scope: Sequence[str], radius: float, min_neighbours: int
) -> DataFrame:
    """Run exact grid-based DBSCAN (Gunawan, 2013), returning each point's ``feature_id``, ``role`` and ``cluster_id``.

    A point with at least ``min_neighbours`` within ``radius``, itself included, is ``core``. Connected core points
    form a cluster identified by their smallest ``feature_id``. A ``border`` point takes the smallest cluster id among
    its core neighbours, and the rest are ``isolated``. All points in a cell with at least ``min_neighbours`` points
    are core points, so dense cells need no all-pairs comparison.
    """
    cell_size = f"{radius / _CELLS_PER_RADIUS!r}D"
    cell_keys = [*scope, "column", "row"]
    binned = points.selectExpr(
        "feature_id",
        *scope,
        "x",
        "y",
        f"floor(x / {cell_size}) AS column",
        f"floor(y / {cell_size}) AS row",
    )
    cells = binned.groupBy(*cell_keys).agg(
        F.min("feature_id").alias("cell"), count("*").alias("n_in_cell")
    )
    binned = materialize(join_key_aggregates(binned, cells, cell_keys))
    dense = binned.filter(f"n_in_cell >= {min_neighbours}")
    sparse = binned.filter(f"n_in_cell < {min_neighbours}")

    neighbours = join_within_radius(sparse, binned, scope, radius)
    neighbours = materialize(
        neighbours.select(
            "centre_feature_id", "centre_cell", "point_feature_id", "point_cell"
        )
    )
    sparse_cores = (
        neighbours.groupBy("centre_feature_id", "centre_cell")
        .count()
        .filter(f"count >= {min_neighbours}")
    )
    cores = materialize(
        dense.select("feature_id", "cell").union(sparse_cores.drop("count"))
    )

    edges = neighbours.filter("centre_cell != point_cell")
    for id_column in ("centre_feature_id", "point_feature_id"):
        edges = edges.join(
            cores.select(col("feature_id").alias(id_column)), id_column, "left_semi"
        )
    edges = edges.select("centre_cell", "point_cell").union(
        _link_dense_cells(dense, scope, radius)
    )
    clustered = with_component_totals(
        cores, "cell", edges.distinct(), F.min("feature_id").alias("own_cluster")
    )
    clustered = materialize(clustered.select("feature_id", "own_cluster"))

    neighbour_clusters = (
        neighbours.join(
            clustered.withColumnRenamed("feature_id", "point_feature_id"),
            "point_feature_id",
        )
        .groupBy(col("centre_feature_id").alias("feature_id"))
        .agg(F.min("own_cluster").alias("near_cluster"))
    )
    role = "CASE WHEN own_cluster IS NOT NULL THEN 'core' WHEN near_cluster IS NULL THEN 'isolated' ELSE 'border' END"
    return (
        binned.join(clustered, "feature_id", "left")
        .join(neighbour_clusters, "feature_id", "left")
        .selectExpr(
            "feature_id",
            f"{role} AS role",
            "coalesce(own_cluster, near_cluster) AS cluster_id",
        )
    )
