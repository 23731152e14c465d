"""Connect related shapes without all-pairs comparisons in dense groups, such as near-duplicates of one footprint.

In a dense cell, all shapes are first tested against one representative, the hub. The matches form a group that is
already connected, so its members are paired only with shapes and groups that are still separate from it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, min_by, xxhash64

from groundplan.functions.geometry import BBOX_COLUMNS
from groundplan.operators.components import connected_components
from groundplan.operators.grid import Grid
from groundplan.operators.skew import join_key_aggregates
from groundplan.operators.spatial_join import FIRST_AND_SECOND
from groundplan.session import materialize, materialize_counting

# A cell is dense if its count of lower-left box corners exceeds the threshold. Cells are _GRID_REFINEMENT times
# finer than the grid.
_DENSE_GROUP_THRESHOLD = 64
_GRID_REFINEMENT = 16

SpatialPredicate = Callable[[str, str], Column]


def _links(candidates: DataFrame, related: SpatialPredicate) -> DataFrame:
    matches = candidates.filter(related("first_geometry", "second_geometry"))
    return matches.select("first_feature_id", "second_feature_id")


def _split_dense_groups(
    ungrouped: DataFrame, grid: Grid, related: SpatialPredicate
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ungrouped shapes (including hubs) and the dense group members with their ``hub`` (or ``None``)."""
    cell_indices = (
        floor(col(bound) / (grid.cell_size / _GRID_REFINEMENT))
        for bound in BBOX_COLUMNS[:2]
    )
    cell = xxhash64(*cell_indices).alias("cell")
    members = None
    for seed in count():
        hub = min_by("feature_id", xxhash64("feature_id", lit(seed))).alias("hub")
        cells = ungrouped.groupBy(*grid.scope, cell).agg(hub, F.count("*").alias("n"))
        dense_cells, n_dense_cells = materialize_counting(
            cells.filter(col("n") > _DENSE_GROUP_THRESHOLD).drop("n")
        )
        if not n_dense_cells:
            break
        hubs = dense_cells.join(
            ungrouped.selectExpr("feature_id AS hub", "geometry AS hub_geometry"), "hub"
        )
        candidates = join_key_aggregates(
            ungrouped.select("*", cell), hubs, [*grid.scope, "cell"]
        ).filter("feature_id != hub")
        matches = candidates.filter(related("geometry", "hub_geometry"))
        new_members, n_new_members = materialize_counting(
            matches.select(*ungrouped.columns, "hub")
        )
        if n_new_members <= n_dense_cells * _DENSE_GROUP_THRESHOLD // 8:
            break
        members = new_members if members is None else members.union(new_members)
        ungrouped = materialize(ungrouped.join(new_members, "feature_id", "left_anti"))
    return ungrouped, members


def build_connectivity_edges(
    layer: DataFrame, grid: Grid, related: SpatialPredicate
) -> DataFrame:
    """Return feature id pairs with the same connectivity as all ``related`` pairs, whose boxes must intersect."""
    ungrouped, members = _split_dense_groups(
        layer.select("feature_id", *grid.scope, "geometry", *BBOX_COLUMNS),
        grid,
        related,
    )
    edges = _links(grid.boxes_meeting_each_other(ungrouped), related)
    if members is None:
        return edges
    member_candidates = grid.boxes_meeting(members, ungrouped, FIRST_AND_SECOND).filter(
        "first_hub != second_feature_id"
    )
    edges = materialize(
        edges.union(members.select("feature_id", "hub")).union(
            _links(member_candidates, related)
        )
    )

    group_boxes = members.groupBy(*grid.scope, "hub").agg(
        *(expr(f"{bound[1:]}({bound}) AS {bound}") for bound in BBOX_COLUMNS)
    )
    group_boxes = group_boxes.join(
        connected_components(edges).toDF("hub", "root"), "hub"
    ).withColumnRenamed("hub", "feature_id")
    disconnected = grid.boxes_meeting_each_other(materialize(group_boxes)).filter(
        "first_root != second_root"
    )
    disconnected = materialize(
        disconnected.selectExpr("first_feature_id AS one", "second_feature_id AS other")
    )
    sides = (
        materialize(members.join(disconnected, col("hub") == col(side)))
        for side in disconnected.columns
    )
    cross_group_candidates = replace(grid, scope=disconnected.columns).boxes_meeting(
        *sides, FIRST_AND_SECOND
    )
    return edges.union(_links(cross_group_candidates, related))
