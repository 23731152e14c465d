"""Tests for distributed operators: correctness under any partitioning, and parallelism under key or spatial skew."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import expr, inline, lit, when

from groundplan.functions.outlines import cover_changes
from groundplan.functions.relations import intersects
from groundplan.operators import grid as grid_module
from groundplan.operators import nearest, ordering, overlay, piles
from groundplan.operators.components import connected_components, with_component
from groundplan.operators.grid import Grid
from groundplan.operators.layers import as_layer
from groundplan.operators.proximity import cluster_dbscan
from groundplan.operators.skew import join_key_aggregates
from groundplan.operators.spatial_join import join_nested_boxes
from groundplan.plans.quality.shapes import find_duplicate_footprints
from groundplan.plans.spatial import matches, neighbours
from tests.support import plane
from tests.support.tables import features, final_plan, group_rows, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def random_boxes(seed, count=150):
    rng, rows = random.Random(seed), []
    for feature_id in range(count):
        unit = rng.choice([1e-9, 2**-6, 16, 16, 16, 64, 4096, 1e7, 1e300])
        x, y, width, height = (
            unit * float(rng.randint(low, 6)) for low in (-6, -6, 0, 0)
        )
        rows.append(
            (feature_id, rng.choice(["a", "a", "b", None]), x, y, x + width, y + height)
        )
    return rows


@pytest.mark.parametrize(("cell_size", "boxes_per_shard"), [(128.0, 512), (3.0, 2)])
def test_grid_join_returns_each_pair_once(
    spark, monkeypatch, cell_size, boxes_per_shard
):
    monkeypatch.setattr(grid_module, "BOXES_PER_SHARD", boxes_per_shard)
    grid = Grid(["scope"], cell_size)
    rows = [random_boxes(1), random_boxes(2)]
    schema = "feature_id long, scope string, xmin double, ymin double, xmax double, ymax double"
    left, right = (spark.createDataFrame(boxes, schema) for boxes in rows)

    def collect_id_pairs(pairs_df):
        return sorted(
            map(tuple, pairs_df.select("a_feature_id", "b_feature_id").collect())
        )

    def find_intersecting_pairs(left_rows, right_rows):
        return [
            (a, b)
            for a, b in product(left_rows, right_rows)
            if a[1] and a[1] == b[1] and plane.box_distance(a[2:], b[2:]) == 0
        ]

    assert collect_id_pairs(grid.boxes_meeting(left, right, ("a", "b"))) == [
        (a[0], b[0]) for a, b in find_intersecting_pairs(*rows)
    ]
    contained_pairs = [
        (a[0], b[0])
        for a, b in find_intersecting_pairs(*rows)
        if plane.bounds([a[2:4], a[4:], b[2:4], b[4:]]) == b[2:]
    ]
    assert (
        collect_id_pairs(grid.boxes_within(left, grid.settle(right), ("a", "b")))
        == contained_pairs
    )
    self_join_pairs = sorted(
        tuple(sorted(pair))
        for pair in collect_id_pairs(grid.boxes_meeting_each_other(left, ("a", "b")))
    )
    assert self_join_pairs == [
        (a[0], b[0])
        for a, b in find_intersecting_pairs(rows[0], rows[0])
        if a[0] < b[0]
    ]


def test_containment_join_uses_equi_join(spark, data):
    plan = final_plan(matches.run_buildings_within_parcels(spark, data.path))
    assert (
        "NestedLoop" not in plan
        and "Cartesian" not in plan
        and "BatchEvalPython" not in plan
    )
    assert plan.count("containment(") == 1 and "lagebeztxt" not in plan


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, settings
):
    settings(NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "8"})
    rng = random.Random(3)
    edges = [
        *pairwise(range(1500)),
        *((-(2**63), -n) for n in range(1, 500)),
        (9000, 9000),
    ]
    edges += [(rng.randint(2000, 2900), rng.randint(2000, 2900)) for _ in range(500)]
    labels = collect_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    expected = plane.groups_of({node for edge in edges for node in edge}, edges)
    assert len(labels) == len(expected)
    actual = {
        frozenset(row["node"] for row in rows)
        for rows in group_rows(labels, "root").values()
    }
    assert actual == set(map(frozenset, expected.values()))


def test_positions_and_ranks_are_consecutive_across_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    columns = (
        "id",
        "if(id % 10 = 0, 'small', 'large') AS key",
        "nullif(id * 7 % 13, 0) AS value",
    )
    df = spark.range(1000).selectExpr(*columns)
    sorted_rows = sorted(
        collect_rows(df),
        key=lambda row: (row["value"] is None, -(row["value"] or 0), row["id"]),
    )
    numbered = collect_rows(ordering.with_position(df, ["value DESC", "id"]))
    assert {row["position"]: row["id"] for row in numbered} == {
        n: row["id"] for n, row in enumerate(sorted_rows)
    }
    ranks = {
        row["id"]: n
        for group in group_rows(sorted_rows, "key").values()
        for n, row in enumerate(group, 1)
    }
    assert {
        row["id"]: row["rank"]
        for row in collect_rows(ordering.with_rank(df, ["key"], ["value DESC", "id"]))
    } == ranks


def test_aggregate_join_splits_skewed_key(spark, settings):
    settings(AGGRESSIVE_SKEW_JOIN_CONF)
    df = spark.range(50_000).selectExpr("id", "if(id % 20 = 0, id, -1) AS key")
    assert "skew=true" in final_plan(
        join_key_aggregates(df, df.groupBy("key").count(), ["key"])
    )


@pytest.fixture
def copies(spark):
    """Return 100,000 duplicates of one building (too many to compare pairwise) and one distinct building."""
    duplicate_geometry, other_geometry = (
        lit(plane.polygon(plane.box(x, 0, x + 10, 10))) for x in (0, 13)
    )
    df = spark.range(100_001).selectExpr(
        "id AS feature_id", "'20240801' AS day", "'x' AS dataset", "1L AS srid"
    )
    is_other = df.feature_id == 0
    return df.withColumns(
        {
            "oid": is_other.cast("string"),
            "geometry": when(is_other, other_geometry).otherwise(duplicate_geometry),
        }
    )


def test_duplicate_buildings_are_compared_once(copies):
    assert find_duplicate_footprints(copies).isEmpty()
    assert neighbours.find_nearest_building(copies).groupBy(
        "distance"
    ).count().collect() == [(3.0, 100_001)]
    complexes = (
        neighbours.find_building_complexes(copies)
        .groupBy("complex_id", "n_buildings")
        .count()
    )
    assert sorted(complexes.collect()) == [(0, 1, 1), (1, 100_000, 100_000)]


def test_duplicate_parcels_are_compared_once(copies):
    parcel_geometry = plane.polygon(
        plane.closed_ring((0, 0), (23, 0), (23, 10), (12, 10))
    )
    pairs = matches.match_buildings_within_parcels(
        copies, copies.withColumn("geometry", lit(parcel_geometry))
    )
    match_counts = pairs.groupBy(
        "building_feature_id", "parcel_identifier", "touches_boundary"
    ).count()
    assert sorted(match_counts.collect()) == [
        (0, "false", True, 100_000),
        (0, "true", True, 1),
    ]


def test_dbscan_clusters_dense_points_without_pairwise_comparison(spark):
    x_offset_expr = "array(0, 25, 80)[int(id % 3)]"
    columns = (
        "id AS feature_id",
        "1 AS scope",
        f"{x_offset_expr} + id / 150000 AS x",
        "id % 7 / 7 AS y",
    )
    points = spark.range(150_000).selectExpr(*columns)
    clusters = (
        cluster_dbscan(points, ["scope"], 30.0, 5).groupBy("role", "cluster_id").count()
    )
    assert sorted(clusters.collect()) == [("core", 0, 100_000), ("core", 2, 50_000)]


def test_nearest_building_skips_pairs_with_same_identifier(spark, monkeypatch):
    houses = [
        plane.polygon(plane.box(x, y, x + 8, y + 8))
        for x, y in product(range(0, 2000, 40), repeat=2)
    ]
    buildings = features(
        spark, [plane.polygon(plane.box(-20, 0, -10, 8)), *houses], "building_features"
    )
    original_search = nearest.far_candidates
    candidate_dfs = []
    monkeypatch.setattr(
        nearest,
        "far_candidates",
        lambda *args: candidate_dfs.append(original_search(*args)) or candidate_dfs[0],
    )
    rows = neighbours.find_nearest_building(
        buildings.withColumn("oid", expr("string(feature_id = 0)"))
    ).collect()
    assert {row.nearest_feature_id for row in rows} == {0, 1} and candidate_dfs[
        0
    ].count() == len(houses) - 1
    assert max(row.distance for row in rows) == pytest.approx(
        (1970**2 + 1952**2) ** 0.5
    )


def test_dense_clusters_are_connected_without_pairwise_comparison(spark, monkeypatch):
    # Only the longest box in cluster 1 connects to cluster 2; a separate box touches only the longest in cluster 3.
    boxes = [
        plane.box(x, 1, x + 10 + n / 100, 9) for x in (1, 17, 65) for n in range(300)
    ]
    boxes += [
        plane.box(1, 1, 16.5, 9),
        plane.box(16.5, 1, 20, 9),
        plane.box(65 + 10 + 2.99, 1, 90, 9),
    ]
    original_links, pair_counts = piles._links, []
    monkeypatch.setattr(
        piles,
        "_links",
        lambda pairs, predicate: pair_counts.append(pairs.count())
        or original_links(pairs, predicate),
    )
    layer = as_layer(features(spark, list(map(plane.polygon, boxes))))
    groups = group_rows(
        collect_rows(
            connected_components(
                piles.build_connectivity_edges(layer, Grid(["day"]), intersects)
            )
        ),
        "root",
    )
    assert sorted(map(len, groups.values())) == [301, 602] and sum(
        pair_counts
    ) < 2 * len(boxes)


def test_ring_shaped_parcel_is_compared_only_with_nearby_buildings(spark):
    street = plane.polygon(plane.box(0, 0, 1000, 1000), plane.box(10, 10, 990, 990))
    houses = [
        plane.polygon(plane.box(x, y, x + 5, y + 5))
        for x, y in product(range(0, 1000, 40), repeat=2)
    ]
    layers = (as_layer(features(spark, shapes)) for shapes in (houses, [street]))
    assert (
        join_nested_boxes(
            *layers, Grid(["day"]), ("house", "street"), lambda pairs: pairs
        ).count()
        == 49
    )


@pytest.mark.parametrize("rows_per_batch", [3, 10_000])
def test_component_membership_is_independent_of_batch_size(
    spark, settings, rows_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)})
    cycle_edges = [(n, (n + 7) % 20) for n in range(20)]
    branch_edges = [(20, 3), (21, 3), (22, 21)]
    df = spark.createDataFrame(
        [*cycle_edges, *branch_edges, (30, 30), (40, 41), (41, 40)],
        "node long, onward long",
    )
    groups = group_rows(
        collect_rows(with_component(df, "node", "onward", "label")), "label"
    ).values()
    assert sorted(sorted(row["node"] for row in group) for group in groups) == [
        list(range(23)),
        [30],
        [40, 41],
    ]


def test_edge_end_rows_are_generated_after_shuffle(spark):
    sawtooth_polygon = plane.polygon(
        plane.closed_ring(*((x, x % 2) for x in range(70)), (69, 9), (0, 9))
    )
    shapes = features(spark, [sawtooth_polygon, None, b""])
    assert shapes.select(inline(cover_changes("geometry", "geometry"))).count() == 72

    changes = overlay._compute_coverage_changes(
        shapes.union(shapes), ["day"], grid=None
    )
    assert sorted((row["edge"], row["left"]) for row in collect_rows(changes)) == list(
        product(range(72), (0, 0, 1, 1))
    )
    assert (
        final_plan(overlay._extract_boundary_pieces(changes, ["day"])).count(
            "Exchange hashpartitioning"
        )
        == 2
    )
