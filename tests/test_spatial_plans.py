"""Test the spatial jobs against brute-force reference implementations that use exact arithmetic."""

import math
import statistics
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from groundplan.operators import components
from groundplan.plans.export.tiles import export_parcel_tiles
from groundplan.plans.history import parcels as parcel_history
from groundplan.plans.history import renumbering
from groundplan.plans.spatial import borders, maps, matches, neighbours, open_land
from groundplan.sources.tables import read_table
from tests.support import plane
from tests.support.tables import (
    assert_rows,
    features,
    final_plan,
    frame,
    group_rows,
    filter_georeferenced,
    find_candidate_pairs,
    find_self_join_pairs,
    collect_rows,
)

DELIVERY_KEYS = ("day", "dataset", "srid")


def ids(building, parcel):
    return {
        "building_feature_id": building["feature_id"],
        "parcel_feature_id": parcel["feature_id"],
    }


def delivery(row):
    return tuple(row[key] for key in DELIVERY_KEYS)


@pytest.fixture(scope="module")
def contained(valid_data):
    return [
        (b, p)
        for b, p in find_candidate_pairs(valid_data.buildings, valid_data.parcels)
        if plane.within(b["shape"], p["shape"])
    ]


@pytest.fixture(scope="module")
def dropped(valid_data, contained):
    matched_ids = {building["feature_id"] for building, _ in contained}
    return [
        building
        for building in valid_data.buildings
        if building["feature_id"] not in matched_ids
    ]


@pytest.fixture(scope="module")
def vacant(valid_data):
    pairs = find_candidate_pairs(valid_data.buildings, valid_data.parcels)
    occupied_ids = {
        p["feature_id"] for b, p in pairs if plane.overlap(b["shape"], p["shape"]) > 0
    }
    building_deliveries = set(map(delivery, filter_georeferenced(valid_data.buildings)))
    return [
        p
        for p in filter_georeferenced(valid_data.parcels)
        if p["feature_id"] not in occupied_ids and delivery(p) in building_deliveries
    ]


def test_buildings_within_parcels(spark, valid_data, contained):
    expected = [
        ids(b, p)
        | {"building_identifier": b["oid"], "parcel_identifier": p["oid"]}
        | {"touches_boundary": plane.boundaries_touch(b["shape"], p["shape"])}
        for b, p in contained
    ]
    assert_rows(matches.run_buildings_within_parcels(spark, valid_data.path), expected)


def test_building_setbacks(spark, valid_data, contained):
    setbacks = (
        (b, p, plane.boundary_distance(b["shape"], p["shape"])) for b, p in contained
    )
    expected = [
        ids(b, p) | {"type": b["funktion"], "setback": dist, "too_close": dist < 3}
        for b, p, dist in setbacks
    ]
    assert_rows(matches.run_building_setbacks(spark, valid_data.path), expected)


def test_cross_dataset_matches(spark, valid_data, dropped):
    expected = [
        ids(b, p)
        | {
            "building_dataset": b["dataset"],
            "parcel_dataset": p["dataset"],
            "district": p["gemarkung"],
        }
        for b, p in find_candidate_pairs(
            dropped, valid_data.parcels, keys=("day", "srid")
        )
        if plane.within(b["shape"], p["shape"])
    ]
    assert expected
    assert_rows(matches.run_cross_dataset_matches(spark, valid_data.path), expected)


def test_straddling_building_shares(spark, valid_data, dropped):
    overlaps = (
        (b, p, plane.overlap(b["shape"], p["shape"]))
        for b, p in find_candidate_pairs(dropped, valid_data.parcels)
    )
    expected = [
        ids(b, p) | {"overlap_area": a, "share": a / b["shape"].area}
        for b, p, a in overlaps
        if a > 0.01
    ]
    assert_rows(
        matches.run_straddling_building_shares(spark, valid_data.path), expected
    )


def test_unmatched_buildings(spark, valid_data, dropped):
    parcel_deliveries = set(map(delivery, filter_georeferenced(valid_data.parcels)))
    pairs = find_candidate_pairs(dropped, valid_data.parcels)
    crossing_ids = {
        b["feature_id"] for b, p in pairs if plane.overlap(b["shape"], p["shape"])
    }

    def get_unmatched_reason(building):
        reasons = {
            "no_shape": not building["shape"],
            "no_system": building["srid"] is None,
            "no_parcels": delivery(building) not in parcel_deliveries,
            "crosses": building["feature_id"] in crossing_ids,
        }
        return next((name for name, applies in reasons.items() if applies), "outside")

    expected = [
        building | {"reason": get_unmatched_reason(building)} for building in dropped
    ]
    assert len({row["reason"] for row in expected}) == 5
    assert_rows(matches.run_unmatched_buildings(spark, valid_data.path), expected)


def test_reprojection_match_loss(spark, valid_data):
    expected = [
        ids(b, p)
        | {
            "change": "lost" if was_within else "gained",
            "building_area": b["shape"].area,
        }
        for b, p in find_candidate_pairs(*valid_data.in_degrees, reach=10)
        if (was_within := plane.within(b["shape"], p["shape"]))
        != plane.within(b["converted"], p["converted"])
    ]
    assert expected
    assert_rows(matches.run_reprojection_match_loss(spark, valid_data.path), expected)


def test_vacant_parcels(spark, valid_data, vacant):
    expected = [
        p
        | {
            "district": p["gemarkung"],
            "registered_area": p["flaeche"],
            "measured_area": p["shape"].area,
        }
        for p in vacant
    ]
    assert_rows(open_land.run_vacant_parcels(spark, valid_data.path), expected)


def group_totals(rows, are_connected, column_names):
    areas = {row["feature_id"]: row["shape"].area for row in rows}
    edges = (
        (a["feature_id"], b["feature_id"])
        for a, b in find_self_join_pairs(rows)
        if are_connected(a["shape"], b["shape"])
    )
    return [
        {
            "feature_id": member,
            **dict(
                zip(column_names, (min(group), len(group), sum(map(areas.get, group))))
            ),
        }
        for member, group in plane.groups_of(areas, edges).items()
    ]


def test_vacant_land_assemblies(spark, valid_data, vacant):
    column_names = ("site_id", "n_parcels", "site_area")
    expected = group_totals(
        vacant, lambda a, b: plane.shared_length(a, b) > 0.01, column_names
    )
    assert_rows(open_land.run_vacant_land_assemblies(spark, valid_data.path), expected)


def test_building_complexes(spark, valid_data):
    column_names = ("complex_id", "n_buildings", "complex_area")
    expected = group_totals(
        filter_georeferenced(valid_data.buildings), plane.intersects, column_names
    )
    assert_rows(neighbours.run_building_complexes(spark, valid_data.path), expected)


def latest_per_oid(rows):
    groups = group_rows(
        (row for row in filter_georeferenced(rows) if row["oid"] is not None),
        "day",
        "dataset",
        "oid",
    )
    return [max(group, key=lambda row: row["feature_id"]) for group in groups.values()]


def test_potential_with_vacant_land(spark, valid_data):
    parcels = [
        p
        for p in latest_per_oid(valid_data.parcels)
        if (p["gemarkung"] or "").strip(" ")
    ]
    built_areas = Counter()
    for building, parcel in find_candidate_pairs(
        latest_per_oid(valid_data.buildings), parcels
    ):
        built_areas[parcel["feature_id"]] += plane.overlap(
            building["shape"], parcel["shape"]
        )
    expected = []
    for (day, district), group in group_rows(parcels, "day", "gemarkung").items():
        areas, land_area = [built_areas[p["feature_id"]] for p in group], sum(
            p["shape"].area for p in group
        )
        expected.append(
            {
                "day": day,
                "district": district,
                "n_parcels": len(group),
                "n_vacant": sum(area <= 0.01 for area in areas),
            }
            | {"land_area": land_area, "built_area": sum(areas)}
            | {"area_ratio": land_area / sum(areas) if max(areas) > 0.01 else None}
        )
    assert_rows(
        open_land.run_potential_with_vacant_land(spark, valid_data.path), expected
    )


def sampled_clear_area(parcel, buildings):
    """Estimate the buildable area by checking the setback at about 15,000 evenly distributed points in the parcel."""
    low, high = np.reshape(parcel.box, (2, 2))
    n_points = int(15_000 * np.prod(high - low) / parcel.area)
    points = low + (high - low) * (
        (np.arange(n_points)[:, None] + 0.5) * [1 / n_points, (5**0.5 - 1) / 2] % 1
    )
    for index, shape in enumerate((parcel, *buildings)):
        points = points[shape.covers(points) == (index == 0)]
        points = points[shape.boundary_gaps(points) >= 3]
    return len(points) / n_points * np.prod(high - low)


def test_buildable_area(spark, valid_data):
    parcels = {
        p["feature_id"]: p
        for p in filter_georeferenced(valid_data.parcels)
        if p["day"] == "20240801"
    }
    nearby_buildings = {parcel_id: [] for parcel_id in parcels}
    for parcel, building in find_candidate_pairs(
        parcels.values(), valid_data.buildings, reach=3
    ):
        nearby_buildings[parcel["feature_id"]].append(building["shape"])
    rows = collect_rows(open_land.run_buildable_area(spark, valid_data.path))
    assert sorted(row["feature_id"] for row in rows) == sorted(parcels)
    for row in rows:
        shape = parcels[row["feature_id"]]["shape"]
        assert (
            0
            <= row["buildable_area"]
            <= row["measured_area"]
            == pytest.approx(shape.area)
        )
        expected = sampled_clear_area(shape, nearby_buildings[row["feature_id"]])
        assert row["buildable_area"] == pytest.approx(
            expected, abs=1 + 0.02 * shape.area
        ), row


@pytest.mark.parametrize(
    ("setback", "expected"), [(0, 1500), (2, 36 * 36 - 100 - 80 - 4 * math.pi), (21, 0)]
)
def test_buildable_area_with_single_building(spark, setback, expected):
    parcels = features(spark, [plane.polygon(plane.box(0, 0, 40, 40))])
    buildings = features(
        spark, [plane.polygon(plane.box(15, 15, 25, 25))] * 2, "building_features"
    )
    (row,) = collect_rows(open_land.buildable_area(buildings, parcels, setback=setback))
    assert row["buildable_area"] == pytest.approx(expected, abs=2)


def test_buildable_area_handles_zero_area_footprint_and_huge_parcels(spark):
    parcel_rings = [
        plane.box(0, 0, 20, 20),
        plane.box(100, 0, 60_100, 9),
        plane.box(1e100, 1e100, 3e100, 3e100),
    ]
    point_df = features(spark, [plane.polygon([(10, 10)] * 4)], "building_features")
    result = open_land.buildable_area(
        point_df, features(spark, list(map(plane.polygon, parcel_rings)))
    ).orderBy("feature_id")
    assert [row.buildable_area for row in result.collect()] == pytest.approx(
        [167.7, 3 * 59_994, 4e200], rel=0.01
    )


def test_parcel_neighbours(spark, data):
    expected = [
        {
            "first_feature_id": a["feature_id"],
            "second_feature_id": b["feature_id"],
            "shared_length": length,
        }
        for a, b in find_self_join_pairs(data.parcels)
        if (length := plane.shared_length(a["shape"], b["shape"])) > 0.01
    ]
    assert_rows(neighbours.run_parcel_neighbours(spark, data.path), expected)


def test_parcel_neighbours_counts_duplicate_segments_once(spark):
    with_spike = plane.polygon(
        plane.closed_ring((0, 0), (10, 0), (10, 20), (10, 10), (0, 10))
    )
    with_hole = plane.polygon(plane.box(20, 0, 30, 10), plane.box(20, 2, 24, 6))
    result = neighbours.find_parcel_neighbours(
        features(
            spark, [with_spike, plane.polygon(plane.box(10, 0, 20, 20)), with_hole]
        )
    )
    assert sorted(result.collect()) == [(0, 1, 20), (1, 2, 10)]


def test_district_adjacency(spark, data):
    district_parcels = [
        p
        for p in data.with_shapes("survey_parcels")
        if (p["gemarkung"] or "").strip(" ")
    ]
    border_pairs = {}
    for pair in find_self_join_pairs(district_parcels, keys=("day", "srid")):
        a, b = sorted(pair, key=lambda parcel: parcel["gemarkung"])
        if a["gemarkung"] != b["gemarkung"] and plane.shared_length(
            a["shape"], b["shape"]
        ):
            border_pairs.setdefault(
                (a["day"], a["srid"], a["gemarkung"], b["gemarkung"]), []
            ).append((a, b))
    expected = []
    for key, pairs in border_pairs.items():
        side_shapes = (
            plane.Shape([rings for p in side for rings in p["shape"].polygons])
            for side in zip(*pairs)
        )
        counts = (len({p["oid"] for p in side} - {None}) for side in zip(*pairs))
        expected.append((*key, plane.shared_length(*side_shapes), *counts))
    result = borders.run_district_adjacency(spark, data.path)
    assert_rows(
        result, [dict(zip(result.columns, row)) for row in expected if row[4] > 0.01]
    )


def test_renumbered_buildings(spark, data):
    rings = {
        "square": plane.box(0.1, 0.1, 8.1, 8.1),
        "half": plane.box(0.1, 0.1, 4.1, 8.1),
    }
    rings |= {"turned": rings["square"][::-1], "moved": plane.box(1.1, 0.1, 9.1, 8.1)}
    synthetic_rows = [
        {
            "feature_id": -n,
            "dataset": "hand",
            "srid": 1,
            "oid": oid,
            "geometry": plane.polygon(rings[oid]),
        }
        | {
            "day": "20231101" if oid == "square" else "20240801",
            "shape": plane.Shape([[rings[oid]]]),
        }
        for n, oid in enumerate(rings, 10**9)
    ]
    rows = [
        b
        for b in data.with_shapes("survey_buildings")
        if not (b["shape"] and b["shape"].crosses_itself)
    ] + synthetic_rows
    expected = []
    for group in group_rows(
        sorted(rows, key=lambda b: (b["day"], b["feature_id"])), "dataset"
    ).values():
        for snapshots in pairwise(group_rows(group, "day").values()):
            excluded_oids = {b["oid"] for b in snapshots[0]} & {
                b["oid"] for b in snapshots[1]
            } | {None}
            old, new = (
                {
                    b["oid"]: b
                    for b in filter_georeferenced(snapshot)
                    if b["oid"] not in excluded_oids
                }.values()
                for snapshot in snapshots
            )
            for a, b in find_candidate_pairs(old, new, keys=["srid"]):
                overlap = plane.overlap(a["shape"], b["shape"])
                similarity = overlap and float(
                    overlap / (a["shape"].exact_area + b["shape"].exact_area - overlap)
                )
                if similarity > 0.5:
                    expected.append(
                        b
                        | {
                            "old_oid": a["oid"],
                            "new_oid": b["oid"],
                            "similarity": similarity,
                        }
                    )
    result = collect_rows(
        renumbering.find_renumbered_buildings(frame(spark, "survey_buildings", rows))
    )
    assert_rows(result, expected)
    synthetic_similarities = {
        row["new_oid"]: row["similarity"] for row in result if row["dataset"] == "hand"
    }
    assert synthetic_similarities == {"turned": 1, "moved": pytest.approx(7 / 9)}


def test_nearest_building(spark, valid_data):
    buildings = {
        row["feature_id"]: row for row in filter_georeferenced(valid_data.buildings)
    }
    deliveries = group_rows(buildings.values(), *DELIVERY_KEYS)
    rows = collect_rows(neighbours.run_nearest_building(spark, valid_data.path))
    assert sorted(row["feature_id"] for row in rows) == sorted(buildings)
    for row in rows:
        building, min_dist = buildings[row["feature_id"]], math.inf
        candidates = {
            other["feature_id"]: other["shape"]
            for other in deliveries[delivery(building)]
            if other is not building
            and (building["oid"] is None or other["oid"] != building["oid"])
        }
        for bbox_dist, key in sorted(
            (plane.box_distance(building["shape"].box, shape.box), key)
            for key, shape in candidates.items()
        ):
            if bbox_dist < min_dist:
                min_dist = min(
                    min_dist, plane.distance(building["shape"], candidates[key])
                )
        if candidates:
            assert row["distance"] == pytest.approx(min_dist, abs=1e-6)
            assert plane.distance(
                building["shape"], candidates[row["nearest_feature_id"]]
            ) == pytest.approx(min_dist, abs=1e-6)
        else:
            assert row["distance"] is None and row["nearest_feature_id"] is None


def test_neighbourhood_density(spark, valid_data):
    deliveries = group_rows(filter_georeferenced(valid_data.buildings), *DELIVERY_KEYS)
    expected = []
    for parcel in filter_georeferenced(valid_data.parcels):
        nearby = [
            b
            for b in deliveries[delivery(parcel)]
            if math.dist(b["shape"].centre, parcel["shape"].centre) <= 100
        ]
        floors = [b["anzahlgs"] for b in nearby if (b["anzahlgs"] or 0) >= 1]
        expected.append(
            parcel
            | {
                "n_buildings": len(nearby),
                "built_area": sum(b["shape"].area for b in nearby),
            }
            | {"median_floors": statistics.median(floors) if floors else None}
        )
    assert_rows(neighbours.run_neighbourhood_density(spark, valid_data.path), expected)


def test_settlement_clusters(spark, valid_data):
    adjacency = {}
    for rows in group_rows(
        filter_georeferenced(valid_data.buildings), "day", "srid"
    ).values():
        centres = np.array([row["shape"].centre for row in rows])
        keys = np.array([row["feature_id"] for row in rows])
        for key, centre in zip(keys.tolist(), centres):
            adjacency[key] = keys[
                ((centres - centre) ** 2).sum(axis=1) <= 30**2
            ].tolist()
    core_ids = {
        key for key, neighbour_ids in adjacency.items() if len(neighbour_ids) >= 5
    }
    groups = plane.groups_of(
        core_ids,
        (
            (core, other)
            for core in core_ids
            for other in adjacency[core]
            if other in core_ids
        ),
    )
    cluster_by_core = {core: min(group) for core, group in groups.items()}
    expected = []
    for key, neighbour_ids in adjacency.items():
        cluster_id = min(
            (cluster_by_core[other] for other in neighbour_ids if other in core_ids),
            default=None,
        )
        role = (
            "core"
            if key in core_ids
            else "isolated" if cluster_id is None else "border"
        )
        expected.append({"feature_id": key, "role": role, "cluster_id": cluster_id})
    assert_rows(neighbours.run_settlement_clusters(spark, valid_data.path), expected)


@pytest.fixture(scope="module")
def lineage(valid_data):
    links = []
    for (dataset,), rows in group_rows(valid_data.parcels, "dataset").items():
        snapshots = sorted(group_rows(rows, "day").items())
        for (_, before), ((day,), after) in zip(snapshots, snapshots[1:]):
            retained_oids = {row["oid"] for row in before} & {
                row["oid"] for row in after
            }
            retired = [
                row for row in latest_per_oid(before) if row["oid"] not in retained_oids
            ]
            added = [
                row for row in latest_per_oid(after) if row["oid"] not in retained_oids
            ]
            links += [
                {
                    "dataset": dataset,
                    "day": day,
                    "old_oid": a["oid"],
                    "new_oid": b["oid"],
                    "overlap_area": area,
                }
                for a, b in find_candidate_pairs(retired, added, keys=("srid",))
                if (area := plane.overlap(a["shape"], b["shape"])) > 1
            ]
    return links


def test_parcel_lineage(spark, valid_data, lineage):
    degree = Counter(
        (link["dataset"], link["day"], link[end])
        for link in lineage
        for end in ("old_oid", "new_oid")
    )
    kinds = {
        (True, False): "split",
        (False, True): "merge",
        (True, True): "reshaped",
        (False, False): "renumbered",
    }
    expected = []
    for link in lineage:
        has_multiple_links = tuple(
            degree[link["dataset"], link["day"], link[end]] > 1
            for end in ("old_oid", "new_oid")
        )
        expected.append(link | {"kind": kinds[has_multiple_links]})
    assert_rows(parcel_history.run_parcel_lineage(spark, valid_data.path), expected)


def test_parcel_ancestry(spark, valid_data, lineage):
    parents = group_rows(lineage, "dataset", "new_oid")
    expected = []
    for dataset, oid in list(parents):
        generations, queue = {oid: 0}, [oid]
        for current in queue:
            for ancestor in {
                link["old_oid"] for link in parents[dataset, current]
            } - set(generations):
                generations[ancestor] = generations[current] + 1
                queue.append(ancestor)
        for ancestor in queue[1:]:
            expected.append(
                {
                    "dataset": dataset,
                    "oid": oid,
                    "ancestor_oid": ancestor,
                    "generations": generations[ancestor],
                }
            )
    assert max(row["generations"] for row in expected) > 1
    assert_rows(parcel_history.run_parcel_ancestry(spark, valid_data.path), expected)


def find_exposed_segments(shapes):
    """Return the boundary segments of the union of the shapes, found by testing a point just outside each segment."""
    segments = set()
    for shape in shapes:
        candidates = [
            other for other in shapes if plane.box_distance(shape.box, other.box) == 0
        ]
        for a, b in shape.edges:
            split_points = {a, b}
            for c, d in (
                other.edges[n]
                for other in candidates
                for n in other.edges_near(plane.bounds((a, b)))
            ):
                side_a, side_b = plane.orientation(c, d, a), plane.orientation(c, d, b)
                if (
                    side_a * side_b < 0
                    and plane.orientation(a, b, c) * plane.orientation(a, b, d) <= 0
                ):
                    split_points.add(
                        tuple(
                            u + (v - u) * side_a / (side_a - side_b)
                            for u, v in zip(a, b)
                        )
                    )
                if plane.orientation(a, b, c) == 0 and min(a, b) < c < max(a, b):
                    split_points.add(c)
            split_points = sorted(split_points, reverse=b < a)
            outward_offset = (
                np.array([b[1] - a[1], a[0] - b[0]], float) / math.dist(a, b) * 1e-7
            )
            for segment in zip(split_points, split_points[1:]):
                probe = (
                    np.mean(np.array(segment, float), axis=0, keepdims=True)
                    + outward_offset
                )
                if not any(other.covers(probe)[0] for other in candidates):
                    segments.add(segment)
    return segments


def test_dissolve_districts(spark, valid_data):
    district_parcels = (
        p
        for p in filter_georeferenced(valid_data.parcels)
        if (p["gemarkung"] or "").strip(" ")
    )
    expected = []
    for key, group in group_rows(district_parcels, *DELIVERY_KEYS, "gemarkung").items():
        segments = find_exposed_segments({p["shape"] for p in group})
        area = sum(plane.orientation((0, 0), *segment) for segment in segments) / 2
        perimeter = sum(math.dist(*segment) for segment in segments)
        expected.append(
            group[0]
            | {
                "district": key[-1],
                "n_parcels": len(group),
                "area": area,
                "perimeter": perimeter,
            }
        )
    rows = collect_rows(maps.run_dissolve_districts(spark, valid_data.path))
    for row in rows:
        assert row["geometry"][:5] == plane.multipolygon()[:5]
        outline = plane.shape_of(row.pop("geometry"))
        assert not outline.crosses_itself and outline.area == pytest.approx(row["area"])
    assert_rows(rows, expected, tolerance=1e-5)


def test_dissolve_preserves_holes_and_island(spark):
    streets = [
        plane.box(*corners)
        for n in range(0, 310, 10)
        for corners in ((n, 0, n + 1, 301), (0, n, 301, n + 1))
    ]
    island = plane.polygon(plane.box(2, 2, 8, 8), plane.box(4, 4, 6, 6))
    (row,) = collect_rows(
        maps.dissolve_districts(
            features(spark, [*map(plane.polygon, streets), island], gemarkung="Grid")
        )
    )
    assert sorted(map(len, plane.shape_of(row["geometry"]).polygons)) == [2, 901]
    assert (row["area"], row["perimeter"]) == (
        301**2 - 900 * 81 + 32,
        4 * 301 + 900 * 36 + 32,
    )


def test_dissolve_links_outline_across_tasks_only_at_cell_boundaries(
    spark, monkeypatch
):
    node_counts = []
    materialize_counting = components.materialize_counting

    def record_node_count(roots, condition):
        materialized_df, n_matching = materialize_counting(roots, condition)
        node_counts.append(materialized_df.count())
        return materialized_df, n_matching

    monkeypatch.setattr(components, "materialize_counting", record_node_count)
    street = [plane.polygon(plane.box(x, 0, x + 4, 16)) for x in range(-800, 800, 4)]
    (row,) = collect_rows(
        maps.dissolve_districts(features(spark, street, gemarkung="Street"))
    )
    assert [len(ring) for ring in plane.shape_of(row["geometry"]).rings] == [803]
    assert (row["area"], row["perimeter"]) == (1600 * 16, 2 * 1616)
    assert 0 < sum(node_counts) < 50


def test_dissolve_handles_null_duplicate_and_zero_area_parcels(spark):
    # The two squares touch at a corner shared by four grid cells.
    squares = [
        plane.polygon(plane.box(-5, -5, 0, 0)),
        plane.polygon(plane.box(0, 0, 5, 5)),
    ]
    corner_df = features(
        spark, [*squares, None, b""], gemarkung="Corner", dataset="odd"
    )
    zero_area_df = features(
        spark, [None] * 4 + [plane.polygon(plane.box(0, 0, 5, 0))], gemarkung="Flat"
    )
    no_district_df = features(spark, squares, gemarkung=" ").union(
        features(spark, squares)
    )
    rows = collect_rows(
        maps.dissolve_districts(
            corner_df.union(corner_df).union(zero_area_df).union(no_district_df)
        )
    )
    actual = {
        row["district"]: (
            row["n_parcels"],
            row["geometry"][5],
            row["area"],
            row["perimeter"],
        )
        for row in rows
    }
    assert actual == {"Corner": (4, 2, 50, 40), "Flat": (1, 0, 0, 0)}
    assert collect_rows(maps.dissolve_districts(no_district_df)) == []


def test_parcel_tiles(spark, valid_data, tmp_path):
    def project_to_pixels(ring):
        mercator = (
            (lon / 360, math.log(math.tan(math.radians(45 + lat / 2))) / math.tau)
            for lon, lat in ring
        )
        return [
            ((0.5 + x) * 2**zoom * 4096, (0.5 - y) * 2**zoom * 4096)
            for x, y in mercator
        ]

    latest_parcels = [p for p in valid_data.in_degrees[1] if p["day"] == "20240801"]
    expected = {}
    for parcel, zoom in product(latest_parcels, (17, 18)):
        shape = parcel["converted"].mapped(project_to_pixels)
        west, north, east, south = (int(bound // 4096) for bound in shape.box)
        for x, y in product(range(west, east + 1), range(north, south + 1)):
            tile = plane.Shape(
                [[plane.box(x * 4096, y * 4096, (x + 1) * 4096, (y + 1) * 4096)]]
            )
            expected[zoom, x, y, parcel["feature_id"]] = float(
                plane.overlap(shape, tile)
            )
    parcels, crs_df = (
        read_table(spark, valid_data.path, name)
        for name in ("parcel_features", "coordinate_systems")
    )
    polar_df = features(
        spark, [plane.polygon(plane.box(500_000, 9_600_000, 500_010, 9_600_010))]
    )
    for row in collect_rows(
        export_parcel_tiles(
            parcels.union(polar_df), crs_df, str(tmp_path), min_zoom=17, max_zoom=18
        )
    ):
        clipped = plane.shape_of(row["geometry"])
        area = expected.pop(tuple(row.values())[:4])
        assert (
            row["geometry"][1] == 6
            and not clipped.crosses_itself
            and 0 <= min(clipped.box) <= max(clipped.box) <= 4096
        )
        assert [row["piece_area"], clipped.area] == pytest.approx(
            [area] * 2, rel=1e-4, abs=1
        )
    assert max(expected.values(), default=0) < 1
    skipped = Counter(
        row.reason
        for row in spark.read.parquet(f"{tmp_path}/_skipped/commit=*").collect()
    )
    assert skipped["beyond_map"] == 1
    assert skipped.total() == parcels.filter("day = '20240801'").count() + 1 - len(
        latest_parcels
    )


def exceeds_tolerance(points, start, stop):
    """Return whether any vertex between two retained vertices is more than 0.5 from the segment joining them."""
    return (
        plane.distances_to_segments(
            points[start : stop + 1], np.array([[points[start], points[stop]]])
        ).max()
        > 0.5
    )


def test_simplify_parcel_outlines(spark, data):
    shapes = {p["feature_id"]: p["shape"] for p in data.parcels if p["shape"]}
    rows = collect_rows(maps.run_simplify_parcel_outlines(spark, data.path))
    assert sorted(row["feature_id"] for row in rows) == sorted(shapes)
    for row in rows:
        before = shapes[row["feature_id"]]
        after = plane.shape_of(row["geometry"])
        assert (row["n_points_before"], row["n_points_after"]) == (
            len(before.points),
            len(after.points),
        )
        assert list(map(len, before.polygons)) == list(map(len, after.polygons))
        for ring, simplified in zip(before.rings, after.rings):
            indices = [0]
            for point in simplified[1:-1]:
                indices.append(ring.index(point, indices[-1] + 1))
            indices.append(len(ring) - 1)
            assert simplified[0] == ring[0] and not any(
                exceeds_tolerance(ring, *span) for span in zip(indices, indices[1:])
            )
            assert len(simplified) == 4 or all(
                exceeds_tolerance(ring, *span) for span in zip(indices, indices[2:])
            )


def test_buildings_in_window(spark, data, tmp_path, settings):
    window = plane.Shape([[plane.box(*maps.DEFAULT_MAP_WINDOW)]])
    shapes = (
        (row, plane.shape_of(row["geometry"])) for row in data.rows["stored_buildings"]
    )
    intersecting = (
        (row, shape)
        for row, shape in shapes
        if shape and plane.intersects(shape, window)
    )
    expected = [
        row | {"fully_inside": plane.within(shape, window)}
        for row, shape in intersecting
    ]
    assert {row["fully_inside"] for row in expected} == {True, False}
    assert_rows(maps.run_buildings_in_window(spark, data.path), expected)

    settings({"spark.sql.maxMetadataStringLength": "1000"})
    clustered_df = maps.save_spatially_clustered(
        read_table(spark, data.path, "stored_buildings"), str(tmp_path)
    )
    in_window_df = maps.find_buildings_in_window(clustered_df, *maps.DEFAULT_MAP_WINDOW)
    assert "LessThanOrEqual(xmin,7.618)" in final_plan(in_window_df)
    assert_rows(in_window_df, expected)


def test_built_area_tiles(spark, data):
    tiled_rows = []
    for row in data.rows["stored_buildings"]:
        lon, lat = (
            plane.shape_of(row["geometry"]).centre if row["geometry"] else (0, 90)
        )
        for zoom in range(8, 17) if abs(lat) <= 85.05 else []:
            x = lon / 360 + 0.5
            y = 0.5 - math.atanh(math.sin(math.radians(lat))) / (2 * math.pi)
            tiled_rows.append(
                row
                | {"zoom": zoom, "tile_x": int(x * 2**zoom), "tile_y": int(y * 2**zoom)}
            )
    expected = []
    for rows in group_rows(tiled_rows, "zoom", "tile_x", "tile_y").values():
        areas = {
            kind: sum(row["area"] or 0 for row in group)
            for (kind,), group in group_rows(rows, "type").items()
        }
        main_type = min((-area, kind is None, kind) for kind, area in areas.items())[2]
        expected.append(
            rows[0]
            | {
                "n_buildings": len(rows),
                "built_area": sum(areas.values()),
                "main_type": main_type,
            }
        )
    assert_rows(maps.run_built_area_tiles(spark, data.path), expected)
