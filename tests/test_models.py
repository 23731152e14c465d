"""Tests for the models, evaluated on held-out rows."""

import math
import random
import statistics
from collections import Counter
from itertools import product

import numpy as np
import pytest

from groundplan.plans.models.buildings import classify_building_use, impute_floors
from groundplan.plans.models.construction import predict_new_construction
from groundplan.plans.models.districts import cluster_districts
from groundplan.sources.tables import read_features
from tests.support import made_up, plane
from tests.support.tables import (
    assert_rows,
    frame,
    group_rows,
    filter_georeferenced,
    find_candidate_pairs,
    collect_rows,
)

# Synthetic building types: (use, typical width, typical floor count).
BUILDING_TYPES = [
    ("Garage", 4, 1),
    ("Wohnhaus", 10, 2),
    ("Wohnblock", 18, 6),
    ("Halle", 40, 1),
    ("Turm", 6, 9),
]
DELIVERY = {"day": "20240801", "dataset": "made-up", "srid": 25832}


@pytest.fixture(scope="module")
def town():
    rng, rows = random.Random(4), []
    for i in range(1500):
        use, width, floors = rng.choice(BUILDING_TYPES)
        rows.append(
            DELIVERY
            | {
                "feature_id": i,
                "geometry": plane.polygon(
                    plane.box(0, 0, width * rng.uniform(0.8, 1.2), width)
                ),
            }
            | {"funktion": rng.choice([use] * 20 + [None, " ", f"Rare {i}"])}
            | {"anzahlgs": rng.choice([floors] * 10 + [floors + 1, None, 0, 99])}
        )
    edge_case_geometries = [None, b"junk", made_up.BOW_TIE, plane.polygon([(1, 1)] * 4)]
    edge_case_geometries.append(plane.polygon(plane.box(0, 0, 1e300, 1e300)))
    return rows + [
        DELIVERY | {"feature_id": -i, "geometry": wkb}
        for i, wkb in enumerate(edge_case_geometries, 1)
    ]


def mask_held_out_labels(rows, column):
    return [
        row | {column: None} if row["feature_id"] % 5 == 0 else row
        for row in reversed(rows)
    ]


def test_floor_imputation_beats_median_baseline_without_label_leakage(spark, town):
    result = impute_floors(frame(spark, "building_features", town))
    rows = collect_rows(result.predictions)
    assert len(rows) == len(town) - 2 and all(
        1 <= row["predicted_floors"] <= 50 for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["known_floors"]]
    errors = [
        abs(row["predicted_floors"] - row["known_floors"]) for row in held_out_rows
    ]
    assert result.held_out_scores["mean_absolute_error"] == pytest.approx(
        statistics.mean(errors)
    )
    assert statistics.mean(errors) < 0.6 * result.held_out_scores["baseline_error"]
    masked_result = impute_floors(
        frame(spark, "building_features", mask_held_out_labels(town, "anzahlgs"))
    )
    assert_rows(masked_result.predictions.drop("known_floors"), rows)


def test_use_classifier_beats_majority_baseline_without_label_leakage(spark, town):
    result = classify_building_use(frame(spark, "building_features", town))
    rows = collect_rows(result.predictions)
    training_labels = {row["known_type"] for row in rows if not row["held_out"]} - {
        None
    }
    assert len(rows) == len(town) - 2
    assert all(
        row["predicted_type"] in training_labels and 0 <= row["confidence"] <= 1
        for row in rows
    )
    is_correct = [
        row["predicted_type"] == row["known_type"]
        for row in rows
        if row["held_out"] and row["known_type"]
    ]
    assert result.held_out_scores["accuracy"] == pytest.approx(
        statistics.mean(is_correct)
    )
    assert (
        statistics.mean(is_correct) > result.held_out_scores["baseline_accuracy"] + 0.25
    )
    masked_result = classify_building_use(
        frame(spark, "building_features", mask_held_out_labels(town, "funktion"))
    )
    assert_rows(masked_result.predictions.drop("known_type"), rows)


def test_models_handle_high_cardinality_building_use(spark):
    rows = [
        DELIVERY
        | {
            "feature_id": 7 * use_id + replica * 2101,
            "funktion": f"Use {use_id}",
            "anzahlgs": 1 + use_id * 7 % 20,
        }
        | {"geometry": plane.polygon(plane.box(0, 0, 5 + use_id // 20, 10))}
        for use_id, replica in product(range(300), range(10))
    ]
    buildings_df = frame(spark, "building_features", rows)
    assert classify_building_use(buildings_df).held_out_scores["accuracy"] > 0.9
    assert impute_floors(buildings_df).held_out_scores["mean_absolute_error"] < 0.1
    predictions_df = classify_building_use(
        buildings_df, max_training_rows=5
    ).predictions
    assert (
        predictions_df.count() == len(rows)
        and predictions_df.select("predicted_type").distinct().count() <= 5
    )


@pytest.mark.parametrize(
    "known", [{"funktion": None, "anzahlgs": None}, {"funktion": "Turm", "anzahlgs": 3}]
)
def test_models_handle_single_building_with_or_without_labels(spark, town, known):
    buildings_df = frame(spark, "building_features", [town[1] | known])
    assert impute_floors(buildings_df).predictions.first().predicted_floors == (
        known["anzahlgs"] or 1
    )
    assert (
        classify_building_use(buildings_df).predictions.first().predicted_type
        == known["funktion"]
    )


def test_predicts_construction_on_vacant_parcels(spark):
    rng, buildings, parcels = random.Random(6), [], []
    for i in range(1200):
        previous_row = DELIVERY | {
            "day": "20240501",
            "feature_id": i,
            "oid": f"old {i}",
        }
        x = 30 * i
        parcel_geometry = plane.polygon(plane.box(x, 0, x + 30, 30))
        house, annex = (plane.polygon(plane.box(x, y, x + 9, y + 9)) for y in (0, 15))
        parcels.append(previous_row | {"geometry": parcel_geometry})
        is_vacant = rng.random() < 0.5
        buildings += [] if is_vacant else [previous_row | {"geometry": house}]
        if rng.random() < (0.8 if is_vacant else 0.2):
            buildings.append(
                DELIVERY
                | {"feature_id": 5000 + i, "oid": f"new {i}", "geometry": annex}
            )
    layers = frame(spark, "building_features", buildings), frame(
        spark, "parcel_features", parcels
    )
    result = predict_new_construction(*layers)
    rows = collect_rows(result.predictions)
    rows_by_split_and_label = group_rows(rows, "held_out", "built")
    positive_scores, negative_scores = (
        np.array([row["score"] for row in rows_by_split_and_label[True, label]])
        for label in (True, False)
    )
    area_under_roc = (
        np.sign(positive_scores[:, None] - negative_scores).mean() + 1
    ) / 2
    assert area_under_roc > 0.7 and result.held_out_scores[
        "area_under_roc"
    ] == pytest.approx(area_under_roc)
    assert_rows(
        predict_new_construction(
            *(layer.repartition(3) for layer in layers)
        ).predictions,
        rows,
    )


def test_construction_labels(spark, valid_data):
    before, after = (
        [row for row in valid_data.buildings if row["day"] == day]
        for day in ("20240501", "20240801")
    )
    existing_keys = {(row["dataset"], row["oid"]) for row in before}
    datasets = {row["dataset"] for row in before} & {row["dataset"] for row in after}
    candidates = [
        p
        for p in filter_georeferenced(valid_data.parcels)
        if p["day"] == "20240501" and p["dataset"] in datasets
    ]
    new_buildings = [
        row
        for row in after
        if row["oid"] is not None and (row["dataset"], row["oid"]) not in existing_keys
    ]
    pairs = find_candidate_pairs(new_buildings, candidates, keys=("dataset", "srid"))
    built_parcel_ids = {
        p["feature_id"] for b, p in pairs if plane.within(b["shape"], p["shape"])
    }
    expected = [
        p
        | {
            "built": p["feature_id"] in built_parcel_ids,
            "held_out": p["feature_id"] % 5 == 0,
        }
        for p in candidates
    ]
    predictions_df = predict_new_construction(
        *read_features(spark, valid_data.path)
    ).predictions
    assert_rows(predictions_df.filter("score BETWEEN 0 AND 1").drop("score"), expected)


def test_districts_are_assigned_to_nearest_centroid(spark, data):
    records = [
        row for row in data.rows["prepared_records"] if (row["building_area"] or 0) > 0
    ]
    building_types = list({row["type"] for row in records})
    areas = Counter()
    for row in records:
        areas[row["district"], row["type"]] += row["building_area"]
    rows = collect_rows(
        cluster_districts(
            frame(spark, "prepared_records", data.rows["prepared_records"])
        )
    )
    assert_rows(
        cluster_districts(frame(spark, "prepared_records", records[::-1])), rows
    )
    assert sorted(row["district"] for row in rows) == sorted(
        {row["district"] for row in records}
    )

    for row in rows:
        totals = np.array(
            [areas[row["district"], building_type] for building_type in building_types]
        )
        row["profile"] = totals / totals.sum()
    clusters = group_rows(sorted(rows, key=lambda row: row["district"]), "cluster")
    assert list(clusters) == [(cluster_id,) for cluster_id in range(5)]
    centroids = [
        np.mean([row["profile"] for row in members], axis=0)
        for members in clusters.values()
    ]
    for row in rows:
        distances = [math.dist(row["profile"], centroid) for centroid in centroids]
        assert (
            row["distance"]
            == pytest.approx(distances[row["cluster"]], abs=1e-9)
            == min(distances)
        )
        assert row["top_share"] == pytest.approx(row["profile"].max())


@pytest.mark.parametrize("n_profiles", [2, 6])
def test_duplicate_profiles_do_not_cause_empty_clusters(spark, n_profiles):
    rows = [
        {
            "district": f"D{i:03}",
            "type": str(min(i, n_profiles - 1)),
            "building_area": 1.0,
        }
        for i in range(300)
    ]
    clusters_df = cluster_districts(frame(spark, "prepared_records", rows))
    assert {row.cluster for row in clusters_df.collect()} == set(
        range(min(n_profiles, 5))
    )


def test_high_cardinality_types_do_not_collide(spark):
    rows = [
        {"district": "Mixed", "type": str(i), "building_area": 1.0} for i in range(1500)
    ]
    rows += [row | {"district": name} for name in "ABCD" for row in rows]
    rows += [{"district": name, "type": name, "building_area": 0.5} for name in "ABCD"]
    clusters_df = cluster_districts(frame(spark, "prepared_records", rows))
    assert sorted(clusters_df.select("cluster", "distance").collect()) == [
        (cluster_id, 0) for cluster_id in range(5)
    ]
