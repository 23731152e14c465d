"""Predict which parcels gain a new building between two snapshots."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit

from groundplan.operators.grid import Grid
from groundplan.operators.layers import (
    deduplicate_shapes,
    select_georeferenced,
    expand_shapes_to_features,
)
from groundplan.operators.skew import join_key_aggregates
from groundplan.operators.spatial_join import join_within
from groundplan.plans.models.training import (
    SEED,
    SHAPE_PREDICTORS,
    TrainingResult,
    build_examples,
    fit_and_predict,
    with_measures,
)
from groundplan.schemas import CURRENT_DAY, PREVIOUS_DAY
from groundplan.session import materialize_all, materialize_with_metrics
from groundplan.sources.tables import read_features

_SCOPE_KEY = ["dataset", "srid"]
_PREDICTORS = SHAPE_PREDICTORS | {
    "buildings": "coalesce(n_standing, 0)",
    "coverage": "try_divide(coalesce(standing_area, 0), area)",
    "free_area": "area - coalesce(standing_area, 0)",
}


def _label_parcels(
    buildings: DataFrame, parcels: DataFrame, start_day: str, end_day: str
) -> DataFrame:
    """Return the ``start_day`` parcels with existing building stats and a ``built`` flag for new ones by ``end_day``."""
    before, after = (
        buildings.filter(col("day") == day) for day in (start_day, end_day)
    )
    existing_keys = before.select("oid", "dataset").distinct()
    new_buildings = join_key_aggregates(
        after.filter("oid IS NOT NULL"),
        existing_keys,
        existing_keys.columns,
        "left_anti",
    )
    flagged = select_georeferenced(before, lit(False).alias("is_new")).union(
        select_georeferenced(new_buildings, lit(True))
    )
    common_datasets = (
        before.select("dataset")
        .distinct()
        .join(after.select("dataset").distinct(), "dataset")
    )
    candidates = join_key_aggregates(
        select_georeferenced(parcels.filter(col("day") == start_day), "lagebeztxt"),
        common_datasets,
        ["dataset"],
    )

    shapes = materialize_all(
        deduplicate_shapes(flagged, [*_SCOPE_KEY, "is_new"]),
        deduplicate_shapes(candidates, _SCOPE_KEY),
    )
    parcel_stats = (
        join_within(*shapes, Grid(_SCOPE_KEY))
        .groupBy(col("parcel_shape").alias("shape"))
        .agg(
            bool_or("building_is_new").alias("built"),
            expr(
                "sum(building_n_copies) FILTER (WHERE NOT building_is_new) AS n_standing"
            ),
            expr(
                "sum(building_n_copies * building_area) FILTER (WHERE NOT building_is_new) AS standing_area"
            ),
        )
    )
    return expand_shapes_to_features(
        with_measures(candidates), _SCOPE_KEY, parcel_stats, "left"
    )


def predict_new_construction(
    buildings: DataFrame,
    parcels: DataFrame,
    start_day: str = PREVIOUS_DAY,
    end_day: str = CURRENT_DAY,
) -> TrainingResult:
    """Score each parcel's probability of a new building by ``end_day``, using only predictors as of ``start_day``.

    Only datasets with buildings on both days are included. A building is new if its identifier was absent from its
    dataset on ``start_day``.
    """
    examples = build_examples(
        _label_parcels(buildings, parcels, start_day, end_day),
        _PREDICTORS,
        "built IS TRUE AS built",
    )
    examples = examples.selectExpr("*", "double(built) AS label")
    if examples.filter("NOT held_out").isEmpty():
        scored = examples.withColumn("score", lit(0.0))
    else:
        # Use a regressor: a classifier would merge all leaves where positives are the minority, losing their ranking.
        forest = RandomForestRegressor(
            numTrees=20, maxDepth=4, minInstancesPerNode=30, seed=SEED
        )
        scored = fit_and_predict(forest, examples, _PREDICTORS).withColumnRenamed(
            "prediction", "score"
        )
    scored, metrics = materialize_with_metrics(
        scored.select("feature_id", "held_out", "built", "score", "label"),
        has_both_outcomes="bool_or(held_out AND built) AND bool_or(held_out AND NOT built)",
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    area_under_roc = (
        evaluator.evaluate(scored.filter("held_out"))
        if metrics["has_both_outcomes"]
        else None
    )
    return TrainingResult(scored.drop("label"), {"area_under_roc": area_under_roc})


def run_predict_new_construction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the previous day's parcels from the decoded layers."""
    return predict_new_construction(*read_features(spark, data_dir)).predictions
