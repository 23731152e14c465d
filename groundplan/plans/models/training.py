"""What the supervised models share: the held-out split, repeatable training, and their report."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame

from groundplan.functions.arrow import expand_struct
from groundplan.functions.geometry import measures
from groundplan.session import materialize, materialize_counting

logger = logging.getLogger(__name__)

SEED = 7
HOLD_OUT_EVERY = 5
_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 500_000

# Predictors that every feature has, from its outline and its address.
SHAPE_PREDICTORS = {
    "size": "area",
    "outline_length": "perimeter",
    "compactness": "try_divide(area, perimeter * perimeter)",
    "short_side": "(perimeter - sqrt(greatest(perimeter * perimeter - 16 * area, 0))) / 4",
    "corners": "n_points",
    "rings": "n_polygons + n_holes",
    "has_address": "trim(lagebeztxt) != ''",
    "has_house_number": "lagebeztxt RLIKE '[0-9]'",
}


@dataclass(frozen=True)
class TrainingResult:
    """A model's ``predictions`` for all rows, and how it did on those it did not learn from."""

    predictions: DataFrame
    held_out_scores: dict[str, float | None]

    def __post_init__(self) -> None:
        logger.info("Held-out scores: %s", self.held_out_scores)


def with_measures(features: DataFrame) -> DataFrame:
    """The features with a usable geometry, and the measures that :data:`SHAPE_PREDICTORS` need."""
    return features.select("*", expand_struct(measures("geometry"))).filter(
        "area IS NOT NULL"
    )


def repartition_deterministically(rows: DataFrame, key: str) -> DataFrame:
    """Lay rows out by their unique ``key`` and their number alone, so that seeded learners draw the same samples."""
    rows, n_rows = materialize_counting(rows)
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_rows / _ROWS_PER_PARTITION))
    return materialize(rows.repartition(n_partitions, key).sortWithinPartitions(key))


def build_examples(
    rows: DataFrame, predictors: dict[str, str], *kept: str
) -> DataFrame:
    """The :func:`repeatable` rows with ``held_out`` and with numeric predictors, which are -1 where unknown."""
    numbers = (
        f"if(abs(double({sql})) < 1e100D, double({sql}), -1D) AS {name}"
        for name, sql in predictors.items()
    )
    held_out = f"feature_id % {HOLD_OUT_EVERY} = 0 AS held_out"
    return repartition_deterministically(
        rows.selectExpr("feature_id", held_out, *kept, *numbers), "feature_id"
    )


def fit_and_predict(
    estimator: Estimator, rows: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Learn ``label`` from the rows that have one and are not held out, and apply the model to all rows."""
    assembled = VectorAssembler(
        inputCols=list(predictors), outputCol="features"
    ).transform(rows)
    return estimator.fit(
        assembled.filter("label IS NOT NULL AND NOT held_out")
    ).transform(assembled)


def as_categorical(values: Column, name: str, n_categories: int) -> Column:
    """Name a column of numbers from 0, and tell the learners that they stand for categories."""
    return values.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": n_categories}}
    )
