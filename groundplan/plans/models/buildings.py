"""Impute missing building floor counts and uses with decision trees."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    expr,
    lit,
    median,
    when,
    xxhash64,
)

from groundplan.operators.skew import join_key_aggregates
from groundplan.plans.models.training import (
    SEED,
    SHAPE_PREDICTORS,
    TrainingResult,
    as_categorical,
    build_examples,
    fit_and_predict,
    repartition_deterministically,
    with_measures,
)
from groundplan.schemas import CURRENT_DAY
from groundplan.session import materialize_with_metrics
from groundplan.sources.tables import read_table

_PLAUSIBLE_FLOORS = "if(anzahlgs BETWEEN 1 AND 50, anzahlgs, NULL)"


def impute_floors(buildings: DataFrame, day: str = CURRENT_DAY) -> TrainingResult:
    """Predict each building's floor count from its use and footprint.

    Uses that occur more than once in the training set are target-encoded with their median floor count. A decision
    tree assigns each building to a leaf, and the prediction is the leaf's median, which minimizes absolute error.
    The baseline always predicts the global median.
    """
    df = with_measures(buildings.filter(col("day") == day))
    df = build_examples(
        df,
        SHAPE_PREDICTORS,
        f"{_PLAUSIBLE_FLOORS} AS known_floors",
        "lower(trim(funktion)) AS use",
    )
    train_filter = "known_floors IS NOT NULL AND NOT held_out"
    global_median = df.filter(train_filter).agg(median("known_floors")).first()[0]
    if global_median is None:
        predicted = df.withColumn("predicted_floors", lit(1.0))
        global_median = 1.0
    else:
        use_medians = (
            df.filter(train_filter)
            .groupBy("use")
            .agg(expr("if(count(*) > 1, median(known_floors), NULL) AS usual"))
        )
        df = join_key_aggregates(df, use_medians, ["use"], "left").fillna(
            -1.0, ["usual"]
        )
        df = repartition_deterministically(
            df.withColumn("label", col("known_floors")), "feature_id"
        )
        tree = DecisionTreeRegressor(
            maxDepth=7, maxBins=100, minInstancesPerNode=10, seed=SEED
        )
        with_leaf = fit_and_predict(
            tree.setLeafCol("leaf"), df, [*SHAPE_PREDICTORS, "usual"]
        )
        # Small enough to broadcast: one row per leaf, and maxDepth limits the tree to 128 leaves.
        leaf_medians = (
            with_leaf.filter(train_filter)
            .groupBy("leaf")
            .agg(median("known_floors").alias("predicted_floors"))
        )
        predicted = with_leaf.join(broadcast(leaf_medians), "leaf")
    predictions, metrics = materialize_with_metrics(
        predicted.select("feature_id", "held_out", "known_floors", "predicted_floors"),
        mean_absolute_error="avg(if(held_out, abs(predicted_floors - known_floors), NULL))",
        baseline_error=f"avg(if(held_out, abs({global_median!r}D - known_floors), NULL))",
    )
    return TrainingResult(predictions, metrics)


def classify_building_use(
    buildings: DataFrame, day: str = CURRENT_DAY, max_training_rows: int = 200_000
) -> TrainingResult:
    """Predict each building's use from its shape, floor count and address. The baseline predicts the majority class.

    The tree is trained on a deterministic sample of at most ``max_training_rows`` labelled buildings, with one class
    per use in the sample. If there are no labelled training rows, the predicted use is null.
    """
    predictors = SHAPE_PREDICTORS | {"floors": _PLAUSIBLE_FLOORS}
    df = with_measures(buildings.filter(col("day") == day))
    df = build_examples(
        df, predictors, "if(trim(funktion) != '', funktion, NULL) AS known_type"
    )
    sample_hash = xxhash64("feature_id")
    labelled = df.filter("known_type IS NOT NULL AND NOT held_out").select(
        "known_type", sample_hash.alias("draw")
    )
    sample_by_class = (
        labelled.orderBy("draw").limit(max_training_rows).groupBy("known_type")
    )
    classes = sample_by_class.agg(
        count("*").alias("n"), F.max("draw").alias("last")
    ).toArrow()
    classes = classes.sort_by([("n", "descending"), ("known_type", "ascending")])
    class_index = pa.table(
        {
            "known_type": classes["known_type"],
            "number": pa.array(range(len(classes)), pa.float64()),
        }
    )
    class_index = broadcast(df.sparkSession.createDataFrame(class_index))

    label = when(
        sample_hash <= max(classes["last"].to_pylist(), default=0), col("number")
    )
    df = df.join(class_index, "known_type", "left").select(
        "*", as_categorical(label, "label", max(len(classes), 2))
    )
    if len(classes):
        # Size the tree to allow several leaves per class.
        class_bits = max(len(classes), 63).bit_length()
        tree_params = {
            "maxDepth": class_bits + 2,
            "maxBins": 32 * (class_bits - 5),
            "minInstancesPerNode": 3,
        }
        tree = DecisionTreeClassifier(impurity="entropy", seed=SEED, **tree_params)
        confidence = array_max(vector_to_array("probability"))
        df = fit_and_predict(tree, df, predictors).withColumn("confidence", confidence)
    else:
        df = df.withColumns({"prediction": lit(0.0), "confidence": lit(0.0)})
    df = df.join(class_index.toDF("predicted_type", "prediction"), "prediction", "left")
    accuracy_template = "avg(if(held_out AND known_type IS NOT NULL, int({}), NULL))"
    predictions, metrics = materialize_with_metrics(
        df.select(
            "feature_id",
            "held_out",
            "known_type",
            "predicted_type",
            "confidence",
            "number",
        ),
        accuracy=accuracy_template.format("predicted_type <=> known_type"),
        baseline_accuracy=accuracy_template.format("number <=> 0"),
    )
    return TrainingResult(predictions.drop("number"), metrics)


def run_impute_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict floor counts for the current day's ``building_features``."""
    return impute_floors(read_table(spark, data_dir, "building_features")).predictions


def run_classify_building_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict building use for the current day's ``building_features``."""
    return classify_building_use(
        read_table(spark, data_dir, "building_features")
    ).predictions
