"""A toxicity classifier: gradient-boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from groundplan.functions.arrow import offsets_to_parent_indices
from groundplan.llm.batches import (
    TokenizedTexts,
    to_list_array,
    map_batches,
    segmented_sum,
)
from groundplan.llm.corpus import (
    bounded_sample,
    in_fold,
    read_corpus_table,
    unicode_text,
)
from groundplan.llm.lexicon import (
    INSULTS,
    SECOND_PERSON,
    LearntLexicon,
    normalize_words,
)
from groundplan.llm.spelling import CharClass, SpellingFeatures
from groundplan.session import materialize, scratch_tables, get_task_count

_PROXIMITY_WORDS = 4
# Minimum word weight for each grade of the learned lexicon.
_GRADE_THRESHOLDS = {"suspect": 0.1, "likely": 0.5, "certain": 0.9}
_ROWS_PER_TRAINING_TASK = 20_000
# One in N texts of each class is held out from tree training for calibration.
_CALIBRATION_FOLDS = 3
# Isotonic calibration has flat regions. Blending in this fraction of the raw score preserves the ranking there.
_TIE_BREAK = 1e-3
# Matches digits or symbols between letters, single letters split by separators, or a vowel repeated four times.
_OBFUSCATION_PATTERN = (
    r"\pL[\d*@$#!]+\pL|^(\pL[._-]){2,}\pL|(?i:a{4}|e{4}|i{4}|o{4}|u{4})"
)


def _is_near_flagged_word(flags: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words within ``_PROXIMITY_WORDS`` of a flagged word in the same text."""
    is_near = np.zeros(len(flags), bool)
    flagged = np.flatnonzero(flags)
    for distance in range(-_PROXIMITY_WORDS, _PROXIMITY_WORDS + 1):
        neighbors = np.clip(flagged + distance, 0, len(flags) - 1)
        is_near[neighbors[text_indices[neighbors] == text_indices[flagged]]] = True
    return is_near


@dataclass(frozen=True)
class Features:
    """Lexicon counts and densities, second-person proximity, and rates of capitals, punctuation and obfuscation."""

    insults: Sequence[str]
    lexicon: LearntLexicon

    def of_texts(
        self, texts: pa.Array, labels: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Compute feature values by name. ``labels`` is required for texts that the lexicon was trained on."""
        vocabulary, ids, offsets = tokenized = TokenizedTexts.of(texts)
        words = normalize_words(tokenized)
        spelling = SpellingFeatures.of(vocabulary)

        def is_in_lexicon(lexicon: Sequence[str]) -> np.ndarray:
            return np.asarray(
                pc.is_in(words.vocabulary, pa.array(lexicon, pa.string()))
            )[words.ids]

        def count_chars(*char_classes: CharClass) -> np.ndarray:
            return segmented_sum(spelling.count(*char_classes)[ids], offsets)

        is_insult = is_in_lexicon(self.insults)
        is_second_person = is_in_lexicon(SECOND_PERSON)
        weights = np.maximum(self.lexicon.weights(words, labels), is_insult)
        hits = {
            "insults": is_insult,
            "abuse": weights,
            "aimed": weights
            * _is_near_flagged_word(
                is_second_person, offsets_to_parent_indices(offsets)
            ),
        }
        hits |= {
            grade: weights >= threshold
            for grade, threshold in _GRADE_THRESHOLDS.items()
        }
        counts = {name: segmented_sum(values, offsets) for name, values in hits.items()}
        totals = counts | {
            "second_person": segmented_sum(is_second_person, offsets),
            "obfuscation": segmented_sum(
                np.asarray(pc.match_substring_regex(vocabulary, _OBFUSCATION_PATTERN))[
                    ids
                ],
                offsets,
            ),
            "exclamation": count_chars(CharClass.EXCLAMATION),
            "punctuation": count_chars(
                CharClass.STOP, CharClass.PUNCTUATION, CharClass.SYMBOL
            ),
        }
        rates = {
            f"{name}_rate": total / np.maximum(np.diff(offsets), 1)
            for name, total in totals.items()
        }
        capitals_rate = count_chars(CharClass.CAPITAL) / np.maximum(
            count_chars(CharClass.CAPITAL, CharClass.SMALL), 1
        )
        return counts | rates | {"capitals_rate": capitals_rate}

    def _of_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        labels = batch["label"].to_numpy() if "label" in batch.column_names else None
        matrix = np.column_stack(list(self.of_texts(batch["text"], labels).values()))
        features = to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )
        return batch.drop_columns("text").append_column("features", features)

    def of(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``features`` vector column."""
        features_df = map_batches(
            df,
            self._of_batch,
            f"{df.drop('text').schema.toDDL()}, features array<double>",
        )
        return features_df.withColumn("features", array_to_vector(col("features")))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the deduplicated texts of at most ``max_rows`` labeled ids. Conflicting labels resolve to toxic."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = broadcast(bounded_sample(matched_labels, col("doc_id"), max_rows))
    texts = docs.select("doc_id", unicode_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return texts.groupBy("text").agg(F.max("label").alias("label"))


def _with_raw_score(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("raw")
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model. Without examples of both classes it has no trees, and scores every text as ``base_rate``."""

    base_rate: float
    features: Features | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        insults: Sequence[str] = INSULTS,
        max_training_rows: int = 20_000,
        max_terms: int = 20_000,
        n_trees: int = 20,
    ) -> ToxicityClassifier:
        """Train on at most ``max_training_rows`` of the ``labels`` (``doc_id``, ``toxic``) that match a document.

        Labels other than 0 and 1, and those with a null id, are ignored. Duplicate texts count once.
        """
        with scratch_tables(docs.sparkSession) as materialize_scratch:
            examples = materialize_scratch(
                _build_training_examples(docs, labels, max_training_rows)
            )
            n_examples, base_rate = examples.agg(count("*"), avg("label")).first()
            if base_rate in (None, 0, 1):
                return cls(base_rate or 0.0)
            examples = examples.repartition(get_task_count(docs.sparkSession))
            features = Features(
                insults, LearntLexicon.fit(examples, base_rate, max_terms)
            )
            features_df = materialize(
                features.of(examples.withColumn("digest", xxhash64("text")))
            )

        n_tasks = -(-n_examples // _ROWS_PER_TRAINING_TASK)
        sorted_df = features_df.coalesce(n_tasks).sortWithinPartitions(
            "label", "digest"
        )
        indexed_df = materialize(
            sorted_df.withColumn("number", monotonically_increasing_id())
        )
        train_df = calibration_df = indexed_df
        if n_examples * min(base_rate, 1 - base_rate) >= _CALIBRATION_FOLDS:
            is_held_out = col("number") % _CALIBRATION_FOLDS == 0
            train_df = indexed_df.filter(~is_held_out)
            calibration_df = indexed_df.filter(is_held_out)

        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=3,
            stepSize=0.2,
            featureSubsetStrategy="0.6",
            seed=0,
        )
        gbt_model = gbt.fit(train_df)
        isotonic = IsotonicRegression(featuresCol="raw", predictionCol="calibrated")
        return cls(
            base_rate,
            features,
            gbt_model,
            isotonic.fit(_with_raw_score(gbt_model, calibration_df)),
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return ``doc_id``, the toxicity probability ``score`` and ``predicted`` (1 if ``score >= threshold``).

        Scores depend only on the text, which is never truncated. Null text is treated as empty, with all features 0.
        Ids may be duplicated or null. Empty input returns no rows.
        """
        if self.trees is None:
            scored_df = docs.select("doc_id", lit(self.base_rate).alias("score"))
        else:
            features_df = self.features.of(
                docs.select("doc_id", unicode_text().alias("text"))
            )
            calibrated_df = self.calibration.transform(
                _with_raw_score(self.trees, features_df)
            )
            score = col("calibrated") + _TIE_BREAK * (col("raw") - col("calibrated"))
            scored_df = calibrated_df.select("doc_id", score.alias("score"))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(4, 2)
    classifier = ToxicityClassifier.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return classifier.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
