"""A weakly supervised quality classifier based on data programming (Ratner et al., 2016).

Overlapping labeling functions vote on every document. Expectation-maximisation estimates their accuracies from their
agreement, and the posterior labels train a linear scorer over hashed features, which also generalises to documents on
which the labeling functions abstain or conflict.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from groundplan.functions.arrow import (
    arrow_column_function,
    evaluate_once,
    offsets_to_parent_indices,
)
from groundplan.llm.batches import (
    TokenizedTexts,
    to_list_array,
    map_batches,
    splitmix64,
    segmented_sum,
)
from groundplan.llm.corpus import (
    WORD_PATTERN,
    bounded_sample,
    pack_row,
    read_corpus_table,
    unicode_text,
)
from groundplan.llm.spelling import CharClass, SpellingFeatures
from groundplan.session import limit_batch_size, get_task_count

GOOD, ABSTAIN, BAD = 1, 0, -1

# Each feature family is hashed into its own range of buckets.
_FAMILIES, _BUCKETS = 3, 331
# Pseudo-counts for the accuracy prior: each labeling function starts with four correct votes out of five.
_PRIOR_RIGHT, _PRIOR_VOTES = 4, 5
# Below this word count, a single phone number or address is enough to skew the word ratios.
_SHORT_TEXT_THRESHOLD = 20
_EM_TOLERANCE, _EM_ITERATIONS = 1e-9, 1000
_NEWTON_TOLERANCE, _NEWTON_ITERATIONS = 1e-2, 30


class TextStats:
    """Statistics of a batch of texts, used by labeling functions and features. Flags have one value per word."""

    def __init__(self, texts: pa.Array) -> None:
        vocabulary, self.ids, self.offsets = TokenizedTexts.of(texts)
        self.spelling = SpellingFeatures.of(vocabulary)
        self.owners, self.n_words = offsets_to_parent_indices(self.offsets), np.diff(
            self.offsets
        )

    def share(self, flags: np.ndarray) -> np.ndarray:
        """Return the fraction of flagged words in each text."""
        return segmented_sum(flags, self.offsets) / np.maximum(self.n_words, 1)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one, with -1 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.n_words > 0]] = -1
        return shifted

    def holds(self, *char_classes: CharClass) -> np.ndarray:
        return (self.spelling.count(*char_classes) > 0)[self.ids]

    @cached_property
    def plain(self) -> np.ndarray:
        """Flag alphabetic words with at most one uppercase letter and at most one sentence terminator."""
        count = self.spelling.count
        is_clean = (count(CharClass.DIGIT, CharClass.SYMBOL) == 0) & (
            count(CharClass.STOP, CharClass.EXCLAMATION) <= 1
        )
        return (
            is_clean
            & (count(CharClass.SMALL, CharClass.CAPITAL) > 0)
            & (count(CharClass.CAPITAL) <= 1)
        )[self.ids]

    @cached_property
    def noisy(self) -> np.ndarray:
        return (
            (self.spelling.count(CharClass.SYMBOL) > 0)
            | (self.spelling.count(CharClass.EXCLAMATION) > 1)
        )[self.ids]

    @cached_property
    def shouted(self) -> np.ndarray:
        return (
            (self.spelling.count(CharClass.CAPITAL) > 1)
            & (self.spelling.count(CharClass.SMALL) == 0)
        )[self.ids]

    @cached_property
    def stuttered(self) -> np.ndarray:
        return self.ids == self.previous(self.ids)

    @cached_property
    def echoed(self) -> np.ndarray:
        """Flag words whose previous occurrence in the same text ended the same trigram."""
        order = (
            np.sort(self.ids.astype(np.int64) << 32 | np.arange(len(self.ids)))
            & 0xFFFFFFFF
        )
        prev_ids = self.previous(self.ids)
        context = (
            values[order]
            for values in (self.ids, self.owners, prev_ids, self.previous(prev_ids))
        )
        flags = np.zeros(len(order), bool)
        flags[order[1:]] = np.logical_and.reduce(
            [values[1:] == values[:-1] for values in context]
        )
        return flags

    def buckets(self) -> list[np.ndarray]:
        """Return each word's hash bucket in every feature family: word shape, shape bigram, and the word itself."""
        spelling = self.spelling
        vocab_shapes = (
            np.minimum(spelling.counts, 2) @ 3 ** np.arange(len(CharClass)) * 64
            + spelling.first * 8
            + spelling.last
        )
        shapes = vocab_shapes[self.ids] * 4 + self.stuttered * 2 + self.echoed
        hashed = (
            splitmix64(shapes),
            splitmix64(shapes << 24 ^ self.previous(shapes)),
            spelling.hashes[self.ids],
        )
        return [
            (values % _BUCKETS).astype(np.int64) + family * _BUCKETS
            for family, values in enumerate(hashed)
        ]


LabelingFunction = Callable[[TextStats], np.ndarray]

LABELING_FUNCTIONS: Mapping[str, LabelingFunction] = {
    "symbol_noise": lambda stats: BAD * (stats.share(stats.noisy) > 0.3),
    "shouting": lambda stats: BAD * (stats.share(stats.shouted) > 0.4),
    "few_letters": lambda stats: BAD
    * (stats.share(stats.holds(CharClass.SMALL)) < 0.65)
    * (stats.n_words >= _SHORT_TEXT_THRESHOLD),
    "few_plain_words": lambda stats: BAD
    * (stats.share(stats.plain) < 0.6)
    * (stats.n_words >= _SHORT_TEXT_THRESHOLD),
    "stutter": lambda stats: BAD * (stats.share(stats.stuttered) > 0.35),
    "repeated_phrases": lambda stats: BAD * (stats.share(stats.echoed) > 0.5),
    "reads_as_prose": lambda stats: GOOD
    * (stats.share(stats.plain & ~stats.stuttered) > 0.75),
    "fresh_wording": lambda stats: GOOD
    * (stats.share(stats.echoed | stats.stuttered | stats.noisy) < 0.2),
    "quiet": lambda stats: GOOD
    * (stats.share(stats.shouted | stats.noisy | stats.stuttered) < 0.15),
}


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labeling function's accuracy when it does not abstain."""

    prior: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        return _sigmoid(_logit(self.prior) + votes @ _logit(self.accuracies))

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run expectation-maximisation on the distinct vote patterns, weighted by their document counts."""
        model = cls(0.5, np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
        for _ in range(_EM_ITERATIONS):
            expected_good = counts * model.posterior(votes)
            expected_correct = expected_good @ (votes == GOOD) + (
                counts - expected_good
            ) @ (votes == BAD)
            accuracies = (expected_correct + _PRIOR_RIGHT) / (
                counts @ (votes != ABSTAIN) + _PRIOR_VOTES
            )
            prev_model = model
            model = cls((expected_good.sum() + 1) / (counts.sum() + 2), accuracies)
            if np.abs(accuracies - prev_model.accuracies).max() < _EM_TOLERANCE:
                break
        return model


def _apply_labeling_functions(
    stats: TextStats, labellers: Mapping[str, LabelingFunction]
) -> np.ndarray:
    return np.column_stack(
        [labeling_fn(stats) for labeling_fn in labellers.values()]
    ).astype(np.int8)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _vote_batch(
    batch: pa.RecordBatch, labellers: Mapping[str, LabelingFunction]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "votes": _matrix_to_list_array(
                _apply_labeling_functions(TextStats(batch["text"]), labellers)
            )
        }
    )


def _build_training_batch(
    batch: pa.RecordBatch, labellers: Mapping[str, LabelingFunction], labels: LabelModel
) -> pa.RecordBatch:
    stats = TextStats(batch["text"])
    features = np.zeros((len(batch), _FAMILIES * _BUCKETS), np.float32)
    for buckets in stats.buckets():
        np.add.at(
            features.ravel(), stats.owners * features.shape[1] + buckets, np.float32(1)
        )
    features /= stats.n_words[:, None]
    soft_labels = labels.posterior(_apply_labeling_functions(stats, labellers))
    return pa.record_batch(
        {
            "digest": batch["digest"],
            "good": soft_labels,
            "features": _matrix_to_list_array(features),
        }
    )


def _fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method. Each feature family sums to 1, so the intercept is implicit."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        predicted = _sigmoid(features @ weights.astype(np.float32))
        gradient = (predicted - soft_labels).astype(
            np.float32
        ) @ features + penalty * weights
        scaled = features * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        weights -= step
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            break
    return weights


@arrow_column_function("double")
def _score(texts: pa.Array, *, weights: np.ndarray) -> pa.Array:
    stats = TextStats(texts)
    margins = stats.share(sum(weights[buckets] for buckets in stats.buckets()))
    return pa.array(np.where(stats.n_words > 0, _sigmoid(margins), 0.0))


@dataclass(frozen=True)
class QualityClassifier:
    """A label model and the linear scorer trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
        max_training_rows: int = 10_000,
        penalty: float = 0.02,
    ) -> QualityClassifier:
        """Fit the label model to the votes on all texts, and the scorer to at most ``max_training_rows`` of them.

        Texts without words are excluded from training. If none remain, every text with words scores 0.5.
        """
        texts = docs.select(unicode_text().alias("text")).filter(
            col("text").rlike(WORD_PATTERN)
        )
        votes = map_batches(
            texts, partial(_vote_batch, labellers=labellers), "votes array<tinyint>"
        )
        # Safe to collect: the number of distinct vote patterns depends only on the number of labeling functions.
        patterns = sorted(votes.groupBy("votes").count().collect())
        vote_matrix = np.array([row["votes"] for row in patterns]).reshape(
            -1, len(labellers)
        )
        label_model = LabelModel.fit(
            vote_matrix, np.array([row["count"] for row in patterns], float)
        )

        sample = bounded_sample(texts, col("text"), max_training_rows).repartition(
            get_task_count(docs.sparkSession)
        )
        build_examples = partial(
            _build_training_batch, labellers=labellers, labels=label_model
        )
        schema = "digest long, good double, features array<float>"
        examples = map_batches(
            sample.withColumn("digest", xxhash64("text")), build_examples, schema
        ).toArrow()
        examples = examples.sort_by("digest")
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _FAMILIES * _BUCKETS)
        )
        return cls(
            label_model, _fit_logistic(features, examples["good"].to_numpy(), penalty)
        )

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is good, without truncating it. Null texts and those without words score 0."""
        limit_batch_size(SparkSession.active())
        return _score(unicode_text(column), weights=self.weights)


def quality_scores(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, and a ``kept`` flag for scores of at least ``threshold``.

    Scores depend only on the text, so ids may be duplicated or null. Empty input returns no rows.
    """
    scored = docs.select("doc_id", evaluate_once(classifier.score(), "score"))
    return scored.withColumn("kept", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`quality_scores` flags as ``kept``, with all their columns."""
    return (
        pack_row(docs).filter(classifier.score("row.text") >= threshold).select("row.*")
    )


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir)
    return quality_scores(docs, QualityClassifier.fit(docs))
