"""Test HMM recursions against brute force, token counts against a reference, and scoring on held-out texts."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from groundplan.llm.language_model import LanguageModelConfig, language_model_scores
from groundplan.llm.markov import HiddenMarkovModel
from tests.llm.documents import EDGE_CASE_DOCS, documents, generate_text, tokenize
from tests.support.tables import assert_rows, collect_rows

MODEL = HiddenMarkovModel.untrained(np.full(4, 0.25), states=3, seed=1)
SEQUENCES = [[2], [0, 1, 3, 3, 0], [1, 2]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), np.array([0, 1, 6, 8])


def path_probabilities(symbols):
    """Return the joint probability of the symbols and each hidden state path."""
    initial, transitions, emissions = MODEL
    return {
        path: initial[path[0]]
        * transitions[path[:-1], path[1:]].prod()
        * emissions[symbols, path].prod()
        for path in product(range(3), repeat=len(symbols))
    }


def expected_baseline_scores(rows):
    docs = [
        (doc_id, doc_id is not None and doc_id % 5 == 0, [*tokenize(text), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, held_out, tokens in docs
    ]


def compute_scores(spark, rows, **config_kwargs):
    return language_model_scores(
        documents(spark, rows),
        col("doc_id") % 5 == 0,
        LanguageModelConfig(**config_kwargs),
    )


def test_forward_algorithm_matches_brute_force():
    assert MODEL.log10_likelihoods(*PACKED_SEQUENCES) == pytest.approx(
        [math.log10(sum(path_probabilities(s).values())) for s in SEQUENCES]
    )


def test_expected_counts_match_brute_force():
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        joint_probs = path_probabilities(symbols)
        for path, prob in joint_probs.items():
            indices = [
                (0, path[0]),
                *((1 + a, b) for a, b in pairwise(path)),
                *zip(np.add(symbols, 4), path),
            ]
            np.add.at(expected, tuple(zip(*indices)), prob / sum(joint_probs.values()))
    assert MODEL.expected_counts(*PACKED_SEQUENCES, segment=100) == pytest.approx(
        expected, abs=1e-5
    )
    assert MODEL.expected_counts(*PACKED_SEQUENCES, segment=2)[4:].sum(
        axis=1
    ) == pytest.approx(np.bincount(PACKED_SEQUENCES[0]))


def test_trained_model_is_normalised_and_smooths_unseen_symbols():
    counts = MODEL.expected_counts(
        np.array([0, 1, 1, 2]), np.array([0, 4]), segment=100
    )
    model = HiddenMarkovModel.from_counts(counts, np.array([0.25, 0.4, 0.25, 0.1]))
    sums = [
        model.initial.sum(),
        *model.transitions.sum(axis=1),
        *model.emissions.sum(axis=0),
    ]
    assert sums == pytest.approx([1] * 7) and model.emissions[3] == pytest.approx(
        [0.1] * 3
    )


def test_counts_are_exact_and_held_out_scores_beat_baseline(spark, sample):
    result = compute_scores(spark, sample + EDGE_CASE_DOCS)
    assert_rows(result.drop("score"), expected_baseline_scores(sample + EDGE_CASE_DOCS))
    rows = collect_rows(result)
    beats_baseline = [
        row["score"] > row["base_score"] for row in rows if row["held_out"]
    ]
    assert np.mean(beats_baseline) > 0.85 and all(
        -math.inf < row["score"] < 0 for row in rows
    )


def test_single_state_model_matches_unigram_baseline(spark):
    rows = collect_rows(
        compute_scores(
            spark,
            [(n, generate_text(n, 200)) for n in range(100)],
            states=1,
            frequent_words=9,
            passes=1,
        )
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [row["base_score"] for row in rows], rel=2e-3
    )


def test_score_depends_on_word_order(spark):
    first, second = (
        generate_text(0, 40, alphabet).split() for alphabet in ("abcdefg", "nopqrst")
    )
    rows = [
        (n, generate_text(n, 80, ("abcdefg", "nopqrst")[n % 2]))
        for n in range(200)
        if n % 5
    ]
    rows += [
        (0, " ".join(first + second)),
        (5, " ".join(word for pair in zip(first, second) for word in pair)),
    ]
    sequential, interleaved = (
        compute_scores(spark, rows).filter("held_out").orderBy("doc_id").collect()
    )
    assert (
        sequential.base_score == pytest.approx(interleaved.base_score)
        and sequential.score > interleaved.score + 10
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, "held out"), (5, None)]], ids=["no documents", "all held out"]
)
def test_empty_training_set(spark, rows):
    assert_rows(
        compute_scores(spark, rows, passes=1),
        [row | {"score": 0.0} for row in expected_baseline_scores(rows)],
    )
