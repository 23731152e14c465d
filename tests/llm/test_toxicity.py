"""Test toxicity features on handwritten texts and the classifier on held-out texts. All toxic text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from groundplan.llm.batches import TokenizedTexts
from groundplan.llm.lexicon import INSULTS, LearntLexicon
from groundplan.llm.toxicity import Features, ToxicityClassifier
from tests.llm.documents import EDGE_CASE_DOCS, documents, generate_text
from tests.support.tables import collect_rows

SYNTHETIC_INSULTS = ["zwoxkin", "zwoxkan", "qyvvex", "jyzzok"]


def make_text(seed):
    """Generate a text. Every fifth seed adds insults that are known, obfuscated or must be learnt in training."""
    rng = random.Random(seed)
    words = generate_text(seed, 30 + seed % 90).split()
    for _ in range(3 if seed % 5 == 0 else 0):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(SYNTHETIC_INSULTS if seed % 2 else ["idiot", "M0R0N!"]),
        )
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = documents(spark, [(n, make_text(n)) for n in range(600)] + EDGE_CASE_DOCS)
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (10**6, 1),
        (0, 0),
        (-1, 0),
        (-7, 0),
        (-7, 0),
        (-9, 0),
    ]
    return ToxicityClassifier.fit(
        docs_df,
        labels(spark, [(n, int(n % 5 == 0)) for n in range(400)] + edge_case_labels),
        n_trees=8,
    )


def test_extracts_features_per_text():
    empty_lexicon = LearntLexicon(pa.array([], pa.string()), np.zeros((3, 0)), 0.1)
    texts = ["You are an 1d10t!!", "idiot said a b c d to you", "you", "STOP IT", ""]
    features = Features(INSULTS, empty_lexicon).of_texts(pa.array(texts))
    assert features["insults"].tolist() == [1, 1, 0, 0, 0] and features[
        "aimed"
    ].tolist() == [1, 0, 0, 0, 0]
    assert (features["obfuscation_rate"][0], features["exclamation_rate"][0]) == (
        0.25,
        0.5,
    )
    assert features["capitals_rate"][3] == 1 and not any(
        values[4] for values in features.values()
    )


def test_lexicon_weights_are_leave_one_out_for_labelled_texts():
    lexicon = LearntLexicon(
        pa.array(["rare", "often "]), np.array([[6, 50], [6, 50], [2, 50]]), 0.1
    )
    words = TokenizedTexts.of(pa.array(["rare rarer rarely often oftener"]))
    assert lexicon.weights(words) == pytest.approx([1, 1, 1, 1, 0], abs=0.01)
    assert lexicon.weights(words, labels=np.array([1])) == pytest.approx(
        [0, 0, 0, 1, 0], abs=0.01
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_texts(spark, classifier):
    rows = collect_rows(
        classifier.score(documents(spark, [(n, make_text(n)) for n in range(400, 600)]))
    )
    assert (
        np.mean([row["predicted"] == (row["doc_id"] % 5 == 0) for row in rows]) >= 0.98
    )
    assert np.mean([row["score"] for row in rows]) == pytest.approx(0.2, abs=0.03)


def test_scores_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, classifier):
    toxic_suffix_doc = (1, generate_text("late", 20_000) + " idiot" * 900)
    rows = collect_rows(
        classifier.score(documents(spark, [*EDGE_CASE_DOCS, toxic_suffix_doc]))
    )
    assert len(rows) == len(EDGE_CASE_DOCS) + 1 and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert [row["doc_id"] for row in rows if row["predicted"]] == [1]
    assert len({row["score"] for row in rows if row["doc_id"] in (-1, -2, -3)}) == 1
    assert classifier.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("given", "score"), [([], 0), ([(1, 0), (2, 0)], 0), ([(0, 1)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, given, score):
    docs_df = documents(spark, [(n, make_text(n)) for n in range(3)])
    assert {
        row.score
        for row in ToxicityClassifier.fit(docs_df, labels(spark, given))
        .score(docs_df)
        .collect()
    } == {score}


def test_fits_with_one_example_per_class(spark):
    docs_df = documents(spark, [(0, "you idiot"), (1, None)])
    classifier = ToxicityClassifier.fit(
        docs_df, labels(spark, [(0, 1), (1, 0)]), n_trees=2
    )
    assert [
        row.predicted for row in classifier.score(docs_df).orderBy("doc_id").collect()
    ] == [1, 0]
