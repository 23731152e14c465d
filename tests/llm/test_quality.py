"""Test the label model on votes of known accuracy, and the classifier against unseen ground-truth labels."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from groundplan.llm import quality
from tests.llm.documents import (
    EDGE_CASE_DOCS,
    documents,
    check_passthrough_and_collect,
    generate_text,
)
from tests.support.tables import group_rows, collect_rows


@pytest.fixture(scope="module")
def classifier(spark, sample):
    return quality.QualityClassifier.fit(documents(spark, sample + EDGE_CASE_DOCS))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, quality.GOOD, quality.BAD)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.prior == pytest.approx(0.7, abs=0.02)


def test_predictions_match_ground_truth(spark, corpus_dir, sample, classifier):
    predictions = {
        row["doc_id"]: row["kept"]
        for row in collect_rows(
            quality.quality_scores(documents(spark, sample), classifier)
        )
    }
    for (label,), rows in group_rows(
        pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist(), "quality"
    ).items():
        assert np.mean([predictions[row["doc_id"]] == label for row in rows]) >= (
            0.99 if label else 0.9
        )


def test_scores_and_filters_edge_cases(spark, classifier):
    docs = documents(spark, EDGE_CASE_DOCS)
    scored = collect_rows(quality.quality_scores(docs, classifier))
    scores = {
        doc_id: {row["score"] for row in rows}
        for (doc_id,), rows in group_rows(scored, "doc_id").items()
    }
    assert (
        len(scored) == len(EDGE_CASE_DOCS)
        and scores[-1] == scores[-2] == scores[-3] == {0}
        and len(scores[-7]) == 1
    )
    retained_rows = check_passthrough_and_collect(
        quality.drop_low_quality(docs, classifier)
    )
    assert len(retained_rows) == sum(row["kept"] for row in scored)
    assert {
        row for row in EDGE_CASE_DOCS if row[0] in (-7, -8, -9, None) and row[1]
    } <= set(retained_rows)


def test_retains_clean_corpus_with_small_training_sample(spark):
    docs = documents(spark, [(n, generate_text(n, 3 + n)) for n in range(100)])
    assert (
        quality.drop_low_quality(
            docs, quality.QualityClassifier.fit(docs, max_training_rows=10)
        ).count()
        == 100
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_DOCS[:3]], ids=["no documents", "no words"]
)
def test_empty_training_set(spark, rows):
    classifier = quality.QualityClassifier.fit(documents(spark, rows))
    assert (
        check_passthrough_and_collect(
            quality.drop_low_quality(documents(spark, rows), classifier)
        )
        == []
    )
    assert (
        quality.quality_scores(documents(spark, [(1, "Some words.")]), classifier)
        .first()
        .score
        == 0.5
    )
