"""Test per-source targets against exact fractions, and verify the sampling guarantees."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import when

from groundplan.llm.mixing import MixConfig, mix_documents, source_mix
from tests.llm.documents import (
    EDGE_CASE_DOCS,
    documents,
    check_passthrough_and_collect,
    generate_text,
    tokenize,
)
from tests.support.tables import assert_rows, group_rows, collect_rows

SOURCES = ["hot"] * 6 + ["Z", "a", "a", "ä", "", None, None]
ROWS = [
    (n, generate_text(n, 5 + n % 40), SOURCES[n % len(SOURCES)]) for n in range(400)
] + [(400, None, "only empty")]


def expected_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while capped := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped:
            targets[name], budget = 2 * sizes[name], budget - 2 * sizes[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


@pytest.mark.parametrize(
    "rows",
    [ROWS, ROWS + [(*row, "awkward") for row in EDGE_CASE_DOCS]],
    ids=["plain", "awkward"],
)
def test_each_source_is_within_half_a_document_of_target(spark, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    mix = collect_rows(source_mix(documents(spark, rows)))
    assert Counter((row["doc_id"], row["size"]) for row in mix) == Counter(
        (n, len(tokenize(t))) for n, t, _ in rows
    )
    for (source,), source_rows in group_rows(mix, "source").items():
        target = expected_targets(sizes)[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        copies = {row["copies"] for row in source_rows}
        assert max(copies) - min(copies) <= 1 and max(copies) <= 2


def test_copies_match_plan_regardless_of_row_order(spark):
    rows = ROWS + [(*row, "Z") for row in EDGE_CASE_DOCS]
    mix = collect_rows(source_mix(documents(spark, rows)))
    assert_rows(source_mix(documents(spark, rows[::-1]).repartition(5)), mix)
    mixed = check_passthrough_and_collect(mix_documents(documents(spark, rows)))
    assert Counter(n for n, _ in mixed) == Counter(
        row["doc_id"] for row in mix for _ in range(row["copies"])
    )


def test_sampling_is_weighted_by_quality(spark):
    rows = [(n, ("good", "poor", "unrated")[n % 3], "web") for n in range(6000)] + [
        (-1, "good", "unnamed")
    ]
    config = MixConfig(
        {"web": 1},
        0.1,
        quality=lambda text: when(text == "good", 4).when(text == "poor", 1),
    )
    sampled = check_passthrough_and_collect(
        mix_documents(documents(spark, rows), config)
    )
    counts = Counter(text for _, text in sampled)
    assert len(set(sampled)) == 600 and 3 < counts["good"] / counts["poor"] < 4.5
    assert not counts["unrated"] and (-1, "good") not in sampled


def test_caps_excess_budget_and_rejects_negative_weights(spark):
    assert {
        row["copies"]
        for row in collect_rows(
            source_mix(documents(spark, ROWS[:-1]), MixConfig(total_share=9))
        )
    } == {2}
    with pytest.raises(ValueError, match="negative"):
        MixConfig([1, -1])


def test_empty_input(spark):
    assert source_mix(documents(spark, [])).isEmpty()
    assert check_passthrough_and_collect(mix_documents(documents(spark, []))) == []
