"""Test SimHash fingerprints and connected components against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from groundplan.llm import simhash
from tests.llm.documents import (
    EDGE_CASE_DOCS,
    SMALL_BATCH_CONF,
    documents,
    id_order,
    check_passthrough_and_collect,
    generate_text,
    tokenize,
)
from tests.support.tables import assert_rows


def fingerprint(text, width=4):
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows(sample):
    variants = [
        (5000 + n, f"{generate_text('original', 600)} {generate_text(n, n)}")
        for n in range(30)
    ]
    return [*sample[:80], *EDGE_CASE_DOCS, *variants]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = connected_components(
        fingerprints, find_near_pairs(set(fingerprints), 4)
    )
    min_ids = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        min_ids[components[fp]] = min(min_ids.get(components[fp]), doc_id, key=id_order)
    assert any(len(component) > 5 for component in min_ids)
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fp:016x}",
            "component_id": min_ids[components[fp]],
            "group": components[fp],
        }
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_components_match_brute_force(spark, rows, expected):
    assert_rows(simhash.simhash_components(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_component(spark, rows, expected):
    deduplicated = check_passthrough_and_collect(
        simhash.drop_near_duplicates(documents(spark, rows))
    )
    min_ids = {row["group"]: row["component_id"] for row in expected}
    assert Counter(doc_id for doc_id, _ in deduplicated) == Counter(
        min_ids.values()
    ) and set(deduplicated) <= set(rows)


@pytest.mark.parametrize(
    ("n_segments", "distance"), [(2, 4), (3, 4), (4, 4), (4, 1), (3, 6)]
)
def test_segmentation_preserves_components_with_skewed_buckets(
    spark, settings, monkeypatch, n_segments, distance
):
    monkeypatch.setattr(simhash, "_TILE_SIDE", 8)
    settings(SMALL_BATCH_CONF if n_segments == 4 else {})
    rng, values = random.Random(n_segments), set(range(0, 2000, 29))
    for _ in range(80):
        base = rng.getrandbits(64)
        values |= {
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            ),
        }
    values = [value - 2**63 for value in values]
    fingerprints_df = spark.createDataFrame([(value,) for value in values], "bits long")
    edges_df = simhash.link_fingerprints(
        fingerprints_df, distance, simhash.build_segments(n_segments, distance)
    )
    assert connected_components(values, edges_df.collect()) == connected_components(
        values, find_near_pairs(values, distance)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.simhash_components(documents(spark, [])).isEmpty()
    assert (
        check_passthrough_and_collect(
            simhash.drop_near_duplicates(documents(spark, []))
        )
        == []
    )
