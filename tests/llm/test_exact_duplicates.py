"""Test the counting quotient filter against exact counts, and exact deduplication against DuckDB."""

from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from groundplan.llm import exact_duplicates
from groundplan.llm.quotient_filter import CountingQuotientFilter
from tests.llm.documents import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    documents,
    check_passthrough_and_collect,
)
from tests.support.tables import assert_rows

WHITESPACE_DOCS = [
    (9001, "a b"),
    (9000, "a \t\n b"),
    (9002, "a\x0bb"),
    (9003, " a b"),
    (9004, "A b"),
    (9005, "a b"),
]
# Cluster fingerprints at both ends of the range to shift runs far from their canonical slots and past the last slot.
FINGERPRINTS = (
    strategies.integers(0, 9)
    | strategies.integers(2**64 - 9, 2**64 - 1)
    | strategies.integers(0, 2**64 - 1)
)


def run_reference_query(docs):
    statement = files("groundplan.llm").joinpath("exact_duplicates.sql").read_text()
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return pa.table(connection.sql(statement)).to_pylist()


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.lists(FINGERPRINTS, max_size=300), min_size=1, max_size=4
    )
)
def test_merging_filters_of_any_size_preserves_counts(partitions):
    filters = (
        CountingQuotientFilter.of(np.array(partition, np.uint64)).to_bytes()
        for partition in partitions
    )
    fingerprints, counts = CountingQuotientFilter.merged(
        map(CountingQuotientFilter.from_bytes, filters)
    ).items()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_large_filter_is_compact_and_preserves_large_counts():
    random_fingerprints = np.random.default_rng(0).integers(
        0, 2**64, 120_000, np.uint64
    )
    fingerprints = np.append(random_fingerprints, np.ones(70_000, np.uint64))
    data = CountingQuotientFilter.of(fingerprints).to_bytes()
    assert len(data) < 8 * 120_000
    restored = CountingQuotientFilter.from_bytes(data)
    np.testing.assert_equal(
        restored.items(), np.unique(fingerprints, return_counts=True)
    )


def test_multi_stage_merge_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_MAX_FAN_OUT", 2)
    monkeypatch.setattr(exact_duplicates, "_FINGERPRINTS_PER_FILTER", 150)
    df = spark.range(1000, numPartitions=9).selectExpr(
        "xxhash64(id % 900) AS fingerprint"
    )
    assert sorted(exact_duplicates.find_duplicate_fingerprints(df).collect()) == sorted(
        df.take(100)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_duplicate_groups_match_reference_query(
    spark, sample, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(exact_duplicates, "_BROADCAST_LIMIT", broadcast_limit)
    hot_key_rows = [(20_000 + n, "the same\ttext") for n in range(300)]
    docs = documents(
        spark,
        [
            *sample,
            *EDGE_CASE_DOCS,
            *WHITESPACE_DOCS,
            *hot_key_rows,
            (9006, LONG_TEXT.replace(" ", "\n")),
            (9007, LONG_TEXT + "!"),
        ],
    )
    expected = run_reference_query(docs)
    assert_rows(exact_duplicates.exact_duplicates(docs), expected)
    deduplicated = check_passthrough_and_collect(
        exact_duplicates.drop_exact_duplicates(docs)
    )
    assert Counter(doc_id for doc_id, _ in deduplicated) == Counter(
        row["doc_id"] for row in expected if row["kept"]
    )
    assert WHITESPACE_DOCS[1] in deduplicated


def test_hash_collisions_are_resolved_by_content(spark, monkeypatch):
    docs = documents(spark, WHITESPACE_DOCS)
    monkeypatch.setattr(F, "xxhash64", lambda text, *_: length(text).cast("long"))
    assert_rows(exact_duplicates.exact_duplicates(docs), run_reference_query(docs))


def test_empty_input(spark):
    assert exact_duplicates.exact_duplicates(documents(spark, [])).isEmpty()
    assert (
        check_passthrough_and_collect(
            exact_duplicates.drop_exact_duplicates(documents(spark, []))
        )
        == []
    )
