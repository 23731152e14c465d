"""Test the vector index against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from groundplan.llm import vector_search
from groundplan.llm.centroids import CentroidGraph, squared_distances
from groundplan.llm.vector_search import ProbeLimits, VectorIndex
from tests.support.tables import assert_rows, collect_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit(name) for name in ("id", "cell", "score", "rank", "query_id")}
    )


def brute_force(rows, is_query, k):
    results = []
    for query_id, query in filter(lambda row: is_query(row[0]), rows):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [
            {"query_id": query_id, "rank": rank, "vec_id": n, "score": -score}
            for rank, (score, n) in top_k
        ]
    return results


def recall(result_df, expected_rows):
    expected = {(row["query_id"], row["vec_id"]): row["score"] for row in expected_rows}
    actual = {
        (row["query_id"], row["vec_id"]): row["score"]
        for row in collect_rows(result_df)
    }
    assert len(actual) == len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair])
        for pair in actual.keys() & expected
    )
    return len(actual.keys() & expected) / len(expected)


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroids():
    points = np.random.default_rng(0).normal(size=(6000, 8)).astype(np.float32)
    points[:2000] /= 20
    graph = CentroidGraph.fit(points, 200)
    nearest = squared_distances(points, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest).max() <= 2.5 * 30
    assert np.mean(graph.nearest(points, 1)[0][:, 0] == nearest) > 0.97


def test_recall_on_sample_corpus(spark, corpus_dir):
    table = pq.read_table(
        f"{corpus_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    expected = brute_force(
        list(zip(*table.to_pydict().values())), lambda n: n % 20 == 0, 20
    )
    assert recall(vector_search.run_nearest_vectors(spark, corpus_dir), expected) >= 0.9


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)]
        + rng.normal(size=(3000, 16)) / 5
    )
    rows = list(enumerate((points * rng.uniform(0.7, 1.3, (3000, 1))).tolist()))
    index = VectorIndex.build(
        make_vectors_df(spark, rows), list_size=30, max_training_rows=1500
    )
    queries_df = make_vectors_df(spark, rows).filter("vec_id % 25 = 0")
    probe_limits = index.tune(queries_df, 10, max_queries=60)
    assert (
        probe_limits.lists < 25
        and index.postings.select("id").distinct().count()
        == 3000
        < index.postings.count()
    )
    assert (
        recall(
            index.search(queries_df, 10, probe_limits),
            brute_force(rows, lambda n: n % 25 == 0, 10),
        )
        >= 0.9
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_TILE_SIDE", 16)
    lattice = np.random.default_rng(2).choice([-2.0, -1.0, 1.0, 2.0], (200, 3)).tolist()
    valid_rows = [
        *enumerate(lattice + [[2.0, 2.0, 2.0]] * 100),
        (1000, [3.0]),
        (1001, [1.0, 1.0, 1.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [math.inf, 1.0, 1.0],
    ]
    df = make_vectors_df(
        spark,
        [
            *valid_rows,
            *valid_rows[:9],
            (None, [9.0] * 3),
            *zip(range(2000, 3000, 5), invalid_vectors),
        ],
    )
    result_df = VectorIndex.build(df, list_size=10).search(
        df.filter("vec_id % 5 = 0"), 7, ProbeLimits(99, math.inf)
    )
    assert_rows(result_df, brute_force(valid_rows, lambda n: n % 5 == 0, 7))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_with_fewer_than_k_candidates(spark, count):
    rows = [(n, [n - 0.5, 1.0]) for n in range(count)]
    df = make_vectors_df(spark, rows)
    assert_rows(
        VectorIndex.build(df).search(df, 20), brute_force(rows, lambda n: True, 20)
    )
