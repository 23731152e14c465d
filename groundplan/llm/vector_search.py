"""Maximum inner product search over balanced posting lists, based on SPANN (Chen et al., 2021).

Vectors are assigned to their nearest centroid, and those near a boundary are replicated to several. A query looks up
centroids in a graph available to every task, and scans the lists within a ratio of the nearest centroid's distance. An
extra coordinate maps all vectors onto a sphere, reducing the problem to nearest neighbor search (Bachrach et al., 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, desc, lit, row_number

from groundplan.llm.batches import (
    Batches,
    iter_groups,
    coalesce_batches,
    to_list_array,
    map_batches,
    map_partitions,
    find_run_starts,
)
from groundplan.llm.centroids import CentroidGraph, squared_distances
from groundplan.llm.corpus import bounded_sample, partition_count, read_corpus_table
from groundplan.llm.tiles import partition_by_tile
from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize, materialize_with_metrics, stash

_TILE_SIDE = 2048
_ROWS_PER_BATCH = 256
_HIT_BUFFER_BYTES = 16 << 20
_HITS_SCHEMA = "query_id long, first_id long, score double"


def get_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return one double-precision ``embedding`` per ``vec_id``, keeping the greatest for duplicate ids.

    Drops rows with a null id, and vectors that are null, empty, zero or have a null or non-finite component.
    """
    vectors = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid_vectors = vectors.filter(f"vec_id IS NOT NULL AND {is_valid}")
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


class EmbeddingSpace(NamedTuple):
    """The maximum dimension and maximum norm of the indexed vectors. Shorter vectors are zero-padded."""

    dimensions: int
    radius: float

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), lengths.max(initial=self.dimensions)))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix[:, : self.dimensions]

    def stored_points(self, vectors: pa.ListArray) -> np.ndarray:
        scaled = self.matrix(vectors) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
        ).astype(np.float32)

    def query_points(self, vectors: pa.ListArray) -> np.ndarray:
        matrix = self.matrix(vectors)
        norms = np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-150)
        return np.column_stack([matrix / norms, np.zeros(len(matrix))]).astype(
            np.float32
        )


class ProbeLimits(NamedTuple):
    """Limits a query to ``lists`` posting lists, with squared distances of at most ``ratio`` times the minimum."""

    lists: int
    ratio: float


def _prefilter_hits(hits: pa.RecordBatch, count: int) -> pa.RecordBatch:
    """Keep the hits with one of their query's top ``count`` distinct scores, using numeric sorts for speed."""
    queries = hits["query_id"].dictionary_encode().indices.to_numpy()
    scores = hits["score"].to_numpy()
    order = np.argsort(-scores)
    order = order[
        np.sort(queries[order].astype(np.int64) << 32 | np.arange(len(order)))
        & 0xFFFFFFFF
    ]
    run_starts = find_run_starts(queries[order], scores[order])
    ranks = np.arange(len(run_starts)) - np.searchsorted(
        queries[order[run_starts]], queries[order[run_starts]]
    )
    return hits.take(
        order[np.repeat(ranks < count, np.diff(run_starts, append=len(order)))]
    )


def _select_top_k(hits: pa.RecordBatch, count: int) -> pa.RecordBatch:
    """Return the top ``count`` distinct hits per query, sorted by query and descending score."""
    hits = _prefilter_hits(hits, count)
    hits = hits.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("first_id", "ascending")]
    )
    hits = hits.take(
        find_run_starts(hits["query_id"].to_numpy(), hits["first_id"].to_numpy())
    )
    query_ids = hits["query_id"].to_numpy()
    return hits.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < count
    )


def _search_entries(
    queries: pa.RecordBatch, entries: pa.RecordBatch, space: EmbeddingSpace, count: int
) -> Batches:
    """Yield each query's top hits among ``entries``. Both inputs need ``id`` and ``embedding`` columns."""
    entry_matrix = space.matrix(entries["embedding"])
    for start in range(0, len(queries) if len(entries) else 0, _ROWS_PER_BATCH):
        chunk = queries[start : start + _ROWS_PER_BATCH]
        query_matrix = space.matrix(chunk["embedding"])
        products = query_matrix @ entry_matrix.T
        kth = max(len(entry_matrix) - count, 0)
        query_idx, entry_idx = np.nonzero(
            products >= np.partition(products, kth, axis=1)[:, kth, None]
        )
        # Recompute the sum component by component so that a pair gets an identical score in every batch.
        scores = sum(
            left[query_idx] * right[entry_idx]
            for left, right in zip(query_matrix.T, entry_matrix.T)
        )
        columns = {
            "query_id": chunk["id"].take(query_idx),
            "first_id": entries["id"].take(entry_idx),
            "score": scores,
        }
        yield pa.record_batch(columns)


def _scan_tiles(batches: Batches, space: EmbeddingSpace, count: int) -> Batches:
    """Scan the tiles, merge their hits, and yield batches with one row of hits per query."""
    sides = (
        (tile.filter(tile["is_probe"]), tile.filter(tile["is_entry"]))
        for tile in iter_groups(batches, "tile")
    )
    for hits in coalesce_batches(
        (hits for pair in sides for hits in _search_entries(*pair, space, count)),
        _HIT_BUFFER_BYTES,
    ):
        hits = _select_top_k(hits, count)
        offsets = np.append(find_run_starts(hits["query_id"].to_numpy()), len(hits))
        list_columns = {
            name: to_list_array(hits[name], offsets) for name in ("first_id", "score")
        }
        yield pa.record_batch(
            {"query_id": hits["query_id"].take(offsets[:-1]), **list_columns}
        )


def _merge_hits(batch: pa.RecordBatch, count: int) -> pa.RecordBatch:
    query_ids = np.repeat(
        batch["query_id"].to_numpy(), batch["score"].value_lengths().to_numpy()
    )
    columns = {
        "query_id": query_ids,
        "first_id": batch["first_id"].flatten(),
        "score": batch["score"].flatten(),
    }
    return _select_top_k(pa.record_batch(columns), count)


def _scan_all(
    batches: Batches, queries: pa.RecordBatch, space: EmbeddingSpace, count: int
) -> Batches:
    hit_batches = (
        hits
        for entries in batches
        for hits in _search_entries(queries, entries, space, count)
    )
    return (
        _select_top_k(hits, count)
        for hits in coalesce_batches(hit_batches, _HIT_BUFFER_BYTES)
    )


def _assign_to_posting_lists(
    batch: pa.RecordBatch,
    space: EmbeddingSpace,
    graph: CentroidGraph,
    replicas: ProbeLimits,
) -> pa.RecordBatch:
    rows, cells = graph.homes(space.stored_points(batch["embedding"]), *replicas)
    return batch.take(rows).append_column("cell", pa.array(cells))


def _probe(
    batches: Batches,
    space: EmbeddingSpace,
    graph: CentroidGraph,
    reach: ProbeLimits,
    fill: np.ndarray,
) -> Batches:
    for chunk in (
        batch[i : i + _ROWS_PER_BATCH]
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_BATCH)
    ):
        rows, cells = graph.within_ratio(
            space.query_points(chunk["embedding"]), *reach, fill
        )
        for i in range(0, len(rows), _TILE_SIDE):
            yield chunk.take(rows[i : i + _TILE_SIDE]).append_column(
                "cell", pa.array(cells[i : i + _TILE_SIDE])
            )


def _rank_hits(hits: DataFrame, tie_break_col: str, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), tie_break_col)
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= count)


def _spread(vectors: DataFrame) -> DataFrame:
    """Repartition explicitly, because AQE sizes partitions by bytes and underestimates the cost of graph search."""
    return vectors.repartition(partition_count(vectors.sparkSession))


def _sample_vectors(vectors: DataFrame, size: int) -> pa.RecordBatch | None:
    table = (
        bounded_sample(vectors, col("id"), size)
        .toArrow()
        .sort_by("id")
        .combine_chunks()
    )
    return table.to_batches()[0] if len(table) else None


@dataclass(frozen=True)
class VectorIndex:
    """An index of deduplicated vectors, each keyed by its smallest id. ``members`` maps that id to all of its rows."""

    distinct: DataFrame
    members: DataFrame
    space: EmbeddingSpace
    graph: CentroidGraph
    postings: DataFrame
    replicas: ProbeLimits

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        list_size: int = 128,
        max_lists: int = 16_384,
        max_training_rows: int = 100_000,
        replicas: ProbeLimits = ProbeLimits(4, 1.2),
    ) -> VectorIndex:
        """Index the vectors from :func:`get_valid_vectors`, fitting centroids on at most ``max_training_rows``.

        ``list_size`` is the target posting list size before replication. Lists grow beyond it once ``max_lists`` is
        reached, and long lists are scanned in chunks. ``replicas`` limits the number and distance of a vector's lists.
        """
        vectors = materialize(get_valid_vectors(rows))
        distinct, metrics = materialize_with_metrics(
            vectors.groupBy("embedding")
            .agg(F.min("vec_id").alias("id"))
            .select("id", "embedding"),
            n="count(*)",
            dimensions="max(size(embedding))",
            radius="sqrt(max(aggregate(embedding, 0D, (total, x) -> total + x * x)))",
        )
        members = join_key_aggregates(vectors, distinct, ["embedding"]).selectExpr(
            "id AS first_id", "vec_id"
        )
        space = EmbeddingSpace(metrics["dimensions"] or 1, metrics["radius"] or 1.0)
        sample = _sample_vectors(distinct, max_training_rows)
        points = (
            space.stored_points(sample["embedding"])
            if sample
            else np.zeros((1, 2), np.float32)
        )
        graph = CentroidGraph.fit(
            points, min(math.ceil(metrics["n"] / list_size), max_lists) or 1
        )
        assign_lists = partial(
            _assign_to_posting_lists, space=space, graph=graph, replicas=replicas
        )
        postings = stash(
            map_batches(
                _spread(distinct),
                assign_lists,
                "id long, embedding array<double>, cell int",
            )
        )
        return cls(distinct, members, space, graph, postings, replicas)

    def tune(
        self, queries: DataFrame, k: int, recall: float = 0.97, max_queries: int = 256
    ) -> ProbeLimits:
        """Estimate probe limits for the target ``recall`` from a brute-force search of at most ``max_queries``."""
        query_sample = _sample_vectors(
            get_valid_vectors(queries).toDF("id", "embedding"), max_queries
        )
        full_scan_limits = ProbeLimits(len(self.graph.centroids), math.inf)
        if query_sample is None:
            return full_scan_limits
        exact_hits = map_partitions(
            self.distinct,
            partial(_scan_all, queries=query_sample, space=self.space, count=k + 1),
            _HITS_SCHEMA,
        )
        ground_truth = (
            _rank_hits(exact_hits, "first_id", k + 1)
            .filter("first_id != query_id")
            .selectExpr("query_id", "first_id AS id")
        )
        neighbor_cells = (
            self.postings.join(broadcast(ground_truth), "id")
            .groupBy("query_id", "id")
            .agg(collect_list("cell"))
        )

        points = self.space.query_points(query_sample["embedding"])
        distances_by_query = dict(
            zip(
                query_sample["id"].to_pylist(),
                squared_distances(points, self.graph.centroids),
            )
        )
        required_limits = []
        for query_id, _, cells in neighbor_cells.collect():
            distances = distances_by_query[query_id]
            cutoff = distances_by_query[query_id][cells].min()
            required_limits.append(
                (
                    (distances <= cutoff).sum(),
                    cutoff / distances.min() if distances.min() > 1e-4 else math.inf,
                )
            )
        if not required_limits:
            return full_scan_limits
        # Split the allowed recall loss evenly between the two limits.
        n_lists, ratio = np.quantile(
            required_limits, (1 + recall) / 2, axis=0, method="higher"
        )
        return ProbeLimits(int(n_lists), float(ratio) * 1.001)

    def search(
        self, queries: DataFrame, k: int, reach: ProbeLimits | None = None
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` of the top ``k`` hits for each valid query.

        The row with the query's own id is excluded. Ties go to the smaller id, and duplicate vectors are all
        candidates. Empty queries or an empty index return no rows. ``reach`` defaults to the limits from :meth:`tune`.
        A query probes additional lists if its own hold too few vectors.
        """
        fill = np.zeros(len(self.graph.centroids))
        for cell, size in self.postings.groupBy("cell").count().collect():
            fill[cell] = size / ((k + 1) * self.replicas.lists)
        probe = partial(
            _probe,
            space=self.space,
            graph=self.graph,
            reach=reach or self.tune(queries, k),
            fill=fill,
        )
        valid_queries = _spread(get_valid_vectors(queries).toDF("id", "embedding"))
        probes = stash(
            map_partitions(valid_queries, probe, self.postings.schema.toDDL())
        )
        combined_df = probes.withColumn("is_probe", lit(True)).union(
            self.postings.withColumn("is_probe", lit(False))
        )
        # The cell count is bounded by the number of centroids, which every task already holds in memory.
        tiles = partition_by_tile(
            combined_df, "id", _TILE_SIDE, has_few_cells=True
        ).withColumn("is_entry", ~col("is_probe"))
        # Fetch k + 1 hits, since the query's own row may be among them.
        scan = partial(_scan_tiles, space=self.space, count=k + 1)
        tile_hits = map_partitions(
            tiles, scan, "query_id long, first_id array<long>, score array<double>"
        )
        hits_by_query = tile_hits.repartition("query_id").sortWithinPartitions(
            "query_id"
        )
        hits = _rank_hits(
            map_batches(
                hits_by_query, partial(_merge_hits, count=k + 1), _HITS_SCHEMA
            ).distinct(),
            "first_id",
            k + 1,
        )

        # Ties go to the smaller id, so only the first k + 1 duplicates of a vector can reach the top k.
        member_rank = row_number().over(
            Window.partitionBy("first_id").orderBy("vec_id")
        )
        top_members = self.members.withColumn("place", member_rank).filter(
            col("place") <= k + 1
        )
        candidates = join_key_aggregates(hits, top_members, ["first_id"]).filter(
            "vec_id != query_id"
        )
        return _rank_hits(candidates, "vec_id", k).select(
            "query_id", "rank", "vec_id", "score"
        )


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)
