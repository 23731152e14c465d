"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020).

Each iteration merges the nodes that are connected within a partition, producing a smaller contracted graph. The number
of iterations is logarithmic regardless of graph diameter, and each task holds a bounded number of edges in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set

from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize, materialize_counting, ship_package

_MAX_LINKS_IN_MEMORY = 2_000_000


def find_local_roots(src: np.ndarray, dst: np.ndarray, seed: int = 0) -> pa.RecordBatch:
    """Map each ``node`` of an in-memory edge list to the ``root`` of its component.

    The root is the component's first node in a pseudorandom order shared by all tasks with the same seed.
    """
    endpoints = np.concatenate([src, dst])
    mask, factor = np.random.default_rng(seed).integers(0, 2**63, 2)
    _, first_seen, node_indices = np.unique(
        (endpoints ^ mask) * (factor | 1), return_index=True, return_inverse=True
    )
    parent = np.arange(len(first_seen))
    pending_edges = node_indices.reshape(2, -1)
    while pending_edges.size:
        np.minimum.at(parent, pending_edges.max(axis=0), pending_edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        pending_edges = parent[pending_edges]
        pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
    return pa.record_batch(
        {"node": endpoints[first_seen], "root": endpoints[first_seen][parent]}
    )


def _merge_links(edge_batches: list[pa.RecordBatch], seed: int) -> pa.RecordBatch:
    return find_local_roots(
        *(column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns),
        seed,
    )


def _merge_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_LINKS_IN_MEMORY:
            yield _merge_links(buffer, seed)
            buffer = []
    if buffer:
        yield _merge_links(buffer, seed)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's ``root``, given an edge list of two bigint id columns."""
    ship_package(edges.sparkSession)
    root_mappings = []
    for seed in count():
        symmetric_edges = edges.toDF("a", "b").selectExpr(
            "stack(2, a, b, b, a) AS (node, other)"
        )
        # Sort so that a task retried after executor loss merges exactly the same batches.
        edges_by_node = symmetric_edges.hint("rebalance", "node").sortWithinPartitions(
            "node", "other"
        )
        local_roots = edges_by_node.mapInArrow(
            partial(_merge_partition, seed=seed), "node long, root long"
        )
        # A node has at most one root for each batch of edges that it occurs in.
        roots = local_roots.groupBy("node").agg(
            F.min("root").alias("root"), collect_set("root").alias("roots")
        )
        roots, n_unresolved = materialize_counting(roots, "size(roots) > 1")
        root_mappings.append(roots.select("node", "root"))
        if n_unresolved == 0:
            break
        edges = (
            roots.selectExpr("root", "explode(roots) AS other")
            .filter("root != other")
            .distinct()
        )

    labels = root_mappings.pop()
    for mapping in reversed(root_mappings):
        labels = join_key_aggregates(
            mapping, labels.toDF("root", "final"), ["root"], "left"
        )
        labels = labels.selectExpr("node", "coalesce(final, root) AS root")
    return labels


def _merge_batches(
    batches: Iterator[pa.RecordBatch], node: str, onward: str
) -> Iterator[pa.RecordBatch]:
    """Add ``_chain``, the batch-local component id, and ``_leaves``, true if the row links outside its batch."""
    for batch in batches:
        roots = find_local_roots(batch[node].to_numpy(), batch[onward].to_numpy())
        component_ids = roots["root"].take(pc.index_in(batch[node], roots["node"]))
        is_cross_batch = pc.invert(pc.is_in(batch[onward], batch[node]))
        yield batch.append_column("_chain", component_ids).append_column(
            "_leaves", is_cross_batch
        )


def with_component(rows: DataFrame, node: str, onward: str, name: str) -> DataFrame:
    """Replace ``onward``, which references the unique ``node`` id of a row, with the component label ``name``.

    Rows are first merged within their batches, so few edges are shuffled when connected rows are co-located.
    """
    ship_package(rows.sparkSession)
    merge = partial(_merge_batches, node=node, onward=onward)
    merged_df = materialize(
        rows.mapInArrow(merge, f"{rows.schema.toDDL()}, _chain long, _leaves boolean")
    )
    targets = merged_df.select(node, "_chain").toDF(onward, "_entered")
    edges = (
        merged_df.filter("_leaves")
        .join(targets, onward)
        .filter("_chain != _entered")
        .select("_chain", "_entered")
    )
    labeled_df = merged_df.join(
        connected_components(edges).toDF("_chain", name), "_chain", "left"
    )
    return labeled_df.select(
        *rows.drop(onward).columns, coalesce(name, "_chain").alias(name)
    )


def with_component_totals(
    nodes: DataFrame, node: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-component ``aggregates`` to each row. A ``node`` without edges forms its own component."""
    labeled_df = join_key_aggregates(
        nodes, connected_components(edges).toDF(node, "_root"), [node], "left"
    )
    labeled_df = labeled_df.withColumn("_root", coalesce("_root", node))
    return join_key_aggregates(
        labeled_df, labeled_df.groupBy("_root").agg(*aggregates), ["_root"]
    ).drop("_root")
