"""Exact substring deduplication with suffix arrays (Lee et al., 2022): remove spans that occur in earlier documents.

Candidate passages are partitioned by route to co-locate equal windows, and identical passages are deduplicated. Each
shard of passages gets a suffix array, in which equal windows are adjacent and have a long common prefix.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from groundplan.llm.batches import (
    Batches,
    to_byte_buffer,
    coalesce_batches,
    map_partitions,
    find_run_starts,
    rebatch_by_key,
)
from groundplan.llm.corpus import (
    PersistFn,
    document_key,
    read_corpus_table,
    shard_count,
    text_or_empty,
)
from groundplan.llm.passages import find_candidate_passages
from groundplan.llm.suffix_array import permuted_common_prefixes, suffix_array
from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize_with_metrics, scratch_tables, stash

# Sentinel for a null doc_id, so that nulls sort last.
_MAX_DOC_ID = 2**63 - 1
_SHARDS_PER_TASK = 8
_MAX_BROADCAST_ROUTES = 1_000_000


def _search_shard(shard: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Find the spans of each passage that occur in a document before the first one containing the whole passage."""
    data, offsets = to_byte_buffer(shard["passage"])
    text = np.append(
        data.astype(np.uint8 if data.max() < 255 else np.uint16) + 1, np.uint8(0)
    )
    suffixes = suffix_array(text)
    groups = np.cumsum(
        permuted_common_prefixes(text, suffixes, width)[suffixes] < width,
        dtype=np.int32,
    )

    row_indices = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(offsets))
    is_window = np.append(
        row_indices[width - 1 :] == row_indices[: len(row_indices) - width + 1],
        np.zeros(width, bool),
    )
    suffixes, groups = suffixes[is_window[suffixes]], groups[is_window[suffixes]]
    group_starts = find_run_starts(groups)
    doc_ids = shard["first_id"].to_numpy()[row_indices[suffixes]]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = (
        np.repeat(
            np.minimum.reduceat(doc_ids, group_starts),
            np.diff(group_starts, append=len(groups)),
        )
        < doc_ids
    )

    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    rows = row_indices[starts]
    spans = {"start": starts - offsets[rows], "stop": stops + width - 1 - offsets[rows]}
    return pa.record_batch(
        {name: shard[name].take(rows) for name in ("digest", "first_id")} | spans
    )


def _search_shards(batches: Batches, width: int, shard_bytes: int) -> Batches:
    for batch in rebatch_by_key(coalesce_batches(batches, 4 * shard_bytes), "route"):
        route_starts = find_run_starts(batch["route"].to_numpy())
        shard_starts = route_starts[
            find_run_starts(
                to_byte_buffer(batch["passage"])[1][route_starts] // shard_bytes
            )
        ].tolist()
        yield from (
            _search_shard(batch[start:stop], width)
            for start, stop in zip(shard_starts, [*shard_starts[1:], len(batch)])
        )


def _compare_windows(passages: DataFrame, width: int) -> DataFrame:
    """Find the same spans as :func:`_search_shard` for routes too large for a shard, by shuffling individual windows."""
    windows = passages.selectExpr(
        "*", f"explode(sequence(0, octet_length(passage) - {width})) AS start"
    )
    windows = windows.withColumn(
        "window", expr(f"substring(passage, start + 1, {width})")
    ).drop("passage")
    with_earliest = join_key_aggregates(
        windows,
        windows.groupBy("window").agg(F.min("first_id").alias("earliest")),
        ["window"],
    )
    duplicates = with_earliest.filter("earliest < first_id").withColumn(
        "stop", col("start") + width
    )
    return _merge_spans(duplicates, "digest", "first_id")


def _find_repeated_spans(
    distinct_passages: DataFrame, width: int, shard_bytes: int, route_bytes: int
) -> DataFrame:
    route_sizes = distinct_passages.groupBy("route").agg(
        F.sum(octet_length("passage")).alias("load")
    )
    is_skewed = f"load > {route_bytes}"
    route_sizes, metrics = materialize_with_metrics(
        route_sizes, total="ifnull(sum(load), 0)", overfull=f"count_if({is_skewed})"
    )
    skewed_routes = route_sizes.filter(is_skewed).select("route")
    if metrics["overfull"] <= _MAX_BROADCAST_ROUTES:
        skewed_routes = broadcast(skewed_routes)
    n_partitions = shard_count(
        distinct_passages.sparkSession, metrics["total"], _SHARDS_PER_TASK * shard_bytes
    )
    spans = map_partitions(
        distinct_passages.join(skewed_routes, "route", "left_anti")
        .repartition(n_partitions, "route")
        .sortWithinPartitions("route"),
        partial(_search_shards, width=width, shard_bytes=shard_bytes),
        "digest binary, first_id long, start long, stop long",
    )
    if metrics["overfull"]:
        skewed_passages = distinct_passages.join(
            skewed_routes, "route", "left_semi"
        ).repartition(n_partitions, "digest")
        return spans.union(_compare_windows(skewed_passages, width))
    return spans


def _merge_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans (``start``, ``stop``) for each key."""
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", when(col("start") <= prev_max_stop, 0).otherwise(1)
    )
    runs = flagged.withColumn(
        "run",
        F.sum("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        runs.groupBy(*key_cols, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _find_spans_to_remove(
    texts: DataFrame, width: int, shard_bytes: int, route_bytes: int, persist: PersistFn
) -> DataFrame:
    """Return each ``key`` that has bytes to remove, with its sorted ``spans``."""
    passages = find_candidate_passages(texts, width, persist).withColumns(
        {
            "digest": unhex(sha2("passage", 256)),
            "id": coalesce("key.doc_id", lit(_MAX_DOC_ID)),
        }
    )
    distinct_passages = passages.groupBy("route", "passage").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    distinct_passages = persist(distinct_passages).withColumn(
        "digest", unhex(sha2("passage", 256))
    )
    # From the first document containing a passage, remove only spans seen earlier. From later ones, remove all of it.
    first_doc_spans = _find_repeated_spans(
        distinct_passages, width, shard_bytes, route_bytes
    ).selectExpr("*", "true AS of_first")
    repeated_passages = distinct_passages.filter("first_id < last_id")
    later_doc_spans = repeated_passages.selectExpr(
        "digest", "first_id", "0", "octet_length(passage)", "false"
    )
    duplicates = passages.join(first_doc_spans.union(later_doc_spans), "digest").filter(
        "of_first = (id = first_id)"
    )
    duplicates = _merge_spans(
        duplicates.selectExpr(
            "key", "offset + start AS start", "offset + stop AS stop"
        ),
        "key",
    )
    return duplicates.groupBy("key").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 19,
    route_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` (``start``, ``stop``) and remaining ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in the original text of a
    document with a smaller id. Removal may split a character. Null texts are treated as empty, and long ones are not
    truncated. Null ids sort last. Rows with the same id, including duplicate rows, are not deduplicated against each
    other. Empty input returns no rows.

    Shards hold about ``shard_bytes``. A skewed route whose distinct passages exceed ``route_bytes``, such as that of a
    line found in millions of contexts, is compared window by window instead. Neither setting affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    with scratch_tables(docs.sparkSession) as persist:
        spans = stash(
            _find_spans_to_remove(texts, min_bytes, shard_bytes, route_bytes, persist)
        )

    with_spans = texts.join(spans, "key", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    # Casting to string and back preserves every byte, and strings can be concatenated in linear time.
    gaps_expr = """zip_with(
        array_prepend(spans.stop, 0L), array_append(spans.start, bigint(octet_length(bytes))),
        (start, stop) -> string(substring(bytes, int(start + 1), int(stop - start))))"""
    kept_expr = f"binary(array_join({gaps_expr}, '')) AS kept"
    return with_spans.selectExpr(
        "key.doc_id", "bigint(octet_length(bytes)) AS n_bytes", "spans", kept_expr
    )


def run_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
