"""Exact deduplication. Counting quotient filters find duplicate fingerprints, and only their texts are compared."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    xxhash64,
)

from groundplan.llm.batches import (
    Batches,
    coalesce_batches,
    map_partitions,
    find_run_starts,
)
from groundplan.llm.corpus import (
    pack_row,
    read_corpus_table,
    shard_count,
    text_or_empty,
)
from groundplan.llm.quotient_filter import CountingQuotientFilter
from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize_counting, stash

_FINGERPRINTS_PER_FILTER = 1_000_000
_FILTER_MERGE_FAN_IN = 64
_MAX_FAN_OUT = 256
# Broadcast up to this many duplicate fingerprints (8 MB). Above the limit, the join shuffles the texts.
_BROADCAST_LIMIT = 1_000_000


def _normalised_text() -> Column:
    # The pattern skips single spaces, since replacing them would be a no-op.
    return regexp_replace(
        text_or_empty("row.text"), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def _split_filter(
    quotient_filter: CountingQuotientFilter, shards: int, origin: int
) -> pa.RecordBatch:
    fingerprints, counts = quotient_filter.items()
    shard_ids = (fingerprints % shards).astype(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[order])
    parts = (
        CountingQuotientFilter.from_sorted(fingerprints[idx], counts[idx])
        for idx in np.split(order, starts[1:])
    )
    filters = pa.array((part.to_bytes() for part in parts), pa.binary())
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]],
            "origin": np.full(len(starts), origin),
            "filter": filters,
        }
    )


def _build_filters(batches: Batches, shards: int) -> Batches:
    for batch in coalesce_batches(batches, 8 * _FINGERPRINTS_PER_FILTER):
        batch_filter = CountingQuotientFilter.of(
            batch["fingerprint"].to_numpy().view(np.uint64)
        )
        yield _split_filter(batch_filter, shards, TaskContext.get().partitionId())


def _merge_filters(batches: Batches) -> Iterator[tuple[int, CountingQuotientFilter]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, origin), group in groupby(rows, itemgetter("shard", "origin")):
        merged = CountingQuotientFilter.of(np.empty(0, np.uint64))
        for filters in batched(
            (CountingQuotientFilter.from_bytes(row["filter"]) for row in group),
            _FILTER_MERGE_FAN_IN,
        ):
            merged = CountingQuotientFilter.merged([merged, *filters])
        yield origin, merged


def _merge_and_reshard(batches: Batches, shards: int) -> Batches:
    return (
        _split_filter(merged, shards, origin)
        for origin, merged in _merge_filters(batches)
    )


def _emit_duplicate_fingerprints(batches: Batches) -> Batches:
    for fingerprints, counts in (
        merged.items() for _, merged in _merge_filters(batches)
    ):
        yield pa.record_batch({"fingerprint": fingerprints[counts > 1].view(np.int64)})


def find_duplicate_fingerprints(rows: DataFrame) -> DataFrame:
    """Return the values that occur more than once in the non-null bigint ``fingerprint`` column.

    Each partition builds a filter and splits it into shards, then filters are merged per shard. Large shard counts use
    multiple rounds, each merging more partitions and sharding more finely, to avoid very small or very large filters.
    """
    shards = shard_count(rows.sparkSession, rows.count(), _FINGERPRINTS_PER_FILTER)
    n_rounds = math.ceil(math.log(shards, _MAX_FAN_OUT)) or 1
    fan_out = math.ceil(shards ** (1 / n_rounds))
    schema = "shard long, origin long, filter binary"

    def shuffle_filters(filters_df: DataFrame, round_num: int) -> DataFrame:
        bucketed_df = filters_df.withColumn(
            "origin", col("origin") % fan_out ** (n_rounds - round_num)
        )
        return bucketed_df.repartition(shards, "shard", "origin").sortWithinPartitions(
            "shard", "origin"
        )

    filters_df = map_partitions(
        rows.select("fingerprint"), partial(_build_filters, shards=fan_out), schema
    )
    for round_num in range(1, n_rounds):
        filters_df = map_partitions(
            shuffle_filters(filters_df, round_num),
            partial(_merge_and_reshard, shards=fan_out ** (round_num + 1)),
            schema,
        )
    return map_partitions(
        shuffle_filters(filters_df, n_rounds),
        _emit_duplicate_fingerprints,
        "fingerprint long",
    )


def _flag_duplicates(docs: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct, with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``."""
    df = pack_row(docs).withColumn("text", _normalised_text())
    df = df.select(
        "row",
        xxhash64("text").alias("fingerprint"),
        sha2("text", 256).alias("text_sha256"),
    )
    duplicate_keys_df, n_duplicate_keys = materialize_counting(
        find_duplicate_fingerprints(df)
    )
    if n_duplicate_keys <= _BROADCAST_LIMIT:
        duplicate_keys_df = broadcast(duplicate_keys_df)
    unique_df = df.join(duplicate_keys_df, "fingerprint", "left_anti")
    unique_df = unique_df.selectExpr(
        "row",
        "text_sha256",
        "row.doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
    )

    # Generated ids distinguish identical rows. Persisting them keeps them stable across task retries.
    candidates_df = df.join(duplicate_keys_df, "fingerprint", "left_semi").withColumn(
        "number", monotonically_increasing_id()
    )
    sort_key = "struct(isnull(row.doc_id), row.doc_id AS doc_id, xxhash64(string(row)), number)"
    candidates_df = stash(candidates_df).withColumns(
        {"text": _normalised_text(), "order": expr(sort_key)}
    )
    groups_df = candidates_df.groupBy("fingerprint", "text").agg(
        F.min("order").alias("first"), count("*").alias("n")
    )
    verified_df = join_key_aggregates(candidates_df, groups_df, ["fingerprint", "text"])
    return unique_df.union(
        verified_df.selectExpr(
            "row", "text_sha256", "first.doc_id", "n", "number = first.number"
        )
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its normalised text.

    Texts of any length are compared byte for byte after collapsing each run of ASCII whitespace to one space. Null is
    treated as empty. Exactly one row per group is kept, even among identical rows: the one with the smallest id, nulls
    last, with ties broken by a row hash. Empty input returns no rows.
    """
    return _flag_duplicates(docs.select("doc_id", "text")).select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate using the rules of :func:`exact_duplicates`, preserving the original text and all other columns."""
    return _flag_duplicates(docs).filter("kept").select("row.*")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicates(read_corpus_table(spark, data_dir))
