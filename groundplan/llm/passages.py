"""Find candidate duplicate passages across documents and assign routing keys that co-locate identical byte windows.

Each window has an anchor, or winnowing fingerprint: the minimum hash over its half-length substrings (Schleimer,
Wilkerson and Aiken, 2003). Identical windows have the same anchor, so a window with a unique anchor cannot be a
duplicate. All other windows are routed by the position of their anchor's first occurrence. Adjacent windows of
duplicated text thus share a routing key and are shuffled as one passage. Hash collisions only add false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from groundplan.llm.batches import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    iter_groups,
    map_partitions,
    find_run_starts,
    splitmix64,
)
from groundplan.llm.corpus import PersistFn, shard_count

_SLICE_WINDOWS = 1 << 17
_SLICE_CACHE_SIZE = 100_000
_BLOCK_BYTES = 8 << 20
# Anchors whose first occurrences fall in the same byte range of this size share a routing key.
_ROUTE_BYTES = 4096
# Content-defined chunking: also split at about one in this many anchors, so near-duplicate texts share most passages.
_ANCHORS_PER_PASSAGE = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of the window starting at each byte. Values are undefined for windows that run past the end."""
    ngram_size = max(8, width // 2)
    padded = np.concatenate([data, np.zeros(width + 8, np.uint8)])
    word_hashes = (
        np.ndarray(len(data) + width, "<u8", padded, strides=1) * _HASH_MULTIPLIER
    )
    word_hashes ^= word_hashes >> 32
    min_hashes = np.zeros(len(data) + width - ngram_size, np.uint64)
    for shift in (*range(0, ngram_size - 8, 8), ngram_size - 8):
        min_hashes += word_hashes[shift : shift + len(min_hashes)]
        min_hashes *= _HASH_MULTIPLIER
    span = 1
    while step := min(span, len(min_hashes) - len(data)):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def _iter_anchor_runs(
    block: pa.RecordBatch, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows sharing an anchor, a few slices at a time: row, start and stop block offsets, and hash."""
    data, offsets = to_byte_buffer(block["bytes"])
    chunk_starts = find_run_starts(offsets[:-1] // (_SLICE_WINDOWS // 4)).tolist()
    for start_row, stop_row in zip(chunk_starts, [*chunk_starts[1:], len(block)]):
        anchors = window_anchors(data[offsets[start_row] : offsets[stop_row]], width)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[offsets[start_row:stop_row] - offsets[start_row]] = True
        starts = np.flatnonzero(is_run_start) + offsets[start_row]
        rows = (
            np.searchsorted(offsets[start_row:stop_row], starts, "right")
            + start_row
            - 1
        )
        stops = np.minimum(
            np.append(starts[1:], offsets[stop_row]), offsets[rows + 1] - width + 1
        )
        is_valid = starts < stops
        yield rows[is_valid], starts[is_valid], stops[is_valid], splitmix64(
            anchors[starts[is_valid] - offsets[start_row]]
        )


def _build_anchor_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each anchor's bucket into the high 32 bits and its id within the bucket into the low 32 bits."""
    return (hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF


def _pack_messages(
    receivers: np.ndarray, sender: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one row per run of equal receivers, with the values of each column packed as 32-bit integers."""
    offsets = np.append(find_run_starts(receivers), len(receivers))
    packed = {
        name: to_binary_array(values.astype("<u4"), offsets)
        for name, values in columns.items()
    }
    receiver_ids = receivers[offsets[:-1]].astype(np.int64)
    return pa.record_batch(
        {
            "receiver": receiver_ids,
            "sender": np.full(len(receiver_ids), sender, np.int64),
            **packed,
        }
    )


def _unpack_messages(messages: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Return the sender of every packed value, followed by the unpacked values of each column."""
    senders = np.repeat(
        messages["sender"].to_numpy().astype(np.uint64),
        np.diff(to_byte_buffer(messages[columns[0]])[1]) // 4,
    )
    return [
        senders,
        *(to_byte_buffer(messages[name])[0].view("<u4") for name in columns),
    ]


def _emit_anchors(batches: Batches, width: int, buckets: int) -> Batches:
    """Emit each block's distinct anchors to their buckets, with value 2 * first offset, plus 1 if in several slices."""
    for block in iter_groups(batches, "block"):
        rows, starts, _, hashes = map(
            np.concatenate, zip(*_iter_anchor_runs(block, width))
        )
        keys = _build_anchor_keys(hashes, buckets)
        order = np.argsort(keys)
        keys, rows = keys[order], rows[order]
        run_starts = find_run_starts(keys)
        is_shared = np.minimum.reduceat(rows, run_starts) != np.maximum.reduceat(
            rows, run_starts
        )
        tagged_offsets = np.minimum.reduceat(starts[order], run_starts) * 2 + is_shared
        yield _pack_messages(
            keys[run_starts] >> 32,
            block["block"][0].as_py(),
            names=keys[run_starts],
            values=tagged_offsets,
        )


def _assign_routes(batches: Batches) -> Batches:
    """Send each block the routing keys of its anchors that occur in more than one slice."""
    for bucket in iter_groups(batches, "receiver"):
        block_ids, anchor_ids, tagged_offsets = _unpack_messages(
            bucket.sort_by("sender"), "names", "values"
        )
        sorted_keys = np.sort(
            anchor_ids.astype(np.uint64) << 32
            | np.arange(len(anchor_ids), dtype=np.uint64)
        )
        order = (sorted_keys & 0xFFFFFFFF).view(np.int64)
        run_starts = find_run_starts(sorted_keys >> 32)
        run_lengths = np.diff(run_starts, append=len(order))
        first_index = np.empty(len(order), np.int64)
        first_index[order] = np.repeat(
            np.where(
                (run_lengths > 1) | (tagged_offsets[order[run_starts]] % 2 == 1),
                order[run_starts],
                -1,
            ),
            run_lengths,
        )
        is_shared = first_index >= 0
        routes = splitmix64(
            block_ids[first_index[is_shared]] << 32
            | tagged_offsets[first_index[is_shared]] // (2 * _ROUTE_BYTES)
        )
        yield _pack_messages(
            block_ids[is_shared],
            bucket["receiver"][0].as_py(),
            names=anchor_ids[is_shared],
            values=routes,
        )


def _extract_passages(batches: Batches, width: int, buckets: int) -> Batches:
    for group in iter_groups(batches, "block"):
        n_slices = group["sender"].null_count
        block = group[:n_slices]
        route_messages = group[n_slices:]
        if not len(route_messages):
            continue
        senders, anchor_ids, all_routes = _unpack_messages(
            route_messages, "names", "values"
        )
        shared_keys, (data, offsets) = senders << 32 | anchor_ids, to_byte_buffer(
            block["bytes"]
        )
        spans = []
        for rows, starts, stops, hashes in _iter_anchor_runs(block, width):
            keys = _build_anchor_keys(hashes, buckets)
            indices = np.searchsorted(shared_keys, keys).clip(max=len(shared_keys) - 1)
            routes = np.where(
                shared_keys[indices] == keys, all_routes[indices].astype(np.int64), -1
            )
            run_starts = find_run_starts(
                rows, routes, np.cumsum(hashes % _ANCHORS_PER_PASSAGE == 0)
            )
            ends = np.maximum.reduceat(stops, run_starts) + width - 1
            spans.append(
                np.stack(
                    [rows[run_starts], routes[run_starts], starts[run_starts], ends]
                )[:, routes[run_starts] >= 0]
            )
        rows, routes, starts, ends = np.concatenate(spans, axis=1)
        passages = pa.array(
            map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())),
            pa.binary(),
        )
        doc_offsets = block["offset"].to_numpy()[rows] + starts - offsets[rows]
        yield pa.record_batch(
            {
                "key": block["key"].take(rows),
                "offset": doc_offsets,
                "route": routes,
                "passage": passages,
            }
        )


def _deduplicate_recent_slices(batches: Batches) -> Batches:
    """Drop recently seen slices. Duplicates do not affect the result, but would hash to one block and cause skew."""
    seen: set[tuple] = set()
    for batch in batches:
        slice_keys = zip(
            *(
                column.to_pylist()
                for column in (*batch["key"].flatten(), batch["offset"])
            )
        )
        new_rows = {
            slice_key: row
            for row, slice_key in enumerate(slice_keys)
            if slice_key not in seen
        }
        if len(seen) > _SLICE_CACHE_SIZE:
            seen.clear()
        seen.update(new_rows)
        yield (
            batch
            if len(new_rows) == len(batch)
            else batch.take(pa.array(new_rows.values(), pa.int64()))
        )


def find_candidate_passages(
    texts: DataFrame, width: int, persist: PersistFn
) -> DataFrame:
    """Return (``key``, ``offset``, ``route``, ``passage``) candidates from rows with a struct ``key`` and ``bytes``.

    Every window of ``width`` bytes that also occurs in another row is covered by a passage, and all passages containing
    the same window have the same route. Texts are split into overlapping slices, which are hash-partitioned into blocks.
    """
    spark = texts.sparkSession
    eligible_texts = texts.filter(octet_length("bytes") >= width)
    n_blocks = shard_count(
        spark,
        eligible_texts.agg(F.sum(octet_length("bytes"))).first()[0] or 0,
        _BLOCK_BYTES,
    )
    offset_expr = f"explode(sequence(0L, bigint(octet_length(bytes) - {width}), {_SLICE_WINDOWS}L)) AS offset"
    slices = eligible_texts.selectExpr("key", "bytes", offset_expr).selectExpr(
        f"pmod(xxhash64(key, offset), {n_blocks}) AS block",
        "key",
        "offset",
        f"substring(bytes, int(offset + 1), {_SLICE_WINDOWS + width - 1}) AS bytes",
    )
    slices = map_partitions(slices, _deduplicate_recent_slices, slices.schema.toDDL())

    by_block = slices.repartition(n_blocks, "block").sortWithinPartitions("block")
    message_schema = "receiver long, sender long, names binary, values binary"
    anchor_messages = map_partitions(
        by_block, partial(_emit_anchors, width=width, buckets=n_blocks), message_schema
    )
    by_bucket = anchor_messages.repartition(n_blocks, "receiver").sortWithinPartitions(
        "receiver"
    )
    # Persist the routes so that all blocks see the same route for an anchor, even if tasks are retried.
    route_messages = persist(
        map_partitions(by_bucket, _assign_routes, message_schema)
    ).withColumnRenamed("receiver", "block")

    combined = slices.unionByName(route_messages, allowMissingColumns=True).repartition(
        n_blocks, "block"
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, offset long, route long, passage binary"
    extract_fn = partial(_extract_passages, width=width, buckets=n_blocks)
    return persist(
        map_partitions(
            combined.sortWithinPartitions("block", "sender"), extract_fn, schema
        )
    )
