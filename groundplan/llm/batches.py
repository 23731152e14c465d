"""Helpers for processing size-limited Arrow batches in Python tasks and accessing their text as bytes or words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from groundplan.functions.arrow import counts_to_offsets
from groundplan.session import limit_batch_size, ship_package

Batches = Iterator[pa.RecordBatch]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of non-empty batches."""
    ship_package(df.sparkSession)
    limit_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: iter(func(filter(len, batches))), schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Concatenate consecutive batches until each reaches ``min_bytes``. The last batch may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(part.nbytes for part in pending) >= min_bytes:
            combined, pending = pa.concat_batches(pending), []
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length arrays changes value, including index 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch a stream sorted by an integer ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if pending and pending[0][key][0] != batch[key][-1]:
            last_start = find_run_starts(batch[key].to_numpy())[-1]
            combined = pa.concat_batches([*pending, batch[:last_start]])
            pending = [batch[last_start:]]
            yield combined
        elif not pending and (last_start := find_run_starts(batch[key].to_numpy())[-1]):
            pending = [batch[last_start:]]
            yield batch[:last_start]
        else:
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(batches: Batches, key: str) -> Batches:
    """Yield one batch per group from a stream sorted by an integer ``key``."""
    for batch in rebatch_by_key(batches, key):
        starts = find_run_starts(batch[key].to_numpy()).tolist()
        yield from (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and its ``len(texts) + 1`` zero-based offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split numeric ``values`` at ``offsets`` and pack each segment into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values.dtype, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return to_list_array(
        words.flatten(),
        counts_to_offsets(words.value_lengths().fill_null(0).to_numpy()),
    )


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, dictionary-encoded as indices into the batch's vocabulary."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        words = split_words(texts)
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.offsets.to_numpy().astype(np.int64),
        )
