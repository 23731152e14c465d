"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted longest common prefix (PLCP) arrays.

Both run on the text of one shard, inside a task. Their scans are vectorised to process a whole bucket at a time.
"""

from __future__ import annotations

import heapq

import numpy as np

from groundplan.llm.batches import find_run_starts

# Iterating over buckets is efficient for byte alphabets. The recursion's reduced strings have many more, tiny buckets.
_MAX_BUCKETS = 257


def _induce_by_buckets(
    text: np.ndarray, seeds: np.ndarray, is_wanted: np.ndarray
) -> np.ndarray:
    """Induce the order of the ``is_wanted`` suffixes preceding the sorted ``seeds``, with an ascending bucket scan.

    Each bucket is a queue, and a suffix that repeats its symbol is re-enqueued. Such runs are expanded in one step.
    """
    starts = find_run_starts(text).astype(np.int32)
    run_offsets = np.arange(len(text), dtype=np.int32) - np.repeat(
        starts, np.diff(starts, append=len(text))
    )
    bucket_starts = find_run_starts(text[seeds])
    seeds_by_symbol = dict(
        zip(text[seeds[bucket_starts]].tolist(), np.split(seeds, bucket_starts[1:]))
    )
    queues: dict[int, list[np.ndarray]] = {symbol: [] for symbol in seeds_by_symbol}
    symbol_heap = sorted(queues)
    empty = seeds[:0]
    induced = [seeds[:0]]
    while symbol_heap:
        symbol = heapq.heappop(symbol_heap)
        bucket = np.concatenate([empty, *queues.pop(symbol)])
        run_suffixes = bucket[run_offsets[bucket] > 0]
        depths = run_offsets[run_suffixes]
        steps = (
            np.arange(1, depths.sum() + 1)
            - np.repeat(np.cumsum(depths) - depths, depths)
        ).astype(np.int32)
        bucket = np.concatenate(
            [
                bucket,
                (np.repeat(run_suffixes, depths) - steps)[
                    np.argsort(steps, kind="stable")
                ],
            ]
        )
        induced.append(bucket)

        predecessors = np.concatenate([bucket, seeds_by_symbol.get(symbol, empty)]) - 1
        predecessors = predecessors[
            is_wanted[predecessors] & (text[predecessors] > symbol)
        ]
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        bucket_starts = find_run_starts(text[predecessors]).tolist()
        for target_symbol, start, stop in zip(
            text[predecessors[bucket_starts]].tolist(),
            bucket_starts,
            [*bucket_starts[1:], len(predecessors)],
        ):
            if target_symbol not in queues:
                heapq.heappush(symbol_heap, target_symbol)
            queues.setdefault(target_symbol, []).append(predecessors[start:stop])
    return np.concatenate(induced)


def _induce_in_waves(
    text: np.ndarray, seeds: np.ndarray, is_wanted: np.ndarray
) -> np.ndarray:
    """Compute the same order as :func:`_induce_by_buckets` for all buckets at once, using prefix doubling."""
    order = np.concatenate([np.flatnonzero(is_wanted), seeds], dtype=np.int32)
    tied = np.arange(len(order))
    ranks = np.zeros(len(text), np.int64)
    depth = 1
    keys = text[order].astype(np.int64) << 32 | np.maximum(
        tied - (len(order) - len(seeds)) + 1, 0
    )
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        starts = find_run_starts(keys[key_order])
        sizes = np.diff(starts, append=len(tied))
        ranks[order[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = ranks[order[tied]] << 32 | ranks[order[tied] + depth]
        depth = 2 * depth
    return order[is_wanted[order]]


def _induce_both(
    text: np.ndarray, seeds: np.ndarray, is_s_type: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Induce the sorted L-type suffixes from the seeds, then the sorted S-type suffixes from those."""
    induce = _induce_by_buckets if text.max() < _MAX_BUCKETS else _induce_in_waves
    l_suffixes = induce(text, seeds, ~is_s_type)
    s_suffixes = induce(
        text.max() - text, l_suffixes[::-1], np.append(is_s_type[:-1], False)
    )
    return l_suffixes, np.append(seeds[:1], s_suffixes[::-1])


def _pack_uint64_windows(text: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64."""
    padded = np.concatenate([text, np.zeros(8, text.dtype)])
    return np.ndarray(len(text), "<u8", padded, strides=text.itemsize)


def match_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray | int
) -> np.ndarray:
    """Return common prefix lengths, capped at ``limits``, for pairs of distinct suffixes of a sentinel-terminated text."""
    words = _pack_uint64_windows(text)
    limits = np.broadcast_to(limits, len(a))
    lengths = np.zeros(len(a), np.int32)
    pending = np.arange(len(a))
    offset = 0
    while len(pending):
        difference = words[a[pending] + offset] ^ words[b[pending] + offset]
        lengths[pending] += np.bitwise_count(~difference & (difference - 1)) // (
            8 * text.itemsize
        )
        offset += 8 // text.itemsize
        pending = pending[(difference == 0) & (limits[pending] > offset)]
    return np.minimum(lengths, limits, dtype=np.int32)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text of unsigned symbols, which must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    starts = find_run_starts(text)
    is_s_type = np.repeat(
        np.append(text[starts[:-1]] < text[starts[1:]], True),
        np.diff(starts, append=len(text)),
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    # Sort the leftmost S-type (LMS) substrings by inducing from their first symbols, then name them by rank.
    _, s_suffixes = _induce_both(
        text, lms_positions[np.argsort(text[lms_positions], kind="stable")], is_s_type
    )
    substrings = s_suffixes[is_lms[s_suffixes]]
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[substrings]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    lcp_lengths = match_lengths(text, substrings[1:], substrings[:-1], lengths[1:])
    names = np.append(
        0, np.cumsum((lcp_lengths < lengths[1:]) | (lengths[1:] != lengths[:-1]))
    )
    if names[-1] + 1 < len(names):
        reduced = np.empty(len(names), np.min_scalar_type(names[-1]))
        reduced[order] = names
        order = suffix_array(reduced)

    suffixes = np.concatenate(_induce_both(text, lms_positions[order], is_s_type))
    return suffixes[np.argsort(text[suffixes], kind="stable")]


def permuted_common_prefixes(
    text: np.ndarray, suffixes: np.ndarray, limit: int
) -> np.ndarray:
    """Return the PLCP array: each suffix's common prefix length with its sorted predecessor, capped at ``limit``.

    Only irreducible values need comparisons (Karkkainen, Manzini and Puglisi, 2009): where a suffix and its predecessor
    both follow those of the previous position, the value is the previous value minus one.
    """
    predecessors = np.empty(len(text), np.int32)
    predecessors[suffixes] = np.roll(suffixes, 1)
    is_reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[predecessors[:-1]] == text[:-1]
    )
    chain_starts = np.flatnonzero(np.append(True, ~is_reducible)[:-1]).astype(np.int32)
    chain_lengths = np.diff(chain_starts, append=np.int32(len(text) - 1))
    # All symbols before the last position of a chain are known to match, so start comparing there.
    chain_ends = chain_starts + chain_lengths - 1
    match_ends = np.repeat(
        chain_ends + match_lengths(text, chain_ends, predecessors[chain_ends], limit),
        chain_lengths,
    )
    return np.append(
        np.minimum(match_ends - np.arange(len(match_ends), dtype=np.int32), limit),
        np.int32(0),
    )
