"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments. Two that differ in few bits overall differ in very few within some segment, so
each distinct fingerprint probes a small Hamming ball around each of its segments. Tasks verify the full Hamming
distance of the candidate pairs and emit only a spanning forest, from which connected components are computed.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from groundplan.functions.arrow import counts_to_offsets, expand_ranges
from groundplan.llm.batches import (
    Batches,
    to_byte_buffer,
    map_batches,
    map_partitions,
    split_words,
    rebatch_by_key,
)
from groundplan.llm.corpus import (
    document_key,
    pack_row,
    read_corpus_table,
    text_or_empty,
)
from groundplan.llm.tiles import partition_by_tile
from groundplan.operators.components import find_local_roots, with_component_totals
from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize, materialize_counting

_SEED = 42
_TILE_SIDE = 512
_MAX_ITEMS_IN_MEMORY = 500_000
# Number of distances a task can verify in the time it takes to shuffle one probe.
_COMPARISONS_PER_PROBE = 100
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(batch["text"]))
    offsets = words.offsets.to_numpy().astype(np.int64)
    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    word_bytes, word_starts = to_byte_buffer(
        pc.binary_join_element_wise(words.flatten(), "", " ")
    )
    buffer = word_bytes.tobytes()
    widths = np.minimum(np.diff(offsets), shingle_words)
    row_indices, first_words = expand_ranges(
        offsets[:-1], offsets[1:] - np.maximum(widths, 1) + 1
    )

    bit_counts = np.zeros((len(batch), 8, 8))
    for start in range(0, len(row_indices), _MAX_ITEMS_IN_MEMORY):
        chunk_rows = row_indices[start : start + _MAX_ITEMS_IN_MEMORY]
        shingle_starts = first_words[start : start + _MAX_ITEMS_IN_MEMORY]
        spans = map(
            slice,
            word_starts[shingle_starts].tolist(),
            (word_starts[shingle_starts + widths[chunk_rows]] - 1).tolist(),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(buffer.__getitem__, spans), repeat(_SEED)),
            "<u8",
        )
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                chunk_rows * 256 + values, minlength=256 * len(batch)
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = (
        2 * bit_counts.reshape(-1, 64)
        > np.bincount(row_indices, minlength=len(batch))[:, None]
    )
    fingerprints = np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    return pa.record_batch({"key": batch["key"], "bits": fingerprints})


class Segment(NamedTuple):
    """A contiguous bit range of a fingerprint and its Hamming search radius."""

    shift: int
    width: int
    radius: int

    def ball_size(self) -> int:
        return sum(math.comb(self.width, flips) for flips in range(self.radius + 1))

    def ball(self) -> list[int]:
        """Return every mask with at most ``radius`` bits set."""
        choices = (
            combinations(range(self.width), flips) for flips in range(self.radius + 1)
        )
        return [sum(1 << bit for bit in bits) for choice in choices for bits in choice]


def build_segments(count: int, max_distance: int) -> list[Segment]:
    """Build segments with ``sum(radius + 1) > max_distance``, so every pair within that distance matches in one."""
    widths = [len(bits) for bits in np.array_split(range(64), count)]
    radii = [
        len(chunk) - 1
        for chunk in np.array_split(range(max(max_distance + 1, count)), count)
    ]
    return [
        Segment(sum(widths[:index]), widths[index], radii[index])
        for index in range(count)
    ]


def _choose_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation with the lowest estimated cost. The choice does not affect which edges are found.

    A few long segments need many probes, while many short ones produce more false positives.
    """

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            segment.ball_size()
            * (_COMPARISONS_PER_PROBE + n_fingerprints / 2**segment.width)
            for segment in segments
        )

    return min(
        (build_segments(count, max_distance) for count in (2, 3, 4)), key=estimate_cost
    )


def _build_entries_and_probes(
    fingerprints: DataFrame, segments: list[Segment]
) -> DataFrame:
    cells = []
    for index, segment in enumerate(segments):
        home_cell = shiftrightunsigned("bits", segment.shift).bitwiseAND(
            2**segment.width - 1
        ) + (index << 32)
        cells.append(
            struct(
                home_cell.alias("home"),
                lit(np.array(segment.ball(), np.int64)).alias("ball"),
            )
        )
    entries = fingerprints.select("bits", inline(array(*cells)))
    probes = entries.selectExpr("bits", "home", "explode(ball) AS flips")
    # Distance is symmetric, so only the greater of two neighbouring cells needs to probe the other.
    probes = probes.filter("(home ^ flips) <= home").selectExpr(
        "bits", "home ^ flips AS cell", "true AS is_probe"
    )
    return entries.selectExpr("bits", "home AS cell", "false AS is_probe").union(probes)


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        tiles, bits = batch["tile"].to_numpy(), batch["bits"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        entries, probes = bits[~is_probe], bits[is_probe]
        starts, stops = (
            np.searchsorted(tiles[~is_probe], tiles[is_probe], side)
            for side in ("left", "right")
        )
        chunk_ids = counts_to_offsets(stops - starts)[:-1] // _MAX_ITEMS_IN_MEMORY
        for chunk in np.split(
            np.arange(len(probes)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            probe_indices, entry_indices = expand_ranges(starts[chunk], stops[chunk])
            a = probes[chunk][probe_indices]
            b = entries[entry_indices]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            if is_match.any():
                yield find_local_roots(a[is_match], b[is_match])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, segments: list[Segment]
) -> DataFrame:
    """Return edges (``node``, ``root``) giving distinct ``bits`` the same components as all pairs within ``max_distance``."""
    tiles = partition_by_tile(
        _build_entries_and_probes(fingerprints, segments), "bits", _TILE_SIDE
    ).select("tile", "bits", "is_probe")
    forest = map_partitions(
        tiles,
        partial(_verify_candidates, max_distance=max_distance),
        "node long, root long",
    )
    return forest.filter("node != root")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``key``, ``bits`` and ``leader``, the smallest key in its component (null ids last)."""
    if shingle_words < 1 or not 0 <= max_distance <= 16:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 16"
        )
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    schema = "key struct<doc_id: long, text_hash: long>, bits long"
    hashed = materialize(
        map_batches(
            texts, partial(_fingerprint_batch, shingle_words=shingle_words), schema
        )
    )
    min_key = F.min(struct(isnull("key.doc_id").alias("is_unnamed"), "key")).alias(
        "first"
    )
    fingerprints, n_distinct = materialize_counting(hashed.groupBy("bits").agg(min_key))
    edges = link_fingerprints(
        fingerprints, max_distance, _choose_segments(n_distinct, max_distance)
    )
    representatives = with_component_totals(
        fingerprints, "bits", edges, F.min("first")["key"].alias("leader")
    )
    return join_key_aggregates(
        hashed, representatives.select("bits", "leader"), ["bits"]
    )


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    A bit is set if it is set in the XXH64 of more than half of the ASCII-lowercased word shingles. A short text is a
    single shingle. A null text or one without words has fingerprint zero and is matched like any other. Texts are
    never truncated. Duplicate rows produce duplicate results, and a component with only null ids has a null id.
    """
    return _with_representatives(docs, shingle_words, max_distance).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`simhash_components`, breaking ties by hash."""
    representatives = (
        _with_representatives(docs, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
    )
    # Match the join key types exactly so that the join reuses the deduplication shuffle.
    rows = pack_row(docs).withColumn(
        "key", document_key("row.").cast(representatives.schema["key"].dataType)
    )
    deduplicated = rows.groupBy("key").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return deduplicated.join(representatives.distinct(), "key").select("row.*")


def run_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return simhash_components(read_corpus_table(spark, data_dir))
