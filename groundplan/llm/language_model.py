"""Score texts with a hidden Markov language model trained on the corpus with Baum-Welch.

States emit symbols, and symbols emit words. Each frequent word has its own symbol; other words are hashed by suffix
into shared symbols and emitted in proportion to their counts. The model matrices therefore have a fixed size, while
the counts for the full vocabulary stay in a DataFrame. Texts are tokenised once, in blocks, and only each block's
vocabulary is joined to those counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
)

from groundplan.llm import batches as arrays
from groundplan.llm.batches import Batches, TokenizedTexts, map_batches, map_partitions
from groundplan.llm.corpus import (
    PersistFn,
    in_fold,
    read_corpus_table,
    shard_count,
    unicode_text,
)
from groundplan.llm.markov import HiddenMarkovModel
from groundplan.session import scratch_tables, stash

# The end-of-text token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""
_UNKNOWN_SYMBOL = 0
_PSEUDO_COUNT = 0.5
_BLOCK_BYTES = 20 << 20
_BLOCKS_PER_TASK = 2
_PER_TEXT_COLUMNS = ("doc_ids", "held_out", "lengths")
_TEXT_STATS_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double"
)
_MAX_TOKENS_IN_MEMORY = 150_000
_SEGMENT_TOKENS = 256
# Expected counts are summed as fixed-point integers in this unit, so the result is independent of partition order.
_COUNT_UNIT = 2.0**-12


def _to_single_row_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: arrays.to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
    )


def _tokenise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, ids, offsets = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
    return _to_single_row_batch(
        doc_ids=batch["doc_id"],
        held_out=batch["held_out"],
        lengths=np.diff(offsets) + 1,
        words=pa.concat_arrays([vocabulary, pa.array([_END_TOKEN], vocabulary.type)]),
        ids=np.insert(ids, offsets[1:], len(vocabulary)),
    )


def _tokenise(batches: Batches) -> Batches:
    """Yield one row per block of texts, with its vocabulary, per-word training counts and token ids."""
    for chunks in arrays.coalesce_batches(map(_tokenise_batch, batches), _BLOCK_BYTES):
        text_columns = {name: chunks[name].flatten() for name in _PER_TEXT_COLUMNS}
        words = chunks["words"].flatten().dictionary_encode()
        id_maps = np.split(
            words.indices.to_numpy(), chunks["words"].offsets.to_numpy()[1:-1]
        )
        ids = np.concatenate(
            [
                id_map[chunk.values.to_numpy()]
                for id_map, chunk in zip(id_maps, chunks["ids"])
            ],
            dtype="<i4",
        )
        is_train = np.repeat(
            ~text_columns["held_out"].to_numpy(zero_copy_only=False),
            text_columns["lengths"],
        )
        row = _to_single_row_batch(
            **text_columns,
            words=words.dictionary,
            counts=np.bincount(ids[is_train], None, len(words.dictionary)),
        )
        # Byte planes compress far better than whole integers.
        yield row.append_column(
            "tokens", pa.array([ids.view(np.uint8).reshape(-1, 4).T.tobytes()])
        )


def _compute_text_stats(batches: Batches, masses: np.ndarray) -> Batches:
    """Yield one row per text. Each input block must be followed by the counts and symbols of its known words."""
    for group in arrays.iter_groups(batches, "block"):
        block, known_words = group[:1], group[1:]
        ids = (
            np.frombuffer(block["tokens"][0].as_buffer(), np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<u4")
            .ravel()
        )
        counts = np.zeros(ids.max() + 1)
        symbols = np.full(ids.max() + 1, _UNKNOWN_SYMBOL, "<u2")
        counts[known_words["slot"]], symbols[known_words["slot"]] = (
            known_words["count"],
            known_words["symbol"],
        )
        log_mass = np.log10(counts + _PSEUDO_COUNT)
        offsets = arrays.counts_to_offsets(block["lengths"].flatten().to_numpy())
        columns = {
            "doc_id": block["doc_ids"].flatten(),
            "held_out": block["held_out"].flatten(),
            "n_tokens": np.diff(offsets),
            "n_known": arrays.segmented_sum((counts > 0)[ids], offsets),
            "base_score": arrays.segmented_sum(
                (log_mass - math.log10(masses.sum()))[ids], offsets
            ),
            "word_score": arrays.segmented_sum(
                (log_mass - np.log10(masses[symbols]))[ids], offsets
            ),
            "symbols": arrays.to_binary_array(symbols[ids], offsets),
        }
        yield pa.record_batch(columns)


def _unpack_sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_buffer(column)
    return data.view("<u2"), offsets // 2


def _count_partition(batches: Batches, model: HiddenMarkovModel) -> Batches:
    total = 0
    for batch in batches:
        chunk_starts = arrays.find_run_starts(
            _unpack_sequences(batch["symbols"])[1][:-1] // _MAX_TOKENS_IN_MEMORY
        ).tolist()
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            total = total + model.expected_counts(
                *_unpack_sequences(batch["symbols"][start:stop]), _SEGMENT_TOKENS
            )
    if np.ndim(total):
        quantised = np.rint(total / _COUNT_UNIT).astype(np.int64)
        rows = np.flatnonzero(quantised.any(axis=1))
        yield pa.record_batch(
            {"row": rows}
            | {
                f"state_{state}": counts
                for state, counts in enumerate(quantised[rows].T)
            }
        )


def _score_batch(batch: pa.RecordBatch, model: HiddenMarkovModel) -> pa.RecordBatch:
    scores = (
        model.log10_likelihoods(*_unpack_sequences(batch["symbols"]))
        + batch["word_score"].to_numpy()
    )
    return batch.drop_columns(["word_score", "symbols"]).append_column(
        "score", pa.array(scores)
    )


@dataclass(frozen=True)
class LanguageModelConfig:
    """The numbers of hidden states, words with a dedicated symbol, suffix hash buckets and Baum-Welch iterations."""

    states: int = 8
    frequent_words: int = 4096
    endings: int = 4096
    passes: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.states, self.endings) < 1
            or not 0 <= self.frequent_words < 2**16 - self.endings
        ):
            raise ValueError(
                "A model needs a state and an ending, and has fewer than 65,536 symbols"
            )


def _with_symbols(counts: DataFrame, config: LanguageModelConfig) -> DataFrame:
    most_frequent = (
        counts.filter("count > 1")
        .orderBy(desc("count"), "word")
        .limit(config.frequent_words)
    )
    words = most_frequent.toArrow()["word"]
    symbol_lookup = pa.table(
        {
            "word": words,
            "own": np.arange(len(words), dtype=np.int32) + config.endings + 1,
        }
    )
    joined = counts.join(
        broadcast(counts.sparkSession.createDataFrame(symbol_lookup)), "word", "left"
    )
    suffix_bucket = f"1 + pmod(hash(right(word, 3)), {config.endings})"
    return joined.selectExpr(
        "word", "count", f"coalesce(own, {suffix_bucket}) AS symbol"
    )


def _encode_as_symbols(
    texts: DataFrame, config: LanguageModelConfig, persist: PersistFn
) -> tuple[DataFrame, np.ndarray, int]:
    """Return per-text statistics with ``symbols``, the smoothed count of each symbol, and the training token count."""
    schema = "doc_ids array<long>, held_out array<boolean>, lengths array<long>, words array<string>"
    blocks = map_partitions(
        texts, _tokenise, f"{schema}, counts array<long>, tokens binary"
    )
    blocks = persist(blocks.withColumn("block", monotonically_increasing_id()))

    word_counts = blocks.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, count)"
    ).filter("count > 0")
    vocabulary = _with_symbols(
        persist(word_counts.groupBy("word").agg(F.sum("count").alias("count"))), config
    )
    masses = np.zeros(1 + config.endings + config.frequent_words)
    train_tokens = 0
    masses[_UNKNOWN_SYMBOL] = _PSEUDO_COUNT
    for symbol, n_tokens, n_words in (
        vocabulary.groupBy("symbol").agg(F.sum("count"), count("*")).collect()
    ):
        masses[symbol], train_tokens = (
            n_tokens + _PSEUDO_COUNT * n_words,
            train_tokens + n_tokens,
        )

    # Each word appears at most once per block in this join, regardless of its frequency.
    known_words = (
        blocks.selectExpr("block", "posexplode(words) AS (slot, word)")
        .join(vocabulary, "word")
        .drop("word")
    )
    # Use empty arrays because Spark takes quadratic time to serialise consecutive null arrays to Python.
    known_words = known_words.withColumns({name: array() for name in _PER_TEXT_COLUMNS})
    combined = blocks.drop("words", "counts").unionByName(
        known_words, allowMissingColumns=True
    )
    by_block = combined.repartition(
        shard_count(texts.sparkSession, blocks.count(), _BLOCKS_PER_TASK), "block"
    )
    text_stats = map_partitions(
        by_block.sortWithinPartitions(
            col("block") * 2 + col("slot").isNotNull().cast("int")
        ),
        partial(_compute_text_stats, masses=masses),
        f"{_TEXT_STATS_SCHEMA}, word_score double, symbols binary",
    )
    return text_stats, masses, train_tokens


def baum_welch(
    sequences: DataFrame, frequencies: np.ndarray, config: LanguageModelConfig
) -> HiddenMarkovModel:
    """Train an HMM on ``symbols``, packed as 16-bit integers. Each iteration sums expected counts across partitions."""
    model = HiddenMarkovModel.untrained(frequencies, config.states, config.seed)
    state_columns = [f"state_{state}" for state in range(config.states)]
    schema = ", ".join(f"{name} long" for name in ("row", *state_columns))
    for _ in range(config.passes):
        partial_counts = map_partitions(
            sequences.select("symbols"), partial(_count_partition, model=model), schema
        )
        rows, *sums = (
            column.to_numpy()
            for column in partial_counts.groupBy("row")
            .sum(*state_columns)
            .toArrow()
            .columns
        )
        counts = np.zeros((1 + config.states + len(frequencies), config.states))
        counts[rows] = np.transpose(sums) * _COUNT_UNIT
        model = HiddenMarkovModel.from_counts(counts, frequencies)
    return model


def language_model_scores(
    docs: DataFrame,
    held_out: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Tokens are the ASCII-lowercased words plus an end-of-text token. The result has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two log10 probabilities of the whole text:
    ``base_score`` from a unigram model with add-0.5 smoothing, and ``score`` from the HMM. Both map all
    out-of-vocabulary words to a single unknown token.

    A null or empty text has only the end-of-text token, and scaling prevents underflow on long texts. Duplicate rows
    are each counted, and ids may be null. Without training data, every token is unknown and scores are 0. Empty input
    returns no rows.
    """
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(
        col("doc_id").cast("long"), is_held_out, unicode_text().alias("text")
    )
    with scratch_tables(docs.sparkSession) as persist:
        text_stats, masses, train_tokens = _encode_as_symbols(texts, config, persist)
        text_stats = stash(text_stats)

    model = baum_welch(text_stats.filter("NOT held_out"), masses / masses.sum(), config)
    scored = map_batches(
        text_stats,
        partial(_score_batch, model=model),
        f"{_TEXT_STATS_SCHEMA}, score double",
    )
    train_tokens_expr = f"{train_tokens}L AS train_tokens"
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens_expr,
        "base_score",
        "score",
    )


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_model_scores(
        read_corpus_table(spark, data_dir), held_out=in_fold(5, 1)
    )
