"""Byte-level BPE with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size

from groundplan.functions.arrow import (
    arrow_column_function,
    evaluate_once,
    expand_struct,
    counts_to_offsets,
    struct_array,
)
from groundplan.llm.batches import to_list_array
from groundplan.llm.corpus import read_corpus_table, unicode_text
from groundplan.session import limit_batch_size

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenisation pattern used to train GPT-2 style vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_CHARS = 32_768
# No SPLIT_PATTERN match spans or looks across a boundary from non-whitespace to whitespace, or from a letter or digit
# to punctuation. The character classes used here are stable across Unicode versions.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})[ \t-\r]|(?<=[A-Za-z0-9一-龥])\p{P}"
)
# tiktoken's regex engine fails on very long whitespace runs. Such a run is a single match, excluding its last
# character if more text follows.
_LONG_WHITESPACE = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{4096,})(?!\P{White_Space})"
)


@lru_cache(maxsize=4)
def _load_encoding(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def split_into_chunks(text: str, chunk_size: int = _CHUNK_CHARS) -> Iterator[str]:
    """Split text after every ``chunk_size`` characters, at the next boundary that preserves pre-tokenisation."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_text(text: str, rank_file: bytes) -> Iterator[np.ndarray]:
    for chunk in split_into_chunks(text):
        for index, part in enumerate(
            _LONG_WHITESPACE.split(chunk) if len(chunk) > 2 * _CHUNK_CHARS else [chunk]
        ):
            encoding = (
                _load_encoding(rank_file, r"\s+")
                if index % 2
                else _load_encoding(rank_file)
            )
            yield encoding.encode_to_numpy(part, disallowed_special=())


def _encode(texts: pa.Array, *, ranks: Broadcast) -> pa.Array:
    ids = [
        np.concatenate(list(_encode_text(text, ranks.value)))
        for text in texts.to_pylist()
    ]
    return to_list_array(
        np.concatenate([np.empty(0, np.uint32), *ids]).view(np.int32),
        counts_to_offsets(list(map(len, ids))),
    )


def _decode(ids: pa.Array, *, ranks: Broadcast) -> pa.Array:
    encoding = _load_encoding(ranks.value)

    def decode_row(row: pa.ListScalar) -> bytes | None:
        if not row.is_valid or row.values.null_count:
            return None
        try:
            return encoding.decode_bytes(row.values.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    return pa.array(map(decode_row, ids), pa.binary())


def _round_trip(texts: pa.Array, *, ranks: Broadcast) -> pa.Array:
    ids = _encode(texts, ranks=ranks)
    digests = pa.array(
        [
            hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
            for row in ids
        ],
        pa.string(),
    )
    return struct_array(
        token_ids=ids, ids_sha256=digests, decoded=_decode(ids, ranks=ranks)
    )


class BytePairTokenizer:
    """BPE column functions for one vocabulary. The rank file is broadcast, so only the driver needs access to it."""

    def __init__(self, spark: SparkSession, rank_file: str | None = None) -> None:
        """Load and broadcast ``rank_file``, defaulting to the multilingual ranks in ``TOKENIZER_DIR``."""
        path = (
            Path(rank_file)
            if rank_file
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        self._ranks = spark.sparkContext.broadcast(path.read_bytes())
        limit_batch_size(spark)

    def encode(self, column: str) -> Column:
        """Encode text of any length to token ids, without special tokens. Null or empty text gives an empty array."""
        return arrow_column_function("array<int>")(_encode)(
            unicode_text(column), ranks=self._ranks
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which may be invalid UTF-8. A null list, null id or unknown id gives null."""
        return arrow_column_function("binary")(_decode)(ids, ranks=self._ranks)

    def round_trip(self, column: str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``token_ids``, ``ids_sha256`` and ``decoded``.

        The digest is computed over the ids as little-endian unsigned 32-bit integers.
        """
        schema = "token_ids array<int>, ids_sha256 string, decoded binary"
        return arrow_column_function(schema)(_round_trip)(
            unicode_text(column), ranks=self._ranks
        )


def encode_documents(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Tokenise each row independently into ``token_ids`` and ``n_tokens``. Its ``doc_id`` may be duplicated or null."""
    encoded_df = docs.select(
        "doc_id", evaluate_once(tokenizer.encode("text"), "token_ids")
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def round_trip_documents(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Like :func:`encode_documents`, adding ``ids_sha256`` and ``decoded_sha256`` (the text's digest if lossless)."""
    return docs.select(
        "doc_id", expand_struct(tokenizer.round_trip("text"))
    ).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def run_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_trip_documents(
        read_corpus_table(spark, data_dir), BytePairTokenizer(spark)
    ).drop("token_ids")
