"""Test chunked BPE encoding against tiktoken on whole texts, and the encode/decode round trip."""

import base64
import hashlib
import os
import struct
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies

from groundplan.llm import byte_pairs
from tests.llm.documents import EDGE_CASE_DOCS, documents
from tests.support.tables import assert_rows, collect_rows


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], byte_pairs.MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return byte_pairs.BytePairTokenizer(spark)


@settings(deadline=None, max_examples=500)
@given(strategies.text(" \t\n \x1c'srelaé1٣.,!漢。́"), strategies.integers(1, 5))
def test_chunking_preserves_split_pattern_matches(text, size):
    findall = regex.compile(byte_pairs.SPLIT_PATTERN).findall
    assert [
        match
        for chunk in byte_pairs.split_into_chunks(text, size)
        for match in findall(chunk)
    ] == findall(text)


def test_token_ids_match_tiktoken_and_round_trip(spark, sample, library, tokenizer):
    chunking_cases = [
        "漢字。" * 30_000,
        "a" + " " * 70_000 + "b",
        "a" + "\n " * 40_000,
        "é" + " " * 70_000 + "\n's",
    ]
    rows = [*sample, *EDGE_CASE_DOCS, *enumerate(chunking_cases, 9000)]
    expected = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        packed = {
            "ids_sha256": struct.pack(f"<{len(ids)}I", *ids),
            "decoded_sha256": (text or "").encode(),
        }
        digests = {
            name: hashlib.sha256(content).hexdigest()
            for name, content in packed.items()
        }
        expected.append(
            {"doc_id": doc_id, "token_ids": ids, "n_tokens": len(ids), **digests}
        )
    assert_rows(
        byte_pairs.encode_documents(documents(spark, rows), tokenizer), expected
    )
    assert_rows(
        byte_pairs.round_trip_documents(documents(spark, rows), tokenizer), expected
    )


def test_long_whitespace_run_round_trips(spark, tokenizer):
    docs = spark.sql("SELECT 'a' || repeat(' ', 3000000) || 'b' AS text")
    assert docs.select(
        tokenizer.decode(tokenizer.encode("text")) == docs.text.cast("binary")
    ).first()[0]


def test_decode_returns_raw_bytes_or_null(spark, library, tokenizer):
    id_lists = [[library.encode_single_token(b"\xf0")], [], None, [None], [10**6], [-1]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = collect_rows(ids_df.select(tokenizer.decode("ids").alias("bytes")))
    assert [row["bytes"] for row in decoded] == [b"\xf0", b"", None, None, None, None]


def test_empty_input(spark, tokenizer):
    assert byte_pairs.round_trip_documents(documents(spark, []), tokenizer).isEmpty()
