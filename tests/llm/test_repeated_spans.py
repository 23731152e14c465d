"""Test suffix arrays against a naive sort, and span removal against a brute-force sliding window."""

import os
import random

import hypothesis
import numpy as np
import pytest
from hypothesis import given, strategies

from groundplan.llm import suffix_array
from groundplan.llm.repeated_spans import remove_repeated_spans
from tests.llm.documents import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    SMALL_BATCH_CONF,
    documents,
    id_order,
    generate_text,
)
from tests.support.tables import assert_rows


def brute_force(rows, width):
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + width], doc_id)
                != doc_id
            ):
                duplicate_mask[start : start + width] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    return results


def removed(docs, *args, **kwargs):
    spans_expr = "transform(spans, span -> array(span.start, span.stop)) AS spans"
    return remove_repeated_spans(docs, *args, **kwargs).selectExpr(
        "doc_id", "n_bytes", spans_expr, "kept"
    )


def assert_suffix_and_lcp_arrays(data):
    text = np.frombuffer(data + b"\0", np.uint8)
    suffixes = suffix_array.suffix_array(text)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: data[start:])
    lcp = [
        len(os.path.commonprefix([data[a : a + 20], data[b : b + 20]]))
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert suffix_array.permuted_common_prefixes(text, suffixes, 20)[
        suffixes
    ].tolist() == [0, *lcp]


@hypothesis.settings(deadline=None)
@given(strategies.text("abc") | strategies.text("abé\x01"), strategies.integers(1, 5))
def test_suffix_and_lcp_arrays_match_brute_force(text, repeats):
    assert_suffix_and_lcp_arrays(text.encode() * repeats)


def test_suffix_and_lcp_arrays_with_many_distinct_substrings():
    assert_suffix_and_lcp_arrays(
        bytes(random.Random(0).choices(range(1, 256), k=4000)) * 2
    )


def test_span_removal_matches_brute_force_on_sample_and_edge_cases(spark, sample):
    slice_boundary_rows = [
        (9000, LONG_TEXT[131_000:131_200]),
        (-20, LONG_TEXT[262_100:262_160]),
        (9001, "x" * 50),
        (9002, "x" * 49),
    ]
    partial_match_rows = [
        (9003, "q" * 25),
        (9004, "r" * 25),
        (9005, "q" * 25 + "r" * 25),
        (9006, "é" * 40),
        (9007, "é" * 30 + "è"),
    ]
    rows = [*sample, *EDGE_CASE_DOCS, *slice_boundary_rows, *partial_match_rows]
    assert_rows(removed(documents(spark, rows)), brute_force(rows, 50))


@pytest.mark.parametrize(
    ("width", "route_bytes"), [(50, 10**6), (50, 1500), (12, 3000)]
)
def test_span_removal_with_boilerplate_in_varied_contexts(
    spark, settings, width, route_bytes
):
    settings(SMALL_BATCH_CONF)
    rng = random.Random(1)
    line = generate_text("line", 9)[:47]
    rows = [
        (
            n,
            line.join(
                "".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(3)
            ),
        )
        for n in range(150)
    ]
    rows += [
        (1000 - n, generate_text("copy", 60)[n:] + generate_text(n, 5))
        for n in range(40)
    ]
    result = removed(
        documents(spark, rows), width, shard_bytes=2000, route_bytes=route_bytes
    )
    assert_rows(result, brute_force(rows, width))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(1, 50)), (2, None)]],
    ids=["no documents", "no repeats"],
)
def test_input_without_repeated_spans_is_unchanged(spark, rows):
    assert_rows(removed(documents(spark, rows)), brute_force(rows, 50))
