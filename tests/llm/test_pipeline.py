"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

import hashlib
from collections import Counter

import corpus_pipeline
from groundplan.session import stash
from tests.llm.documents import (
    EDGE_CASE_DOCS,
    documents,
    check_passthrough_and_collect,
    generate_text,
    tokenize,
)
from tests.support.tables import collect_rows

ORIGINAL_TEXT = generate_text("original", 3000)
INJECTED_DOCS = [
    (9000, ORIGINAL_TEXT),
    (9001, ORIGINAL_TEXT.replace(" ", "  ")),
    (9002, ORIGINAL_TEXT + " More."),
    (9003, "BUY!! " * 99),
]


def test_pipeline_applies_every_stage(spark, sample):
    rows = [
        (*row, f"source {i % 4}") for i, row in enumerate(sample + INJECTED_DOCS)
    ] + EDGE_CASE_DOCS
    docs, outputs = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stash(stage(spark, docs, "unused"))
        outputs.append(check_passthrough_and_collect(docs))
    injected_ids = [
        sorted(doc_id for doc_id, _ in output if doc_id in dict(INJECTED_DOCS))
        for output in outputs[:3]
    ]
    assert injected_ids == [[9000, 9001, 9002], [9000, 9002], [9000]]
    assert all(tokenize(text) for _, text in outputs[0]) and len(
        set(outputs[1])
    ) == len(outputs[1])
    assert set(outputs[3]) < set(outputs[2]) and max(Counter(outputs[3]).values()) == 2

    encoded = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, "unused"))
    digests = Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in outputs[3]
    )
    assert Counter((row["doc_id"], row["decoded_sha256"]) for row in encoded) == digests


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "token_ids" in result.columns
