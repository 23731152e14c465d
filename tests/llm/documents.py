"""Synthetic documents and edge cases shared by the corpus operator tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support.tables import collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size score kept bits fingerprint text_sha256 label features held_out copies number origin".split()
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, alphabet="abcdefghilmnoprstu"):
    """Generate sentences of random words with a Zipf-like frequency distribution."""
    text_rng = random.Random(seed)
    vocab_rng = random.Random(alphabet)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 9)))
        for _ in range(400)
    ]
    words = text_rng.choices(
        vocabulary, [1 / (rank + 3) for rank in range(400)], k=n_words
    )
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "One"),
    (-5, " one  TWO\tthree\n"),
    (-6, "ÄÖÜ äöü no-break em \x00 \x1c 漢字 🙂 <|endoftext|>"),
    (-7, generate_text("repeated row", 40)),
    (-7, generate_text("repeated row", 40)),
    (-8, generate_text("one id", 40)),
    (-8, generate_text("two texts", 40)),
    (None, generate_text("repeated row", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
    (-9, LONG_TEXT),
    (-10, "x" * 70_000),
]


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def documents(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows, adding ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def check_passthrough_and_collect(result_df):
    """Assert that the passthrough columns are unchanged and return the rows as (doc_id, text) tuples."""
    assert result_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    rows = collect_rows(result_df)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [(row["doc_id"], row["text"]) for row in rows]
