"""Fixtures for the sample corpus."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--sample')}"


@pytest.fixture(scope="session")
def sample(corpus_dir):
    """Return the sample documents as (doc_id, text) tuples."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))
