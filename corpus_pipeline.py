"""Convert raw documents to training tokens: quality filtering, exact and fuzzy dedup, source mixing and tokenisation.

Each stage takes the SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundplan.llm.byte_pairs import BytePairTokenizer, round_trip_documents
from groundplan.llm.corpus import read_corpus_table
from groundplan.llm.exact_duplicates import drop_exact_duplicates
from groundplan.llm.mixing import mix_documents
from groundplan.llm.quality import QualityClassifier, drop_low_quality
from groundplan.llm.simhash import drop_near_duplicates
from groundplan.session import scratch_tables, stash


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the input documents and drop those it classifies as low quality."""
    return drop_low_quality(docs, QualityClassifier.fit(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalised text, keeping the first occurrence."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates (SimHash Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target."""
    return mix_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs for each row of the mixed corpus, with digests of the IDs and the decoded bytes."""
    return round_trip_documents(docs, BytePairTokenizer(spark))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materialising each stage as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialise:
        for stage in intermediate_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return stash(final_stage(spark, docs, sf_dir))
