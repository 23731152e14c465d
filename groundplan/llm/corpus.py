"""Corpus table schemas and DataFrame helpers shared across operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from groundplan.session import get_task_count

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
}
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Writes an intermediate DataFrame to shared storage and reads it back.
PersistFn = Callable[[DataFrame], DataFrame]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema, repartitioning small tables with few files across all cores."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    is_small = df._jdf.queryExecution().analyzed().stats().sizeInBytes() < cores * (
        4 << 20
    )
    return (
        df.repartition(cores) if is_small and 2 * len(df.inputFiles()) <= cores else df
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def unicode_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with U+FFFD, for character-level processing."""
    return make_valid_utf8(text_or_empty(column))


def document_key(prefix: str = "") -> Column:
    """Build a composite key that disambiguates duplicate or null ids. Rows with the same id and text share a key."""
    text_hash = xxhash64(text_or_empty(f"{prefix}text"))
    return struct(
        col(f"{prefix}doc_id").cast("long").alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def pack_row(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def bounded_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Take a deterministic sample with one row for each of the ``size`` smallest hashes of ``key``.

    Only the hashes are sorted, so the texts are never collected into a single task.
    """
    hashed_df = df.select(xxhash64(key).alias("draw"), struct("*").alias("row"))
    max_hash = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )
    sampled_df = hashed_df.filter(col("draw") <= lit(max_hash).cast("long"))
    return sampled_df.groupBy("draw").agg(F.max("row").alias("row")).select("row.*")


def shard_count(spark: SparkSession, total: int, per_shard: int) -> int:
    """Return a shard count that uses every core and keeps the average shard size at or below ``per_shard``."""
    return max(get_task_count(spark), math.ceil(total / per_shard))


def partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, increased if it would leave cores idle."""
    return max(
        get_task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
