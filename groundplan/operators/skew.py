"""Join and deduplication helpers that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_key_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-key aggregates while still allowing Spark to split a hot key.

    AQE splits a skewed partition only if both sides of the join read directly from a shuffle, which an aggregate
    on the join keys does not. Adding a hash of the keys as an extra join key forces a shuffle after the aggregate.
    """
    key_hash = xxhash64(*keys)
    joined = df.withColumn("_spread", key_hash).join(
        aggregates.withColumn("_spread", key_hash), ["_spread", *keys], how
    )
    return joined.drop("_spread")


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, first within each Arrow batch and then globally.

    On a stream, ``dropDuplicates`` alone would shuffle every duplicate of a key to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
