"""Shared helpers for running streaming queries.

Each query stores its checkpoint alongside its output, so restarting it on the same folder resumes it. Replaying a
micro-batch is idempotent. No query sets a watermark, because deliveries that arrive months late must still be processed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundplan.session import get_task_count, tuned
from groundplan.sinks.versions import VersionedTable

# Without a watermark, state grows with key cardinality, so store it off-heap in RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query triggered at interval ``every`` (e.g. ``"1 minute"``). If unset, process available data and stop."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/_progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    with tuned(
        spark,
        _STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(get_task_count(spark))},
    ):
        return writer.foreachBatch(process_batch).start()


def stream_upsert_aggregate(
    aggregate_df: DataFrame, folder: str, keys: Sequence[str], every: str | None = None
) -> tuple[StreamingQuery, VersionedTable]:
    """Materialise a streaming aggregate as a table, upserting only the groups changed by each micro-batch."""
    table = VersionedTable(aggregate_df.sparkSession, folder, aggregate_df.schema, keys)
    return (
        start(
            aggregate_df,
            folder,
            lambda batch_df, _: table.upsert(batch_df),
            every,
            "update",
        ),
        table,
    )


def await_final_table(query: StreamingQuery, table: VersionedTable) -> DataFrame:
    """Wait for the query to terminate, then read its target table."""
    query.awaitTermination()
    return table.read()
