"""Co-locate probes with the table entries of their cell, salting skewed cells into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count_if, expr

from groundplan.llm.corpus import partition_count
from groundplan.operators.skew import join_key_aggregates


def partition_by_tile(
    df: DataFrame, key: str, tile_side: int, has_few_cells: bool = False
) -> DataFrame:
    """Repartition rows with a ``cell`` and a boolean ``is_probe`` by ``tile``, and sort each partition by it.

    Each probe shares a tile with every entry of its cell. Both sides are salted by the hash of ``key``, so a tile holds
    at most ``tile_side`` of each in expectation. Cells missing either side are dropped. Set ``has_few_cells`` to
    broadcast the cell sizes, which avoids one shuffle of the rows.
    """
    salt_counts = df.groupBy("cell").agg(
        ceil(count_if(~col("is_probe")) / tile_side).alias("entry_shares"),
        ceil(count_if("is_probe") / tile_side).alias("probe_shares"),
    )
    salt_counts = salt_counts.filter("entry_shares > 0 AND probe_shares > 0")
    joined = join_key_aggregates(
        df, broadcast(salt_counts) if has_few_cells else salt_counts, ["cell"]
    )
    salted = joined.selectExpr(
        "*",
        f"pmod(xxhash64({key}), if(is_probe, probe_shares, entry_shares)) AS own",
        "explode(sequence(0L, if(is_probe, entry_shares, probe_shares) - 1)) AS other",
    )
    tile = expr("xxhash64(cell, if(is_probe, other, own), if(is_probe, own, other))")
    partitioned = salted.select(tile.alias("tile"), *df.columns).repartition(
        partition_count(df.sparkSession), "tile"
    )
    # A total sort order ensures that a task retried after executor loss sees exactly the same batches.
    return partitioned.sortWithinPartitions("tile", "is_probe", key)
