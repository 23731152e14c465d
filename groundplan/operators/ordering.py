"""Global row numbering, ranking and pagination without a single-partition sort.

An order is a list of SQL sort keys, such as ``"area DESC"``, that defines a total order. Nulls always sort last.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
    struct,
)

from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize

# Pages that end within this many rows use a top-k query; later pages require numbering all rows.
TOP_K_LIMIT = 100_000
# monotonically_increasing_id stores the per-partition row number in this many low bits, below the partition id.
_ROW_BITS = 33


def sort_keys(order: Sequence[str]) -> list[Column]:
    """Convert SQL sort keys to ``orderBy`` columns, with nulls last."""
    return [
        desc_nulls_last(key[:-5]) if key.endswith(" DESC") else asc_nulls_last(key)
        for key in order
    ]


def with_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a consecutive, zero-based ``position``: the row's index in its sorted partition plus the partition offset."""
    sorted_rows = materialize(
        rows.orderBy(*sort_keys(order)).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_id, {_ROW_BITS}))"
    partition_counts = dict(sorted_rows.groupBy(expr(partition_id)).count().collect())
    sizes = (
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=0))
    return sorted_rows.selectExpr(
        "*",
        f"array({offsets})[{partition_id}] + (_id & {2**_ROW_BITS - 1}) AS position",
    ).drop("_id")


def with_rank(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add a one-based ``rank`` per group, for groups too large for a window. ``keys`` must be non-null."""
    numbered = with_position(rows, [*keys, *order])
    ranked = join_key_aggregates(
        numbered, numbered.groupBy(*keys).agg(F.min("position").alias("_first")), keys
    )
    return ranked.selectExpr("*", "int(position - _first + 1) AS rank").drop(
        "position", "_first"
    )


def page_bounds(num_results: int, page: int) -> tuple[int, int]:
    """Return the start (inclusive) and stop (exclusive) positions of a zero-based page."""
    if num_results < 0 or page < 0:
        raise ValueError(
            f"num_results and page must not be negative, got {num_results} and {page}"
        )
    return num_results * page, num_results * (page + 1)


def take_page(
    rows: DataFrame, order: Sequence[str], num_results: int, page: int
) -> DataFrame:
    """Return one page of the sorted rows. The result is empty if the page size is 0 or the page is past the end."""
    start, stop = page_bounds(num_results, page)
    if stop <= TOP_K_LIMIT:
        return rows.orderBy(*sort_keys(order)).offset(start).limit(num_results)
    page_rows = with_position(rows, order).filter(
        f"position >= {start} AND position < {stop}"
    )
    return page_rows.orderBy("position").drop("position")


def keep_max_per_key(
    rows: DataFrame, keys: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum row per key, comparing ``first`` and then the remaining columns in order, with nulls lowest.

    The result does not depend on row order, and each task partially aggregates its rows before the shuffle.
    """
    sort_columns = [
        *first,
        *(column for column in rows.columns if column not in (*keys, *first)),
    ]
    max_rows = rows.groupBy(*keys).agg(F.max(struct(*sort_columns)).alias("_winner"))
    return max_rows.select(
        *(column if column in keys else f"_winner.{column}" for column in rows.columns)
    )
