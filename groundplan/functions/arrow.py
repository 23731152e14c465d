"""Glue between Spark and the Python helpers that run in its tasks, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groundplan.session import limit_batch_size, ship_package


def arrow_column_function(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Make a function of Arrow arrays callable on columns. Keyword arguments stay plain Python values."""

    def decorate(kernel: Callable[..., pa.Array]) -> Callable[..., Column]:
        @wraps(kernel)
        def on_columns(*columns: Column | str, **options: object) -> Column:
            def on_batch(*arrays: pa.Array) -> pa.Array:
                return kernel(*arrays, **options)

            spark = SparkSession.active()
            ship_package(spark)
            limit_batch_size(spark)
            on_batch.__name__ = kernel.__name__
            return arrow_udf(on_batch, return_type)(*columns)

        return on_columns

    return decorate


def expand_struct(struct: Column) -> Column:
    """Spread a computed struct into columns.

    Unlike selecting its fields, this keeps Spark from computing the struct again for each filter on them.
    """
    return inline(array(struct))


def evaluate_once(value: Column, name: str) -> Column:
    """Name a costly value so that filtering on it and returning it share one evaluation."""
    return explode(array(value)).alias(name)


def map_files(
    files: DataFrame,
    work: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Run file or network ``work`` over each partition, for tables whose rows stand for whole files."""
    ship_package(files.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def on_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for records in batched(work(rows), rows_per_batch):
            yield pa.RecordBatch.from_pylist(list(records), schema=arrow_schema)

    return files.mapInArrow(on_partition, schema)


def struct_array(
    missing: np.ndarray | None = None, **fields: np.ndarray | pa.Array
) -> pa.StructArray:
    """Bundle equally long arrays into structs, which are null where ``missing`` is set."""
    mask = None if missing is None else pa.array(missing)
    return pa.StructArray.from_arrays(
        list(fields.values()), names=list(fields), mask=mask
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every item of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate half-open ranges as (number of the range, value)."""
    offsets = counts_to_offsets(stops - starts)
    owners = offsets_to_parent_indices(offsets)
    return owners, np.arange(offsets[-1]) + (starts - offsets[:-1])[owners]
