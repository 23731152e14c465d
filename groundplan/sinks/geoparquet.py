"""GeoParquet writer. Spark's writer cannot add the ``geo`` footer metadata, so tasks stream rows through PyArrow."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from groundplan import storage
from groundplan.functions.geometry import BBOX_COLUMNS, geometry_kind
from groundplan.functions.text import to_safe_filename, snapshot_folder
from groundplan.operators.layers import with_extent
from groundplan.schemas import RECORD_COLUMNS
from groundplan.session import materialize, ship_package, get_task_count

_ROWS_PER_GROUP = 100_000


def _build_geo_metadata(geometry_types: set[str], bbox: list[float]) -> str:
    """Build GeoParquet 1.1 metadata. ``crs`` is omitted, which implies WGS 84 longitude/latitude."""
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": sorted(geometry_types),
        "bbox": bbox,
        "edges": "planar",
    }
    return json.dumps(
        {
            "version": "1.1.0",
            "primary_column": "geometry",
            "columns": {"geometry": column_metadata},
        }
    )


def _write_file(batches: Iterator[pa.RecordBatch], path: str) -> None:
    """Write one row group at a time, so that a district never has to fit in memory."""
    buffer = [next(batches)]
    geometry_types = set()
    bbox_min = np.full(2, np.inf)
    bbox_max = np.full(2, -np.inf)
    schema = buffer[0].select(RECORD_COLUMNS).schema
    with storage.create_file(path) as file, pq.ParquetWriter(
        file, schema, store_schema=False
    ) as writer:
        while buffer:
            geometry_types.update(buffer[-1]["kind"].unique().to_pylist())
            bboxes = np.stack(
                [buffer[-1][column].to_numpy() for column in BBOX_COLUMNS]
            )
            bbox_min, bbox_max = np.minimum(
                bbox_min, bboxes[:2].min(axis=1)
            ), np.maximum(bbox_max, bboxes[2:].max(axis=1))
            next_batch = next(batches, None)
            if next_batch is None or sum(map(len, buffer)) >= _ROWS_PER_GROUP:
                writer.write_table(pa.Table.from_batches(buffer).select(RECORD_COLUMNS))
                buffer = []
            if next_batch is not None:
                buffer.append(next_batch)
        writer.add_key_value_metadata(
            {
                "geo": _build_geo_metadata(
                    geometry_types, [*bbox_min.tolist(), *bbox_max.tolist()]
                )
            }
        )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches wherever ``path`` changes and yield (path, batch) pairs."""
    for batch in batches:
        for start, stop in pairwise(
            [0, *pc.run_end_encode(batch["path"]).run_ends.to_pylist()]
        ):
            yield batch["path"][start].as_py(), batch[start:stop]


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, staging: str
) -> Iterator[pa.RecordBatch]:
    paths = []
    for path, group in groupby(
        _split_batches_by_file(batches), key=lambda item: item[0]
    ):
        temp_path = f"{staging}/{storage.unique_name()}"
        _write_file((batch for _, batch in group), temp_path)
        storage.publish_file(temp_path, f"{folder}/{path}")
        paths.append(path)
    yield pa.record_batch({"path": pa.array(paths, pa.string())})


def write_district_files(records: DataFrame, folder: str) -> DataFrame:
    """Write ``day=<day>/<district>.parquet`` for each day and district, and return the ``path`` of each file.

    Each file is published atomically to a path determined only by its day and district, so task retries are
    idempotent. Bounding boxes and geometry types are computed before the shuffle, so the single task that writes
    a district only has to stream its rows.
    """
    spark = records.sparkSession
    ship_package(spark)
    folder = storage.qualify_path(spark, folder)
    path = concat(
        snapshot_folder(), to_safe_filename("district"), lit(".parquet")
    ).alias("path")
    output_df = with_extent(records).select(
        path,
        *RECORD_COLUMNS,
        *BBOX_COLUMNS,
        geometry_kind(col("geometry")).alias("kind"),
    )
    output_df = output_df.repartition(
        get_task_count(spark), "path"
    ).sortWithinPartitions("path")
    with storage.staging_folder(folder) as staging:
        return materialize(
            output_df.mapInArrow(
                partial(_write_partition, folder=folder, staging=staging), "path string"
            )
        )
