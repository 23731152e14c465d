"""Scan shapefile layers in two steps: validate every layer, then read the readable ones in blocks of records.

Both steps take the output of :func:`groundplan.sources.raw_zone.raw_files`. A layer is the set of files sharing a
folder and stem. Blocks are independent, so a large layer is decoded by many tasks and many small ones share a task.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from groundplan import storage
from groundplan.functions.arrow import map_files
from groundplan.functions.systems import (
    GEOGRAPHIC,
    TRANSVERSE_MERCATOR,
    with_parsed_crs,
)
from groundplan.functions.text import parse_date, parse_number, parse_whole_number
from groundplan.schemas import LAYERS, STANDARD_FIELDS
from groundplan.session import (
    materialize,
    new_work_folder,
    ship_package,
    get_task_count,
)
from groundplan.sources import shapefile_format as layout

RECORDS_PER_BLOCK = 8192
UNREADABLE_STATUSES = ("missing_file", "damaged", "count_mismatch")
IS_READABLE = f"status NOT IN {UNREADABLE_STATUSES}"

_DATA_FILES = ("shp", "shx", "dbf")
_SIDECARS = ("prj", "cpg")
_READ_AHEAD_BYTES = 1 << 20
_FILE_SUMMARY_SCHEMA = (
    "path string, location string, folder string, stem string, extension string, n_records long, cuts array<long>,"
    " fields array<struct<field: string, field_type: string, width: int, decimals: int, offset: int>>, text string"
)
_PARSERS = {"date": parse_date, "double": parse_number, "int": parse_whole_number}


def _open_source(source: str | bytes) -> pa.NativeFile:
    return (
        storage.open_file(source)
        if isinstance(source, str)
        else pa.BufferReader(source)
    )


def _reindex_files(
    files: Iterator[dict], source: str, copies_dir: str
) -> Iterator[dict]:
    for row in files:
        if row["index"] is not None:
            with _open_source(row[source]) as shp, _open_source(row["index"]) as shx:
                try:
                    spans = layout.read_indexed_spans(shp, shx)
                    chunks = (
                        None if spans is None else layout.reorder_records(shp, spans)
                    )
                except layout.MalformedFileError:
                    chunks = []
                if chunks is not None and source == "content":
                    row[source] = b"".join(chunks)
                elif chunks is not None:
                    row[source] = f"{copies_dir}/{storage.unique_name()}.shp"
                    with storage.create_file(row[source]) as output_file:
                        output_file.writelines(chunks)
        yield row


def reorder_by_index(files: DataFrame) -> DataFrame:
    """Return ``files`` with each ``.shp`` reduced to the records that its ``.shx`` references, in index order.

    A file that was edited in place is replaced by a compacted copy. A file whose index is out of bounds is replaced by
    an empty one, which validation then reports as damaged. The raw zone itself is not modified.
    """
    source = "content" if "content" in files.columns else "location"
    layer_key = ["folder", "stem"]
    files = files.select("path", *layer_key, "extension", source)
    indexes = (
        files.filter("extension = 'shx'")
        .groupBy(*layer_key)
        .agg(F.max(source).alias("index"))
    )
    reindex = partial(
        _reindex_files,
        source=source,
        copies_dir=new_work_folder(files.sparkSession, "shapes"),
    )
    shp_files = map_files(
        files.filter("extension = 'shp'").join(indexes, layer_key, "left"),
        reindex,
        files.schema.toDDL(),
        16,
    )
    return files.filter("extension != 'shp'").union(materialize(shp_files))


def _read_file_metadata(
    source: pa.NativeFile, extension: str, records_per_block: int
) -> dict:
    file_size = source.size()
    file = io.BufferedReader(source, min(file_size + 1, _READ_AHEAD_BYTES))
    if extension == "shp":
        return layout.describe_shp(file, file_size, records_per_block)
    if extension == "shx":
        return layout.describe_shx(file, file_size)
    if extension == "dbf":
        return layout.describe_dbf(file, file_size, records_per_block)
    text = file.read().decode("utf-8-sig", "replace")
    return {"text": layout.resolve_encoding(text) if extension == "cpg" else text}


def _summarise_files(files: Iterator[dict], records_per_block: int) -> Iterator[dict]:
    """Add file metadata to each row. Malformed files get a null record count."""
    for row in files:
        content = row.pop("content", None)
        if row["extension"] in _DATA_FILES + _SIDECARS:
            with _open_source(
                row["location"] if content is None else content
            ) as source:
                try:
                    row |= _read_file_metadata(
                        source, row["extension"], records_per_block
                    )
                except layout.MalformedFileError:
                    row["n_records"] = None
        yield row


def validate_layers(
    files: DataFrame,
    stems: Sequence[str] = LAYERS,
    records_per_block: int = RECORDS_PER_BLOCK,
    methods: Sequence[str] = (GEOGRAPHIC, TRANSVERSE_MERCATOR),
) -> DataFrame:
    """Return one row per layer with its ``status``, ``fields``, ``prj`` text, CRS (``system``) and block offsets.

    The status is the first match among missing_file, damaged, count_mismatch, no_system, other_system (the CRS uses
    none of ``methods``) and missing_field; otherwise it is ok.
    """
    source = "content" if "content" in files.columns else "location"
    layer_files = files.filter(col("stem").isin(*stems)).select(
        "path", "folder", "stem", "extension", source
    )
    summaries = map_files(
        layer_files,
        partial(_summarise_files, records_per_block=records_per_block),
        _FILE_SUMMARY_SCHEMA,
    )
    file_sql = "struct(path, location, n_records, cuts, fields, text)"
    layers = summaries.groupBy("folder", "stem").agg(
        expr(
            " AND ".join(f"count_if(extension = '{ext}') = 1" for ext in _DATA_FILES)
            + " AS is_complete"
        ),
        *(
            expr(f"max({file_sql}) FILTER (WHERE extension = '{ext}') AS {ext}")
            for ext in _DATA_FILES + _SIDECARS
        ),
    )
    status_sql = f"""CASE
        WHEN NOT is_complete THEN 'missing_file'
        WHEN shp.n_records + shx.n_records + dbf.n_records IS NULL THEN 'damaged'
        WHEN shp.n_records != shx.n_records OR shp.n_records != dbf.n_records THEN 'count_mismatch'
        WHEN prj IS NULL THEN 'no_system'
        WHEN system IS NULL OR system.method NOT IN ({", ".join(map(repr, methods))}) THEN 'other_system'
        WHEN size(array_except({required_fields_sql()}, dbf.fields.field)) > 0 THEN 'missing_field'
        ELSE 'ok' END"""
    return with_parsed_crs(layers.withColumn("prj", col("prj.text"))).selectExpr(
        "folder",
        "stem",
        f"{status_sql} AS status",
        "dbf.n_records",
        "dbf.fields",
        "prj",
        "system",
        f"coalesce(cpg.text, '{layout.DEFAULT_ENCODING}') AS encoding",
        f"{records_per_block} AS records_per_block",
        *(
            f"struct({ext}.path, {ext}.location, {ext}.cuts) AS {ext}"
            for ext in ("shp", "dbf")
        ),
    )


def required_fields_sql() -> str:
    """Return a SQL expression for a layer's required field names, based on its ``stem``."""
    return (
        "CASE stem "
        + " ".join(
            f"WHEN '{stem}' THEN array{tuple(fields)}"
            for stem, fields in STANDARD_FIELDS.items()
        )
        + " END"
    )


def _split_files_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each file's inline ``content`` into one row of bytes per block."""
    string_type = pa.string()
    binary_type = pa.binary()
    schema = pa.schema(
        {
            "folder": string_type,
            "stem": string_type,
            "block": pa.int32(),
            "shp_bytes": binary_type,
            "dbf_bytes": binary_type,
        }
    )
    for batch in batches:
        slices = [
            row
            | {
                "block": block_no,
                f"{row['extension']}_bytes": row["content"][start:stop],
            }
            for row in batch.to_pylist()
            for block_no, (start, stop) in enumerate(pairwise(row["cuts"]))
        ]
        yield pa.RecordBatch.from_pylist(slices, schema)


def _build_blocks(
    files: DataFrame, layers: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one row per block with its ``.shp`` and ``.dbf`` byte ranges or inline bytes, partitioned by block."""
    ranges_sql = ", ".join(
        f"struct({ext}.location, {ext}.cuts[n] AS start, {ext}.cuts[n + 1] AS stop) AS {ext}"
        for ext in ("shp", "dbf")
    )
    block_sql = (
        "struct(n AS block, n * records_per_block AS skipped,"
        f" least(records_per_block, n_records - n * records_per_block) AS size, {ranges_sql})"
    )
    blocks = layers.filter("n_records > 0").selectExpr(
        *passthrough_columns,
        "fields",
        "encoding",
        f"inline(transform(sequence(0, size(shp.cuts) - 2), n -> {block_sql}))",
    )
    block_key = ["folder", "stem", "block"]
    n_partitions = get_task_count(files.sparkSession)
    if "content" not in files.columns:
        return blocks.repartition(n_partitions, *block_key)
    split_offsets = layers.selectExpr("inline(array(shp, dbf))").select("path", "cuts")
    slices = files.join(split_offsets, "path").select(
        "folder", "stem", "extension", "content", "cuts"
    )
    slices = slices.mapInArrow(
        _split_files_into_blocks,
        "folder string, stem string, block int, shp_bytes binary, dbf_bytes binary",
    )
    block_bytes = (
        slices.repartition(n_partitions, *block_key)
        .groupBy(*block_key)
        .agg(*(F.max(c).alias(c) for c in ("shp_bytes", "dbf_bytes")))
    )
    return block_bytes.join(blocks.hint("shuffle_hash"), block_key)


def _read_block_bytes(block: dict, ext: str) -> bytes:
    if f"{ext}_bytes" in block:
        return block[f"{ext}_bytes"]
    with storage.open_file(block[ext]["location"]) as file:
        return file.read_at(
            block[ext]["stop"] - block[ext]["start"], block[ext]["start"]
        )


def _decode_blocks(
    batch: pa.RecordBatch, passthrough_columns: Sequence[str], names: Sequence[str]
) -> pa.RecordBatch:
    blocks = batch.drop_columns(passthrough_columns).to_pylist()
    record_numbers = []
    live_masks = []
    values = {name: [] for name in names}
    for block in blocks:
        table = np.frombuffer(_read_block_bytes(block, "dbf"), np.uint8).reshape(
            block["size"], -1
        )
        fields = {field["field"]: field for field in reversed(block["fields"])}
        record_numbers.append(
            np.arange(1, block["size"] + 1, dtype=np.int32) + block["skipped"]
        )
        live_masks.append(layout.live_record_mask(table))
        for name in names:
            values[name] += layout.decode_field(
                table, fields.get(name), block["encoding"]
            )
    records = batch.select(passthrough_columns).take(
        np.repeat(np.arange(len(blocks)), batch["size"].to_numpy())
    )
    geometry = layout.decode_shapes(
        b"".join(_read_block_bytes(block, "shp") for block in blocks)
    )
    columns = [
        np.concatenate(record_numbers),
        geometry,
        *(pa.array(values[name], pa.string()) for name in names),
    ]
    names = [
        *passthrough_columns,
        "record_no",
        "geometry",
        *(name.lower() for name in names),
    ]
    return pa.record_batch([*records.columns, *columns], names=names).filter(
        np.concatenate(live_masks)
    )


def read_records(
    files: DataFrame,
    layers: DataFrame,
    stems: Sequence[str],
    layer_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the non-deleted records of readable ``layers`` from :func:`validate_layers`.

    Each row has ``folder``, ``stem``, the ``layer_columns``, ``record_no`` (1-based, counting deleted records),
    ``geometry`` as WKB, and the standard fields of ``stems`` with lowercase names and their declared types.
    """
    ship_package(files.sparkSession)
    passthrough_columns = ["folder", "stem", *layer_columns]
    field_types = {
        name: data_type
        for stem in stems
        for name, data_type in STANDARD_FIELDS[stem].items()
    }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = np.cumsum(batch["size"].to_numpy()) // RECORDS_PER_BLOCK
            for start, stop in pairwise(
                np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1))
            ):
                yield _decode_blocks(
                    batch[start:stop], passthrough_columns, list(field_types)
                )

    string_fields = (f"{name.lower()} string" for name in field_types)
    record_schema = StructType.fromDDL(
        ", ".join(["record_no int", "geometry binary", *string_fields])
    )
    records = _build_blocks(files, layers, passthrough_columns).mapInArrow(
        decode_partition,
        StructType([*layers.select(*passthrough_columns).schema, *record_schema]),
    )
    parsers = {
        name.lower(): _PARSERS.get(data_type.simpleString())
        for name, data_type in field_types.items()
    }
    return records.withColumns(
        {name: parse(name) for name, parse in parsers.items() if parse}
    )
