"""Prepare job: measure and reproject both layers, join buildings to parcels, and write the result by district."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, expr, lit
from pyspark.sql.types import LongType, StructField, StructType

from groundplan.functions.geometry import BBOX_COLUMNS
from groundplan.functions.systems import SUPPORTED_METHODS, extract_towgs84
from groundplan.functions.text import parse_date
from groundplan.operators.grid import CELL_SIZE_DEGREES, Grid
from groundplan.operators.layers import (
    LON_LAT_BBOX_COLUMNS,
    as_layer,
    reprojected,
    split_reprojected,
    with_extent,
    with_coordinate_system,
)
from groundplan.operators.spatial_join import BUILDING_AND_PARCEL, join_within
from groundplan.plans.failures import report_failures
from groundplan.schemas import (
    BUILDING_LAYER,
    CURRENT_DAY,
    LAYERS,
    PARCEL_LAYER,
    PREPARED_RECORDS,
)
from groundplan.session import materialize, new_work_folder, run_concurrently
from groundplan.sinks.prepared_store import (
    PreparedStore,
    validate_day,
    list_snapshot_days,
    materialize_records,
)
from groundplan.sources.raw_zone import raw_files
from groundplan.sources.shapefiles import (
    reorder_by_index,
    validate_layers,
    read_records,
)
from groundplan.sources.tables import read_features, read_table

# Maps each prepared column to its source column, named <layer>_<field>.
_SOURCE_COLUMN_MAP = {
    "building_identifier": "building_oid",
    "parcel_identifier": "parcel_oid",
    "geometry": "building_geometry",
    "building_area": "building_area",
    "num_floors": "building_anzahlgs",
    "on_parcel": "parcel_idflurst",
    "parcel_area": "parcel_flaeche",
    "location_text": "parcel_lagebeztxt",
    "cadastral_identifier": "parcel_flstkennz",
    "district": "parcel_gemarkung",
    "municipal": "parcel_gemeinde",
    "building_date": "building_aktualit",
    "type": "building_funktion",
}
_FEATURE_IDS = ("building_feature_id", "parcel_feature_id")
_RECORDS_WITH_IDS_SCHEMA = StructType(
    [*(StructField(name, LongType()) for name in _FEATURE_IDS), *PREPARED_RECORDS]
)


@dataclass(frozen=True)
class PrepareResult:
    """The written ``records``, the rejected inputs (``failures``), and the number of matches without a district."""

    records: DataFrame
    failures: DataFrame
    n_without_district: int


def _joins_in_source_crs(join_in: str) -> bool:
    if join_in not in ("degrees", "source"):
        raise ValueError(f"join_in must be 'degrees' or 'source', got {join_in!r}")
    return join_in == "source"


def _match_buildings_to_parcels(
    buildings: DataFrame, parcels: DataFrame, join_keys: Sequence[str], join_in: str
) -> DataFrame:
    """Spatially join two layers that are already in the join CRS, returning prepared rows with both feature ids."""
    if join_in == "degrees":
        pairs = join_within(buildings, parcels, Grid(join_keys, CELL_SIZE_DEGREES))
    else:
        pairs = join_within(buildings, parcels, Grid([*join_keys, "system"]))
        pairs = reprojected(pairs.withColumnRenamed("building_geometry", "geometry"))
        pairs = pairs.withColumnRenamed("geometry", "building_geometry")
    return pairs.selectExpr(
        *_FEATURE_IDS,
        *join_keys,
        *(f"{source} AS {name}" for name, source in _SOURCE_COLUMN_MAP.items()),
    )


def prepare_snapshot(
    spark: SparkSession,
    raw: str | DataFrame,
    prepared_dir: str,
    day: str = CURRENT_DAY,
    join_in: str = "degrees",
    strict: bool = False,
) -> PrepareResult:
    """Build one day's prepared snapshot from a raw zone, given as a directory or a DataFrame of files.

    A dataset is processed only if both layers pass validation; otherwise it is reported with each layer's status. The
    old snapshot stays readable until the new one is complete, and is kept if a strict run finds an invalid dataset.

    By default containment is tested after reprojection, which can move a wall on a parcel boundary just outside it.
    With ``join_in="source"`` it is tested in the source CRS, and buildings match only parcels in the same CRS.
    """
    files = raw_files(spark, raw, validate_day(day))
    return _prepare_layers(
        files, validate_layers(files), prepared_dir, day, join_in, strict
    )


def prepare_any_system(
    spark: SparkSession,
    raw: str | DataFrame,
    prepared_dir: str,
    day: str = CURRENT_DAY,
    join_in: str = "degrees",
    strict: bool = False,
) -> PrepareResult:
    """Like :func:`prepare_snapshot`, but support legacy coordinate systems and shapefiles edited in place.

    Each layer is reprojected using its own projection, unit and declared datum shift. Records are located through
    the shapefile index, regardless of their physical position in the file.
    """
    files = reorder_by_index(
        raw_files(spark, raw, validate_day(day)).filter(col("stem").isin(*LAYERS))
    )
    crs_with_datum_shift = col("system").withField("to_wgs84", extract_towgs84())
    layers = validate_layers(files, methods=SUPPORTED_METHODS).withColumn(
        "system", crs_with_datum_shift
    )
    return _prepare_layers(files, layers, prepared_dir, day, join_in, strict)


def _prepare_layers(
    files: DataFrame,
    layers: DataFrame,
    prepared_dir: str,
    day: str,
    join_in: str,
    strict: bool,
) -> PrepareResult:
    spark = files.sparkSession
    layers = materialize(
        layers.withColumn(
            "n_fit", expr("count_if(status = 'ok') OVER (PARTITION BY folder)")
        )
    )
    status_aggs = (
        expr(
            f"coalesce(max(status) FILTER (WHERE stem = '{stem}'), 'missing_layer') AS {name}_status"
        )
        for name, stem in (("building", BUILDING_LAYER), ("parcel", PARCEL_LAYER))
    )
    skipped = (
        layers.filter(f"n_fit < {len(LAYERS)}").groupBy("folder").agg(*status_aggs)
    )
    records = read_records(
        files, layers.filter(f"n_fit = {len(LAYERS)}"), LAYERS, ["system"]
    )
    to_layer = as_layer if _joins_in_source_crs(join_in) else reprojected
    skipped, records = run_concurrently(
        spark,
        partial(
            report_failures,
            skipped,
            f"{prepared_dir}/_skipped/{day}",
            "datasets were skipped",
            strict,
        ),
        partial(
            materialize, to_layer(records.withColumnRenamed("record_no", "feature_id"))
        ),
    )

    buildings, parcels = (
        records.filter(col("stem") == stem) for stem in (BUILDING_LAYER, PARCEL_LAYER)
    )
    matched = _match_buildings_to_parcels(
        buildings, parcels, ["folder"], join_in
    ).withColumn("day", lit(day))
    store = PreparedStore(spark, prepared_dir)
    n_dropped = store.replace_days(matched, [day])
    return PrepareResult(store.read([day]), skipped, n_dropped)


def backfill_prepared_snapshots(
    buildings: DataFrame,
    parcels: DataFrame,
    coordinate_systems: DataFrame,
    prepared_dir: str,
    join_in: str = "degrees",
) -> PrepareResult:
    """Backfill every day in the decoded layers with a single join. Each row keeps both feature ids.

    Features without a usable geometry or a known CRS are quarantined with the reason. Each day is replaced
    atomically, so an interrupted run never leaves a day partially written.
    """
    spark = buildings.sparkSession
    days = list_snapshot_days(buildings, parcels)
    sources = [
        with_coordinate_system(features, coordinate_systems)
        for features in (buildings, parcels)
    ]
    layers, rejected = zip(
        *run_concurrently(
            spark, *(partial(split_reprojected, features) for features in sources)
        )
    )
    rejected = [
        df.withColumn("layer", lit(name))
        for df, name in zip(rejected, BUILDING_AND_PARCEL)
    ]
    all_rejected = rejected[0].unionByName(rejected[1], allowMissingColumns=True)
    quarantined = report_failures(
        all_rejected, f"{prepared_dir}/_quarantine", "features were quarantined"
    )

    buildings, parcels = (
        map(as_layer, sources) if _joins_in_source_crs(join_in) else layers
    )
    parsed_buildings = buildings.withColumn("aktualit", parse_date("aktualit"))
    store = PreparedStore(spark, prepared_dir, _RECORDS_WITH_IDS_SCHEMA)
    n_dropped = store.replace_days(
        _match_buildings_to_parcels(
            parsed_buildings, parcels, ["day", "dataset"], join_in
        ),
        days,
    )
    return PrepareResult(store.read(days), quarantined, n_dropped)


def compute_snapshot_totals(prepared: DataFrame) -> DataFrame:
    """Compute row count, distinct buildings and built area per day and district, for reconciliation with the source."""
    return prepared.groupBy("day", "district").agg(
        count("*").alias("n_rows"),
        countDistinct("building_identifier").alias("n_buildings"),
        F.sum("building_area").alias("total_building_area"),
    )


def _with_bounds(records: DataFrame) -> DataFrame:
    return (
        with_extent(records)
        .select(*records.columns, *BBOX_COLUMNS)
        .withColumnsRenamed(LON_LAT_BBOX_COLUMNS)
    )


def run_prepare_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the current day of ``raw_files`` in a new store, and return its rows with bounding boxes."""
    prepared_dir = f"{new_work_folder(spark, 'prepare')}/prepared"
    prepared = prepare_snapshot(
        spark, read_table(spark, data_dir, "raw_files"), prepared_dir
    )
    return _with_bounds(materialize_records(prepared.records.drop("day")))


def run_prepare_any_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the current day of ``legacy_files`` in a new store, and return its rows with bounding boxes."""
    prepared_dir = f"{new_work_folder(spark, 'prepare')}/prepared"
    prepared = prepare_any_system(
        spark, read_table(spark, data_dir, "legacy_files"), prepared_dir
    )
    return _with_bounds(prepared.records.drop("day"))


def run_backfill_prepared_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days of the decoded layers into a new store, and return its rows with bounding boxes."""
    coordinate_systems = read_table(spark, data_dir, "coordinate_systems")
    prepared_dir = new_work_folder(spark, "backfill")
    records = backfill_prepared_snapshots(
        *read_features(spark, data_dir), coordinate_systems, f"{prepared_dir}/prepared"
    ).records
    return _with_bounds(records.select(*_FEATURE_IDS, "day", *_SOURCE_COLUMN_MAP))
