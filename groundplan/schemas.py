"""Explicit schemas and constants. Types are never inferred, so a day or a district such as ``007`` stays a string."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_STRING = StringType()
_BINARY = BinaryType()
_DATE = DateType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()
_TIMESTAMP_NTZ = TimestampNTZType()

# Default snapshot dates for jobs, and the UTC load timestamp of the current snapshot.
CURRENT_DAY = "20240801"
PREVIOUS_DAY = "20240501"
CURRENT_SYNC_TIME = datetime(2024, 8, 2)

# Suffix appended to a building's ``on_parcel`` value to form the parcel identifier.
PARCEL_SUFFIX = "FL"

# File stems of the two layers in a registry dataset, and the required attribute fields of each.
BUILDING_LAYER = "GebaeudeBauwerk"
PARCEL_LAYER = "Flurstueck"
LAYERS = (BUILDING_LAYER, PARCEL_LAYER)
STANDARD_FIELDS = {
    BUILDING_LAYER: {
        "OID": _STRING,
        "AKTUALIT": _DATE,
        "FUNKTION": _STRING,
        "ANZAHLGS": _INT,
        "LAGEBEZTXT": _STRING,
    },
    PARCEL_LAYER: {
        "OID": _STRING,
        "IDFLURST": _STRING,
        "FLAECHE": _DOUBLE,
        "LAGEBEZTXT": _STRING,
        "FLSTKENNZ": _STRING,
        "GEMARKUNG": _STRING,
        "GEMEINDE": _STRING,
        "AKTUALIT": _DATE,
    },
}


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ARCHIVE_DOWNLOADS = _struct(
    url=_STRING, day=_STRING, fetched_at=_TIMESTAMP, http_status=_INT, content=_BINARY
)

RAW_FILES = _struct(path=_STRING, modified_at=_TIMESTAMP, content=_BINARY)

BUILDING_FEATURES = _struct(
    feature_id=_LONG,
    day=_STRING,
    dataset=_STRING,
    oid=_STRING,
    aktualit=_STRING,
    funktion=_STRING,
    anzahlgs=_INT,
    lagebeztxt=_STRING,
    srid=_LONG,
    geometry=_BINARY,
    received_at=_TIMESTAMP,
)

PARCEL_FEATURES = _struct(
    feature_id=_LONG,
    day=_STRING,
    dataset=_STRING,
    oid=_STRING,
    idflurst=_STRING,
    flaeche=_DOUBLE,
    lagebeztxt=_STRING,
    flstkennz=_STRING,
    gemarkung=_STRING,
    gemeinde=_STRING,
    aktualit=_STRING,
    srid=_LONG,
    geometry=_BINARY,
    received_at=_TIMESTAMP,
)

PREPARED_RECORDS = _struct(
    building_identifier=_STRING,
    parcel_identifier=_STRING,
    geometry=_BINARY,
    building_area=_DOUBLE,
    num_floors=_INT,
    on_parcel=_STRING,
    parcel_area=_DOUBLE,
    location_text=_STRING,
    cadastral_identifier=_STRING,
    district=_STRING,
    municipal=_STRING,
    building_date=_DATE,
    type=_STRING,
    day=_STRING,
)
RECORD_COLUMNS = tuple(name for name in PREPARED_RECORDS.names if name != "day")

STORED_BUILDINGS = _struct(
    identifier=_STRING,
    geometry=_BINARY,
    area=_DOUBLE,
    num_floors=_INT,
    on_parcel=_STRING,
    type=_STRING,
    building_date=_DATE,
    synced_at=_TIMESTAMP_NTZ,
)

STORED_PARCELS = _struct(
    identifier=_STRING,
    geometry=_BINARY,
    area=_DOUBLE,
    location_text=_STRING,
    cadastral_identifier=_STRING,
    district=_STRING,
    municipal=_STRING,
    synced_at=_TIMESTAMP_NTZ,
)

COORDINATE_SYSTEMS = _struct(
    srid=_LONG,
    name=_STRING,
    semi_major=_DOUBLE,
    inverse_flattening=_DOUBLE,
    central_meridian=_DOUBLE,
    scale_factor=_DOUBLE,
    false_easting=_DOUBLE,
    false_northing=_DOUBLE,
)

TABLES = {
    "archive_downloads": ARCHIVE_DOWNLOADS,
    "raw_files": RAW_FILES,
    "building_features": BUILDING_FEATURES,
    "parcel_features": PARCEL_FEATURES,
    "prepared_records": PREPARED_RECORDS,
    "stored_buildings": STORED_BUILDINGS,
    "stored_parcels": STORED_PARCELS,
    "coordinate_systems": COORDINATE_SYSTEMS,
    "survey_buildings": BUILDING_FEATURES,
    "survey_parcels": PARCEL_FEATURES,
    "legacy_files": RAW_FILES,
}
