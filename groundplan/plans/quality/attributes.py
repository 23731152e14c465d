"""Data quality checks on keys and attributes."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    expr,
    isnotnull,
    length,
    lit,
)
from pyspark.sql.types import StructField

from groundplan.functions.arrow import arrow_column_function
from groundplan.functions.text import has_text
from groundplan.plans.load.entities import (
    BUILDING,
    ENTITIES,
    PARCEL,
    Entity,
    read_stored,
)
from groundplan.schemas import (
    CURRENT_DAY,
    PARCEL_SUFFIX,
    PREPARED_RECORDS,
    RECORD_COLUMNS,
)
from groundplan.sources.tables import read_table


def find_load_key_conflicts(prepared: DataFrame) -> DataFrame:
    """Find keys with conflicting rows within a snapshot, where an upsert would silently keep only one.

    Geometry is ignored when comparing parcels, because it comes from one of the parcel's buildings.
    """

    def find_conflicts(
        entity: Entity, ignored_columns: tuple[str, ...] = ()
    ) -> DataFrame:
        compared_columns = [
            column
            for column in entity.attributes.values()
            if column not in ignored_columns
        ]
        return (
            prepared.filter(isnotnull(entity.key))
            .groupBy("day", entity.key, *compared_columns)
            .count()
            .groupBy(
                "day",
                lit(entity.name).alias("entity"),
                col(entity.key).alias("identifier"),
            )
            .agg(F.sum("count").alias("n_rows"), count("*").alias("n_variants"))
            .filter("n_variants > 1")
        )

    return find_conflicts(BUILDING).union(
        find_conflicts(PARCEL, ignored_columns=("geometry",))
    )


def find_stale_entities(
    prepared: DataFrame, stored_tables: Mapping[str, DataFrame], day: str = CURRENT_DAY
) -> DataFrame:
    """Find stored buildings and parcels missing from the ``day`` snapshot, with the day they were last seen, if any."""

    def find_stale(entity: Entity) -> DataFrame:
        last_seen = prepared.groupBy(col(entity.key).alias("identifier")).agg(
            F.max("day").alias("last_seen_day"),
            bool_or(col("day") == day).alias("is_current"),
        )
        return (
            stored_tables[entity.table]
            .join(last_seen, "identifier", "left")
            .filter("is_current IS NOT TRUE")
            .selectExpr(
                f"'{entity.name}' AS entity",
                "identifier",
                "area",
                "synced_at",
                "last_seen_day",
            )
        )

    buildings, parcels = map(find_stale, ENTITIES)
    return buildings.union(parcels)


def orphan_buildings(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Find stored buildings with no stored parcel. The tables load separately, so the foreign key is not enforced."""
    parcel_key = concat("on_parcel", lit(PARCEL_SUFFIX)).alias("parcel")
    return (
        buildings.select("*", parcel_key)
        .join(parcels.select(col("identifier").alias("parcel")), "parcel", "left_anti")
        .withColumn(
            "reason",
            expr("if(on_parcel IS NULL, 'names_no_parcel', 'parcel_not_stored')"),
        )
        .select("identifier", "on_parcel", "type", "area", "synced_at", "reason")
    )


@arrow_column_function("string")
def _name_key(names: pa.Array) -> pa.Array:
    return pa.array(
        [
            unicodedata.normalize("NFC", name.strip(" ")).lower()
            for name in names.to_pylist()
        ],
        pa.string(),
    )


def find_district_name_conflicts(parcels: DataFrame) -> DataFrame:
    """Find district names with several spellings (splitting a district) or in several datasets (merging districts).

    Names are compared after trimming spaces, applying Unicode NFC normalisation and lowercasing.
    """
    spelling_counts = (
        parcels.filter(has_text("gemarkung"))
        .groupBy("day", "gemarkung", "dataset")
        .count()
    )
    normalised = spelling_counts.withColumn("name_key", _name_key("gemarkung"))
    grouping_sets = [["day", "name_key", "gemarkung"], ["day", "name_key", "dataset"]]
    return (
        normalised.groupingSets(
            grouping_sets, "day", "name_key", "gemarkung", "dataset"
        )
        .agg(F.sum("count").alias("n"))
        .groupBy("day", "name_key")
        .agg(
            count("gemarkung").alias("n_spellings"),
            count("dataset").alias("n_datasets"),
            expr("sum(n) FILTER (WHERE gemarkung IS NOT NULL) AS n_rows"),
            expr(
                "(min(struct(-n, gemarkung)) FILTER (WHERE gemarkung IS NOT NULL)).gemarkung AS usual_spelling"
            ),
        )
        .filter("n_spellings > 1 OR n_datasets > 1")
    )


def _as_bytes_sql(field: StructField) -> str:
    """Return SQL that encodes a column as bytes that match exactly when the values do. Adding 0 turns -0.0 into 0.0."""
    cast_template = {"binary": "{}", "double": "string({} + 0D)"}.get(
        field.dataType.simpleString(), "string({})"
    )
    return f"binary({cast_template.format(field.name)})"


def profile_prepared_columns(prepared: DataFrame) -> DataFrame:
    """Profile each column per day: null and exact distinct counts, plus padded count and max length for strings."""
    fields = [PREPARED_RECORDS[name] for name in RECORD_COLUMNS]
    structs_sql = ", ".join(
        f"struct({index} AS place, {_as_bytes_sql(field)} AS value)"
        for index, field in enumerate(fields)
    )
    string_indices = tuple(
        index
        for index, field in enumerate(fields)
        if field.dataType.simpleString() == "string"
    )
    is_string = f"place IN {string_indices}"
    return (
        prepared.selectExpr("day", f"inline(array({structs_sql}))")
        .groupBy("day", "place", "value")
        .count()
        .selectExpr("*", f"if({is_string}, string(value), NULL) AS text")
        .groupBy("day", expr(f"array{RECORD_COLUMNS}[place] AS column_name"))
        .agg(
            F.sum("count").alias("n_rows"),
            expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            count("value").alias("n_distinct"),
            expr(
                f"sum(if(text != trim(text), count, 0)) FILTER (WHERE {is_string}) AS n_padded"
            ),
            F.max(length("text")).alias("max_length"),
        )
    )


def run_load_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key conflicts in ``prepared_records``."""
    return find_load_key_conflicts(read_table(spark, data_dir, "prepared_records"))


def run_stale_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored tables with the current day of ``prepared_records``."""
    return find_stale_entities(
        read_table(spark, data_dir, "prepared_records"), read_stored(spark, data_dir)
    )


def run_orphan_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the stored buildings and parcels."""
    return orphan_buildings(**read_stored(spark, data_dir))


def run_district_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find district name conflicts in ``parcel_features``."""
    return find_district_name_conflicts(read_table(spark, data_dir, "parcel_features"))


def run_profile_prepared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ``prepared_records``."""
    return profile_prepared_columns(read_table(spark, data_dir, "prepared_records"))
