"""Streaming jobs for buildings and prepared records. Each returns its query and target table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from groundplan.functions.text import fingerprint, utc_time
from groundplan.operators.grid import Grid
from groundplan.operators.layers import (
    DATASET_JOIN_KEYS,
    as_layer,
    select_georeferenced,
    with_extent,
)
from groundplan.operators.skew import deduplicate_stream, join_key_aggregates
from groundplan.operators.spatial_join import join_within
from groundplan.plans.load.entities import BUILDING
from groundplan.plans.reports.land_use import indicators, aggregate_by_type
from groundplan.schemas import PREPARED_RECORDS
from groundplan.session import new_work_folder
from groundplan.sinks.prepared_store import list_snapshot_days
from groundplan.sinks.versions import VersionedTable
from groundplan.sources.tables import read_table, stream_table
from groundplan.streaming.runner import await_final_table, start

logger = logging.getLogger(__name__)

_MATCHES_SCHEMA = "building_feature_id long, parcel_feature_id long, building_area double, type string, district string"
_DISTRICT_DAY_KEYS = ["day", "district"]
_MAX_DELIVERIES_IN_FILTER = 500


def _filter_parcels_for_batch(batch_df: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return the candidate parcels for a micro-batch, using a scan filter unless it has too many deliveries."""
    deliveries = batch_df.select("day", "dataset").distinct()
    delivery_keys = deliveries.limit(_MAX_DELIVERIES_IN_FILTER + 1).toArrow()
    if len(delivery_keys) > _MAX_DELIVERIES_IN_FILTER:
        return join_key_aggregates(parcels, deliveries, delivery_keys.column_names)
    for column in delivery_keys.column_names:
        parcels = parcels.filter(
            col(column).isin(delivery_keys[column].unique().to_pylist())
        )
    return parcels


def stream_match_buildings(
    buildings: DataFrame, parcels: DataFrame, folder: str, every: str | None = None
) -> tuple[StreamingQuery, VersionedTable]:
    """Join incoming buildings to their containing parcels and append them, with null parcel columns if unmatched."""
    matches = VersionedTable(
        parcels.sparkSession, folder, StructType.fromDDL(_MATCHES_SCHEMA)
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= matches.last_note().get("batch", -1):
            return
        incoming = with_extent(
            batch_df.select("feature_id", *DATASET_JOIN_KEYS, "funktion", "geometry")
        )
        parcel_layer = as_layer(
            select_georeferenced(
                _filter_parcels_for_batch(batch_df, parcels), "gemarkung"
            )
        )
        pairs = join_within(
            incoming.filter("area IS NOT NULL"), parcel_layer, Grid(DATASET_JOIN_KEYS)
        )
        pairs = pairs.selectExpr(
            "building_feature_id", "parcel_feature_id", "parcel_gemarkung AS district"
        )
        all_buildings = incoming.selectExpr(
            "feature_id AS building_feature_id",
            "area AS building_area",
            "funktion AS type",
        )
        matches.append(
            all_buildings.join(pairs, "building_feature_id", "left"),
            {"batch": batch_id},
        )

    return start(buildings, folder, match_batch, every), matches


def stream_upsert_buildings(
    prepared: DataFrame,
    initial_buildings: DataFrame,
    folder: str,
    every: str | None = None,
) -> tuple[StreamingQuery, VersionedTable]:
    """Upsert each building's latest record by ``source_day`` into a table seeded from ``initial_buildings``.

    The streaming state holds the top-ranked record per building, so a late snapshot never overwrites a newer one and
    each micro-batch is written without reading the target table. Rows with a null key are rejected and counted.
    """
    schema = StructType([*BUILDING.schema, StructField("source_day", StringType())])
    table = VersionedTable(
        initial_buildings.sparkSession, folder, schema, keys=["identifier"]
    )
    if not table.exists():
        table.replace(
            initial_buildings.withColumn("source_day", lit(None).cast("string"))
        )
    latest = prepared.groupBy(col(BUILDING.key).alias("identifier")).agg(
        BUILDING.winner(first=["day"]).alias("winner"), count("*").alias("n_rows")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_note().get("batch", -1):
            # This batch is already committed, but its rows must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        rejection_metrics = Observation()
        observed_df = batch_df.observe(
            rejection_metrics, expr("sum(if(identifier IS NULL, n_rows, 0)) AS n")
        )
        valid_df = observed_df.filter("identifier IS NOT NULL").select(
            "identifier",
            *BUILDING.values("winner", utc_time()),
            col("winner.day").alias("source_day"),
        )
        table.upsert(valid_df, {"batch": batch_id})
        if n_rejected := rejection_metrics.get["n"]:
            logger.warning(
                "%d rows without a building identifier were rejected up to batch %d",
                n_rejected,
                batch_id,
            )

    return start(latest, folder, upsert_batch, every, "update"), table


def stream_district_indicators(
    prepared: DataFrame, folder: str, every: str | None = None
) -> tuple[StreamingQuery, VersionedTable]:
    """Maintain the dominant land use and building potential per day and district from deduplicated records.

    The streaming state holds a digest of each distinct row and the running totals per land use. Each micro-batch
    recomputes only the districts whose totals changed.
    """
    spark = prepared.sparkSession
    area_cols = ("building_area", "parcel_area")
    # Adding 0 normalises -0.0 to 0.0 so that both hash to the same digest.
    normalised = prepared.withColumns({column: col(column) + 0 for column in area_cols})
    digest = fingerprint(*PREPARED_RECORDS.names).alias("digest")
    deduplicated = deduplicate_stream(
        normalised.select(digest, *_DISTRICT_DAY_KEYS, "type", *area_cols), "digest"
    )
    aggregated = aggregate_by_type(deduplicated, _DISTRICT_DAY_KEYS).withColumn(
        "type_or_null", array("type")
    )
    totals = VersionedTable(
        spark,
        f"{folder}/_totals",
        aggregated.schema,
        [*_DISTRICT_DAY_KEYS, "type_or_null"],
    )
    table = VersionedTable(
        spark,
        folder,
        indicators(totals.read(), _DISTRICT_DAY_KEYS).schema,
        _DISTRICT_DAY_KEYS,
    )

    def update_indicators(batch_df: DataFrame, _: int) -> None:
        changed_keys = totals.upsert(batch_df).select(*_DISTRICT_DAY_KEYS)
        daily_totals = totals.read().filter(
            col("day").isin(list_snapshot_days(changed_keys))
        )
        table.upsert(
            indicators(
                daily_totals.join(changed_keys, _DISTRICT_DAY_KEYS, "left_semi"),
                _DISTRICT_DAY_KEYS,
            )
        )

    return start(aggregated, folder, update_indicators, every, "update"), table


def run_stream_match_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ``building_features`` stream to ``parcel_features`` and return the final matches table."""
    buildings = stream_table(spark, data_dir, "building_features")
    parcels = read_table(spark, data_dir, "parcel_features")
    return await_final_table(
        *stream_match_buildings(buildings, parcels, new_work_folder(spark, "matches"))
    )


def run_stream_upsert_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ``prepared_records`` stream with ``stored_buildings`` and return each building with its source day."""
    prepared = stream_table(spark, data_dir, "prepared_records")
    stored = read_table(spark, data_dir, "stored_buildings")
    buildings = await_final_table(
        *stream_upsert_buildings(prepared, stored, new_work_folder(spark, "buildings"))
    )
    return buildings.drop("synced_at")


def run_stream_district_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``prepared_records`` and return the final indicator table."""
    prepared = stream_table(spark, data_dir, "prepared_records")
    return await_final_table(
        *stream_district_indicators(prepared, new_work_folder(spark, "indicators"))
    )
