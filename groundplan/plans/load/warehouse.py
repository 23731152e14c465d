"""The load job: upsert prepared snapshots into the ``buildings`` and ``parcels`` tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr

from groundplan import storage
from groundplan.functions.text import utc_time
from groundplan.plans.load.entities import ENTITIES, Entity, read_stored
from groundplan.schemas import CURRENT_DAY, CURRENT_SYNC_TIME
from groundplan.session import new_work_folder, run_concurrently
from groundplan.sinks.prepared_store import PreparedStore, list_snapshot_days
from groundplan.sinks.versions import CHANGE, VERSION_COLUMN, VersionedTable, save_table
from groundplan.sources.tables import read_table

logger = logging.getLogger(__name__)

# Metrics recorded for each upsert, as SQL aggregates over the full outer join of incoming and existing rows.
_LOAD_METRICS = {
    "n_inserted": "count_if(identifier IS NOT NULL AND held IS NULL)",
    "n_updated": "count_if(n_rows IS NOT NULL AND held IS NOT NULL)",
    "n_rejected": "coalesce(sum(if(identifier IS NULL, n_rows, 0)), 0)",
    "n_rows": "count(identifier)",
    "total_area": "sum(if(identifier IS NULL, NULL, result.area))",
}
_LOG_SCHEMA = pa.schema(
    {
        "day": pa.string(),
        "entity": pa.string(),
        **dict.fromkeys(_LOAD_METRICS, pa.int64()),
        "total_area": pa.float64(),
    }
)


class Warehouse:
    """The entity tables in a folder, also exposed to SQL as ``<namespace>.buildings`` and ``<namespace>.parcels``.

    A table that does not exist yet is seeded from its entry in ``initial_rows``, if any, and otherwise starts empty.
    Loads after the first are incremental and write only the incoming rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_rows: Mapping[str, DataFrame] | None = None,
        namespace: str = "cadastre",
    ) -> None:
        self.spark = spark
        self.initial_rows = initial_rows or {}
        self.namespace = namespace
        self.folder = storage.qualify_path(spark, folder)

    def _table(self, entity: Entity) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{entity.table}", entity.schema, ["identifier"]
        )

    def read(self, entity: Entity) -> DataFrame:
        """Return a table's rows as of its last committed load."""
        table = self._table(entity)
        if not table.exists() and entity.table in self.initial_rows:
            return self.initial_rows[entity.table].select(*entity.schema.names)
        return table.read()

    def read_both(self) -> DataFrame:
        """Union both tables with an ``entity`` discriminator column, filling missing columns with null."""
        buildings, parcels = (
            self.read(entity).selectExpr(f"'{entity.name}' AS entity", "*")
            for entity in ENTITIES
        )
        combined = buildings.unionByName(parcels, allowMissingColumns=True)
        return combined.select(
            *(column for column in combined.columns if column != "synced_at"),
            "synced_at",
        )

    def loads(self, entity: Entity) -> list[dict]:
        """Return the metrics of a table's completed upserts, oldest first. Metrics are committed with the data."""
        log = self._table(entity).log
        return list(filter(None, map(log.note, log.versions())))

    def _stage_whole_table(
        self, entity: Entity, incoming: DataFrame
    ) -> tuple[str, dict]:
        values_sql = f"struct({', '.join(entity.schema.names[1:])})"
        merged = incoming.join(
            self.read(entity).selectExpr("identifier", f"{values_sql} AS held"),
            "identifier",
            "full",
        )
        merged = merged.selectExpr(
            "identifier",
            "n_rows",
            "held",
            f"if(n_rows IS NULL, held, {values_sql}) AS result",
        )
        observation = Observation()
        merged = merged.observe(
            observation, *(expr(sql).alias(name) for name, sql in _LOAD_METRICS.items())
        )
        version = self._table(entity).stage(
            merged.filter("identifier IS NOT NULL").select("identifier", "result.*")
        )
        return version, observation.get

    def _stage_change(self, entity: Entity, incoming: DataFrame) -> tuple[str, dict]:
        """Stage an incremental version. Only the keys and areas of existing rows are read, solely for metrics."""
        observation = Observation()
        table = self._table(entity)
        incoming = incoming.observe(
            observation,
            expr(_LOAD_METRICS["n_rejected"]).alias("n_rejected"),
            count("identifier").alias("n_keys"),
            expr("sum(if(identifier IS NULL, NULL, area)) AS area"),
        )
        version = table.stage(incoming.filter("identifier IS NOT NULL"), CHANGE)
        staged_keys = table.read_version(version).selectExpr(
            "identifier", "true AS is_updated"
        )
        existing = (
            table.read()
            .select("identifier", "area")
            .join(staged_keys, "identifier", "left")
        )
        totals = existing.selectExpr(
            "count(*)", "count(is_updated)", "sum(if(is_updated, NULL, area))"
        )
        n_existing, n_updated, unchanged_area = totals.first()
        areas = [
            area
            for area in (unchanged_area, observation.get["area"])
            if area is not None
        ]
        n_inserted = observation.get["n_keys"] - n_updated
        metrics = (
            n_inserted,
            n_updated,
            observation.get["n_rejected"],
            n_existing + n_inserted,
            sum(areas) if areas else None,
        )
        return version, dict(zip(_LOAD_METRICS, metrics))

    def upsert(
        self,
        entity: Entity,
        prepared: DataFrame,
        synced_at: Column,
        day: str | None = None,
    ) -> dict:
        """Insert new keys, overwrite all attributes of existing keys, and return the load metrics.

        Rows are never deleted. A ``day`` with no rows is not recorded as loaded.
        """
        table = self._table(entity)
        stage = self._stage_change if table.exists() else self._stage_whole_table
        version, metrics = stage(entity, entity.incoming(prepared, synced_at))
        has_rows = any(
            metrics[name] for name in ("n_inserted", "n_updated", "n_rejected")
        )
        log_entry = {"day": day if has_rows else None, "entity": entity.name, **metrics}
        table.log.commit(version, log_entry)
        table.fold_upserts()
        logger.info("Loaded %s", log_entry)
        return log_entry

    def register(self) -> None:
        """Create the namespace and its tables in the catalog if absent, and point them at the latest versions.

        ``<table>_versions`` is partitioned by version, and ``<table>`` is a view of its current rows.
        """
        sql = self.spark.sql
        sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace} LOCATION {{folder}}",
            folder=self.folder,
        )
        for entity in (entity for entity in ENTITIES if self._table(entity).exists()):
            log, name, columns = (
                self._table(entity).log,
                f"{self.namespace}.{entity.table}",
                entity.schema.names,
            )
            table_ddl = f"({entity.schema.toDDL()}) USING parquet PARTITIONED BY ({VERSION_COLUMN} string)"
            sql(
                f"CREATE TABLE IF NOT EXISTS {name}_versions {table_ddl} LOCATION {{folder}}",
                folder=log.folder,
            )
            base_versions, change_versions = log.live_versions()
            for version in base_versions + change_versions:
                partition_ddl = (
                    f"PARTITION ({VERSION_COLUMN} = '{version}') LOCATION {{rows}}"
                )
                sql(
                    f"ALTER TABLE {name}_versions ADD IF NOT EXISTS {partition_ddl}",
                    rows=log.location(version),
                )
            base_sql, changes_sql = (
                f"(SELECT * FROM {name}_versions WHERE {VERSION_COLUMN} IN ({', '.join(map(repr, versions))}))"
                for versions in (base_versions, change_versions)
            )
            view_sql = f"SELECT {', '.join(columns)} FROM {base_sql}"
            if change_versions:
                rank_sql = f"row_number() OVER (PARTITION BY identifier ORDER BY {VERSION_COLUMN} DESC) AS age"
                latest_sql = f"SELECT {', '.join(columns)} FROM (SELECT *, {rank_sql} FROM {changes_sql}) WHERE age = 1"
                view_sql += f" ANTI JOIN {changes_sql} USING (identifier) UNION ALL {latest_sql}"
            sql(f"CREATE OR REPLACE VIEW {name} AS {view_sql}")


def load_entities(
    prepared: PreparedStore | DataFrame,
    warehouse: Warehouse,
    day: str | None = None,
    files: Sequence[str] | None = None,
    synced_at: datetime | None = None,
) -> list[dict]:
    """Upsert one ``day`` of prepared rows, or specific ``files`` from their store, and return each table's metrics.

    Rows with a null key are rejected and counted. Written rows are stamped with ``synced_at``, which defaults to the
    current time. Each table is updated atomically, so an interrupted load is safe to rerun.
    """
    if (day is None) == (files is None):
        raise ValueError("Give either a day or a list of files.")
    if isinstance(prepared, PreparedStore):
        batch = prepared.read([day]) if files is None else prepared.read_files(files)
    elif files is None:
        batch = prepared.filter(col("day") == day)
    else:
        raise ValueError("Files can only be loaded from a PreparedStore.")
    sync_time = utc_time(synced_at)
    metrics = run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.upsert, entity, batch, sync_time, day)
            for entity in ENTITIES
        ),
    )
    warehouse.register()
    return metrics


def replay_snapshot_loads(
    prepared: DataFrame, warehouse: Warehouse, synced_at: datetime | None = None
) -> DataFrame:
    """Upsert, in order, every day after each table's last loaded day, then write and return the load log."""
    spark = warehouse.spark
    days = list_snapshot_days(prepared)
    sync_time = utc_time(synced_at)

    def load_pending_days(entity: Entity) -> None:
        last_loaded_day = max(
            (load["day"] or "" for load in warehouse.loads(entity)), default=""
        )
        for day in days:
            if day > last_loaded_day:
                warehouse.upsert(
                    entity, prepared.filter(col("day") == day), sync_time, day
                )

    run_concurrently(
        spark, *(partial(load_pending_days, entity) for entity in ENTITIES)
    )
    warehouse.register()
    loads = (load for entity in ENTITIES for load in warehouse.loads(entity))
    latest_loads = {
        (load["day"], load["entity"]): load for load in loads if load["day"]
    }
    load_log = spark.createDataFrame(
        pa.Table.from_pylist(list(latest_loads.values()), _LOG_SCHEMA)
    )
    return save_table(load_log.hint("rebalance"), f"{warehouse.folder}/load_log")


def run_load_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current day of ``prepared_records`` into the stored tables and return both updated tables."""
    warehouse = Warehouse(
        spark, new_work_folder(spark, "warehouse"), read_stored(spark, data_dir)
    )
    load_entities(
        read_table(spark, data_dir, "prepared_records"),
        warehouse,
        CURRENT_DAY,
        synced_at=CURRENT_SYNC_TIME,
    )
    return warehouse.read_both()


def run_replay_snapshot_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every day of ``prepared_records`` into the stored tables and return the load log."""
    warehouse = Warehouse(
        spark, new_work_folder(spark, "warehouse"), read_stored(spark, data_dir)
    )
    return replay_snapshot_loads(
        read_table(spark, data_dir, "prepared_records"), warehouse
    )
