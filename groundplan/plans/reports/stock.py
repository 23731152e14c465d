"""Building stock reports: exact rollups, sketch-based estimates, and ad hoc SQL queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    countDistinct,
    expr,
    hll_sketch_estimate,
    percentile_approx,
)

from groundplan.plans.load.entities import read_stored
from groundplan.schemas import PARCEL_SUFFIX
from groundplan.sources.tables import read_table

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%; quantile rank error is at most 0.1%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

STOCK_BY_MUNICIPALITY_SQL = f"""
SELECT p.municipal,
       b.type,
       count(*) AS n_buildings,
       count(DISTINCT p.identifier) AS n_parcels,
       sum(b.area) AS footprint_area,
       sum(b.area * b.num_floors) AS floor_area
FROM buildings b
LEFT JOIN parcels p ON p.identifier = b.on_parcel || '{PARCEL_SUFFIX}'
GROUP BY p.municipal, b.type
"""


def query_entities(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables``, such as ``buildings`` and ``parcels``, as temp views and run a SQL statement on them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def compute_municipal_rollup(prepared: DataFrame) -> DataFrame:
    """Roll up daily stock by district, municipality and overall. ``level`` distinguishes totals from null municipalities."""
    grouping_sets = [["day", "municipal", "district"], ["day", "municipal"], ["day"]]
    totals = prepared.groupingSets(grouping_sets, "day", "municipal", "district").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'district' WHEN 1 THEN 'municipal' ELSE 'all' END AS level"
        ),
        count("*").alias("n_records"),
        countDistinct("building_identifier").alias("n_buildings"),
        countDistinct("parcel_identifier").alias("n_parcels"),
        F.sum("building_area").alias("total_building_area"),
        avg("num_floors").alias("mean_floors"),
    )
    return totals.select(
        "day",
        "level",
        *(column for column in totals.columns if column not in ("day", "level")),
    )


def approx_entity_counts(prepared: DataFrame) -> DataFrame:
    """Estimate distinct buildings and parcels per district and overall, shuffling HLL sketches instead of identifiers."""
    keys = {"n_buildings": "building_identifier", "n_parcels": "parcel_identifier"}
    # Hash the identifiers first, because hll_sketch_agg skips empty strings.
    sketches = (
        expr(
            f"hll_sketch_agg(if({key} IS NULL, NULL, xxhash64({key})), {_SKETCH_BITS}) AS {name}"
        )
        for name, key in keys.items()
    )
    districts = prepared.groupBy("district").agg(
        count("*").alias("n_records"), *sketches
    )
    merged_sketches = (f"hll_union_agg({name})" for name in keys)
    return (
        districts.selectExpr("'district' AS level", "*")
        .union(
            districts.selectExpr(
                "'all'", "NULL", "coalesce(sum(n_records), 0)", *merged_sketches
            )
        )
        .withColumns({name: hll_sketch_estimate(name) for name in keys})
    )


def approx_footprint_quantiles(prepared: DataFrame) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of footprint area for each day and land use."""
    quantiles = percentile_approx(
        "building_area", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        prepared.filter("building_area IS NOT NULL")
        .groupBy("day", "type")
        .agg(count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .selectExpr(
            "day",
            "type",
            "n_rows",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )


def run_adhoc_entity_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored tables with SQL for building stock and floor area per municipality and land use."""
    return query_entities(
        spark, STOCK_BY_MUNICIPALITY_SQL, read_stored(spark, data_dir)
    )


def run_municipal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ``prepared_records``."""
    return compute_municipal_rollup(read_table(spark, data_dir, "prepared_records"))


def run_approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct building and parcel counts over all days of ``prepared_records``."""
    return approx_entity_counts(read_table(spark, data_dir, "prepared_records"))


def run_approx_footprint_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the footprint area quantiles of ``prepared_records``."""
    return approx_footprint_quantiles(read_table(spark, data_dir, "prepared_records"))
