"""Building potential and parcel utilisation reports, computed from the prepared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from groundplan.operators.ordering import sort_keys, take_page, with_rank
from groundplan.schemas import CURRENT_DAY
from groundplan.sources.tables import read_table

_HAS_BOTH_IDENTIFIERS = (
    "building_identifier IS NOT NULL AND parcel_identifier IS NOT NULL"
)


def building_potential(prepared: DataFrame, top: int = 10) -> DataFrame:
    """Return the top districts by ratio of parcel to built area, in descending order.

    Rows are not deduplicated, so a parcel's area counts once per building; :func:`rank_deduplicated_potential` avoids that.
    """
    ratios = prepared.groupBy("district").agg(
        expr("try_divide(sum(parcel_area), sum(building_area)) AS area_ratio")
    )
    return take_page(ratios, ["area_ratio DESC", "district"], top, page=0)


def rank_deduplicated_potential(prepared: DataFrame) -> DataFrame:
    """Rank each day's districts by ratio of parcel to built area, after deduplicating parcels and buildings."""
    stack_args = "true, parcel_identifier, parcel_area, false, building_identifier, building_area"
    totals = (
        prepared.filter(_HAS_BOTH_IDENTIFIERS)
        .selectExpr(
            "day",
            "district",
            f"stack(2, {stack_args}) AS (is_parcel, identifier, area)",
        )
        .groupBy("day", "district", "is_parcel", "identifier")
        .agg(F.max("area").alias("area"))
        .groupBy("day", "district")
        .agg(
            expr("sum(area) FILTER (WHERE is_parcel) AS total_parcel_area"),
            expr("sum(area) FILTER (WHERE NOT is_parcel) AS total_building_area"),
        )
        .selectExpr(
            "*", "try_divide(total_parcel_area, total_building_area) AS area_ratio"
        )
    )
    return with_rank(totals, ["day"], ["area_ratio DESC", "district"])


def compute_parcel_utilisation(prepared: DataFrame) -> DataFrame:
    """Compute site coverage and floor area ratio per day for each parcel with buildings.

    Buildings are deduplicated by taking their maximum area and floor count; a floor count that is null or below 1 becomes 1.
    """
    parcel_aggs = [
        F.min("district").alias("district"),
        F.max("parcel_area").alias("parcel_area"),
    ]
    return (
        prepared.filter(_HAS_BOTH_IDENTIFIERS)
        .groupBy("day", "parcel_identifier", "building_identifier")
        .agg(
            *parcel_aggs,
            expr("coalesce(max(building_area), 0) AS area"),
            expr("greatest(max(num_floors), 1) AS floors"),
        )
        .groupBy("day", "parcel_identifier")
        .agg(
            *parcel_aggs,
            count("*").alias("n_buildings"),
            F.sum("area").alias("built_area"),
            expr("sum(area * floors) AS floor_area"),
        )
        .selectExpr(
            "*",
            "if(parcel_area > 0, built_area / parcel_area, NULL) AS coverage",
            "if(parcel_area > 0, floor_area / parcel_area, NULL) AS floor_area_ratio",
        )
    )


def rank_infill_candidates(
    prepared: DataFrame, day: str = CURRENT_DAY, top: int = 10
) -> DataFrame:
    """Return each district's top built parcels by free area, ranked from 1."""
    parcels = compute_parcel_utilisation(prepared.filter(col("day") == day))
    rank_window = Window.partitionBy("district").orderBy(
        *sort_keys(["free_area DESC", "parcel_identifier"])
    )
    return (
        parcels.selectExpr("*", "parcel_area - built_area AS free_area")
        .filter("free_area > 0")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top)
        .select(
            "district",
            "rank",
            "parcel_identifier",
            "parcel_area",
            "built_area",
            "free_area",
        )
    )


def run_building_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten districts by building potential over all days of ``prepared_records``."""
    return building_potential(read_table(spark, data_dir, "prepared_records"))


def run_potential_parcels_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by deduplicated building potential for each day of ``prepared_records``."""
    return rank_deduplicated_potential(read_table(spark, data_dir, "prepared_records"))


def run_parcel_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the utilisation of the parcels in ``prepared_records``."""
    return compute_parcel_utilisation(read_table(spark, data_dir, "prepared_records"))


def run_infill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten infill candidates per district for the current day of ``prepared_records``."""
    return rank_infill_candidates(read_table(spark, data_dir, "prepared_records"))
