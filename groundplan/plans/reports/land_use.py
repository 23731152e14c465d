"""Land use (building ``type``) by district. A null type is its own category, and rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from groundplan.operators.ordering import sort_keys, take_page
from groundplan.operators.skew import join_key_aggregates
from groundplan.sources.tables import read_table

_TOTALS = {
    "n_records": "count(*)",
    "total_building_area": "sum(building_area)",
    "total_parcel_area": "sum(parcel_area)",
}


def dominant_type_sql(area_column: str) -> str:
    """Return a SQL aggregate over per-type rows that yields the ``type`` with the largest area, and that area, as a struct.

    Null areas sort last, and ties are broken by ascending type, nulls last.
    """
    return f"min(struct({area_column} IS NULL, -{area_column}, type IS NULL, type, {area_column} AS area))"


def aggregate_by_type(prepared: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows and sum building and parcel areas, grouped by ``keys`` and type."""
    return prepared.groupBy(*keys, "type").agg(
        *(expr(agg_sql).alias(name) for name, agg_sql in _TOTALS.items())
    )


def indicators(totals: DataFrame, keys: Sequence[str], **extra_aggs: str) -> DataFrame:
    """Compute the dominant land use and the ratio of parcel to built area from :func:`aggregate_by_type` output.

    ``extra_aggs`` maps additional output column names to SQL aggregate expressions.
    """
    return (
        totals.groupBy(*keys)
        .agg(
            F.sum("n_records").alias("n_records"),
            expr(f"{dominant_type_sql('total_building_area')} AS leader"),
            expr(
                "try_divide(sum(total_parcel_area), sum(total_building_area)) AS area_ratio"
            ),
            *(expr(agg_sql).alias(name) for name, agg_sql in extra_aggs.items()),
        )
        .selectExpr(
            *keys,
            "n_records",
            "leader.type AS most_popular_land_type",
            "leader.area AS total_building_area",
            "area_ratio",
            *extra_aggs,
        )
    )


def dominant_land_use(
    prepared: DataFrame, num_results: int = 1000, page: int = 0
) -> DataFrame:
    """Return one page of districts with their dominant land use by footprint area, sorted by that area ascending."""
    dominant_types = indicators(aggregate_by_type(prepared, ["district"]), ["district"])
    dominant_types = dominant_types.select(
        "district", "most_popular_land_type", "total_building_area"
    )
    return take_page(
        dominant_types, ["total_building_area", "district"], num_results, page
    )


def compute_land_use_breakdown(prepared: DataFrame) -> DataFrame:
    """Compute built area per district and land use, sorted by district and then by area descending."""
    totals = aggregate_by_type(prepared, ["district"]).select(
        "district", "type", "total_building_area"
    )
    return totals.orderBy(*sort_keys(["district", "total_building_area DESC", "type"]))


def compute_land_use_shares(prepared: DataFrame) -> DataFrame:
    """Compute each land use's share and rank in its district, and its location quotient against the whole snapshot.

    A quotient above 1 means that the use is over-represented. Only rows with a positive area are included.
    """
    totals = aggregate_by_type(
        prepared.filter("building_area > 0"), ["day", "district"]
    )
    totals = totals.selectExpr(
        "day", "district", "type", "total_building_area", "array(type) AS type_or_null"
    )
    overall = totals.groupBy("day", "type_or_null").agg(
        F.sum("total_building_area").alias("area")
    )
    overall = overall.selectExpr(
        "day",
        "type_or_null",
        "area / sum(area) OVER (PARTITION BY day) AS overall_share",
    )
    rank_window = Window.partitionBy("day", "district").orderBy(
        *sort_keys(["total_building_area DESC", "type"])
    )
    ranked = totals.select(
        "*",
        expr(
            "total_building_area / sum(total_building_area) OVER (PARTITION BY day, district) AS share"
        ),
        row_number().over(rank_window).alias("rank"),
    )
    return join_key_aggregates(ranked, overall, ["day", "type_or_null"]).selectExpr(
        "day",
        "district",
        "type",
        "total_building_area",
        "share",
        "share / overall_share AS location_quotient",
        "rank",
    )


def build_district_report(prepared: DataFrame) -> DataFrame:
    """Report each district's record count, distinct building count, dominant land use and building potential."""
    grouping_sets = [["district", "type"], ["district", "building_identifier"]]
    # Per-building rows have null totals, so they affect neither the sums nor the dominant type.
    agg_exprs = (
        f"if(grouping(type) = 0, {agg_sql}, NULL) AS {name}"
        for name, agg_sql in _TOTALS.items()
    )
    grouped = prepared.groupingSets(
        grouping_sets, "district", "type", "building_identifier"
    ).agg(*map(expr, agg_exprs))
    report = indicators(grouped, ["district"], n_buildings="count(building_identifier)")
    return report.select(
        "district",
        "n_records",
        "n_buildings",
        "most_popular_land_type",
        "total_building_area",
        "area_ratio",
    )


def run_dominant_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of dominant land uses over all days of ``prepared_records``."""
    return dominant_land_use(read_table(spark, data_dir, "prepared_records"))


def run_land_use_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the land use breakdown over all days of ``prepared_records``."""
    return compute_land_use_breakdown(read_table(spark, data_dir, "prepared_records"))


def run_land_use_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute land use shares for each day of ``prepared_records``."""
    return compute_land_use_shares(read_table(spark, data_dir, "prepared_records"))


def run_district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district report over all days of ``prepared_records``."""
    return build_district_report(read_table(spark, data_dir, "prepared_records"))
