"""Paginated listing of distinct building and parcel records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from groundplan.functions.geometry import as_text
from groundplan.operators.ordering import TOP_K_LIMIT, page_bounds, take_page
from groundplan.sources.tables import read_table

# Output columns of the listing. ``on_parcel`` is renamed to ``n_parcel``.
LISTING_COLUMNS = (
    "building_identifier",
    "geometry",
    "building_area",
    "num_floors",
    "n_parcel",
    "type",
    "building_date",
    "parcel_identifier",
    "location_text",
    "parcel_area",
    "cadastral_identifier",
    "municipal",
    "district",
)
_LEADING_SORT_COLUMNS = ("district", "building_identifier", "parcel_identifier")
# Sort by every column so that the order is deterministic and pages never overlap.
LISTING_ORDER = (
    *_LEADING_SORT_COLUMNS,
    *(
        name
        for name in LISTING_COLUMNS
        if name not in (*_LEADING_SORT_COLUMNS, "geometry")
    ),
    "geometry",
)


def get_distinct_records(prepared: DataFrame) -> DataFrame:
    """Return the listing rows deduplicated across all days, unsorted and with geometry still as WKB."""
    return (
        prepared.withColumnRenamed("on_parcel", "n_parcel")
        .select(*LISTING_COLUMNS)
        .distinct()
    )


def list_records(
    prepared: DataFrame, num_results: int = 100, page: int = 0
) -> DataFrame:
    """Return one page of the listing, ordered by district, with geometry as WKT. ``page`` is zero-based."""
    _, end_offset = page_bounds(num_results, page)
    if end_offset <= TOP_K_LIMIT:
        # Each district has a record, so the page is within the first ``end_offset`` districts; avoid shuffling the rest.
        first_districts = (
            prepared.select("district")
            .dropna()
            .distinct()
            .orderBy("district")
            .limit(end_offset)
        )
        max_district = first_districts.agg(F.max("district")).first()[0] or ""
        prepared = prepared.filter(
            (col("district") <= max_district) | isnull("district")
        )
    page_rows = take_page(
        get_distinct_records(prepared), LISTING_ORDER, num_results, page
    )
    return page_rows.withColumn("geometry", as_text("geometry"))


def run_list_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of ``prepared_records``."""
    return list_records(read_table(spark, data_dir, "prepared_records"))
