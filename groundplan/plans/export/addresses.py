"""Export a register of individual addresses for looking up parcels by street and house number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct

from groundplan.operators.skew import join_key_aggregates
from groundplan.session import new_work_folder
from groundplan.sinks.versions import save_table
from groundplan.sources.tables import read_table

# Matches trailing digits with an optional letter suffix, preceded by a space or the start of the item.
_HOUSE_NUMBER_PATTERN = r"(?:\A| )([0-9]+(?: ?[A-Za-z])?)\z"
_ADDRESS_KEY = ["day", "municipal", "street", "house_number"]


def split_addresses(parcels: DataFrame) -> DataFrame:
    """Return the distinct addresses of each parcel with an ``oid``, and the ``n_parcels`` per address and day.

    The location text is a comma- or semicolon-separated list, such as ``Am Markt 1, 3 a; Deichweg``. A bare house
    number inherits the preceding street, if any. Missing address components are null and compared null-safely.
    """
    items_sql = r"array_remove(split(regexp_replace(trim(lagebeztxt), ' +', ' '), ' ?[;,] ?'), '')"
    exploded = parcels.filter("oid IS NOT NULL").selectExpr(
        "*", f"posexplode({items_sql}) AS (place, item)"
    )
    street_sql = f"nullif(regexp_replace(item, r'{_HOUSE_NUMBER_PATTERN}', ''), '')"
    addresses = exploded.selectExpr(
        "day",
        "gemeinde AS municipal",
        f"last({street_sql}, true) OVER (PARTITION BY feature_id ORDER BY place) AS street",
        f"nullif(upper(replace(regexp_extract(item, r'{_HOUSE_NUMBER_PATTERN}'), ' ')), '') AS house_number",
        "oid",
    )
    deduplicated = addresses.select(
        struct(*_ADDRESS_KEY).alias("address"), "oid"
    ).distinct()
    parcel_counts = deduplicated.groupBy("address").agg(count("*").alias("n_parcels"))
    return join_key_aggregates(deduplicated, parcel_counts, ["address"]).select(
        "address.*", "oid", "n_parcels"
    )


def export_address_register(parcels: DataFrame, folder: str) -> DataFrame:
    """Write the result of :func:`split_addresses` sorted by address, and return the saved table."""
    return save_table(split_addresses(parcels).orderBy(*_ADDRESS_KEY, "oid"), folder)


def run_address_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the addresses of ``parcel_features`` to a new folder."""
    return export_address_register(
        read_table(spark, data_dir, "parcel_features"),
        new_work_folder(spark, "addresses"),
    )
