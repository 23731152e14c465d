"""Track building changes. Each building is deduplicated to one row per day, using the same rule as the load job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, countDistinct, expr

from groundplan.operators.skew import join_key_aggregates
from groundplan.plans.load.entities import BUILDING
from groundplan.schemas import CURRENT_DAY, PREVIOUS_DAY
from groundplan.session import new_work_folder
from groundplan.sinks.prepared_store import validate_day
from groundplan.sinks.versions import save_table
from groundplan.sources.tables import read_table

_TRACKED_COLUMNS = list(BUILDING.attributes.values())
# Applied after deduplicating to one row per building and day, so partition size is bounded by the snapshot count.
_HISTORY_WINDOW = "OVER (PARTITION BY building_identifier ORDER BY day)"


def _deduplicate_daily_buildings(prepared: DataFrame) -> DataFrame:
    grouped = prepared.filter("building_identifier IS NOT NULL").groupBy(
        "building_identifier", "day"
    )
    return grouped.agg(BUILDING.winner().alias("winner")).select(
        "building_identifier", "day", "winner.*"
    )


def diff_snapshots(
    prepared: DataFrame, old_day: str = PREVIOUS_DAY, new_day: str = CURRENT_DAY
) -> DataFrame:
    """Return the buildings added, removed or changed between two snapshots, for districts present in both."""
    is_old_day, is_new_day = (
        f"day = '{validate_day(day)}'" for day in (old_day, new_day)
    )
    snapshots = prepared.filter(f"{is_old_day} OR {is_new_day}")
    district_coverage = snapshots.groupBy("district").agg(
        expr(f"bool_or({is_old_day}) AND bool_or({is_new_day}) AS twice")
    )
    changed_columns_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in _TRACKED_COLUMNS
    )
    return (
        join_key_aggregates(
            snapshots.filter("building_identifier IS NOT NULL"),
            district_coverage.filter("twice"),
            ["district"],
        )
        .groupBy("building_identifier")
        .agg(
            BUILDING.winner(where=is_old_day).alias("old"),
            BUILDING.winner(where=is_new_day).alias("new"),
        )
        .selectExpr(
            "building_identifier",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "coalesce(new.district, old.district) AS district",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
            "old.building_area AS old_area",
            "new.building_area AS new_area",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def build_building_history(prepared: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each building. Absence from a snapshot does not close a version."""
    attributes_sql = f"struct({', '.join(_TRACKED_COLUMNS)})"
    return (
        _deduplicate_daily_buildings(prepared)
        .selectExpr(
            "building_identifier",
            "day",
            *_TRACKED_COLUMNS,
            f"NOT {attributes_sql} <=> lag({attributes_sql}) {_HISTORY_WINDOW} AS starts_version",
            f"lag(day) {_HISTORY_WINDOW} AS day_before",
            "max(day) OVER (PARTITION BY building_identifier) AS final_day",
        )
        .filter("starts_version")
        .selectExpr(
            "building_identifier",
            f"row_number() {_HISTORY_WINDOW} AS version",
            "day AS valid_from",
            f"coalesce(lead(day_before) {_HISTORY_WINDOW}, final_day) AS last_seen",
            f"lead(day) {_HISTORY_WINDOW} AS valid_to",
            *_TRACKED_COLUMNS,
        )
    )


def count_land_use_transitions(prepared: DataFrame) -> DataFrame:
    """Count the buildings whose type changed since they were last seen, by day, old type and new type."""
    return (
        _deduplicate_daily_buildings(prepared)
        .selectExpr(
            "*",
            f"lag(day) {_HISTORY_WINDOW} AS day_before",
            f"lag(type) {_HISTORY_WINDOW} AS from_type",
        )
        .filter("day_before IS NOT NULL AND NOT from_type <=> type")
        .groupBy("day", "from_type", col("type").alias("to_type"))
        .agg(
            count("*").alias("n_buildings"),
            expr("sum(coalesce(building_area, 0)) AS building_area"),
            countDistinct("district").alias("n_districts"),
        )
    )


def find_delivery_gaps(prepared: DataFrame) -> DataFrame:
    """Find the days on which a building is missing from its district's delivery but reappears later.

    Such a gap is a source data error, which :func:`diff_snapshots` reports as a removal followed by an addition.
    """
    delivery_days = prepared.groupBy("district").agg(
        collect_set("day").alias("delivered")
    )
    intervals = _deduplicate_daily_buildings(prepared).selectExpr(
        "building_identifier",
        "district",
        "day AS last_seen",
        f"lead(day) {_HISTORY_WINDOW} AS back_on",
    )
    missing_days_sql = "explode(filter(delivered, day -> last_seen < day AND day < back_on)) AS missing_on"
    return join_key_aggregates(
        intervals.filter("back_on IS NOT NULL"), delivery_days, ["district"]
    ).selectExpr(*intervals.columns, missing_days_sql)


def compute_district_growth(prepared: DataFrame) -> DataFrame:
    """Compute distinct buildings and built area per district and day, and the change since its previous delivery."""
    district_window = "OVER (PARTITION BY district ORDER BY day)"
    return (
        prepared.filter("building_identifier IS NOT NULL")
        .groupBy("district", "day", "building_identifier")
        .agg(expr("coalesce(max(building_area), 0) AS area"))
        .groupBy("district", "day")
        .agg(count("*").alias("n_buildings"), F.sum("area").alias("built_area"))
        .selectExpr(
            "*",
            f"lag(day) {district_window} AS previous_day",
            f"n_buildings - lag(n_buildings) {district_window} AS building_change",
            f"built_area - lag(built_area) {district_window} AS area_change",
            f"try_divide(built_area - lag(built_area) {district_window}, lag(built_area) {district_window}) AS growth_rate",
        )
    )


def run_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the previous and current snapshots of ``prepared_records``."""
    return diff_snapshots(read_table(spark, data_dir, "prepared_records"))


def run_building_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table for ``prepared_records`` to a new folder, and return it."""
    history = build_building_history(read_table(spark, data_dir, "prepared_records"))
    return save_table(history, new_work_folder(spark, "history"))


def run_land_use_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the land use transitions in ``prepared_records``."""
    return count_land_use_transitions(read_table(spark, data_dir, "prepared_records"))


def run_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the delivery gaps in ``prepared_records``."""
    return find_delivery_gaps(read_table(spark, data_dir, "prepared_records"))


def run_district_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district growth from ``prepared_records``."""
    return compute_district_growth(read_table(spark, data_dir, "prepared_records"))
