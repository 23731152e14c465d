"""Track parcel splits and merges. The registry assigns new identifiers, so lineage is derived from spatial overlap."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, sort_array

from groundplan.operators.grid import Grid
from groundplan.operators.layers import as_layer, select_georeferenced
from groundplan.operators.ordering import keep_max_per_key
from groundplan.operators.skew import join_key_aggregates
from groundplan.operators.spatial_join import join_overlapping
from groundplan.session import materialize, materialize_counting
from groundplan.sources.tables import read_table


def _find_new_and_retired_parcels(parcels: DataFrame) -> DataFrame:
    """Return the geometry of each parcel added (``is_new``) or retired in a dataset's ``later_day`` snapshot."""
    delivery_days = parcels.groupBy("dataset").agg(
        sort_array(collect_set("day")).alias("calendar")
    )
    parcel_days = (
        parcels.filter("oid IS NOT NULL")
        .groupBy("oid", "dataset")
        .agg(collect_set("day").alias("days"))
    )
    changes = (
        join_key_aggregates(parcel_days, delivery_days, ["dataset"])
        .selectExpr(
            "*", "posexplode(slice(calendar, 2, size(calendar))) AS (step, later_day)"
        )
        .selectExpr("*", "array_contains(days, later_day) AS is_new")
        .filter("is_new != array_contains(days, calendar[step])")
        .selectExpr(
            "oid",
            "dataset",
            "later_day",
            "is_new",
            "if(is_new, later_day, calendar[step]) AS day",
        )
    )
    changed_parcels = as_layer(
        join_key_aggregates(
            select_georeferenced(parcels, "oid"), changes, ["oid", "dataset", "day"]
        )
    )
    return keep_max_per_key(
        changed_parcels, ["oid", "dataset", "later_day"], ["feature_id"]
    )


def _links(parcels: DataFrame, overlap_threshold: float) -> DataFrame:
    changed_parcels = materialize(_find_new_and_retired_parcels(parcels))
    grid = Grid(["dataset", "later_day", "srid"])
    pairs = join_overlapping(
        changed_parcels.filter("is_new"),
        changed_parcels.filter("NOT is_new"),
        grid,
        overlap_threshold,
        ("new", "old"),
    )
    return pairs.selectExpr(
        "dataset", "later_day AS day", "old_oid", "new_oid", "overlap_area"
    )


def build_parcel_lineage(
    parcels: DataFrame, overlap_threshold: float = 1.0
) -> DataFrame:
    """Link each retired parcel to the new parcels that overlap it in the dataset's next delivery.

    A link's ``kind`` is split, merge, reshaped (both at once) or renumbered (neither).
    """
    links = flagged_links = materialize(_links(parcels, overlap_threshold))
    for side in ("old", "new"):
        join_keys = ["dataset", "day", f"{side}_oid"]
        flagged_links = join_key_aggregates(
            flagged_links,
            links.groupBy(*join_keys).agg(expr(f"count(*) > 1 AS {side}_has_several")),
            join_keys,
        )
    kind_sql = """CASE WHEN old_has_several AND new_has_several THEN 'reshaped' WHEN old_has_several THEN 'split'
        WHEN new_has_several THEN 'merge' ELSE 'renumbered' END"""
    return flagged_links.selectExpr(*links.columns, f"{kind_sql} AS kind")


def trace_parcel_ancestry(
    parcels: DataFrame, overlap_threshold: float = 1.0
) -> DataFrame:
    """Return every (parcel, ancestor) pair, with the shortest path length between them as ``generations``.

    Uses breadth-first search: each iteration expands only the previous frontier, until no new pairs are found.
    """
    pair_keys = ["dataset", "oid", "ancestor_oid"]
    links = (
        _links(parcels, overlap_threshold)
        .selectExpr("dataset", "new_oid AS oid", "old_oid AS ancestor_oid")
        .distinct()
    )
    parents, n_new_pairs = materialize_counting(links.withColumn("generations", lit(1)))
    parent_edges = parents.selectExpr(
        "dataset", "oid AS ancestor_oid", "ancestor_oid AS older_oid"
    )
    levels = [parents]
    while n_new_pairs:
        candidates = (
            levels[-1]
            .join(parent_edges, ["dataset", "ancestor_oid"])
            .filter("oid != older_oid")
            .selectExpr(
                "dataset",
                "oid",
                "older_oid AS ancestor_oid",
                "generations + 1 AS generations",
            )
            .distinct()
        )
        frontier, n_new_pairs = materialize_counting(
            candidates.join(reduce(DataFrame.union, levels), pair_keys, "left_anti")
        )
        levels.append(frontier)
    return reduce(DataFrame.union, levels)


def run_parcel_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parcel lineage for ``parcel_features``."""
    return build_parcel_lineage(read_table(spark, data_dir, "parcel_features"))


def run_parcel_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the ancestry of the parcels in ``parcel_features``."""
    return trace_parcel_ancestry(read_table(spark, data_dir, "parcel_features"))
