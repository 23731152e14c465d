"""District borders, for mapping and for detecting parcels assigned to the wrong district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from groundplan.functions.relations import shared_stretches
from groundplan.functions.text import has_text
from groundplan.operators.grid import Grid
from groundplan.operators.layers import (
    CRS_JOIN_KEYS,
    deduplicate_shapes,
    select_georeferenced,
    with_shape_id,
)
from groundplan.operators.skew import join_key_aggregates
from groundplan.session import materialize
from groundplan.sources.tables import read_table

_DISTRICT_KEY = [*CRS_JOIN_KEYS, "district"]
_BORDER_KEY = [*CRS_JOIN_KEYS, "first_district", "second_district"]


def compute_district_adjacency(
    parcels: DataFrame, length_threshold: float = 0.01
) -> DataFrame:
    """Compute the shared ``border_length`` of each district pair and the number of bordering parcels on each side.

    Parcel edges match exactly (no snapping) and across datasets. A segment counts once, however many parcels share it.
    """
    district_parcels = select_georeferenced(
        parcels.filter(has_text("gemarkung")), "oid", col("gemarkung").alias("district")
    )
    pairs = Grid(CRS_JOIN_KEYS).boxes_meeting_each_other(
        materialize(deduplicate_shapes(district_parcels, _DISTRICT_KEY))
    )
    sides_sql = ", ".join(
        f"struct({side}_district AS district, {side}_shape AS shape)"
        for side in ("first", "second")
    )
    pairs = pairs.filter("first_district != second_district").withColumn(
        "sides", expr(f"sort_array(array({sides_sql}))")
    )
    district_columns = (
        col("sides.district")[index].alias(name)
        for index, name in enumerate(_BORDER_KEY[-2:])
    )
    segment_columns = inline(shared_stretches("first_geometry", "second_geometry"))
    segments = materialize(
        pairs.select(
            *CRS_JOIN_KEYS,
            *district_columns,
            col("sides.shape").alias("shapes"),
            segment_columns,
        )
    )

    preceding_window = f"PARTITION BY {', '.join(_BORDER_KEY)}, line ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    incremental_length = expr(
        f"greatest(stop - greatest(start, max(stop) OVER ({preceding_window})), 0D) * scale"
    )
    lengths = (
        segments.withColumn("added", incremental_length)
        .groupBy(*_BORDER_KEY)
        .agg(F.sum("added").alias("border_length"))
    )

    border_shapes = segments.selectExpr(
        *_BORDER_KEY, "posexplode(shapes) AS (side, shape)"
    ).distinct()
    shape_oids = (
        with_shape_id(district_parcels.filter("oid IS NOT NULL"), _DISTRICT_KEY)
        .select("shape", "oid")
        .distinct()
    )
    border_parcels = (
        join_key_aggregates(border_shapes, shape_oids, ["shape"])
        .select(*_BORDER_KEY, "side", "oid")
        .distinct()
    )
    parcel_counts = border_parcels.groupBy(*_BORDER_KEY).agg(
        expr("count_if(side = 0) AS n_first_parcels"),
        expr("count_if(side = 1) AS n_second_parcels"),
    )
    borders = lengths.filter(col("border_length") > length_threshold).join(
        parcel_counts, _BORDER_KEY, "left"
    )
    return borders.fillna(0, ["n_first_parcels", "n_second_parcels"])


def run_district_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district adjacency from ``survey_parcels``."""
    return compute_district_adjacency(read_table(spark, data_dir, "survey_parcels"))
