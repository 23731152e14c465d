"""Compute the area of a site outside a setback from its boundary and obstacles, using parallel scanlines.

The result is exact on each scanline: every edge blocks one interval, and a window over the sorted intervals finds the
gaps. Only the sum across scanlines is approximate. Scanlines run at an angle to the site's longest edge so that walls
do not fall between two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from groundplan.functions.geometry import edges_of
from groundplan.functions.relations import intersects
from groundplan.operators.grid import Grid
from groundplan.session import materialize_all, get_task_count

_SLANT = 0.55
# Number of scanlines across a site's mean width, and the bounds on their spacing in meters.
_LINES_PER_WIDTH = 32
_MIN_SPACING = 0.05
_MAX_SPACING = 2.0
_LINES_PER_BAND = 256
# A site longer than the equator is invalid data, so no scanlines are generated for it.
_VALID_EXTENT_PREDICATE = "hypot(xmax - xmin, ymax - ymin) < 4.1e7D"


def _with_frame(sites: DataFrame, setback: str) -> DataFrame:
    """Add each site's scanline ``frame``: origin, direction, spacing, and first and last line indices."""
    edge_length = "hypot(e.x1 - e.x0, e.y1 - e.y0)"
    mean_width = "try_divide(4 * area, perimeter)"
    longest_edge = f"array_max(transform(edges, e -> struct({edge_length}, atan2(e.y1 - e.y0, e.x1 - e.x0) AS angle)))"
    oriented_sites = sites.withColumn("edges", edges_of("geometry")).selectExpr(
        "*",
        f"aggregate(edges, 0D, (total, e) -> total + {edge_length}) AS perimeter",
        f"{longest_edge}.angle + {_SLANT} AS angle",
        f"greatest(least({mean_width} / {_LINES_PER_WIDTH}, {_MAX_SPACING}D), {_MIN_SPACING}D) AS spacing",
    )
    normal_offsets = (
        "transform(edges, e -> (e.y0 - ymin) * cos(angle) - (e.x0 - xmin) * sin(angle))"
    )
    frame = (
        "struct(xmin AS x, ymin AS y, cos(angle) AS cosine, sin(angle) AS sine, spacing,"
        f" ceil((array_min({normal_offsets}) + {setback}) / spacing) AS first_line,"
        f" floor((array_max({normal_offsets}) - {setback}) / spacing) AS last_line)"
    )
    return oriented_sites.selectExpr("*", f"{frame} AS frame").drop("angle", "spacing")


def _pair_edges_with_scanlines(outlines: DataFrame, setback: str) -> DataFrame:
    """Return one row per edge and nearby scanline, in coordinates ``u`` along the scanlines and ``v`` across them."""
    edges = outlines.selectExpr(
        "site", "is_obstacle", "frame.*", "inline(edges)"
    ).selectExpr(
        "*",
        *(f"(x{end} - x) * cosine + (y{end} - y) * sine AS u{end}" for end in "01"),
        *(f"(y{end} - y) * cosine - (x{end} - x) * sine AS v{end}" for end in "01"),
    )
    line_ranges = edges.selectExpr(
        "site",
        "is_obstacle",
        "spacing",
        "u0",
        "v0",
        "u1",
        "v1",
        f"greatest(first_line, ceil((least(v0, v1) - {setback}) / spacing)) AS low",
        f"least(last_line, floor((greatest(v0, v1) + {setback}) / spacing)) AS high",
    ).filter("low <= high")
    # Shuffle edges once per band to spread large sites across partitions, and only then explode them into scanlines.
    band_size = _LINES_PER_BAND
    bands = line_ranges.selectExpr(
        "*",
        f"explode(sequence(floor(low / {band_size}), floor(high / {band_size}))) AS band",
    )
    line_indices = f"sequence(greatest(low, band * {band_size}), least(high, band * {band_size} + {band_size - 1}))"
    partitioned_bands = bands.repartition(
        get_task_count(outlines.sparkSession), "site", "band"
    )
    return partitioned_bands.selectExpr(
        "*", f"explode({line_indices}) AS line"
    ).selectExpr("*", "line * spacing AS v")


def _compute_blocked_intervals(df: DataFrame, setback: str) -> DataFrame:
    """Compute each scanline's interval within the setback of each edge, and whether it enters or exits the shape."""
    # Each interval endpoint lies on a circle around one point of the edge, at fraction t0 or t1 of its length.
    tangent_offset = f"{setback} * try_divide((u1 - u0) * sign(v1 - v0), sqrt((u1 - u0) * (u1 - u0) + (v1 - v0) * (v1 - v0)))"

    def build_fraction_sql(sign: str) -> str:
        fraction = f"coalesce(try_divide(v - v0 {sign} {tangent_offset}, v1 - v0), {sign} sign(u1 - u0))"
        return f"least(greatest({fraction}, 0D), 1D)"

    def build_endpoint_sql(sign: str, fraction: str) -> str:
        delta_v = f"(v - v0 - {fraction} * (v1 - v0))"
        return f"u0 + {fraction} * (u1 - u0) {sign} sqrt(greatest({setback} * {setback} - {delta_v} * {delta_v}, 0D))"

    winding_delta = "int(v0 > v) - int(v1 > v)"
    return df.selectExpr(
        "*", f"{build_fraction_sql('-')} AS t0", f"{build_fraction_sql('+')} AS t1"
    ).selectExpr(
        "site",
        "band",
        "line",
        "spacing",
        f"{build_endpoint_sql('-', 't0')} AS start",
        f"{build_endpoint_sql('+', 't1')} AS stop",
        f"if(is_obstacle, 0, {winding_delta}) AS into_site",
        f"if(is_obstacle, {winding_delta}, 0) AS into_obstacle",
    )


def clear_area(
    sites: DataFrame, obstacles: DataFrame, grid: Grid, setback: float
) -> DataFrame:
    """Add ``clear_area``, each site's area at least ``setback`` from its boundary and obstacles, and drop the geometry.

    Sites with an invalid extent fall back to ``area - setback * perimeter``.
    """
    setback_sql = f"{float(setback)!r}D"
    sites, obstacles = materialize_all(_with_frame(sites, setback_sql), obstacles)
    # Obstacles outside a site can be ignored: every point of the site is closer to the site's own boundary.
    valid_sites = sites.filter(_VALID_EXTENT_PREDICATE)
    site_obstacles = grid.boxes_meeting(obstacles, valid_sites, ("obstacle", "site"))
    site_obstacles = site_obstacles.filter(
        intersects("obstacle_geometry", "site_geometry")
    )
    outlines = valid_sites.selectExpr(
        "feature_id AS site", "frame", "edges", "false AS is_obstacle"
    ).union(
        site_obstacles.select(
            "site_feature_id",
            "site_frame",
            edges_of("obstacle_geometry", keep_points=True),
            lit(True),
        )
    )
    intervals = _compute_blocked_intervals(
        _pair_edges_with_scanlines(outlines, setback_sql), setback_sql
    )
    # A leading hash key lets Spark's sort distinguish scanlines without comparing whole rows.
    line_window = "PARTITION BY line_hash, site, band, line ORDER BY start"
    over_preceding = (
        f"OVER ({line_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    gaps = intervals.withColumn("line_hash", xxhash64("site", "line")).selectExpr(
        "site",
        f"(start - max(stop) {over_preceding}) * spacing AS gap_area",
        f"sum(into_site) {over_preceding} > 0 AND sum(into_obstacle) {over_preceding} = 0 AS is_open",
    )
    clear_areas = (
        gaps.filter("is_open AND gap_area > 0")
        .groupBy("site")
        .sum("gap_area")
        .toDF("feature_id", "clear_area")
    )
    area_sql = f"if({_VALID_EXTENT_PREDICATE}, coalesce(clear_area, 0D), area - {setback_sql} * perimeter)"
    sites_with_area = sites.join(clear_areas, "feature_id", "left").withColumn(
        "clear_area", expr(area_sql)
    )
    return sites_with_area.drop("geometry", "edges", "frame", "perimeter").withColumn(
        "clear_area", expr("greatest(least(clear_area, area), 0D)")
    )
