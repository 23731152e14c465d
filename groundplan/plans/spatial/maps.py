"""Map layers: district boundaries, simplified parcels, viewport queries and building density tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, when

from groundplan.functions.arrow import expand_struct
from groundplan.functions.geometry import (
    BBOX_COLUMNS,
    empty_multipolygon,
    extent,
    rectangle,
)
from groundplan.functions.relations import intersects
from groundplan.functions.simplify import simplified
from groundplan.functions.text import has_text
from groundplan.functions.tiles import WEB_MERCATOR_LIMIT
from groundplan.operators.grid import Grid
from groundplan.operators.layers import (
    DATASET_JOIN_KEYS,
    deduplicate_shapes,
    select_georeferenced,
    with_centre,
)
from groundplan.operators.overlay import dissolve
from groundplan.plans.reports.land_use import dominant_type_sql
from groundplan.session import materialize
from groundplan.sinks.versions import save_table
from groundplan.sources.tables import read_table

# Default map viewport as (west, south, east, north).
DEFAULT_MAP_WINDOW = (7.58, 47.46, 7.618, 47.485)
_STRIP_DEGREES = 0.05


def dissolve_districts(parcels: DataFrame) -> DataFrame:
    """Dissolve each dataset's parcels into district polygons. Overlaps count once and internal edges are removed."""
    group_keys = [*DATASET_JOIN_KEYS, "district"]
    district_parcels = select_georeferenced(
        parcels.filter(has_text("gemarkung")), col("gemarkung").alias("district")
    )
    shapes = materialize(deduplicate_shapes(district_parcels, group_keys).drop("shape"))
    districts = shapes.groupBy(*group_keys).agg(F.sum("n_copies").alias("n_parcels"))
    return (
        districts.join(dissolve(shapes, Grid(group_keys)), group_keys, "left")
        .select(
            *group_keys,
            "n_parcels",
            coalesce("geometry", empty_multipolygon()).alias("geometry"),
            "area",
            "perimeter",
        )
        .fillna(0.0, ["area", "perimeter"])
    )


def simplify_parcel_outlines(parcels: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Simplify each usable parcel geometry so that every removed vertex is within ``tolerance`` of the result."""
    simplified_parcels = parcels.select(
        "feature_id", expand_struct(simplified("geometry", tolerance=tolerance))
    )
    return simplified_parcels.filter("geometry IS NOT NULL")


def _with_bounding_box(buildings: DataFrame) -> DataFrame:
    """Add bounding box columns and drop buildings without a footprint. No-op if the columns already exist."""
    if set(BBOX_COLUMNS) <= set(buildings.columns):
        return buildings
    return buildings.select(
        "*", expand_struct(extent("geometry").dropFields("area"))
    ).filter("xmin IS NOT NULL")


def save_spatially_clustered(buildings: DataFrame, folder: str) -> DataFrame:
    """Write stored buildings with bounding boxes, spatially sorted so that window queries can skip files."""
    buildings_with_bbox = _with_bounding_box(buildings)
    return save_table(
        buildings_with_bbox.orderBy(
            floor(col("ymin") / _STRIP_DEGREES), "xmin", "identifier"
        ),
        folder,
    )


def find_buildings_in_window(
    buildings: DataFrame, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Return the stored buildings whose footprint intersects the window, flagging those fully inside it."""
    if not (west < east and south < north):
        raise ValueError("A window needs west < east and south < north.")
    xmin, ymin, xmax, ymax = map(col, BBOX_COLUMNS)
    candidates = _with_bounding_box(buildings).filter(
        (xmin <= east) & (xmax >= west) & (ymin <= north) & (ymax >= south)
    )
    fully_inside = (xmin >= west) & (xmax <= east) & (ymin >= south) & (ymax <= north)
    # Run the exact intersection test only on the few footprints that may cross the window boundary.
    geometry_to_test = when(~fully_inside, col("geometry"))
    return candidates.filter(
        fully_inside | intersects(geometry_to_test, rectangle(west, south, east, north))
    ).select(
        "identifier", "type", "area", "geometry", fully_inside.alias("fully_inside")
    )


def aggregate_built_area_by_tile(
    buildings: DataFrame, min_zoom: int = 8, max_zoom: int = 16
) -> DataFrame:
    """Compute building count, built area and dominant land use per Web Mercator tile, rolled up from ``max_zoom``."""
    centres = with_centre(_with_bounding_box(buildings)).selectExpr(
        "x", "y", "type", "coalesce(area, 0D) AS built_area"
    )
    tiles_per_axis = 2**max_zoom
    max_zoom_tiles = (
        centres.filter(f"abs(y) <= {WEB_MERCATOR_LIMIT}D")
        .groupBy(
            expr(
                f"pmod(floor((x + 180) / 360 * {tiles_per_axis}), {tiles_per_axis}) AS x"
            ),
            expr(
                f"floor((1 - asinh(tan(radians(y))) / pi()) / 2 * {tiles_per_axis}) AS y"
            ),
            "type",
        )
        .agg(count("*").alias("n_buildings"), F.sum("built_area").alias("built_area"))
    )
    tile_keys = ["zoom", "tile_x", "tile_y"]
    sum_exprs = [F.sum(name).alias(name) for name in ("n_buildings", "built_area")]
    return (
        max_zoom_tiles.selectExpr(
            "*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom"
        )
        .selectExpr(
            "*",
            *(
                f"int(shiftright({axis}, {max_zoom} - zoom)) AS tile_{axis}"
                for axis in "xy"
            ),
        )
        .groupBy(*tile_keys, "type")
        .agg(*sum_exprs)
        .groupBy(*tile_keys)
        .agg(*sum_exprs, expr(f"{dominant_type_sql('built_area')}.type AS main_type"))
    )


def run_dissolve_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve ``parcel_features`` into district polygons."""
    return dissolve_districts(read_table(spark, data_dir, "parcel_features"))


def run_simplify_parcel_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify ``parcel_features`` with a 0.5 m tolerance."""
    return simplify_parcel_outlines(read_table(spark, data_dir, "parcel_features"))


def run_buildings_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ``stored_buildings`` in the default map viewport."""
    return find_buildings_in_window(
        read_table(spark, data_dir, "stored_buildings"), *DEFAULT_MAP_WINDOW
    )


def run_built_area_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``stored_buildings`` into tiles at zoom levels 8 to 16."""
    return aggregate_built_area_by_tile(read_table(spark, data_dir, "stored_buildings"))
