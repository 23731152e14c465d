"""Build coordinate reference system (CRS) struct columns from ``.prj`` text or the CRS lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

GEOGRAPHIC = "geographic"
TRANSVERSE_MERCATOR = "transverse_mercator"

# Patterns for the projection names that WKT writers use for each supported method.
_PROJECTION_METHODS = {
    "transverse_mercator|gauss_krue?ger": TRANSVERSE_MERCATOR,
    "lambert_conformal_conic(_[12]sp)?": "lambert_conformal_conic",
    "albers(_conic_equal_area)?": "albers",
    "lambert_azimuthal_equal_area": "lambert_azimuthal",
    "mercator_auxiliary_sphere|popular_visualisation_pseudo_mercator": "web_mercator",
    "mercator(_[12]sp)?": "mercator",
}
SUPPORTED_METHODS = (GEOGRAPHIC, *_PROJECTION_METHODS.values())

# Published datum shifts to WGS 84 (metres, arc seconds, parts per million), used when the .prj specifies none.
_DATUM_SHIFTS = {
    "deutsches_hauptdreiecksnetz": "598.1,73.7,418.2,0.202,0.045,-2.455,6.7",
    "european_(datum_)?1950": "-87,-98,-121",
    "mgi|militar_geographische_institute?": "577.326,90.129,463.919,5.137,1.474,5.297,2.4232",
    "ntf.*|nouvelle_triangulation_francaise.*": "-168,-60,320",
    "osgb_1936": "446.448,-125.157,542.06,0.15,0.247,0.842,-20.489",
    "pulkovo_1942(_adj_1983|_83)": "24,-123,-94,0.02,-0.25,-0.13,1.1",
}
# Datums that agree with WGS 84 to within one or two metres.
_MODERN_DATUMS = (
    "wgs_?(19)?84|world_geodetic_system_1984|etrs_?(19)?89|european_terrestrial_reference_system_1989"
    "|north_american_(datum_)?1983|rgf_1993|reseau_geodesique_francais_1993.*|sweref99|gda_?(1994|2020)"
)

_NUMBER_PATTERN = r"[-+]?[0-9]+\.?[0-9]*(?:e[-+]?[0-9]+)?"
_NAME_PATTERN = r'\["[^"]*",'
# Lowercase the ``prj`` column, strip whitespace around punctuation and replace other whitespace with underscores.
_NORMALIZED_PRJ_SQL = (
    r"regexp_replace(regexp_replace(lower(prj), r'\s*([\[\],])\s*', '$1'), r'\s+', '_')"
)
_TOWGS84_SQL = rf"regexp_extract({_NORMALIZED_PRJ_SQL}, r'towgs84\[((?:{_NUMBER_PATTERN},){{2,6}}{_NUMBER_PATTERN})\]')"


def _build_case_branches(expr: str, template: str, cases: dict[str, str]) -> str:
    """Build SQL ``WHEN`` clauses that match ``expr`` against each pattern in ``cases``, formatted into ``template``."""
    branches = (
        f"WHEN {expr} RLIKE r'{template.format(pattern)}' THEN '{value}'"
        for pattern, value in cases.items()
    )
    return " ".join(branches)


def _build_crs_struct(**fields: str) -> str:
    fields_sql = ", ".join(f"{value} AS {name}" for name, value in fields.items())
    return f"struct({fields_sql}, string(NULL) AS to_wgs84)"


def system_name() -> Column:
    """Extract the CRS name from the WKT in ``prj``."""
    return regexp_extract("prj", '"([^"]*)"', 1)


def extract_towgs84() -> Column:
    """Extract the comma-separated ``TOWGS84`` parameters from ``prj``, or an empty string if there are none."""
    return F.expr(_TOWGS84_SQL)


def resolve_datum_shift() -> Column:
    """Return the comma-separated shift from the datum in ``prj`` to WGS 84: empty if not needed, null if unknown."""
    towgs84 = _TOWGS84_SQL
    fallbacks = _build_case_branches(
        _NORMALIZED_PRJ_SQL,
        r'datum\["(?:d_)?(?:{})"',
        _DATUM_SHIFTS | {_MODERN_DATUMS: ""},
    )
    return F.expr(
        f"CASE WHEN {towgs84} RLIKE '[1-9]' THEN {towgs84} WHEN {towgs84} != '' THEN '' {fallbacks} END"
    )


def with_parsed_crs(layers_df: DataFrame) -> DataFrame:
    """Parse the WKT in ``prj`` into a ``system`` column, without a datum shift; null if the CRS is unsupported."""

    def number_sql(prefix: str, default: str = "NULL") -> str:
        return f"coalesce(try_cast(nullif(regexp_extract(_wkt, r'{prefix}({_NUMBER_PATTERN})'), '') AS DOUBLE), {default})"

    def parameter_sql(names: str, default: str = "NULL") -> str:
        return number_sql(rf'parameter\["(?:{names})",', default)

    is_projected = "contains(_wkt, 'projcs[')"
    method_sql = rf"""CASE WHEN NOT {is_projected} AND contains(_wkt, 'geogcs[') THEN '{GEOGRAPHIC}'
        WHEN _wkt RLIKE r'projcs\["[^"]*pseudo.mercator' THEN 'web_mercator'
        {_build_case_branches("_wkt", r'projection\["(?:{})"', _PROJECTION_METHODS)} END"""
    parsed_fields = {
        "method": method_sql,
        "semi_major": number_sql(f"spheroid{_NAME_PATTERN}"),
        "inverse_flattening": number_sql(f"spheroid{_NAME_PATTERN}[^,]*,"),
        "degrees": f"round(degrees({number_sql(f'unit{_NAME_PATTERN}', 'radians(1)')}), 12)",
        "metres": number_sql(f"unit{_NAME_PATTERN}.*unit{_NAME_PATTERN}", "1"),
        "prime_meridian": number_sql(f"primem{_NAME_PATTERN}", "0"),
        "longitude": parameter_sql("central_meridian|longitude_of_center", "0"),
        "latitude": parameter_sql("latitude_of_origin|latitude_of_center", "0"),
        "parallel_1": parameter_sql("standard_parallel_1"),
        "parallel_2": parameter_sql("standard_parallel_2"),
        "scale_factor": parameter_sql("scale_factor", "1"),
        "false_easting": parameter_sql("false_easting", "0"),
        "false_northing": parameter_sql("false_northing", "0"),
    }
    crs_sql = _build_crs_struct(
        method="_said.method",
        semi_major="_said.semi_major",
        flattening="coalesce(try_divide(1D, _said.inverse_flattening), 0D)",
        unit=f"if(_said.method = '{GEOGRAPHIC}', _said.degrees, _said.metres)",
        central_meridian="_said.longitude * _said.degrees + _said.prime_meridian",
        latitude_of_origin="_said.latitude * _said.degrees",
        standard_parallel_1="coalesce(_said.parallel_1, _said.latitude) * _said.degrees",
        standard_parallel_2="coalesce(_said.parallel_2, _said.parallel_1, _said.latitude) * _said.degrees",
        scale_factor="_said.scale_factor",
        false_easting="_said.false_easting",
        false_northing="_said.false_northing",
    )
    is_supported = "_said.method IS NOT NULL AND _said.semi_major > 0 AND _said.metres > 0 AND _said.scale_factor > 0"
    # Wrap each step in a generator so that Spark does not inline its regexes into every downstream reference.
    return (
        layers_df.selectExpr("*", f"explode(array({_NORMALIZED_PRJ_SQL})) AS _wkt")
        .selectExpr(
            "*", f"explode(array({_build_crs_struct(**parsed_fields)})) AS _said"
        )
        .selectExpr(
            "*", f"explode(array(if({is_supported}, {crs_sql}, NULL))) AS system"
        )
        .drop("_wkt", "_said")
    )


def crs_from_lookup() -> Column:
    """Build the CRS struct for a ``coordinate_systems`` row: transverse Mercator in metres, origin on the equator."""
    crs_sql = _build_crs_struct(
        method=f"'{TRANSVERSE_MERCATOR}'",
        semi_major="semi_major",
        flattening="coalesce(try_divide(1D, inverse_flattening), 0D)",
        unit="1D",
        central_meridian="central_meridian",
        latitude_of_origin="0D",
        standard_parallel_1="0D",
        standard_parallel_2="0D",
        scale_factor="scale_factor",
        false_easting="false_easting",
        false_northing="false_northing",
    )
    return F.expr(crs_sql)
