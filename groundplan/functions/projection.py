"""Reproject geometries to longitude and latitude, using a per-row coordinate reference system (CRS).

Transverse Mercator uses the Krueger series (Karney, Transverse Mercator with an accuracy of a few nanometers,
2011). The other methods follow Snyder, Map Projections: A Working Manual, 1987.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from groundplan.functions import wkb
from groundplan.functions.arrow import (
    arrow_column_function,
    struct_array,
    expand_ranges,
)

Angles = tuple[np.ndarray, np.ndarray]

# Krueger's inverse series: row j holds the factors of n^j, n^(j+1), ... in the coefficient of sin(2jz).
_KRUEGER_INVERSE = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512, 96199 / 604800),
    (1 / 48, 1 / 15, -437 / 1440, 46 / 105, -1118711 / 3870720),
    (17 / 480, -37 / 840, -209 / 4480, 5569 / 90720),
    (4397 / 161280, -11 / 504, -830251 / 7257600),
    (4583 / 161280, -108847 / 3991680),
    (20648693 / 638668800,),
)
# The WGS 84 ellipsoid.
_WGS84_SEMI_MAJOR = 6378137.0
_WGS84_FLATTENING = 1 / 298.257223563
# Iteration counts are fixed so that a point's result never depends on the other points in its batch.
_NEWTON_ITERATIONS = 3
_FIXED_POINT_ITERATIONS = 8


@dataclass(frozen=True)
class _CoordinateSystem:
    """CRS parameters, matching the struct built by :mod:`groundplan.functions.systems`. Angles are in degrees."""

    method: str
    semi_major: float
    flattening: float
    unit: float
    central_meridian: float
    latitude_of_origin: float
    standard_parallel_1: float
    standard_parallel_2: float
    scale_factor: float
    false_easting: float
    false_northing: float
    to_wgs84: str | None

    @cached_property
    def e(self) -> float:
        return np.sqrt(self.flattening * (2 - self.flattening))

    @cached_property
    def parallels(self) -> np.ndarray:
        return np.radians(
            [
                self.latitude_of_origin,
                self.standard_parallel_1,
                self.standard_parallel_2,
            ]
        )

    def parallel_radius(self, lat: np.ndarray) -> np.ndarray:
        return np.cos(lat) / np.sqrt(1 - (self.e * np.sin(lat)) ** 2)

    def isometric(self, lat: np.ndarray) -> np.ndarray:
        return np.arcsinh(np.tan(lat)) - self.e * np.arctanh(self.e * np.sin(lat))

    def from_conformal(self, tangent: np.ndarray) -> np.ndarray:
        """Solve for the geodetic latitude, given the tangent of the conformal latitude."""
        one_minus_e2 = 1 - self.e**2
        tau = tangent / one_minus_e2
        for _ in range(_NEWTON_ITERATIONS):
            secant = np.sqrt(1 + tau * tau)
            sigma = np.sinh(self.e * np.arctanh(self.e * tau / secant))
            guess = tau * np.sqrt(1 + sigma * sigma) - sigma * secant
            tau = tau + (tangent - guess) * (1 + one_minus_e2 * tau * tau) / (
                one_minus_e2 * secant * np.sqrt(1 + guess * guess)
            )
        return np.arctan(tau)

    def zone_area(self, sin_lat: np.ndarray) -> np.ndarray:
        """Return Snyder's q, the normalized area between the equator and the latitude with the given sine."""
        log_term = np.arctanh(self.e * sin_lat) / self.e if self.e else sin_lat
        return (1 - self.e**2) * (sin_lat / (1 - (self.e * sin_lat) ** 2) + log_term)

    def from_zone_area(self, q: np.ndarray) -> np.ndarray:
        sin_lat = q / self.zone_area(1.0)
        for _ in range(_NEWTON_ITERATIONS):
            sin_lat = sin_lat + (q - self.zone_area(sin_lat)) * (
                1 - (self.e * sin_lat) ** 2
            ) ** 2 / (2 * (1 - self.e**2))
        return np.arcsin(sin_lat)


def _inverse_transverse_mercator(
    system: _CoordinateSystem, x: np.ndarray, y: np.ndarray
) -> Angles:
    n = system.flattening / (2 - system.flattening)
    terms = [
        (2 * j, n**j * np.polyval(row[::-1], n))
        for j, row in enumerate(_KRUEGER_INVERSE, 1)
    ]
    radius = (1 + n**2 / 4 + n**4 / 64 + n**6 / 256) / (1 + n)
    origin = conformal_origin = np.arctan(
        np.sinh(system.isometric(system.parallels[0]))
    )
    for _ in range(_FIXED_POINT_ITERATIONS):
        origin = conformal_origin + sum(beta * np.sin(k * origin) for k, beta in terms)
    northing = y / radius + origin
    easting = x / radius
    xi = northing - sum(
        beta * np.sin(k * northing) * np.cosh(k * easting) for k, beta in terms
    )
    eta = easting - sum(
        beta * np.cos(k * northing) * np.sinh(k * easting) for k, beta in terms
    )
    sinh_eta, cos_xi = np.sinh(eta), np.cos(xi)
    return np.arctan2(sinh_eta, cos_xi), system.from_conformal(
        np.sin(xi) / np.hypot(sinh_eta, cos_xi)
    )


def _inverse_mercator(
    system: _CoordinateSystem, x: np.ndarray, y: np.ndarray
) -> Angles:
    radius = system.parallel_radius(system.parallels[1])
    return x / radius, system.from_conformal(np.sinh(y / radius))


def _inverse_web_mercator(
    system: _CoordinateSystem, x: np.ndarray, y: np.ndarray
) -> Angles:
    return _inverse_mercator(replace(system, flattening=0.0), x, y)


def _to_conic_polar(
    cone: float, x: np.ndarray, apex_dy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longitude and the signed distance from the apex of a conic projection."""
    return np.arctan2(x * np.sign(cone), apex_dy * np.sign(cone)) / cone, np.sign(
        cone
    ) * np.hypot(x, apex_dy)


def _inverse_lambert_conformal_conic(
    system: _CoordinateSystem, x: np.ndarray, y: np.ndarray
) -> Angles:
    lat = system.parallels
    radius = system.parallel_radius(lat)
    psi = system.isometric(lat)
    cone = (
        np.sin(lat[1])
        if lat[1] == lat[2]
        else np.log(radius[1] / radius[2]) / (psi[2] - psi[1])
    )
    rho_equator = radius[1] * np.exp(cone * psi[1]) / cone
    lon, rho = _to_conic_polar(cone, x, rho_equator * np.exp(-cone * psi[0]) - y)
    return lon, system.from_conformal(np.sinh(np.log(rho_equator / rho) / cone))


def _inverse_albers(system: _CoordinateSystem, x: np.ndarray, y: np.ndarray) -> Angles:
    lat = system.parallels
    radius = system.parallel_radius(lat)
    q = system.zone_area(np.sin(lat))
    cone = (
        np.sin(lat[1])
        if lat[1] == lat[2]
        else (radius[1] ** 2 - radius[2] ** 2) / (q[2] - q[1])
    )
    constant = radius[1] ** 2 + cone * q[1]
    lon, rho = _to_conic_polar(cone, x, np.sqrt(constant - cone * q[0]) / cone - y)
    return lon, system.from_zone_area((constant - (rho * cone) ** 2) / cone)


def _inverse_lambert_azimuthal(
    system: _CoordinateSystem, x: np.ndarray, y: np.ndarray
) -> Angles:
    q_pole = system.zone_area(1.0)
    centre_lat = np.arcsin(system.zone_area(np.sin(system.parallels[0])) / q_pole)
    radius = np.sqrt(q_pole / 2)
    scale = system.parallel_radius(system.parallels[0]) / (radius * np.cos(centre_lat))
    scale = 1.0 if abs(system.latitude_of_origin) == 90 else scale
    x, y = x / scale / radius, y * scale / radius
    cos_c = 1 - (x * x + y * y) / 2
    cos_half_c = np.sqrt(1 - (x * x + y * y) / 4)
    lon = np.arctan2(
        x * cos_half_c, cos_c * np.cos(centre_lat) - y * cos_half_c * np.sin(centre_lat)
    )
    return lon, system.from_zone_area(
        q_pole * (cos_c * np.sin(centre_lat) + y * cos_half_c * np.cos(centre_lat))
    )


_INVERSE_PROJECTIONS = {
    "transverse_mercator": _inverse_transverse_mercator,
    "mercator": _inverse_mercator,
    "web_mercator": _inverse_web_mercator,
    "lambert_conformal_conic": _inverse_lambert_conformal_conic,
    "albers": _inverse_albers,
    "lambert_azimuthal": _inverse_lambert_azimuthal,
}


def _shift_datum(system: _CoordinateSystem, lon: np.ndarray, lat: np.ndarray) -> Angles:
    """Apply a seven-parameter Helmert transformation (position vector convention) via geocentric coordinates."""
    params = [float(value) for value in system.to_wgs84.split(",")]
    translation, rotation, (scale_ppm,) = np.split(
        np.pad(params, (0, 7 - len(params))), [3, 6]
    )
    normal_radius = system.semi_major / np.sqrt(1 - (system.e * np.sin(lat)) ** 2)
    components = [
        np.cos(lat) * np.cos(lon),
        np.cos(lat) * np.sin(lon),
        (1 - system.e**2) * np.sin(lat),
    ]
    point = (normal_radius * np.stack(components)).T
    x, y, z = (
        translation
        + (1 + scale_ppm / 1e6) * (point + np.cross(np.radians(rotation / 3600), point))
    ).T
    e2 = _WGS84_FLATTENING * (2 - _WGS84_FLATTENING)
    for _ in range(_FIXED_POINT_ITERATIONS):
        lat = np.arctan2(
            z
            + e2 * _WGS84_SEMI_MAJOR * np.sin(lat) / np.sqrt(1 - e2 * np.sin(lat) ** 2),
            np.hypot(x, y),
        )
    return np.arctan2(y, x), lat


def _to_degrees(system: _CoordinateSystem, x: np.ndarray, y: np.ndarray) -> Angles:
    if system.method == "geographic":
        lon, lat = x * system.unit, y * system.unit
    else:
        scale = system.semi_major * system.scale_factor / system.unit
        normalized_xy = (x - system.false_easting) / scale, (
            y - system.false_northing
        ) / scale
        lon, lat = np.degrees(
            _INVERSE_PROJECTIONS[system.method](system, *normalized_xy)
        )
    lon = lon + system.central_meridian
    if system.to_wgs84:
        lon, lat = np.degrees(_shift_datum(system, np.radians(lon), np.radians(lat)))
    return lon, lat


@arrow_column_function(
    "geometry binary, xmin double, ymin double, xmax double, ymax double, area double"
)
def to_lon_lat(geometry: pa.Array, system: pa.Array) -> pa.Array:
    """Reproject every vertex to longitude and latitude, preserving geometry type and vertex order.

    The bounding box is in degrees, but ``area`` stays in source units. The result is null if the geometry is
    unusable, the CRS is null or any vertex lies outside the projection's domain.
    """
    shapes = wkb.decode(geometry)
    lon, lat = np.full((2, len(shapes.x)), np.nan)
    crs_table = pa.Table.from_struct_array(system)
    indexed = crs_table.append_column("row", pa.array(np.arange(len(shapes)))).filter(
        system.is_valid()
    )
    for group in (
        indexed.group_by(crs_table.column_names, use_threads=False)
        .aggregate([("row", "list")])
        .to_pylist()
    ):
        rows = np.array(group.pop("row_list"))
        _, points = expand_ranges(
            shapes.point_offsets[rows], shapes.point_offsets[rows + 1]
        )
        with np.errstate(all="ignore"):
            lon[points], lat[points] = _to_degrees(
                _CoordinateSystem(**group), shapes.x[points], shapes.y[points]
            )
    reprojected = replace(shapes, x=lon, y=lat)
    xmin, ymin, xmax, ymax = reprojected.boxes
    failed = shapes.is_null | ~np.isfinite(reprojected.boxes).all(axis=0)
    return struct_array(
        failed,
        geometry=wkb.encode(reprojected),
        xmin=xmin,
        ymin=ymin,
        xmax=xmax,
        ymax=ymax,
        area=shapes.areas,
    )
