"""Geospatial column expressions for coordinates and distances, assuming a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, pi, radians, sin, sqrt

from mastwatch.functions.values import finite_or_null

EARTH_RADIUS_M = 6_371_000.0


def has_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are finite and non-zero. Producers and registries use 0 for "unknown"."""
    return (finite_or_null("lat") != 0) & (finite_or_null("lon") != 0)


def has_valid_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are non-zero and within their valid ranges."""
    lat, lon = col("lat"), col("lon")
    return (lat != 0) & lat.between(-90, 90) & (lon != 0) & lon.between(-180, 180)


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the haversine (great-circle) distance in metres between two structs with ``lat`` and ``lon``."""
    sin_half_dlat = sin(radians(point_b["lat"] - point_a["lat"]) / 2)
    sin_half_dlon = sin(radians(point_b["lon"] - point_a["lon"]) / 2)
    cos_lat_product = cos(radians(point_a["lat"])) * cos(radians(point_b["lat"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def ecef_coordinates() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to ECEF x, y and z in metres, which are continuous at the poles and antimeridian."""
    lat, lon = radians("lat"), radians("lon")
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def chord_m(arc_m: Column) -> Column:
    """Convert the great-circle distance ``arc_m`` to a straight-line chord length in metres."""
    return 2 * EARTH_RADIUS_M * sin(least(arc_m / (2 * EARTH_RADIUS_M), pi() / 2))
