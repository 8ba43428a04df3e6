"""Distances on a spherical Earth. A point is a struct of `lon` and `lat` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def distance_km(start: Column, end: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = sin(radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = sin(radians(end["lon"] - start["lon"]) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(start["lat"])) * cos(radians(end["lat"])) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian(point: Column) -> Column:
    """Convert a point to Earth-centred `x`, `y` and `z` in km, avoiding edge cases at the poles and antimeridian."""
    lon = radians(point["lon"])
    lat = radians(point["lat"])
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return struct(
        *[
            (EARTH_RADIUS_KM * component).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        ]
    )


def euclidean_distance_km(start: Column, end: Column) -> Column:
    """Compute the Euclidean distance between two Cartesian positions."""
    return sqrt(sum((start[axis] - end[axis]) ** 2 for axis in AXES))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
