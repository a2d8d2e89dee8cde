"""Geometry on a spherical earth. A position is a struct with ``latitude`` and ``longitude`` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000.0


def valid_position() -> Column:
    """Build a position from the ``latitude`` and ``longitude`` columns, or null if either is missing or out of range."""
    is_valid = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return when(is_valid, struct("latitude", "longitude"))


def distance_m(a: Column, b: Column) -> Column:
    """Compute the great-circle distance in meters between two positions using the haversine formula."""
    lat_term = F.pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    lon_term = F.pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    haversine = (
        lat_term + cos(radians(a.latitude)) * cos(radians(b.latitude)) * lon_term
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length, in meters."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def to_cartesian(position: Column) -> Column:
    """Convert to earth-centered ``x``, ``y`` and ``z`` in meters, which are continuous at the poles and date line."""
    latitude = radians(position.latitude)
    longitude = radians(position.longitude)
    return struct(
        (EARTH_RADIUS_M * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_M * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * sin(latitude)).alias("z"),
    )
