"""Coordinate and distance calculations using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName, as_column
from hazecast.functions.numbers import is_finite

EARTH_RADIUS_M = 6_371_000.0


def geo_point(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> Column:
    """Return a `{lat, lon}` struct if both are finite, otherwise null. Zero is valid, and ranges are not checked."""
    lat = as_column(lat).cast("double")
    lon = as_column(lon).cast("double")
    return F.when(is_finite(lat, lon), F.struct(lat.alias("lat"), lon.alias("lon")))


def is_valid_position(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]. Never returns null."""
    has_coordinates = as_column(lat).isNotNull() & as_column(lon).isNotNull()
    return has_coordinates & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def grid_cell(size_degrees: float) -> dict[str, Column]:
    """Bin `latitude` and `longitude` into a square grid and return the `lat_cell` and `lon_cell` indices."""
    return {
        "lat_cell": F.floor(F.col("latitude") / size_degrees).cast("int"),
        "lon_cell": F.floor(F.col("longitude") / size_degrees).cast("int"),
    }


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z` in metres, avoiding discontinuities at the poles and antimeridian."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }


def chord_to_arc_m(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    central_angle = 2 * F.asin(F.least(chord_m / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    return F.floor(central_angle * EARTH_RADIUS_M + 0.5)


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))
