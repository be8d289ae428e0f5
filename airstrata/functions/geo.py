"""Coordinate and distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName, to_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether latitude and longitude are non-null and in range. Never returns null."""
    in_range = to_column(lat).between(-90, 90) & to_column(lon).between(-180, 180)
    return F.coalesce(in_range, F.lit(False))


def wrap_longitude(lon: ColumnOrName = "lon") -> Column:
    """Normalize longitude 180 to -180 so that the antimeridian has a single representation."""
    lon = to_column(lon)
    return F.when(lon == 180, -180.0).otherwise(lon)


def position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> dict[str, Column]:
    """Return geocentric `x`, `y` and `z` in km, avoiding pole and antimeridian edge cases."""
    lat, lon = F.radians(lat), F.radians(lon)
    r_xy = F.cos(lat) * EARTH_RADIUS_KM
    return {
        "x": r_xy * F.cos(lon),
        "y": r_xy * F.sin(lon),
        "z": F.sin(lat) * EARTH_RADIUS_KM,
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def distance_km(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Compute great-circle distance by the haversine formula, which is stable for nearby points."""

    def haversine(a: ColumnOrName, b: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(to_column(b) - to_column(a)) / 2), 2)

    cos_product = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat))
    half_chord = F.sqrt(
        haversine(lat, other_lat) + cos_product * haversine(lon, other_lon)
    )
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def z_order(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> list[Column]:
    """Return coarse and fine Z-order sort keys that approximately preserve spatial locality.

    Each key interleaves 31 bits of both coordinates. Parsing the binary digits as base 4 inserts
    a zero bit between them.
    """

    def interleave_bits(a: Column, b: Column) -> Column:
        high, low = (
            F.conv(F.bin(F.floor(c * 2**31)), 4, 10).cast("bigint") for c in (a, b)
        )
        return high * 2 + low

    y = (to_column(lat) + 90) / 512
    x = (to_column(lon) + 180) / 512
    return [interleave_bits(y, x), interleave_bits(y * 2**31 % 1, x * 2**31 % 1)]
