"""Great-circle geometry and compass codes as column expressions (degrees in, degrees out)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088  # mean Earth radius

# Compass codes of the corridor direction. They do not run clockwise.
NORTH, SOUTH, EAST, WEST, UNKNOWN = 0, 1, 2, 3, -1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bearing(lat1, lon1, lat2, lon2) -> Column:
    """Initial great-circle bearing from point 1 to point 2, in [0, 360).

    theta = atan2(sin dlon * cos lat2, cos lat1 * sin lat2 - sin lat1 * cos lat2 * cos dlon),
    then (degrees(theta) + 360) mod 360. Equal points give 0.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dl = F.radians(_col(lon2) - _col(lon1))
    theta = F.atan2(F.sin(dl) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl))
    return (F.degrees(theta) + 360.0) % 360.0


def compass_code(bearing_deg) -> Column:
    """North 0 (< 45 or >= 315), east 2 [45, 135), south 1 [135, 225), west 3 [225, 315).

    NaN or null gives -1. NaN is tested first because Spark orders NaN above
    every number, so ``NaN >= 315`` would otherwise read as north.
    """
    b = _col(bearing_deg)
    return (F.when(b.isNull() | F.isnan(b), F.lit(UNKNOWN))
            .when((b < 45) | (b >= 315), F.lit(NORTH))
            .when(b < 135, F.lit(EAST))
            .when(b < 225, F.lit(SOUTH))
            .otherwise(F.lit(WEST))).cast("int")


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in kilometres."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
