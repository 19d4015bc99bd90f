"""Great-circle distance between ``struct<lat, lon>`` points, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres, and the metres-per-mile divisor the reports use.
EARTH_RADIUS_M = 6371008.8
METRES_PER_MILE = 1609


def great_circle_metres(a: Column, b: Column) -> Column:
    """Haversine distance in metres; NULL when either point or coordinate is NULL.

    The haversine term is clamped at 1 so rounding noise between antipodal
    points cannot push ``asin`` out of its domain.
    """
    lat1 = F.radians(a.getField("lat"))
    lat2 = F.radians(b.getField("lat"))
    dlat = lat2 - lat1
    dlon = F.radians(b.getField("lon")) - F.radians(a.getField("lon"))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def great_circle_miles(a: Column, b: Column) -> Column:
    return great_circle_metres(a, b) / F.lit(METRES_PER_MILE)


def whole_miles(a: Column, b: Column) -> Column:
    """Miles rounded half up to a whole number, as a bigint."""
    return F.round(great_circle_miles(a, b), 0).cast("bigint")


def has_point(point: Column) -> Column:
    return point.isNotNull() & point.getField("lat").isNotNull() & point.getField("lon").isNotNull()
