"""An index of the globe in cells, so that nearby points find one another without all pairs.

The globe is cut into bands of equal height, and each band into cells that are about as wide as high. Near the poles a band
has few cells, and the last cell of a band meets the first at the date line. A cell's number is its band and its place there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M, great_circle_metres, has_point

_BAND = 1 << 32
# Great-circle formulas are exact to far less than this.
SLACK_M = 1.0


def _bands(size: float) -> int:
    return max(1, math.ceil(math.pi * EARTH_RADIUS_M / size))


def _clamped(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, F.lit(low)).when(value > high, F.lit(high)).otherwise(value)


def _band(lat: Column, size: float) -> Column:
    return _clamped(F.floor((lat + 90.0) * (_bands(size) / 180.0)), 0, _bands(size) - 1).cast("bigint")


def _cells_in(band: Column, size: float) -> Column:
    """Number of cells in a band: as many as fit along its middle."""
    middle = F.radians((band + 0.5) * (180.0 / _bands(size)) - 90.0)
    return F.greatest(F.lit(1), F.ceil(F.cos(middle) * (2 * _bands(size)))).cast("bigint")


def _place(lon: Column, cells: Column) -> Column:
    return F.floor((lon + 180.0) / 360.0 * cells).cast("bigint")


def cell_of(point: Column, size: float) -> Column:
    """The cell of ``size`` metres that ``point`` lies in."""
    band = _band(point["lat"], size)
    cells = _cells_in(band, size)
    return band * _BAND + F.pmod(_place(point["lon"], cells), cells)


def cells_within(point: Column, metres: Column, size: float) -> Column:
    """All cells that may hold a point within ``metres`` of ``point``, as an array."""
    reach = (metres + SLACK_M) / EARTH_RADIUS_M
    lat, height = F.radians(point["lat"]), F.degrees(reach)
    # Away from the poles a circle spans so many degrees of longitude; one that holds a pole spans all.
    ratio = F.sin(reach) / F.cos(lat)
    width = F.when((F.abs(lat) + reach < math.pi / 2) & (ratio < 1.0), F.degrees(F.asin(ratio))).otherwise(F.lit(180.0))

    def in_band(band: Column) -> Column:
        cells = _cells_in(band, size)
        first, last = _place(point["lon"] - width, cells), _place(point["lon"] + width, cells)
        return F.transform(F.sequence(first, F.least(last, first + cells - 1)), lambda c: band * _BAND + F.pmod(c, cells))

    return F.flatten(F.transform(F.sequence(_band(point["lat"] - height, size), _band(point["lat"] + height, size)), in_band))


def pairs_within(rows: DataFrame, point: str, metres: Column, sites: DataFrame, site_point: str, size: float) -> DataFrame:
    """Each row with every site at most ``metres`` away, and the distance in metres as ``apart``.

    A row looks up the cells around it, so choose cells (``size`` in metres) about as large as a usual ``metres``. Columns of
    ``rows`` and ``sites`` must have different names.
    """
    asked = rows.where(has_point(F.col(point))).withColumn("_within", metres).withColumn("_cell", F.explode(cells_within(F.col(point), F.col("_within"), size)))
    there = sites.where(has_point(F.col(site_point))).withColumn("_cell", cell_of(F.col(site_point), size))
    met = asked.join(there, "_cell").withColumn("apart", great_circle_metres(F.col(point), F.col(site_point)))
    return met.where(F.col("apart") <= F.col("_within")).drop("_cell", "_within")
