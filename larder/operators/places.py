"""The place lookup: deduplication and geocoding of addresses by city and state text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import has_point
from larder.functions.text import lower_key, upper_key


def clean_city_lookup(cities: DataFrame) -> DataFrame:
    """One record per raw (city_name, state_abbr): the lowest city_id, with its point.

    Raw text is compared exactly, so spelling variants stay separate rows.
    ``match_city`` and ``match_state`` are the trimmed, lower-cased keys that
    addresses are matched on.
    """
    first = cities.groupBy("city_name", "state_abbr").agg(
        F.min(F.struct("city_id", "geo_location")).alias("_first")
    )
    return first.select(
        F.col("_first.city_id").alias("city_id"),
        "city_name",
        "state_abbr",
        F.col("_first.geo_location").alias("geo_location"),
        lower_key(F.col("city_name")).alias("match_city"),
        lower_key(F.col("state_abbr")).alias("match_state"),
    )


def spread_places(places: DataFrame) -> DataFrame:
    """The lookup's records over all cores: a file of a few hundred kilobytes, but each record may meet every site."""
    return places.repartition(places.sparkSession.sparkContext.defaultParallelism, "city_id")


def _key(case: str):
    return lower_key if case == "lower" else upper_key


def keyed_places(
    cities: DataFrame, case: str, state_case: str | None = None, require_point: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """City records keyed by trimmed city text in ``case`` and state text in ``state_case``.

    Cases are ``lower`` or ``upper``; records without a point are dropped unless
    ``require_point`` is false. ``carry`` names further columns to keep.
    """
    kept = cities.where(has_point(F.col("geo_location"))) if require_point else cities
    return kept.select(
        "city_id",
        "city_name",
        "geo_location",
        _key(case)(F.col("city_name")).alias("_city_key"),
        _key(state_case or case)(F.col("state_abbr")).alias("_state_key"),
        *carry,
    )


def geocode(
    rows: DataFrame,
    city: str,
    state: str,
    places: DataFrame,
    case: str = "lower",
    state_case: str | None = None,
    require_point: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Inner join of ``rows`` to every place whose keyed city and state equal the row's.

    ``places`` is the lookup (raw or cleaned). It has a fixed size, so Spark's
    size statistics plan a broadcast hash join; a lookup that grew past the
    broadcast threshold would be joined by sort-merge instead. Rows gain
    ``city_id``, ``matched_city_name``, ``geo_location`` and the lookup's columns in ``carry``.
    """
    lookup = keyed_places(places, case, state_case, require_point, carry).withColumnRenamed("city_name", "matched_city_name")
    keyed = rows.withColumn("_city_key", _key(case)(F.col(city))).withColumn("_state_key", _key(state_case or case)(F.col(state)))
    return keyed.join(lookup, ["_city_key", "_state_key"]).drop("_city_key", "_state_key")


def ungeocoded(rows: DataFrame, city: str, state: str, places: DataFrame, case: str = "lower") -> DataFrame:
    """Rows with no matching place (a NULL city or state never matches)."""
    lookup = keyed_places(places, case).select("_city_key", "_state_key").distinct()
    keyed = rows.withColumn("_city_key", _key(case)(F.col(city))).withColumn("_state_key", _key(case)(F.col(state)))
    return keyed.join(lookup, ["_city_key", "_state_key"], "left_anti").drop("_city_key", "_state_key")
