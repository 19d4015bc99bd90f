"""Nearest (or farthest) site for each row with a location.

The sites travel as one list, and every row takes the best element of it: no
row is paired out, sorted or shuffled. Beyond ``SITE_LIST_ROWS`` sites the list
is cut into blocks, the rows into as many parts by their points, and each part
meets each block in a task of its own; the best of the blocks' winners is the
same answer.

Addresses that are matched to places by text should look up the best site of
each *place* and carry it through that match: the work is then bounded by the
place lookup, however many customers or orders share a city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import METRES_PER_MILE, great_circle_metres, has_point
from larder.operators.cells import cell_of

# Sites in one list; about 40 bytes each.
SITE_LIST_ROWS = 10_000
# Height of the cells that share their near sites, and the greatest distance within one as a multiple of it.
CELL_M = 2_000.0
DIAGONAL = 2.5


def _distance(a: Column, b: Column, unit: str, places: int | None) -> Column:
    if unit not in ("miles", "metres"):
        raise ValueError(f"unknown unit {unit!r}: miles or metres")
    metres = great_circle_metres(a, b)
    value = metres / F.lit(METRES_PER_MILE) if unit == "miles" else metres
    return F.round(value, places) if places is not None else value


def _with_sites(rows: DataFrame, point: str, sites: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    """Rows with ``_sites``, and whether that is only a block of the sites, so that a row occurs once for each block.

    ``sites`` has the columns ``point`` and ``id``.
    """
    listed = F.collect_list(F.struct("point", "id")).alias("_sites")
    blocks = -(-sites.count() // limit)
    if blocks <= 1:
        return rows.withColumn("_sites", sites.agg(listed).scalar()), False
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    blocked = sites.groupBy(F.pmod(F.hash("point", "id"), F.lit(blocks)).alias("_block")).agg(listed).withColumn("_part", every)
    asked = rows.withColumn("_part", F.pmod(F.hash(point), F.lit(blocks))).withColumn("_block", every)
    return asked.join(blocked, ["_block", "_part"]).drop("_block", "_part"), True


def with_best_site(
    rows: DataFrame,
    point: str,
    sites: DataFrame,
    site_id: str,
    site_point: str,
    unit: str = "miles",
    places: int | None = None,
    farthest: bool = False,
    limit: int = SITE_LIST_ROWS,
) -> DataFrame:
    """Add the best site's ``site_id`` and its ``distance`` to every row; both are NULL without a point or a site.

    Distance is great-circle, in ``unit`` (``miles`` or ``metres``), rounded to
    ``places`` before ranking when given. Ties go to the lowest site id.
    """
    # Of the sites at one point, the lowest id wins every tie.
    found = sites.where(has_point(F.col(site_point))).groupBy(F.col(site_point).alias("point")).agg(F.min(site_id).alias("id"))
    sign = F.lit(-1.0 if farthest else 1.0)
    best = F.array_min(
        F.transform("_sites", lambda s: F.struct((sign * _distance(F.col(point), s["point"], unit, places)).alias("rank"), s["id"].alias("id")))
    )
    met, in_blocks = _with_sites(rows, point, found, limit)
    if in_blocks:
        per_point = met.where(has_point(F.col(point))).groupBy(point).agg(F.min(best).alias("_best"))
        picked = rows.join(per_point, point, "left")
    else:
        picked = met.withColumn("_best", F.when(has_point(F.col(point)), best))
    return picked.select(*rows.columns, F.col("_best.id").alias(site_id), (sign * F.col("_best.rank")).alias("distance"))


def with_nearest_by_cell(rows: DataFrame, point: str, sites: DataFrame, site_id: str, site_point: str, size: float = CELL_M) -> DataFrame:
    """As :func:`with_best_site` in unrounded miles, for very many rows: each row tests only the sites near its cell.

    Only the occupied cells of the globe are compared with all sites. A site is kept for a cell if no other is nearer to all
    of it: the distance from the cell's first point may exceed the least one by at most two cell diagonals.
    """
    found = sites.where(has_point(F.col(site_point))).groupBy(F.col(site_point).alias("point")).agg(F.min(site_id).alias("id"))
    placed = rows.withColumn("_cell", F.when(has_point(F.col(point)), cell_of(F.col(point), size)))
    cells = placed.where("_cell IS NOT NULL").groupBy("_cell").agg(F.min(point).alias("_anchor"))
    met, in_blocks = _with_sites(cells, "_anchor", found, SITE_LIST_ROWS)
    apart = F.transform("_sites", lambda s: F.struct(great_circle_metres(F.col("_anchor"), s["point"]).alias("apart"), s["point"].alias("point"), s["id"].alias("id")))
    near = lambda sites: F.filter(sites, lambda s: s["apart"] <= F.array_min(F.transform(sites, lambda t: t["apart"])) + 2 * DIAGONAL * size)
    met = met.select("_cell", apart.alias("_sites")).select("_cell", near(F.col("_sites")).alias("_sites"))
    if in_blocks:
        met = met.groupBy("_cell").agg(F.flatten(F.collect_list("_sites")).alias("_sites")).select("_cell", near(F.col("_sites")).alias("_sites"))
    nearest = F.array_min(F.transform("_sites", lambda s: F.struct(_distance(F.col(point), s["point"], "miles", None).alias("rank"), s["id"].alias("id"))))
    picked = placed.join(met, "_cell", "left").withColumn("_best", nearest)
    return picked.select(*rows.columns, F.col("_best.id").alias(site_id), F.col("_best.rank").alias("distance"))


def tied_sites(
    rows: DataFrame,
    point: str,
    sites: DataFrame,
    site_id: str,
    site_point: str,
    unit: str = "miles",
    places: int | None = None,
    limit: int = SITE_LIST_ROWS,
) -> DataFrame:
    """Each row once for every site that lies exactly at the row's ``distance``, with its ``site_id``."""
    found = sites.where(has_point(F.col(site_point))).select(F.col(site_point).alias("point"), F.col(site_id).alias("id")).distinct()
    met, _ = _with_sites(rows, point, found, limit)
    at_distance = F.filter("_sites", lambda s: _distance(F.col(point), s["point"], unit, places) == F.col("distance"))
    return met.select(*rows.columns, F.explode(F.transform(at_distance, lambda s: s["id"])).alias(site_id))


def best_site_per_key(
    rows: DataFrame, keys: Sequence[str], site_id: str, farthest: bool = False, tie_columns: Sequence[str] = ()
) -> DataFrame:
    """Per ``keys``: the best of the sites that :func:`with_best_site` found for the key's rows.

    Ties go to the lowest site id, then to ``tie_columns`` ascending. A key whose
    rows have no site keeps its row, with NULLs.
    """
    rank = -F.col("distance") if farthest else F.col("distance")
    fields = F.struct(rank.alias("rank"), F.col(site_id).alias("id"), *tie_columns, "distance")
    best = rows.groupBy(*keys).agg(F.min(F.when(F.col(site_id).isNotNull(), fields)).alias("_best"))
    return best.select(*keys, F.col("_best.id").alias(site_id), "_best.distance", *[f"_best.{c}" for c in tie_columns])
