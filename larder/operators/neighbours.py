"""The latest earlier (or the first later) row of a kind for every row of a group.

A window over a whole group would sort it in one task. Groups are cut into ordered buckets instead, as for numbering: a
window finds the neighbour within the bucket, and where there is none, the one of the nearest bucket that has one counts.
Only one row for each bucket goes into the second step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.numbering import bucketed


def with_neighbour(
    df: DataFrame,
    groups: Sequence[str],
    at: str,
    values: Mapping[str, Column],
    bucket: Column,
    later: bool = False,
    same: bool = False,
) -> DataFrame:
    """Add, for each name in ``values``, its value in the latest earlier row of the group where it is not NULL.

    ``later`` takes the first later row instead. Rows at the same ``at`` (a bigint) count only with ``same``; among several
    rows at one place, the greatest value wins. ``groups`` must be non-NULL columns, and ``bucket`` a number that never
    decreases with ``at``. Without such a row the value is NULL.
    """
    sign = -1 if later else 1
    known = {name: F.when(value.isNotNull(), F.struct((F.col(at) * sign).alias("at"), value.alias("value"))) for name, value in values.items()}
    placed = bucketed(df, groups, bucket * sign).select("*", (F.col(at) * sign).alias("_place"), *[k.alias(f"_known_{n}") for n, k in known.items()])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(*groups, "_bucket").agg(*[F.max(f"_known_{n}").alias(f"_known_{n}") for n in values])
    carried = carried.select(*groups, "_bucket", *[F.max(f"_known_{n}").over(before).alias(f"_carried_{n}") for n in values])
    inside = Window.partitionBy(*groups, "_bucket").orderBy("_place").rangeBetween(Window.unboundedPreceding, 0 if same else -1)
    found = placed.repartition(*groups, "_bucket").select(*df.columns, "_bucket", *[F.max(f"_known_{n}").over(inside).alias(f"_inside_{n}") for n in values])
    found = found.join(carried, [*groups, "_bucket"])
    return found.select(*df.columns, *[F.coalesce(f"_inside_{n}", f"_carried_{n}")["value"].alias(n) for n in values])
