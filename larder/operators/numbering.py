"""Row numbers and earlier-event counts inside groups, split so one hot group never lands in one task.

A plain ``row_number()`` over ``partitionBy(group)`` sorts each group in a single
task, so a group holding a large share of the rows (an automated session, a
popular recipe) becomes the whole job's critical path. Here every group is cut
into ordered buckets (an hour, a day). The rows are shuffled by
``(group, bucket)``, and the ranking window runs per ``(group, bucket)``. A small
aggregate, combined before its own shuffle, gives each bucket the number of rows
in earlier buckets of its group. The result equals the unsplit window exactly,
provided the bucket never decreases along the requested order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed(df: DataFrame, groups: Sequence[str], bucket: Column) -> DataFrame:
    """Rows with their ``_bucket``; those without a group or a bucket have no place in the order and are left out.

    Leaving them out here, and not in a later join, keeps the plans of both its sides alike, so that Spark computes the
    rows once for both.
    """
    placed = df.withColumn("_bucket", bucket)
    for name in [*groups, "_bucket"]:
        placed = placed.where(F.col(name).isNotNull())
    return placed


def _offsets(staged: DataFrame, groups: Sequence[str], measure: Column, group_min: Sequence[str]) -> DataFrame:
    """Per (group, bucket): the measure summed over earlier buckets, and group-wide minimums."""
    per_bucket = staged.groupBy(*groups, "_bucket").agg(
        measure.alias("_n"), *[F.min(c).alias(f"_bmin_{c}") for c in group_min]
    )
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    return per_bucket.select(
        *groups,
        "_bucket",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        *[F.min(f"_bmin_{c}").over(whole).alias(f"group_min_{c}") for c in group_min],
    )


# Copies that one task expands at a time; a longer run of them is spread over the cluster.
COPY_CHUNK = 100_000


def number_rows(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    out: str,
    group_min: Sequence[str] = (),
    chunk: int = COPY_CHUNK,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... per group under ``order`` (``row_number`` semantics).

    ``groups`` must be non-NULL columns; ``bucket`` must be non-decreasing in
    ``order`` within a group. For each column in ``group_min`` the group's
    minimum is added as ``group_min_<column>``.

    Exact copies are first collapsed into one row with a count (combined on
    the map side), numbered as a run of consecutive positions and expanded
    again, so even a group of copies holding a large share of all rows is
    never sorted or expanded by a single task.
    """
    columns = df.columns
    collapsed = bucketed(df, groups, bucket).groupBy(*columns, "_bucket").agg(F.count(F.lit(1)).alias("_copies"))
    offsets = _offsets(collapsed, groups, F.sum("_copies"), group_min)
    staged = collapsed.repartition(*groups, "_bucket")
    running = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (
        staged.withColumn("_last", F.sum("_copies").over(running))
        .join(offsets, [*groups, "_bucket"])
        .withColumn("_last", F.col("_last") + F.col("_offset"))
        .withColumn("_first", F.col("_last") - F.col("_copies") + 1)
        .drop("_bucket", "_offset")
    )
    # Ranges of positions are dealt out anew, so that copies of one row don't all come from the task that numbered it.
    starts = F.sequence("_first", "_last", F.lit(chunk).cast("bigint"))
    dealt = runs.withColumn("_start", F.explode(starts)).repartition(*groups, "_start")
    positions = F.sequence("_start", F.least("_last", F.col("_start") + (chunk - 1)))
    return dealt.select(*columns, *[f"group_min_{c}" for c in group_min], F.explode(F.transform(positions, lambda p: p.cast("int"))).alias(out))


def count_strictly_earlier(
    df: DataFrame,
    groups: Sequence[str],
    micros: Column | str,
    counted: Column,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: rows of the same group with ``counted`` true and a strictly smaller ``micros``.

    Rows at the same instant are not earlier. ``bucket`` must be non-decreasing
    in ``micros``.

    ``micros``, ``counted`` and ``bucket`` are computed after the rows have been
    dealt to buckets. So the window and the bucket totals read the same shuffled
    rows, as long as these three use every column that is read from the result.
    """
    placed = bucketed(df, groups, bucket).drop("_bucket").repartition(*groups, bucket)
    flagged = placed.withColumn("_bucket", bucket).withColumn("_flag", F.when(counted, F.lit(1)).otherwise(F.lit(0)))
    offsets = _offsets(flagged, groups, F.sum("_flag"), ())
    inner = Window.partitionBy(*groups, "_bucket").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    return (
        flagged.withColumn("_within", F.coalesce(F.sum("_flag").over(inner), F.lit(0)))
        .join(offsets, [*groups, "_bucket"])
        .withColumn(out, (F.col("_within") + F.col("_offset")).cast("bigint"))
        .drop("_bucket", "_offset", "_flag", "_within")
    )
