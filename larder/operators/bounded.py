"""Broadcasting only after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a reference table may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_checked(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Return ``(broadcast(df), True)`` when ``df`` has at most ``limit`` rows.

    Otherwise ``(df, False)``: the caller joins without the hint and Spark
    shuffles both sides. The count runs one small job on an already-reduced
    table (a lookup).
    """
    if df.count() <= limit:
        return F.broadcast(df), True
    return df, False
