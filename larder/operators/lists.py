"""List columns: flattening with positions and element tests, all inside the row (no shuffle)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import strip_quotes


def flatten_lists(df: DataFrame, keys: Sequence[str], lists: Sequence[str]) -> DataFrame:
    """One row per element of each list column: ``keys``, ``list_name``, ``element_index`` (from 0), ``element``.

    All lists are flattened from a single scan; NULL and empty lists give no
    rows, NULL elements are kept.
    """
    tagged = F.array(*[F.struct(F.lit(name).alias("list_name"), F.col(name).alias("items")) for name in lists])
    return (
        df.select(*keys, F.explode(tagged).alias("_l"))
        .select(*keys, F.col("_l.list_name").alias("list_name"), F.posexplode(F.col("_l.items")).alias("element_index", "element"))
    )


def cleaned(element: Column) -> Column:
    """Element text for matching: double quotes removed, trimmed, lower-cased."""
    return F.lower(F.trim(strip_quotes(element)))


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """True when ``text`` contains one of ``words``; NULL text gives NULL."""
    test = F.lit(False)
    for word in words:
        test = test | (F.instr(text, word) > 0)
    return test


def any_element(items: Column, test: Callable[[Column], Column]) -> Column:
    """True when some non-NULL element passes ``test``; NULL and empty lists give false."""
    return F.coalesce(F.exists(items, lambda x: x.isNotNull() & F.coalesce(test(x), F.lit(False))), F.lit(False))
