"""Text keys used for matching names across tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_key(c: Column) -> Column:
    """Trim spaces (only spaces) and lower-case."""
    return F.lower(F.trim(c))


def upper_key(c: Column) -> Column:
    """Trim spaces (only spaces) and upper-case."""
    return F.upper(F.trim(c))


def strip_quotes(c: Column) -> Column:
    """Remove every double quote."""
    return F.translate(c, '"', "")


def full_name(first: Column, last: Column) -> Column:
    """First and last name with one space; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)
