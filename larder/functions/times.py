"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` value, whatever the session time zone.

    Built from the calendar day and the time of day, which ``timestamp_ntz``
    carries without a zone, so no conversion through the session zone (and its
    daylight-saving shifts) takes place.
    """
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), ts)
    return (
        day * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def from_epoch_micros(micros: Column) -> Column:
    """The ``timestamp_ntz`` that is ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def epoch_seconds_floor(ts: Column) -> Column:
    """Whole seconds since the epoch, cutting off the fraction."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("bigint")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` after cutting both to the second (0.9 s to 1.1 s is 1)."""
    return epoch_seconds_floor(end) - epoch_seconds_floor(start)


def day_of(ts: Column) -> Column:
    """Calendar day of a ``timestamp_ntz``."""
    return F.to_date(ts)


def mean_half_up(total: Column, count: Column) -> Column:
    """Mean of non-negative integers rounded half up to 2 places, computed exactly.

    ``(200 * total + count) div (2 * count) / 100`` avoids the binary rounding of
    a double mean, so ties such as x.xx5 always round up.
    """
    numerator = F.lit(200) * total.cast("bigint") + count.cast("bigint")
    denominator = F.lit(2) * count.cast("bigint")
    scaled = ((numerator - numerator % denominator) / denominator).cast("bigint")
    return scaled / F.lit(100.0)
