"""Calendar fields of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp (days since the epoch, floored)."""
    c = F.col(c) if isinstance(c, str) else c
    days = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_year(c: Column | str) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_date(c))


def utc_midnight_after(day: Column) -> Column:
    """The instant at which a UTC calendar day ends (midnight UTC of the next day)."""
    return F.timestamp_micros((F.unix_date(day) + 1).cast("long") * F.lit(MICROS_PER_DAY))
