"""Time-zone independent date arithmetic.

Every date in the warehouse is a UTC calendar date. These expressions work on the epoch value of a
timestamp, so they give the same answer whatever ``spark.sql.session.timeZone`` is, and they stay
plain arithmetic inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    # Whole epoch seconds (floored) divided by a small integer: exact in double arithmetic.
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    hours = F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_HOUR))
    return F.timestamp_seconds(hours * F.lit(SECONDS_PER_HOUR))


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(d, "month")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (dates), as BIGINT; negatives are kept."""
    return F.datediff(later, earlier).cast("long")


def months_between_dates(later: Column, earlier: Column) -> Column:
    """Whole calendar months between two month starts, as INT."""
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")
