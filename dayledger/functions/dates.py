"""Calendar helpers. Every day and month here is a UTC calendar unit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_date(seconds: Column | str) -> Column:
    """UTC calendar day of epoch seconds (fractions allowed); NULL stays NULL.

    Pure arithmetic, so the result does not depend on the session time zone
    and out-of-range values give NULL instead of failing the job.
    """
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    days = F.floor(c / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def string_to_date(text: Column | str) -> Column:
    """ISO ``YYYY-MM-DD`` text to a date; malformed text gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("date")


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def timestamp_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp without zone (stored as UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, rounded down."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(e.cast("timestamp")) - F.unix_micros(s.cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")
