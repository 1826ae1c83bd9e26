"""Time parsing and calendar / daypart expressions, all in UTC.

Parts of a timestamp are computed from its epoch seconds, so they do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadlens.settings import DAYPARTS

# Status times look like "Wed Oct 11 02:53:22 +0000 2017"; the weekday is dropped
# because the parser rejects day-name patterns.
STATUS_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def parse_status_time(text: Column) -> Column:
    """Parse a status ``created_at`` string into a timestamp; null if unparsable."""
    return F.try_to_timestamp(F.substring(text, F.lit(5), F.length(text)), F.lit(STATUS_TIME_PATTERN))


def _seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_minute_of_day(ts: Column) -> Column:
    return F.floor(F.pmod(_seconds(ts), F.lit(86400)) / 60).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(_seconds(ts) / 86400).cast("int"))


def utc_weekday(ts: Column) -> Column:
    """1 for Monday through 7 for Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(F.floor(_seconds(ts) / 86400) + 3, F.lit(7)) + 1).cast("int")


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_day_of_year(ts: Column) -> Column:
    return F.dayofyear(utc_date(ts))


def daypart_flag(ts: Column, part: str) -> Column:
    """1 when the UTC hour of ``ts`` lies in ``part``'s hours, else 0 (also for null)."""
    lo, hi = DAYPARTS[part]
    return F.coalesce(utc_hour(ts).between(lo, hi).cast("int"), F.lit(0))
