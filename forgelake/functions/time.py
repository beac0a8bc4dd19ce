"""Time column expressions.

All calendar arithmetic here is done on epoch values, so a UTC day, hour or
Sunday-start week comes out the same whatever the session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time: full date, 'T', full time, optional fraction, 'Z' or a
# numeric offset.  The letters may be lower case.
RFC3339_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rfc3339(c) -> Column:
    """Parse RFC 3339 text to a timestamp (an instant); anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(RFC3339_PATTERN), F.try_to_timestamp(F.upper(c)))


def ts_literal(text: str) -> Column:
    """A timestamp literal for an ISO time with offset, independent of session zone."""
    value = datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_midnight(ts) -> Column:
    """The UTC midnight starting the day of an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY) * MICROS_PER_DAY)


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_weekday(ts) -> Column:
    """Day of week in UTC, 0 = Sunday ... 6 = Saturday (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY)
    return F.pmod(days + 4, F.lit(7)).cast("int")


def week_start(d) -> Column:
    """The Sunday on or before a date."""
    d = _col(d)
    return F.date_sub(d, F.pmod(F.unix_date(d) + 4, F.lit(7)).cast("int"))


def utc_week_start(ts) -> Column:
    """The Sunday (UTC) starting the week of an instant."""
    return week_start(utc_date(ts))


def epoch_seconds_ts(c) -> Column:
    """Seconds after 1970-01-01T00:00Z as a timestamp."""
    return F.timestamp_seconds(_col(c))


def day_of(ts) -> Column:
    """The UTC day of an instant, as a date."""
    return utc_date(ts)
