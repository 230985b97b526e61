"""Date and timestamp helpers, independent of the session and system time zones."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def day_after(day: date) -> date:
    """Return the next day, leaving the sentinel 9999-12-31 unchanged to avoid overflow."""
    return day if day == date.max else day + timedelta(days=1)


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the local date at the start of a timestamp string, ignoring its UTC offset."""
    return parse_iso_date(substring(text, 1, len("yyyy-MM-dd")))


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its UTC-aligned ``interval``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_to_micros(interval))))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    one_day = timedelta(days=1)
    epoch_days = unix_micros(floor_time(timestamp, one_day)) / _to_micros(one_day)
    return date_from_unix_date(epoch_days.cast("int"))


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional multiple of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / _to_micros(unit)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
