"""Wall-clock arithmetic that does not depend on the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert a ``timestamp_ntz`` through the session time zone, which
shifts times that fall in the spring daylight saving gap. These expressions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    make_dt_interval,
    minute,
    month,
    second,
    substring,
    unix_date,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"


def wall_clock(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _floor_to_day(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Return the wall-clock microseconds since 1970-01-01."""
    micros_since_midnight = ((ts - _floor_to_day(ts)) * MICROS_PER_SECOND).cast("long")
    return (
        unix_date(ts.cast("date")).cast("long") * MICROS_PER_DAY + micros_since_midnight
    )


def epoch_hour(ts: Column) -> Column:
    """Return the index of the wall-clock hour containing ``ts``, counted from 1970-01-01."""
    return unix_date(ts.cast("date")) * 24 + F.hour(ts)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an :func:`epoch_hour`."""
    return wall_clock(_EPOCH) + make_dt_interval(hours=hour.cast("int"))


def floor_to_hour(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return hour_start(epoch_hour(ts))


def floor_to_second(ts: Column) -> Column:
    """Truncate ``ts`` to the second."""
    return _floor_to_day(ts) + make_dt_interval(
        hours=F.hour(ts), mins=minute(ts), secs=second(ts)
    )


def month_number(ts: Column) -> Column:
    """Return the calendar month as a yyyyMM integer."""
    day = ts.cast("date")
    return year(day) * 100 + month(day)


def is_plausible_offset(offset_hours: Column) -> Column:
    """Return true if the UTC offset is between -24 and 24 hours, inclusive."""
    return offset_hours.between(-24, 24)


def to_utc(local_ts: Column, offset_hours: Column) -> Column:
    """Convert a local time to UTC, rounding the offset to whole minutes. Return null for an out-of-range offset."""
    minutes = when(
        is_plausible_offset(offset_hours), F.round(offset_hours * 60).cast("int")
    )
    return local_ts - make_dt_interval(mins=minutes)


def parse_leading_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd date at the start of ``text``, or return null if it is missing or invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_wall_clock(text: Column) -> Column:
    """Parse the first 19 characters of an ISO timestamp, or return null. A date without a time parses as midnight."""
    is_iso_format = text.rlike(_ISO_DATE_PATTERN + r"(?:\z|T\d\d:\d\d:\d\d)")
    return when(is_iso_format, substring(text, 1, 19).try_cast("timestamp_ntz"))


def parse_offset(text: Column) -> Column:
    """Parse a ``+hh:mm`` or ``-hh:mm`` UTC offset as signed hours, or return null."""
    minutes = substring(text, 2, 2).try_cast("int") * 60 + substring(
        text, 5, 2
    ).try_cast("int")
    sign = when(text.startswith("-"), -1).otherwise(1)
    return when(text.rlike(r"\A[+-]\d\d:\d\d\z"), sign * minutes / 60)
