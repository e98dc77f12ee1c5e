"""Epoch text, instants and calendar days, independent of the session time zone.

Quotes carry their time as epoch seconds in text. Some senders add a fraction (``'1735744205.5'``),
send milliseconds, or send nothing usable. The rules here:

* the epoch is the whole-second part of a trimmed ``[-]digits[.digits]`` text;
* it must fall in years 1 to 9999 (so a millisecond value gives NULL);
* days and wall clocks are computed from the epoch by arithmetic or on zone-free
  ``TIMESTAMP_NTZ`` values, so ``spark.sql.session.timeZone`` never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = r"^(-?[0-9]+)(\.[0-9]+)?\z"
# First and last second of years 1 to 9999, UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(text: Column | str) -> Column:
    """BIGINT epoch seconds of a text, fraction dropped; NULL if unusable or outside years 1-9999."""
    # No match extracts '', which try_cast turns into NULL, so one regex evaluation suffices.
    seconds = F.regexp_extract(F.trim(_col(text)), EPOCH_TEXT, 1).try_cast("bigint")
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def epoch_to_instant(seconds: Column | str) -> Column:
    """TIMESTAMP instant of BIGINT epoch seconds."""
    return F.timestamp_seconds(_col(seconds))


def epoch_utc_day(seconds: Column | str) -> Column:
    """UTC calendar DATE of BIGINT epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def instant_utc_day(ts: Column | str) -> Column:
    """UTC calendar DATE of a TIMESTAMP, whatever the session zone."""
    return epoch_utc_day(F.unix_seconds(_col(ts)))


def epoch_to_wall_clock(seconds: Column | str, tz: str) -> Column:
    """TIMESTAMP_NTZ wall clock of epoch seconds in zone ``tz``."""
    utc_wall = F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_day(seconds: Column | str, tz: str) -> Column:
    """Calendar DATE of epoch seconds on the wall clock of ``tz``."""
    return epoch_to_wall_clock(seconds, tz).cast("date")


def format_epoch(seconds: Column | str, tz: str = "UTC", pattern: str = DATETIME_PATTERN) -> Column:
    """Epoch seconds rendered with ``pattern`` on the wall clock of ``tz``."""
    wall = epoch_to_wall_clock(seconds, tz)
    # date_format would read the wall clock in the session's zone, where an hour may be missing
    return wall.cast("string") if pattern == DATETIME_PATTERN else F.date_format(wall, pattern)


# 'yyyy-MM-dd HH:mm:ss', nothing before or after.
LOCAL_DATETIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"


def parse_offset_timestamp(text: Column | str, offset: str = "-03:00") -> Column:
    """Instant of a ``yyyy-MM-dd HH:mm:ss`` wall-clock text read at a fixed UTC offset.

    Any other shape, or an impossible date, gives NULL.
    """
    t = _col(text)
    parts = [F.regexp_extract(t, LOCAL_DATETIME_TEXT, i).cast("int") for i in range(1, 7)]
    made = F.try_make_timestamp(*parts[:5], parts[5].cast("decimal(16,6)"), F.lit(offset))
    return F.when(t.rlike(LOCAL_DATETIME_TEXT), made)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (BIGINT)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
