"""UTC timestamp expressions that are independent of the session time zone.

Tables store UTC as ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and casts convert these values
via the session time zone, which shifts them around daylight saving transitions; these functions do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import CalendarIntervalType

from feedtide.functions.columns import as_column, with_value

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_CLOCK_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_micros(utc: Column | str) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", as_column(utc) - _epoch(), expr("INTERVAL '0.000001' SECOND")
    )


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def duration_micros(duration: str) -> Column:
    """Convert an interval string such as ``"5 minutes"`` to microseconds."""
    return epoch_micros(_epoch() + lit(duration).cast(CalendarIntervalType()))


def period_number(utc: Column | str, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period of ``period_micros`` microseconds that contains a timestamp."""
    micros = epoch_micros(utc)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def period_start(period_index: Column | str, period_micros: int) -> Column:
    """Return the UTC start timestamp of the period with the given index."""
    return from_epoch_micros(as_column(period_index) * period_micros)


def floor_time(utc: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed-length period."""
    return period_start(period_number(utc, period_micros), period_micros)


def to_instant(utc: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to Spark's time-zone-aware ``timestamp``, which watermarks require."""
    return timestamp_micros(epoch_micros(utc))


def to_utc(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``; the inverse of :func:`to_instant`."""
    return from_epoch_micros(unix_micros(instant))


def parse_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` (or ``T``-separated) with optional fractional seconds and offset; null if invalid.

    Timestamps without an offset are treated as UTC. The format is validated first because Spark's cast also
    accepts partial timestamps such as ``2025``.
    """
    text = as_column(text)
    with_offset = when(text.rlike(rf"{_CLOCK_TIME}{_OFFSET}\z"), text).when(
        text.rlike(rf"{_CLOCK_TIME}\z"), concat(text, lit("Z"))
    )
    return to_utc(with_offset.try_cast("timestamp"))


def parse_iso_time(text: Column | str) -> Column:
    """Like :func:`parse_time`, but ``T``-separated timestamps may omit seconds and use ``+01`` or ``+0100`` offsets."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?![:\d])", "$1:00")
    with_offset_minutes = regexp_replace(with_seconds, r"(T[\d:.]+[+-]\d\d)\z", "$1:00")
    normalized = regexp_replace(
        with_offset_minutes, r"(T[\d:.]+[+-]\d\d)(\d\d)\z", "$1:$2"
    )
    return coalesce(parse_time(text), with_value(normalized, parse_time))


def format_time(utc: Column | str) -> Column:
    """Format a UTC timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff+00:00``, omitting fractional seconds if zero."""
    text = as_column(utc).cast("string")
    padded = rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    return concat(when(text.contains("."), padded).otherwise(text), lit("+00:00"))


def parse_tweet_date(text: Column | str) -> Column:
    """Parse a timestamp like ``Mon Apr 01 15:59:29 UTC 2024`` and convert it from its zone to UTC; null if invalid."""
    without_weekday = regexp_extract(text, r"\A[A-Za-z]{3} (.+)\z", 1)
    return to_utc(try_to_timestamp(without_weekday, lit("MMM dd HH:mm:ss z yyyy")))
