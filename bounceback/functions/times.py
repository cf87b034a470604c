"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``datediff`` counts date boundaries, and ``timestampdiff`` truncates toward zero and is affected by
daylight saving time, so these functions use interval subtraction instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Sentinel that sorts after any valid timestamp, with room to add a lookback without overflow.
_NULLS_LAST_MICROS = 2**62

# ISO 8601 date with optional time, fractional seconds and offset. Group 1 excludes the offset.
_ISO_TIME = (
    r"\A((?!0000)\d{4}-\d{2}-\d{2}"
    r"(?:\z|[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?))"
    r"(?:Z|[+-]\d{2}:\d{2})?\z"
)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal without time zone conversion."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def parse_naive_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, dropping its offset without converting; null if malformed."""
    return F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return elapsed_micros(start, end) / MICROS_PER_HOUR


def whole_days(start: Column, end: Column) -> Column:
    """Count 24-hour days from ``start`` to ``end``, rounding down: 23 hours is 0, -1 hour is -1."""
    interval = end - start
    truncated_days = F.extract(F.lit("DAY"), interval)
    return truncated_days - (interval < F.make_dt_interval(truncated_days)).cast("int")


def shift_days(moment: Column, days: int) -> Column:
    """Add a number of 24-hour days to ``moment``; negative values subtract."""
    return moment + F.make_dt_interval(F.lit(days))


def month_start(moment: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(moment.cast("date"), "month")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(_EPOCH) + F.expr(_MICROSECOND) * F.unix_micros(
        timestamp
    )


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return elapsed_micros(timestamp_ntz_literal(_EPOCH), moment)


def epoch_micros_nulls_last(moment: Column) -> Column:
    """Return ``epoch_micros``, replacing nulls with a sentinel far beyond any valid timestamp."""
    return F.coalesce(epoch_micros(moment), F.lit(_NULLS_LAST_MICROS))
