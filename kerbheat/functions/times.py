"""Column expressions for wall-clock timestamps.

Taxi meters record local time without a time zone. These functions use only ``timestamp_ntz`` and ``date``, so
pickup times are unaffected by the session time zone or daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept date-only strings, time zone suffixes and the year 0.
_TIMESTAMP_PATTERN = (
    r"^ *+(?!0000)\d{4}-\d\d?+-\d\d?+ \d\d?+:\d\d?+:\d\d?+(?:\.\d++)? *+\z"
)


def parse_time(text: Column) -> Column:
    """Read ``2012-01-15 18:04:09`` in whole seconds; null for any other form or an impossible value."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substring_index(text, ".", 1).try_cast("timestamp_ntz"),
    )


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def hour_of_week(timestamp: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(timestamp) * 24 + F.hour(timestamp)


def epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01, rounded up to a whole second."""
    return F.ceil((timestamp - _epoch()).cast("decimal(18,6)")).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert ``seconds`` from :func:`epoch_seconds` back to a wall-clock timestamp."""
    return _epoch() + F.make_dt_interval(secs=seconds)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
