"""Time helpers. Timestamps are ``timestamp_ntz`` values in UTC; durations are in microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from quoteloom.functions.numbers import as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
POLL_INTERVAL = 10 * MINUTE

# ISO 8601 with seconds, an optional fraction down to microseconds, and an explicit offset.
INSTANT_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 string with an explicit offset as a timestamp; other strings become null."""
    text = as_column(text)
    return when(
        text.rlike(INSTANT_PATTERN), text.try_cast("timestamp").cast("timestamp_ntz")
    )


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return unix_micros(as_column(timestamp).cast("timestamp"))


def from_micros(micros: Column | str) -> Column:
    return timestamp_micros(micros).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in microseconds."""
    return to_micros(end) - to_micros(start)


def abs_micros_between(left: Column | str, right: Column | str) -> Column:
    """Return the absolute difference between two timestamps in microseconds."""
    return F.abs(micros_between(left, right))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return from_micros(to_micros(timestamp) + micros)


def floor_to_interval(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros``."""
    micros = to_micros(timestamp)
    return from_micros(micros - pmod(micros, lit(interval_micros)))


def interval_index(timestamp: Column | str, interval_micros: int) -> Column:
    """Return the index of the interval containing the timestamp, counted from the Unix epoch."""
    micros = to_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(interval_micros)), lit(interval_micros)
    )


def now() -> Column:
    """Return the start time of the current query, used as the load timestamp."""
    return current_timestamp().cast("timestamp_ntz")
