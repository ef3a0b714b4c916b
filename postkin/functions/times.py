"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def timestamp_literal(text: str) -> Column:
    """Create a TIMESTAMP_NTZ literal from an ISO date or datetime string."""
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    seconds = (timestamp - timestamp_literal("1970-01-01")).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )
