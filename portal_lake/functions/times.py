"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def utc_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``, returning null outside the years 1 to 9999."""
    timestamp = F.timestamp_add("SECOND", seconds, utc_literal(datetime(1970, 1, 1)))
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return the number of milliseconds from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) * 1000).cast("bigint")
