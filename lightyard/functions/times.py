"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, make_dt_interval, when

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
# Epoch seconds of the first and last second of the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def seconds(amount: float) -> Column:
    """Return an interval of ``amount`` seconds."""
    return expr(f"INTERVAL '{amount:.6f}' SECOND")


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` alone would apply the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so it stays the same across task retries."""
    return timestamp_ntz_literal(datetime.now(timezone.utc).replace(tzinfo=None))


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr(_MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(time: Column) -> Column:
    return micros_between(expr(_EPOCH), time)


def from_epoch_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def epoch_seconds(time: Column) -> Column:
    """Return seconds since the Unix epoch as an exact decimal."""
    return (time - expr(_EPOCH)).cast("decimal(20,6)")


def from_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds into a timestamp rounded to microseconds; null outside years 1-9999."""
    epoch_secs = text.try_cast("decimal(18,6)")
    return when(
        epoch_secs.between(*_EPOCH_SECONDS_RANGE),
        expr(_EPOCH) + make_dt_interval(secs=epoch_secs),
    )


def time_bucket(time: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains ``time``, counted from year 1."""
    return call_function("div", time - expr(_YEAR_ONE), seconds(width_seconds))


def time_bucket_start(time: Column, width_seconds: int) -> Column:
    """Truncate ``time`` to a multiple of ``width_seconds``."""
    return expr(_YEAR_ONE) + seconds(width_seconds) * time_bucket(time, width_seconds)
