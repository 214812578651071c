"""Numeric helpers for device and operator input, and for the optical frequency grid."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    least,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

# The frequency grid has 12.5 GHz slots, of which the band uses 384.
SLOTS_PER_THZ = 80
SLOT_GHZ = 12.5
FIRST_BAND_SLOT = 15304
LAST_BAND_SLOT = 15687

_INTEGER = r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z"


def integer_text(text: Column) -> Column:
    """Parse a 32-bit integer, optionally signed or padded; other text (``3.0``) becomes null."""
    return regexp_extract(text, _INTEGER, 1).try_cast("int")


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return when(is_finite(value), value)


def clamp_to_finite(value: Column) -> Column:
    """Make a non-negative value finite: 0 if null, the largest double if it overflowed."""
    return least(zeroifnull(value), lit(sys.float_info.max))


def zero_below(value: Column, tolerance: float) -> Column:
    """Treat values with a magnitude below ``tolerance`` as rounding error and set them to zero."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def frequency_to_slot(frequency: Column) -> Column:
    """Convert a frequency in THz to the nearest grid slot."""
    return floor(frequency * SLOTS_PER_THZ + 0.5).try_cast("int")


def round_to_float32(value: Column) -> Column:
    """Round ``value`` to 32-bit float precision and return it as a double."""
    return value.cast("float").cast("double")
