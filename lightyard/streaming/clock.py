"""Broker time helpers. Streaming jobs never read the wall clock, so replays are deterministic.

Jobs that use broker time expect messages ordered by ``appended_at``, with a tolerance of
``GRACE_SECONDS`` for uneven consumer lag across partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lightyard.functions.times import MINUTE, timestamp_ntz_literal, seconds

MAX_DELAY_SECONDS = 10 * MINUTE
GRACE_SECONDS = MINUTE


def broker_clock(df: DataFrame, time_col: str = "appended_at") -> Column:
    """Return the latest arrival time as a literal, or ``datetime.min`` if ``df`` is empty."""
    return timestamp_ntz_literal(df.agg(F.max(time_col)).first()[0] or datetime.min)


def lookback_watermark(df: DataFrame, lookback_seconds: int) -> Column:
    """Return a lower bound on the lookback window of any message that arrives after ``df``."""
    return broker_clock(df) - seconds(lookback_seconds + GRACE_SECONDS)


def delay() -> Column:
    """Return the poll-to-broker latency, which can be negative if the sender's clock is ahead."""
    return col("appended_at") - col("polled_at")


def is_on_time(max_delay_seconds: int) -> Column:
    return F.abs(delay()) <= seconds(max_delay_seconds)
