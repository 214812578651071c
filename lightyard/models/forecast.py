"""Next-day attenuation forecasts per slot, from a damped trend fitted to its daily history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    median,
    when,
)

from lightyard.functions.numbers import finite_or_null
from lightyard.models.baselines import rounded_db
from lightyard.operators import history

MIN_DAYS = 3

# Exponential decay factor: each day's weight relative to the following day's.
_DAILY_DECAY = 0.8
# A day with this many readings has full weight.
_FULL_DAY_READINGS = 10
# The ridge penalty, in squared days, that shrinks slopes from short histories toward zero.
_SLOPE_PENALTY = 5.0


def daily_levels(wss_profile: DataFrame) -> DataFrame:
    """Compute the mean and median attenuation per device, slot and day."""
    return (
        history.measured_readings(wss_profile)
        .groupBy("device_id", "slot", history.poll_date())
        .agg(
            count("*").alias("n"),
            avg("attenuation").alias("mean"),
            median(rounded_db(col("attenuation"))).alias("median"),
        )
    )


def forecast(levels: DataFrame, target_date: date | None) -> DataFrame:
    """Forecast ``target_date`` from earlier days, including the previous and actual daily means.

    The trend is fitted to daily medians so that transient faults do not skew it.
    """
    target_date_col = lit(target_date).cast("date")
    day_offset = datediff("poll_date", target_date_col)
    is_past = day_offset < 0
    # The lower bound prevents weight underflow for slots that were last seen years ago.
    recency = greatest(F.pow(lit(_DAILY_DECAY), -day_offset - 1), lit(1e-12))
    weight = when(is_past, recency * least(col("n") / _FULL_DAY_READINGS, lit(1.0)))
    x, y = day_offset.cast("double"), col("median")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = (weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)) / (
        weighted_mean(x * x)
        - weighted_mean(x) * weighted_mean(x)
        + _SLOPE_PENALTY / F.sum(weight)
    )
    last_median = max_by(y, when(is_past, day_offset))
    return (
        levels.groupBy("device_id", "slot")
        .agg(
            target_date_col.alias("target_date"),
            max_by("mean", when(is_past, day_offset)).alias("last_mean"),
            F.max(when(day_offset == 0, col("mean"))).alias("actual_mean"),
            coalesce(
                finite_or_null(weighted_mean(y) - slope * weighted_mean(x)), last_median
            ).alias("forecast"),
            count_if(is_past).alias("n_days"),
        )
        .filter(col("n_days") >= MIN_DAYS)
        .drop("n_days")
    )
