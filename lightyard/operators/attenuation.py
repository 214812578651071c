"""Attenuation over time: summary statistics, outlier detection and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    floor,
    get,
    lag,
    least,
    lit,
    percentile_approx,
    regr_slope,
    row_number,
    shiftright,
    sort_array,
    when,
)

from lightyard.functions.numbers import finite_or_null, is_finite, zero_below
from lightyard.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    time_bucket_start,
    epoch_micros,
    seconds,
)
from lightyard.operators import history
from lightyard.operators.series import Series, with_neighbors
from lightyard.operators.spectrum import slot_readings

_DRIFT_NOISE = 1e-6
_BAND_GHZ = 500


def hour_start() -> Column:
    return time_bucket_start(col("polled_at"), HOUR).alias("hour_start")


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Aggregate clean readings per wave shaper port and hour of poll time."""
    attenuation = finite_or_null(col("attenuation"))
    return readings.groupBy("device_id", "port_number", hour_start()).agg(
        F.count("*").alias("n_readings"),
        count_distinct("polled_at").alias("n_polls"),
        count_if(attenuation.isNull()).alias("n_missing"),
        F.min(attenuation).alias("min_attenuation"),
        avg(attenuation).alias("mean_attenuation"),
        F.max(attenuation).alias("max_attenuation"),
    )


def _measured_slots(wss_profile: DataFrame) -> DataFrame:
    return (
        slot_readings(wss_profile)
        .filter(is_finite(col("attenuation")))
        .select("device_id", "slot", "polled_at", "port_number", "attenuation")
    )


def outliers(
    wss_profile: DataFrame,
    lookback: int = 10,
    min_history: int = 5,
    tolerance_db: float = 2.0,
) -> DataFrame:
    """Return readings that differ from their slot's trailing median by over ``tolerance_db``."""

    def trailing_median(window: WindowSpec) -> Column:
        lagged = (
            lag("attenuation", offset).over(window) for offset in range(1, lookback + 1)
        )
        count = least(row_number().over(window) - 1, lit(lookback))
        # In descending order, nulls sort last and the lower median is at index count // 2.
        sorted_desc = sort_array(array(*lagged), asc=False)
        return when(count >= min_history, get(sorted_desc, shiftright(count, 1)))

    deviation = col("attenuation") - col("baseline")
    return with_neighbors(
        _measured_slots(wss_profile),
        Series.by_time(["device_id", "slot"], "polled_at", width=HOUR),
        "baseline",
        trailing_median,
        reach=-lookback,
        keep=F.abs(deviation) > tolerance_db,
    ).withColumn("deviation", deviation)


def drift(
    wss_profile: DataFrame, min_readings: int = 5, min_span_seconds: int = DAY
) -> DataFrame:
    """Fit the least-squares slope of attenuation over time for each slot with enough history."""
    epoch_days = epoch_micros(col("polled_at")) / (DAY * MICROS_PER_SECOND)
    return (
        _measured_slots(wss_profile)
        .withColumn("day", epoch_days)
        .groupBy("device_id", "slot")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
            avg("attenuation").alias("mean_attenuation"),
            zero_below(regr_slope("attenuation", "day"), _DRIFT_NOISE).alias(
                "drift_db_per_day"
            ),
        )
        .filter(col("n_readings") >= min_readings)
        .filter(
            col("last_polled_at") - col("first_polled_at") >= seconds(min_span_seconds)
        )
    )


def approximate_quantiles(wss_profile: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate daily quantiles per 0.5 THz band using mergeable sketches.

    The relative rank error is at most ``1/accuracy``.
    """
    band = (floor(col("frequency") * (1000 // _BAND_GHZ)) * _BAND_GHZ).cast("int")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("attenuation", list(quantiles.values()), accuracy)
    return (
        wss_profile.filter(col("polled_at").isNotNull() & is_finite(col("attenuation")))
        .filter(col("frequency").between(*history.PLAUSIBLE_THZ))
        .groupBy(history.poll_date(), band.alias("band_ghz"))
        .agg(
            F.count("*").alias("n_readings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
