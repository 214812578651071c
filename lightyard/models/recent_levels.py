"""A model of each slot's recent attenuation, updated incrementally as readings arrive.

It holds one mergeable summary per device, slot and period. A period's level is its trimmed mean,
excluding the minimum and maximum. A reading's expected value is the median level of the few
preceding periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    when,
)

from lightyard.functions.arrays import bind
from lightyard.functions.times import MINUTE, time_bucket
from lightyard.models.baselines import rounded_db
from lightyard.operators import history

PERIOD_SECONDS = 10 * MINUTE
RETAINED_PERIODS = 3
SCHEMA = """device_id bigint, slot int, period bigint,
    n bigint, total double, low double, high double"""

_KEY = ["device_id", "slot", "period"]


def from_history(wss_profile: DataFrame) -> DataFrame:
    """Build the initial model. Periods count back from -1 so they precede any streaming period."""
    readings = history.measured_readings(wss_profile).withColumn(
        "period", time_bucket(col("polled_at"), PERIOD_SECONDS)
    )
    latest = _latest_periods(_merge(_to_summaries(readings)), RETAINED_PERIODS)
    return latest.withColumn("period", -col("age")).drop("age")


def update_model(model: DataFrame, readings: DataFrame) -> DataFrame:
    """Merge readings with columns ``device_id, slot, period, attenuation`` into the model."""
    return _merge(model.unionByName(_to_summaries(readings)))


def prune_model(model: DataFrame) -> DataFrame:
    """Keep only the state future readings need: each slot's current and most recent periods."""
    return _latest_periods(model, RETAINED_PERIODS + 1).drop("age")


def with_deviation(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``deviation`` in dB to readings already merged into the model; null for a new slot."""
    n, total = col("n"), col("total")
    level = when(n > 2, (total - col("low") - col("high")) / (n - 2)).otherwise(
        total / n
    )
    lookback_window = (
        Window.partitionBy("device_id", "slot")
        .orderBy("period")
        .rowsBetween(-RETAINED_PERIODS, -1)
    )
    median = bind(
        sort_array(collect_list(level).over(lookback_window)),
        lambda levels: get(levels, shiftright(size(levels) - 1, 1)),
    )
    expected = model.select(*_KEY, median.alias("expected"))
    deviation = rounded_db(col("attenuation")) - col("expected")
    return readings.join(expected, _KEY, "left").withColumn("deviation", deviation)


def _to_summaries(readings: DataFrame) -> DataFrame:
    value = rounded_db(col("attenuation"))
    return readings.filter(col("slot").isNotNull() & value.isNotNull()).select(
        *_KEY,
        lit(1).alias("n"),
        value.alias("total"),
        value.alias("low"),
        value.alias("high"),
    )


def _merge(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*_KEY).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _latest_periods(model: DataFrame, n_periods: int) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy("device_id", "slot").orderBy(desc("period"))
    )
    return model.withColumn("age", recency_rank).filter(col("age") <= n_periods)
