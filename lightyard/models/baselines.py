"""Unsupervised baseline spectra for each wave shaper, and snapshot deviations from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, max_by, percentile, rint, sqrt

from lightyard.functions.numbers import (
    finite_or_null,
    clamp_to_finite,
    frequency_to_slot,
)
from lightyard.operators import history
from lightyard.operators.history import SNAPSHOT_KEY
from lightyard.operators.partitions import spread

FEATURES = ["score", "peak_db", "rms_db", "swing_db"]

_STEPS_PER_DB = 128
# Noise floor added to each slot's IQR so that low-variance slots do not get inflated scores.
_NOISE_DB = 0.5


def rounded_db(attenuation: Column) -> Column:
    """Round finite attenuation of any magnitude to the nearest 1/128 dB.

    Sums of the quantized values do not depend on row order. Hardware reports few distinct values,
    so an exact median needs only a small, mergeable histogram, however many readings a slot has.
    """
    rounded = finite_or_null(rint(attenuation * _STEPS_PER_DB)) / _STEPS_PER_DB
    return coalesce(rounded, finite_or_null(attenuation))


def model_inputs(wss_profile: DataFrame) -> DataFrame:
    """Return all clean readings as ``slot`` and ``db``, with null ``db`` where not measured."""
    return history.clean_readings(wss_profile).select(
        *SNAPSHOT_KEY,
        frequency_to_slot(col("frequency")).alias("slot"),
        rounded_db(col("attenuation")).alias("db"),
    )


def _repartition_by_slot(inputs: DataFrame) -> DataFrame:
    return spread(inputs, inputs.count(), "device_id", "slot")


def fit(inputs: DataFrame) -> DataFrame:
    """Compute the median and interquartile range per device and slot, robust to rare faults."""
    quartiles = percentile("db", [0.25, 0.5, 0.75])
    by_slot = _repartition_by_slot(inputs).groupBy("device_id", "slot")
    return by_slot.agg(
        quartiles[1].alias("level_db"),
        clamp_to_finite(quartiles[2] - quartiles[0]).alias("spread_db"),
    )


def deviation_features(inputs: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute :data:`FEATURES` per snapshot: always finite, and 0 with no comparable readings.

    ``score`` is the largest absolute residual of any slot, scaled by its IQR plus the noise floor.
    """
    residual = col("db") - col("level_db")
    features = {
        "score": F.max(F.abs(residual) / (col("spread_db") + _NOISE_DB)),
        "peak_db": F.max(F.abs(residual)),
        "rms_db": sqrt(avg(residual * residual)),
        "swing_db": F.max(residual) - F.min(residual),
    }
    return (
        _repartition_by_slot(inputs)
        .join(baselines.hint("merge"), ["device_id", "slot"], "left")
        .groupBy(*SNAPSHOT_KEY)
        .agg(*(clamp_to_finite(features[name]).alias(name) for name in FEATURES))
    )


def latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest operator-assigned label for each labeled poll."""
    return labels.groupBy(*SNAPSHOT_KEY).agg(
        max_by("faulty", "label_id").alias("faulty")
    )
