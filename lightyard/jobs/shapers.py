"""Reports on the stored history of the wave shapers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lightyard.feeds import WAVE_SHAPER
from lightyard.operators import attenuation, messages, spectrum
from lightyard.session import work_folder
from lightyard.sinks.tables import write_table
from lightyard.sources.history import read_changed_days
from lightyard.sources.replay import range_ends
from lightyard.sources.tables import read_table
from lightyard.streaming.rollup import HourlyRollup


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wss_profile")


def current_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wave shaper's frequency-to-port routing from its latest message."""
    return messages.current_spectrum(read_table(spark, data_dir, "telemetry_messages"))


def spectrum_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slots that were lit, blocked, rerouted or retuned between consecutive polls."""
    return spectrum.changes(_history(spark, data_dir))


def spectrum_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's optical channels with their center frequency, width and loss."""
    return spectrum.channels(_history(spark, data_dir))


def spectrum_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fragmentation of the free spectrum and where a 50 GHz channel would fit."""
    return spectrum.fragmentation(_history(spark, data_dir))


def spectral_tilt_and_ripple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the flatness of each stored spectrum as tilt and ripple."""
    return spectrum.tilt_and_ripple(_history(spark, data_dir))


def group_delay_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the group delay per port and day."""
    return spectrum.group_delay(_history(spark, data_dir))


def compact_spectrum_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history with consecutive identical spectra deduplicated."""
    path = f"{work_folder(spark, out_dir)}/compact_spectra"
    return write_table(spectrum.compact(_history(spark, data_dir)), path)


def attenuation_hourly_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, increments: int = 3
) -> DataFrame:
    """Refresh and return the stored hourly attenuation rollup.

    Rows are processed incrementally by write time, so an interrupted run keeps its progress.
    """
    rollup = HourlyRollup(spark, f"{work_folder(spark, out_dir)}/hourly_attenuation")
    history = read_changed_days(spark, data_dir, WAVE_SHAPER, rollup.refreshed_until())
    for cutoff in range_ends(history, "created_at", increments):
        rollup.refresh(history, cutoff)
    return rollup.read()


def attenuation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that deviate by more than 2 dB from their slot's recent baseline."""
    return attenuation.outliers(_history(spark, data_dir))


def attenuation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slot's attenuation drift in dB per day, an indicator of aging hardware."""
    return attenuation.drift(_history(spark, data_dir))


def approx_attenuation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide attenuation quantiles per day and 0.5 THz band."""
    return attenuation.approximate_quantiles(_history(spark, data_dir))
