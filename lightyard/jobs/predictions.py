"""Jobs that fit a model and apply it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lightyard.functions.times import DAY, timestamp_ntz_literal, seconds
from lightyard.models import baselines, classifiers, forecast, peer_groups
from lightyard.operators.history import SNAPSHOT_KEY
from lightyard.session import pin, work_folder
from lightyard.sinks.tables import write_table
from lightyard.sources.tables import read_table


def _cutoff_before_last_poll(df: DataFrame, days: int) -> Column:
    return timestamp_ntz_literal(df.agg(F.max("polled_at")).first()[0]) - seconds(
        days * DAY
    )


def spectrum_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each wave shaper's baseline spectrum and score every snapshot by its distance from it.

    Operator labels are joined after scoring, for evaluation only.
    """
    inputs = pin(baselines.model_inputs(read_table(spark, data_dir, "wss_profile")))
    baseline_spectra = write_table(
        baselines.fit(inputs), f"{work_folder(spark, out_dir)}/baselines"
    )
    labels = baselines.latest_labels(read_table(spark, data_dir, "spectrum_labels"))
    return (
        baselines.deviation_features(inputs, baseline_spectra)
        .join(labels, list(SNAPSHOT_KEY), "left")
        .select(*SNAPSHOT_KEY, "faulty", "score")
    )


def spectrum_fault_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a fault classifier on operator labels and score the last two days' labeled spectra."""
    folder = work_folder(spark, out_dir)
    labels = read_table(spark, data_dir, "spectrum_labels")
    inputs = pin(baselines.model_inputs(read_table(spark, data_dir, "wss_profile")))
    baseline_spectra = write_table(baselines.fit(inputs), f"{folder}/baselines")
    return classifiers.train_and_predict(
        pin(classifiers.fault_examples(inputs, baseline_spectra, labels)),
        "faulty",
        _cutoff_before_last_poll(labels, days=2),
        f"{folder}/fault_model",
    )


def poll_failure_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the failure probability of each poll in the last day from prior device history."""
    responses = read_table(spark, data_dir, "poll_responses")
    return classifiers.train_and_predict(
        pin(classifiers.poll_examples(responses)),
        "failed",
        _cutoff_before_last_poll(responses, days=1),
        f"{work_folder(spark, out_dir)}/poll_failure_model",
    )


def attenuation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each slot's attenuation on the latest day from the preceding days."""
    levels = pin(forecast.daily_levels(read_table(spark, data_dir, "wss_profile")))
    return forecast.forecast(levels, levels.agg(F.max("poll_date")).first()[0])


def cluster_wave_shapers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wave shapers into four groups by usage, for peer comparison."""
    features = peer_groups.usage_features(read_table(spark, data_dir, "wss_profile"))
    return peer_groups.with_clusters(pin(features))
