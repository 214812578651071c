"""Jobs that run the streaming monitors over archived tables and return the final stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lightyard.operators import messages
from lightyard.session import work_folder
from lightyard.sources.replay import Replay
from lightyard.sources.tables import read_table, stream_table
from lightyard.streaming import polls, spectra, switches, traffic
from lightyard.streaming.base import UNTIL_CAUGHT_UP, Monitor


def _replay_monitor(
    monitor: Monitor, data_dir: str, table: str = "telemetry_messages"
) -> DataFrame:
    topic_filter = monitor.topics and col("topic").isin(*monitor.topics)
    replay = Replay.of_table(
        monitor.spark, data_dir, table, f"{monitor.folder}/replay", topic_filter
    )
    replay.play(monitor.start(replay.stream))
    return monitor.read()


def stream_current_cross_connects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each fiber switch's latest reported connections."""
    monitor = switches.CurrentCrossConnects(spark, work_folder(spark, out_dir))
    telemetry = stream_table(spark, data_dir, "telemetry_messages")
    monitor.start(telemetry, UNTIL_CAUGHT_UP).awaitTermination()
    return monitor.read()


def stream_connection_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an event for every change in a switch's connections as its snapshots arrive."""
    return _replay_monitor(
        switches.ConnectionChanges(spark, work_folder(spark, out_dir)), data_dir
    )


def stream_drift_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert for every incoming snapshot that differs from the desired connections."""
    desired = read_table(spark, data_dir, "connection_state")
    return _replay_monitor(
        switches.DriftAlerts(spark, work_folder(spark, out_dir), desired), data_dir
    )


def stream_commands_to_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the expected connection state from commands that may be late or duplicated."""
    initial = read_table(spark, data_dir, "connection_state")
    monitor = switches.CommandedState(spark, work_folder(spark, out_dir), initial)
    return _replay_monitor(monitor, data_dir, "switch_commands")


def stream_drop_resent_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages that were resent within six hours."""
    deduplicated = _replay_monitor(
        traffic.ResendFilter(spark, work_folder(spark, out_dir)), data_dir
    )
    return messages.decode(deduplicated).select(
        "message_id", "topic", "appended_at", "device_id", "polled_at"
    )


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report every period of more than a minute in which a device sent no messages."""
    return _replay_monitor(
        traffic.SilenceAlerts(spark, work_folder(spark, out_dir)), data_dir
    )


def stream_pair_poll_rounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pair the two snapshots of each controller's poll round, keeping unmatched snapshots."""
    devices = read_table(spark, data_dir, "devices")
    return _replay_monitor(
        traffic.PollRounds(spark, work_folder(spark, out_dir), devices), data_dir
    )


def stream_topic_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count valid, empty and invalid messages per topic in ten-minute windows of arrival time."""
    return _replay_monitor(
        traffic.TopicHealth(spark, work_folder(spark, out_dir)), data_dir
    )


def stream_attenuation_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate attenuation per wave shaper port in sliding ten-minute windows of poll time."""
    return _replay_monitor(
        spectra.AttenuationWindows(spark, work_folder(spark, out_dir)), data_dir
    )


def stream_spectrum_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each incoming spectrum by its maximum deviation in dB from a model updated online."""
    history = read_table(spark, data_dir, "wss_profile")
    monitor = spectra.SpectrumAnomalies(spark, work_folder(spark, out_dir), history)
    return _replay_monitor(monitor, data_dir)


def stream_slow_poll_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report logged polls that took over two seconds, were abandoned or are still pending."""
    monitor = polls.SlowPollAlerts(spark, work_folder(spark, out_dir))
    return _replay_monitor(monitor, data_dir, "controller_logs")
