"""Jobs that process controller logs and report on polling health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lightyard.operators import availability, logs
from lightyard.session import work_folder
from lightyard.sinks.logs import LogStore
from lightyard.sources.folders import read_log_folder
from lightyard.sources.tables import read_table


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "controller_logs")


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poll_responses")


def controller_logs_to_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load log records into a table and quarantine all other lines.

    Reads the text files in ``files_dir`` if given. Previously loaded lines are skipped,
    so the job can be rerun as files grow and are rotated.
    """
    store = LogStore(spark, work_folder(spark, out_dir))
    if files_dir:
        store.load_files(read_log_folder(spark, files_dir))
    else:
        store.load_table(_read_log_lines(spark, data_dir))
    return store.records.read()


def filter_log_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route log records to a controller's console and file sinks by log level."""
    routed = logs.route_by_level(
        logs.records(_read_log_lines(spark, data_dir)), logs.CONTROLLER_OUTPUTS
    )
    return routed.select(
        "sink", *logs.LINE_KEY, "logged_at", "log_level", "level_rank", "message"
    )


def poll_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged poll with its duration, which is null if the poll never completed."""
    return logs.poll_spans(_read_log_lines(spark, data_dir))


def poll_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency percentiles and unfinished polls for each device in the logs."""
    return logs.latency_report(poll_spans(spark, data_dir))


def controller_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fleet's logged errors by cause."""
    return logs.error_digest(_read_log_lines(spark, data_dir))


def logged_plan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plans rejected by switches; controllers log these failures but never report them."""
    return logs.plan_results(_read_log_lines(spark, data_dir))


def controller_clock_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backward jumps in log timestamps, around which durations are unreliable."""
    return logs.find_clock_regressions(_read_log_lines(spark, data_dir))


def explain_empty_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which empty snapshots were caused by a failed poll rather than an idle device."""
    return logs.explain_empty_snapshots(
        read_table(spark, data_dir, "telemetry_messages"),
        _read_log_lines(spark, data_dir),
        read_table(spark, data_dir, "devices"),
    )


def fleet_availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily poll response rate per device, per site and for the fleet."""
    return availability.daily_rollup(
        _read_polls(spark, data_dir), read_table(spark, data_dir, "devices")
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's consecutive failed polls into outages, with their time to recovery."""
    return availability.outage_episodes(_read_polls(spark, data_dir))


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which several devices at one site were unreachable at the same time."""
    return availability.site_outages(
        _read_polls(spark, data_dir), read_table(spark, data_dir, "devices")
    )


def polling_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's polling runs and the regularity of their poll intervals."""
    return availability.polling_runs(read_table(spark, data_dir, "telemetry_messages"))
