"""Monitoring and maintenance jobs for the history tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lightyard.feeds import FEEDS, Feed
from lightyard.operators import quality
from lightyard.session import run_concurrently, work_folder
from lightyard.sinks.archive import Archive
from lightyard.sinks.history import ParquetHistory
from lightyard.sinks.tables import write_table
from lightyard.sources.tables import read_table


def _union_history_reports(
    spark: SparkSession, data_dir: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = (
        report_fn(read_table(spark, data_dir, feed.table)).select(
            lit(feed.table).alias("source_table"), "*"
        )
        for feed in FEEDS
    )
    return reduce(DataFrame.union, reports)


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly poll-to-table ingestion lag and counts of late and out-of-order snapshots."""
    return _union_history_reports(spark, data_dir, quality.ingest_lag)


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily duplicates, missing device IDs, unknown devices and ID gaps in the history."""
    devices = read_table(spark, data_dir, "devices")
    return _union_history_reports(
        spark, data_dir, partial(quality.daily_defects, devices=devices)
    )


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices that account for at least 1% of a history table."""
    return _union_history_reports(spark, data_dir, quality.heavy_devices)


def approx_distinct_connections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily connection sketches and estimate distinct counts from the sketches alone."""
    sketches = write_table(
        quality.connection_sketches(read_table(spark, data_dir, "ofs_profile")),
        f"{work_folder(spark, out_dir)}/connection_sketches",
    )
    return quality.connections_per_day(sketches)


def archive_old_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retention_days: int = 3,
) -> DataFrame:
    """Archive rows older than the retention period, keeping each device's last known state live.

    Operates on the history tables in ``out_dir``, which start as copies of those in ``data_dir``.
    Returns row counts per storage tier, device and date.
    """
    work_dir = work_folder(spark, out_dir)

    def archive_feed(feed: Feed) -> DataFrame:
        live = ParquetHistory(spark, f"{work_dir}/{feed.table}", feed)
        live.adopt(read_table(spark, data_dir, feed.table))
        archive = Archive(spark, f"{work_dir}/archive/{feed.table}", feed)
        archive.take_from(live, retention_days)
        return (
            live.read_dated()
            .withColumn("tier", lit("live"))
            .union(archive.read().withColumn("tier", lit("archive")))
            .groupBy(
                lit(feed.table).alias("source_table"), "tier", "device_id", "row_date"
            )
            .agg(
                count("*").alias("n_rows"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(archive_feed, feed) for feed in FEEDS)),
    )
