"""Reports on the stored history of the fiber switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lightyard.operators import cross_connects
from lightyard.session import work_folder
from lightyard.sinks.tables import write_table
from lightyard.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ofs_profile")


def cross_connect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connections that were added, removed or rerouted between consecutive polls."""
    return cross_connects.changes(_history(spark, data_dir))


def connection_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history as one validity interval per uninterrupted connection."""
    path = f"{work_folder(spark, out_dir)}/connection_intervals"
    return write_table(cross_connects.intervals(_history(spark, data_dir)), path)


def cross_connects_at_day_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each switch's last known cross-connects as of the end of each day."""
    return cross_connects.at_day_end(_history(spark, data_dir))


def port_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ports that a switch reported as connected to multiple ports at once."""
    return cross_connects.port_conflicts(_history(spark, data_dir))


def port_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily port utilization per switch for capacity planning."""
    devices = read_table(spark, data_dir, "devices")
    return cross_connects.daily_utilization(_history(spark, data_dir), devices)


def flapping_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingress ports whose connection changed three or more times within a minute."""
    return cross_connects.flapping_ports(cross_connect_changes(spark, data_dir))
