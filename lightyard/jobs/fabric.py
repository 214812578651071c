"""Reports on the graph of desired connections and fiber links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lightyard.fabric import cabling, light_paths, outages, routes
from lightyard.plans import drift
from lightyard.sources.tables import read_table


def _read_current_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return cabling.get_latest_links(read_table(spark, data_dir, "fiber_links"))


def _read_desired_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connection_state")


def trace_light_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every light path end to end and compute its length and loss."""
    return light_paths.trace_paths(
        _read_desired_state(spark, data_dir), _read_current_links(spark, data_dir)
    )


def find_light_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cross-connects that form cycles in the fabric."""
    return light_paths.find_rings(
        _read_desired_state(spark, data_dir), _read_current_links(spark, data_dir)
    )


def switch_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the light paths and other switches that an outage of each switch would affect."""
    return outages.compute_outage_impact(
        _read_desired_state(spark, data_dir), _read_current_links(spark, data_dir)
    )


def broken_light_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each planned light path against the latest switch reports and find its first break."""
    desired = _read_desired_state(spark, data_dir)
    drift_results = drift.compare_to_desired(
        desired, read_table(spark, data_dir, "telemetry_messages")
    )
    return light_paths.find_path_breaks(
        desired, _read_current_links(spark, data_dir), drift_results
    )


def light_path_loss_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fiber loss of each light path into a wave shaper, plus its channel loss there."""
    return light_paths.compute_loss_budget(
        trace_light_paths(spark, data_dir),
        read_table(spark, data_dir, "devices"),
        read_table(spark, data_dir, "wss_profile"),
    )


def cabling_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cabling records that need an on-site check, such as two fibers into one port."""
    return cabling.find_defects(
        _read_current_links(spark, data_dir), read_table(spark, data_dir, "devices")
    )


def fabric_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of devices and fiber links."""
    return cabling.find_connected_components(
        _read_current_links(spark, data_dir), read_table(spark, data_dir, "devices")
    )


def least_loss_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum fiber loss from the core switches to every reachable device."""
    core_switches = routes.find_core_switches(read_table(spark, data_dir, "devices"))
    return routes.find_least_loss_routes(
        _read_current_links(spark, data_dir), core_switches
    )
