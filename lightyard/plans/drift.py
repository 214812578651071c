"""Detect drift between the desired connections and those that switches report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    greatest,
    inline,
    inline_outer,
    row_number,
    when,
    zeroifnull,
)

from lightyard.feeds import FIBER_SWITCH
from lightyard.operators import messages
from lightyard.operators.lookups import lookup_device
from lightyard.plans.state import INGRESS_KEY, render_payloads


def switch_snapshots(telemetry: DataFrame) -> DataFrame:
    """Decode fiber switch snapshots, converting each profile to a ``state`` keyed by ingress."""
    snapshots = messages.snapshot_messages(messages.decode(telemetry, FIBER_SWITCH))
    return snapshots.withColumn("state", messages.extract_routes(col("profile"))).drop(
        "profile"
    )


def compare_to_desired(state: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Classify the drift of every ingress in the desired state or its switch's latest snapshot."""
    latest = messages.latest_snapshots(switch_snapshots(telemetry))
    reported = latest.select(
        "device_id", inline("state").alias("port_in", "observed_port_out")
    )
    poll_times = latest.selectExpr("device_id", "polled_at AS observed_at")
    desired = col("desired_port_out")
    observed = col("observed_port_out")
    verdict = (
        when(col("observed_at").isNull(), "unobserved")
        .when(observed.isNull(), "missing")
        .when(desired.isNull(), "unexpected")
        .when(desired != observed, "misrouted")
        .otherwise("in_sync")
    )
    return (
        state.withColumnRenamed("port_out", "desired_port_out")
        .join(reported, INGRESS_KEY, "full")
        .transform(lookup_device, poll_times, "left", spread_by="port_in")
        .withColumn("verdict", verdict)
    )


def restore_requests(
    state: DataFrame, telemetry: DataFrame, assumed: DataFrame | None = None
) -> DataFrame:
    """Build the requests that restore each drifted switch: ordered DELETEs, then one PATCH.

    Switches with no desired connections are treated as unmanaged and skipped. A switch that has not
    reported is treated as in sync or, if ``assumed`` is given, as having the connections in it.
    """
    drift = compare_to_desired(state, telemetry)
    needs_patch = col("verdict").isin("missing", "misrouted")
    if assumed is not None:
        drift = drift.join(
            assumed.selectExpr(*INGRESS_KEY, "port_out AS assumed"), INGRESS_KEY, "left"
        )
        needs_patch |= expr(
            "verdict = 'unobserved' AND NOT assumed <=> desired_port_out"
        )
    deletes = (
        drift.filter("verdict = 'unexpected'")
        .join(state.select("device_id").distinct(), "device_id", "left_semi")
        .selectExpr("device_id", "'DELETE' AS http_method", "port_in AS pair_id")
    )
    patches = render_payloads(
        drift.filter(needs_patch).selectExpr(
            *INGRESS_KEY, "desired_port_out AS port_out", "port_in AS seq"
        )
    ).selectExpr("device_id", "'PATCH' AS http_method", "payload")
    # Window partitions are bounded: at most one DELETE per pair in the device's latest snapshot,
    # plus one PATCH.
    request_window = Window.partitionBy("device_id").orderBy(asc_nulls_last("pair_id"))
    return deletes.unionByName(patches, allowMissingColumns=True).select(
        "device_id",
        row_number().over(request_window).alias("step_no"),
        "http_method",
        "pair_id",
        "payload",
    )


def drifted_snapshots(snapshots: DataFrame, state: DataFrame) -> DataFrame:
    """Return the :func:`switch_snapshots` that differ from the state, with counts by drift type."""
    snapshot_key = ["device_id", "polled_at", "message_id"]
    desired_counts = state.groupBy("device_id").agg(F.count("*").alias("n_desired"))
    counts = {
        "n_missing": zeroifnull("n_desired") - col("n_shared"),
        "n_unexpected": col("n_reported") - col("n_shared"),
        "n_misrouted": col("n_differing"),
    }
    return (
        snapshots.select(
            *snapshot_key, inline_outer("state").alias("port_in", "reported")
        )
        .join(state, INGRESS_KEY, "left")
        .groupBy(*snapshot_key)
        .agg(
            F.count("reported").alias("n_reported"),
            F.count("port_out").alias("n_shared"),
            count_if(col("reported") != col("port_out")).alias("n_differing"),
        )
        .transform(lookup_device, desired_counts, "left", spread_by="message_id")
        .select(
            *snapshot_key,
            *(count.cast("int").alias(name) for name, count in counts.items()),
        )
        .filter(greatest(*counts) > 0)
    )
