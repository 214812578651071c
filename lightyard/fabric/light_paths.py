"""Trace light paths through cross-connects and the fibers between them.

A *hop* is one cross-connect, keyed by device and ingress port. It has at most one successor, so
paths can merge but never split, and each either terminates or enters a ring (a cycle). A *subpath*
aggregates consecutive hops. Self-joining subpaths (pointer jumping) multiplies their length, so a
path of n hops takes about log n iterations, with no limit on n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from lightyard.feeds import WAVE_SHAPER
from lightyard.functions.numbers import finite_or_null
from lightyard.operators.history import SNAPSHOT_KEY, latest_polls
from lightyard.operators.lookups import lookup
from lightyard.operators.spectrum import channels
from lightyard.session import Scratch, pin

_JOINS_PER_ITERATION = 4
# Columns that are summed along a path, if present.
_SUM_COLUMNS = ("n_hops", "loss_db", "n_unmeasured", "n_broken", "n_unobserved")


def _hop_struct(device_col: str, port_col: str) -> Column:
    return struct(col(device_col).alias("device_id"), col(port_col).alias("port_in"))


def build_hops(state: DataFrame, links: DataFrame) -> DataFrame:
    """Return each hop as a subpath of length one, with its ``next`` hop or its path's ``end``."""
    egresses = links.withColumnsRenamed(
        {"from_device": "device_id", "from_port": "port_out"}
    )
    ingresses = state.select(
        col("device_id").alias("to_device"),
        col("port_in").alias("to_port"),
        _hop_struct("device_id", "port_in").alias("next"),
    )
    is_linked = col("to_device").isNotNull()
    loss = finite_or_null(col("loss_db"))
    outgoing_links = egresses.join(ingresses, ["to_device", "to_port"], "left")
    return state.join(outgoing_links, ["device_id", "port_out"], "left").select(
        _hop_struct("device_id", "port_in").alias("hop"),
        "next",
        lit(1).cast("bigint").alias("n_hops"),
        zeroifnull(loss).alias("loss_db"),
        (is_linked & loss.isNull()).cast("bigint").alias("n_unmeasured"),
        struct(
            when(is_linked, "fiber").otherwise("open").alias("ending"),
            coalesce("to_device", "device_id").alias("end_device"),
            coalesce("to_port", "port_out").alias("end_port"),
        ).alias("end"),
        _hop_struct("device_id", "port_in").alias("lowest"),
        lit(0).cast("bigint").alias("steps_to_lowest"),
        lit(False).alias("has_lapped"),
    )


def _has_next_hop() -> Column:
    return col("next").isNotNull()


def _extend_subpaths(subpaths: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each unfinished subpath with the one in ``suffixes`` that starts at its next hop.

    If both have the same lowest hop, that hop was visited twice, so the subpath covers a full ring.
    """
    suffix_lookup = suffixes.select(
        col("hop").alias("joint"), struct(*suffixes.columns[1:]).alias("far")
    )
    merge_exprs = [
        f"{name} + zeroifnull(far.{name}) AS {name}"
        for name in _SUM_COLUMNS
        if name in subpaths.columns
    ]
    if "break_hop" in subpaths.columns:
        merge_exprs.append("coalesce(break_hop, n_hops + far.break_hop) AS break_hop")
        merge_exprs.append("coalesce(break_at, far.break_at) AS break_at")
    # Finished subpaths use their own hop as a dummy join key and discard the match. This avoids
    # skew, since null keys would all land in one partition.
    return (
        subpaths.withColumn("joint", coalesce("next", "hop"))
        .join(suffix_lookup, "joint", "left")
        .withColumn("far", when(_has_next_hop(), col("far")))
        .selectExpr(
            "hop",
            "far.next",
            *merge_exprs,
            "coalesce(far.end, end) AS end",
            "least(lowest, far.lowest) AS lowest",
            """IF(far.lowest < lowest, n_hops + far.steps_to_lowest, steps_to_lowest)
                AS steps_to_lowest""",
            "coalesce(far.has_lapped OR far.lowest = lowest, has_lapped) AS has_lapped",
        )
        .select(*subpaths.columns)
    )


def _traverse_subpaths(scratch: Scratch, subpaths: DataFrame) -> DataFrame:
    """Extend subpaths until each has terminated or traversed a full ring.

    Non-terminating subpaths all grow at the same rate, so their ``next`` hops are exactly the hops
    on rings.
    """
    is_active = _has_next_hop() & ~col("has_lapped")
    subpaths, n_active = scratch.pin_and_count(subpaths, is_active)
    while n_active:
        previous = subpaths
        extended = subpaths.filter(_has_next_hop())
        for _ in range(_JOINS_PER_ITERATION - 1):
            extended = _extend_subpaths(extended, subpaths)
        combined = extended.union(subpaths.filter(~_has_next_hop())).hint("rebalance")
        subpaths, n_active = scratch.pin_and_count(combined, is_active)
        scratch.release(previous)
    return subpaths


def _filter_ring_hops(traversed: DataFrame) -> DataFrame:
    return traversed.join(_get_successors(traversed), "hop", "left_semi")


def _get_successors(subpaths: DataFrame) -> DataFrame:
    return subpaths.select(col("next").alias("hop")).dropna().distinct()


def find_path_starts(hops: DataFrame) -> DataFrame:
    """Return the hops that have no predecessor."""
    return hops.join(_get_successors(hops), "hop", "left_anti")


def find_rings(state: DataFrame, links: DataFrame) -> DataFrame:
    """Return every hop on a ring, with the ring's lowest hop and the number of steps from it."""
    with Scratch(state.sparkSession) as scratch:
        ring_hops = pin(
            _filter_ring_hops(_traverse_subpaths(scratch, build_hops(state, links)))
        )
    ring_sizes = ring_hops.groupBy("lowest").agg(
        count("*").cast("int").alias("ring_size")
    )
    return lookup(ring_hops, ring_sizes, ["lowest"], "left", spread_by="hop").select(
        "hop.*",
        col("lowest.device_id").alias("ring_device"),
        col("lowest.port_in").alias("ring_port"),
        "ring_size",
        pmod(-col("steps_to_lowest"), "ring_size").cast("int").alias("step_no"),
    )


def _build_full_paths(hops: DataFrame) -> DataFrame:
    """Aggregate single hops into one row per path, counting each reachable hop once."""
    sum_cols = [name for name in _SUM_COLUMNS if name in hops.columns]
    break_cols = [name for name in hops.columns if name.startswith("break_")]
    with Scratch(hops.sparkSession) as scratch:
        hops = scratch.pin(hops)
        traversed = _traverse_subpaths(scratch, hops)

        # Re-traverse paths that enter a ring, treating each ring hop as a terminal node that
        # carries the totals for the whole ring.
        ring_hops = _filter_ring_hops(traversed).select(
            "hop", col("lowest").alias("ring"), struct("*")
        )
        ring_hops = ring_hops.toDF("hop", "ring", "around")
        ring_totals = (
            hops.join(ring_hops, "hop")
            .groupBy("ring")
            .agg(struct(*(F.sum(name).alias(name) for name in sum_cols)).alias("lap"))
        )
        loop_path_hops = (
            hops.join(traversed.filter(_has_next_hop()), "hop", "left_semi")
            .join(
                lookup(ring_hops, ring_totals, ["ring"], "left", spread_by="hop"),
                "hop",
                "left",
            )
            .withColumns(
                {
                    "next": when(col("lap").isNull(), col("next")),
                    "end": lit(None).cast(hops.schema["end"].dataType),
                    **{name: coalesce(col("lap")[name], name) for name in sum_cols},
                    **{
                        name: coalesce(col("around")[name], name) for name in break_cols
                    },
                }
            )
            .select(*hops.columns)
        )
        subpaths = traversed.filter(~_has_next_hop()).union(
            _traverse_subpaths(scratch, loop_path_hops)
        )
        paths = pin(subpaths.join(_get_successors(hops), "hop", "left_anti"))
    return paths.selectExpr(
        "hop.device_id AS start_device", "hop.port_in AS start_port", "*"
    )


def trace_paths(state: DataFrame, links: DataFrame) -> DataFrame:
    """Return the length, loss and endpoint of the full path from each hop with no predecessor."""
    return _build_full_paths(build_hops(state, links)).select(
        "start_device",
        "start_port",
        col("n_hops").cast("int"),
        coalesce("end.ending", lit("loop")).alias("ending"),
        "end.end_device",
        "end.end_port",
        "loss_db",
        col("n_unmeasured").cast("int"),
    )


def find_path_breaks(state: DataFrame, links: DataFrame, drift: DataFrame) -> DataFrame:
    """Report broken and unobserved hops per planned path, using the ``verdict`` in ``drift``."""
    verdicts = drift.select(_hop_struct("device_id", "port_in").alias("hop"), "verdict")
    is_broken = col("verdict").isin("missing", "misrouted")
    drift_cols = {
        "n_broken": is_broken.cast("bigint"),
        "n_unobserved": (col("verdict") == "unobserved").cast("bigint"),
        "break_hop": when(is_broken, col("n_hops")),
        "break_at": when(is_broken, struct("hop", "verdict")),
    }
    hops = (
        build_hops(state, links)
        .join(verdicts, "hop")
        .withColumns(drift_cols)
        .drop("verdict")
    )
    status = when(col("n_broken") > 0, "broken").when(
        col("n_unobserved") > 0, "unverified"
    )
    return _build_full_paths(hops).select(
        "start_device",
        "start_port",
        *(
            col(name).cast("int")
            for name in ("n_hops", "n_broken", "n_unobserved", "break_hop")
        ),
        col("break_at.hop.device_id").alias("break_device"),
        col("break_at.hop.port_in").alias("break_port"),
        col("break_at.verdict").alias("break_kind"),
        status.otherwise("intact").alias("path_status"),
    )


def compute_loss_budget(
    paths: DataFrame, devices: DataFrame, wss_profile: DataFrame
) -> DataFrame:
    """Compute per-channel loss for traced paths that end at a wave shaper.

    Channels are those on the path's end port in the shaper's latest poll. A path without a channel
    gets one row with ``first_slot`` set to -1.
    """
    latest = pin(latest_polls(wss_profile))
    renames = {"device_id": "end_device", "port_number": "end_port"}
    shapers = devices.filter(col("kind") == WAVE_SHAPER.kind).select("device_id")
    shapers = shapers.join(latest, "device_id", "left").withColumnsRenamed(renames)
    active_channels = channels(
        lookup(wss_profile, latest, SNAPSHOT_KEY, "left_semi", spread_by="id")
    )
    active_channels = active_channels.drop("polled_at").withColumnsRenamed(renames)
    start = struct("start_device", "start_port")
    return (
        lookup(
            paths.filter("ending = 'fiber'"),
            shapers,
            ["end_device"],
            "inner",
            spread_by=start,
        )
        .transform(
            lookup, active_channels, list(renames.values()), "left", spread_by=start
        )
        .selectExpr(
            *(
                "start_device",
                "start_port",
                "coalesce(first_slot, -1) AS first_slot",
                "last_slot",
            ),
            *("end_device", "end_port", "polled_at", "n_unmeasured"),
            "loss_db AS fiber_loss_db",
            "mean_attenuation AS channel_loss_db",
            "loss_db + mean_attenuation AS total_loss_db",
            "loss_db + max_attenuation AS worst_loss_db",
        )
    )
