"""Impact analysis for switch outages.

Chains of hops with no merge point are contracted into *segments*, as all their hops carry the same
paths. Paths are counted per segment, so a trunk shared by many paths is expanded only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from lightyard.fabric.light_paths import find_path_starts, build_hops
from lightyard.operators.graphs import component_labels, reachable_nodes
from lightyard.operators.lookups import lookup
from lightyard.session import Scratch, pin


def compute_outage_impact(state: DataFrame, links: DataFrame) -> DataFrame:
    """Count the paths through each switch and the other switches on those paths."""
    with Scratch(state.sparkSession) as scratch:
        hops = _assign_segments(
            scratch, scratch.pin(build_hops(state, links).select("hop", "next"))
        )
        starts = find_path_starts(hops).select("hop", "segment")
        hop_edges = hops.dropna().join(
            hops.selectExpr("hop AS next", "segment AS beyond"), "next"
        )
        segment_edges = hop_edges.filter("segment <> beyond").select(
            "segment", "beyond"
        )
        path_segments = reachable_nodes(scratch, starts, segment_edges).toDF(
            "start", "segment"
        )

        segment_devices = scratch.pin(
            hops.groupBy("segment", "hop.device_id").agg(count("*").alias("n"))
        )
        # Switches that appear only on the same single segment are equivalent and share a group.
        is_single_segment = count("*") == 1
        group_key = struct(
            F.min("segment").alias("on"),
            when(~is_single_segment, col("device_id")).alias("of"),
        )
        device_groups = scratch.pin(
            segment_devices.groupBy("device_id").agg(group_key.alias("group"))
        )
        group_segments = scratch.pin(
            segment_devices.join(device_groups, "device_id")
            .select("group", "segment")
            .distinct()
        )

        segment_sizes = segment_devices.groupBy("segment").agg(
            F.sum("n").alias("n_hops"), count("*").alias("n_devices")
        )
        path_lengths = (
            lookup(
                path_segments, segment_sizes, ["segment"], "inner", spread_by="start"
            )
            .groupBy("start")
            .agg(F.sum("n_hops").cast("int").alias("length"))
        )
        path_stats = (
            group_segments.join(path_segments, "segment")
            .select("group", "start")
            .distinct()
            .transform(lookup, path_lengths, ["start"], "inner", spread_by="group")
            .groupBy("group")
            .agg(count("*").alias("n_paths"), F.max("length").alias("longest_path"))
        )
        affected = group_segments.join(
            _find_segment_pairs_sharing_path(path_segments), "segment"
        ).select("group", "other")
        affected = scratch.pin(affected.toDF("group", "segment").distinct())
        totals = path_stats.join(
            _count_devices(affected, segment_devices, segment_sizes), "group"
        )
        start_counts = starts.groupBy("hop.device_id").agg(count("*").alias("n_own"))
        return pin(
            lookup(device_groups, totals, ["group"], "inner", spread_by="device_id")
            .join(start_counts, "device_id", "left")
            .selectExpr(
                "device_id",
                "n_paths",
                "n_paths - zeroifnull(n_own) AS n_transit_paths",
                "n_devices - 1 AS n_other_devices",
                "longest_path",
            )
        )


def _assign_segments(scratch: Scratch, hops: DataFrame) -> DataFrame:
    predecessors = (
        hops.dropna()
        .groupBy("next")
        .agg(F.min("hop").alias("hop"), count("*").alias("n"))
    )
    labels = component_labels(predecessors.filter("n = 1").select("hop", "next")).toDF(
        "hop", "label"
    )
    return scratch.pin(
        hops.join(labels, "hop", "left").selectExpr(
            "hop", "next", "coalesce(label, hop) AS segment"
        )
    )


def _find_segment_pairs_sharing_path(path_segments: DataFrame) -> DataFrame:
    """Return the ``(segment, other)`` pairs that share at least one path.

    Paths never split, so one segment's paths are a subset of the other's. It is therefore enough
    to follow one representative path per segment.
    """
    representative_paths = path_segments.groupBy("segment").agg(
        F.min("start").alias("start")
    )
    return representative_paths.join(
        path_segments.toDF("start", "other"), "start"
    ).selectExpr("stack(2, segment, other, other, segment) AS (segment, other)")


def _count_devices(
    affected: DataFrame, segment_devices: DataFrame, segment_sizes: DataFrame
) -> DataFrame:
    """Count the distinct devices on each group's ``affected`` segments.

    The segment with the most devices contributes its precomputed count instead of being expanded.
    """
    largest_segments = (
        lookup(affected, segment_sizes, ["segment"], "inner", spread_by="group")
        .groupBy("group")
        .agg(F.max(struct("n_devices", "segment")).alias("top"))
        .selectExpr("group", "top.segment AS widest", "top.n_devices")
    )
    remaining_counts = (
        lookup(affected, largest_segments, ["group"], "inner", spread_by="segment")
        .filter("segment <> widest")
        .join(segment_devices, "segment")
        .join(
            segment_devices.withColumnRenamed("segment", "widest"),
            ["widest", "device_id"],
            "left_anti",
        )
        .groupBy("group")
        .agg(count_distinct("device_id").alias("n_further"))
    )
    return largest_segments.join(remaining_counts, "group", "left").selectExpr(
        "group", "n_devices + zeroifnull(n_further) AS n_devices"
    )
