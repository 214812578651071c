"""Connected components and reachability in O(log n) iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from lightyard.operators.lookups import lookup
from lightyard.session import Scratch, pin

_STEPS_PER_PASS = 3


def component_labels(links: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for each node connected to another by ``links`` (two id columns).

    All nodes in a component share a label, which is the id of one of them. Each iteration rehashes
    the nodes and contracts each into a nearby node with a low hash. The graph is expected to shrink
    by a constant factor, so the number of iterations is logarithmic even for a long chain
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Scratch(links.sparkSession) as scratch:
        edges, n_edges = scratch.pin_and_count(
            links.toDF("a", "b")
            .filter("a <> b")
            .selectExpr("stack(2, a, b, b, a) AS (node, peer)")
            .distinct()
        )
        label_maps: list[DataFrame] = []
        while n_edges:
            label_map, previous_edges = (
                scratch.pin(_propagate_min_hash_labels(edges, salt=len(label_maps))),
                edges,
            )
            label_maps.append(label_map)
            edges, n_edges = scratch.pin_and_count(
                edges.join(label_map, "node")
                .join(label_map.toDF("peer", "peer_label"), "peer")
                .filter("label <> peer_label")
                .selectExpr("label AS node", "peer_label AS peer")
                .distinct()
            )
            scratch.release(previous_edges)

        labels = label_maps.pop() if label_maps else edges.toDF("node", "label")
        for label_map in reversed(label_maps):
            labels = label_map.join(
                labels.toDF("label", "final"), "label", "left"
            ).select("node", coalesce("final", "label").alias("label"))
        return pin(labels)


def reachable_nodes(
    scratch: Scratch, origins: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return every ``(start, node)`` reachable from ``origins``, including the origins.

    ``edges`` holds ``(node, next)``, with at most one outgoing edge per node. Paths may converge or
    enter a cycle.
    """
    visited, n_visited = scratch.pin_and_count(origins.toDF("start", "node").distinct())
    jumps = scratch.pin(edges.toDF("node", "next").dropna())
    while True:
        # Invariant: `visited` holds the first k nodes of each path, and a jump is exactly k hops.
        reached = visited
        frontier = visited
        next_jumps = jumps
        for _ in range(_STEPS_PER_PASS):
            frontier = frontier.join(jumps, "node").selectExpr("start", "next AS node")
            reached = reached.union(frontier)
            next_jumps = next_jumps.join(
                jumps.toDF("next", "beyond"), "next"
            ).selectExpr("node", "beyond AS next")
        stale_dfs = (visited, jumps)
        n_previous = n_visited
        visited, n_visited = scratch.pin_and_count(reached.distinct())
        if n_visited == n_previous:
            return visited
        jumps = scratch.pin(next_jumps)
        scratch.release(*stale_dfs)


def _propagate_min_hash_labels(edges: DataFrame, salt: int) -> DataFrame:
    """Label each node with the lowest-hash node within ``_STEPS_PER_PASS`` hops."""

    def salted_hash(node_col: str) -> Column:
        return xxhash64(node_col, lit(salt))

    def select_min_hash_labels(candidates: DataFrame) -> DataFrame:
        min_label = when(
            F.min(salted_hash("label")) < salted_hash("node"),
            min_by("label", salted_hash("label")),
        )
        return candidates.groupBy("node").agg(
            min_label.otherwise(col("node")).alias("label")
        )

    labels = select_min_hash_labels(edges.withColumnRenamed("peer", "label"))
    for _ in range(_STEPS_PER_PASS - 1):
        peer_labels = labels.toDF("peer", "label")
        labels = select_min_hash_labels(
            lookup(edges, peer_labels, ["peer"], "left", spread_by="node")
        )
    return labels
