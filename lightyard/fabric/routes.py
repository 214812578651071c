"""Shortest paths by fiber loss, for planning new circuits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    struct,
)

from lightyard.feeds import FIBER_SWITCH
from lightyard.functions.numbers import is_finite
from lightyard.operators.lookups import least_per_key
from lightyard.session import Scratch, pin

_COST_COLUMNS = ("loss_centi_db", "n_links")
_ITERATIONS_PER_MERGE = 16
_STEPS_PER_ITERATION = 4
# Shortcut edges take extra passes to build, so they are deferred until routes prove to be long.
_ITERATIONS_WITHOUT_SHORTCUTS = 8


def find_core_switches(devices: DataFrame) -> DataFrame:
    """Return the fiber switches with the highest port count."""
    switches = devices.filter(col("kind") == FIBER_SWITCH.kind)
    max_port_count = switches.agg(F.max("port_count")).scalar()
    return switches.filter(col("port_count") == max_port_count).select("device_id")


def find_least_loss_routes(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the minimum loss from any source to each reachable device; ties go to the fewest links.

    Runs Bellman-Ford on integer hundredths of a dB, so that ties are exact; a scaled loss that
    overflows 64 bits raises an error. Each iteration propagates and writes only the routes that
    just improved, and the search stops when there are none.
    """
    loss = col("loss_db")
    centi_db = coalesce(
        (loss.try_cast("decimal(20,2)") * 100).try_cast("bigint"),
        raise_error(format_string("A loss of %s dB is too large to add up.", loss)),
    )
    with Scratch(links.sparkSession) as scratch:
        edges = scratch.pin(
            links.filter(is_finite(loss) & (loss >= 0))
            .filter("from_device <> to_device")
            .groupBy("from_device", "to_device")
            .agg(F.min(centi_db).alias("loss"), lit(1).alias("length"))
        )
        shortcut_batches = _generate_shortcuts(scratch, edges)
        improved = scratch.pin(
            sources.selectExpr(
                "device_id", "0L AS loss_centi_db", "0 AS n_links", "true AS is_new"
            )
        )
        known_routes = improved
        for iteration in count(1):
            candidates = improved.filter("is_new")
            for _ in range(_STEPS_PER_ITERATION):
                candidates = _extend_routes(candidates, edges)
            candidates = scratch.pin(candidates)
            improved, n_active = scratch.pin_and_count(
                _filter_improved_routes(candidates, known_routes), col("is_new")
            )
            scratch.release(candidates)
            known_routes = known_routes.union(improved)
            if not n_active:
                return pin(
                    least_per_key(
                        known_routes.drop("is_new"), ["device_id"], *_COST_COLUMNS
                    )
                )
            if iteration % _ITERATIONS_PER_MERGE == 0:
                known_routes = scratch.pin(
                    least_per_key(known_routes, ["device_id"], *_COST_COLUMNS)
                )
            shortcuts = (
                next(shortcut_batches, None)
                if iteration >= _ITERATIONS_WITHOUT_SHORTCUTS
                else None
            )
            if shortcuts is not None:
                edges = edges.union(shortcuts)


def _filter_improved_routes(
    candidates: DataFrame, known_routes: DataFrame
) -> DataFrame:
    """Return the candidates that cost less than every known route to their device.

    Known routes to devices without a candidate are scanned but not aggregated.
    """
    best_costs = (
        known_routes.join(candidates, "device_id", "semi")
        .groupBy("device_id")
        .agg(F.min(struct(*_COST_COLUMNS)).alias("best"))
    )
    is_improved = col("best").isNull() | (struct(*_COST_COLUMNS) < col("best"))
    return (
        candidates.join(best_costs, "device_id", "left")
        .filter(is_improved)
        .drop("best")
    )


def _extend_routes(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax edges once, keeping the lowest-cost route per device. Ties keep the existing route."""
    return (
        routes.join(edges, expr("device_id = from_device AND is_new"), "left")
        .selectExpr("""stack(2,
                device_id, loss_centi_db, n_links, false,
                to_device, loss_centi_db + loss, n_links + length, true
            ) AS (device_id, loss_centi_db, n_links, is_new)""")
        .filter(col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.min(struct("loss_centi_db", "n_links", "is_new")).alias("best"))
        .select("device_id", "best.*")
    )


def _generate_shortcuts(scratch: Scratch, edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges of 2, 4, 8... fibers via relays (devices with at most two neighbors).

    Each shortcut is a real route, so results are unchanged, but a chain of n relays is traversed in
    about log n steps. A shortcut has at most one extension, so the number per batch never grows.
    """
    undirected_expr = (
        "stack(2, from_device, to_device, to_device, from_device) AS (joint, peer)"
    )
    relays, n_relays = scratch.pin_and_count(
        edges.selectExpr(undirected_expr)
        .distinct()
        .groupBy("joint")
        .count()
        .filter("count <= 2")
    )
    shortcuts = edges.selectExpr(
        "*", "to_device AS second", "from_device AS next_to_last"
    )
    join_condition = expr("to_device = joint AND far.second <> next_to_last")
    for _ in range(n_relays.bit_length()):
        suffixes = shortcuts.selectExpr(
            "from_device AS joint", "struct(*) AS far"
        ).join(relays, "joint")
        shortcuts, n_shortcuts = scratch.pin_and_count(
            shortcuts.join(suffixes, join_condition).selectExpr(
                "from_device",
                "far.to_device",
                "loss + far.loss AS loss",
                "length + far.length AS length",
                "second",
                "far.next_to_last",
            )
        )
        if not n_shortcuts:
            return
        yield shortcuts.select(*edges.columns)
