"""Applying a plan, rows of ``seq, device_id, port_in, port_out``, to the desired connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from lightyard.feeds import FIBER_SWITCH
from lightyard.functions.markup import render_pair, render_payload
from lightyard.functions.numbers import floor_divide, integer_text
from lightyard.operators.graphs import reachable_nodes
from lightyard.operators.lookups import lookup_device
from lightyard.operators.messages import has_required
from lightyard.plans.files import EGRESS_HEADER, INGRESS_HEADER
from lightyard.session import Scratch, pin

INGRESS_KEY = ["device_id", "port_in"]
CONNECTION_KEY = [*INGRESS_KEY, "port_out"]
VALID_VERDICTS = ("new", "reroute")

_PAYLOAD_CHUNK = 10_000


def typed_plan(plan_rows: DataFrame) -> DataFrame:
    """Parse the ports of each plan row as integers. Non-integer values become null."""
    return plan_rows.select(
        "seq",
        "device_id",
        integer_text(col(INGRESS_HEADER)).alias("port_in"),
        integer_text(col(EGRESS_HEADER)).alias("port_out"),
    )


def valid_plan(plan_rows: DataFrame) -> DataFrame:
    """Return the plan rows that have a device id and two integer ports."""
    return typed_plan(plan_rows).filter(has_required(CONNECTION_KEY))


def render_payloads(plan_df: DataFrame) -> DataFrame:
    """Render one XML payload per device, with its pairs in ascending order of integer ``seq``.

    Chunks of rows are sorted and rendered in parallel, so for a large plan the final aggregation
    only concatenates pre-rendered fragments.
    """

    def collect_sorted(sort_key: str, text: Column) -> Column:
        return sort_array(collect_list(struct(sort_key, text.alias("text"))))["text"]

    xml_pairs = collect_sorted("seq", render_pair(col("port_in"), col("port_out")))
    return (
        plan_df.groupBy(
            "device_id", floor_divide(col("seq"), _PAYLOAD_CHUNK).alias("chunk")
        )
        .agg(count("*").alias("n_pairs"), array_join(xml_pairs, "").alias("piece"))
        .groupBy("device_id")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            render_payload(collect_sorted("chunk", col("piece"))).alias("payload"),
        )
    )


def merge_connections(state_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Upsert connections (PATCH semantics): the last plan row for an ingress sets its egress.

    Returns the new state along with the applied ``seq``, ``previous_port_out`` and ``effect``.
    """
    latest_df = plan_df.groupBy(*INGRESS_KEY).agg(
        max_by("port_out", "seq").alias("planned"), F.max("seq").alias("seq")
    )
    planned = col("planned")
    previous = col("port_out")
    effect = (
        when(previous.isNull(), "inserted")
        .when(planned.isNull(), "untouched")
        .when(planned == previous, "confirmed")
        .otherwise("updated")
    )
    joined_df = state_df.select(*CONNECTION_KEY).join(latest_df, INGRESS_KEY, "full")
    return joined_df.select(
        *INGRESS_KEY,
        coalesce(planned, previous).alias("port_out"),
        effect.alias("effect"),
        "seq",
        previous.alias("previous_port_out"),
    )


def create_connections(
    state_df: DataFrame, plan_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Insert the first plan row for each ingress that is not already in use (POST semantics).

    Returns the new state and the conflicting rows, both with ``effect`` and ``seq``.
    """
    occupied_df = state_df.select(*INGRESS_KEY, lit("conflict").alias("effect"))
    candidates_df = (
        plan_df.groupBy(*INGRESS_KEY)
        .agg(min_by("port_out", "seq").alias("port_out"), F.min("seq").alias("seq"))
        .join(occupied_df, INGRESS_KEY, "left")
        .fillna({"effect": "created"})
        .select(*INGRESS_KEY, "effect", "port_out", "seq")
    )
    existing_df = state_df.select(*CONNECTION_KEY, lit("existing").alias("effect"))
    return (
        candidates_df.filter("effect = 'created'").unionByName(
            existing_df, allowMissingColumns=True
        ),
        candidates_df.filter("effect = 'conflict'"),
    )


def delete_connections(state_df: DataFrame, ingress_df: DataFrame) -> DataFrame:
    """Remove the connections matching the given ``device_id, port_in`` keys from the state."""
    return state_df.join(
        ingress_df.select(*INGRESS_KEY).distinct(), INGRESS_KEY, "left_anti"
    )


def clear_connections(state_df: DataFrame, devices: DataFrame) -> DataFrame:
    """Remove all connections of the given devices from the state."""
    device_ids_df = devices.select("device_id").distinct()
    return lookup_device(state_df, device_ids_df, "left_anti", spread_by="port_in")


def dry_run(plan_rows: DataFrame, state_df: DataFrame, devices: DataFrame) -> DataFrame:
    """Simulate merging the plan and return a ``verdict`` per row, without changing the state."""
    switches_df = devices.filter(col("kind") == FIBER_SWITCH.kind).select(
        "device_id", "kind", col("port_count").cast("bigint").alias("size")
    )
    size = col("size")
    in_range = col("port_in").between(1, size) & col("port_out").between(
        size + 1, 2 * size
    )
    validation_error = (
        when(~has_required(CONNECTION_KEY), "invalid")
        .when(col("kind").isNull(), "unknown_device")
        .when(size.isNotNull() & ~in_range, "out_of_range")
    )
    enriched_df = lookup_device(
        typed_plan(plan_rows), switches_df, "left", spread_by="seq"
    )
    validated_df = enriched_df.withColumn("defect", validation_error)

    merged_df = merge_connections(state_df, validated_df.filter(col("defect").isNull()))
    duplicate_egress_df = (
        merged_df.groupBy("device_id", "port_out").count().filter("count > 1")
    )
    result = (
        when(col("count").isNotNull(), "egress_clash")
        .when(col("effect") == "confirmed", "no_change")
        .when(col("effect") == "updated", "reroute")
        .otherwise("new")
    )
    applied_df = (
        merged_df.filter(col("seq").isNotNull())
        .join(duplicate_egress_df, ["device_id", "port_out"], "left")
        .select("seq", result.alias("result"))
    )
    return validated_df.join(applied_df, "seq", "left").select(
        "seq",
        *CONNECTION_KEY,
        coalesce("defect", "result", lit("superseded")).alias("verdict"),
    )


def check_rollout(
    plan_rows: DataFrame, state_df: DataFrame, devices: DataFrame
) -> DataFrame:
    """Run :func:`dry_run` and mark valid rows that cannot be applied as ``egress_taken``.

    A dry run assumes every row is applied. In practice, an ingress whose row is rejected keeps its
    current egress. That blocks any row targeting that egress, and the blocking propagates
    transitively. Port swaps are allowed.
    """
    with Scratch(state_df.sparkSession) as scratch:
        verdicts_df = scratch.pin(dry_run(plan_rows, state_df, devices))
        valid_df = verdicts_df.filter(col("verdict").isin(*VALID_VERDICTS))
        dependencies_df = scratch.pin(
            state_df.select(*CONNECTION_KEY)
            .join(
                valid_df.selectExpr("device_id", "port_out", "seq AS waiting"),
                ["device_id", "port_out"],
            )
            .join(
                valid_df.selectExpr(*INGRESS_KEY, "seq AS freeing"), INGRESS_KEY, "left"
            )
        )
        seeds_df = dependencies_df.filter("freeing IS NULL").select(
            lit("egress_taken"), "waiting"
        )
        blocked_df = reachable_nodes(
            scratch, seeds_df, dependencies_df.select("freeing", "waiting")
        ).toDF("blocked", "seq")
        return pin(
            verdicts_df.join(blocked_df, "seq", "left").select(
                "seq", *CONNECTION_KEY, coalesce("blocked", "verdict").alias("verdict")
            )
        )
