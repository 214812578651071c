"""Classify fiber switch commands, replay them into state, and verify them against polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from lightyard.functions.markup import read_pairs
from lightyard.functions.outcomes import HTTP_ERROR, OK, command_outcome
from lightyard.functions.times import HOUR, MICROS_PER_SECOND, seconds, seconds_between
from lightyard.operators import history
from lightyard.operators.lookups import least_per_key, lookup
from lightyard.operators.partitions import spread
from lightyard.operators.series import (
    Series,
    with_events_within,
    with_running_aggregates,
)
from lightyard.plans.state import CONNECTION_KEY, INGRESS_KEY

STEP_SCHEMA = """device_id bigint, port_in int, port_out int, if_free boolean,
    turn struct<issued_at: timestamp_ntz, command_id: bigint, place: int>"""


def classify_results(commands: DataFrame, retry_seconds: int = 60) -> DataFrame:
    """Return each command's outcome, the status its caller received, and when a retry succeeded."""
    request_key = ["device_id", "http_method", "pair_id", "payload"]
    outcome = col("outcome")
    issued_at = col("issued_at")
    # A rejected DELETE returns no status to its caller, as if it had never reached the switch.
    has_status = (outcome == OK) | (
        (outcome == HTTP_ERROR) & (col("http_method") != "DELETE")
    )
    classified = commands.withColumn("outcome", command_outcome()).withColumn(
        "returned_status", when(has_status, col("http_status"))
    )
    succeeded = classified.filter(outcome == OK)
    one_microsecond = 1 / MICROS_PER_SECOND
    failed = with_events_within(
        classified.filter(outcome != OK).dropDuplicates(["command_id"]),
        succeeded.select(*request_key, issued_at).distinct(),
        request_key,
        start=issued_at + seconds(one_microsecond),
        event_time=issued_at,
        span_seconds=retry_seconds - one_microsecond,
    )
    output_cols = [
        "command_id",
        "device_id",
        "http_method",
        "outcome",
        "returned_status",
    ]
    return failed.select(
        *output_cols, col("first_event_at").alias("recovered_at")
    ).unionByName(succeeded.select(*output_cols).distinct(), allowMissingColumns=True)


def accepted_deletes(commands: DataFrame) -> DataFrame:
    """Return accepted DELETE commands. ``port_in`` is null for those that clear the device."""
    return commands.filter(
        (col("http_method") == "DELETE") & (command_outcome() == OK)
    ).select("command_id", "device_id", "issued_at", col("pair_id").alias("port_in"))


def accepted_pairs(commands: DataFrame) -> DataFrame:
    """Extract the port pairs from accepted PATCH and POST commands with a valid payload."""
    accepted = commands.filter(
        col("http_method").isin("PATCH", "POST") & (command_outcome() == OK)
    )
    return accepted.select(
        "*", posexplode(read_pairs(col("payload"))).alias("place", "pair")
    ).select("command_id", "device_id", "issued_at", "http_method", "place", "pair.*")


def steps(commands: DataFrame) -> DataFrame:
    """Convert accepted commands to individual steps, with ``turn`` as their sort key.

    A step connects an ingress to an egress, or disconnects it if ``port_out`` is null. A null
    ``port_in`` matches every ingress. A POST step applies only to a free ingress (``if_free``).
    """
    accepted = accepted_pairs(commands).unionByName(accepted_deletes(commands), True)
    return accepted.select(
        *CONNECTION_KEY,
        col("http_method").eqNullSafe("POST").alias("if_free"),
        struct("issued_at", "command_id", "place").alias("turn"),
    )


def initial_steps(state: DataFrame) -> DataFrame:
    """Convert a state to steps with an all-null ``turn``, so they sort before any command."""
    turn_type = "STRUCT<issued_at: TIMESTAMP_NTZ, command_id: BIGINT, place: INT>"
    return state.selectExpr(
        *CONNECTION_KEY,
        "false AS if_free",
        f"CAST(struct(NULL, NULL, NULL) AS {turn_type}) AS turn",
    )


def prune_superseded_steps(all_steps: DataFrame) -> DataFrame:
    """Drop the steps that can no longer affect the state, regardless of late-arriving commands.

    An unconditional step supersedes all earlier steps on its ingress or, for a clear, on its
    device. This uses only aggregations and joins, with no sequential replay per device.
    """
    unconditional = (
        all_steps.filter("NOT if_free")
        .groupBy(*INGRESS_KEY, "if_free")
        .agg(max_by("port_out", "turn").alias("port_out"), F.max("turn").alias("turn"))
    )

    def drop_superseded(
        candidates: DataFrame, cutoffs: DataFrame, keys: list[str]
    ) -> DataFrame:
        is_superseded = col("turn") < col("limit")
        cutoff_per_key = cutoffs.select(*keys, col("turn").alias("limit"))
        return (
            lookup(
                candidates,
                cutoff_per_key,
                keys,
                "left",
                spread_by=struct("port_in", "turn"),
            )
            .filter(~is_superseded.eqNullSafe(True))
            .drop("limit")
        )

    conditional = drop_superseded(
        all_steps.filter("if_free").distinct(), unconditional, INGRESS_KEY
    )
    clears = unconditional.filter(col("port_in").isNull())
    return drop_superseded(
        unconditional.unionByName(conditional), clears, ["device_id"]
    )


def apply_steps(pruned: DataFrame) -> DataFrame:
    """Compute the resulting connections from the output of :func:`prune_superseded_steps`.

    Each ingress is set by its earliest step with a non-null ``port_out``.
    """
    return least_per_key(
        pruned.filter(col("port_out").isNotNull()), INGRESS_KEY, "turn"
    ).select(*CONNECTION_KEY, "turn.command_id", col("turn.issued_at").alias("set_at"))


def confirmations(
    commands: DataFrame, ofs_profile: DataFrame, wait_seconds: int = 300
) -> DataFrame:
    """Check if each requested pair appeared in a poll within ``wait_seconds`` after its command."""
    requested = (
        accepted_pairs(commands)
        .groupBy("command_id", "port_in", "device_id", "issued_at")
        .agg(max_by("port_out", "place").alias("port_out"))
    )
    stored = history.usable_rows(ofs_profile)
    polls = stored.select(*history.SNAPSHOT_KEY).distinct()
    readings = history.first_copies(
        spread(stored, ofs_profile.count(), *history.SNAPSHOT_KEY)
    )
    # Force a sort-merge join: Spark estimates the size of the exploded pairs from the number of
    # commands and would otherwise broadcast them.
    observations = lookup(
        readings.withColumnsRenamed({"port1": "port_in", "port2": "port_out"}),
        requested.select(*CONNECTION_KEY).distinct().hint("merge"),
        CONNECTION_KEY,
        "left_semi",
        spread_by="polled_at",
    )

    def match_events(
        probes: DataFrame, events: DataFrame, keys: list[str]
    ) -> DataFrame:
        return with_events_within(
            probes,
            events,
            keys,
            start=col("issued_at"),
            event_time=col("polled_at"),
            span_seconds=wait_seconds,
        )

    with_snapshot_counts = match_events(requested, polls, ["device_id"]).select(
        *requested.columns, col("n_events").alias("n_snapshots")
    )
    confirmed_at = col("first_event_at")
    verdict = (
        when(col("n_snapshots") == 0, "unobserved")
        .when(confirmed_at.isNotNull(), "confirmed")
        .otherwise("not_seen")
    )
    return match_events(with_snapshot_counts, observations, CONNECTION_KEY).select(
        "command_id",
        "port_in",
        "device_id",
        "port_out",
        "n_snapshots",
        confirmed_at.alias("confirmed_at"),
        seconds_between(col("issued_at"), confirmed_at).alias("delay_seconds"),
        verdict.alias("verdict"),
    )


def unexplained(
    change_log: DataFrame, commands: DataFrame, grace_seconds: int = 5
) -> DataFrame:
    """Return the changes with no matching command between the previous and the current poll.

    Only the latest matching command as of the current poll is needed, so a running maximum is used.
    A removal needs two lookups: one for a delete of its ingress and one for a device-wide clear.
    """
    change_cols = [
        *history.SNAPSHOT_KEY,
        "port_in",
        "previous_polled_at",
        "old_port_out",
        "new_port_out",
    ]
    port = col("port_in")
    ingresses = when(col("new_port_out").isNull(), array(port, lit(None))).otherwise(
        array(port)
    )
    lookups = change_log.select(
        "device_id",
        explode(ingresses).alias("ingress"),
        col("new_port_out").alias("egress"),
        col("polled_at").alias("at"),
        struct(*change_cols).alias("change"),
    )
    issued = (
        steps(commands).select(*CONNECTION_KEY, "turn.issued_at", lit(None)).distinct()
    )
    is_command = col("change").isNull()
    return (
        with_running_aggregates(
            lookups.union(issued),
            Series.by_time(
                ["device_id", "ingress", "egress"], "at", "change", width=HOUR
            ),
            {"commanded_at": (F.max, when(is_command, col("at")))},
        )
        .filter(~is_command)
        .groupBy("change")
        .agg(F.max("commanded_at").alias("commanded_at"))
        .filter(
            col("commanded_at").isNull()
            | (
                col("commanded_at")
                < col("change.previous_polled_at") - seconds(grace_seconds)
            )
        )
        .select("change.*")
    )
