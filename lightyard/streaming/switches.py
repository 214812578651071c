"""Streaming monitors for fiber switches: current connections, changes, drift and commanded state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, size, transform

from lightyard.feeds import FIBER_SWITCH
from lightyard.functions.markup import has_both_ports
from lightyard.operators import cross_connects, messages
from lightyard.operators.lookups import lookup_device
from lightyard.operators.series import Series, with_running_aggregates
from lightyard.plans import commands, drift
from lightyard.plans.state import INGRESS_KEY
from lightyard.schemas import TABLES
from lightyard.session import Scratch, cached
from lightyard.streaming.base import Monitor
from lightyard.streaming.state import KeyedState, SeenKeys


class CurrentCrossConnects(Monitor):
    """Maintains each switch's most recently polled connections, regardless of arrival order."""

    topics = (FIBER_SWITCH.topic,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{messages.SNAPSHOT_SCHEMA}, n_pairs int, pairs_text string"
        self.current = self.state_table("current", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        pairs = transform(
            F.filter("profile", has_both_ports),
            lambda pair: concat_ws(">", pair["port_in"], pair["port_out"]),
        )
        return (
            messages.snapshot_messages(messages.decode(stream, FIBER_SWITCH))
            .withColumn("pairs", pairs)
            .withColumns(
                {"n_pairs": size("pairs"), "pairs_text": array_join("pairs", ",")}
            )
            .drop("profile", "pairs")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        all_snapshots = batch_df.unionByName(self.current.read(before=batch_id))
        self.current.replace(messages.latest_snapshots(all_snapshots), batch_id)

    def read(self) -> DataFrame:
        return self.current.read().drop("topic", "appended_at")


class ConnectionChanges(Monitor):
    """Appends one event per changed ingress. Snapshots arriving after a newer one are ignored."""

    topics = (FIBER_SWITCH.topic,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.last_states = self.state_table(
            "last_states",
            f"{messages.SNAPSHOT_SCHEMA}, state array<struct<key: int, value: int>>",
        )
        self.events = self.batch_table(
            "events",
            """device_id bigint, polled_at timestamp_ntz, port_in int, change_kind string,
            old_port_out int, new_port_out int""",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drift.switch_snapshots(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        all_snapshots = batch_df.unionByName(self.last_states.read(before=batch_id))
        with cached(messages.first_arrivals(all_snapshots)) as snapshots:
            in_order_snapshots = with_running_aggregates(
                snapshots,
                Series.by_time(["device_id"], *messages.ARRIVAL_ORDER),
                {"newest": (F.max, col("polled_at"))},
            ).filter("newest IS NULL OR polled_at > newest")
            events = cross_connects.route_changes(
                in_order_snapshots, Series.by_time(["device_id"], "polled_at")
            )
            self.store(
                batch_id,
                {
                    self.events.append: events,
                    self.last_states.replace: messages.latest_snapshots(snapshots),
                },
            )

    def read(self) -> DataFrame:
        return self.events.read()


class DriftAlerts(Monitor):
    """Appends one alert per snapshot that differs from the desired connections."""

    topics = (FIBER_SWITCH.topic,)

    def __init__(self, spark: SparkSession, folder: str, desired: DataFrame):
        super().__init__(spark, folder)
        self.desired = desired
        self.checked = SeenKeys(
            spark, f"{folder}/checked", "device_id bigint, polled_at timestamp_ntz"
        )
        self.alerts = self.batch_table(
            "alerts",
            """device_id bigint, polled_at timestamp_ntz, message_id bigint,
            n_missing int, n_unexpected int, n_misrouted int""",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drift.switch_snapshots(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(messages.first_arrivals(batch_df)) as snapshots:
            new_snapshots = self.checked.admit(snapshots, batch_id)
            self.alerts.append(
                drift.drifted_snapshots(new_snapshots, self.desired), batch_id
            )

    def read(self) -> DataFrame:
        return self.alerts.read()


class CommandedState(Monitor):
    """Maintains the connections that switches should have after all commands received so far.

    A late command can change whether the ingress of a newer POST was free, so the job also retains
    the steps that a late command could still make effective. Each batch recomputes only the
    ingresses its commands reference, or every ingress of a switch that it clears.
    """

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        super().__init__(spark, folder)
        self.connections = KeyedState(
            spark,
            f"{folder}/connections",
            TABLES["connection_state"],
            INGRESS_KEY,
            initial,
        )
        self.steps = KeyedState(
            spark,
            f"{folder}/steps",
            commands.STEP_SCHEMA,
            INGRESS_KEY,
            commands.initial_steps(initial),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_clear_step = col("port_in").isNull()
        with Scratch(self.spark) as scratch:
            new_steps = scratch.pin(commands.steps(batch_df))
            switches = new_steps.groupBy("device_id").agg(
                F.max(is_clear_step).alias("is_cleared")
            )
            referenced_keys = new_steps.select(
                *INGRESS_KEY, lit(True).alias("is_named")
            ).distinct()

            def filter_affected_steps(steps: DataFrame) -> DataFrame:
                return (
                    lookup_device(steps, switches, "inner", spread_by="port_in")
                    .join(referenced_keys, INGRESS_KEY, "left")
                    .filter(is_clear_step | col("is_cleared") | col("is_named"))
                )

            affected_steps = scratch.pin(
                new_steps.unionByName(
                    self.steps.read(batch_id, only=filter_affected_steps)
                )
            )
            keys = affected_steps.select(*INGRESS_KEY).distinct()
            active_steps = scratch.pin(commands.prune_superseded_steps(affected_steps))
            self.store(
                batch_id,
                {
                    partial(self.steps.replace, keys): active_steps,
                    partial(self.connections.replace, keys): commands.apply_steps(
                        active_steps
                    ),
                },
            )

    def read(self) -> DataFrame:
        return self.connections.read()
