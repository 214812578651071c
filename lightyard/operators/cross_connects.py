"""Cross-connect history and usage reports derived from stored fiber switch snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from lightyard.functions.times import HOUR, seconds
from lightyard.operators import history
from lightyard.operators.history import SNAPSHOT_KEY
from lightyard.operators.series import (
    Series,
    from_first,
    from_last,
    merge_runs,
    with_events_within,
)


def _routes() -> Column:
    return history.keyed_state(col("port1"), col("port2"))


def _snapshot_states(ofs_profile: DataFrame) -> DataFrame:
    return history.aggregate_snapshots(
        history.clean_readings(ofs_profile), state=_routes()
    )


def route_changes(states: DataFrame, timeline: Series) -> DataFrame:
    """Return the connections added, removed or rerouted between consecutive switch states."""
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("rerouted")
    )
    return history.state_changes(states, timeline).select(
        *SNAPSHOT_KEY,
        col("key").alias("port_in"),
        change_kind.alias("change_kind"),
        col("old").alias("old_port_out"),
        col("new").alias("new_port_out"),
        "previous_polled_at",
    )


def changes(ofs_profile: DataFrame) -> DataFrame:
    """Build the connection change log from the stored history."""
    return route_changes(_snapshot_states(ofs_profile), history.device_timeline())


def intervals(ofs_profile: DataFrame) -> DataFrame:
    """Return one row per validity interval of each connection.

    Runs of identical snapshots are merged first, so only changed states are exploded into port
    pairs. A pair's segments are then merged wherever one ends at the snapshot that starts the next.
    """
    snapshots = _snapshot_states(ofs_profile).withColumns(
        {"last_seen_at": col("polled_at"), "n_polls": lit(1)}
    )
    state_runs = merge_runs(
        snapshots,
        history.device_timeline(),
        tail=col("state"),
        head=col("state"),
        folds={"state": from_first, "last_seen_at": F.max, "n_polls": F.sum},
    )
    segments = state_runs.select(
        "device_id",
        inline("state").alias("port_in", "port_out"),
        col("polled_at").alias("valid_from"),
        "last_seen_at",
        col("next_start").alias("valid_to"),
        "n_polls",
    )
    return merge_runs(
        segments,
        Series.by_time(["device_id", "port_in"], "valid_from", width=HOUR),
        tail=struct("port_out", col("valid_to").alias("at")),
        head=struct("port_out", col("valid_from").alias("at")),
        folds={
            "port_out": from_first,
            "last_seen_at": F.max,
            "valid_to": from_last,
            "n_polls": F.sum,
        },
    ).drop("next_start")


def at_day_end(ofs_profile: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Return each switch's end-of-day connections, forward-filled over days without a poll."""
    end_of_day_states = (
        history.last_snapshot_of_day(ofs_profile, "port1", "port2")
        .groupBy(*SNAPSHOT_KEY, "poll_date")
        .agg(_routes().alias("state"))
    )
    last_date = (
        history.usable_rows(ofs_profile).agg(F.max("polled_at").cast("date")).scalar()
    )
    next_date = lead("poll_date").over(
        Window.partitionBy("device_id").orderBy("poll_date")
    )
    days_valid = datediff(coalesce(date_sub("next_date", 1), last_date), "poll_date")
    return (
        end_of_day_states.withColumn("next_date", next_date)
        .withColumn("max_age", least(days_valid, lit(max_age_days)))
        .withColumn("age_days", explode(sequence(lit(0), "max_age")))
        .select(
            "device_id",
            date_add("poll_date", "age_days").alias("state_date"),
            inline("state").alias("port_in", "port_out"),
            "polled_at",
            "age_days",
        )
    )


def port_conflicts(ofs_profile: DataFrame) -> DataFrame:
    """Find ports connected to more than one other port within a snapshot."""
    pairs = col("pairs")

    def has_duplicates(port_field: str) -> Column:
        return size(array_distinct(pairs[port_field])) < size(pairs)

    readings = history.clean_readings(ofs_profile)
    return (
        history.aggregate_snapshots(
            readings, pairs=collect_set(struct("port1", "port2"))
        )
        .filter(has_duplicates("port1") | has_duplicates("port2"))
        .select(*SNAPSHOT_KEY, inline(pairs).alias("ingress", "egress"))
        .unpivot(list(SNAPSHOT_KEY), ["ingress", "egress"], "side", "port_no")
        .groupBy(*SNAPSHOT_KEY, "side", "port_no")
        .agg(count("*").cast("int").alias("n_partners"))
        .filter("n_partners > 1")
        .groupBy("device_id", "side", "port_no")
        .agg(
            count("*").alias("n_snapshots"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
            F.max("n_partners").alias("max_partners"),
        )
    )


def daily_utilization(ofs_profile: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute peak and mean ingress port usage per switch and day."""
    # Count each snapshot only at its first port, so one pass yields both load and port metrics.
    per_port = (
        history.aggregate_snapshots(
            history.clean_readings(ofs_profile), ports=collect_set("port1")
        )
        .withColumn("load", size("ports"))
        .select(
            "device_id",
            history.poll_date(),
            "load",
            posexplode("ports").alias("i", "port"),
        )
        .groupBy("device_id", "poll_date", "port")
        .agg(
            count_if(col("i") == 0).alias("n_led"),
            count("*").alias("n_lit"),
            F.max("load").alias("load"),
        )
    )
    device_capacities = devices.filter("port_count >= 1").select(
        "device_id", "port_count"
    )
    port_count = col("port_count")
    return (
        per_port.join(device_capacities, "device_id", "left")
        .groupBy("device_id", "poll_date", port_count)
        .agg(
            F.sum("n_led").alias("n_snapshots"),
            (F.sum("n_lit") / F.sum("n_led")).alias("mean_load"),
            F.max("load").alias("peak_load"),
            count("*").cast("int").alias("n_ports_used"),
            (F.max("load") / port_count).alias("peak_utilization"),
            (port_count - count_if(col("port").between(1, port_count)))
            .cast("int")
            .alias("n_idle_ports"),
        )
        .drop("port_count")
    )


def flapping_ports(
    change_log: DataFrame, span_seconds: int = 60, min_burst: int = 3
) -> DataFrame:
    """Find ingress ports that changed at least ``min_burst`` times within ``span_seconds``."""
    port_key = ["device_id", "port_in"]
    polled_at = col("polled_at")
    events = change_log.select(*port_key, polled_at)
    bursts = with_events_within(
        events,
        events,
        port_key,
        start=polled_at - seconds(span_seconds),
        event_time=polled_at,
        span_seconds=span_seconds,
    )
    return (
        bursts.groupBy(*port_key)
        .agg(
            count("*").alias("n_changes"),
            F.max("n_events").alias("max_burst"),
            min_by(polled_at, struct(-col("n_events"), polled_at)).alias("peak_at"),
        )
        .filter(col("max_burst") >= min_burst)
    )
