"""Analyze stored spectra: channels, fragmentation, flatness, group delay and changes over time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_prepend,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    pmod,
    regr_slope,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from lightyard.feeds import WAVE_SHAPER
from lightyard.functions.numbers import (
    FIRST_BAND_SLOT,
    LAST_BAND_SLOT,
    SLOT_GHZ,
    SLOTS_PER_THZ,
    finite_or_null,
    frequency_to_slot,
    zero_below,
)
from lightyard.operators import history
from lightyard.operators.history import BUCKETED_SNAPSHOT_KEY, SNAPSHOT_KEY
from lightyard.operators.series import from_first, merge_runs

_FLATNESS_NOISE = 1e-5


def _slot_window(*tie_breakers: str) -> WindowSpec:
    return history.snapshot_window().orderBy("slot", *tie_breakers)


def slot_readings(wss_profile: DataFrame) -> DataFrame:
    """Deduplicate clean readings by snapshot and ``slot``, keeping the highest ``pos``.

    The output is partitioned by snapshot and sorted by slot, which downstream windows reuse.
    """
    return (
        history.clean_readings(wss_profile)
        .withColumn("slot", frequency_to_slot(col("frequency")))
        .withColumn("next_slot", lead("slot").over(_slot_window("pos")))
        .filter(~col("slot").eqNullSafe(col("next_slot")))
        .select(*BUCKETED_SNAPSHOT_KEY, "slot", "attenuation", "phase", "port_number")
    )


def changes(wss_profile: DataFrame, retune_db: float = 0.5) -> DataFrame:
    """Return the slots that were lit, blocked, rerouted or retuned between consecutive polls."""
    setting = struct(
        "port_number", finite_or_null(col("attenuation")).alias("attenuation")
    )
    snapshots = history.aggregate_snapshots(
        history.clean_readings(wss_profile),
        state=history.keyed_state(frequency_to_slot(col("frequency")), setting),
    )
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "lit")
        .when(new.isNull(), "blocked")
        .when(old["port_number"] != new["port_number"], "rerouted")
        .when(F.abs(new["attenuation"] - old["attenuation"]) >= retune_db, "retuned")
    )
    return (
        history.state_changes(snapshots, history.device_timeline())
        .select(
            *SNAPSHOT_KEY,
            col("key").alias("slot"),
            change_kind.alias("change_kind"),
            old["port_number"].alias("old_port"),
            new["port_number"].alias("new_port"),
            old["attenuation"].alias("old_attenuation"),
            new["attenuation"].alias("new_attenuation"),
        )
        .filter(col("change_kind").isNotNull())
    )


def channels(wss_profile: DataFrame) -> DataFrame:
    """Return each snapshot's channels: runs of contiguous slots routed to the same port."""
    continues_channel = (lag("slot").over(_slot_window()) == col("slot") - 1) & (
        lag("port_number").over(_slot_window()) == col("port_number")
    )
    first_slot = F.min("slot")
    last_slot = F.max("slot")
    loss = finite_or_null(col("attenuation"))
    return (
        slot_readings(wss_profile)
        .withColumn("opens", ~continues_channel.eqNullSafe(True))
        .withColumn("run", count_if("opens").over(_slot_window()))
        .groupBy(*BUCKETED_SNAPSHOT_KEY, col("port_number").alias("port"), "run")
        .agg(
            first_slot.alias("first_slot"),
            last_slot.alias("last_slot"),
            col("port_number"),
            ((first_slot + last_slot) / (2 * SLOTS_PER_THZ)).alias("center_thz"),
            ((last_slot - first_slot + 1) * SLOT_GHZ).alias("width_ghz"),
            avg(loss).alias("mean_attenuation"),
            F.max(loss).alias("max_attenuation"),
        )
        .drop("stretch", "port", "run")
    )


def fragmentation(wss_profile: DataFrame, required_slots: int = 4) -> DataFrame:
    """Compute end-of-day fragmentation and the first free block that fits ``required_slots``."""
    slot = frequency_to_slot(col("frequency"))
    in_band_slot = when(slot.between(FIRST_BAND_SLOT, LAST_BAND_SLOT), slot)
    # A free block lies between two used slots; the slots just outside the band count as used.
    gaps = zip_with(
        array_prepend("used", FIRST_BAND_SLOT - 1),
        array_append("used", LAST_BAND_SLOT + 1),
        lambda low, high: struct(
            (low + 1).alias("start"), (high - low - 1).alias("width")
        ),
    )
    blocks = col("blocks")
    max_width = zeroifnull(array_max(blocks["width"]))
    n_free = LAST_BAND_SLOT - FIRST_BAND_SLOT + 1 - size("used")
    candidate_blocks = F.filter(blocks, lambda block: block["width"] >= required_slots)
    return (
        history.last_snapshot_of_day(wss_profile, "frequency")
        .groupBy("device_id", "poll_date", "polled_at")
        .agg(sort_array(collect_set(in_band_slot)).alias("used"))
        .withColumn("blocks", F.filter(gaps, lambda gap: gap["width"] > 0))
        .select(
            "device_id",
            "poll_date",
            "polled_at",
            size("used").alias("n_used_slots"),
            size(blocks).alias("n_free_blocks"),
            max_width.alias("largest_free_block"),
            when(n_free > 0, 1 - max_width / n_free)
            .otherwise(0.0)
            .alias("fragmentation"),
            array_min(candidate_blocks["start"]).alias("first_fit_slot"),
        )
    )


def tilt_and_ripple(wss_profile: DataFrame) -> DataFrame:
    """Regress attenuation on frequency per snapshot for tilt (slope) and ripple (residual range)."""
    snapshot_window = history.snapshot_window()
    frequency = col("frequency")
    attenuation = col("attenuation")
    fitted = history.measured_readings(wss_profile).withColumns(
        {
            "tilt": regr_slope(attenuation, frequency).over(snapshot_window),
            "lowest": F.min(frequency).over(snapshot_window),
            "highest": F.max(frequency).over(snapshot_window),
        }
    )
    residual = attenuation - col("tilt") * (frequency - col("lowest"))
    is_interior = (frequency > col("lowest")) & (frequency < col("highest"))
    return (
        fitted.groupBy(*BUCKETED_SNAPSHOT_KEY)
        .agg(
            count("*").alias("n_readings"),
            avg(attenuation).alias("mean_attenuation"),
            zero_below(F.max("tilt"), _FLATNESS_NOISE).alias("tilt_db_per_thz"),
            zero_below(F.max(residual) - F.min(residual), _FLATNESS_NOISE).alias(
                "ripple_db"
            ),
            bool_or(is_interior).alias("has_three_frequencies"),
        )
        .filter("has_three_frequencies")
        .drop("stretch", "has_three_frequencies")
    )


def group_delay(wss_profile: DataFrame) -> DataFrame:
    """Compute group delay per port and day from the phase slope between adjacent slots."""
    phase = finite_or_null(col("phase"))
    previous = lag(struct("slot", "port_number", phase.alias("phase"))).over(
        _slot_window()
    )
    continues_channel = (col("below.slot") == col("slot") - 1) & (
        col("below.port_number") == col("port_number")
    )
    delta = when(continues_channel, phase - col("below.phase"))
    in_range = (delta >= -math.pi) & (delta < math.pi)
    wrapped_delta = when(in_range, delta).otherwise(
        pmod(delta + math.pi, math.tau) - math.pi
    )
    return (
        slot_readings(wss_profile)
        .withColumn("below", previous)
        .withColumn("delay", wrapped_delta / (math.tau / SLOTS_PER_THZ))
        .filter(delta.isNotNull())
        .groupBy("device_id", "port_number", history.poll_date())
        .agg(
            count("*").alias("n_steps"),
            F.min("delay").alias("min_delay_ps"),
            F.max("delay").alias("max_delay_ps"),
            avg(F.abs("delay")).alias("mean_abs_delay_ps"),
        )
    )


def compact(wss_profile: DataFrame) -> DataFrame:
    """Collapse consecutive identical spectra and return their readings with validity intervals."""
    snapshots = history.aggregate_snapshots(
        history.clean_readings(wss_profile),
        state=sort_array(collect_list(struct("pos", *WAVE_SHAPER.columns))),
    ).withColumns({"last_seen_at": col("polled_at"), "n_polls": lit(1)})
    return merge_runs(
        snapshots,
        history.device_timeline(),
        tail=col("state"),
        head=col("state"),
        folds={"state": from_first, "last_seen_at": F.max, "n_polls": F.sum},
    ).select(
        "device_id",
        col("polled_at").alias("valid_from"),
        inline("state"),
        "last_seen_at",
        "n_polls",
    )
