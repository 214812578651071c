"""Streaming monitors for wave shapers: sliding-window attenuation and anomaly detection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, inline_outer, lit, struct, when

from lightyard.feeds import WAVE_SHAPER
from lightyard.functions.numbers import is_finite, clamp_to_finite, frequency_to_slot
from lightyard.functions.times import MINUTE, seconds, time_bucket
from lightyard.models import recent_levels
from lightyard.operators import messages
from lightyard.session import cached
from lightyard.sinks.tables import rebalance_for_write
from lightyard.streaming.base import Monitor
from lightyard.streaming.clock import (
    GRACE_SECONDS,
    MAX_DELAY_SECONDS,
    delay,
    lookback_watermark,
    is_on_time,
)
from lightyard.streaming.state import KeyedState, RecentRows, SeenKeys

_SLOT_KEY = ["device_id", "slot"]
_WINDOW_SCHEMA = """device_id bigint, port_number int, window_start timestamp_ntz,
    n_readings bigint, min_attenuation double, mean_attenuation double, max_attenuation double"""


def _decode_spectra(stream: DataFrame) -> DataFrame:
    return messages.snapshot_messages(messages.decode(stream, WAVE_SHAPER))


def _filter_measured_readings(profile: Column) -> Column:
    return F.filter(
        profile,
        lambda reading: messages.is_storable(reading, WAVE_SHAPER)
        & is_finite(reading["attenuation"]),
    )


class AttenuationWindows(Monitor):
    """Aggregates attenuation per port over sliding windows of poll time.

    Snapshots that reach the broker more than ``max_delay_seconds`` before or after their poll time
    go to a side table. A window is appended to the output and evicted from state once it can no
    longer receive on-time data.
    """

    topics = (WAVE_SHAPER.topic,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 10 * MINUTE,
        slide_seconds: int = 5 * MINUTE,
        max_delay_seconds: int = MAX_DELAY_SECONDS,
    ):
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds
        self.max_delay_seconds = max_delay_seconds
        self.untimely = self.batch_table(
            "untimely",
            f"{messages.SNAPSHOT_SCHEMA}, profile array<{WAVE_SHAPER.element_type}>",
        )
        self.counted = RecentRows(
            spark, f"{folder}/counted", messages.SNAPSHOT_SCHEMA, "polled_at"
        )
        self.open = self.state_table("open", _WINDOW_SCHEMA)
        self.closed = self.batch_table("closed", _WINDOW_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _decode_spectra(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time = is_on_time(self.max_delay_seconds)
        dedup_key = list(messages.SNAPSHOT_KEY)
        seen_snapshots = self.counted.recent(
            self.max_delay_seconds + GRACE_SECONDS, before=batch_id
        )
        with cached(batch_df) as spectra:
            watermark = lookback_watermark(spectra, self.max_delay_seconds)
            # Snapshots that arrive too early are not aggregated, but still count for deduplication.
            not_late = spectra.filter(delay() <= seconds(self.max_delay_seconds))
            new_snapshots = messages.first_arrivals(not_late).join(
                seen_snapshots, dedup_key, "left_anti"
            )
            dedup_state = (
                not_late.filter(col("polled_at") >= watermark)
                .select(*self.counted.schema.names)
                .transform(messages.first_arrivals)
            )
            is_closed = col("window_start") + seconds(self.window_seconds) <= watermark
            updated_windows = self._add(
                new_snapshots.filter(on_time), self.open.read(before=batch_id)
            )
            with cached(updated_windows) as windows:
                self.store(
                    batch_id,
                    {
                        self.untimely.append: rebalance_for_write(
                            spectra.filter(~on_time)
                        ),
                        self.counted.add: dedup_state,
                        self.closed.append: rebalance_for_write(
                            windows.filter(is_closed)
                        ),
                        self.open.replace: rebalance_for_write(
                            windows.filter(~is_closed)
                        ),
                    },
                )

    def read(self) -> DataFrame:
        """Return the closed windows and the partial aggregates of the open windows."""
        return self.closed.read().union(self.open.read())

    def _add(self, spectra: DataFrame, windows: DataFrame) -> DataFrame:
        """Merge ``spectra`` into ``windows``, treating each reading as a partial aggregate."""
        window = F.window(
            "polled_at",
            f"{self.window_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )
        n_readings = col("n_readings")
        return (
            spectra.select(
                "device_id",
                "polled_at",
                inline(_filter_measured_readings(col("profile"))),
            )
            .select(
                "device_id",
                "port_number",
                window["start"].alias("window_start"),
                lit(1).alias("n_readings"),
                *(
                    col("attenuation").alias(f"{stat}_attenuation")
                    for stat in ("min", "mean", "max")
                ),
            )
            .unionByName(windows)
            .groupBy("device_id", "port_number", "window_start")
            .agg(
                F.sum(n_readings).alias("n_readings"),
                F.min("min_attenuation").alias("min_attenuation"),
                (F.sum(n_readings * col("mean_attenuation")) / F.sum(n_readings)).alias(
                    "mean_attenuation"
                ),
                F.max("max_attenuation").alias("max_attenuation"),
            )
        )


class SpectrumAnomalies(Monitor):
    """Scores each incoming spectrum against recent per-slot baselines, then updates them.

    Baselines are initialized from the stored history and advance per period of broker time, not
    per micro-batch, so scores do not depend on batch boundaries. A transient fault is flagged,
    while a permanent retune becomes the new baseline after a few periods.
    """

    topics = (WAVE_SHAPER.topic,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wss_profile: DataFrame,
        threshold_db: float = 1.0,
    ):
        super().__init__(spark, folder)
        self.threshold_db = threshold_db
        self.scored = SeenKeys(
            spark, f"{folder}/scored", "device_id bigint, polled_at timestamp_ntz"
        )
        initial_model = recent_levels.from_history(wss_profile)
        self.model = KeyedState(
            spark, f"{folder}/model", recent_levels.SCHEMA, _SLOT_KEY, initial_model
        )
        self.scores = self.batch_table(
            "scores",
            """device_id bigint, polled_at timestamp_ntz, message_id bigint, n_readings bigint,
            n_compared bigint, score double, worst_slot int, is_anomaly boolean""",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _decode_spectra(stream).withColumn(
            "profile", _filter_measured_readings(col("profile"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot_cols = ["device_id", "polled_at", "message_id"]
        period = time_bucket(col("appended_at"), recent_levels.PERIOD_SECONDS).alias(
            "period"
        )
        with cached(messages.first_arrivals(batch_df)) as spectra:
            readings = (
                self.scored.admit(spectra, batch_id)
                .select(*snapshot_cols, period, "profile")
                .select(*snapshot_cols, "period", inline_outer("profile"))
                .withColumn("slot", frequency_to_slot(col("frequency")))
            )
            slots = readings.select(*_SLOT_KEY).distinct()
            previous_model = self.model.read(
                batch_id, only=lambda df: df.join(slots, _SLOT_KEY, "left_semi")
            )
            with cached(readings), cached(
                recent_levels.update_model(previous_model, readings)
            ) as model:
                abs_deviation = F.abs("deviation")
                slot_deviation = when(
                    abs_deviation.isNotNull(),
                    struct(abs_deviation.alias("size"), "slot"),
                )
                scores = (
                    recent_levels.with_deviation(readings, model)
                    .groupBy(*snapshot_cols)
                    .agg(
                        count("attenuation").alias("n_readings"),
                        count(abs_deviation).alias("n_compared"),
                        clamp_to_finite(F.max(abs_deviation)).alias("score"),
                        F.max(slot_deviation)["slot"].alias("worst_slot"),
                    )
                    .withColumn("is_anomaly", col("score") > self.threshold_db)
                )
                self.store(
                    batch_id,
                    {
                        self.scores.append: scores,
                        partial(
                            self.model.replace, slots.limit(0)
                        ): recent_levels.prune_model(model),
                    },
                )

    def read(self) -> DataFrame:
        return self.scores.read()
