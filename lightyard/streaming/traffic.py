"""Streaming monitors for broker traffic: deduplication, inactivity, poll rounds and topic health."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    sha2,
    struct,
    timestamp_micros,
    unhex,
    unix_micros,
    window,
    zeroifnull,
)

from lightyard.feeds import FIBER_SWITCH, WAVE_SHAPER, Feed
from lightyard.functions.envelopes import read_key
from lightyard.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    from_epoch_micros,
    seconds,
    seconds_between,
    time_bucket,
)
from lightyard.operators import messages
from lightyard.operators.lookups import lookup_device
from lightyard.schemas import TABLES, UNKNOWN_DEVICE
from lightyard.session import cached
from lightyard.sinks.tables import rebalance_for_write
from lightyard.streaming.base import Monitor
from lightyard.streaming.clock import (
    GRACE_SECONDS,
    MAX_DELAY_SECONDS,
    broker_clock,
    is_on_time,
)
from lightyard.streaming.state import RecentRows


class ResendFilter(Monitor):
    """Drops a message if a byte-for-byte duplicate arrived in the preceding ``ttl_seconds``."""

    def __init__(self, spark: SparkSession, folder: str, ttl_seconds: int = 6 * HOUR):
        super().__init__(spark, folder)
        self.memory_seconds = ttl_seconds
        self.recent = RecentRows(
            spark, f"{folder}/recent", "digest binary, appended_at timestamp_ntz"
        )
        self.passed = self.batch_table("passed", TABLES["telemetry_messages"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        column_hashes = (
            coalesce(sha2(c, 256), lit("-")) for c in ("topic", "msg_key", "msg_value")
        )
        return stream.withColumn("digest", unhex(sha2(concat(*column_hashes), 256)))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ttl = seconds(self.memory_seconds)
        lookback = self.memory_seconds + GRACE_SECONDS
        with cached(batch_df) as incoming:
            # This also materializes the cache. Otherwise, concurrent scans each read and hash the batch.
            time_bounds = F.min("appended_at"), F.max("appended_at")
            start, end = incoming.agg(*map(epoch_micros, time_bounds)).first()
            digests = incoming.select("digest", "appended_at")
            seen_digests = self.recent.recent(lookback, before=batch_id)
            # Pre-filtering the state only pays off if the batch spans less time than the lookback.
            if end is None or end - start < lookback * MICROS_PER_SECOND:
                seen_digests = seen_digests.join(digests, "digest", "left_semi")
            occurrences = incoming.select(
                "digest",
                col("appended_at").alias("last_at"),
                struct(*messages.ARRIVAL_ORDER).alias("first"),
            ).unionByName(
                seen_digests.toDF("digest", "last_at"), allowMissingColumns=True
            )
            # Only the first new occurrence in a TTL-sized time bucket can be kept, so a burst of
            # duplicates is reduced to one row per bucket before the shuffle. State from earlier
            # batches has a null bucket and therefore sorts first.
            bucket = time_bucket(col("first.appended_at"), self.memory_seconds)
            previous_seen_at = lag("last_at").over(
                Window.partitionBy("digest").orderBy("cell")
            )
            keys_to_keep = (
                occurrences.groupBy("digest", bucket.alias("cell"))
                .agg(F.min("first").alias("first"), F.max("last_at").alias("last_at"))
                .withColumn("pause", col("first.appended_at") - previous_seen_at)
                .filter(col("pause").isNull() | (col("pause") > ttl))
                .select("digest", "first.message_id")
            )
            retention_cutoff = from_epoch_micros(lit(end).cast("bigint")) - seconds(
                lookback
            )
            retained_digests = digests.filter(col("appended_at") >= retention_cutoff)
            self.store(
                batch_id,
                {
                    self.passed.append: incoming.join(
                        keys_to_keep, keys_to_keep.columns, "left_semi"
                    ),
                    partial(self.recent.add, times=(end, end)): retained_digests,
                },
            )

    def read(self) -> DataFrame:
        return self.passed.read()


class SilenceAlerts(Monitor):
    """Alerts when a device sends no messages for more than ``timeout_seconds`` of broker time.

    An alert opens as soon as other traffic advances broker time past the timeout. When the device
    resumes sending, the alert moves to the closed alerts table.
    """

    _SCHEMA = """device_id bigint, last_heard_at timestamp_ntz, resumed_at timestamp_ntz,
        silent_seconds double"""

    def __init__(self, spark: SparkSession, folder: str, timeout_seconds: int = MINUTE):
        super().__init__(spark, folder)
        self.patience_seconds = timeout_seconds
        self.ongoing = self.state_table("ongoing", self._SCHEMA)
        self.closed = self.batch_table("closed", self._SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        device_id = read_key(col("msg_key")).alias("device_id")
        return messages.on_telemetry_topics(stream).select(device_id, "appended_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        activity = batch_df.union(
            self.ongoing.read(before=batch_id).select("device_id", "last_heard_at")
        )
        # A gap inside a timeout-sized bucket cannot alert, so only its first and last arrivals matter.
        activity_spans = activity.groupBy(
            "device_id",
            time_bucket(col("appended_at"), self.patience_seconds).alias("cell"),
        ).agg(
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_heard_at"),
        )
        resumed_at = col("resumed_at")
        with cached(activity_spans):
            gap_end = coalesce(
                resumed_at, broker_clock(activity_spans, "last_heard_at")
            )
            gaps = activity_spans.withColumn(
                "resumed_at",
                lead("first_at").over(Window.partitionBy("device_id").orderBy("cell")),
            ).withColumn(
                "silent_seconds", seconds_between(col("last_heard_at"), gap_end)
            )
            self.store(
                batch_id,
                {
                    self.closed.append: gaps.filter(
                        resumed_at.isNotNull() & self._is_alert()
                    ),
                    self.ongoing.replace: gaps.filter(resumed_at.isNull()),
                },
            )

    def read(self) -> DataFrame:
        return self.closed.read().union(self.ongoing.read().filter(self._is_alert()))

    def _is_alert(self) -> Column:
        is_known_device = col("device_id") != UNKNOWN_DEVICE
        return is_known_device & (col("silent_seconds") > self.patience_seconds)


class PollRounds(Monitor):
    """Pairs a controller's fiber switch snapshot with the wave shaper snapshot taken just after.

    A snapshot is finalized (``settled``), and its rows appended, once no match can still arrive on
    time. It is evicted from state once all of its candidate matches are finalized too.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        devices: DataFrame,
        tolerance_seconds: int = 4,
        max_delay_seconds: int = MAX_DELAY_SECONDS,
    ):
        super().__init__(spark, folder)
        self.controllers = devices.select("device_id", "controller_id").dropna()
        self.reach_seconds = tolerance_seconds
        self.max_delay_seconds = max_delay_seconds
        schema = f"{messages.SNAPSHOT_SCHEMA}, n_elements int, controller_id bigint"
        self.waiting = RecentRows(spark, f"{folder}/waiting", schema, time="polled_at")
        self.rounds = self.batch_table(
            "rounds",
            """controller_id bigint, ofs_message_id bigint, wss_message_id bigint,
            ofs_polled_at timestamp_ntz, wss_polled_at timestamp_ntz,
            ofs_elements int, wss_elements int""",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        switches, shapers = (
            messages.counted_snapshots(stream.filter(col("topic") == feed.topic))
            for feed in (FIBER_SWITCH, WAVE_SHAPER)
        )
        return switches.union(shapers)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = lookup_device(
            batch_df, self.controllers, "inner", spread_by="message_id"
        )
        buffered = self.still_needed(before=batch_id)
        new_snapshots = messages.first_arrivals(incoming).join(
            buffered, list(messages.SNAPSHOT_KEY), "anti"
        )
        with cached(new_snapshots) as snapshots:
            self.waiting.add(snapshots, batch_id)
            watermark = self._complete_until(batch_id + 1)
            polled_at = col("polled_at")
            all_snapshots = snapshots.withColumn("settled", lit(False)).unionByName(
                buffered
            )
            rounds = self._unsettled_rounds(all_snapshots.filter(polled_at < watermark))
            finalized_rounds = rounds.filter(
                polled_at + seconds(self.reach_seconds) < watermark
            )
            self.rounds.append(rebalance_for_write(finalized_rounds), batch_id)

    def read(self) -> DataFrame:
        """Return the finalized rounds and provisional results for the pending rounds."""
        pending_rounds = self._unsettled_rounds(
            self.still_needed(before=self.rounds.next_batch())
        )
        return self.rounds.read().union(
            pending_rounds.select(*self.rounds.schema.names)
        )

    def still_needed(self, before: int | None = None) -> DataFrame:
        """Return the snapshots that are not yet ``settled`` and their candidate matches."""
        tolerance = seconds(self.reach_seconds)
        polled_at = col("polled_at")
        lookback = self.max_delay_seconds + GRACE_SECONDS + 2 * self.reach_seconds
        watermark = self._complete_until(before)
        return (
            self.waiting.recent(lookback, before)
            .filter(polled_at + tolerance + tolerance >= watermark)
            .withColumn("settled", polled_at + tolerance < watermark)
        )

    def _complete_until(self, before: int | None) -> Column:
        """Return the watermark: snapshots polled before it can no longer arrive on time."""
        broker_time = from_epoch_micros(lit(self.waiting.clock(before)).cast("bigint"))
        return broker_time - seconds(self.max_delay_seconds + GRACE_SECONDS)

    def _unsettled_rounds(self, snapshots: DataFrame) -> DataFrame:
        """Return matched pairs and unmatched snapshots, each with its earliest ``polled_at``."""
        on_time_snapshots = snapshots.filter(is_on_time(self.max_delay_seconds))

        def build_join_side(feed: Feed, *bucket_offsets: int) -> DataFrame:
            bucket = time_bucket(col("polled_at"), self.reach_seconds)
            return on_time_snapshots.filter(col("topic") == feed.topic).select(
                explode(array(*(bucket + offset for offset in bucket_offsets))).alias(
                    "cell"
                ),
                "controller_id",
                "polled_at",
                "settled",
                col("message_id").alias(f"{feed.kind}_message_id"),
                col("polled_at").alias(f"{feed.kind}_polled_at"),
                col("n_elements").alias(f"{feed.kind}_elements"),
            )

        def range_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
            # Joining on tolerance-sized time buckets limits the candidate pairs for a busy controller.
            right = right.drop("polled_at", "settled").withColumnsRenamed(
                {"cell": "other_cell", "controller_id": "other_controller"}
            )
            poll_gap = col("wss_polled_at") - col("ofs_polled_at")
            join_condition = expr(
                "cell = other_cell AND controller_id = other_controller"
            ) & (poll_gap.between(seconds(0), seconds(self.reach_seconds)))
            return left.filter("NOT settled").join(right, join_condition, how)

        switch_rounds = range_join(
            build_join_side(FIBER_SWITCH, 0),
            build_join_side(WAVE_SHAPER, 0, -1),
            "left",
        )
        unmatched_shapers = range_join(
            build_join_side(WAVE_SHAPER, 0),
            build_join_side(FIBER_SWITCH, 0, 1),
            "left_anti",
        )
        return switch_rounds.unionByName(unmatched_shapers, allowMissingColumns=True)


class TopicHealth(Monitor):
    """Counts messages and bytes per topic, audit verdict and broker-time window.

    The counts are order-independent, so they are kept in Spark's built-in state store. A watermark
    evicts a window once broker time is ``grace_seconds`` past its end.
    """

    output_mode = "update"
    _KEY = ("window_start", "topic", "verdict")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 10 * MINUTE,
        grace_seconds: int = HOUR,
    ):
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self.grace_seconds = grace_seconds
        self.counts = self.batch_table(
            "counts",
            """window_start timestamp_ntz, topic string, verdict string, n_messages bigint,
            n_bytes bigint, max_delay_seconds double""",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = seconds_between(col("polled_at"), col("appended_at"))
        return (
            messages.audit(stream)
            .withColumn("instant", timestamp_micros(epoch_micros(col("appended_at"))))
            .withWatermark("instant", f"{self.grace_seconds} seconds")
            .groupBy(
                window("instant", f"{self.window_seconds} seconds"), "topic", "verdict"
            )
            .agg(
                count("*").alias("n_messages"),
                zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
                F.max(delay).alias("max_delay_seconds"),
            )
            .withColumn("window_start", from_epoch_micros(unix_micros("window.start")))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.counts.holds(batch_id):
            # The state store only commits a batch whose rows have all been consumed.
            batch_df.write.format("noop").mode("append").save()
        # One partition is enough: a batch has only one row per window, topic and verdict.
        self.counts.append(batch_df.repartition(1), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read_latest(self._KEY)
