"""Jobs that ingest broker messages into the history tables."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lightyard.feeds import FEEDS, FIBER_SWITCH, WAVE_SHAPER, Feed
from lightyard.functions.times import HOUR
from lightyard.jobs import producer
from lightyard.operators import messages
from lightyard.operators.quality import daily_activity, snapshot_tasks
from lightyard.session import (
    pin,
    run_concurrently,
    small_row_groups,
    small_tasks,
    work_folder,
)
from lightyard.sinks.history import ParquetHistory
from lightyard.sinks.tables import write_table
from lightyard.sinks.topics import FolderTopics
from lightyard.sources.replay import Replay
from lightyard.sources.tables import read_table, stream_table
from lightyard.streaming.base import UNTIL_CAUGHT_UP, await_all
from lightyard.streaming.consumer import (
    backfill,
    dead_letter_table,
    parquet_target,
    start_consumer,
    start_in_order,
)


def ofs_stream_to_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume the fiber switch topic into its history table, and return the table."""
    return _stream_to_table(spark, data_dir, work_folder(spark, out_dir), FIBER_SWITCH)


def wss_stream_to_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume the wave shaper topic into its history table, and return the table."""
    return _stream_to_table(spark, data_dir, work_folder(spark, out_dir), WAVE_SHAPER)


def _stream_to_table(
    spark: SparkSession, data_dir: str, folder: str, feed: Feed
) -> DataFrame:
    target = parquet_target(spark, folder, feed)
    telemetry = stream_table(spark, data_dir, "telemetry_messages")
    await_all(start_consumer(telemetry, [target], folder, UNTIL_CAUGHT_UP))
    return target.read()


def responses_to_history_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the producer and then the consumer, and return the union of both history tables."""
    folder = work_folder(spark, out_dir)
    producer.publish_poll_responses(spark, data_dir, folder)
    targets = [parquet_target(spark, folder, feed) for feed in FEEDS]
    telemetry = FolderTopics(spark, f"{folder}/topics").stream()
    await_all(start_consumer(telemetry, targets, folder, UNTIL_CAUGHT_UP))
    switch_history, shaper_history = (
        target.read().select(
            lit(target.feed.kind).alias("kind"),
            *("device_id", "polled_at", "pos", *target.feed.columns),
        )
        for target in targets
    )
    return switch_history.unionByName(shaper_history, allowMissingColumns=True)


def dead_letter_failed_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_seconds: int = 2 * HOUR,
) -> DataFrame:
    """Consume into a table with no quarantine, and return the stored and dead-lettered rows.

    Each micro-batch covers ``batch_seconds`` of arrivals, like a live consumer with that trigger
    interval. One invalid row fails its whole batch, so shorter intervals send fewer valid rows to
    the dead-letter table.
    """
    folder = work_folder(spark, out_dir)
    feed = FIBER_SWITCH
    strict_target = ParquetHistory(
        spark, f"{folder}/{feed.table}", feed, quarantine=None
    )
    telemetry = read_table(spark, data_dir, "telemetry_messages").filter(
        col("topic") == feed.topic
    )
    replay = Replay(
        telemetry, "appended_at", timedelta(seconds=batch_seconds), f"{folder}/replay"
    )
    replay.play(
        *start_consumer(replay.stream, [strict_target], folder, stop_on_error=False)
    )

    output_columns = ["message_id", "pos", *feed.columns, "batch_id"]
    stored_rows = strict_target.read().select(
        *output_columns, lit("stored").alias("destination")
    )
    dead_letter_rows = (
        dead_letter_table(spark, folder, feed)
        .read()
        .withColumnsRenamed({field.name: field.column for field in feed.fields})
        .select(*output_columns, lit("dead_letter").alias("destination"), "error_text")
    )
    return stored_rows.unionByName(dead_letter_rows, allowMissingColumns=True)


def audit_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every message and quarantine corrupt ones with their raw bytes intact."""
    is_corrupt = col("verdict") == "corrupt"
    folder = work_folder(spark, out_dir)
    audited = write_table(
        messages.audit(read_table(spark, data_dir, "telemetry_messages")).withColumns(
            {
                column: when(is_corrupt, col(column))
                for column in ("msg_key", "msg_value")
            }
        ),
        f"{folder}/message_audit",
    )
    corrupt_messages = audited.filter(is_corrupt).select(
        "message_id", "topic", "msg_key", "msg_value", "appended_at"
    )
    write_table(corrupt_messages, f"{folder}/quarantine/corrupt_messages")
    return audited.drop("msg_key", "msg_value", "appended_at")


def decode_spectrum_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each spectrum element at full and 32-bit precision, for matching older history."""
    decoded = messages.decode(
        read_table(spark, data_dir, "telemetry_messages"), WAVE_SHAPER
    )
    elements = messages.flatten(decoded).select(
        "message_id", "pos", "port_number", "frequency", "attenuation", "phase"
    )
    return messages.with_float32(elements)


def quarantine_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements that the history tables would reject, with their missing fields."""
    telemetry = read_table(spark, data_dir, "telemetry_messages")

    def get_rejected_rows(feed: Feed) -> DataFrame:
        _, rows = messages.split_required(
            messages.feed_elements(telemetry, feed), feed.required
        )
        return rows.select(
            "message_id", "pos", "topic", "device_id", "polled_at", "missing_fields"
        )

    return reduce(DataFrame.union, map(get_rejected_rows, FEEDS))


def append_with_serial_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the cross-connect history and append messages received since its last write.

    The new rows form one batch and continue the table's id sequence in arrival order. Later runs
    append incrementally. Returns the latest batch, so a retry returns the same rows.
    """
    target = parquet_target(
        spark, work_folder(spark, out_dir), FIBER_SWITCH, writer="catch_up"
    )
    target.adopt(read_table(spark, data_dir, FIBER_SWITCH.table))
    target.append_arrivals(read_table(spark, data_dir, "telemetry_messages"))
    return (
        target.read()
        .filter(col("batch_id") == target.newest_batch_id())
        .select(
            "message_id",
            "pos",
            "id",
            "device_id",
            "polled_at",
            "port1",
            "port2",
            "created_at",
        )
    )


def continue_history_and_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import both history tables, stream new messages into them, and report daily device activity.

    The tables keep their columns, rows and serial ids. All other reports can read them from
    ``out_dir``.
    """
    folder = work_folder(spark, out_dir)
    run_dir = work_folder(spark)
    targets = [
        parquet_target(spark, folder, f, "catch_up", with_message_id=False)
        for f in FEEDS
    ]
    with small_row_groups(spark):
        for target in targets:
            target.adopt(read_table(spark, data_dir, target.feed.table))

    is_new_message = reduce(
        or_, ((col("topic") == t.feed.topic) & t.is_new() for t in targets)
    )
    replay = Replay.of_table(
        spark, data_dir, "telemetry_messages", run_dir, is_new_message
    )
    with small_row_groups(spark):
        replay.play(start_in_order(replay.stream, targets, f"{run_dir}/checkpoint"))
    reports = (
        daily_activity(target.read(), target.feed, target.last_adopted_id()).select(
            lit(target.feed.table).alias("source_table"), "*"
        )
        for target in targets
    )
    # Spark sizes tasks at execution time, so the report must be materialized inside the block.
    with small_tasks(spark):
        return pin(reduce(DataFrame.union, reports), f"{run_dir}/report")


def backfill_lost_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import both history tables and backfill their missing snapshots."""
    folder = work_folder(spark, out_dir)
    telemetry = read_table(spark, data_dir, "telemetry_messages")
    n_tasks = snapshot_tasks(telemetry, *FEEDS)

    def backfill_feed(feed: Feed) -> DataFrame:
        target = parquet_target(spark, folder, feed, writer="backfill")
        target.adopt(read_table(spark, data_dir, feed.table))
        inserted = backfill(telemetry, target, n_tasks[feed])
        return inserted.select(lit(feed.table).alias("target_table"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(backfill_feed, feed) for feed in FEEDS)),
    )
