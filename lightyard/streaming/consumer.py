"""Consume telemetry topics and write them to history tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from lightyard.feeds import Feed
from lightyard.functions.times import epoch_micros
from lightyard.operators import history, messages, quality
from lightyard.session import cached, pin, run_concurrently
from lightyard.sinks.history import (
    IDENTITY_SCHEMA,
    History,
    ParquetHistory,
    element_columns,
)
from lightyard.sinks.tables import BatchTable
from lightyard.streaming.base import KEEP_RUNNING, BatchWriter, Trigger, start_batches

_log = logging.getLogger(__name__)


def parquet_target(
    spark: SparkSession,
    base_dir: str,
    feed: Feed,
    writer: str = "consumer",
    **options: int,
) -> ParquetHistory:
    """Open a feed's history table under ``base_dir``, with a quarantine for incomplete elements."""
    quarantine = quarantine_table(spark, base_dir, feed)
    target = ParquetHistory(
        spark, f"{base_dir}/{feed.table}", feed, quarantine, writer, **options
    )
    target.finish_rewrite()
    return target


def quarantine_table(spark: SparkSession, base_dir: str, feed: Feed) -> BatchTable:
    """Return the quarantine table under ``base_dir`` for elements missing a required field."""
    schema = f"{IDENTITY_SCHEMA}, {feed.element_schema}, missing_fields string"
    return BatchTable(spark, f"{base_dir}/quarantine/{feed.table}", schema)


def dead_letter_table(spark: SparkSession, base_dir: str, feed: Feed) -> BatchTable:
    """Return the dead-letter table under ``base_dir`` for batches that could not be written."""
    schema = (
        f"{IDENTITY_SCHEMA}, {feed.element_schema}, batch_id bigint, error_text string"
    )
    return BatchTable(spark, f"{base_dir}/dead_letters/{feed.table}", schema)


def with_dead_letter_queue(
    write_batch: BatchWriter, dead_letters: BatchTable
) -> BatchWriter:
    """Wrap a writer to dead-letter failed batches with their errors and keep the stream running."""

    def write_or_dead_letter(batch_df: DataFrame, batch_id: int) -> None:
        if dead_letters.holds(batch_id):
            return
        try:
            write_batch(batch_df, batch_id)
        except Exception as error:
            reason = f"{type(error).__name__}: {error}"
            _log.warning("Batch %d goes to the dead letters. %s", batch_id, reason)
            failed_df = batch_df.withColumns(
                {"batch_id": lit(batch_id), "error_text": lit(reason)}
            )
            dead_letters.append(failed_df, batch_id)

    return write_or_dead_letter


def start_consumer(
    telemetry: DataFrame,
    targets: Sequence[History],
    base_dir: str,
    trigger: Trigger = KEEP_RUNNING,
    *,
    stop_on_error: bool = True,
) -> list[StreamingQuery]:
    """Start one query per target, each with its own checkpoint under ``base_dir``.

    By default, a batch that cannot be written fails its query and is retried on restart.
    With ``stop_on_error=False``, it is written to the :func:`dead_letter_table` instead.
    """
    queries = []
    for target in targets:
        feed, write_batch = target.feed, target.append
        if not stop_on_error:
            write_batch = with_dead_letter_queue(
                write_batch, dead_letter_table(telemetry.sparkSession, base_dir, feed)
            )
        elements = messages.feed_elements(telemetry, feed).select(
            *element_columns(feed)
        )
        checkpoint_dir = f"{base_dir}/checkpoints/{feed.table}"
        queries.append(start_batches(elements, write_batch, checkpoint_dir, trigger))
    return queries


def start_in_order(
    telemetry: DataFrame,
    targets: Sequence[ParquetHistory],
    checkpoint_dir: str,
    trigger: Trigger = KEEP_RUNNING,
) -> StreamingQuery:
    """Append to tables from a stream whose batches and message IDs are in arrival order.

    Each table tracks its last ingested message, so even a new checkpoint produces no duplicates.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as cached_df:
            append_tasks = (
                partial(target.append_arrivals, cached_df) for target in targets
            )
            run_concurrently(batch_df.sparkSession, *append_tasks)

    return start_batches(telemetry, write_batch, checkpoint_dir, trigger)


def backfill(
    telemetry: DataFrame, target: ParquetHistory, n_tasks: int | None = None
) -> DataFrame:
    """Insert and return the snapshots in ``telemetry`` that are missing from the target table.

    Only the snapshots' date partitions are read. The ``reason`` is ``lost`` if the table has been
    written to since the snapshot arrived. When backfilling several tables, use
    :func:`~lightyard.operators.quality.snapshot_tasks` to compute ``n_tasks`` for all of them.
    """
    last_write = lit(target.progress().last_write)
    reason = when(epoch_micros(col("appended_at")) <= last_write, "lost").otherwise(
        "pending"
    )
    with cached(
        quality.storable_snapshots(telemetry, target.feed, n_tasks)
    ) as candidates:
        existing = history.filter_by_dates(
            target.read_dated(), history.distinct_days(candidates, "polled_at")
        )
        existing_keys = existing.select(*history.SNAPSHOT_KEY).distinct()
        missing = pin(
            candidates.join(
                existing_keys, existing_keys.columns, "left_anti"
            ).withColumn("reason", reason)
        )
    elements = messages.active_ports(messages.flatten(missing), target.feed)
    target.append(elements, target.next_batch_id())
    return missing.select("device_id", "polled_at", "message_id", "n_rows", "reason")
