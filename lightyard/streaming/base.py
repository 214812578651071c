"""Shared directory layout, query startup and query monitoring for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lightyard.session import run_concurrently
from lightyard.sinks.tables import BatchTable, StateTable

BatchWriter = Callable[[DataFrame, int], None]
Trigger = Mapping[str, object]

# Keyword arguments for DataStreamWriter.trigger.
KEEP_RUNNING: Trigger = {"processingTime": "0 seconds"}
UNTIL_CAUGHT_UP: Trigger = {"availableNow": True}


def start_batches(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    trigger: Trigger = KEEP_RUNNING,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a checkpointed query that calls ``write_batch`` for each micro-batch."""
    return (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active = list(queries)
    try:
        while active:
            active = [
                query for query in active if not query.awaitTermination(poll_seconds)
            ]
    finally:
        for query in queries:
            query.stop()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one base directory."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    def start(
        self, stream: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start the job, resuming from its checkpoint if one exists."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        return start_batches(
            self.prepare(stream),
            self.process,
            checkpoint_dir,
            trigger,
            self.output_mode,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""


class Monitor(StreamJob):
    """A streaming job whose results can be queried at any time.

    Most monitors persist state between batches in a table rather than in Spark's state store.
    Their results depend on arrival order *within* a batch, which stateful operators do not
    preserve, and a keyed state function would cause skew by sending a busy device to one task.
    With a table, each batch uses the same operators as the batch jobs, and pending results are
    visible without waiting for a watermark.
    """

    # The topics this monitor consumes, so that a source can filter out the rest.
    topics: Sequence[str] | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current results."""

    def batch_table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    def state_table(
        self, name: str, schema: str, initial: DataFrame | None = None
    ) -> StateTable:
        return StateTable(self.spark, f"{self.folder}/{name}", schema, initial)

    def store(self, batch_id: int, writes: Mapping[BatchWriter, DataFrame]) -> None:
        """Run a batch's writes concurrently."""
        run_concurrently(
            self.spark,
            *(partial(write_batch, df, batch_id) for write_batch, df in writes.items()),
        )
