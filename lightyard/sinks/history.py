"""History tables: one row per profile element, with a serial id and a write timestamp."""

from __future__ import annotations

import json
import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    percentile_approx,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from lightyard.feeds import Feed
from lightyard.functions.times import epoch_micros, from_epoch_micros
from lightyard.operators.history import filter_by_dates, with_row_date
from lightyard.operators.messages import (
    ARRIVAL_ORDER,
    feed_elements,
    has_required,
    split_required,
)
from lightyard.operators.serial_ids import count_per_partition, serial_id
from lightyard.schemas import TABLES
from lightyard.session import (
    cached,
    max_concurrent_writers,
    partitioned_writer,
    can_write_unsorted,
)
from lightyard.sinks.tables import BatchTable, rebalance_for_write
from lightyard.storage import StagingFolder, TempFolder

IDENTITY = ("message_id", "pos", "device_id", "polled_at")
IDENTITY_SCHEMA = (
    "message_id bigint, pos int, device_id bigint, polled_at timestamp_ntz"
)
# Matches the batch size of Spark's vectorized Parquet reader.
_SAMPLE_ROWS = 4096
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BatchRefused(ValueError):
    """Raised when a batch violates a table constraint. None of its rows are written."""


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe in SQL and in directory names, else raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a plain name: {name!r}")
    return name


def element_columns(feed: Feed) -> list[str]:
    """Return the columns that a history table selects from the flattened elements."""
    return [*IDENTITY, *(field.name for field in feed.fields)]


def history_schema(feed: Feed) -> str:
    fields_ddl = ", ".join(f"{field.column} {field.type}" for field in feed.fields)
    return f"{IDENTITY_SCHEMA}, {fields_ddl}, id bigint, batch_id bigint, created_at timestamp_ntz"


class HighWaterMarks(NamedTuple):
    """The high-water marks of a table. Timestamps are in epoch microseconds.

    ``last_arrival`` is the timestamp and id of the last message, if appended in arrival order.
    """

    last_id: int | None = None
    last_batch_id: int | None = None
    last_write: int | None = None
    last_arrival: list[int] | None = None

    def merged(self, other: HighWaterMarks) -> HighWaterMarks:
        non_null = (
            [value for value in pair if value is not None] for pair in zip(self, other)
        )
        return HighWaterMarks(*(max(values, default=None) for values in non_null))


class History(ABC):
    """A history table that commits each batch atomically and exactly once.

    Elements missing a required field go to ``quarantine``. If no quarantine is configured, the
    whole batch is rejected. Batch ids restart with every new streaming checkpoint, so each
    checkpoint or job that appends to a table needs a unique ``writer`` name.
    """

    def __init__(self, feed: Feed, quarantine: BatchTable | None, writer: str):
        self.feed = feed
        self.quarantine = quarantine
        self.writer = validate_identifier(writer)

    def append(
        self,
        elements_df: DataFrame,
        batch_id: int,
        source_marks: HighWaterMarks = HighWaterMarks(),
    ) -> None:
        """Append flattened elements, assigning ids in row order after the table's last id."""
        if self.holds(batch_id):
            return
        required = self.feed.required
        with cached(elements_df.select(*element_columns(self.feed))) as batch_df:
            row_counts, n_rejected = count_per_partition(
                batch_df, has_required(required)
            )
            valid_df, rejected_df = split_required(batch_df, required)
            if n_rejected and self.quarantine is None:
                raise BatchRefused(
                    f"{self.feed.table} requires {' and '.join(required)}, "
                    f"which {n_rejected} rows of batch {batch_id} lack"
                )
            if n_rejected:
                self.quarantine.append(
                    rebalance_for_write(rejected_df), f"{self.writer}-{batch_id}"
                )
            last_id = self.last_id()
            now = time.time_ns() // 1000
            history_df = valid_df.select(
                *IDENTITY,
                *(col(field.name).alias(field.column) for field in self.feed.fields),
                serial_id(row_counts, last_id + 1).alias("id"),
                lit(batch_id).cast("bigint").alias("batch_id"),
                from_epoch_micros(lit(now)).alias("created_at"),
            )
            marks = HighWaterMarks(
                last_id + sum(row_counts), batch_id, now if any(row_counts) else None
            )
            self._store(history_df, batch_id, marks.merged(source_marks))

    @abstractmethod
    def holds(self, batch_id: int) -> bool:
        """Return whether this writer has already committed the batch."""

    @abstractmethod
    def last_id(self) -> int:
        """Return the highest serial id assigned, or 0 for an empty table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows of the table."""

    @abstractmethod
    def _store(self, df: DataFrame, batch_id: int, marks: HighWaterMarks) -> None:
        """Atomically commit the rows, the batch id and the new highest id."""


class ParquetHistory(History):
    """A Parquet history table partitioned as ``batch=WRITER-N/row_date=DATE``.

    Each batch records the table's :class:`HighWaterMarks`, so appending needs no table scan. Small
    files are compacted every ``merge_every`` batches. If ``with_message_id`` is false, the table
    has only the columns declared for it in :mod:`lightyard.schemas`.
    """

    _PROGRESS, _REPLACES, _REPLACED = "_progress", "_replaces", "_replaced"
    _ADOPTED, _REWRITTEN = "adopted", "rewritten"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: Feed,
        quarantine: BatchTable | None = None,
        writer: str = "consumer",
        *,
        with_message_id: bool = True,
        merge_every: int = 720,
    ):
        super().__init__(feed, quarantine, writer)
        schema_ddl = history_schema(feed) if with_message_id else TABLES[feed.table]
        self._table = BatchTable(
            spark, path, f"{schema_ddl}, row_date date", ["row_date"]
        )
        self._merge_every = merge_every

    def append_arrivals(self, telemetry_df: DataFrame) -> None:
        """Append the messages past the arrival high-water mark as one batch, in arrival order.

        For a table populated by another writer, resume from its last write timestamp.
        """
        new_messages_df = telemetry_df.filter(
            (col("topic") == self.feed.topic) & self.is_new()
        )
        if last_arrival := new_messages_df.agg(F.max(_arrival_key())).first()[0]:
            elements_df = feed_elements(
                new_messages_df.orderBy(*ARRIVAL_ORDER), self.feed
            )
            self.append(
                elements_df,
                self.next_batch_id(),
                HighWaterMarks(last_arrival=last_arrival),
            )

    def is_new(self) -> Column:
        """Return a predicate for which of the topic's messages :meth:`append_arrivals` ingests."""
        marks = self.progress()
        if marks.last_arrival:
            return _arrival_key() > lit(marks.last_arrival).cast("array<bigint>")
        return coalesce(_arrival_key()[0] > marks.last_write, lit(True))

    def holds(self, batch_id: int) -> bool:
        latest_batch_id = self.newest_batch_id()
        return latest_batch_id is not None and batch_id <= latest_batch_id

    def newest_batch_id(self) -> int | None:
        """Return the id of this writer's latest batch."""
        return self._newest_batches().get(self.writer)

    def next_batch_id(self) -> int:
        """Return a batch id greater than any in the table."""
        last_batch_id = self.progress().last_batch_id
        return 0 if last_batch_id is None else last_batch_id + 1

    def last_id(self) -> int:
        return self.progress().last_id or 0

    def last_adopted_id(self) -> int:
        return self._progress_of(f"{self._ADOPTED}-0").last_id or 0

    def progress(self) -> HighWaterMarks:
        batches = (
            f"{writer}-{batch_id}"
            for writer, batch_id in self._newest_batches().items()
        )
        return reduce(
            HighWaterMarks.merged, map(self._progress_of, batches), HighWaterMarks()
        )

    def read(self) -> DataFrame:
        return self.read_dated().drop("row_date")

    def read_dated(self, written_after: int | None = None) -> DataFrame:
        """Read rows with ``row_date``, optionally only dates written to after ``written_after``."""
        if written_after is None:
            return self._table.read()
        batches = (
            b
            for b in self._batches()
            if (self._progress_of(b).last_write or 0) > written_after
        )
        return filter_by_dates(
            self._table.read(), {day for batch in batches for day in self._days(batch)}
        )

    def adopt(self, existing_df: DataFrame) -> None:
        """Bootstrap a new table from an existing history, preserving its row ids.

        The history is scanned once, and its high-water marks are computed during the write.
        """
        if self._batches():
            return
        dated_df = with_row_date(existing_df)
        observation = Observation()
        observed_df = dated_df.observe(
            observation,
            F.max("id").alias("last_id"),
            F.max("batch_id").alias("last_batch_id"),
            epoch_micros(F.max("created_at")).alias("last_write"),
        )
        with self._table.batch_folder(f"{self._ADOPTED}-0").drafted() as staging:
            _write_by_date(
                observed_df, self._table.schema, _estimate_date_range(dated_df), staging
            )
            staging.write_note(
                self._PROGRESS, json.dumps(HighWaterMarks(**observation.get)._asdict())
            )

    def merge_batches(self) -> None:
        """Compact the files of all appended batches by date. No row is compacted twice."""
        self.finish_rewrite()
        uncompacted = (
            b
            for b in self._batches()
            if not b.startswith((self._ADOPTED, self._REWRITTEN))
        )
        self._rewrite(
            [(batch, day) for batch in uncompacted for day in self._days(batch)],
            lambda df: df,
        )

    def retain(
        self, days: Collection[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions for ``days``, keeping only the rows returned by ``filter_fn``."""
        self.finish_rewrite()
        partitions = [
            (batch, day) for batch in self._batches() for day in self._days(batch)
        ]
        self._rewrite(
            [partition for partition in partitions if partition[1] in days], filter_fn
        )

    def finish_rewrite(self) -> None:
        """Move the partitions superseded by the last rewrite out of the read path.

        Writers call this on startup. Until then, readers see duplicates of the rewritten rows,
        with the same ids.
        """
        latest_batches = {
            f"{writer}-{batch_id}"
            for writer, batch_id in self._newest_batches().items()
        }
        for rewrite in (
            batch for batch in latest_batches if batch.startswith(self._REWRITTEN)
        ):
            replaced_folder = self._table.folder / self._REPLACED / rewrite
            for batch, day in self._table.note(rewrite, self._REPLACES):
                folder = self._table.batch_folder(batch)
                if day in (days := self._days(batch)):
                    # Keep the directory of each writer's latest batch to preserve its metadata.
                    if len(days) > 1 or batch in latest_batches:
                        folder /= f"row_date={day}"
                    replaced_folder.create()
                    folder.move_to(replaced_folder / f"{batch}-{day}")

    def _store(self, df: DataFrame, batch_id: int, marks: HighWaterMarks) -> None:
        if batch_id % self._merge_every == 0:
            self.merge_batches()
        self._write(df, f"{self.writer}-{batch_id}", self.progress().merged(marks))

    def _write(
        self, df: DataFrame, batch: str, marks: HighWaterMarks, **metadata: object
    ) -> None:
        df = with_row_date(df).to(self._table.schema)
        self._table.append(df, batch, {self._PROGRESS: marks._asdict(), **metadata})

    def _rewrite(
        self,
        partitions: list[tuple[str, str]],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        if partitions:
            paths = [
                f"{self._table.batch_folder(batch).path}/row_date={day}"
                for batch, day in partitions
            ]
            stored_df = self._table.spark.read.schema(self._table.schema).parquet(
                *paths
            )
            retained_df = filter_fn(with_row_date(stored_df.drop("row_date")))
            batch = f"{self._REWRITTEN}-{self._newest_batches().get(self._REWRITTEN, -1) + 1}"
            self._write(
                retained_df.hint("rebalance", "row_date"),
                batch,
                self.progress(),
                _replaces=partitions,
            )
            self.finish_rewrite()

    def _batches(self) -> list[str]:
        return self._table.folder.suffixes("batch=")

    def _days(self, batch: str) -> list[str]:
        return self._table.batch_folder(batch).suffixes("row_date=")

    def _progress_of(self, batch: str) -> HighWaterMarks:
        if not self._table.holds(batch):
            return HighWaterMarks()
        return HighWaterMarks(**self._table.note(batch, self._PROGRESS))

    def _newest_batches(self) -> dict[str, int]:
        latest_ids: dict[str, int] = {}
        for batch in self._batches():
            writer, _, batch_id = batch.partition("-")
            latest_ids[writer] = max(
                int(batch_id), latest_ids.get(writer, int(batch_id))
            )
        return latest_ids


def _arrival_key() -> Column:
    return array(epoch_micros(col("appended_at")), "message_id")


def _estimate_date_range(df: DataFrame) -> range:
    """Estimate the date range, in epoch days, that covers 90% of the rows."""
    observation = Observation()
    bounds = percentile_approx(unix_date("row_date"), [0.05, 0.95], 100).alias("ends")
    # Each task applies the limit locally, so the first rows of every partition are sampled.
    if (
        df.select("row_date").observe(observation, bounds).limit(_SAMPLE_ROWS).count()
        == 0
    ):
        return range(0)
    first_day, last_day = observation.get["ends"] or (0, 0)
    return range(first_day, last_day + 1)


def _write_by_date(
    df: DataFrame, schema: StructType, expected_days: range, target: StagingFolder
) -> None:
    """Write all rows partitioned by date. ``expected_days`` only affects performance.

    A task that writes too many date partitions sorts all its rows, unless they are first
    rebalanced by date. If the expected range is small, its rows are written without a shuffle.
    Rows with outlier dates are staged in a single partition, and only those are rebalanced.
    """
    spark = df.sparkSession
    n_partitions = len(expected_days) + 1

    def write_rebalanced(input_df: DataFrame) -> None:
        rebalanced_df = with_row_date(input_df).hint("rebalance", "row_date").to(schema)
        partitioned_writer(rebalanced_df, "row_date").parquet(
            target.path, mode="append"
        )

    # The range is empty only for an empty history. Skip the rebalance in that case, because Spark
    # would drop the metrics observed before the shuffle.
    if expected_days and not can_write_unsorted(spark, n_partitions):
        write_rebalanced(df)
        return
    margin = (max_concurrent_writers(spark) - n_partitions) // 2
    in_range = unix_date("row_date").between(
        expected_days.start - margin, expected_days.stop - 1 + margin
    )
    staged_df = df.withColumn("row_date", when(in_range, col("row_date"))).to(schema)
    staging = TempFolder(spark, f"{target.path}/staging-")
    partitioned_writer(staged_df, "row_date").parquet(staging.path)
    for day in staging.suffixes("row_date="):
        partition = staging / f"row_date={day}"
        if day == _NULL_PARTITION:
            write_rebalanced(
                spark.read.schema(staged_df.drop("row_date").schema).parquet(
                    partition.path
                )
            )
        else:
            partition.move_to(target / f"row_date={day}")
    staging.discard()
