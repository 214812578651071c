"""Streaming state persisted across micro-batches. Each batch writes only its changes.

A batch reads only the state written by earlier batches, so a retry sees the same state as the
first attempt. Expired batches are deleted if the current run wrote them; those from earlier runs
are only skipped on read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, greatest, lit
from pyspark.sql.types import StructType

from lightyard.functions.times import MINUTE, epoch_micros, time_bucket
from lightyard.sinks.tables import BatchTable, StateTable, rebalance_for_write
from lightyard.storage import StagingFolder, Folder


class SeenKeys:
    """Tracks processed keys to detect duplicates no matter how late they arrive.

    Keys are partitioned by the hour of ``polled_at`` and tagged with its minute. A batch reads
    only the partitions and minutes it covers, so keys never need to expire and batches do not
    slow down as the state grows.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: str):
        self.folder = Folder(spark, path)
        self._key = StructType.fromDDL(key_schema).names
        self._reader = spark.read.schema(
            f"{key_schema}, batch_id bigint, minute bigint"
        )

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Record the keys in ``df`` and return the rows whose key is not in an earlier batch."""
        keys = df.select(
            *self._key,
            lit(batch_id).cast("bigint").alias("batch_id"),
            time_bucket(col("polled_at"), MINUTE).alias("minute"),
        )
        minutes = (
            keys.agg(collect_set("minute")).first()[0] if self.folder.exists() else []
        )
        partitions = (
            self.folder / f"hour={hour}"
            for hour in {minute // 60 for minute in minutes}
        )
        if existing_paths := [
            partition.path for partition in partitions if partition.exists()
        ]:
            predicate = (
                f"batch_id < {batch_id} AND minute IN ({', '.join(map(str, minutes))})"
            )
            df = df.join(
                self._reader.parquet(*existing_paths).filter(predicate),
                self._key,
                "left_anti",
            )
        # Appending is retry-safe: rows from a failed attempt have this batch id and are ignored above.
        keys_by_hour = keys.withColumn("hour", expr("minute div 60")).hint(
            "rebalance", "hour"
        )
        keys_by_hour.write.mode("append").partitionBy("hour").parquet(self.folder.path)
        return df


class _ExpiringBatches(BatchTable):
    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._own: dict[int, StagingFolder] = {}

    def before(self, batch_id: int | None) -> list[int]:
        return [
            b
            for b in self.folder.numbered("batch=")
            if batch_id is None or b < batch_id
        ]

    def keep(self, df: DataFrame, batch_id: int, **metadata: object) -> None:
        if staging_folder := self.append(rebalance_for_write(df), batch_id, metadata):
            self._own[batch_id] = staging_folder

    def expire(self, is_expired: Callable[[int], bool]) -> None:
        for batch_id in list(filter(is_expired, self._own)):
            self._own.pop(batch_id).discard()


class RecentRows(_ExpiringBatches):
    """Append-only state that expires one whole batch at a time.

    Rows must have an ``appended_at`` column. They are retained until the stream has advanced past
    both that timestamp and the one in their ``time`` column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time: str = "appended_at"
    ):
        super().__init__(spark, path, schema)
        self._time = time
        self._times: dict[int, list[int]] = {}

    def add(
        self, df: DataFrame, batch_id: int, times: Sequence[int | None] = ()
    ) -> None:
        """Store a batch. Pass its latest arrival and event times as ``times`` to avoid a scan."""
        max_time_exprs = F.max("appended_at"), F.max(
            greatest("appended_at", self._time)
        )
        times = times or df.agg(*map(epoch_micros, max_time_exprs)).first()
        if times[0] is not None:
            self.keep(df, batch_id, _times=times)

    def clock(self, before: int | None = None) -> int | None:
        """Return the latest arrival time so far, in epoch microseconds."""
        return max(
            (self._times_of(batch_id)[0] for batch_id in self.before(before)),
            default=None,
        )

    def recent(self, lookback_seconds: int, before: int | None = None) -> DataFrame:
        """Return the rows within the lookback from :meth:`clock`. Older rows may be included.

        Passing a batch id as ``before`` also evicts the batches older than the lookback.
        """
        cutoff_micros = (self.clock(before) or 0) - lookback_seconds * 1_000_000
        expired_ids = {
            b for b in self.before(before) if self._times_of(b)[1] < cutoff_micros
        }
        if before is not None:
            self.expire(expired_ids.__contains__)
        return self.read_batches(
            [b for b in self.before(before) if b not in expired_ids]
        ).drop("batch")

    def _times_of(self, batch_id: int) -> list[int]:
        if batch_id not in self._times:
            self._times[batch_id] = self.note(batch_id, "_times")
        return self._times[batch_id]


class KeyedState:
    """A merge-on-read state table in which each batch replaces the rows for a subset of keys.

    Batches write only those rows to the ``changes`` log. Every ``fold_every`` batches, the log is
    compacted into a new version of the base table, ``whole``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        initial: DataFrame | None = None,
        fold_every: int = 100,
    ):
        self.whole = StateTable(spark, f"{path}/whole", schema, initial)
        self.changes = _ExpiringBatches(
            spark, f"{path}/changes", f"{schema}, is_row boolean"
        )
        self._key, self._fold_every = key, fold_every

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current state, or the state prior to batch ``before``.

        ``only`` filters the keys ahead of the shuffle.
        """
        return self._newest(only(self._all_versions(before)))

    def replace(
        self, delete_keys: DataFrame, upserts: DataFrame, batch_id: int
    ) -> None:
        """Replace all rows whose key is in ``upserts`` or ``delete_keys`` with ``upserts``."""
        upserts = upserts.select(*self.whole.schema.names, lit(True).alias("is_row"))
        changes = upserts.unionByName(
            delete_keys.select(*self._key), allowMissingColumns=True
        )
        if batch_id % self._fold_every:
            self.changes.keep(changes, batch_id)
            return
        versions = self._all_versions(batch_id).unionByName(
            changes.withColumn("batch", lit(batch_id))
        )
        self.whole.replace(self._newest(versions), batch_id)
        self.changes.expire(lambda b: b < batch_id - self._fold_every)

    def _all_versions(self, before: int | None) -> DataFrame:
        base_version = self.whole.version(before) or 0
        changes = self.changes.read_batches(
            [b for b in self.changes.before(before) if b > base_version]
        )
        base_df = self.whole.read(before).selectExpr(
            "*", "true AS is_row", "-1L AS batch"
        )
        return base_df.union(changes)

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_batch = F.max("batch").over(Window.partitionBy(*self._key))
        current = versions.withColumn("newest", latest_batch).filter(
            "batch = newest AND is_row"
        )
        return current.select(*self.whole.schema.names)
