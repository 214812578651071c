"""Parquet tables with atomic writes, so interrupted or retried jobs leave no partial output.

Each write goes to a hidden staging directory that is then renamed. Like Structured Streaming
checkpoints, this requires a file system with atomic rename. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lightyard.session import partitioned_writer
from lightyard.storage import StagingFolder, Folder


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically write a new table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    with Folder(spark, path).drafted() as staging:
        df.write.parquet(staging.path)
    return spark.read.schema(df.schema).parquet(path)


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance partitions before writing to avoid small files."""
    return df.hint("rebalance")


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.folder.create()

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)


class BatchTable(_Table):
    """An append-only table with one directory per batch. Appends are idempotent by batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._partition_by = partition_by

    def batch_folder(self, batch_id: int | str) -> Folder:
        return self.folder / f"batch={batch_id}"

    def holds(self, batch_id: int | str) -> bool:
        return self.batch_folder(batch_id).exists()

    def last_batch(self) -> int | None:
        return max(self.folder.numbered("batch="), default=None)

    def next_batch(self) -> int:
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def append(
        self,
        df: DataFrame,
        batch_id: int | str,
        metadata: Mapping[str, object] | None = None,
    ) -> StagingFolder | None:
        """Write a batch with small ``metadata`` files whose names must start with an underscore."""
        if self.holds(batch_id):
            return None
        with self.batch_folder(batch_id).drafted() as staging:
            partitioned_writer(self._conformed(df), *self._partition_by).parquet(
                staging.path
            )
            for name, value in (metadata or {}).items():
                staging.write_note(name, json.dumps(value))
        return staging

    def note(self, batch_id: int | str, name: str) -> Any:
        return json.loads(self.batch_folder(batch_id).read_note(name))

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows whose key is not already in the table as the next batch."""
        batch_id = self.next_batch()
        self.append(
            df.join(self.read(), list(key_cols), "left_anti") if batch_id else df,
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._read(self.folder.path)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches with a ``batch`` column, without listing other batches' files."""
        if not batch_ids:
            return self._read().withColumn("batch", lit(None).cast("bigint"))
        reader = self.spark.read.schema(StructType([*self.schema]).add("batch", "long"))
        paths = (self.batch_folder(batch_id).path for batch_id in batch_ids)
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def read_latest(self, key_cols: Sequence[str]) -> DataFrame:
        """Return each key's rows from its latest batch, treating numbered batches as upserts."""
        schema_with_batch = StructType([*self.schema]).add("batch", "long")
        return (
            self.spark.read.schema(schema_with_batch)
            .parquet(self.folder.path)
            .withColumn("latest", F.max("batch").over(Window.partitionBy(*key_cols)))
            .filter("batch = latest")
            .select(*self.schema.names)
        )


class StateTable(_Table):
    """A versioned table where each batch or run writes a full snapshot as the next version.

    A batch reads the version before its own, so a retry sees the same state as the first attempt.
    Reads return the ``initial`` rows until a version exists. Versions written by this instance
    are deleted once it has written ``VERSIONS_KEPT`` newer ones.
    """

    VERSIONS_KEPT = 3

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema)
        self._initial = initial
        self._written: deque[StagingFolder] = deque()

    def version(self, before: int | None = None) -> int | None:
        """Return the latest version, considering only versions below ``before`` if given."""
        versions = self.folder.numbered("version=")
        return max((v for v in versions if before is None or v < before), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        version = self.version(before)
        if version is not None:
            return self._read(self._folder_of(version).path)
        return self._read() if self._initial is None else self._initial.to(self.schema)

    def update(self, df: DataFrame) -> DataFrame:
        """Write the next version and return a DataFrame that reads from it."""
        latest_version = self.version()
        self.replace(df, 0 if latest_version is None else latest_version + 1)
        return self.read()

    def replace(self, df: DataFrame, version: int) -> None:
        if self._folder_of(version).exists():
            return
        with self._folder_of(version).drafted() as staging:
            self._conformed(df).write.parquet(staging.path)
        self._written.append(staging)
        if len(self._written) > self.VERSIONS_KEPT:
            self._written.popleft().discard()

    def _folder_of(self, version: int) -> Folder:
        return self.folder / f"version={version}"


class Outbox(BatchTable):
    """An append-only table to which each run submits its full set of outstanding rows.

    Only rows that were not outstanding in the previous run are appended.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._outstanding = StateTable(spark, f"{path}_outstanding", schema)
        self._append_new()

    def post(self, outstanding: DataFrame) -> None:
        self._outstanding.update(outstanding)
        self._append_new()

    def _append_new(self) -> None:
        if (version := self._outstanding.version()) is not None:
            self.append(
                self._outstanding.read().subtract(
                    self._outstanding.read(before=version)
                ),
                version,
            )
