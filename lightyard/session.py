"""Spark session configuration and storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from lightyard.storage import TempFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16
# Compressed size. The same rows take over ten times as much space in memory.
SMALL_TASK_BYTES = 8 * 2**20

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming queries build and compile the same large plans for every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress more than 10x in Parquet, so each input byte represents much more work
    # than Spark's defaults assume.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

Result = TypeVar("Result")


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Start a session with tuned defaults for options not set by ``spark-submit`` or the caller."""
    builder = SparkSession.builder.appName("lightyard").config(
        map={**_STARTUP_SETTINGS, **settings}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    explicit_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULTS.items():
        if not explicit_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory that is shared by all executors and survives their loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lightyard-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a unique path under the shared directory."""
    return path or f"{shared_folder(spark).rstrip('/')}/lightyard/{uuid.uuid4().hex}"


def pin(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, by default in the shared directory, and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, whereas estimates grow without bound over repeated self-joins.
    """
    path = work_folder(rows.sparkSession, path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def partitioned_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer partitioned by ``columns``, with concurrent output file writers enabled.

    Otherwise each task would buffer all its rows, uncompressed, to sort them by partition. The
    setting is session-wide. It is only set if the caller has not configured it, and is never
    restored because other threads may be writing.
    """
    conf = rows.sparkSession.conf
    if columns and conf.get(_OPEN_FILES_SETTING, None) is None:
        conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    return rows.write.partitionBy(*columns)


def max_concurrent_writers(spark: SparkSession) -> int:
    """Return how many partitions a :func:`partitioned_writer` task can write without sorting."""
    return int(spark.conf.get(_OPEN_FILES_SETTING, str(_OPEN_FILES))) - 1


def can_write_unsorted(spark: SparkSession, n_partitions: int) -> bool:
    """Check whether a :func:`partitioned_writer` task can write ``n_partitions`` without sorting."""
    return n_partitions <= max_concurrent_writers(spark)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit each task's input to about :data:`SMALL_TASK_BYTES` inside a ``with`` block.

    A task buffers all its input rows if it sorts or shuffles to more than 200 partitions.
    Files can only be split at row group boundaries: see :func:`small_row_groups`.
    """
    sizes = {
        "spark.sql.files.maxPartitionBytes": SMALL_TASK_BYTES,
        # Lower the open cost too, or every small file would get its own task.
        "spark.sql.files.openCostInBytes": SMALL_TASK_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK_BYTES,
    }
    return _cap_size_settings(spark, sizes)


def small_row_groups(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Parquet row group size in a ``with`` block so :func:`small_tasks` can split the files."""
    return _cap_size_settings(spark, {"parquet.block.size": SMALL_TASK_BYTES // 2})


@contextmanager
def _cap_size_settings(spark: SparkSession, sizes: Mapping[str, int]) -> Iterator[None]:
    """Temporarily cap the session's byte-size settings, leaving lower values unchanged."""
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    original_values = {}
    for name, size in sizes.items():
        value = spark.conf.get(name, None)
        if value is None or to_bytes(value) > size:
            original_values[name] = value
            spark.conf.set(name, size)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Scratch:
    """Context manager for a multi-step job's intermediate tables, which are deleted on exit.

    Inside the block, Spark also cleans up each step's shuffle files as soon as the step finishes.
    Results needed after the block must be materialized with the module-level :func:`pin`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> Scratch:
        self._is_outermost = self.spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
        self.spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._is_outermost:
            self.spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
        self.release(*self._folders)

    def pin(self, rows: DataFrame) -> DataFrame:
        folder = TempFolder(
            self.spark, f"{shared_folder(self.spark).rstrip('/')}/lightyard/"
        )
        try:
            materialized_df = pin(rows, folder.path)
        except BaseException:
            folder.discard()
            raise
        self._folders[materialized_df] = folder
        return materialized_df

    def pin_and_count(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and count those matching ``condition`` in a single pass."""
        observation = Observation()
        count_expr = count("*") if condition is None else count_if(condition)
        return (
            self.pin(rows.observe(observation, count_expr.alias("n"))),
            observation.get["n"],
        )

    def release(self, *tables: DataFrame) -> None:
        """Delete tables materialized by this instance. No later step may read them."""
        for table in tables:
            self._folders.pop(table).discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and wait for all of them to finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
