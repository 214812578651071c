"""Shuffle partition sizing that bounds the number of rows or bytes per task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, when, zeroifnull

ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 128 * 2**20


def spread(rows: DataFrame, n_rows: int, *keys: Column | str) -> DataFrame:
    """Repartition up to ``n_rows`` rows by ``keys``, targeting :data:`ROWS_PER_TASK` per partition.

    Spark sizes partitions by compressed bytes, and telemetry compresses so well that each task
    would sort or group many millions of rows. If the rows fit in a single task, Spark chooses the
    partition count.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    n_partitions = n_rows // ROWS_PER_TASK + 1
    return rows.repartition(
        max(n_partitions, _min_shuffle_partitions(rows.sparkSession)), *keys
    )


def tasks_for(rows: DataFrame, payload: str, conditions: Sequence[Column]) -> list[int]:
    """Compute a partition count for the rows matching each of ``conditions``, in a single scan.

    Each partition gets at most about :data:`BYTES_PER_TASK` of the uncompressed ``payload`` column.
    """
    size_exprs = (
        zeroifnull(F.sum(when(condition, octet_length(payload))))
        for condition in conditions
    )
    byte_counts = rows.filter(reduce(or_, conditions)).agg(*size_exprs).first()
    min_partitions = _min_shuffle_partitions(rows.sparkSession)
    return [
        max(n_bytes // BYTES_PER_TASK + 1, min_partitions) for n_bytes in byte_counts
    ]


def _min_shuffle_partitions(spark: SparkSession) -> int:
    """Return the minimum number of shuffle partitions the session would use by default."""
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
