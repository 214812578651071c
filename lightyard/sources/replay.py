"""Replay an archived table as a stream, for jobs that depend on arrival order."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from lightyard.functions.times import time_bucket
from lightyard.session import partitioned_writer
from lightyard.sources.tables import MAX_BATCH_BYTES, read_table, table_folder
from lightyard.storage import Folder

# The column that defines each table's original arrival order.
_ARRIVAL_ORDER = {
    "telemetry_messages": "appended_at",
    "controller_logs": "line_no",
    "switch_commands": "command_id",
}


def range_ends(df: DataFrame, column: str, n_ranges: int) -> list[int] | list[datetime]:
    """Return ascending upper bounds of ranges with similar row counts, ending at the column max."""
    quantiles = [i / n_ranges for i in range(1, n_ranges + 1)]
    bounds, max_value = df.agg(
        percentile_approx(column, quantiles, 1000), F.max(column)
    ).first()
    if max_value is None:
        return []
    return sorted({min(bound, max_value) for bound in bounds[:-1]} | {max_value})


class Replay:
    """Range-partitions a DataFrame on one column and feeds the ranges to ``stream`` in order.

    ``batches`` is the number of ranges or, for a timestamp column, the duration of each range.
    Ranges are written to ``base_dir`` in one distributed pass. Each is released by moving it into
    the stream's source directory, so a micro-batch holds complete ranges regardless of file count.
    If the directory already exists, the replay resumes where the previous one stopped.
    """

    def __init__(
        self, df: DataFrame, order_by: str, batches: int | timedelta, base_dir: str
    ):
        spark = df.sparkSession
        self._waiting = Folder(spark, f"{base_dir}/waiting")
        self._arrived = Folder(spark, f"{base_dir}/arrived")
        if not self._waiting.exists():
            self._write_ranges(df, order_by, batches)
        self._ranges = self._waiting.numbered("range=")
        self._arrived.create()
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        self.stream = reader.parquet(self._arrived.path)

    @classmethod
    def of_table(
        cls,
        spark: SparkSession,
        data_dir: str,
        name: str,
        base_dir: str,
        predicate: Column | None = None,
        min_batches: int = 2,
    ) -> Replay:
        """Create a replay of a fleet table, with enough batches to bound the size of each."""
        required_batches = math.ceil(
            table_folder(spark, data_dir, name).size() / MAX_BATCH_BYTES
        )
        df = read_table(spark, data_dir, name)
        if predicate is not None:
            df = df.filter(predicate)
        return cls(
            df, _ARRIVAL_ORDER[name], max(required_batches, min_batches), base_dir
        )

    def release(self) -> bool:
        """Move the next range into the stream's source directory. Return False if none remain."""
        if not self._ranges:
            return False
        range_id = self._ranges.pop(0)
        (self._waiting / f"range={range_id}").move_to(
            self._arrived / f"range-{range_id}"
        )
        return True

    def play(self, query: StreamingQuery) -> None:
        """Feed the remaining ranges to a running query, one per micro-batch, then stop it."""
        try:
            query.processAllAvailable()
            while self.release():
                query.processAllAvailable()
        finally:
            query.stop()

    def _write_ranges(
        self, df: DataFrame, order_by: str, batches: int | timedelta
    ) -> None:
        if isinstance(batches, timedelta):
            range_id = time_bucket(col(order_by), batches.total_seconds())
        else:
            bounds_json = json.dumps(
                [str(bound) for bound in range_ends(df, order_by, batches)]
            )
            bounds = from_json(lit(bounds_json), "array<string>").cast(
                f"array<{dict(df.dtypes)[order_by]}>"
            )
            range_id = size(F.filter(bounds, lambda bound: bound < col(order_by)))
        with self._waiting.drafted() as staging:
            partitioned_writer(df.withColumn("range", range_id), "range").parquet(
                staging.path
            )
