"""Archive for history rows that are past their retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit

from lightyard.feeds import Feed
from lightyard.functions.times import from_epoch_micros
from lightyard.operators.history import (
    SNAPSHOT_KEY,
    distinct_days,
    latest_polls,
    filter_by_dates,
)
from lightyard.session import Scratch
from lightyard.sinks.history import ParquetHistory, history_schema
from lightyard.sinks.tables import BatchTable


class Archive(BatchTable):
    """Archived history rows, stored unchanged and partitioned as ``batch=N/row_date=DATE``."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        super().__init__(
            spark, path, f"{history_schema(feed)}, row_date date", ["row_date"]
        )

    def take_from(self, source: ParquetHistory, retention_days: int) -> None:
        """Archive rows dated at least ``retention_days`` before the source's last write date.

        Each device's latest snapshot is retained regardless of age. Rows are archived before they
        are deleted from the source, and never twice, so an interrupted run is safe to retry.
        """
        source.finish_rewrite()
        last_write = from_epoch_micros(lit(source.progress().last_write).cast("bigint"))
        history_df = source.read_dated()
        with Scratch(self.spark) as scratch:
            latest_df = scratch.pin(latest_polls(history_df))

            def join_latest_polls(df: DataFrame, how: str) -> DataFrame:
                return df.join(latest_df, list(SNAPSHOT_KEY), how)

            expired_df = history_df.filter(
                col("row_date") <= date_sub(last_write.cast("date"), retention_days)
            )
            to_archive_df = join_latest_polls(expired_df, "anti")
            if days := distinct_days(to_archive_df, "row_date"):
                unarchived_df = to_archive_df.join(
                    filter_by_dates(self.read(), days), "id", "anti"
                )
                self.append(unarchived_df, self.next_batch())
                source.retain(days, lambda df: join_latest_polls(df, "semi"))
