"""Incremental reads of a history table's changed date partitions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lightyard.feeds import Feed
from lightyard.sinks.history import ParquetHistory
from lightyard.sources.tables import read_table, table_folder


def read_changed_days(
    spark: SparkSession, data_dir: str, feed: Feed, since: datetime | None
) -> DataFrame:
    """Read all rows for dates modified after ``since``. The result may include other rows too.

    Tables written by jobs track modified dates and are partitioned by ``row_date``. Tables
    delivered as plain files are read in full.
    """
    table_dir = table_folder(spark, data_dir, feed.table)
    if not table_dir.suffixes("batch="):
        return read_table(spark, data_dir, feed.table)
    since_micros = since and (since - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return ParquetHistory(spark, table_dir.path, feed).read_dated(since_micros)
