"""Incrementally maintained hourly attenuation summary over the spectrum history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lightyard.functions.times import timestamp_ntz_literal
from lightyard.operators import attenuation, history
from lightyard.operators.partitions import spread
from lightyard.session import Scratch
from lightyard.sinks.tables import BatchTable

_SCHEMA = """device_id bigint, port_number int, hour_start timestamp_ntz, n_readings bigint,
    n_polls bigint, n_missing bigint, min_attenuation double, mean_attenuation double,
    max_attenuation double"""
_DEVICE_HOUR_KEY = ["device_id", "hour_start"]
_TICK = timedelta(microseconds=1)


class HourlyRollup:
    """Recomputes the device-hours affected by new rows on each refresh.

    New rows cannot simply be added to the existing aggregates: they may duplicate a stored
    snapshot, or supersede it if they have lower ids. Each refresh uses its cutoff time as its
    batch id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, _SCHEMA)

    def refreshed_until(self) -> datetime | None:
        batch_id = self._table.last_batch()
        return None if batch_id is None else datetime.min + batch_id * _TICK

    def refresh(self, wss_profile: DataFrame, cutoff: datetime) -> None:
        """Process the rows created since the last refresh, up to and including ``cutoff``.

        A single column-pruned scan finds the affected hours. If the table is partitioned by
        ``row_date``, readings are then loaded only from the partitions covering those hours.
        """
        last_cutoff = self.refreshed_until()
        if last_cutoff is not None and cutoff <= last_cutoff:
            return
        df = history.usable_rows(wss_profile).filter(
            col("created_at") <= timestamp_ntz_literal(cutoff)
        )
        with Scratch(df.sparkSession) as scratch:
            if last_cutoff is None:
                n_rows = df.count()
            else:
                new_rows = df.filter(
                    col("created_at") > timestamp_ntz_literal(last_cutoff)
                )
                affected_hours = scratch.pin(
                    new_rows.select("device_id", attenuation.hour_start()).distinct()
                )
                df = history.filter_by_dates(
                    df, history.distinct_days(affected_hours, "hour_start")
                )
                n_rows = df.count()
                df = (
                    df.select("*", attenuation.hour_start())
                    .join(affected_hours, _DEVICE_HOUR_KEY, "left_semi")
                    .drop("hour_start")
                )
            readings = history.first_copies(spread(df, n_rows, *history.SNAPSHOT_KEY))
            summary = attenuation.hourly_summary(readings)
            self._table.append(summary, (cutoff - datetime.min) // _TICK)

    def read(self) -> DataFrame:
        return self._table.read_latest(_DEVICE_HOUR_KEY)
