"""Streaming alerts for slow or unfinished polls in controller logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lightyard.operators import logs
from lightyard.session import cached
from lightyard.sinks.tables import rebalance_for_write
from lightyard.streaming.base import Monitor

_ALERT_SCHEMA = """log_file string, line_no bigint, device_name string, started_at timestamp_ntz,
    alert_kind string, duration_ms bigint"""


class SlowPollAlerts(Monitor):
    """Alerts on ``slow``, ``abandoned`` and ``pending`` polls. Lines must arrive in order per file.

    Pending alerts also serve as state: the next batch reads them as open start markers.
    """

    def __init__(self, spark: SparkSession, base_dir: str, slow_ms: int = 2_000):
        super().__init__(spark, base_dir)
        self.slow_ms = slow_ms
        self.decided = self.batch_table("decided", _ALERT_SCHEMA)
        self.pending = self.state_table(
            "pending", f"{_ALERT_SCHEMA}, operation_name string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return logs.extract_poll_markers(stream).drop("controller_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_starts = self.pending.read(before=batch_id).withColumns(
            {"poll_phase": lit("Start"), "logged_at": col("started_at")}
        )
        alert_kind = (
            when(col("next_phase").isNull(), "pending")
            .when(col("next_phase") == "Start", "abandoned")
            .when(col("duration_ms") > self.slow_ms, "slow")
        )
        polls = logs.pair_markers(
            batch_df.union(pending_starts.select(*batch_df.columns))
        )
        with cached(
            polls.withColumn("alert_kind", alert_kind).dropna(subset="alert_kind")
        ) as alerts:
            self.store(
                batch_id,
                {
                    self.decided.append: rebalance_for_write(
                        alerts.filter("alert_kind <> 'pending'")
                    ),
                    self.pending.replace: rebalance_for_write(
                        alerts.filter("alert_kind = 'pending'")
                    ),
                },
            )

    def read(self) -> DataFrame:
        return self.decided.read().union(self.pending.read().drop("operation_name"))
