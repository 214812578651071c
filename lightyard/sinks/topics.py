"""Sinks for message envelopes: Kafka topics or a file-based substitute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lightyard.functions.times import utc_now
from lightyard.schemas import TABLES
from lightyard.sinks.tables import BatchTable
from lightyard.sources.tables import stream_folder


class Topics(Protocol):
    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish each ``message_id, topic, msg_key, msg_value`` row to its topic."""


class FolderTopics:
    """Topics stored as Parquet under ``batch=N/topic=NAME``. Each batch is published exactly once.

    ``header_schema`` is the DDL schema of additional columns stored with each message.
    """

    def __init__(self, spark: SparkSession, path: str, header_schema: str = ""):
        schema = ", ".join(filter(None, [TABLES["telemetry_messages"], header_schema]))
        self._table = BatchTable(spark, path, schema, partition_by=["topic"])

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        self._table.append(messages.withColumn("appended_at", utc_now()), batch_id)

    def publish_unsent(self, messages: DataFrame, key_cols: Sequence[str]) -> None:
        """Publish messages with unseen values for the ``key_cols`` headers as the next batch."""
        self._table.append_missing(
            messages.withColumn("appended_at", utc_now()), key_cols
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self) -> DataFrame:
        """Stream all topics with the ``telemetry_messages`` schema."""
        table = self._table
        return stream_folder(table.spark, table.folder.path, _STREAMED).drop("batch")


# A file stream's schema is fixed at startup, when the directory may still be empty, so the two
# partition columns must be declared explicitly and come last.
_STREAMED = """message_id bigint, msg_key binary, msg_value binary, appended_at timestamp_ntz,
    batch bigint, topic string"""


class KafkaTopics:
    """Kafka sink with at-least-once delivery: a retried batch may produce duplicate messages."""

    def __init__(self, brokers: str, options: Mapping[str, str] | None = None):
        self._options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        to_kafka_records(messages).write.format("kafka").options(**self._options).save()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )
