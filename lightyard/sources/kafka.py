"""Kafka telemetry source. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, unix_micros

from lightyard.functions.times import from_epoch_micros

MAX_BATCH_RECORDS = 100_000_000

_OFFSET_BITS = 48


def stream_kafka(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream topics with the ``telemetry_messages`` schema, from the earliest offset by default."""
    reader_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MAX_BATCH_RECORDS),
        **(options or {}),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka columns and pack partition and offset into an ID unique within a topic."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        from_epoch_micros(unix_micros("timestamp")).alias("appended_at"),
    )
