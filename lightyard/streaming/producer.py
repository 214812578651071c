"""Publish one message envelope for each captured device response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lightyard.operators.responses import to_messages
from lightyard.session import cached
from lightyard.sinks.topics import Topics
from lightyard.streaming.base import StreamJob
from lightyard.streaming.state import SeenKeys

# Metadata columns the producer attaches to each message in addition to its key and value.
HEADERS = "response_id bigint, outcome string, n_elements int, polled_at timestamp_ntz"


class Producer(StreamJob):
    """Publishes deduplicated responses, including failed polls, to the topic for their kind."""

    def __init__(
        self, spark: SparkSession, base_dir: str, devices: DataFrame, topics: Topics
    ):
        super().__init__(spark, base_dir)
        self.devices = devices
        self.topics = topics
        self.published = SeenKeys(spark, f"{base_dir}/published", "response_id bigint")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as responses:
            new_responses = self.published.admit(responses, batch_id)
            self.topics.publish(to_messages(new_responses, self.devices), batch_id)
