"""Jobs that parse device responses and configs and publish them as telemetry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    element_at,
    isnull,
    size,
    xxhash64,
)

from lightyard.feeds import FIBER_SWITCH, WAVE_SHAPER, Feed
from lightyard.functions.envelopes import profile_json
from lightyard.operators import devices, history, messages, responses
from lightyard.session import work_folder
from lightyard.sinks.tables import StateTable
from lightyard.sinks.topics import FolderTopics
from lightyard.sources.folders import NUMBER_IN_FILE_NAME, read_config_folder
from lightyard.sources.tables import read_table, stream_table
from lightyard.streaming.base import UNTIL_CAUGHT_UP
from lightyard.streaming.producer import HEADERS, Producer

_REPLY_ELEMENT_COLUMNS = ["response_id", "pos", "device_id", "polled_at"]


def load_device_configs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    id_pattern: str = NUMBER_IN_FILE_NAME,
    device_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write a validated table of device names, namespaces and poll addresses, without credentials.

    Reads config files from ``files_dir`` if given, otherwise the configs in the inventory. A file's
    device ID is looked up by name in ``device_ids``, falling back to the number that ``id_pattern``
    extracts from its path. Nothing is written if an ID is missing or duplicated. Each run adds a
    new table version.
    """
    if files_dir:
        configs = read_config_folder(spark, files_dir, id_pattern, device_ids)
    else:
        configs = read_table(spark, data_dir, "devices")
    parsed = devices.parse_configs(configs)
    path = f"{work_folder(spark, out_dir)}/device_configs"
    return StateTable(spark, path, parsed.schema.simpleString()).update(parsed)


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the endpoint address of every poll and switch command."""
    requests = devices.sent_requests(
        read_table(spark, data_dir, "switch_commands"),
        read_table(spark, data_dir, "poll_responses"),
    )
    inventory = read_table(spark, data_dir, "devices")
    return devices.resolve_endpoints(requests, inventory).drop("pair_id")


def _load_switch_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.read_switch_replies(
        read_table(spark, data_dir, "poll_responses"),
        read_table(spark, data_dir, "devices"),
    )


def _load_shaper_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.read_shaper_replies(read_table(spark, data_dir, "poll_responses"))


def classify_poll_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify poll outcomes, distinguishing unreachable devices from those with no connections."""
    switches, shapers = (
        loader(spark, data_dir)
        .withColumn("n_elements", array_size("profile"))
        .drop("profile")
        for loader in (_load_switch_replies, _load_shaper_replies)
    )
    return switches.union(shapers)


def extract_cross_connects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ingress/egress port pairs from the fiber switches' XML responses."""
    pairs = messages.flatten(_load_switch_replies(spark, data_dir))
    return pairs.select(*_REPLY_ELEMENT_COLUMNS, "port_in", "port_out")


def extract_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract active-port readings from the wave shapers' tab-separated responses."""
    readings = messages.flatten(_load_shaper_replies(spark, data_dir))
    return readings.select(*_REPLY_ELEMENT_COLUMNS, *WAVE_SHAPER.columns)


def publish_poll_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each captured response to its topic as an envelope, and read the topics back."""
    work_dir = work_folder(spark, out_dir)
    topics = FolderTopics(spark, f"{work_dir}/topics", HEADERS)
    producer = Producer(
        spark, f"{work_dir}/producer", read_table(spark, data_dir, "devices"), topics
    )
    response_stream = stream_table(spark, data_dir, "poll_responses")
    producer.start(response_stream, UNTIL_CAUGHT_UP).awaitTermination()
    return _decode_messages(topics.read()).select(
        "response_id",
        "topic",
        "msg_key",
        "msg_value",
        "outcome",
        "n_elements",
        "polled_at",
    )


def republish_ofs_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish the stored cross-connect snapshots to backfill a new consumer."""
    snapshots = history.pack_snapshots(
        read_table(spark, data_dir, "ofs_profile"), FIBER_SWITCH
    )
    enriched = snapshots.withColumn("profile_json", profile_json(col("profile")))
    return _republish(enriched, FIBER_SWITCH, work_folder(spark, out_dir))


def republish_wss_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish the stored spectra to backfill a new consumer."""
    snapshots = history.pack_snapshots(
        read_table(spark, data_dir, "wss_profile"), WAVE_SHAPER
    )
    nullable_values = concat("profile.attenuation", "profile.phase")
    enriched = snapshots.withColumns(
        {
            "first_frequency": element_at("profile", 1)["frequency"],
            "last_frequency": element_at("profile", -1)["frequency"],
            "n_null_values": size(F.filter(nullable_values, isnull)),
        }
    )
    return _republish(enriched, WAVE_SHAPER, work_folder(spark, out_dir))


def _republish(snapshots: DataFrame, feed: Feed, work_dir: str) -> DataFrame:
    """Publish unsent snapshots with their extra columns as headers, and return all messages."""
    encoded = messages.encode(snapshots, feed)
    header_ddl = ", ".join(
        map(" ".join, encoded.drop("topic", "msg_key", "msg_value").dtypes)
    )
    topics = FolderTopics(
        encoded.sparkSession, f"{work_dir}/{feed.table}_replay", header_ddl
    )
    with_ids = encoded.withColumn("message_id", xxhash64(*history.SNAPSHOT_KEY))
    topics.publish_unsent(with_ids, history.SNAPSHOT_KEY)
    extra_columns = snapshots.drop(*history.SNAPSHOT_KEY, "profile").columns
    return _decode_messages(topics.read()).select(
        *history.SNAPSHOT_KEY,
        "topic",
        "msg_key",
        "n_elements",
        *extra_columns,
        "msg_value",
    )


def _decode_messages(published: DataFrame) -> DataFrame:
    return published.withColumns(
        {c: col(c).cast("string") for c in ("msg_key", "msg_value")}
    )
