"""Decoding of broker messages into snapshots and flat, validated elements, and re-encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    expr,
    inline_outer,
    lit,
    octet_length,
    pmod,
    posexplode,
    transform,
    when,
)

from lightyard.feeds import FEEDS, WAVE_SHAPER, Feed
from lightyard.functions import envelopes
from lightyard.functions.arrays import make_entry, last_per_key, evaluate_once
from lightyard.functions.markup import has_both_ports
from lightyard.functions.numbers import round_to_float32
from lightyard.functions.times import epoch_micros, from_epoch_seconds
from lightyard.operators.lookups import least_per_key
from lightyard.schemas import UNKNOWN_DEVICE

TOPICS = [feed.topic for feed in FEEDS]
ARRIVAL_ORDER = ("appended_at", "message_id")
SNAPSHOT_KEY = ("topic", "device_id", "polled_at")
SNAPSHOT_SCHEMA = """topic string, device_id bigint, polled_at timestamp_ntz,
    appended_at timestamp_ntz, message_id bigint"""


def decode(messages: DataFrame, feed: Feed | None = None) -> DataFrame:
    """Add ``device_id``, ``polled_at``, ``profile`` and ``is_readable`` to messages.

    If ``feed`` is given, only its topic is kept and the profile is parsed with its schema.
    Otherwise, all messages are kept and their elements can be counted but have no fields.
    """
    if feed:
        messages = messages.filter(col("topic") == feed.topic)
    element_type = feed.element_type if feed else "struct<>"
    envelope = envelopes.read_envelope(col("msg_value"), element_type)
    return messages.select("*", evaluate_once(envelope).alias("envelope")).select(
        *messages.columns,
        envelopes.read_key(col("msg_key")).alias("device_id"),
        from_epoch_seconds(col("envelope.timestamp")).alias("polled_at"),
        col("envelope.profile").alias("profile"),
        col("envelope").isNotNull().alias("is_readable"),
    )


def with_default_key(messages: DataFrame, device_id: int) -> DataFrame:
    """Default null message keys to ``device_id``, for producers that do not send a key."""
    return messages.withColumn(
        "msg_key", coalesce("msg_key", envelopes.write_key(lit(device_id)))
    )


def on_telemetry_topics(messages: DataFrame) -> DataFrame:
    return messages.filter(col("topic").isin(TOPICS))


def flatten(snapshots: DataFrame) -> DataFrame:
    """Explode ``profile`` into one row per element, with its index ``pos`` and fields as columns."""
    other_cols = [name for name in snapshots.columns if name != "profile"]
    return snapshots.select(
        *other_cols, posexplode("profile").alias("pos", "element")
    ).select(*other_cols, "pos", "element.*")


def active_ports(elements: DataFrame, feed: Feed) -> DataFrame:
    """Drop readings that are not routed to a port. Fiber switches have no such elements."""
    return elements.filter(col(feed.active_port) > 0) if feed.active_port else elements


def feed_elements(messages: DataFrame, feed: Feed) -> DataFrame:
    """Extract the active elements of a feed's messages as candidate rows for its history table."""
    return active_ports(flatten(decode(messages, feed)), feed)


def has_required(required: Sequence[str]) -> Column:
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in required))


def split_required(
    df: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with all required values and invalid rows with their ``missing_fields``."""
    missing_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in required)
    )
    is_complete = has_required(required)
    return df.filter(is_complete), df.filter(~is_complete).withColumn(
        "missing_fields", missing_fields
    )


def is_storable(element: Column, feed: Feed) -> Column:
    """Check whether a profile element is active and has the fields its history table requires."""
    condition = element[feed.active_port] > 0 if feed.active_port else lit(True)
    for name in feed.required:
        condition &= element[name].isNotNull()
    return condition


def snapshot_messages(decoded: DataFrame) -> DataFrame:
    """Keep decoded messages that are full snapshots, with a known device, poll time and profile."""
    return decoded.filter(
        (col("device_id") != UNKNOWN_DEVICE)
        & col("polled_at").isNotNull()
        & col("profile").isNotNull()
    ).select("topic", "device_id", "polled_at", *ARRIVAL_ORDER, "profile")


def counted_snapshots(messages: DataFrame) -> DataFrame:
    """Return snapshot messages from both topics, with ``n_elements`` in place of the profile."""
    snapshots = snapshot_messages(decode(on_telemetry_topics(messages)))
    return snapshots.withColumn("n_elements", array_size("profile")).drop("profile")


def first_arrivals(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots, keeping the earliest arrival."""
    return least_per_key(snapshots, SNAPSHOT_KEY, *ARRIVAL_ORDER)


def repartition_by_snapshot(snapshots: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by device and poll time into ``n_partitions``, or the session default if greater.

    Duplicates of a snapshot are first salted into ``n_partitions`` buckets, keeping the earliest
    arrival in each, so a heavily duplicated snapshot does not overload one task.
    """
    salted_key = [*SNAPSHOT_KEY, "_salt"]
    salted = snapshots.withColumn("_salt", pmod(F.hash(*ARRIVAL_ORDER), n_partitions))
    partially_deduped = least_per_key(
        salted.repartition(n_partitions, *salted_key), salted_key, *ARRIVAL_ORDER
    ).drop("_salt")
    # With fewer partitions than the other side of a join, the profiles would be shuffled again.
    shuffle_partitions = int(
        snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return partially_deduped.repartition(
        max(n_partitions, shuffle_partitions), "device_id", "polled_at"
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each device's most recently polled snapshot, breaking ties by earliest arrival."""
    polled_at_desc = -epoch_micros(col("polled_at"))
    return least_per_key(snapshots, ["device_id"], polled_at_desc, *ARRIVAL_ORDER)


def extract_routes(profile: Column) -> Column:
    """Convert a fiber switch profile to ``(key, value)`` entries of ingress and egress port.

    If an ingress port appears more than once, its last entry is kept.
    """
    pairs = F.filter(profile, has_both_ports)
    return last_per_key(
        transform(pairs, lambda p, pos: make_entry(p["port_in"], pos, p["port_out"]))
    )


def encode(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``profile`` with ``topic``, ``msg_key`` and ``msg_value``, ready to publish."""
    profile_json = envelopes.profile_json(col("profile"))
    return snapshots.withColumns(
        {
            "topic": lit(feed.topic),
            "msg_key": envelopes.write_key(col("device_id")),
            "msg_value": envelopes.write_envelope(profile_json, col("polled_at")),
            "n_elements": array_size("profile"),
        }
    ).drop("profile")


def audit(messages: DataFrame) -> DataFrame:
    """Add a ``verdict`` stating whether each message contains telemetry and, if not, why."""
    is_unknown_topic = ~col("topic").isin(TOPICS)
    n_elements = array_size("profile")
    verdict = (
        when(is_unknown_topic, "stray_topic")
        .when(col("msg_value").isNull(), "no_value")
        .when(~col("is_readable"), "corrupt")
        .when(n_elements.isNull(), "no_profile")
        .when(n_elements == 0, "empty")
        .otherwise("ok")
    )
    return decode(messages).select(
        *messages.columns,
        "device_id",
        "polled_at",
        verdict.alias("verdict"),
        when(~is_unknown_topic, n_elements).alias("n_elements"),
        octet_length("msg_value").cast("bigint").alias("n_bytes"),
    )


def with_float32(readings: DataFrame) -> DataFrame:
    """Add a ``<name>32`` column for each measurement, rounded to float32 precision."""
    measurement_cols = [
        field.name for field in WAVE_SHAPER.fields if field.type == "double"
    ]
    return readings.withColumns(
        {f"{name}32": round_to_float32(col(name)) for name in measurement_cols}
    )


def current_spectrum(messages: DataFrame) -> DataFrame:
    """Return the active readings of each wave shaper's latest snapshot.

    A snapshot with no active readings yields a single row with ``pos`` -1.
    """
    latest = latest_snapshots(snapshot_messages(decode(messages, WAVE_SHAPER)))
    indexed_readings = transform(
        "profile", lambda reading, pos: reading.withField("pos", pos)
    )
    active_readings = F.filter(
        indexed_readings, lambda reading: is_storable(reading, WAVE_SHAPER)
    )
    return (
        latest.select("device_id", "polled_at", inline_outer(active_readings))
        .fillna({"pos": -1})
        .select("device_id", "pos", "polled_at", *WAVE_SHAPER.columns)
    )
