"""Parse captured HTTP replies into profiles.

An invalid reply produces a row with an error outcome and never fails the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    when,
)

from lightyard.feeds import FIBER_SWITCH, WAVE_SHAPER, Feed
from lightyard.functions.arrays import evaluate_once
from lightyard.functions.delimited import read_spectrum
from lightyard.functions.markup import read_pairs
from lightyard.functions.outcomes import EMPTY_BODY, MALFORMED, OK, poll_outcome
from lightyard.operators.devices import parse_configs
from lightyard.operators.lookups import lookup
from lightyard.operators.messages import encode

# XML namespace used when a fiber switch's config does not specify one.
DEFAULT_NAMESPACE = "urn:example:switch"


def read_switch_replies(
    responses: DataFrame, devices: DataFrame, default_namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Parse each distinct fiber switch reply into an ``outcome`` and a ``profile``.

    An empty body leaves the connections unknown, so its profile is null.
    """
    overrides = (
        parse_configs(devices)
        .filter(col("xml_namespace") != default_namespace)
        .select("device_id", "xml_namespace")
    )
    expected_namespace = coalesce("xml_namespace", lit(default_namespace))
    # Duplicate replies differ only in their input partition, so include it in the salt.
    salt = struct("response_id", spark_partition_id())
    replies = lookup(
        _replies_for_feed(responses, FIBER_SWITCH),
        overrides,
        ["device_id"],
        "left",
        spread_by=salt,
    )
    return _classify_replies(
        replies.select(
            "*",
            (col("body") == "").alias("is_empty"),
            evaluate_once(read_pairs(col("body"), expected_namespace)).alias("profile"),
        )
    )


def read_shaper_replies(responses: DataFrame) -> DataFrame:
    """Parse each distinct wave shaper reply into an ``outcome`` and a ``profile``.

    A blank body is a spectrum with no lines, so its profile is an empty array.
    """
    return _classify_replies(
        _replies_for_feed(responses, WAVE_SHAPER).select(
            "*",
            (~col("body").rlike(r"(?U)\S")).alias("is_empty"),
            evaluate_once(read_spectrum(col("body"))).alias("profile"),
        )
    )


def _replies_for_feed(responses: DataFrame, feed: Feed) -> DataFrame:
    """Select a feed's replies, clearing error bodies to avoid the cost of parsing them."""
    return (
        responses.filter(col("kind") == feed.kind)
        .withColumn("outcome", poll_outcome())
        .withColumn("body", coalesce(when(col("outcome") == OK, col("body")), lit("")))
    )


def _classify_replies(parsed: DataFrame) -> DataFrame:
    is_failed = col("outcome") != OK
    outcome = (
        when(is_failed, col("outcome"))
        .when(col("is_empty"), EMPTY_BODY)
        .when(col("profile").isNull(), MALFORMED)
        .otherwise(OK)
    )
    # Deduplicate after parsing, since a parsed reply is much smaller than its raw text.
    return parsed.select(
        "response_id",
        "device_id",
        "kind",
        "polled_at",
        outcome.alias("outcome"),
        when(is_failed, array()).otherwise(col("profile")).alias("profile"),
    ).dropDuplicates(["response_id"])


def to_messages(responses: DataFrame, devices: DataFrame) -> DataFrame:
    """Encode both feeds' distinct replies as messages, with ``outcome`` and ``n_elements``."""
    feed_messages = [
        encode(read_switch_replies(responses, devices), FIBER_SWITCH),
        encode(read_shaper_replies(responses), WAVE_SHAPER),
    ]
    return reduce(DataFrame.unionByName, feed_messages).withColumn(
        "message_id", col("response_id")
    )
