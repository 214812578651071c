"""Fleet availability, outages and polling regularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    lag,
    lit,
    try_divide,
    when,
)

from lightyard.functions.outcomes import HTTP_ERROR, OK, TRANSPORT_ERROR, poll_outcome
from lightyard.functions.times import seconds_between, time_bucket
from lightyard.operators import history, messages
from lightyard.operators.series import Series, from_last, merge_runs, assign_burst_ids


def poll_outcomes(responses: DataFrame) -> DataFrame:
    """Return each distinct poll with its HTTP outcome. Response bodies are not read."""
    return responses.select(
        "response_id", "device_id", "kind", "polled_at", poll_outcome().alias("outcome")
    ).distinct()


def daily_rollup(responses: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the poll success rate per day and kind, at device, site and fleet grain."""
    outcome = col("outcome")
    per_device = (
        poll_outcomes(responses)
        .groupBy(history.poll_date(), "kind", "device_id")
        .agg(
            count("*").alias("n_polls"),
            count_if(outcome == TRANSPORT_ERROR).alias("n_transport_errors"),
            count_if(outcome == HTTP_ERROR).alias("n_http_errors"),
            count_if(outcome == OK).alias("n_answered"),
        )
        .join(devices.select("device_id", "site"), "device_id", "left")
    )
    unit_by_grain = create_map(
        *(lit("device"), col("device_id").cast("string")),
        *(lit("site"), coalesce("site", lit("unknown"))),
        *(lit("fleet"), lit("all")),
    )
    return (
        per_device.select("*", explode(unit_by_grain).alias("grain", "unit_name"))
        .groupBy("poll_date", "kind", "grain", "unit_name")
        .agg(
            count("*").alias("n_devices"),
            *(
                F.sum(name).alias(name)
                for name in ("n_polls", "n_transport_errors", "n_http_errors")
            ),
            (F.sum("n_answered") / F.sum("n_polls")).alias("availability"),
        )
    )


def outage_episodes(responses: DataFrame) -> DataFrame:
    """Group each device's consecutive failed polls into outage episodes.

    A poll extends the preceding run if that run ends in a failure, so an episode includes the
    successful poll that ended it, which provides the recovery time.
    """
    failed = col("outcome") != OK
    polled_at = col("polled_at")
    polls = poll_outcomes(responses).withColumns(
        {
            "failed": failed,
            "last_failed_at": when(failed, polled_at),
            "n_polls": failed.cast("bigint"),
            "n_transport_errors": (col("outcome") == TRANSPORT_ERROR).cast("bigint"),
            "recovered_at": when(~failed, polled_at),
        }
    )
    aggregations = {
        "last_failed_at": F.max,
        "n_polls": F.sum,
        "n_transport_errors": F.sum,
        "recovered_at": F.max,
    }
    return merge_runs(
        polls,
        Series.by_time(["device_id"], "polled_at", "response_id"),
        tail=col("failed"),
        head=lit(True),
        folds={"failed": from_last, **aggregations},
        keep=col("n_polls") > 0,
    ).select(
        col("response_id").alias("first_response_id"),
        "device_id",
        polled_at.alias("started_at"),
        *aggregations,
        seconds_between(polled_at, col("recovered_at")).alias("outage_seconds"),
    )


def site_outages(
    responses: DataFrame,
    devices: DataFrame,
    max_gap_seconds: int = 15,
    min_devices: int = 3,
) -> DataFrame:
    """Find bursts of transport errors that affect at least ``min_devices`` devices at one site."""
    device_sites = devices.filter(col("site").isNotNull()).select("device_id", "site")
    per_device = (
        poll_outcomes(responses)
        .filter(col("outcome") == TRANSPORT_ERROR)
        .groupBy(
            "device_id", time_bucket(col("polled_at"), max_gap_seconds).alias("cell")
        )
        .agg(
            F.min("polled_at").alias("first_at"),
            F.max("polled_at").alias("last_at"),
            count("*").alias("n_errors"),
        )
        .join(device_sites, "device_id")
    )
    buckets = per_device.groupBy("site", "cell").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    bursts = assign_burst_ids(buckets, ["site"], max_gap_seconds).select(
        "site", "cell", "burst"
    )
    return (
        per_device.join(bursts, ["site", "cell"])
        .groupBy("site", "burst")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("n_errors").alias("n_errors"),
            count_distinct("device_id").alias("n_devices"),
        )
        .filter(col("n_devices") >= min_devices)
        .join(
            device_sites.groupBy("site").agg(count("*").alias("n_site_devices")), "site"
        )
        .drop("burst")
    )


def polling_runs(
    telemetry: DataFrame, max_gap_seconds: int = 120, stall_seconds: int = 15
) -> DataFrame:
    """Sessionize each device's polls by ``max_gap_seconds`` and compute gap statistics per run."""
    device_key = ["topic", "device_id"]
    polled_at = col("polled_at")
    bucket_window = Window.partitionBy(*device_key, "cell").orderBy(polled_at)
    gap = col("gap")
    buckets = (
        messages.decode(messages.on_telemetry_topics(telemetry))
        .filter(history.has_snapshot_key())
        .select(*device_key, polled_at)
        .distinct()
        .withColumn("cell", time_bucket(polled_at, max_gap_seconds))
        .withColumn(
            "gap", seconds_between(lag(polled_at).over(bucket_window), polled_at)
        )
        .groupBy(*device_key, "cell")
        .agg(
            F.min(polled_at).alias("first_at"),
            F.max(polled_at).alias("last_at"),
            count("*").alias("n_polls"),
            count_if(gap > stall_seconds).alias("n_stalls"),
            F.max(gap).alias("widest"),
        )
    )
    start = F.min("first_at")
    end = F.max("last_at")
    n_polls = F.sum("n_polls")
    return (
        assign_burst_ids(buckets, device_key, max_gap_seconds)
        .withColumn("gap", seconds_between(col("previous_at"), col("first_at")))
        .groupBy(*device_key, "burst")
        .agg(
            start.alias("started_at"),
            end.alias("ended_at"),
            n_polls.alias("n_polls"),
            (F.sum("n_stalls") + count_if(gap > stall_seconds)).alias("n_stalls"),
            try_divide(seconds_between(start, end), n_polls - 1).alias(
                "mean_gap_seconds"
            ),
            F.max(greatest("widest", gap)).alias("max_gap_seconds"),
        )
        .drop("burst")
    )
