"""Data quality metrics for history tables: lag, duplicates, id gaps, skew and missing snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    sha2,
    shiftright,
    size,
    sort_array,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from lightyard.feeds import WAVE_SHAPER, Feed
from lightyard.functions.numbers import finite_or_null, frequency_to_slot
from lightyard.functions.times import HOUR, time_bucket_start, seconds_between
from lightyard.operators import history, messages
from lightyard.operators.history import SNAPSHOT_KEY
from lightyard.operators.partitions import tasks_for
from lightyard.operators.series import with_neighbors, with_running_aggregates
from lightyard.schemas import UNKNOWN_DEVICE

# HyperLogLog sketches of 2**14 buckets: at most 16 KB each, with a standard error below 1%.
_SKETCH_BITS = 14


def ingest_lag(table: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Compute ingestion lag and count late and out-of-order snapshots per ingestion hour."""
    stored_at = col("stored_at")
    snapshots = with_running_aggregates(
        history.aggregate_snapshots(
            history.clean_readings(table), stored_at=F.min("created_at")
        ),
        history.device_timeline(),
        {"newer_stored_at": (F.min, stored_at)},
        backward=True,
    )
    lag = seconds_between(col("polled_at"), stored_at)
    return snapshots.groupBy(
        time_bucket_start(stored_at, HOUR).alias("hour_start")
    ).agg(
        count("*").alias("n_snapshots"),
        count_if(lag > late_seconds).alias("n_late"),
        count_if(col("newer_stored_at") < stored_at).alias("n_out_of_order"),
        avg(lag).alias("mean_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def daily_defects(table: DataFrame, devices: DataFrame) -> DataFrame:
    """Count missing snapshot keys, unknown devices, duplicates and id gaps per load date."""
    df = table.withColumn("load_date", col("created_at").cast("date"))
    is_missing_device = col("device_id") == UNKNOWN_DEVICE
    is_unregistered = ~is_missing_device & col("kind").isNull()
    is_device_group = col("device_id").isNotNull()
    is_batch_group = col("batch_id").isNotNull()
    # A single pass counts rows per device, lists the batches and finds the minimum id, which must
    # not be counted as a gap.
    grouping_sets = [["load_date", "device_id"], ["load_date", "batch_id"], []]
    counts = (
        df.withColumn("day", col("load_date"))
        .groupingSets(grouping_sets, "load_date", "device_id", "batch_id")
        .agg(
            count("*").alias("n"),
            count("polled_at").alias("n_timed"),
            min_by("day", "id").alias("first_day"),
        )
        .join(devices.select("device_id", "kind"), "device_id", "left")
        .select(
            col("first_day").alias("load_date"),
            when(is_device_group, col("n")).alias("n_rows"),
            when(is_device_group, col("n") - col("n_timed")).alias("n_no_time"),
            when(is_missing_device, col("n")).alias("n_no_device"),
            when(is_unregistered, col("n")).alias("n_unknown_device"),
            when(~is_missing_device, col("n_timed")).alias("n_repeats"),
            when(is_batch_group, 1).alias("n_batches"),
            when(~is_device_group & ~is_batch_group, -1).alias("n_id_gaps"),
        )
    )
    # Every row with a snapshot key was counted as a duplicate above. Subtract one for the first
    # occurrence of each reading.
    first_occurrences = (
        df.filter(history.has_snapshot_key())
        .groupBy(*SNAPSHOT_KEY, "pos")
        .agg(min_by("load_date", "id").alias("load_date"))
        .select("load_date", lit(-1).alias("n_repeats"))
    )
    for partial_counts in (first_occurrences, _id_gaps(df)):
        counts = counts.unionByName(partial_counts, allowMissingColumns=True)
    metrics = (
        "rows",
        "batches",
        "no_time",
        "no_device",
        "unknown_device",
        "repeats",
        "id_gaps",
    )
    return counts.groupBy("load_date").agg(
        *(zeroifnull(F.sum(f"n_{name}")).alias(f"n_{name}") for name in metrics)
    )


def _id_gaps(df: DataFrame) -> DataFrame:
    """Return partial counts of the rows whose preceding id is missing.

    Ids are packed into 64-bit bitmaps before the shuffle, which avoids a self-join. Shifting a
    bitmap left by one bit marks the ids whose predecessor exists.
    """
    bitmaps = df.groupBy(shiftright("id", 6).alias("word"), "load_date").agg(
        bit_or(expr("shiftleft(1L, CAST(id & 63 AS INT))")).alias("present")
    )
    with_carry = bitmaps.selectExpr("""stack(2,
            word, load_date, present, shiftleft(present, 1),
            word + 1, NULL, NULL, shiftrightunsigned(present, 63)
        ) AS (word, load_date, present, preceded)""")
    predecessor_mask = bit_or("preceded").over(Window.partitionBy("word"))
    n_gaps = bit_count(col("present").bitwiseAND(bitwise_not(predecessor_mask)))
    return with_carry.select("load_date", n_gaps.alias("n_id_gaps")).dropna(
        subset="load_date"
    )


def rows_per_device(table: DataFrame, feed: Feed) -> DataFrame:
    """Summarize the stored rows per device, to reconcile a table with the broker."""
    return table.groupBy(lit(feed.table).alias("target_table"), "device_id").agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        count_distinct("message_id").alias("n_messages"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )


def heavy_devices(table: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the devices that account for at least ``min_percent`` of a table's rows.

    The counts are exact, as partial aggregation needs only one counter per device and task.
    """
    total = table.agg(count("*")).scalar()
    return (
        table.groupBy("device_id")
        .agg(count("*").alias("estimated_rows"))
        .select("device_id", total.alias("total_rows"), "estimated_rows")
        .filter(col("estimated_rows") * 100 >= col("total_rows") * min_percent)
    )


def connection_sketches(ofs_profile: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the distinct connections reported each day."""
    connection_hash = xxhash64("device_id", "port1", "port2")
    return (
        history.usable_rows(ofs_profile)
        .groupBy(history.poll_date())
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(connection_hash, _SKETCH_BITS).alias("sketch"),
        )
    )


def connections_per_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct connections.

    The window is unpartitioned, but holds only one row per day.
    """
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("poll_date"))
    return sketches.select(
        "poll_date",
        "n_rows",
        hll_sketch_estimate("sketch").alias("connections_on_day"),
        hll_sketch_estimate(cumulative_sketch).alias("connections_so_far"),
    )


def connections_between(sketches: DataFrame, first: date, last: date) -> DataFrame:
    """Estimate distinct ``connections`` over an inclusive date range."""
    return sketches.filter(col("poll_date").between(first, last)).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("connections")
    )


def snapshot_tasks(telemetry: DataFrame, *feeds: Feed) -> dict[Feed, int]:
    """Compute each feed's ``n_tasks`` for :func:`storable_snapshots` in a single scan."""
    topic_filters = [col("topic") == feed.topic for feed in feeds]
    return dict(zip(feeds, tasks_for(telemetry, "msg_value", topic_filters)))


def storable_snapshots(
    telemetry: DataFrame, feed: Feed, n_tasks: int | None = None
) -> DataFrame:
    """Return the broker snapshots expected in a history table, with their expected ``n_rows``.

    The result is partitioned by device and poll. Each snapshot holds a full profile, so unless
    ``n_tasks`` is given, message sizes are measured first: more or larger messages then increase
    the number of tasks rather than their size.
    """
    n_tasks = n_tasks or snapshot_tasks(telemetry, feed)[feed]
    snapshots = messages.snapshot_messages(messages.decode(telemetry, feed))
    n_rows = size(
        F.filter("profile", lambda element: messages.is_storable(element, feed))
    )
    return (
        messages.first_arrivals(messages.repartition_by_snapshot(snapshots, n_tasks))
        .withColumn("n_rows", n_rows.cast("bigint"))
        .filter("n_rows > 0")
    )


def daily_activity(table: DataFrame, feed: Feed, watermark_id: int) -> DataFrame:
    """Summarize snapshots, readings, mean attenuation and routing changes per device and day.

    Readings with an id above ``watermark_id`` count as new.
    """
    if feed is WAVE_SHAPER:
        route = array(frequency_to_slot(col("frequency")), "port_number")
        loss = col("attenuation")
    else:
        route = array(*feed.columns)
        loss = lit(None).cast("double")
    snapshots = history.aggregate_snapshots(
        history.clean_readings(table),
        n_readings=count("*"),
        n_new_readings=count_if(col("id") > watermark_id),
        n_measured=count(finite_or_null(loss)),
        total_db=F.sum(finite_or_null(loss)),
        routing=unhex(sha2(sort_array(collect_set(route)).cast("string"), 256)),
    )
    with_previous_routing = with_neighbors(
        snapshots,
        history.device_timeline(),
        "routing_before",
        lambda window: F.lag("routing").over(window),
        reach=-1,
        keep=lit(True),
    )
    return with_previous_routing.groupBy("device_id", history.poll_date()).agg(
        count("*").alias("n_snapshots"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_new_readings").alias("n_new_readings"),
        try_divide(F.sum("total_db"), F.sum("n_measured")).alias("mean_attenuation"),
        count_if(col("routing") != col("routing_before")).alias("n_changes"),
    )
