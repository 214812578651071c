"""Cleaning of the history tables and aggregation of their rows into snapshots."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
)

from lightyard.feeds import Feed
from lightyard.functions.arrays import diff_by_key, make_entry, last_per_key
from lightyard.functions.numbers import is_finite, frequency_to_slot
from lightyard.functions.times import MINUTE, epoch_micros, time_bucket
from lightyard.operators.lookups import least_per_key
from lightyard.operators.partitions import spread
from lightyard.operators.series import Series, with_neighbors
from lightyard.schemas import UNKNOWN_DEVICE

SNAPSHOT_KEY = ("device_id", "polled_at")
# Snapshot key for cleaned readings, which are partitioned by its first two columns.
BUCKETED_SNAPSHOT_KEY = ("device_id", "stretch", "polled_at")
PLAUSIBLE_THZ = (0, 1000)


def has_snapshot_key() -> Column:
    """Check whether a row has a poll time and a known device."""
    return col("polled_at").isNotNull() & (col("device_id") != UNKNOWN_DEVICE)


def usable_rows(history: DataFrame) -> DataFrame:
    """Keep history rows that have a snapshot key and, for spectra, a plausible frequency."""
    keyed_rows = history.filter(has_snapshot_key())
    if "frequency" in history.columns:
        return keyed_rows.filter(col("frequency").between(*PLAUSIBLE_THZ))
    return keyed_rows


def first_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate readings by snapshot key and ``pos``, keeping the row with the lowest id."""
    key = [*SNAPSHOT_KEY, "pos"]
    values = (
        min_by(name, "id").alias(name) for name in rows.columns if name not in key
    )
    return rows.groupBy(*key).agg(*values)


def clean_readings(history: DataFrame, stretch_seconds: int = MINUTE) -> DataFrame:
    """Deduplicate the usable rows and partition them by device and time bucket (``stretch``).

    A single shuffle serves both deduplication and all downstream work on individual or consecutive
    snapshots. ``stretch_seconds`` is the bucket width used to split high-volume devices and never
    affects results. Rows are counted first, so a longer history gets more tasks, not larger ones.
    If one snapshot was stored millions of times, apply :func:`first_copies` first, which removes
    duplicates map-side before shuffling.
    """
    return (
        usable_rows(history)
        .withColumn("stretch", time_bucket(col("polled_at"), stretch_seconds))
        .transform(spread, history.count(), "device_id", "stretch")
        .withColumn(
            "previous_pos", lag("pos").over(snapshot_window().orderBy("pos", "id"))
        )
        .filter(~col("pos").eqNullSafe(col("previous_pos")))
        .drop("previous_pos")
    )


def measured_readings(wss_profile: DataFrame) -> DataFrame:
    """Return cleaned spectrum readings with a finite attenuation, adding their ``slot``."""
    readings = clean_readings(wss_profile).filter(is_finite(col("attenuation")))
    return readings.withColumn("slot", frequency_to_slot(col("frequency")))


def poll_date() -> Column:
    return col("polled_at").cast("date").alias("poll_date")


def with_row_date(history: DataFrame) -> DataFrame:
    """Add ``row_date``, the partition column of stored tables, if it is missing.

    It is the poll date, falling back to the write date when the poll time is unknown.
    """
    if "row_date" in history.columns:
        return history
    return history.withColumn(
        "row_date", coalesce("polled_at", "created_at").cast("date")
    )


def distinct_days(rows: DataFrame, time: str) -> list[str]:
    """Collect the distinct dates in a column. The result is small regardless of row count."""
    days = rows.select(col(time).cast("date").cast("string")).dropna().distinct()
    return [row[0] for row in days.collect()]


def filter_by_dates(history: DataFrame, days: Collection[str]) -> DataFrame:
    """Keep rows whose ``row_date`` is in ``days``, pruning other partitions of a stored table."""
    return with_row_date(history).filter(
        col("row_date").isin([lit(d).cast("date") for d in days])
    )


def latest_polls(history: DataFrame) -> DataFrame:
    """Return the ``polled_at`` of each device's latest stored snapshot."""
    return (
        usable_rows(history)
        .groupBy("device_id")
        .agg(F.max("polled_at").alias("polled_at"))
    )


def last_snapshot_of_day(history: DataFrame, *value_cols: str) -> DataFrame:
    """Return the cleaned readings of each device's last snapshot per day, with ``poll_date``.

    Only the day's latest row for each ``pos`` is shuffled, regardless of polling frequency.
    """
    day_key = ["device_id", "poll_date"]
    polled_at = col("polled_at")
    readings = usable_rows(history).select(
        *SNAPSHOT_KEY, poll_date(), "pos", "id", *value_cols
    )
    return (
        least_per_key(readings, [*day_key, "pos"], -epoch_micros(polled_at), "id")
        .withColumn("last_poll", F.max(polled_at).over(Window.partitionBy(*day_key)))
        .filter(polled_at == col("last_poll"))
        .drop("last_poll")
    )


def aggregate_snapshots(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate cleaned readings per snapshot, without a shuffle."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return readings.groupBy(*BUCKETED_SNAPSHOT_KEY).agg(*agg_exprs)


def snapshot_window(*extra_keys: str) -> WindowSpec:
    """Return a per-snapshot window, which needs no shuffle on cleaned readings."""
    return Window.partitionBy(*BUCKETED_SNAPSHOT_KEY, *extra_keys)


def device_timeline() -> Series:
    """Define one time series per device over the output of :func:`aggregate_snapshots`."""
    return Series(["device_id"], ["polled_at"], col("stretch"))


def keyed_state(key: Column, value: Column) -> Column:
    """Aggregate a snapshot into ``(key, value)`` entries, keeping the highest ``pos`` per key."""
    return last_per_key(collect_list(make_entry(key, col("pos"), value)))


def state_changes(snapshots: DataFrame, timeline: Series) -> DataFrame:
    """Return ``key``, ``old`` and ``new`` for each ``state`` entry changed since the previous poll.

    Whole snapshots are compared first, so the many unchanged ones are never exploded.
    """
    changed = with_neighbors(
        snapshots,
        timeline,
        "previous",
        lambda window: lag(struct("polled_at", "state")).over(window),
        reach=-1,
        keep=col("previous.state") != col("state"),
    )
    return changed.select(
        *SNAPSHOT_KEY,
        col("previous.polled_at").alias("previous_polled_at"),
        inline(diff_by_key(col("previous.state"), col("state"))),
    )


def pack_snapshots(history: DataFrame, feed: Feed) -> DataFrame:
    """Rebuild the message ``profile`` array of each stored snapshot, ordered by ``pos``."""
    element = struct(*(col(field.column).alias(field.name) for field in feed.fields))
    sorted_elements = sort_array(collect_list(struct("pos", element.alias("element"))))
    return aggregate_snapshots(
        clean_readings(history), profile=sorted_elements["element"]
    ).drop("stretch")
