"""Order-dependent operators that stay parallel under key skew.

``Window.partitionBy(device)`` sends all rows of a hot key to one task. These operators split each
key's rows into *buckets* by time or line number (``Series.stretch``) and do most of the work per
bucket. A second pass shuffles a fixed number of rows per bucket by key to resolve results that
cross bucket boundaries. That pass scales with the time span, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from lightyard.functions.numbers import floor_divide
from lightyard.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    seconds,
    time_bucket,
)

BUCKET_SECONDS = 5 * MINUTE
BUCKET_LINES = 10_000

AggregateFn = Callable[[Column], Column]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, which must be unique per key.

    ``stretch`` is the bucket expression and must be non-decreasing in the sort order. It affects
    performance only, never results.
    """

    keys: Sequence[str]
    order: Sequence[str]
    stretch: Column

    @classmethod
    def by_time(
        cls, keys: Sequence[str], *order: str, width: int = BUCKET_SECONDS
    ) -> Series:
        """Create a series ordered first by a timestamp, with buckets of ``width`` seconds."""
        return cls(keys, order, time_bucket(col(order[0]), width))

    @classmethod
    def by_number(
        cls, keys: Sequence[str], order_col: str, width: int = BUCKET_LINES
    ) -> Series:
        """Create a series ordered by an integer column, with buckets of ``width`` values."""
        return cls(keys, [order_col], floor_divide(col(order_col), width))

    def window(self, bucket_col: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, bucket_col).orderBy(*self.order)


def _flag_boundary_rows(df: DataFrame, series: Series, reach: int) -> DataFrame:
    """Flag the first and last ``reach`` rows of every bucket."""
    bucket_window = series.window("_stretch")
    return df.withColumn("_stretch", series.stretch).withColumns(
        {
            "_at_start": lag("_stretch", reach).over(bucket_window).isNull(),
            "_at_end": lead("_stretch", reach).over(bucket_window).isNull(),
        }
    )


def _colocate_boundary_rows(df: DataFrame, keep: Column) -> DataFrame:
    """Assign each key's boundary rows to one window partition by giving them a null ``_lane``.

    Interior rows are filtered by ``keep`` and stay partitioned by bucket.
    """
    is_boundary = col("_at_start") | col("_at_end")
    return df.filter(is_boundary | keep).withColumn(
        "_lane", when(~is_boundary, col("_stretch"))
    )


def with_neighbors(
    df: DataFrame,
    series: Series,
    name: str,
    window_fn: Callable[[WindowSpec], Column],
    *,
    reach: int,
    keep: Column,
) -> DataFrame:
    """Add a column computed from neighboring rows, then filter the result by ``keep``.

    ``window_fn`` builds a window expression such as ``lag``. It may read up to ``reach`` following
    rows or, if ``reach`` is negative, that many preceding rows.
    """
    bucketed = _flag_boundary_rows(df, series, abs(reach)).withColumn(
        name, window_fn(series.window("_stretch"))
    )
    is_truncated = col("_at_end" if reach > 0 else "_at_start")
    return (
        _colocate_boundary_rows(bucketed, keep)
        .withColumn(
            name,
            when(is_truncated, window_fn(series.window("_lane"))).otherwise(col(name)),
        )
        .filter(keep)
        .select(*df.columns, name)
    )


def from_first(column: Column) -> Column:
    """Return the value in a run's first row. For use as an aggregate in :func:`merge_runs`."""
    return min_by(column, "_row")


def from_last(column: Column) -> Column:
    """Return the value in a run's last row. For use as an aggregate in :func:`merge_runs`."""
    return max_by(column, "_row")


def merge_runs(
    df: DataFrame,
    series: Series,
    *,
    tail: Column,
    head: Column,
    folds: Mapping[str, AggregateFn],
    keep: Column | None = None,
) -> DataFrame:
    """Merge consecutive rows into runs where a row's ``head`` equals the previous row's ``tail``.

    A run has the key and order columns of its first row, one column per associative aggregate in
    ``folds``, and ``next_start``, the first order column of the row after the run. ``head`` and
    ``tail`` must evaluate the same on a merged run as on its first and last row, respectively.
    """
    keep = lit(True) if keep is None else keep
    folds = {
        **dict.fromkeys(series.order, from_first),
        **folds,
        "next_start": from_last,
    }

    def merge(partial_runs: DataFrame, bucket_col: str, can_merge: Column) -> DataFrame:
        window = series.window(bucket_col)
        row_number = F.row_number().over(window)
        flagged = partial_runs.withColumns(
            {
                "_row": row_number,
                "_joins": can_merge
                & (row_number > 1)
                & lag(tail).over(window).eqNullSafe(head),
                "next_start": coalesce(
                    "next_start", lead(series.order[0]).over(window)
                ),
            }
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            flagged.withColumn("_run", count_if(~col("_joins")).over(running_window))
            .groupBy(*series.keys, bucket_col, "_run")
            .agg(
                *(agg_fn(col(name)).alias(name) for name, agg_fn in folds.items()),
                F.max("_at_start").alias("_at_start"),
                F.max("_at_end").alias("_at_end"),
            )
        )

    bucketed = _flag_boundary_rows(df, series, 1).withColumn("next_start", lit(None))
    partial_runs = _colocate_boundary_rows(merge(bucketed, "_stretch", lit(True)), keep)
    return (
        merge(partial_runs, "_lane", col("_at_start"))
        .filter(keep)
        .select(*series.keys, *folds)
    )


def with_running_aggregates(
    df: DataFrame,
    series: Series,
    folds: Mapping[str, tuple[AggregateFn, Column]],
    *,
    backward: bool = False,
) -> DataFrame:
    """Add running aggregates (sum, min or max) that exclude the current row.

    Each covers all preceding rows, or all following rows if ``backward`` is set.
    """
    direction = desc if backward else asc

    def aggregate_preceding(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {
                name: agg_fn(col(name)).over(preceding)
                for name, (agg_fn, _) in folds.items()
            }
        )

    bucketed = df.withColumns(
        {
            "_stretch": series.stretch,
            "_own": lit(True),
            **{name: value for name, (_, value) in folds.items()},
        }
    )
    bucket_totals = bucketed.groupBy(*series.keys, "_stretch").agg(
        *(agg_fn(col(name)).alias(name) for name, (agg_fn, _) in folds.items())
    )
    # Start each bucket with a seed row that holds the aggregate of all preceding buckets.
    seeds = aggregate_preceding(
        bucket_totals, Window.partitionBy(*series.keys).orderBy(direction("_stretch"))
    ).withColumn("_own", lit(False))
    bucket_window = Window.partitionBy(*series.keys, "_stretch").orderBy(
        "_own", *map(direction, series.order)
    )
    return (
        aggregate_preceding(
            bucketed.unionByName(seeds, allowMissingColumns=True), bucket_window
        )
        .filter("_own")
        .select(*df.columns, *folds)
    )


def with_events_within(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    start: Column,
    event_time: Column,
    span_seconds: float,
) -> DataFrame:
    """Add ``n_events`` and ``first_event_at`` for the interval beginning at each probe's ``start``.

    Both bounds are inclusive, and key matching is null-safe. No range join is needed: buckets are
    as wide as the interval, so it covers the probe's bucket from the probe's offset onward and the
    next bucket up to that offset. One sorted pass over a bucket therefore resolves all its probes.
    """
    width = round(span_seconds * MICROS_PER_SECOND) + 1

    def assign_buckets(
        df: DataFrame, timestamp: Column, bucket_shift: Column
    ) -> DataFrame:
        micros = epoch_micros(timestamp)
        return df.withColumns(
            {
                "_cell": floor_divide(micros, width) - bucket_shift,
                "_offset": pmod(micros, width),
            }
        )

    replicated_events = events.select(
        *keys, event_time.alias("_at"), explode(array(lit(0), lit(1))).alias("_ahead")
    )
    combined = assign_buckets(probes, start, lit(0)).unionByName(
        assign_buckets(replicated_events, col("_at"), col("_ahead")),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(*keys, "_cell").orderBy(
        desc("_offset"), asc_nulls_last("_ahead")
    )
    from_offset = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_bucket = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_bucket_ts, next_bucket_ts = (
        when(col("_ahead") == shift, col("_at")) for shift in (0, 1)
    )
    n_events = (
        count(same_bucket_ts).over(from_offset)
        + count(next_bucket_ts).over(full_bucket)
        - count(next_bucket_ts).over(from_offset)
    )
    first_ts = coalesce(
        F.min(same_bucket_ts).over(from_offset), F.min(next_bucket_ts).over(full_bucket)
    )
    return (
        combined.withColumns({"n_events": n_events, "_first": first_ts})
        .filter(col("_ahead").isNull())
        .select(
            *probes.columns,
            "n_events",
            when(col("n_events") > 0, col("_first")).alias("first_event_at"),
        )
    )


def with_nearest_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: str,
    event_time: str,
    within_seconds: int,
) -> DataFrame:
    """Add ``nearest``, the closest event within ``within_seconds``, or null if there is none.

    ``nearest`` is a struct of the event's columns other than the keys and the event time. Ties are
    broken by choosing the struct that sorts first.
    """
    detail_cols = [name for name in events.columns if name not in (*keys, event_time)]
    width = 10 * within_seconds
    ts = col("_at")
    tolerance = seconds(within_seconds)
    buckets = sequence(
        time_bucket(ts - tolerance, width), time_bucket(ts + tolerance, width)
    )
    bucketed_events = (
        events.groupBy(*keys, col(event_time).alias("_at"))
        .agg(F.min(struct(*detail_cols)).alias("details"))
        .select(
            *keys,
            ts,
            struct(ts, "details").alias("_event"),
            explode(buckets).alias("_cell"),
        )
    )
    combined = (
        probes.withColumn("_at", col(probe_time))
        .withColumn("_cell", time_bucket(ts, width))
        .unionByName(bucketed_events, allowMissingColumns=True)
    )

    def build_candidate(event: Column) -> Column:
        distance = F.abs(event["_at"] - ts)
        candidate = struct(
            distance.alias("distance"), event["details"].alias("details")
        )
        return when(distance <= tolerance, candidate)

    bucket_window = Window.partitionBy(*keys, "_cell")
    closest = least(build_candidate(col("_before")), build_candidate(col("_after")))
    return (
        combined.withColumn("_before", F.max("_event").over(bucket_window.orderBy(ts)))
        .withColumn("_after", F.min("_event").over(bucket_window.orderBy(ts.desc())))
        .filter(col("_event").isNull())
        .select(*probes.columns, closest["details"].alias("nearest"))
    )


def assign_burst_ids(
    buckets: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Sessionize aggregated time buckets into bursts, using their ``first_at`` and ``last_at``.

    Buckets must be no wider than ``max_gap_seconds``, so that none spans two bursts. Adds ``burst``
    and ``previous_at``, the last timestamp before the bucket in the same burst.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    previous = lag("last_at").over(window)
    return buckets.withColumn(
        "previous_at",
        when(col("first_at") - previous <= seconds(max_gap_seconds), previous),
    ).withColumn("burst", count_if(col("previous_at").isNull()).over(window))
