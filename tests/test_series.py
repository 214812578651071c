"""Test the ordered series operators against brute-force results across bucket boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit

from lightyard.operators import series
from lightyard.operators.series import Series
from tests.support import assert_rows, at

KEYS = ["hot", "hot", "hot", "cold", None]
parametrize_widths = pytest.mark.parametrize("width", [1, 7, 40, 10_000])


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)
    rows_by_key = {"single": [("single", 5, 1)]}
    for position in sorted(rng.sample(range(-100, 400), 300)):
        key = rng.choice(KEYS)
        rows_by_key.setdefault(key, []).append(
            (key, position, rng.choice([1, 1, 1, 1, 2, None]))
        )
    return list(rows_by_key.values())


@pytest.fixture
def rows(spark, groups):
    return spark.createDataFrame(sum(groups, []), "key string, place bigint, value int")


@parametrize_widths
@pytest.mark.parametrize("reach", [-3, 1])
def test_with_neighbors(rows, groups, width, reach):
    result_df = series.with_neighbors(
        rows,
        Series.by_number(["key"], "place", width),
        "other",
        lambda window: lead("value", reach).over(window),
        reach=reach,
        keep=~col("other").eqNullSafe(col("value")),
    )
    rows_with_neighbor = [
        (*row, group[i + reach][2] if 0 <= i + reach < len(group) else None)
        for group in groups
        for i, row in enumerate(group)
    ]
    assert_rows(result_df, [row for row in rows_with_neighbor if row[2] != row[3]])


@parametrize_widths
def test_merge_runs(rows, groups, width):
    result_df = series.merge_runs(
        rows.withColumn("n", lit(1)),
        Series.by_number(["key"], "place", width),
        tail=col("value"),
        head=col("value"),
        folds={"value": series.from_first, "n": F.sum},
        keep=col("n") > 1,
    )
    expected = []
    for group in groups:
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], len(run), start)
            for run, start in zip(runs, next_starts)
            if run[1:]
        ]
    assert_rows(result_df, expected)


@parametrize_widths
@pytest.mark.parametrize("backward", [False, True])
def test_with_running_aggregates(rows, groups, width, backward):
    result_df = series.with_running_aggregates(
        rows,
        Series.by_number(["key"], "place", width),
        {"total": (F.sum, col("value"))},
        backward=backward,
    )
    expected = [
        (
            *row,
            sum(r[2] or 0 for r in (group[i + 1 :] if backward else group[:i])) or None,
        )
        for group in groups
        for i, row in enumerate(group)
    ]
    assert_rows(result_df, expected)


@pytest.fixture(scope="module")
def moments():
    rng = random.Random(1)

    def generate_rows():
        offsets = (
            rng.randrange(0, 200, 2) + rng.choice([0, 0, 1e-6, -1e-6])
            for _ in range(150)
        )
        return [
            (rng.choice(KEYS), at(offset), tag) for tag, offset in enumerate(offsets)
        ]

    return generate_rows(), generate_rows()


def make_time_series_df(spark, rows):
    return spark.createDataFrame(rows, "key string, time timestamp_ntz, tag int")


def test_with_events_within(spark, moments):
    probes, events = moments
    time_col = col("time")
    result_df = series.with_events_within(
        make_time_series_df(spark, probes),
        make_time_series_df(spark, events),
        ["key"],
        start=time_col,
        event_time=time_col,
        span_seconds=4,
    )
    expected = []
    for key, start, tag in probes:
        matches = [
            t
            for k, t, _ in events
            if k == key and 0 <= (t - start).total_seconds() <= 4
        ]
        expected.append((key, start, tag, len(matches), min(matches, default=None)))
    assert_rows(result_df, expected)


def test_with_nearest_event(spark, moments):
    probes, events = moments
    result_df = series.with_nearest_event(
        make_time_series_df(spark, probes),
        make_time_series_df(spark, events),
        ["key"],
        probe_time="time",
        event_time="time",
        within_seconds=2,
    )
    expected = []
    for key, time, tag in probes:
        ranked = sorted(
            (abs((t - time).total_seconds()), e) for k, t, e in events if k == key
        )
        expected.append((tag, ranked[0][1] if ranked[0][0] <= 2 else None))
    assert_rows(result_df.select("tag", "nearest.tag"), expected)
