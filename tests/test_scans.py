"""Test that history imports and backfills avoid redundant scans of their input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, regexp_extract

from lightyard.feeds import FEEDS, FIBER_SWITCH, WAVE_SHAPER
from lightyard.jobs.consumer import backfill_lost_messages
from lightyard.operators import partitions, quality
from lightyard.sinks import history
from lightyard.sinks.history import ParquetHistory, HighWaterMarks
from tests.support import (
    assert_rows,
    at,
    to_epoch_seconds,
    make_shaper_message,
    make_switch_message,
    table,
)

SECONDS_PER_DAY = 86_400
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def make_polls_for_days(days):
    return [
        (n, 1, at(day * SECONDS_PER_DAY), 0, 1, 11, n, at(day * SECONDS_PER_DAY))
        for n, day in enumerate(days)
    ]


@pytest.mark.parametrize(
    "days",
    [
        [n // 2000 for n in range(10_000)],
        [n // 200 for n in range(10_000)],
        [n % 40 for n in range(10_000)],
        [0] * 9500 + [n % 40 - 20 for n in range(500)],
    ],
    ids=[
        "few dates",
        "many dates in order",
        "many dates mixed",
        "stray dates at the end",
    ],
)
def test_history_import_scans_input_once(spark, folder, days):
    rows = make_polls_for_days(days)
    n_read = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize(rows, 2).map(
        lambda row: n_read.add(1) or row
    )
    target = ParquetHistory(spark, folder, FIBER_SWITCH, with_message_id=False)
    target.adopt(table(spark, "ofs_profile", counting_rdd))
    assert len(rows) <= n_read.value < 2 * len(rows)
    assert_rows(target.read_dated(), [(*row, row[2].date()) for row in rows])
    assert target.progress() == HighWaterMarks(
        9999, 9999, int(to_epoch_seconds(max(days) * SECONDS_PER_DAY)) * 10**6
    )


def test_new_dates_at_end_of_input_do_not_exhaust_file_writers(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 8)
    rows = make_polls_for_days([0] * 5000 + list(range(-20, 20)))
    target = ParquetHistory(session, folder, FIBER_SWITCH)
    target.adopt(table(session, "ofs_profile", rows).coalesce(1))
    task = regexp_extract(input_file_name(), r"/part-([^.]+)", 1).alias("task")
    file_counts_df = (
        target.read_dated().select(task, "row_date").distinct().groupBy("task").count()
    )
    assert file_counts_df.agg(F.max("count")).first()[0] < int(
        session.conf.get(MAX_WRITERS_CONF)
    )


def test_history_import_with_edge_case_rows_is_atomic(spark, folder, monkeypatch):
    null_timestamps_row = (7, None, None, 0, 1, 11, None, None)
    null_polled_at_row = (3, 1, None, 0, 1, 11, 4, at(1))
    rows = [
        *make_polls_for_days([-400]),
        *make_polls_for_days([0, 0]) * 50,
        null_timestamps_row,
        null_polled_at_row,
    ]
    target = ParquetHistory(spark, folder, FIBER_SWITCH, with_message_id=False)
    writers = [history.partitioned_writer]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(history, "partitioned_writer", lambda *args: writers.pop()(*args))
        target.adopt(table(spark, "ofs_profile", rows))
    assert target.read().isEmpty()
    target.adopt(table(spark, "ofs_profile", rows))
    assert_rows(target.read(), rows)
    assert target.progress() == HighWaterMarks(7, 4, int(to_epoch_seconds(1)) * 10**6)


@pytest.mark.parametrize("open_files", [0, 16])
@pytest.mark.parametrize("rows", [[], [(7, None, None, 0, 1, 11, None, None)] * 2])
def test_history_import_handles_input_without_dates(spark, folder, rows, open_files):
    session = spark.newSession()
    session.conf.set(MAX_WRITERS_CONF, open_files)
    target = ParquetHistory(session, folder, FIBER_SWITCH, with_message_id=False)
    target.adopt(table(session, "ofs_profile", rows))
    assert_rows(target.read(), rows)
    assert target.progress() == HighWaterMarks(7 if rows else None)


def test_backfill_sizes_both_topics_in_one_scan(spark, folder, monkeypatch):
    task_counts = []

    def spy_tasks_for(*args):
        task_counts.append(partitions.tasks_for(*args))
        return task_counts[-1]

    shaper_message = make_shaper_message(3, 2, 9, [(193.1, 6.0, 0.0, 1)] * 50)
    lost_message = make_switch_message(1, 1, -5, [(1, 12)])
    messages = [
        lost_message,
        lost_message,
        make_switch_message(2, 1, 0, [(1, 11)]),
        shaper_message,
    ]
    messages += [(4, feed.topic, None, None, at(0)) for feed in FEEDS]
    input_tables = {
        "ofs_profile": make_polls_for_days([0]),
        "wss_profile": [],
        "telemetry_messages": messages,
    }
    for name, rows in input_tables.items():
        table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    monkeypatch.setattr(partitions, "BYTES_PER_TASK", len(shaper_message[3]) // 6)
    monkeypatch.setattr(quality, "tasks_for", spy_tasks_for)
    assert_rows(
        backfill_lost_messages(spark, folder, f"{folder}/out"),
        [
            (FIBER_SWITCH.table, 1, at(-5), 1, 1, "lost"),
            (WAVE_SHAPER.table, 2, at(9), 3, 50, "pending"),
        ],
    )
    assert task_counts == [[spark.sparkContext.defaultParallelism, 7]]
