"""Tests that per-task memory and broadcast sizes stay bounded as the history grows."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name, regexp_extract, spark_partition_id

from lightyard.feeds import WAVE_SHAPER
from lightyard.jobs.consumer import continue_history_and_report
from lightyard.models import baselines
from lightyard.operators import history, messages, partitions, spectrum
from lightyard.plans import commands
from lightyard.session import small_row_groups, small_tasks
from lightyard.sinks.archive import Archive
from lightyard.sinks.history import ParquetHistory, HighWaterMarks
from lightyard.sources.replay import Replay
from lightyard.streaming.consumer import backfill
from lightyard.streaming.rollup import HourlyRollup
from tests.support import (
    assert_rows,
    at,
    to_epoch_seconds,
    make_shaper_message,
    make_switch_message,
    table,
)

ROWS_PER_TASK = 200
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def session(spark, monkeypatch):
    """A session not configured by the library, in which a small history spans many tasks."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    return spark.newSession()


@pytest.fixture
def readings(session):
    """20 daily polls of 50 devices, with 3 readings each and the columns of both history tables."""
    return session.range(3000).selectExpr(
        "id",
        "1 + id div 3 % 50 AS device_id",
        f"TIMESTAMP_NTZ '{at(60)}' + INTERVAL 1 DAY * (id div 150) AS polled_at",
        "int(id % 3) AS pos",
        "193d + pos / 80d AS frequency",
        "2d AS attenuation",
        "0d AS phase",
        "1 AS port_number",
        "pos AS port1",
        "pos + 10 AS port2",
        "0L AS batch_id",
        "polled_at AS created_at",
    )


@pytest.fixture
def sorted_writes(monkeypatch):
    """Record, for each partitioned write, whether Spark sorts all rows of a task first."""
    sort_flags = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        if columns:
            sort_flags.append(writer._spark.conf.get(MAX_WRITERS_CONF) == "0")
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return sort_flags


@pytest.fixture
def sorted_messages(monkeypatch):
    """Record the maximum number of messages a task sorts in each first-arrival deduplication."""
    max_row_counts = []
    original_least_per_key = messages.least_per_key

    def least_per_key_spy(df, *args):
        max_row_counts.append(get_max_partition_rows(df))
        return original_least_per_key(df, *args)

    monkeypatch.setattr(partitions, "BYTES_PER_TASK", 10_000)
    monkeypatch.setattr(messages, "least_per_key", least_per_key_spy)
    return max_row_counts


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_max_partition_rows(df):
    return max(Counter(df.select(spark_partition_id()).collect()).values())


def test_command_pairs_are_not_broadcast(session, readings, folder, capsys):
    pair = "<pair><ingress>1</ingress><egress>11</egress></pair>"
    command = (
        7,
        1,
        at(0),
        "PATCH",
        None,
        f"<cross-connects>{pair}</cross-connects>",
        204,
        "",
        None,
    )
    table(session, "switch_commands", [command]).write.parquet(f"{folder}/commands")
    result_df = commands.confirmations(
        session.read.parquet(f"{folder}/commands"), readings
    )
    assert "Broadcast" not in get_query_plan(result_df, capsys)
    assert_rows(result_df, [(7, 1, 1, 11, 1, at(60), 60.0, "confirmed")])


def test_rollup_refresh_limits_rows_per_task(session, readings, folder, monkeypatch):
    max_row_counts = []
    original_first_copies = history.first_copies
    monkeypatch.setattr(
        history,
        "first_copies",
        lambda df: max_row_counts.append(get_max_partition_rows(df))
        or original_first_copies(df),
    )
    rollup = HourlyRollup(session, folder)
    for day in (10, 20):
        rollup.refresh(readings, at(day * 86_400))
    assert len(max_row_counts) == 2 and max(max_row_counts) < 2 * ROWS_PER_TASK
    assert_rows(rollup.read().select("n_readings", "n_polls"), [(3, 1)] * 1000)


def test_history_cleaning_limits_rows_per_task(readings):
    assert get_max_partition_rows(history.clean_readings(readings)) < 2 * ROWS_PER_TASK
    channels_df = spectrum.channels(readings).select("first_slot", "last_slot")
    assert_rows(channels_df, [(15440, 15442)] * 1000)


@pytest.mark.parametrize("wants_sort", [False, True])
def test_append_sorts_only_when_configured(
    session, readings, folder, sorted_writes, wants_sort
):
    if wants_sort:
        session.conf.set(MAX_WRITERS_CONF, 0)
    target = ParquetHistory(session, folder, WAVE_SHAPER)
    target.append(readings.withColumnRenamed("id", "message_id"), 0)
    assert sorted_writes == [wants_sort]
    assert_rows(
        target.read().select("message_id", "id"), [(i, i + 1) for i in range(3000)]
    )


def test_baseline_fitting_and_scoring_use_small_tasks(readings, capsys):
    input_df = readings.selectExpr(
        "device_id", "polled_at", "pos AS slot", "attenuation AS db"
    )
    baseline_df = baselines.fit(input_df)
    assert 20 * get_max_partition_rows(baseline_df) < 3 * ROWS_PER_TASK
    scores_df = baselines.deviation_features(input_df, baseline_df).select("score")
    assert "Broadcast" not in get_query_plan(scores_df, capsys)
    assert_rows(scores_df, [(0.0,)] * 1000)


def test_expired_rows_are_archived_without_sorting(
    session, readings, folder, sorted_writes
):
    live_history = ParquetHistory(session, f"{folder}/live", WAVE_SHAPER)
    live_history.adopt(readings)
    archive = Archive(session, f"{folder}/archive", WAVE_SHAPER)
    archive.take_from(live_history, retention_days=3)
    assert sorted_writes == [False] * 3
    assert_rows(archive.read().select("id"), [(i,) for i in range(2550)])
    assert_rows(live_history.read().select("id"), [(i,) for i in range(2550, 3000)])


def test_history_import_handles_more_date_partitions_than_writers(
    session, readings, folder, sorted_writes
):
    target = ParquetHistory(session, folder, WAVE_SHAPER, writer="backfill")
    target.adopt(readings.coalesce(1).sortWithinPartitions("device_id"))
    assert sorted_writes == [False]
    stored_df = target.read_dated().select("id", "row_date")
    assert_rows(
        stored_df, [(i, at(60 + i // 150 * 86_400).date()) for i in range(3000)]
    )


def test_replay_is_partitioned_into_ranges_without_sorting(
    session, readings, folder, sorted_writes
):
    Replay(readings, "id", 2, folder)
    assert sorted_writes == [False]
    assert session.read.parquet(f"{folder}/waiting").count() == 3000


@pytest.mark.parametrize(("n_readings", "most"), [(1, 130), (6, 45)])
def test_backfill_limits_profiles_sorted_per_task(
    session, readings, folder, sorted_messages, n_readings, most
):
    profile = [(193.1, 6.0, 0.0, 1)] * n_readings
    message_rows = [
        make_shaper_message(device, device, 60, profile) for device in range(1, 601)
    ]
    target = ParquetHistory(session, folder, WAVE_SHAPER)
    target.adopt(readings)
    inserted_df = backfill(
        table(session, "telemetry_messages", message_rows).coalesce(1), target
    )
    assert max(sorted_messages) < most
    assert_rows(
        inserted_df, [(d, at(60), d, n_readings, "lost") for d in range(51, 601)]
    )
    assert_rows(
        target.read().select("id"), [(i,) for i in range(3000 + 550 * n_readings)]
    )


def test_backfill_with_many_duplicates_uses_small_tasks(
    session, folder, sorted_messages
):
    message_rows = [
        make_shaper_message(n, 1, 0, [(193.1, n, 0.0, 1)], appended=900 - n)
        for n in range(900)
    ]
    # Deduplication keeps the first arrival even if it has no readings.
    message_rows += [
        make_shaper_message(900 + n, 2, 0, [(193.1, 6.0, 0.0, 1)] * n) for n in range(5)
    ]
    target = ParquetHistory(session, folder, WAVE_SHAPER)
    inserted_df = backfill(
        table(session, "telemetry_messages", message_rows).coalesce(1), target
    )
    assert max(sorted_messages) < len(message_rows) / 3
    assert_rows(inserted_df, [(1, at(0), 899, 1, "pending")])
    assert_rows(target.read().select("device_id", "attenuation"), [(1, 899.0)])


def test_history_import_stays_below_per_task_writer_limit(session, readings, folder):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    target = ParquetHistory(session, folder, WAVE_SHAPER)
    target.adopt(readings.coalesce(1))
    task_col = regexp_extract(input_file_name(), r"/part-(\d+)", 1).alias("task")
    task_dates = target.read_dated().select(task_col, "row_date").distinct().collect()
    assert max(Counter(row.task for row in task_dates).values()) < int(
        session.conf.get(MAX_WRITERS_CONF)
    )
    assert_rows(target.read().select("id"), [(i,) for i in range(3000)])
    assert target.progress() == HighWaterMarks(
        2999, 0, int(to_epoch_seconds(60 + 19 * 86_400)) * 10**6
    )


def test_daily_report_splits_large_file_across_tasks(spark, folder, monkeypatch):
    session = spark.newSession()
    n_rows = 40_000
    max_row_counts = []

    def spread_spy(df, *args):
        max_row_counts.append(get_max_partition_rows(df))
        return partitions.spread(df, *args)

    monkeypatch.setattr("lightyard.session.SMALL_TASK_BYTES", 32 * 2**10)
    monkeypatch.setattr(history, "spread", spread_spy)
    history_df = session.range(1, n_rows + 1, numPartitions=1).selectExpr(
        "id",
        "1L AS device_id",
        f"TIMESTAMP_NTZ '{at(0)}' + INTERVAL 1 SECOND * id AS polled_at",
        *("0 AS pos", "193d AS frequency", "2d AS attenuation", "1 AS port_number"),
        *(
            "1 AS port1",
            "int(id div 100) AS port2",
            "0L AS batch_id",
            "polled_at AS created_at",
        ),
    )
    for name in ("ofs_profile", "wss_profile"):
        history_df.write.parquet(f"{folder}/{name}.parquet")
    table(session, "telemetry_messages", []).write.parquet(
        f"{folder}/telemetry_messages.parquet"
    )

    report_df = continue_history_and_report(session, folder, f"{folder}/out")
    assert len(max_row_counts) == 2 and max(max_row_counts) < n_rows / 5
    assert_rows(
        report_df,
        [
            ("ofs_profile", 1, at(0).date(), n_rows, n_rows, 0, None, n_rows // 100),
            ("wss_profile", 1, at(0).date(), n_rows, n_rows, 0, 2.0, 0),
        ],
    )


def test_daily_report_skips_duplicates_and_null_keys(session, folder):
    duplicates = [(1, 1, at(0), 0, 1, 11, 0, at(1))] * 2
    null_time_row = (2, 1, None, 0, 1, 12, 0, at(1))
    null_device_row = (3, None, at(0), 0, 1, 12, 0, at(1))
    change_message = make_switch_message(1, 1, 90, [(1, 12), (2, None)])
    input_tables = {
        "ofs_profile": [*duplicates, null_time_row, null_device_row],
        "wss_profile": [],
        "telemetry_messages": [
            change_message,
            change_message,
            (2, change_message[1], None, None, at(95)),
        ],
    }
    for name, rows in input_tables.items():
        table(session, name, rows).write.parquet(f"{folder}/{name}.parquet")
    report_df = continue_history_and_report(session, folder, f"{folder}/out")
    assert_rows(report_df, [("ofs_profile", 1, at(0).date(), 2, 2, 1, None, 1)])


def test_task_size_configs_are_only_lowered_and_then_restored(session):
    max_partition_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(max_partition_bytes_key, "1g")
    session.conf.set(advisory_size_key, "16k")
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), small_row_groups(session), small_tasks(session):
        assert (
            int(session.conf.get(max_partition_bytes_key)) < 2**30
            and session.conf.get(advisory_size_key) == "16k"
        )
        raise KeyError
    assert session.conf.getAll == original_conf
