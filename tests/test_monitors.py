"""Tests for streaming monitors: micro-batch boundaries, crash recovery and state eviction."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from lightyard.jobs.sql import load_sql, prepend_shared_ctes
from lightyard.sources.replay import Replay
from lightyard.sources.tables import read_table
from lightyard.streaming import polls, spectra, switches, traffic
from lightyard.streaming.base import UNTIL_CAUGHT_UP, await_all
from lightyard.streaming.clock import GRACE_SECONDS
from lightyard.streaming.rollup import HourlyRollup
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    run_sql,
    make_shaper_message,
    make_switch_message,
    table,
)

MESSAGES = ("telemetry_messages", "appended_at")
MONITORS = {
    "stream_current_cross_connects": (switches.CurrentCrossConnects, [], MESSAGES),
    "stream_connection_changes": (switches.ConnectionChanges, [], MESSAGES),
    "stream_drift_alerts": (switches.DriftAlerts, ["connection_state"], MESSAGES),
    "stream_drop_resent_messages": (traffic.ResendFilter, [], MESSAGES),
    "stream_silence_alerts": (traffic.SilenceAlerts, [], MESSAGES),
    "stream_pair_poll_rounds": (traffic.PollRounds, ["devices"], MESSAGES),
    "stream_topic_health": (traffic.TopicHealth, [], MESSAGES),
    "stream_attenuation_windows": (spectra.AttenuationWindows, [], MESSAGES),
    "stream_slow_poll_alerts": (
        polls.SlowPollAlerts,
        [],
        ("controller_logs", "line_no"),
    ),
    "stream_commands_to_state": (
        switches.CommandedState,
        ["connection_state"],
        ("switch_commands", "command_id"),
    ),
}


@pytest.mark.parametrize("name", MONITORS)
def test_output_is_independent_of_restarts_and_batch_boundaries(
    spark, odd_fleet, folder, name
):
    monitor_cls, static_tables, (source_table, order_column) = MONITORS[name]
    args = [
        spark,
        folder,
        *(read_table(spark, odd_fleet, table_name) for table_name in static_tables),
    ]

    class FailAfterWriteMonitor(monitor_cls):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("power cut")

    replay = Replay(
        read_table(spark, odd_fleet, source_table), order_column, 5, f"{folder}/replay"
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay.play(FailAfterWriteMonitor(*args).start(replay.stream))
    monitor = monitor_cls(*args)
    replay.play(monitor.start(replay.stream))

    common_columns = [
        c for c in run_sql(odd_fleet, load_sql(name))[0] if c in monitor.read().columns
    ]
    expected_sql = f"SELECT {', '.join(common_columns)} FROM ({load_sql(name)})"
    assert_matches_sql(monitor.read().select(*common_columns), odd_fleet, expected_sql)


def feed(monitor, *batches):
    """Pass batches directly to a monitor so the test controls the micro-batch boundaries."""
    for batch_id, rows in enumerate(batches):
        monitor.process(
            monitor.prepare(table(monitor.spark, "telemetry_messages", rows)), batch_id
        )
    return monitor


def test_duplicates_extend_ttl_and_expired_state_is_evicted(spark, folder):
    hours = [0, 6, 12, 18.001]
    batches = [
        [make_switch_message(n, 1, 0, [], appended=h * 3600)]
        for n, h in enumerate(hours)
    ]
    batches[0].append(make_switch_message(9, 3, 0, []))
    later_batch = [make_switch_message(10, 4, 0, [], appended=25 * 3600)]
    monitor = feed(
        traffic.ResendFilter(spark, folder),
        batches[0],
        [],
        *batches[1:],
        later_batch,
        [],
    )
    assert_rows(monitor.read(), [*batches[0], *batches[3], *later_batch])
    assert monitor.recent.read().count() == 1


def test_dedup_state_retains_only_recent_messages_from_long_batch(spark, folder):
    def make_message(message_id, device_id, appended):
        return make_switch_message(message_id, device_id, 0, [], appended=appended)

    day_batch = [make_message(hour, hour, hour * 3600) for hour in range(1, 25)]
    day_batch.append(make_message(25, 25, 18 * 3600 - GRACE_SECONDS))
    within_ttl = [
        make_message(26, 25, 24 * 3600 - GRACE_SECONDS),
        make_message(27, 18, 24 * 3600),
    ]
    after_ttl = [make_message(28, 17, 24 * 3600), make_message(29, 24, 31 * 3600)]
    monitor = feed(
        traffic.ResendFilter(spark, folder), day_batch, [*within_ttl, *after_ttl]
    )
    assert_rows(monitor.read(), [*day_batch, *after_ttl])
    assert monitor.recent.read_batches([0]).count() == 8


def test_batch_is_materialized_once_before_writes(spark, folder):
    n_read = spark.sparkContext.accumulator(0)
    counts_before_writes = []

    class SpyDeduplicator(traffic.ResendFilter):
        def store(self, batch_id, writes):
            counts_before_writes.append(n_read.value)
            super().store(batch_id, writes)

    messages = [make_switch_message(n, n, 0, []) for n in range(10)]
    counting_rdd = spark.sparkContext.parallelize(messages).map(
        lambda row: n_read.add(1) or row
    )
    assert_rows(feed(SpyDeduplicator(spark, folder), counting_rdd).read(), messages)
    assert counts_before_writes == [n_read.value] == [len(messages)]


@pytest.mark.parametrize("batch_seconds", [1, 86_400])
def test_dedup_handles_nulls_and_repeated_ids(spark, folder, batch_seconds):
    null_payload = (1, "a", None, None, at(0))
    empty_payload = (2, "a", b"", b"", at(0))
    null_time = (3, "b", None, None, None)
    null_topic = (6, None, None, None, at(batch_seconds))
    resent = (4, "b", None, None, None), (5, "a", None, None, at(1))
    batches = (
        [null_time, resent[0]],
        [null_payload, empty_payload, empty_payload],
        [resent[1], null_topic],
    )
    monitor = feed(traffic.ResendFilter(spark, folder), *batches)
    assert_rows(
        monitor.read(),
        [null_time, null_payload, empty_payload, empty_payload, null_topic],
    )


def test_state_is_written_incrementally(spark, folder):
    def make_message(device_id):
        return make_shaper_message(device_id, device_id, 0, [(193.1, 1.0, 0.0, 1)])

    def count_written(state):
        return state.read_batches([1]).count()

    batches = [make_message(device_id) for device_id in range(1, 200)], [
        make_message(200)
    ]
    devices_df = table(
        spark, "devices", [(n, "wss", n, None, None, None) for n in range(201)]
    )
    anomalies = spectra.SpectrumAnomalies(
        spark, f"{folder}/a", table(spark, "wss_profile", [])
    )
    assert count_written(feed(anomalies, *batches).model.changes) == 1
    assert (
        count_written(feed(traffic.ResendFilter(spark, f"{folder}/b"), *batches).recent)
        == 1
    )
    rounds = traffic.PollRounds(spark, f"{folder}/c", devices_df)
    assert count_written(feed(rounds, *batches).waiting) == 1
    windows = spectra.AttenuationWindows(spark, f"{folder}/d")
    assert count_written(feed(windows, *batches).counted) == 1

    initial_df = table(
        spark, "connection_state", [(1, port, 500 + port) for port in range(200)]
    )
    monitor = switches.CommandedState(spark, f"{folder}/e", initial_df)
    for n in range(2):
        delete_command = (n, 1, at(n), "DELETE", n, None, 204, "", None)
        monitor.process(table(spark, "switch_commands", [delete_command]), n)
    assert (
        count_written(monitor.steps.changes)
        + count_written(monitor.connections.changes)
        == 3
    )
    assert_rows(monitor.read(), initial_df.filter("port_in >= 2"))


def test_inactivity_alert_is_raised_before_device_resumes(spark, folder):
    first_batch = [make_switch_message(1, 1, 0, []), make_switch_message(2, 0, 61, [])]
    monitor = feed(traffic.SilenceAlerts(spark, folder), first_batch)
    assert_rows(monitor.read(), [(1, at(0), None, 61.0)])
    feed(monitor, first_batch, [make_switch_message(3, 1, 90, [])])
    assert_rows(monitor.read(), [(1, at(0), at(90), 90.0)])


def test_unmatched_polls_are_buffered_until_join_window_expires(spark, folder):
    devices_df = table(
        spark, "devices", [(n, "ofs", 7, None, None, None) for n in (1, 2)]
    )
    monitor = feed(
        traffic.PollRounds(spark, folder, devices_df),
        [
            make_switch_message(1, 1, 0, []),
            make_switch_message(2, 1, 604 + GRACE_SECONDS, []),
        ],
        [
            make_shaper_message(3, 2, 4, [], appended=604),
            make_switch_message(4, 1, 605 + GRACE_SECONDS, []),
        ],
        [make_switch_message(5, 1, 609 + GRACE_SECONDS, [])],
        [make_switch_message(6, 1, 9000, [])],
    )
    unmatched = [(n, None) for n in (2, 4, 5, 6)]
    assert_rows(
        monitor.read().select("ofs_message_id", "wss_message_id"), [(1, 3), *unmatched]
    )
    assert_rows(monitor.still_needed().select("message_id"), [(6,)])


def test_late_spectra_are_quarantined_and_closed_windows_evicted(
    spark, odd_fleet, folder
):
    monitor = spectra.AttenuationWindows(spark, folder)
    replay = Replay(
        read_table(spark, odd_fleet, MESSAGES[0]), MESSAGES[1], 1, f"{folder}/replay"
    )
    replay.release()
    await_all([monitor.start(replay.stream, UNTIL_CAUGHT_UP)])
    late_or_early_sql = """SELECT message_id FROM decoded_messages
        WHERE topic LIKE 'WSS%' AND device_id <> 0 AND profile IS NOT NULL
          AND abs(epoch_us(appended_at - polled_at)) > 600e6"""
    assert_matches_sql(
        monitor.untimely.read().select("message_id"),
        odd_fleet,
        prepend_shared_ctes(late_or_early_sql),
    )
    assert monitor.open.read().isEmpty()


def test_windows_count_only_first_arrival_of_each_snapshot(spark, folder):
    def make_message(message_id, polled, appended):
        return make_shaper_message(
            message_id, 2, polled, [(193.1, message_id, 0.0, 1)], appended
        )

    early_message = make_message(1, 100, -501)
    monitor = feed(
        spectra.AttenuationWindows(spark, folder),
        [early_message, make_message(2, 60, 60)],
        [],
        [
            make_message(3, 100, 100),
            make_message(4, 60, 660),
            make_message(8, 359, 959),
        ],
    )
    assert_rows(
        monitor.read(), [(2, 1, at(start), 2, 2.0, 5.0, 8.0) for start in (-240, 60)]
    )


def test_anomaly_monitor_flags_faults_and_adapts_to_level_shift(spark, folder):
    history_rows = [
        (n, 2, at(-9000 + n), 0, 193.1, 5.0, 0.0, 1, 0, at(0)) for n in range(1, 4)
    ]
    levels = [5.1, 9.0, 5.0, 5.0, 5.0, 8.0, 8.0, 8.0, float("nan")]
    telemetry = [
        make_shaper_message(n, 2, n * 600, [(193.1, db, 0.0, 1)])
        for n, db in enumerate(levels)
    ]
    resent = (99, *telemetry[1][1:4], at(9000))

    def score_batches(name, *batches):
        history_df = table(spark, "wss_profile", history_rows)
        return feed(
            spectra.SpectrumAnomalies(spark, f"{folder}/{name}", history_df), *batches
        ).read()

    single_batch_df = score_batches("at_once", [*telemetry, resent])
    assert single_batch_df.count() == len(levels)
    assert_rows(
        single_batch_df.filter("is_anomaly").select("message_id", "worst_slot"),
        [(1, 15448), (5, 15448), (6, 15448)],
    )
    assert_rows(
        score_batches("in_parts", telemetry[:6], [*telemetry[6:], resent]),
        single_batch_df,
    )


def test_hourly_rollup_matches_sql_after_each_incremental_refresh(
    spark, odd_fleet, folder
):
    history_df = read_table(spark, odd_fleet, "wss_profile")
    rollup = HourlyRollup(spark, folder)
    for cutoff in (at(100), at(5000), at(95000)):
        rollup.refresh(history_df, cutoff)
        subquery = f"(SELECT * FROM wss_profile WHERE created_at <= '{cutoff}')"
        expected_sql = load_sql("attenuation_hourly_rollup").replace(
            "wss_profile", subquery
        )
        assert_matches_sql(rollup.read(), odd_fleet, expected_sql)
    rollup.refresh(history_df.withColumn("attenuation", lit(0.0)), at(5000))
    assert_matches_sql(rollup.read(), odd_fleet, expected_sql)
