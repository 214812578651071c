"""Test incremental, idempotent reruns: run a job, add input, rerun twice into the same folder."""

import json
from pathlib import Path

import pytest

from lightyard.feeds import FIBER_SWITCH
from lightyard.jobs import (
    connections,
    consumer,
    controllers,
    producer,
    shapers,
    switches,
    upkeep,
)
from lightyard.sinks.history import ParquetHistory
from lightyard.sources.tables import read_table
from tests.odd_fleet import payload, write_tables
from tests.support import assert_rows, at, make_shaper_message, make_switch_message

SECONDS_PER_DAY = 86_400
URL = "http://switch.example.invalid/connects"
CONFIG = json.dumps(
    {"API_URL": URL, "HEADERS": {"Accept": "text/xml", "Content-Type": "xml"}}
)


def twice(job, spark, folder, **options):
    first, second = (
        job(spark, folder, f"{folder}/out", **options).collect() for _ in range(2)
    )
    assert_rows(second, first)
    return second


def pair(row_id, device_id, polled, created=None):
    return (
        row_id,
        device_id,
        at(polled),
        0,
        1,
        17,
        row_id,
        at(polled if created is None else created),
    )


def make_reading(row_id, polled):
    return (row_id, 2, at(polled), 0, 193.1, 4.0, 0.0, 1, row_id, at(polled))


def corrupt_date_partition(folder, table_name, offset_seconds):
    """Corrupt a date partition's Parquet files so that any job reading them fails."""
    files = list(
        Path(folder, "out", table_name).glob(
            f"*/row_date={at(offset_seconds).date()}/*.parquet"
        )
    )
    assert files
    for path in files:
        path.write_bytes(b"no parquet")


def test_applying_plans_records_previous_egress(spark, folder):
    def make_plan(plan_id, csv_body):
        return (plan_id, 1, at(plan_id), f"source_port,destination_port\n{csv_body}")

    plans = [make_plan(1, "1,18\n2,19\n3,20")]
    state = [(1, 1, 17), (1, 4, 24)]
    write_tables(folder, plan_files=plans, connection_state=state)
    connections.plan_files_to_connection_state(spark, folder, f"{folder}/out")
    write_tables(
        folder, plan_files=[*plans, make_plan(2, "3,21")], connection_state=state
    )
    assert_rows(
        twice(connections.plan_files_to_connection_state, spark, folder),
        [
            (1, 1, 18, 1, 17),
            (1, 2, 19, 1, None),
            (1, 3, 21, 2, 20),
            (1, 4, 24, None, 24),
        ],
    )


def test_new_messages_continue_id_sequence(spark, folder):
    existing_rows = [pair(50, 1, 0, created=10)]
    messages = [
        make_switch_message(n, 1, n, [(n, 17)], t)
        for n, t in enumerate([10, 11, 11, 12])
    ]
    write_tables(folder, ofs_profile=existing_rows, telemetry_messages=messages[:2])
    consumer.append_with_serial_ids(spark, folder, f"{folder}/out")
    write_tables(folder, ofs_profile=existing_rows, telemetry_messages=messages)
    appended = twice(consumer.append_with_serial_ids, spark, folder)
    assert_rows([row[:3] for row in appended], [(2, 0, 52), (3, 0, 53)])
    stored_df = read_table(spark, f"{folder}/out", "ofs_profile")
    assert_rows(
        stored_df.select("id", "batch_id"), [(50, 50), (51, 51), (52, 52), (53, 52)]
    )


@pytest.mark.parametrize(
    "job", [producer.republish_ofs_history, producer.republish_wss_history]
)
def test_late_arriving_snapshots_are_republished(spark, folder, job):
    write_tables(folder, ofs_profile=[pair(1, 2, 5)], wss_profile=[make_reading(1, 5)])
    job(spark, folder, f"{folder}/out")
    polls = [(1, 5), (2, 0), (3, 5)]
    pairs = [pair(n, 2, t) for n, t in polls]
    readings = [make_reading(n, t) for n, t in polls]
    write_tables(folder, ofs_profile=pairs, wss_profile=readings)
    assert_rows(
        [row[:2] for row in twice(job, spark, folder)], [(2, at(0)), (2, at(5))]
    )


def test_appended_history_is_readable_by_report_and_downstream_jobs(spark, folder):
    profiles = [[(1, 17), (1, 17)], [(1, 18)], [(1, 19)]]
    messages = [
        make_switch_message(n, 1, t, p, 20 + n)
        for n, (t, p) in enumerate(zip([5, 9, 9], profiles))
    ]
    messages.append(
        make_shaper_message(3, 2, 30, [(193.1, 6.0, 0.0, 2), (193.2, 1.0, 0.0, 0)])
    )
    existing_tables = {
        "ofs_profile": [pair(7, 1, 0)],
        "wss_profile": [make_reading(3, 0)],
    }
    write_tables(folder, telemetry_messages=messages[:1], **existing_tables)
    consumer.continue_history_and_report(spark, folder, f"{folder}/out")
    write_tables(folder, telemetry_messages=messages, **existing_tables)
    assert_rows(
        twice(consumer.continue_history_and_report, spark, folder),
        [
            ("ofs_profile", 1, at(0).date(), 3, 4, 3, None, 1),
            ("wss_profile", 2, at(0).date(), 2, 2, 1, 5.0, 1),
        ],
    )
    stored_df = spark.read.parquet(f"{folder}/out/ofs_profile", mergeSchema=True)
    assert_rows(
        stored_df.select("id", "port2"), [(7, 17), (8, 17), (9, 17), (10, 18), (11, 19)]
    )
    original_df = read_table(spark, folder, "ofs_profile")
    assert stored_df.drop("batch", "row_date").schema == original_df.schema
    changes_df = switches.cross_connect_changes(spark, f"{folder}/out")
    assert_rows(changes_df.select("old_port_out", "new_port_out"), [(17, 18)])


def test_backfill_and_rollup_read_only_affected_partitions(spark, folder):
    history = [make_reading(1, 0), make_reading(2, SECONDS_PER_DAY)]
    output_dir = f"{folder}/out"
    consumer.backfill_lost_messages(
        spark, write_tables(folder, wss_profile=history), output_dir
    )
    shapers.attenuation_hourly_rollup(spark, output_dir, output_dir)
    corrupt_date_partition(folder, "wss_profile", 0)

    messages = [
        make_shaper_message(n, 2, SECONDS_PER_DAY + n, [(193.1, 6.0, 0.0, 1)])
        for n in range(2)
    ]
    write_tables(folder, wss_profile=history, telemetry_messages=messages)
    inserted_df = consumer.backfill_lost_messages(spark, folder, output_dir)
    assert_rows(inserted_df.select("message_id"), [(1,)])
    rollup_df = shapers.attenuation_hourly_rollup(spark, output_dir, output_dir)
    assert_rows(
        rollup_df.select("n_readings", "mean_attenuation"), [(1, 4.0), (2, 5.0)]
    )


@pytest.mark.parametrize("stop_at", [None, "retain", "finish_rewrite"])
def test_old_rows_are_archived_exactly_once(spark, folder, monkeypatch, stop_at):
    null_polled_at_row = (5, 1, None, 0, 1, 17, 5, at(0))
    rows = [
        pair(1, 1, 0),
        pair(2, 1, SECONDS_PER_DAY),
        pair(3, 1, 3 * SECONDS_PER_DAY),
        pair(4, 9, 0),
        null_polled_at_row,
        pair(6, 0, 0),
    ]
    write_tables(
        folder,
        ofs_profile=rows,
        telemetry_messages=[make_switch_message(1, 9, 4 * SECONDS_PER_DAY, [(1, 2)])],
    )
    with monkeypatch.context() as patch:
        if stop_at:
            patch.setattr(ParquetHistory, stop_at, lambda *_: None)
        upkeep.archive_old_history(spark, folder, f"{folder}/out")

    def read_ids(table_name):
        return sorted(
            row.id for row in spark.read.parquet(f"{folder}/out/{table_name}").collect()
        )

    twice(upkeep.archive_old_history, spark, folder)
    assert (read_ids("ofs_profile"), read_ids("archive/ofs_profile")) == (
        [2, 3, 4],
        [1, 5, 6],
    )
    consumer.append_with_serial_ids(spark, folder, f"{folder}/out")
    upkeep.archive_old_history(spark, folder, f"{folder}/out")
    assert (read_ids("ofs_profile"), read_ids("archive/ofs_profile")) == (
        [3, 7],
        [1, 2, 4, 5, 6],
    )
    assert (
        ParquetHistory(spark, f"{folder}/out/ofs_profile", FIBER_SWITCH).last_id() == 7
    )


def test_rollout_allows_swaps_rejects_blocked_chains_and_enqueues_once(spark, folder):
    # Ports 1 and 2 swap. 6 and 7 conflict, so 6 keeps egress 16, which blocks 5, then 4, then 3.
    moves = [(1, 12), (2, 11), (3, 14), (4, 15), (5, 16), (6, 20), (7, 20), (8, 18)]
    plan = [(seq, 1, str(a), str(b)) for seq, (a, b) in enumerate(moves, 1)]
    input_tables = {
        "connection_state": [(1, port, 10 + port) for port in range(1, 7)]
        + [
            (2, 1, 11),
            (3, 1, 11),
        ],
        "devices": [(n, "ofs", 1, "north", 10, CONFIG) for n in (1, 2)],
        "telemetry_messages": [
            make_switch_message(n, n, 0, [(1, 11), (5, 15)]) for n in (2, 3)
        ],
    }
    write_tables(folder, plan_rows=plan[:-1], **input_tables)
    swap = (1, 1, "PATCH", None, payload(moves[:2]), URL, "text/xml", "xml")
    delete = (2, 1, "DELETE", 5, None, f"{URL}/pair=5", "text/xml", "xml")
    unknown_device_delete = (3, 1, "DELETE", 5, None, None, None, None)
    assert_rows(
        twice(connections.roll_out_pending_plan, spark, folder),
        [swap, delete, unknown_device_delete],
    )

    output_dir = f"{write_tables(folder, plan_rows=plan, **input_tables)}/out"
    connections.roll_out_pending_plan(spark, folder, output_dir)
    extended_patch = (*swap[:4], payload([*moves[:2], moves[-1]]), *swap[5:])
    assert_rows(
        spark.read.parquet(f"{output_dir}/requests").drop("batch"),
        [swap, delete, extended_patch],
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/quarantine/plan_rows").select(
            "seq", "reason"
        ),
        [(seq, "egress_taken" if seq < 6 else "egress_clash") for seq in range(3, 8)],
    )
    drift_df = connections.connection_drift(spark, f"{output_dir},{folder}").filter(
        "device_id = 1"
    )
    assert_rows(
        drift_df.select("desired_port_out").filter("port_in IN (1, 3, 8)"),
        [(12,), (13,), (18,)],
    )


def test_no_lines_lost_from_rotated_renamed_or_partially_written_logs(
    spark, tmp_path, folder
):
    def make_log_text(*messages):
        return "\n".join(
            f"2024-03-10 02:30:00,250 - INFO - {message}" for message in messages
        )

    log_dir = tmp_path / "in" / "controller-3"
    log_dir.mkdir(parents=True)
    (log_dir / "agent.log").write_text(make_log_text("start", "one", "tw"))
    controllers.controller_logs_to_table(spark, folder, f"{folder}/out", f"{folder}/in")
    (log_dir / "agent.log.1").write_text(make_log_text("start", "one", "two", "three"))
    (log_dir / "agent.log").write_text(make_log_text("start", "four", "five"))
    (log_dir / "other.txt").write_text(make_log_text("six"))

    loaded = twice(
        controllers.controller_logs_to_table, spark, folder, files_dir=f"{folder}/in"
    )
    expected = {
        "agent.log": "start one tw three",
        "agent.log#1": "start four five",
        "other.txt": "six",
    }
    assert_rows(
        [(row.log_file.rpartition("/")[2], row.line_no, row.message) for row in loaded],
        [
            (name, *line)
            for name, messages in expected.items()
            for line in enumerate(messages.split(), 1)
        ],
    )
    quarantine_df = spark.read.parquet(f"{folder}/out/quarantine/log_lines")
    assert_rows(
        quarantine_df.select("line_no", "line_text"), [(3, make_log_text("two"))]
    )


def test_missing_log_lines_are_backfilled(spark, folder):
    def make_log_rows(**files):
        text = "2024-03-10 02:30:00,250 - INFO - polling"
        return [
            (name, line_no, 1, text)
            for name, line_nos in files.items()
            for line_no in line_nos
        ]

    write_tables(folder, controller_logs=make_log_rows(a=[1, 3], b=[1]))
    controllers.controller_logs_to_table(spark, folder, f"{folder}/out")
    write_tables(
        folder,
        controller_logs=(all_lines := make_log_rows(a=[1, 2, 3], b=[1, 2], c=[1])),
    )
    loaded = twice(controllers.controller_logs_to_table, spark, folder)
    assert_rows([row[:2] for row in loaded], [line[:2] for line in all_lines])


def test_config_files_without_device_ids_require_mapping(spark, tmp_path, folder):
    (tmp_path / "in").mkdir()
    for name in ("main switch.json", "shaper_4A.conf"):
        (tmp_path / "in" / name).write_text(CONFIG if "switch" in name else "{}")
    for invalid_ids in (None, {"main switch.json": 1, "shaper_4A.conf": 1}):
        with pytest.raises(ValueError, match="no device id of its own"):
            producer.load_device_configs(
                spark, "", files_dir=f"{folder}/in", device_ids=invalid_ids
            )
    options = {
        "files_dir": f"{folder}/in",
        "device_ids": {"main switch.json": 1},
        "id_pattern": r"_(\d)A",
    }
    loaded = twice(producer.load_device_configs, spark, folder, **options)
    assert_rows([row[:2] for row in loaded], [(1, "ofs"), (4, "wss")])
