"""Tests for raw file ingestion, Kafka record conversion, stream replay and the CLI."""

import json
import os
from datetime import timezone

from lightyard import cli
from lightyard.jobs import connections, controllers, producer
from lightyard.operators.messages import decode, with_default_key
from lightyard.sinks.topics import to_kafka_records
from lightyard.sources.folders import read_log_folder
from lightyard.sources.kafka import from_kafka_records
from lightyard.sources.replay import Replay
from lightyard.streaming.base import start_batches
from tests.odd_fleet import payload, write_tables
from tests.support import START_TIME, assert_rows, at, table

URL = "http://switch.example.invalid/connects"


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, newline="")
    return path


def test_config_files_load_without_credentials(spark, tmp_path):
    # These are dummy credentials.
    credentials = {"USERNAME": "made-up-user", "PASSWORD": "made-up-password"}
    headers = {"Content-Type": "application/xml", "Authorization": "made-up-token"}
    switch_config = {
        "device": "väst",
        "API_URL": URL,
        "HEADERS": headers,
        **credentials,
    }
    write_file(
        tmp_path / "in/hall-b/device-1.json", json.dumps(switch_config, indent=2)
    )
    write_file(
        tmp_path / "in/wss/2.json",
        '{\n"ip": "192.0.2.1",\n"url": "http://{{ip}}/{{ip}}"\n}',
    )
    write_file(tmp_path / "in/OFS-3.json", '{"device": "cut off"')
    assert_rows(
        producer.load_device_configs(spark, "", f"{tmp_path}/out", f"{tmp_path}/in"),
        [
            (1, "ofs", "väst", None, "application/xml", URL, "ok"),
            (2, "wss", None, None, None, "http://192.0.2.1/192.0.2.1", "no_name"),
            (3, "ofs", None, None, None, None, "unreadable"),
        ],
    )


def test_plan_files_produce_requests_state_and_quarantined_records(
    spark, tmp_path, folder
):
    headers = {"Content-Type": "text/xml"}
    write_tables(
        folder,
        devices=[
            (7, "ofs", 1, "north", 16, json.dumps({"API_URL": URL, "HEADERS": headers}))
        ],
        connection_state=[(7, 1, 17), (7, 2, 18)],
    )
    plans = {
        "switch-7/b.csv": "source_port,destination_port\n2,19\nx,20\n3,21\n",
        "switch-7/a.csv": "destination_port,source_port\r\n22,3\r\n",
        "switch-7/header-only.csv": "source_port,destination_port\n",
        "switch-8/misnamed.csv": "from,to\n1,2\n",
    }
    for i, (name, text) in enumerate(plans.items()):
        os.utime(write_file(tmp_path / "in" / name, text), (1000 + i, 1000 + i))

    requests_df = connections.plan_files_to_patch_requests(
        spark, folder, f"{folder}/a", f"{folder}/in"
    )
    assert_rows(
        requests_df.groupBy("outcome").count(),
        [("ready", 2), ("empty", 1), ("bad_header", 1)],
    )
    assert_rows(
        spark.read.parquet(f"{folder}/a/patch_requests").select(
            "url", "content_type", "payload"
        ),
        [
            (URL, "text/xml", payload(pairs))
            for pairs in ([(2, 19), (3, 21)], [(3, 22)])
        ],
    )
    assert_rows(
        spark.read.parquet(f"{folder}/a/quarantine/plan_records").drop(
            "plan_id", "batch"
        ),
        [(7, 2, "x,20", "bad_port"), (8, 0, "from,to", "bad_header")],
    )
    state_df = connections.plan_files_to_connection_state(
        spark, folder, f"{folder}/b", f"{folder}/in"
    )
    assert_rows(
        state_df.drop("plan_id"), [(7, 1, 17, 17), (7, 2, 19, 18), (7, 3, 22, None)]
    )


def test_log_lines_are_numbered_across_file_splits(spark, tmp_path, folder):
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(1, 301)]
    write_file(tmp_path / "controller-3/agent.log", "\n".join(lines) + "\n")
    write_file(tmp_path / "controller-4/agent.log.1", "only\r\n")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "1")
    assert_rows(
        read_log_folder(small_split_session, folder).drop("log_file"),
        [(1, 4, "only"), *((n, 3, text) for n, text in enumerate(lines, 1))],
    )


def test_reloading_logs_appends_only_new_lines(spark, tmp_path, folder):
    def ingest_log(text):
        write_file(tmp_path / "in/controller-3/agent.log", text)
        return controllers.controller_logs_to_table(
            spark, "", f"{folder}/out", f"{folder}/in"
        )

    record = "2024-03-10 02:30:00,250 - INFO - polling\n"
    ingest_log(f"{record}Traceback\n")
    ingest_log(f"{record}Traceback\n")
    assert_rows(
        ingest_log(f"{record}Traceback\n{record}").select("line_no"), [(1,), (3,)]
    )
    quarantine_df = spark.read.parquet(f"{folder}/out/quarantine/log_lines")
    assert_rows(quarantine_df.select("line_no", "line_text"), [(2, "Traceback")])


def test_kafka_records_round_trip_through_messages(spark):
    append_time = START_TIME.replace(tzinfo=timezone.utc)
    records_df = spark.createDataFrame(
        [(b"1", b"{}", "t", partition, 5, append_time) for partition in (0, 1)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(records_df)
    assert_rows(
        messages_df,
        [(5, "t", b"1", b"{}", START_TIME), (2**48 + 5, "t", b"1", b"{}", START_TIME)],
    )
    assert_rows(
        to_kafka_records(messages_df), records_df.select("topic", "key", "value")
    )


def test_messages_with_null_key_use_default_device_id(spark):
    rows = [(1, "t", None, b"{}", START_TIME), (2, "t", b"3", b"{}", START_TIME)]
    keyed_df = with_default_key(table(spark, "telemetry_messages", rows), 7)
    assert_rows(decode(keyed_df).select("message_id", "device_id"), [(1, 7), (2, 3)])


def test_replay_emits_consecutive_ranges_and_is_resumable(spark, folder):
    df = spark.createDataFrame(
        [(at(n * 7 % 30),) for n in range(60)], "time timestamp_ntz"
    )
    batches = []

    def start_query(replay):
        def collect_batch(batch_df, _):
            batches.append(sorted(row.time for row in batch_df.collect()))

        return start_batches(replay.stream, collect_batch, f"{folder}/checkpoint")

    interrupted = Replay(df, "time", 4, folder)
    interrupted.release()
    resumed = Replay(df, "time", 4, folder)
    resumed.play(start_query(resumed))
    assert len(batches) == 4
    assert sum(batches, []) == sorted(row.time for row in df.collect())


def test_cli_end_to_end_from_poll_responses_to_history(
    spark, odd_fleet, folder, capsys
):
    topic_args = ["--topics", f"{folder}/topics"]
    cli.main(["consume", *topic_args, "--out", f"{folder}/history"])
    cli.main(
        ["produce", *topic_args, "--data", odd_fleet, "--out", f"{folder}/producer"]
    )
    cli.main(["consume", *topic_args, "--out", f"{folder}/history"])
    cli.main(
        ["watch", "current_cross_connects", *topic_args, "--out", f"{folder}/current"]
    )
    cli.main(["run", "extract_cross_connects", "--data", odd_fleet, "--out", folder])
    data_dirs = f"{folder}/history,{odd_fleet}"
    options = ["--options", '{"increments": 1}']
    cli.main(
        [
            "run",
            "attenuation_hourly_rollup",
            "--data",
            data_dirs,
            "--out",
            folder,
            *options,
        ]
    )
    cli.main(["list"])
    assert os.listdir(f"{folder}/hourly_attenuation")[1:] == []
    assert not spark.read.parquet(f"{folder}/hourly_attenuation").isEmpty()
    extracted_df = spark.read.parquet(f"{folder}/extract_cross_connects")
    assert_rows(
        spark.read.parquet(f"{folder}/history/ofs_profile").select(
            "message_id", "pos", "port2"
        ),
        extracted_df.select("response_id", "pos", "port_out"),
    )
    stdout = capsys.readouterr().out
    assert "pairs_text" in stdout
    assert all(name in stdout for name in cli.discover_jobs())
