"""Tests for producer and consumer round trips, restarts and failure handling."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from lightyard.feeds import FEEDS, FIBER_SWITCH, WAVE_SHAPER
from lightyard.jobs import consumer, producer
from lightyard.jobs.sql import load_sql, prepend_shared_ctes
from lightyard.operators.quality import rows_per_device
from lightyard.sinks.history import ParquetHistory
from lightyard.sinks.topics import FolderTopics
from lightyard.sources.replay import Replay
from lightyard.streaming.base import UNTIL_CAUGHT_UP, await_all
from lightyard.streaming.consumer import parquet_target, start_consumer
from lightyard.streaming.producer import HEADERS, Producer
from tests.odd_fleet import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    get_data_dir,
    run_sql,
    make_shaper_message,
    make_switch_message,
    table,
)

parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.kind)


def parse_expected_elements(messages, feed):
    """Validate published messages with Python's JSON parser and yield the feed's elements."""
    for message in messages:
        envelope = json.loads(message.msg_value)
        assert list(envelope) == ["profile", "timestamp"]
        profile = envelope["profile"]
        assert message.n_elements == (None if profile is None else len(profile))
        polled_at = datetime(1970, 1, 1) + timedelta(seconds=envelope["timestamp"])
        assert polled_at == message.polled_at
        if message.topic == feed.topic:
            for pos, element in enumerate(profile or []):
                assert list(element) == [field.name for field in feed.fields]
                yield int(message.msg_key), polled_at, pos, *element.values()


def test_published_responses_decode_to_extracted_rows(spark, odd_fleet):
    published_df = producer.publish_poll_responses(spark, odd_fleet)
    outcomes_sql = f"""SELECT response_id, outcome, n_elements
        FROM ({load_sql("classify_poll_responses")})"""
    assert_matches_sql(
        published_df.select("response_id", "outcome", "n_elements"),
        odd_fleet,
        outcomes_sql,
    )
    for feed, name in [
        (FIBER_SWITCH, "extract_cross_connects"),
        (WAVE_SHAPER, "extract_spectrum"),
    ]:
        _, extracted = run_sql(odd_fleet, load_sql(name))
        expected = [
            (device_id, ts, pos, *values)
            for _, pos, device_id, ts, *values in extracted
        ]
        assert_rows(parse_expected_elements(published_df.collect(), feed), expected)


@parametrize_feeds
def test_republished_history_decodes_to_clean_readings(spark, odd_fleet, feed):
    messages = getattr(producer, f"republish_{feed.kind}_history")(
        spark, odd_fleet
    ).collect()
    readings_sql = f"""
        SELECT device_id, polled_at,
               row_number() OVER (PARTITION BY device_id, polled_at ORDER BY pos) - 1,
               {", ".join(feed.columns)}
        FROM {"clean_pairs" if feed is FIBER_SWITCH else "clean_spectra"}"""
    assert_rows(
        parse_expected_elements(messages, feed),
        run_sql(odd_fleet, prepend_shared_ctes(readings_sql))[1],
    )
    for message in messages:
        profile = json.loads(message.msg_value)["profile"]
        if feed is FIBER_SWITCH:
            assert message.profile_json == json.dumps(profile, separators=(",", ":"))
        else:
            assert message.first_frequency == profile[0]["frequency"]
            assert message.last_frequency == profile[-1]["frequency"]
            assert message.n_null_values == message.msg_value.count("null")


def test_producer_publishes_exactly_once_across_restarts(spark, folder):
    topics = FolderTopics(spark, f"{folder}/topics", HEADERS)
    for response_ids in ([1, 1, 2], [2, 3]):
        rows = [
            (n, 2, "wss", at(n), 200, "193.1\tnan\t0\t1", None) for n in response_ids
        ]
        responses_df = table(spark, "poll_responses", rows)
        responses_df.write.mode("append").parquet(f"{folder}/in")
        job = Producer(spark, f"{folder}/job", table(spark, "devices", []), topics)
        stream_df = spark.readStream.schema(responses_df.schema).parquet(f"{folder}/in")
        await_all([job.start(stream_df, UNTIL_CAUGHT_UP)])
    job.process(responses_df, 1)
    assert_rows(topics.read().select("response_id"), [(1,), (2,), (3,)])


@parametrize_feeds
def test_consumer_streams_topic_to_table(spark, odd_fleet, folder, feed):
    job = getattr(consumer, f"{feed.kind}_stream_to_table")
    job(spark, odd_fleet, folder)
    stored_df = job(spark, odd_fleet, folder)
    select_list = ", ".join(f"{field.name} AS {field.column}" for field in feed.fields)
    valid_sql = f"""SELECT message_id, pos, device_id, polled_at, {select_list}
        FROM storable_elements WHERE topic = '{feed.topic}'"""
    assert_matches_sql(
        stored_df.drop("id", "batch_id", "created_at"),
        odd_fleet,
        prepend_shared_ctes(valid_sql),
    )
    assert sorted(row.id for row in stored_df.collect()) == list(
        range(1, stored_df.count() + 1)
    )

    quarantine_df = spark.read.parquet(f"{folder}/quarantine/{feed.table}")
    rejected_sql = f"""SELECT message_id, pos, missing_fields
        FROM ({load_sql("quarantine_missing_fields")}) WHERE topic = '{feed.topic}'"""
    assert_matches_sql(
        quarantine_df.select("message_id", "pos", "missing_fields"),
        odd_fleet,
        rejected_sql,
    )


class FailAfterWriteSink(ParquetHistory):
    def append(self, elements_df, batch_id):
        super().append(elements_df, batch_id)
        raise OSError("power cut")


@parametrize_feeds
def test_stream_failure_propagates_and_restart_writes_no_duplicates(
    spark, folder, feed
):
    telemetry = [make_switch_message(n, 1, n, [(n, 17)]) for n in range(4)]
    telemetry += [
        make_shaper_message(10 + n, 2, n, [(193.1, 1.0, 0.0, 1)]) for n in range(4)
    ]
    replay = Replay(
        table(spark, "telemetry_messages", telemetry), "appended_at", 2, folder
    )
    replay.release()
    failing_sink = FailAfterWriteSink(spark, f"{folder}/{feed.table}", feed)
    sinks = [
        failing_sink if f is feed else parquet_target(spark, folder, f) for f in FEEDS
    ]
    queries = start_consumer(replay.stream, sinks, folder)
    with pytest.raises(StreamingQueryException, match="power cut"):
        await_all(queries)
    assert not any(query.isActive for query in queries)

    replay.release()
    sinks = [parquet_target(spark, folder, f) for f in FEEDS]
    await_all(start_consumer(replay.stream, sinks, folder, UNTIL_CAUGHT_UP))
    for sink, first_id in zip(sinks, (0, 10)):
        assert_rows(
            sink.read().select("message_id"), [(first_id + n,) for n in range(4)]
        )
        assert_rows(sink.read().select("id"), [(n,) for n in range(1, 5)])
        assert_rows(
            rows_per_device(sink.read(), sink.feed).drop("device_id"),
            [(sink.feed.table, 4, 4, 4, at(0), at(3))],
        )


def test_rejected_batch_is_dead_lettered_or_fails_stream(spark, folder):
    profiles = [[(1, 17)], [(2, 18), (3, None)], [(4, 20)]]
    telemetry = [
        make_switch_message(n, 1, n, pairs) for n, pairs in enumerate(profiles)
    ]
    write_tables(folder, telemetry_messages=telemetry)
    result_df = consumer.dead_letter_failed_batches(spark, folder, batch_seconds=1)
    assert_rows(
        result_df.selectExpr(
            "port1", "batch_id", "destination", "error_text LIKE '%port_out%'"
        ),
        [
            (1, 0, "stored", None),
            (2, 1, "dead_letter", True),
            (3, 1, "dead_letter", True),
            (4, 2, "stored", None),
        ],
    )

    strict_sink = ParquetHistory(spark, f"{folder}/strict", FIBER_SWITCH)
    replay = Replay.of_table(
        spark, folder, "telemetry_messages", f"{folder}/replay", min_batches=3
    )
    with pytest.raises(StreamingQueryException, match="BatchRefused"):
        replay.play(*start_consumer(replay.stream, [strict_sink], folder))
    assert_rows(strict_sink.read().select("port1"), [(1,)])


def test_only_batches_with_null_ports_are_rejected(spark):
    result_df = consumer.dead_letter_failed_batches(spark, get_data_dir("sf0.001"))
    batches_df = result_df.groupBy("batch_id", "destination").agg(
        expr("max(port1 + port2 IS NULL)")
    )
    assert_rows(
        batches_df.drop("batch_id").distinct(),
        [("stored", False), ("dead_letter", True)],
    )


def test_append_continues_id_sequence_in_arrival_order(spark, folder):
    late_rows = [
        make_switch_message(n, 1, 0, [(n, 1), (0, None), (n, 2)], 100 - n // 2)
        for n in range(1, 60)
    ]
    write_tables(
        folder,
        ofs_profile=[(500, 1, at(0), 0, 1, 17, 8, at(10))],
        telemetry_messages=[
            make_switch_message(0, 1, 0, [(1, 17)], appended=10),
            *late_rows,
        ],
    )
    ordered_keys = [
        (row[0], pos)
        for row in sorted(late_rows, key=lambda r: (r[4], r[0]))
        for pos in (0, 2)
    ]
    for _ in range(2):
        appended_df = consumer.append_with_serial_ids(spark, folder, f"{folder}/out")
        assert_rows(
            appended_df.select("id", "message_id", "pos"),
            [(row_id, *key) for row_id, key in enumerate(ordered_keys, 501)],
        )
    assert appended_df.select("created_at").distinct().count() == 1
    assert (
        spark.read.parquet(f"{folder}/out/ofs_profile").count() == len(ordered_keys) + 1
    )


def test_backfill_is_idempotent(spark, odd_fleet, folder):
    n_inserted = defaultdict(int)
    for snapshot in consumer.backfill_lost_messages(spark, odd_fleet, folder).collect():
        n_inserted[snapshot.target_table] += snapshot.n_rows
    assert consumer.backfill_lost_messages(spark, odd_fleet, folder).isEmpty()
    for feed in FEEDS:
        before_df = spark.read.parquet(f"{odd_fleet}/{feed.table}.parquet")
        after_df = spark.read.parquet(f"{folder}/{feed.table}")
        assert_rows(
            after_df.filter("message_id IS NULL").select(*before_df.columns), before_df
        )
        assert (
            after_df.select("id").distinct().count()
            == before_df.count() + n_inserted[feed.table]
        )


def test_corrupt_messages_are_quarantined_unchanged(spark, odd_fleet, folder):
    consumer.audit_messages(spark, odd_fleet, folder)
    corrupt_sql = f"""SELECT * FROM telemetry_messages WHERE message_id IN (
        SELECT message_id FROM ({load_sql("audit_messages")}) WHERE verdict = 'corrupt')"""
    assert_matches_sql(
        spark.read.parquet(f"{folder}/quarantine/corrupt_messages"),
        odd_fleet,
        corrupt_sql,
    )
