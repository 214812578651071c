"""Test query plan properties that affect performance on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from lightyard.feeds import FEEDS
from lightyard.jobs import controllers, shapers, switches, upkeep
from lightyard.operators import cross_connects, history, logs, messages
from lightyard.operators.lookups import lookup
from lightyard.plans import files
from lightyard.session import shared_folder
from tests.support import assert_rows, at


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing off, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_single_switch_history(session, n_rows, micros_expr, pos_expr):
    return session.range(n_rows).selectExpr(
        "id",
        f"1 + id div {n_rows} AS device_id",
        f"TIMESTAMP_NTZ '{at(60)}' + INTERVAL 1 MICROSECOND * ({micros_expr}) AS polled_at",
        f"int({pos_expr}) AS pos",
        f"int({pos_expr}) AS port1",
        "int(id) AS port2",
    )


def test_parsing_uses_no_shuffle_or_python_udf(spark, odd_fleet, capsys):
    def read_table(name):
        return spark.read.parquet(f"{odd_fleet}/{name}.parquet")

    parsed_dfs = [
        *(
            messages.feed_elements(read_table("telemetry_messages"), feed)
            for feed in FEEDS
        ),
        logs.extract_poll_markers(read_table("controller_logs")),
        files.as_plan(files.parse_files(read_table("plan_files"))),
    ]
    for df in parsed_dfs:
        assert not re.search("Exchange|Python", get_query_plan(df, capsys))


def test_filters_do_not_duplicate_json_parsing(spark, odd_fleet, capsys):
    decoded_df = messages.decode(
        spark.read.parquet(f"{odd_fleet}/telemetry_messages.parquet")
    )
    base_plan, filtered_plan = (
        get_query_plan(df, capsys)
        for df in (decoded_df, messages.snapshot_messages(decoded_df))
    )
    assert filtered_plan.count("from_json") == base_plan.count("from_json")


def test_scans_prune_columns_and_push_down_filters(spark, odd_fleet, capsys):
    assert "body" not in get_query_plan(
        controllers.outage_episodes(spark, odd_fleet), capsys
    )
    plan = get_query_plan(switches.cross_connect_changes(spark, odd_fleet), capsys)
    assert "created_at" not in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(polled_at\).*Not\(EqualTo\(device_id,0\)\)", plan
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_reports_have_no_redundant_scans_or_sorts(spark, odd_fleet, capsys):
    def count_plan_nodes(node_type, job):
        return len(
            re.findall(
                rf"^\(\d+\) {node_type}",
                get_query_plan(job(spark, odd_fleet), capsys),
                re.M,
            )
        )

    assert count_plan_nodes("Scan parquet", upkeep.history_quality_report) == len(
        FEEDS
    ) * (3 + 1)
    assert count_plan_nodes("Sort", shapers.spectrum_channels) == 2


def test_lookup_distributes_skewed_key_across_partitions(cluster):
    skewed_df = cluster.range(10_000).selectExpr("id", "IF(id < 9000, 0, id) AS key")
    joined_df = lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "inner", spread_by="id"
    )
    assert get_max_partition_fraction(joined_df) < 0.3
    assert joined_df.filter("count = 9000").count() == 9000


def test_skewed_device_is_partitioned_by_time_bucket(cluster):
    five_minute_df = make_single_switch_history(
        cluster, 1_000_000, "id div 10 * 3000", "id % 10"
    )
    assert get_max_partition_fraction(history.clean_readings(five_minute_df)) < 0.5
    assert (
        get_max_partition_fraction(
            history.clean_readings(five_minute_df, stretch_seconds=1)
        )
        < 0.1
    )


def test_repeated_snapshot_is_deduplicated_before_grouping(cluster, capsys):
    duplicated_df = make_single_switch_history(
        cluster, 100_000, "id div 99998", "id % 2"
    )
    deduplicated_df = history.clean_readings(history.first_copies(duplicated_df))
    assert len(re.findall(r"\) Exchange", get_query_plan(deduplicated_df, capsys))) == 2
    assert_rows(
        deduplicated_df,
        history.clean_readings(duplicated_df).select(*deduplicated_df.columns),
    )
    assert_rows(
        cross_connects.changes(duplicated_df).select(
            "port_in", "old_port_out", "new_port_out"
        ),
        [(0, 0, 99998), (1, 1, 99999)],
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
