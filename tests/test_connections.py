"""Tests that connection jobs update the stored state incrementally and idempotently."""

import pytest

from lightyard.jobs import connections
from tests.odd_fleet import payload, write_tables
from tests.support import assert_rows, at

OTHER_SWITCH = (2, 1, 20)


def command(command_id, seconds, method, pair_id=None, pairs=None):
    return (
        command_id,
        1,
        at(seconds),
        method,
        pair_id,
        pairs and payload(pairs),
        204,
        "",
        None,
    )


def select_routes(df):
    return df.select("device_id", "port_in", "port_out")


@pytest.fixture
def fleet(folder):
    return write_tables(
        folder,
        connection_state=[(1, 1, 17), (1, 2, 18), OTHER_SWITCH],
        plan_rows=[(1, 1, "2", "19"), (2, 1, " +03 ", "21")],
        switch_commands=[command(1, 0, "DELETE", 2), command(2, 0, "DELETE")],
    )


def test_each_job_resumes_from_stored_state(spark, fleet):
    output_dir = f"{fleet}/out"
    merged = [(1, 1, 17), (1, 2, 19), (1, 3, 21), OTHER_SWITCH]
    assert_rows(
        select_routes(connections.merge_connections(spark, fleet, output_dir)), merged
    )
    assert_rows(
        select_routes(connections.merge_connections(spark, fleet, output_dir)), merged
    )
    remaining = [(1, 1, 17), (1, 3, 21), OTHER_SWITCH]
    assert_rows(connections.delete_connections(spark, fleet, output_dir), remaining)
    assert_rows(connections.clear_connections(spark, fleet, output_dir), [OTHER_SWITCH])


def test_conflicts_are_written_separately_from_state(spark, fleet):
    connections.create_connections(spark, fleet, f"{fleet}/out")
    assert_rows(
        select_routes(spark.read.parquet(f"{fleet}/out/conflicts")), [(1, 2, 19)]
    )
    assert_rows(
        select_routes(spark.read.parquet(f"{fleet}/out/connection_state")),
        [(1, 1, 17), (1, 2, 18), (1, 3, 21), OTHER_SWITCH],
    )


def test_loading_plans_is_idempotent(spark, odd_fleet, folder):
    def load_plans():
        connections.plan_files_to_patch_requests(spark, odd_fleet, folder)
        state_df = connections.plan_files_to_connection_state(spark, odd_fleet, folder)
        paths = (f"{folder}/patch_requests", f"{folder}/quarantine/plan_records")
        return [
            df.collect()
            for df in (select_routes(state_df), *map(spark.read.parquet, paths))
        ]

    for first_run, second_run in zip(load_plans(), load_plans()):
        assert first_run
        assert_rows(second_run, first_run)


def test_post_after_delete_recreates_connection(spark, folder):
    commands = [
        command(1, 10, "POST", pairs=[(1, 17)]),
        command(2, 30, "POST", pairs=[(1, 18), (1, 19)]),
        command(3, 20, "DELETE", 1),
        command(4, 40, "PATCH", pairs=[(1, 20), ("x", 21)]),
    ]
    replayed_df = connections.replay_switch_commands(
        spark, write_tables(folder, switch_commands=commands)
    )
    assert_rows(replayed_df, [(1, 1, 18, 2, at(30))])
