"""Test that sink writes are atomic and idempotent."""

import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from lightyard.feeds import FIBER_SWITCH
from lightyard.session import Scratch, pin
from lightyard.sinks.history import IDENTITY_SCHEMA, BatchRefused, ParquetHistory
from lightyard.sinks.jdbc import JdbcHistory
from lightyard.sinks.tables import BatchTable, StateTable, write_table
from lightyard.streaming.consumer import quarantine_table
from lightyard.streaming.state import KeyedState, SeenKeys
from tests.support import assert_rows, at, table


def make_failing_df(spark):
    failing_col = when(col("id") == 3, raise_error(lit("disk full"))).otherwise(
        col("id")
    )
    return spark.range(4, numPartitions=2).select(failing_col.alias("id"))


def make_elements_df(spark, pairs):
    rows = [(message_id, 0, 1, at(0), *pair) for message_id, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, f"{IDENTITY_SCHEMA}, {FIBER_SWITCH.element_schema}"
    )


def test_failed_write_leaves_no_partial_output(spark, folder):
    with pytest.raises(PySparkException, match="disk full"):
        write_table(make_failing_df(spark), f"{folder}/table")
    assert not os.path.exists(f"{folder}/table")
    assert_rows(write_table(spark.range(1), f"{folder}/table"), [(0,)])


def test_existing_table_is_not_overwritten(spark, folder):
    original_df = write_table(spark.range(1), f"{folder}/table")
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), f"{folder}/table")
    assert_rows(original_df, [(0,)])


def test_scratch_deletes_intermediate_tables_and_keeps_result(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", folder)
    with Scratch(session) as scratch:
        result_df = pin(scratch.pin(session.range(3)).filter("id > 0"))
        with pytest.raises(PySparkException, match="disk full"):
            scratch.pin(make_failing_df(session).coalesce(1))
    assert len(os.listdir(f"{folder}/lightyard")) == 1
    assert_rows(result_df, [(1,), (2,)])


def test_batch_appends_are_idempotent_and_atomic(spark, folder):
    batch_table = BatchTable(spark, folder, "id bigint")
    assert_rows(batch_table.read(), [])
    batch_table.append(spark.range(2), 0)
    batch_table.append(spark.range(9), 0)
    with pytest.raises(PySparkException, match="disk full"):
        batch_table.append(make_failing_df(spark), 1)
    batch_table.append_missing(spark.range(3), ["id"])
    assert_rows(batch_table.read(), [(0,), (1,), (2,)])


def test_state_table_reads_prior_versions_and_prunes_only_its_own(spark, folder):
    StateTable(spark, folder, "id bigint").replace(spark.range(1), 0)
    state = StateTable(spark, folder, "id bigint", initial=spark.range(7, 8))
    for version in range(1, 5):
        state.replace(spark.range(version, version + 1), version)
    assert state.folder.numbered("version=") == [0, 2, 3, 4]
    assert [state.read(before).first().id for before in (0, 4, None)] == [7, 3, 4]


def test_deduplication_returns_same_rows_on_batch_retry(spark, folder):
    def deduplicate(batch_id, *rows):
        batch_df = spark.createDataFrame(
            list(rows), "id bigint, polled_at timestamp_ntz"
        )
        return (
            SeenKeys(spark, folder, "id bigint").admit(batch_df, batch_id).select("id")
        )

    old_row, new_row = (1, at(-1e8)), (2, at(0))
    assert_rows(deduplicate(0, old_row), [(1,)])
    assert_rows(deduplicate(1, old_row, new_row), [(2,)])
    assert_rows(deduplicate(1, old_row, new_row), [(2,)])
    assert_rows(deduplicate(2, old_row, new_row), [])


@pytest.fixture(params=["parquet", "jdbc"])
def open_history(request, spark, folder):
    """Return a factory that reopens one history table. JDBC uses Derby, embedded in Spark's JVM."""
    if request.param == "parquet":
        return lambda **options: ParquetHistory(
            spark, f"{folder}/history", FIBER_SWITCH, **options
        )
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return lambda **options: JdbcHistory(
        spark, url, FIBER_SWITCH, connections=2, **options
    )


def test_serial_ids_are_contiguous_across_batches_restarts_and_writers(
    spark, open_history
):
    open_history().append(
        make_elements_df(spark, [(port, 0) for port in range(1, 10)]), 0
    )
    open_history(writer="backfill").append(make_elements_df(spark, [(10, 0)]), 0)
    history = open_history()
    history.append(make_elements_df(spark, [(99, 0)]), 0)
    history.append(make_elements_df(spark, []), 1)
    history.append(make_elements_df(spark, [(11, 0), (12, 0)]), 2)
    assert_rows(history.read().select("id", "port1"), [(n, n) for n in range(1, 13)])
    assert history.read().select("created_at").distinct().count() == 3


def test_incomplete_elements_fail_batch_or_are_quarantined(spark, folder, open_history):
    batch_df = make_elements_df(
        spark, [(1, 17), (2, None), (None, None), (3, 19)]
    ).coalesce(1)
    with pytest.raises(BatchRefused):
        open_history().append(batch_df, 0)
    assert open_history().read().isEmpty()

    history = open_history(quarantine=quarantine_table(spark, folder, FIBER_SWITCH))
    history.append(batch_df, 0)
    assert_rows(history.read().select("id", "port1", "port2"), [(1, 1, 17), (2, 3, 19)])
    assert_rows(
        history.quarantine.read().select("message_id", "missing_fields"),
        [(1, "port_out"), (2, "port_in,port_out")],
    )


def test_history_import_preserves_rows_and_continues_id_sequence(spark, folder):
    existing_df = table(spark, "ofs_profile", [(41, 1, at(0), 0, 1, 17, 5, at(1))])
    history = ParquetHistory(spark, folder, FIBER_SWITCH)
    history.adopt(existing_df)
    history.append(make_elements_df(spark, [(2, 18)]), 0)
    history.adopt(existing_df)
    assert_rows(
        history.read().select("id", "port1", "message_id"), [(41, 1, None), (42, 2, 0)]
    )


def test_small_batches_are_compacted_and_replays_are_skipped(spark, folder):
    history = ParquetHistory(spark, folder, FIBER_SWITCH, merge_every=3)
    for batch_id in [*range(7), 1]:
        history.append(make_elements_df(spark, [(batch_id, 0)]), batch_id)
    assert_rows(history.read().select("id", "port1"), [(n + 1, n) for n in range(7)])
    assert len(spark.read.parquet(folder).inputFiles()) == 3


def test_jdbc_append_preserves_existing_table_schema(spark, folder):
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    existing_df = spark.createDataFrame(
        [(41, 1, 17)], "ID bigint, PORT1 int, PORT2 int"
    ).coalesce(1)
    existing_df.write.jdbc(url, FIBER_SWITCH.table)
    history = JdbcHistory(spark, url, FIBER_SWITCH, connections=1)
    history.append(make_elements_df(spark, [(2, 18)]), 0)
    assert_rows(history.read(), [(41, 1, 17), (42, 2, 18)])

    existing_df.drop("PORT2").write.jdbc(url, "narrow")
    with pytest.raises(ValueError, match="lacks port2"):
        JdbcHistory(spark, url, FIBER_SWITCH, table="narrow")


def test_keyed_state_is_correct_before_and_after_compaction(spark, folder):
    state = KeyedState(spark, folder, "id bigint", ["id"], spark.range(3), fold_every=2)
    for batch_id in range(6):
        state.replace(
            spark.range(batch_id, batch_id + 1),
            spark.range(batch_id + 3, batch_id + 4),
            batch_id,
        )
    assert_rows(state.read(), [(6,), (7,), (8,)])
    assert_rows(state.read(before=4), [(4,), (5,), (6,)])
    assert state.changes.folder.numbered("batch=") == [3, 5]
