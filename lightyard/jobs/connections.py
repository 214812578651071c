"""Jobs for connection plans, switch commands and the table of desired connections.

Jobs that modify connections write to a state table, ``connection_state`` under ``out_dir``. It is
initialized from the table in the data directory, and each job run with the same ``out_dir``
atomically commits a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from lightyard.feeds import FIBER_SWITCH
from lightyard.operators import cross_connects
from lightyard.operators.devices import with_request_fields
from lightyard.plans import commands, drift, files, state
from lightyard.plans.state import INGRESS_KEY
from lightyard.schemas import TABLES
from lightyard.session import cached, pin, work_folder
from lightyard.sinks.tables import BatchTable, Outbox, StateTable
from lightyard.sources.folders import read_plan_folder
from lightyard.sources.tables import read_table

_PLAN_KEY_FIELDS = "plan_id bigint, device_id bigint"
_REJECT_SCHEMA = (
    f"{_PLAN_KEY_FIELDS}, record_no bigint, record_text string, reason string"
)
_HTTP_FIELDS = "url string, accept_header string, content_type string"
_REQUEST_SCHEMA = (
    f"{_PLAN_KEY_FIELDS}, http_method string, payload string, {_HTTP_FIELDS}"
)
_ROLLOUT_SCHEMA = f"""device_id bigint, step_no int, http_method string, pair_id int,
    payload string, {_HTTP_FIELDS}"""


def _read_parsed_plans(
    spark: SparkSession, data_dir: str, files_dir: str | None
) -> DataFrame:
    if files_dir:
        return files.parse_files(read_plan_folder(spark, files_dir))
    return files.parse_files(read_table(spark, data_dir, "plan_files"))


def _read_desired_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connection_state")


def _initial(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connection_state", delivered=True)


def _read_pending_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.valid_plan(read_table(spark, data_dir, "plan_rows"))


def _read_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "switch_commands")


def _open_state_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, *audit_fields: str
) -> StateTable:
    """Open the connection state table, extending its schema with job-specific audit columns."""
    schema = ", ".join([TABLES["connection_state"], *audit_fields])
    path = f"{work_folder(spark, out_dir)}/connection_state"
    return StateTable(spark, path, schema, initial=_initial(spark, data_dir))


def _quarantine_rejects(parsed: DataFrame, folder: str) -> None:
    table = BatchTable(
        parsed.sparkSession, f"{folder}/quarantine/plan_records", _REJECT_SCHEMA
    )
    table.append_missing(files.rejected_records(parsed), ["plan_id", "record_no"])


def read_connection_plans(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Parse the ports of every record in the uploaded CSV plans, or in those in ``files_dir``."""
    return files.plan_records(_read_parsed_plans(spark, data_dir, files_dir)).select(
        "plan_id", "record_no", "device_id", "port_in", "port_out", "is_valid"
    )


def plan_files_to_patch_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Convert each CSV plan into one PATCH request and quarantine its rejected records.

    Appends ready requests to a queue table idempotently and returns the outcome of every file.
    """
    folder = work_folder(spark, out_dir)
    devices = read_table(spark, data_dir, "devices")
    with cached(_read_parsed_plans(spark, data_dir, files_dir)) as parsed:
        _quarantine_rejects(parsed, folder)
        outcomes = pin(files.patch_requests(parsed, devices))
    ready_requests = outcomes.filter("outcome = 'ready'").selectExpr(
        "plan_id",
        "device_id",
        "'PATCH' AS http_method",
        "int(NULL) AS pair_id",
        "payload",
    )
    queue = BatchTable(spark, f"{folder}/patch_requests", _REQUEST_SCHEMA)
    queue.append_missing(
        with_request_fields(ready_requests, devices, "plan_id"), ["plan_id"]
    )
    return outcomes


def plan_files_to_connection_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Upsert all CSV plans into the state table in submission order.

    ``previous_port_out`` is the egress port from before ``plan_id`` was first applied.
    """
    folder = work_folder(spark, out_dir)
    state_table = _open_state_table(
        spark, data_dir, folder, "plan_id bigint", "previous_port_out int"
    )
    with cached(_read_parsed_plans(spark, data_dir, files_dir)) as parsed:
        _quarantine_rejects(parsed, folder)
        merged = state.merge_connections(state_table.read(), files.as_plan(parsed))
        already_applied = state_table.read().selectExpr(
            *INGRESS_KEY, "plan_id", "struct(previous_port_out) AS noted"
        )
        previous_port_out = expr(
            "IF(noted IS NULL, previous_port_out, noted.previous_port_out)"
        )
        return state_table.update(
            merged.withColumn("plan_id", col("seq.plan_id"))
            .join(already_applied, [*INGRESS_KEY, "plan_id"], "left")
            .withColumn("previous_port_out", previous_port_out)
        )


def render_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the pending plan as one XML payload per fiber switch."""
    return state.render_payloads(_read_pending_plan(spark, data_dir))


def plan_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect each pending plan row would have, or why it would not be applied."""
    return state.dry_run(
        read_table(spark, data_dir, "plan_rows"),
        _read_desired_state(spark, data_dir),
        read_table(spark, data_dir, "devices"),
    )


def merge_connections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the pending plan into the state table."""
    state_table = _open_state_table(spark, data_dir, out_dir, "effect string")
    return state_table.update(
        state.merge_connections(state_table.read(), _read_pending_plan(spark, data_dir))
    )


def roll_out_pending_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the pending plan's valid rows and queue the requests that reconcile each switch.

    Rejected and blocked rows are quarantined. Requests with a URL are written to the ``requests``
    table, unless they were already outstanding in the previous run. Returns all requests.
    """
    folder = work_folder(spark, out_dir)
    devices = read_table(spark, data_dir, "devices")
    state_table = _open_state_table(spark, data_dir, folder)
    plan_rows = read_table(spark, data_dir, "plan_rows")
    checked_rows = state.check_rollout(plan_rows, state_table.read(), devices)
    verdict = col("verdict")
    rejected_rows = checked_rows.filter(
        ~verdict.isin("no_change", *state.VALID_VERDICTS)
    )
    quarantine = Outbox(
        spark, f"{folder}/quarantine/plan_rows", f"{TABLES['plan_rows']}, reason string"
    )
    quarantine.post(
        plan_rows.join(rejected_rows.select("seq", verdict.alias("reason")), "seq")
    )

    valid_rows = checked_rows.filter(verdict.isin(*state.VALID_VERDICTS))
    merged = state_table.update(state.merge_connections(state_table.read(), valid_rows))
    telemetry = read_table(spark, data_dir, "telemetry_messages")
    restore_steps = drift.restore_requests(
        merged, telemetry, assumed=_initial(spark, data_dir)
    )
    switches = devices.filter(col("kind") == FIBER_SWITCH.kind)
    requests = pin(with_request_fields(restore_steps, switches, "step_no"))
    Outbox(spark, f"{folder}/requests", _ROLLOUT_SCHEMA).post(
        requests.dropna(subset="url")
    )
    return requests


def create_connections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert pending plan rows whose ingress port is free, and store conflicts separately."""
    folder = work_folder(spark, out_dir)
    state_table = _open_state_table(
        spark, data_dir, folder, "effect string", "seq bigint"
    )
    conflict_table = StateTable(
        spark, f"{folder}/conflicts", state_table.schema.simpleString()
    )
    created, conflicts = state.create_connections(
        state_table.read(), _read_pending_plan(spark, data_dir)
    )
    combined = conflict_table.update(conflicts).union(state_table.update(created))
    return combined.select(*INGRESS_KEY, "effect", "port_out", "seq")


def delete_connections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove pairs from the state table if a switch accepted their delete command."""
    state_table = _open_state_table(spark, data_dir, out_dir)
    deleted = commands.accepted_deletes(_read_commands(spark, data_dir)).dropna(
        subset="port_in"
    )
    return state_table.update(state.delete_connections(state_table.read(), deleted))


def clear_connections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove all state table rows for switches that accepted a delete-all command."""
    state_table = _open_state_table(spark, data_dir, out_dir)
    cleared = commands.accepted_deletes(_read_commands(spark, data_dir)).filter(
        isnull("port_in")
    )
    return state_table.update(state.clear_connections(state_table.read(), cleared))


def replay_switch_commands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the state table from the initial connections and all accepted commands."""
    state_table = _open_state_table(
        spark, data_dir, out_dir, "command_id bigint", "set_at timestamp_ntz"
    )
    initial = commands.initial_steps(_initial(spark, data_dir))
    with cached(
        initial.unionByName(commands.steps(_read_commands(spark, data_dir)))
    ) as steps:
        return state_table.update(
            commands.apply_steps(commands.prune_superseded_steps(steps))
        )


def classify_command_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each command's outcome and flag failed commands that succeeded on retry."""
    return commands.classify_results(_read_commands(spark, data_dir))


def command_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and how soon, later polls confirmed the connections commands requested."""
    history = read_table(spark, data_dir, "ofs_profile")
    return commands.confirmations(_read_commands(spark, data_dir), history)


def unexplained_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connection changes that have no matching recorded command."""
    change_log = cross_connects.changes(read_table(spark, data_dir, "ofs_profile"))
    return commands.unexplained(change_log, _read_commands(spark, data_dir))


def connection_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the desired connections with each switch's latest reported state."""
    telemetry = read_table(spark, data_dir, "telemetry_messages")
    return drift.compare_to_desired(_read_desired_state(spark, data_dir), telemetry)


def restore_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests that would restore each drifted switch to its desired connections."""
    telemetry = read_table(spark, data_dir, "telemetry_messages")
    return drift.restore_requests(_read_desired_state(spark, data_dir), telemetry)
