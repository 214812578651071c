"""Controller log parsing, poll latency and error analysis."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    get,
    lag,
    lead,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    try_element_at,
    when,
)

from lightyard.feeds import FIBER_SWITCH, WAVE_SHAPER
from lightyard.functions.arrays import evaluate_once
from lightyard.functions.numbers import floor_divide
from lightyard.functions.times import micros_between, seconds_between
from lightyard.operators import messages
from lightyard.operators.lookups import lookup_device
from lightyard.operators.series import (
    Series,
    from_first,
    merge_runs,
    with_nearest_event,
    with_neighbors,
)

# The levels of Python's logging module, which the controllers use.
LEVEL_RANKS = {"DEBUG": 10, "INFO": 20, "WARNING": 30, "ERROR": 40, "CRITICAL": 50}
# Minimum log level for each controller sink.
CONTROLLER_OUTPUTS = {"console": "DEBUG", "file": "INFO"}

# Controller log formats: "2024-05-06 12:00:00,250 - INFO - message", a marker before and after
# every poll, one error message per device kind when a poll fails, and the result of a plan.
_RECORD_HEAD = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [A-Z]++ - "
_MARKER = r"\A(?:Start|Finish) Retrieving: [^ ]++(?: from |\z)"
_POLL_ERRORS = {
    "Error retrieving cross-connects:": FIBER_SWITCH.topic,
    "Error retrieving wsp_data:": WAVE_SHAPER.topic,
}
_PLAN_RESULT = r"\APATCH request sent\. Status Code: (\d{3}), Response:"

LINE_KEY = ("log_file", "line_no")
_POLL_KEY = ("log_file", "operation_name", "device_name")


def _lookup(mapping: Mapping[str, object], key: Column) -> Column:
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add log record fields to each line. ``logged_at`` is null if the line cannot be parsed."""
    parts = when(col("line_text").rlike(_RECORD_HEAD), split("line_text", " - ", 3))
    logged_at = replace(col("parts")[0], lit(","), lit(".")).try_cast("timestamp_ntz")
    return lines.withColumn("parts", evaluate_once(parts)).select(
        *lines.columns,
        evaluate_once(logged_at).alias("logged_at"),
        col("parts")[1].alias("log_level"),
        col("parts")[2].alias("message"),
    )


def with_poll_fields(log_records: DataFrame) -> DataFrame:
    """Add the phase, operation and device name parsed from poll start and finish markers."""
    words = when(col("message").rlike(_MARKER), split("message", " ", 5))
    return log_records.withColumn("words", evaluate_once(words)).select(
        *log_records.columns,
        get("words", 0).alias("poll_phase"),
        get("words", 2).alias("operation_name"),
        get("words", 4).alias("device_name"),
    )


def records(lines: DataFrame) -> DataFrame:
    """Parse log lines, keeping those with a valid timestamp and a log level."""
    return parse_lines(lines).filter(col("logged_at").isNotNull()).drop("line_text")


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Return traceback lines, blank or truncated lines, and lines with invalid timestamps."""
    return parse_lines(lines).filter(col("logged_at").isNull()).select(*lines.columns)


def filter_by_min_level(log_records: DataFrame, min_level: str) -> DataFrame:
    """Keep records with a known level of ``min_level`` or higher, adding their ``level_rank``."""
    ranked = log_records.withColumn(
        "level_rank", _lookup(LEVEL_RANKS, col("log_level"))
    )
    return ranked.filter(col("level_rank") >= LEVEL_RANKS[min_level])


def route_by_level(log_records: DataFrame, sink_levels: Mapping[str, str]) -> DataFrame:
    """Return one row per record and matching ``sink``, given each sink's minimum level."""
    matching_sinks = array(
        *(
            when(col("level_rank") >= LEVEL_RANKS[level], sink)
            for sink, level in sink_levels.items()
        )
    )
    min_level = min(sink_levels.values(), key=LEVEL_RANKS.get)
    return (
        filter_by_min_level(log_records, min_level)
        .withColumn("sink", explode(matching_sinks))
        .filter(col("sink").isNotNull())
    )


def extract_poll_markers(lines: DataFrame) -> DataFrame:
    """Return the records that mark the start or finish of a poll."""
    return (
        with_poll_fields(records(lines))
        .filter(col("poll_phase").isNotNull())
        .select(*_POLL_KEY, "line_no", "controller_id", "poll_phase", "logged_at")
    )


def pair_markers(poll_markers: DataFrame) -> DataFrame:
    """Return start markers with ``next_phase`` and, if it is a finish, the end time and duration."""
    starts = with_neighbors(
        poll_markers,
        Series.by_number(_POLL_KEY, "line_no"),
        "next",
        lambda window: lead(struct("poll_phase", "logged_at")).over(window),
        reach=1,
        keep=col("poll_phase") == "Start",
    )
    finished_at = when(col("next.poll_phase") == "Finish", col("next.logged_at"))
    return starts.withColumns(
        {
            "next_phase": col("next.poll_phase"),
            "started_at": col("logged_at"),
            "finished_at": finished_at,
            "duration_ms": floor_divide(
                micros_between(col("logged_at"), finished_at), 1000
            ),
        }
    ).drop("next")


def poll_spans(lines: DataFrame) -> DataFrame:
    """Return one row per started poll, with its duration if it finished."""
    return pair_markers(extract_poll_markers(lines)).select(
        *LINE_KEY,
        "controller_id",
        "operation_name",
        "device_name",
        "started_at",
        "finished_at",
        "duration_ms",
    )


def latency_report(spans: DataFrame) -> DataFrame:
    """Compute exact daily latency percentiles per device from a millisecond histogram."""
    group_cols = ["controller_id", "device_name", "poll_date"]
    duration = col("duration_ms")
    count = col("count")
    valid_duration = when(duration >= 0, duration)
    n_valid = F.sum(when(duration >= 0, count))
    running_window = Window.partitionBy(*group_cols).orderBy(duration)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        spans.fillna({"device_name": ""})
        .withColumn("poll_date", col("started_at").cast("date"))
        .groupBy(*group_cols, duration)
        .count()
        .withColumns(
            {"rank": n_valid.over(running_window), "total": n_valid.over(full_window)}
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("rank") * 100 >= col("total") * percent, valid_duration))

    return histogram.groupBy(*group_cols).agg(
        F.sum(count).alias("n_polls"),
        F.sum(when(duration.isNull(), count).otherwise(0)).alias("n_open"),
        F.sum(when(duration < 0, count).otherwise(0)).alias("n_negative"),
        F.min(valid_duration).alias("min_ms"),
        percentile(50).alias("p50_ms"),
        percentile(95).alias("p95_ms"),
        F.max(valid_duration).alias("max_ms"),
        (F.sum(valid_duration.cast("double") * count) / n_valid).alias("mean_ms"),
    )


def error_digest(lines: DataFrame) -> DataFrame:
    """Group errors by cause: the last traceback line, falling back to the log message."""
    is_record = col("logged_at").isNotNull()
    is_error = col("log_level").isin("ERROR", "CRITICAL") | col("message").startswith(
        "Error "
    )
    cause = when(~is_record, nullif("line_text", lit(""))).when(
        is_error, col("message")
    )
    parsed = parse_lines(lines).select(
        *LINE_KEY,
        "controller_id",
        "logged_at",
        (is_record & is_error).alias("is_error"),
        when(cause.isNotNull(), struct("line_no", cause.alias("text"))).alias("cause"),
        (~is_record).cast("bigint").alias("n_tail_lines"),
    )
    # A line is merged into the previous one if and only if it is not a log record itself.
    errors = merge_runs(
        parsed,
        Series.by_number(["log_file"], "line_no"),
        tail=lit(False),
        head=is_record,
        folds={
            "controller_id": from_first,
            "logged_at": from_first,
            "is_error": from_first,
            "cause": F.max,
            "n_tail_lines": F.sum,
        },
        keep=col("is_error"),
    )
    return errors.groupBy(
        regexp_replace("cause.text", "[0-9]+", "#").alias("signature")
    ).agg(
        F.count("*").alias("n_errors"),
        count_distinct("controller_id").alias("n_controllers"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        F.max("n_tail_lines").alias("max_tail_lines"),
    )


def plan_results(lines: DataFrame) -> DataFrame:
    """Count the plans sent and the plans refused by the switch, per controller and day."""
    status_code = regexp_extract("message", _PLAN_RESULT, 1).cast("int")
    is_refused = status_code.between(400, 599)
    return (
        records(lines.filter(col("line_text").contains("PATCH")))
        .filter(col("message").rlike(_PLAN_RESULT))
        .groupBy("controller_id", col("logged_at").cast("date").alias("log_date"))
        .agg(
            F.count("*").alias("n_sent"),
            count_if(is_refused).alias("n_refused"),
            F.max(when(is_refused, col("logged_at"))).alias("last_refused_at"),
        )
    )


def find_clock_regressions(lines: DataFrame) -> DataFrame:
    """Find records with an earlier timestamp than the previous record in the same file."""
    logged_at = col("logged_at")
    previous_logged_at = col("previous_logged_at")
    return with_neighbors(
        records(lines).select(*LINE_KEY, "controller_id", logged_at),
        Series.by_number(["log_file"], "line_no"),
        "previous_logged_at",
        lambda window: lag(logged_at).over(window),
        reach=-1,
        keep=logged_at < previous_logged_at,
    ).withColumn("step_seconds", seconds_between(previous_logged_at, logged_at))


def explain_empty_snapshots(
    telemetry: DataFrame, lines: DataFrame, devices: DataFrame, within_seconds: int = 1
) -> DataFrame:
    """Match each empty snapshot to its controller's nearest poll error within tolerance, if any."""
    empty_snapshots = lookup_device(
        messages.first_arrivals(messages.counted_snapshots(telemetry)).filter(
            "n_elements = 0"
        ),
        devices.select("device_id", "controller_id"),
        "left",
        spread_by="message_id",
    )
    errors = (
        records(lines.filter(col("line_text").contains(" - Error ")))
        .withColumn(
            "topic", _lookup(_POLL_ERRORS, regexp_extract("message", r"\A[^:]*+:", 0))
        )
        .filter(col("topic").isNotNull())
        .select("controller_id", "topic", "logged_at", *LINE_KEY, "message")
    )
    verdict = (
        when(col("controller_id").isNull(), "no_controller")
        .when(col("nearest").isNotNull(), "poll_failed")
        .otherwise("no_error_logged")
    )
    return with_nearest_event(
        empty_snapshots,
        errors,
        ["controller_id", "topic"],
        probe_time="polled_at",
        event_time="logged_at",
        within_seconds=within_seconds,
    ).select(
        "message_id",
        "topic",
        "device_id",
        "polled_at",
        verdict.alias("verdict"),
        col("nearest.message").alias("error_message"),
    )
