"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timedelta

import duckdb

from lightyard.feeds import FIBER_SWITCH, WAVE_SHAPER
from lightyard.schemas import TABLES

START_TIME = datetime(2024, 3, 10, 1, 59)


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds):
    """Return START_TIME plus an offset, near a DST gap in the session time zone (New York)."""
    return START_TIME + timedelta(seconds=seconds)


def to_epoch_seconds(seconds):
    return (at(seconds) - datetime(1970, 1, 1)).total_seconds()


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])


def message(message_id, feed, device_id, polled, profile, appended=None):
    value = json.dumps(
        {"profile": profile, "timestamp": to_epoch_seconds(polled)}
    ).encode()
    appended_at = at(polled if appended is None else appended)
    return (message_id, feed.topic, str(device_id).encode(), value, appended_at)


def make_switch_message(message_id, device_id, polled, pairs, appended=None):
    profile = [{"port_in": ingress, "port_out": egress} for ingress, egress in pairs]
    return message(message_id, FIBER_SWITCH, device_id, polled, profile, appended)


def make_shaper_message(message_id, device_id, polled, readings, appended=None):
    profile = [dict(zip(WAVE_SHAPER.columns, reading)) for reading in readings]
    return message(message_id, WAVE_SHAPER, device_id, polled, profile, appended)


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in data_dir and return (column names, rows)."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row):
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        f"{value + 0.0:.4e}" for value in row if isinstance(value, float)
    )


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(actual, expected):
    """Assert that two DataFrames or lists contain the same rows, ignoring order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert (
            matches
        ), f"{row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, rows)
