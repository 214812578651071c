"""Classify the outcome of an HTTP request to a device from ``http_status`` and ``error_text``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from lightyard.feeds import WAVE_SHAPER

OK = "ok"
TRANSPORT_ERROR = "transport_error"
HTTP_ERROR = "http_error"
EMPTY_BODY = "empty_body"
MALFORMED = "malformed"


def command_outcome() -> Column:
    return _classify_outcome(refused=lit(False))


def poll_outcome() -> Column:
    """Classify a poll like a command, but require status 200 for a wave shaper's spectrum."""
    return _classify_outcome(
        refused=(col("kind") == WAVE_SHAPER.kind) & (col("http_status") != 200)
    )


def _classify_outcome(refused: Column) -> Column:
    status = col("http_status")
    return (
        when(col("error_text").isNotNull() | status.isNull(), TRANSPORT_ERROR)
        .when(status.between(400, 599) | refused, HTTP_ERROR)
        .otherwise(OK)
    )
