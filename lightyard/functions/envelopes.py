"""Serialize and parse telemetry message keys and JSON envelopes.

An envelope has the form ``{"profile": [...], "timestamp": epoch seconds}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from lightyard.functions.arrays import bind
from lightyard.functions.times import epoch_seconds
from lightyard.schemas import UNKNOWN_DEVICE

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# Spark writes non-finite numbers as strings and reads such strings as numbers. In envelopes they
# are unquoted, and a string in a numeric field is a type mismatch.
_QUOTED_NON_FINITE = r':\s*+"(NaN|[+-]?Infinity|[+-]INF)"'
_ESCAPED_QUOTE = r'(\\\\)|\\"|\\u0022'


def parse_json_object(text: Column, struct_type: str) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON object.

    A field with the wrong type becomes null without affecting the others. ``from_json`` ignores
    trailing content, so the text is wrapped in an outer object whose final sentinel field is only
    reached if the whole text is well formed. It is wrapped once as a member and once in an array,
    since only a single value is valid in both positions. The second pass extracts no payload
    fields, because Spark tolerates syntax errors while extracting them.
    """
    as_member = concat(lit('{"inner":'), text, lit(',"complete":true}'))
    as_array = concat(lit('{"inner":['), text, lit('],"complete":true}'))
    is_well_formed = from_json(as_array, "complete boolean", _STRICT_JSON_OPTIONS)[
        "complete"
    ]
    return bind(
        from_json(
            as_member,
            f"struct<inner:{struct_type},complete:boolean>",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: when(parsed["complete"] & is_well_formed, parsed["inner"]),
    )


def read_envelope(value: Column, element_type: str) -> Column:
    """Parse a message value into ``(profile, timestamp)``, or null if not a UTF-8 JSON object."""
    text = try_validate_utf8(value.cast("string"))
    if "double" in element_type:
        text = _replace_quoted_numbers(text, "null")

    # A single non-object element makes Spark return null for the whole array. Only these rare
    # messages fall back to per-element parsing. The fallback unquotes string elements, so escaped
    # quotes are replaced first to keep a string from being parsed as an object.
    sanitized = regexp_replace(text, _ESCAPED_QUOTE, "$1_")
    fallback = transform(
        from_json(sanitized, "profile array<string>", _STRICT_JSON_OPTIONS)["profile"],
        lambda element: from_json(element, element_type, _STRICT_JSON_OPTIONS),
    )
    return bind(
        parse_json_object(
            text, f"struct<profile:array<{element_type}>,timestamp:string>"
        ),
        lambda envelope: envelope.withField(
            "profile", coalesce(envelope["profile"], fallback)
        ),
    )


def _replace_quoted_numbers(json_text: Column, replacement: str) -> Column:
    def replace(text: Column) -> Column:
        # Checking for two letters is much faster than the regex and rules out nearly all texts.
        may_match = text.contains("N") | text.contains("I")
        replaced = regexp_replace(text, _QUOTED_NON_FINITE, f":{replacement}")
        return when(may_match, replaced).otherwise(text)

    return bind(json_text, replace)


def profile_json(profile: Column) -> Column:
    """Serialize a profile to JSON, keeping null fields. A null profile becomes ``null``."""
    text = coalesce(to_json(profile, {"ignoreNullFields": "false"}), lit("null"))
    return _replace_quoted_numbers(text, "$1")


def write_envelope(profile_text: Column, polled_at: Column) -> Column:
    """Build the binary message value for a JSON-serialized profile."""
    return concat(
        lit('{"profile":'),
        profile_text,
        lit(',"timestamp":'),
        epoch_seconds(polled_at).cast("string"),
        lit("}"),
    ).cast("binary")


def write_key(device_id: Column) -> Column:
    return device_id.cast("string").cast("binary")


def read_key(key: Column) -> Column:
    """Parse the device id from a message key.

    Returns ``UNKNOWN_DEVICE`` unless the key is a string of decimal digits that fits in a bigint.
    """
    digits = regexp_extract(key.cast("string"), r"\A[0-9]++\z", 0)
    return coalesce(digits.try_cast("bigint"), lit(UNKNOWN_DEVICE))
