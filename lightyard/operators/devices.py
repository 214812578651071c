"""Device config parsing and request URL resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, replace, when

from lightyard.feeds import FIBER_SWITCH, WAVE_SHAPER
from lightyard.functions.arrays import evaluate_once
from lightyard.functions.envelopes import parse_json_object
from lightyard.operators.lookups import lookup_device

# Only these config keys are read. User names, passwords and other headers are never parsed.
_CONFIG_TYPE = """struct<device:string, namespace:struct<ns:string>, API_URL:string,
    HEADERS:struct<Accept:string, `Content-Type`:string>, ip:string, url:string>"""
# URL components: the IP placeholder in a wave shaper's URL, and the path prefix for a single pair.
_ADDRESS_PLACEHOLDER = "{{ip}}"
_PAIR_PATH = "/pair="


def parse_configs(devices: DataFrame) -> DataFrame:
    """Parse each device's name, XML namespace, content type and poll URL, and add a ``verdict``."""
    config, kind = col("parsed"), col("kind")
    poll_url = when(kind == FIBER_SWITCH.kind, config["API_URL"]).when(
        kind == WAVE_SHAPER.kind,
        replace(config["url"], lit(_ADDRESS_PLACEHOLDER), config["ip"]),
    )
    verdict = (
        when(config.isNull(), "unreadable")
        .when(poll_url.isNull(), "no_url")
        .when(config["device"].isNull(), "no_name")
        .otherwise("ok")
    )
    return devices.withColumn(
        "parsed", evaluate_once(parse_json_object(col("config"), _CONFIG_TYPE))
    ).select(
        "device_id",
        "kind",
        config["device"].alias("device_name"),
        config["namespace"]["ns"].alias("xml_namespace"),
        config["HEADERS"]["Content-Type"].alias("content_type"),
        poll_url.alias("poll_url"),
        verdict.alias("verdict"),
    )


def _request_url(base_url_col: str) -> Column:
    pair_suffix = when(
        col("http_method") == "DELETE",
        concat(lit(_PAIR_PATH), col("pair_id").cast("string")),
    )
    return concat(base_url_col, coalesce(pair_suffix, lit(""))).alias("url")


def resolve_endpoints(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``url`` to requests with columns ``request_id, device_id, http_method, pair_id``."""
    poll_urls = parse_configs(devices).select("device_id", "poll_url")
    return lookup_device(requests, poll_urls, "left", spread_by="request_id").select(
        *requests.columns, _request_url("poll_url")
    )


def with_request_fields(
    commands: DataFrame, switches: DataFrame, spread_by: str
) -> DataFrame:
    """Add the ``url``, ``accept_header`` and ``content_type`` needed to send each command."""
    parsed = evaluate_once(parse_json_object(col("config"), _CONFIG_TYPE))
    configs = switches.withColumn("parsed", parsed).select(
        "device_id",
        "parsed.API_URL",
        col("parsed.HEADERS.Accept").alias("accept_header"),
        col("parsed.HEADERS")["Content-Type"].alias("content_type"),
    )
    return lookup_device(commands, configs, "left", spread_by=spread_by).select(
        *commands.columns, _request_url("API_URL"), "accept_header", "content_type"
    )


def sent_requests(commands: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the deduplicated union of sent command and poll requests."""
    command_requests = commands.select(
        lit("command").alias("request_kind"),
        col("command_id").alias("request_id"),
        "device_id",
        "http_method",
        "pair_id",
    )
    poll_requests = responses.select(
        lit("poll").alias("request_kind"),
        col("response_id").alias("request_id"),
        "device_id",
        lit("GET").alias("http_method"),
    )
    return command_requests.distinct().unionByName(
        poll_requests.distinct(), allowMissingColumns=True
    )
