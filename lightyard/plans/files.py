"""Parse uploaded CSV plans, resolving column positions from each file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from lightyard.feeds import FIBER_SWITCH
from lightyard.functions.arrays import bind, evaluate_once
from lightyard.functions.delimited import split_csv_fields, split_csv_records
from lightyard.functions.markup import has_both_ports, render_pair, render_payload
from lightyard.functions.numbers import integer_text
from lightyard.operators.devices import parse_configs
from lightyard.operators.lookups import lookup_device

# CSV header names of the ingress and egress port columns.
INGRESS_HEADER = "source_port"
EGRESS_HEADER = "destination_port"


def parse_files(plan_files: DataFrame) -> DataFrame:
    """Parse ``csv_text`` into ``records``. A header missing a port column goes in ``bad_header``."""
    lines = col("lines")
    ingress_index = col("ingress_at")
    egress_index = col("egress_at")
    header = get(lines, 0)

    def find_column_index(name: str) -> Column:
        return array_max(
            transform(split_csv_fields(header), lambda f, i: when(f == name, i))
        )

    def parse_record(text: Column, index: Column) -> Column:
        return bind(
            split_csv_fields(text),
            lambda fields: struct(
                (index + 1).cast("bigint").alias("record_no"),
                integer_text(get(fields, ingress_index)).alias("port_in"),
                integer_text(get(fields, egress_index)).alias("port_out"),
                text.alias("record_text"),
            ),
        )

    has_valid_header = ingress_index.isNotNull() & egress_index.isNotNull()
    data_lines = F.filter(lines, lambda _, index: has_valid_header & (index > 0))
    return (
        plan_files.withColumn(
            "lines", evaluate_once(split_csv_records(col("csv_text")))
        )
        .withColumn("ingress_at", evaluate_once(find_column_index(INGRESS_HEADER)))
        .withColumn("egress_at", evaluate_once(find_column_index(EGRESS_HEADER)))
        .select(
            "plan_id",
            "device_id",
            "submitted_at",
            when(~has_valid_header, header).alias("bad_header"),
            evaluate_once(transform(data_lines, parse_record)).alias("records"),
        )
    )


def plan_records(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per record, with ``is_valid`` true when both ports are integers."""
    return parsed_df.select(
        "plan_id", "device_id", "submitted_at", inline("records")
    ).withColumn("is_valid", col("port_in").isNotNull() & col("port_out").isNotNull())


def as_plan(parsed_df: DataFrame) -> DataFrame:
    """Combine the valid records of all files into one plan, with ``seq`` in submission order."""
    seq = struct("submitted_at", "plan_id", "record_no").alias("seq")
    return (
        plan_records(parsed_df)
        .filter("is_valid")
        .select(seq, "device_id", "port_in", "port_out")
    )


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return invalid records and invalid headers. Headers are reported as record 0."""
    bad_records_df = (
        plan_records(parsed_df)
        .filter("NOT is_valid")
        .select(
            "plan_id",
            "device_id",
            "record_no",
            "record_text",
            lit("bad_port").alias("reason"),
        )
    )
    bad_headers_df = parsed_df.filter(col("bad_header").isNotNull()).select(
        "plan_id", "device_id", lit(0), "bad_header", lit("bad_header")
    )
    return bad_records_df.union(bad_headers_df)


def patch_requests(parsed_df: DataFrame, devices: DataFrame) -> DataFrame:
    """Build one PATCH request per file. Only requests with outcome ``ready`` can be sent."""
    # Plans always use the fiber switch endpoint, regardless of the device kind in the inventory.
    endpoints_df = parse_configs(
        devices.withColumn("kind", lit(FIBER_SWITCH.kind))
    ).select("device_id", col("poll_url").alias("url"))
    n_pairs = size("pairs").cast("bigint")
    xml_pairs = transform(
        "pairs", lambda pair: render_pair(pair["port_in"], pair["port_out"])
    )
    outcome = (
        when(col("bad_header").isNotNull(), "bad_header")
        .when(n_pairs == 0, "empty")
        .when(col("url").isNull(), "no_endpoint")
        .otherwise("ready")
    )
    return (
        parsed_df.withColumn("pairs", F.filter("records", has_both_ports))
        .withColumn("n_rejected", size("records") - n_pairs)
        .transform(lookup_device, endpoints_df, "left", spread_by="plan_id")
        .select(
            "plan_id",
            "device_id",
            outcome.alias("outcome"),
            n_pairs.alias("n_pairs"),
            "n_rejected",
            "url",
            when(n_pairs > 0, render_payload(xml_pairs)).alias("payload"),
        )
    )
