"""Physical cabling topology: current links, link defects and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from lightyard.functions.numbers import is_finite
from lightyard.operators.graphs import component_labels
from lightyard.operators.lookups import lookup
from lightyard.session import pin


def get_latest_links(fiber_links: DataFrame) -> DataFrame:
    """Return the latest link record for each egress port."""
    latest_cols = (
        max_by(c, "link_id").alias(c) for c in ("to_device", "to_port", "loss_db")
    )
    return fiber_links.groupBy("from_device", "from_port").agg(*latest_cols)


def find_defects(links: DataFrame, devices: DataFrame) -> DataFrame:
    """Validate links and return one row per link and failed check."""
    ingress_key = ["to_device", "to_port"]
    shared_ingresses = links.groupBy(*ingress_key).count().filter("count > 1")
    inventory = devices.select("device_id", "kind", col("port_count").cast("bigint"))
    checks = {
        "unknown_device": "from_kind IS NULL OR to_kind IS NULL",
        "no_such_egress": "from_port <= from_size OR from_port > 2 * from_size",
        "no_such_inlet": "to_port < 1 OR to_port > to_size",
        "shared_inlet": "count > 1",
        "same_device": "from_device = to_device",
    }
    defects = [when(expr(check), name) for name, check in checks.items()]
    unmeasured = when(~is_finite(col("loss_db")) | (col("loss_db") < 0), "unmeasured")
    egress = struct("from_device", "from_port")
    for side in ("from", "to"):
        endpoint_devices = inventory.toDF(
            f"{side}_device", f"{side}_kind", f"{side}_size"
        )
        links = lookup(
            links, endpoint_devices, [f"{side}_device"], "left", spread_by=egress
        )
    return (
        lookup(links, shared_ingresses, ingress_key, "left", spread_by=egress)
        .withColumn("defect", explode(array_compact(array(*defects, unmeasured))))
        .select("from_device", "from_port", *ingress_key, "defect")
    )


def find_connected_components(links: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each device's connected component, identified by its lowest device id."""
    endpoints = links.selectExpr(
        "stack(2, from_device, 1, to_device, 0) AS (device_id, n_links)"
    )
    labels = component_labels(links.select("from_device", "to_device")).toDF(
        "device_id", "label"
    )
    members = pin(
        endpoints.union(devices.select("device_id", lit(0)))
        .groupBy("device_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(labels, "device_id", "left")
        .withColumn("label", coalesce("label", "device_id"))
    )
    component_stats = members.groupBy("label").agg(
        F.min("device_id").alias("island_id"),
        count("*").alias("n_devices"),
        F.sum("n_links").alias("n_links"),
    )
    labeled = members.select("device_id", "label")
    return lookup(
        labeled, component_stats, ["label"], "left", spread_by="device_id"
    ).drop("label")
