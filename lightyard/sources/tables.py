"""Resolve and read fleet tables by name.

A data directory holds each table either as delivered source data (the file or directory
``NAME.parquet``) or as job output (the directory ``NAME``). ``data_dir`` can be a comma-separated
search path, in which case the first match is used. For example, ``"/data/history,/data/fleet"``
reads history from the consumer's output and all other tables from the fleet directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lightyard.schemas import TABLES
from lightyard.storage import Folder

MAX_BATCH_BYTES = 64 * 2**30


def table_folder(
    spark: SparkSession, data_dir: str, name: str, delivered: bool = False
) -> Folder:
    """Resolve a table's location, preferring job output to source data unless ``delivered``."""
    extensions = (".parquet", "") if delivered else ("", ".parquet")
    candidates = [
        Folder(spark, f"{root}/{name}{ext}")
        for root in data_dir.split(",")
        for ext in extensions
    ]
    existing = [folder for folder in candidates if folder.exists()]
    if not existing:
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    non_empty = (
        folder
        for folder in existing[:-1]
        if any(n[0] not in "_." for n in folder.names())
    )
    location = next(non_empty, existing[-1])
    versions = (
        [] if location.path.endswith(".parquet") else location.numbered("version=")
    )
    return location / f"version={versions[-1]}" if versions else location


def read_table(
    spark: SparkSession, data_dir: str, name: str, delivered: bool = False
) -> DataFrame:
    """Read a table with its declared schema, using the latest version if it is versioned."""
    schema = StructType.fromDDL(TABLES[name])
    path = table_folder(spark, data_dir, name, delivered).path
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in place. Row order is not guaranteed."""
    location = table_folder(spark, data_dir, name)
    # The file source accepts a directory or a glob, but not a plain file path.
    parent, _, basename = location.path.rpartition("/")
    path = f"{parent}/{{{basename}}}" if location.is_file() else location.path
    return stream_folder(spark, path, TABLES[name])


def stream_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and new Parquet files from a directory in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(path)
