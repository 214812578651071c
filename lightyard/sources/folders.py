"""Read directories of raw files into the schemas of the corresponding tables.

All files under a path are read recursively, regardless of name. To read a subset, pass a glob such
as ``logs/*/*.log``. IDs are extracted from each file's path using the first capture group of a
regular expression. Plans and logs whose path does not match get ID 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    unix_micros,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from lightyard.feeds import FIBER_SWITCH, WAVE_SHAPER
from lightyard.functions.times import from_epoch_micros
from lightyard.operators.series import Series, with_running_aggregates
from lightyard.schemas import UNKNOWN_DEVICE

NUMBER_IN_FILE_NAME = r"([0-9]+)\.[^/.]*$"
NUMBER_IN_FOLDER_NAME = r"([0-9]+)/[^/]*$"


def read_config_folder(
    spark: SparkSession,
    path: str,
    device_pattern: str = NUMBER_IN_FILE_NAME,
    device_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Read JSON configs such as ``ofs-17.json`` or ``wss/18.json`` as ``device_id, kind, config``.

    If the path has no device kind, a config containing the fiber switch address key is classified
    as a fiber switch. ``device_ids`` maps path suffixes to IDs and takes precedence over
    ``device_pattern``. Raises ``ValueError`` if a file has a missing or duplicate ID.
    """
    kind_pattern = f"{FIBER_SWITCH.kind}|{WAVE_SHAPER.kind}"
    kind_from_path = regexp_extract(
        "_metadata.file_path", rf"(?i).*/({kind_pattern})/?[^/]*$", 1
    )
    kind = (
        when(kind_from_path != "", lower(kind_from_path))
        .when(col("value").contains('"API_URL"'), FIBER_SWITCH.kind)
        .otherwise(WAVE_SHAPER.kind)
    )
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    id_overrides = (
        when(file_path.endswith(f"/{suffix}"), device_id)
        for suffix, device_id in (device_ids or {}).items()
    )
    configs = _read_text(spark, path, whole=True).select(
        coalesce(*id_overrides, _id_in_path(device_pattern)).alias("device_id"),
        kind.alias("kind"),
        col("value").alias("config"),
        file_path.alias("file"),
    )
    counts = configs.groupBy("device_id").agg(
        count("*").alias("n"), F.max("file").alias("file")
    )
    if invalid := counts.filter(
        (col("n") > 1) | (col("device_id") == UNKNOWN_DEVICE)
    ).first():
        raise ValueError(
            f"{invalid.file} has no device id of its own. Give a pattern or a mapping."
        )
    return configs.drop("file")


def read_plan_folder(
    spark: SparkSession, path: str, device_pattern: str = NUMBER_IN_FOLDER_NAME
) -> DataFrame:
    """Read CSV plans such as ``switch-17/monday.csv`` into the ``plan_files`` schema.

    The file's modification time is the submission time, and each modification is a new plan.
    """
    return _read_text(spark, path, whole=True).select(
        xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "plan_id"
        ),
        _id_in_path(device_pattern).alias("device_id"),
        from_epoch_micros(unix_micros("_metadata.file_modification_time")).alias(
            "submitted_at"
        ),
        col("value").alias("csv_text"),
    )


def read_log_folder(
    spark: SparkSession, path: str, controller_pattern: str = NUMBER_IN_FOLDER_NAME
) -> DataFrame:
    """Log files such as ``controller-3/agent.log`` in the shape of ``controller_logs``.

    A long file is read in many splits. Lines are numbered within each, on top of the number of
    lines in the splits before it.
    """
    lines = _read_text(spark, path, whole=False).select(
        col("_metadata.file_path").alias("log_file"),
        _id_in_path(controller_pattern).alias("controller_id"),
        col("value").alias("line_text"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
    )
    file_series = Series(["log_file"], ["split_start", "place"], col("split_start"))
    return with_running_aggregates(
        lines, file_series, {"n_before": (F.sum, lit(1))}
    ).select(
        "log_file",
        (zeroifnull("n_before") + 1).alias("line_no"),
        "controller_id",
        "line_text",
    )


def _read_text(spark: SparkSession, path: str, whole: bool) -> DataFrame:
    return spark.read.text(path, wholetext=whole, recursiveFileLookup=True)


def _id_in_path(pattern: str) -> Column:
    parsed_id = regexp_extract("_metadata.file_path", pattern, 1).try_cast("bigint")
    return coalesce(parsed_id, lit(UNKNOWN_DEVICE))
