"""Incremental, idempotent log ingestion that handles appended, rotated and replaced files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    lit,
    max_by,
    min_by,
    regexp_replace,
    when,
    xxhash64,
)

from lightyard.operators import logs
from lightyard.operators.lookups import least_per_key, lookup
from lightyard.schemas import TABLES
from lightyard.session import Scratch
from lightyard.sinks.tables import BatchTable

_RECORD_SCHEMA = """log_file string, line_no bigint, controller_id bigint, logged_at timestamp_ntz,
    log_level string, message string, poll_phase string, operation_name string,
    device_name string"""
# Per-file checkpoint: the file's name in the table, its latest path, the last line number loaded,
# and hashes of the first line, the last line and all lines combined.
_CHECKPOINT_SCHEMA = """name string, log_file string, first_hash bigint, last_line_no bigint,
    last_hash bigint, digest bigint"""


class LogStore:
    """Stores parsed ``records``, a ``quarantine`` for all other lines, and per-file checkpoints.

    Each load parses its lines once and commits them atomically with the updated checkpoints. The
    staged lines are then moved to the two tables. If interrupted, the next load completes the move.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.records = BatchTable(spark, f"{base_dir}/log_records", _RECORD_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{base_dir}/quarantine/log_lines", TABLES["controller_logs"]
        )
        self._loads = BatchTable(spark, f"{base_dir}/log_marks", _CHECKPOINT_SCHEMA)
        self._deliver()

    def load_table(self, lines: DataFrame) -> None:
        """Load lines whose ``(log_file, line_no)`` key is not already stored.

        Stored lines are only checked for files with changes other than appends.
        """
        with Scratch(self.spark) as scratch:
            files = _summarize_files(lines).withColumn("name", col("log_file"))
            checkpoints = self._marks()
            if self._loads.next_batch():
                append_only = scratch.pin(_matching_checkpoints(lines, checkpoints))
                changed = files.join(checkpoints, "name", "semi").join(
                    append_only, "name", "anti"
                )
                changed, n_changed = scratch.pin_and_count(changed)
                lines = lookup(
                    lines, append_only, ["log_file"], "left", spread_by="line_no"
                )
                lines = lines.filter("last_line_no IS NULL OR line_no > last_line_no")
                for table in (self.records, self.quarantine) if n_changed else ():
                    existing = table.read().join(changed, "log_file", "semi")
                    lines = lines.join(existing, list(logs.LINE_KEY), "anti")
            self._commit(lines.withColumn("is_amended", lit(False)), files, checkpoints)

    def load_files(self, lines: DataFrame) -> None:
        """Load new lines, identifying files by content rather than by path.

        A file that starts with everything loaded from a file in the same directory is treated as
        its continuation and keeps the original name. Any other file is new and gets a ``#N`` suffix
        on a name collision. If a partially written line was loaded, its full text is quarantined.
        """
        with Scratch(self.spark) as scratch:
            lines, checkpoints = scratch.pin(lines), self._marks()
            files = scratch.pin(_summarize_files(lines))
            parent_dir = regexp_replace("log_file", "[^/]*$", "").alias("folder")
            candidates = files.select("log_file", "first_hash", parent_dir).join(
                checkpoints.select("*", parent_dir).withColumnRenamed(
                    "log_file", "last_path"
                ),
                ["folder", "first_hash"],
            )
            matches = _matching_checkpoints(lines, candidates)
            order_by = [
                col("log_file") != col("last_path"),
                -col("last_line_no"),
                "log_file",
                "name",
            ]
            matches = least_per_key(
                least_per_key(matches, ["log_file"], *order_by), ["name"], *order_by
            )
            fallback_names = checkpoints.select(
                col("name").alias("log_file"),
                concat("name", lit(f"#{self._loads.next_batch()}")).alias("new_name"),
            )
            resolved_names = scratch.pin(
                files.select("log_file")
                .join(matches, "log_file", "left")
                .join(fallback_names, "log_file", "left")
                .withColumn("name", coalesce("name", "new_name", "log_file"))
            )
            is_amended = (col("line_no") == col("last_line_no")) & (
                _line_hash() != col("last_hash")
            )
            new_lines = (
                lookup(
                    lines, resolved_names, ["log_file"], "inner", spread_by="line_no"
                )
                .withColumns(
                    {"log_file": col("name"), "is_amended": is_amended.eqNullSafe(True)}
                )
                .filter("last_line_no IS NULL OR line_no > last_line_no OR is_amended")
            )
            self._commit(
                new_lines,
                files.join(resolved_names.select("log_file", "name"), "log_file"),
                checkpoints,
            )

    def _marks(self) -> DataFrame:
        last_batch_id = self._loads.last_batch()
        return self._loads.read_batches(
            [] if last_batch_id is None else [last_batch_id]
        ).drop("batch")

    def _commit(
        self, lines: DataFrame, files: DataFrame, checkpoints: DataFrame
    ) -> None:
        lines = lines.select(*self.quarantine.schema.names, "is_amended")
        is_record = col("logged_at").isNotNull() & ~col("is_amended")
        parsed = logs.with_poll_fields(logs.parse_lines(lines)).withColumns(
            {"is_record": is_record, "line_text": when(~is_record, col("line_text"))}
        )
        checkpoints = checkpoints.join(files, "name", "anti").unionByName(files)
        with self._loads.batch_folder(self._loads.next_batch()).drafted() as staging:
            checkpoints.write.parquet(staging.path)
            parsed.drop("is_amended").write.partitionBy("is_record").parquet(
                f"{staging.path}/_lines"
            )
        self._deliver()

    def _deliver(self) -> None:
        if (last_batch_id := self._loads.last_batch()) is not None:
            for table, is_record in (
                (self.records, "true"),
                (self.quarantine, "false"),
            ):
                staged_dir = (
                    self._loads.batch_folder(last_batch_id)
                    / f"_lines/is_record={is_record}"
                )
                if staged_dir.exists():
                    staged_dir.move_to(table.batch_folder(last_batch_id))


def _line_hash() -> Column:
    return xxhash64("line_no", "line_text")


def _summarize_files(lines: DataFrame) -> DataFrame:
    return lines.groupBy("log_file").agg(
        min_by(_line_hash(), "line_no").alias("first_hash"),
        F.max("line_no").alias("last_line_no"),
        max_by(_line_hash(), "line_no").alias("last_hash"),
        bit_xor(_line_hash()).alias("digest"),
    )


def _matching_checkpoints(lines: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return checkpoints whose ``log_file`` still has all loaded lines; the last one may differ."""
    line_hash = when(col("line_no") < col("last_line_no"), _line_hash()).otherwise(
        col("last_hash")
    )
    return (
        lookup(lines, checkpoints, ["log_file"], "inner", spread_by="line_no")
        .filter("line_no <= last_line_no")
        .groupBy(*checkpoints.columns)
        .agg(bit_xor(line_hash).alias("found"))
        .filter("found = digest")
        .drop("found")
    )
