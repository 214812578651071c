"""Shuffle billions of small hash records and find those with duplicate keys.

A corpus has about one record per word, so records are packed for the shuffle: one row holds all
records that a chunk of text sends to one bucket. Duplicates within a chunk are resolved map-side
and only one representative is partitioned by key, so a hot key, such as one found in a third of
all documents, does not skew its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lightyard.llm.batches import arrow_schema, iter_text_chunks
from lightyard.llm.text import mix64, find_runs

PACKED_SCHEMA = "bucket int, records binary"
RECORDS_PER_BUCKET = 2**19

# Leading fields of every record used by `find_duplicate_records`: its key, whether it is a known
# duplicate, and its source row.
HEADER_FIELDS = [
    ("key", "u8"),
    ("check", "u4"),
    ("hit", "?"),
    ("id", "i8"),
    ("variant", "i4"),
]

RecordExtractor = Callable[[pa.RecordBatch, list[bytes]], np.ndarray]
DuplicateRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def bucket_count(
    spark: SparkSession, total: float, per_bucket: int = RECORDS_PER_BUCKET
) -> int:
    """Return a bucket count that gives about ``per_bucket`` items each and keeps all cores busy.

    More buckets would only shrink the packed rows, since each mapper emits one per bucket.
    """
    return max(int(total / per_bucket) + 1, 4 * spark.sparkContext.defaultParallelism)


def extract_record_batches(
    batches: Iterable[pa.RecordBatch],
    extract: RecordExtractor,
    batch_size: int = RECORDS_PER_BUCKET,
) -> Iterator[np.ndarray]:
    """Yield the records extracted from a partition in batches of about ``batch_size``."""
    buffer, count = [], 0
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            buffer.append(extract(batch[rows], texts))
            count += len(buffer[-1])
            if count >= batch_size:
                yield np.concatenate(buffer)
                buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def pack_into_buckets(
    records: np.ndarray, partition_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition records by their 64-bit ``partition_keys`` and pack each bucket into a row."""
    bucket_ids = (mix64(partition_keys.astype(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, records = bucket_ids[order], records.take(order)
    starts, lengths = find_runs(bucket_ids)
    blobs = [
        records[start : start + length].tobytes()
        for start, length in zip(starts, lengths)
    ]
    columns = [pa.array(bucket_ids[starts], pa.int32()), pa.array(blobs, pa.binary())]
    return pa.record_batch(columns, ["bucket", "records"])


def apply_per_bucket(
    packed: DataFrame,
    record_dtype: np.dtype,
    process: Callable[[np.ndarray], pa.RecordBatch],
    output_ddl: str = PACKED_SCHEMA,
) -> DataFrame:
    """Group packed rows by bucket and apply ``process`` to each bucket's unpacked records."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(bucket["records"].to_pylist()), record_dtype)
        return pa.Table.from_batches([process(records)])

    return packed.groupBy("bucket").applyInArrow(process_bucket, output_ddl)


def allocate_records(
    record_dtype: np.dtype, batch: pa.RecordBatch, rows: np.ndarray
) -> np.ndarray:
    """Allocate zeroed records with ``id`` and ``variant`` copied from the given batch ``rows``."""
    records = np.zeros(len(rows), record_dtype)
    for name in ("id", "variant"):
        records[name] = batch[name].to_numpy()[rows]
    return records


def anywhere_else(
    ids: np.ndarray, lowest_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return counts > 1


def in_earlier_row(
    ids: np.ndarray, lowest_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return ids > lowest_ids


def find_duplicate_records(
    texts: DataFrame,
    extract: RecordExtractor,
    record_dtype: np.dtype,
    rule: DuplicateRule,
    expected: float,
) -> DataFrame:
    """Find records whose 96-bit key is a duplicate under ``rule``, or that ``extract`` marked ``hit``.

    ``texts`` has ``id``, ``variant`` and a binary ``text``, and yields about ``expected`` records.
    The result has one row per ``(id, variant)`` with hits, and an array column for each 32-bit
    field of ``record_dtype`` that follows :data:`HEADER_FIELDS`.
    """
    n_buckets = bucket_count(texts.sparkSession, expected)
    payload_fields = record_dtype.names[len(HEADER_FIELDS) :]
    hit_dtype = np.dtype(
        [(name, record_dtype[name]) for name in ("id", "variant", *payload_fields)]
    )
    output_ddl = ", ".join(
        ["id bigint, variant int", *(f"{name} array<int>" for name in payload_fields)]
    )
    schema = arrow_schema(output_ddl)

    def partition_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in extract_record_batches(batches, extract):
            records, group_starts = _group_and_mark_hits(records, rule)
            partition_keys = np.where(
                records["hit"], _row_partition_keys(records), records["key"]
            )
            partition_keys[group_starts] = records["key"][group_starts]
            yield pack_into_buckets(records, partition_keys, n_buckets)

    def partition_hits_by_row(records: np.ndarray) -> pa.RecordBatch:
        records, _ = _group_and_mark_hits(records, rule)
        hits = records.compress(records["hit"])[list(hit_dtype.names)].astype(hit_dtype)
        return pack_into_buckets(hits, _row_partition_keys(hits), n_buckets)

    def collect_hits_by_row(hits: np.ndarray) -> pa.RecordBatch:
        hits = hits.take(_grouping_order(hits["id"], hits["variant"]))
        starts, _ = find_runs(hits["id"], hits["variant"])
        list_offsets = pa.array(np.append(starts, len(hits)), pa.int32())
        list_columns = [
            pa.ListArray.from_arrays(list_offsets, hits[name].copy())
            for name in payload_fields
        ]
        return pa.record_batch(
            [hits["id"][starts], hits["variant"][starts], *list_columns], schema
        )

    packed_hits = apply_per_bucket(
        texts.mapInArrow(partition_by_key, PACKED_SCHEMA),
        record_dtype,
        partition_hits_by_row,
    )
    return apply_per_bucket(packed_hits, hit_dtype, collect_hits_by_row, output_ddl)


def _group_and_mark_hits(
    records: np.ndarray, rule: DuplicateRule
) -> tuple[np.ndarray, np.ndarray]:
    """Group records by key and flag duplicates. Return the records and each group's start index."""
    records = records.take(_grouping_order(records["key"], records["check"]))
    starts, counts = find_runs(records["key"], records["check"])
    lowest_ids = np.minimum.reduceat(records["id"], starts)
    records["hit"] |= rule(
        records["id"], lowest_ids.repeat(counts), counts.repeat(counts)
    )
    return records, starts


def _row_partition_keys(records: np.ndarray) -> np.ndarray:
    return (records["id"] ^ records["variant"]).view(np.uint64)


def _grouping_order(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Return sort indices that group equal pairs, with a fast path when ``primary`` suffices."""
    order = np.argsort(primary)
    if len(find_runs(primary[order])[0]) == len(
        find_runs(primary[order], secondary[order])[0]
    ):
        return order
    return np.lexsort((secondary, primary))
