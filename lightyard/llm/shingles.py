"""Word shingling and lossless initial blocking of a corpus into regions of similar shingle sets.

A shingle's owner is the lowest id that contains it. Given two similar sets and the highest owner
among their shared shingles, most shingles in each set must have an owner at or below that one. A
set is therefore assigned to the region (candidate block) of every owner that meets this condition.
Most sets are assigned to none.

Owners are only computed for sets that pass a prefix filter. A set cannot match another if too many
of its shingles are unique to it, and for most sets the low-hash shingles are enough to prove that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64, zeroifnull

from lightyard.llm import exchange
from lightyard.llm.batches import apply_text_udf
from lightyard.llm.text import mix64, find_runs, split_words, window_hashes
from lightyard.operators.lookups import lookup
from lightyard.session import Scratch

_OWNERSHIP_DTYPE = np.dtype([("key", "u8"), ("id", "i8"), ("owner", "i8")])
_OCCURRENCE_DTYPE = np.dtype([("key", "u8"), ("holder", "i8")])
# Percentage points by which the low-hash prefix exceeds the share of unique shingles a match allows.
_LOW_MARGIN = 10
# Sentinel. As a key, it marks a shingle already known to be shared; as a holder, multiple sets.
_MULTIPLE_HOLDERS = 0


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    words = split_words([text.lower() for text in texts])
    word_hashes = words.hashes()
    bounds = words.bounds.tolist()
    shingle_hashes = window_hashes(word_hashes, width)
    sets = []
    for start, stop in zip(bounds, bounds[1:]):
        if stop - start < width:
            sets.append(
                mix64(window_hashes(word_hashes[start:stop], max(stop - start, 1)))
            )
        else:
            shingles = np.sort(shingle_hashes[start : stop - width + 1])
            is_duplicate = shingles[1:] == shingles[:-1]
            sets.append(
                shingles[np.append(True, ~is_duplicate)]
                if is_duplicate.any()
                else shingles
            )
    return sets


def low_shingles(width: int, percent: int) -> Column:
    """Compute ``n_shingles``, the packed low-hash prefix ``low`` and its size ``n_low`` per ``text``."""
    hash_threshold = np.uint64(
        (2**64 - 1) * min(100 - percent + _LOW_MARGIN, 100) // 100
    )

    def extract_prefixes(chunk: list[bytes]) -> list[list]:
        sets = shingle_sets(chunk, width)
        prefixes = [
            shingles[: shingles.searchsorted(hash_threshold)] for shingles in sets
        ]
        return [
            list(map(len, sets)),
            list(map(len, prefixes)),
            [prefix.tobytes() for prefix in prefixes],
        ]

    return apply_text_udf(
        extract_prefixes, "n_shingles bigint, n_low bigint, low binary"
    )


def screen(texts: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Add a ``may_link`` flag to distinct texts. It is false only if a text cannot match any other.

    ``rows`` must contain the fields of :func:`low_shingles` at least once per ``digest``. ``texts``
    must contain them exactly once, and may omit ``low``.
    """
    holder = xxhash64("digest").bitwiseOR(1).alias("holder")
    n_buckets = exchange.bucket_count(
        rows.sparkSession, rows.agg(F.sum("n_low")).first()[0] or 0
    )
    shared_counts = _count_shared_shingles(
        rows.select(holder, col("low").alias("text")), n_buckets
    )
    max_overlap = col("n_shingles") - col("n_low") + zeroifnull("shared")
    return (
        texts.select("*", holder)
        .join(
            shared_counts.groupBy("holder").agg(F.sum("shared").alias("shared")),
            "holder",
            "left",
        )
        .withColumn(
            "may_link",
            (max_overlap > 0) & (100 * max_overlap >= percent * col("n_shingles")),
        )
        .drop("holder", "shared")
    )


def _count_shared_shingles(prefixes: DataFrame, n_buckets: int) -> DataFrame:
    """Return partial counts whose sum is an upper bound on the shared shingles of each ``holder``.

    Each chunk emits one representative record per shingle key, so frequent shingles cause no skew.
    """

    def extract_occurrences(batch: pa.RecordBatch, chunk: list[bytes]) -> np.ndarray:
        holders, first_indices = np.unique(
            batch["holder"].to_numpy(), return_index=True
        )
        sets = [np.frombuffer(chunk[i], np.uint64) for i in first_indices]
        records = np.empty(sum(sizes := list(map(len, sets))), _OCCURRENCE_DTYPE)
        records["key"], records["holder"] = np.concatenate(sets), holders.repeat(sizes)
        return records

    def partition_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in exchange.extract_record_batches(batches, extract_occurrences):
            records, starts, is_shared = _find_shared(records)
            representatives = records.take(starts)
            known_shared = records.compress(is_shared)
            representatives["holder"][is_shared[starts]], known_shared["key"] = (
                _MULTIPLE_HOLDERS,
                _MULTIPLE_HOLDERS,
            )
            partition_keys = np.append(
                representatives["key"], known_shared["holder"].astype(np.uint64)
            )
            yield exchange.pack_into_buckets(
                np.append(representatives, known_shared), partition_keys, n_buckets
            )

    def count_shared(records: np.ndarray) -> pa.RecordBatch:
        records, _, is_shared = _find_shared(records)
        counts = np.unique(records["holder"][is_shared], return_counts=True)
        return pa.record_batch(list(counts), ["holder", "shared"])

    packed = prefixes.mapInArrow(partition_occurrences, exchange.PACKED_SCHEMA)
    return exchange.apply_per_bucket(
        packed, _OCCURRENCE_DTYPE, count_shared, "holder bigint, shared bigint"
    )


def _find_shared(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the occurrences sorted by key, each key's start index and a mask of shared occurrences."""
    records = records.take(np.argsort(records["key"]))
    keys, holders = records["key"], records["holder"]
    starts, counts = find_runs(keys)
    has_multiple_holders = np.logical_or.reduceat(
        holders != holders[starts].repeat(counts), starts
    )
    return (
        records,
        starts,
        has_multiple_holders.repeat(counts) | (keys == _MULTIPLE_HOLDERS),
    )


def first_regions(
    scratch: Scratch, texts: DataFrame, width: int, percent: int, shingles_per_pass: int
) -> DataFrame:
    """Return ``(region, id, size, centrality)`` such that any two matching texts share a region.

    ``texts`` must have a unique ``id``, plus ``text``, ``size`` and ``n_shingles``. A member's
    ``reach`` is an upper bound on its overlap with the matches this region is responsible for, and
    ``centrality`` is ``reach / n_shingles``. Shingles are shuffled in passes of up to roughly
    ``shingles_per_pass``.
    """
    total_shingles = texts.agg(F.sum("n_shingles")).first()[0] or 0
    n_passes = total_shingles // shingles_per_pass + 1
    n_buckets = exchange.bucket_count(texts.sparkSession, total_shingles / n_passes)
    partials = [
        scratch.pin(_count_overlap_by_owner(texts, width, i, n_passes, n_buckets))
        for i in range(n_passes)
    ]
    text_sizes = texts.select("id", "size", "n_shingles")
    overlaps = scratch.pin(
        reduce(DataFrame.union, partials)
        .repartition("id")
        .groupBy("id", "region")
        .agg(F.sum("shared").alias("shared"))
        .withColumn(
            "reach", F.sum("shared").over(Window.partitionBy("id").orderBy("region"))
        )
        .join(text_sizes, "id")
    )
    scratch.release(*partials)

    meets_threshold = 100 * col("reach") >= percent * col("n_shingles")
    non_owners = overlaps.filter(meets_threshold)
    owners = (
        non_owners.groupBy(col("region").alias("id"))
        .agg(F.max("shared").alias("lent"))
        .join(overlaps.groupBy("id").agg(F.max("reach").alias("reach")), "id", "left")
        .join(text_sizes, "id")
        .withColumns({"region": col("id"), "reach": expr("lent + coalesce(reach, 0)")})
        .filter(meets_threshold)
    )
    members = scratch.pin(non_owners.drop("shared").unionByName(owners.drop("lent")))
    min_set_sizes = members.groupBy("region").agg(F.min("n_shingles").alias("smallest"))
    return (
        lookup(members, min_set_sizes, ["region"], "inner", spread_by="id")
        .filter(
            (100 + percent) * col("reach") >= percent * expr("n_shingles + smallest")
        )
        .selectExpr("region", "id", "size", "reach / n_shingles AS centrality")
    )


def _count_overlap_by_owner(
    texts: DataFrame, width: int, pass_index: int, n_passes: int, n_buckets: int
) -> DataFrame:
    """Return partial counts of each text's shingles by owner, for owners with a lower id.

    Within a chunk, only a shingle's local owner (its lowest id) is partitioned by shingle to look up
    the global owner. The other records are partitioned by local owner, as is the lookup result, so
    frequent shingles cause no skew.
    """

    def extract_occurrences(batch: pa.RecordBatch, chunk: list[bytes]) -> np.ndarray:
        sets = shingle_sets(chunk, width)
        keys = np.concatenate(sets)
        ids = batch["id"].to_numpy().repeat(list(map(len, sets)))
        selected = np.flatnonzero(keys % n_passes == pass_index)
        records = np.empty(len(selected), _OWNERSHIP_DTYPE)
        records["key"], records["id"], records["owner"] = (
            keys[selected],
            ids[selected],
            ids[selected],
        )
        return records

    def assign_local_owners(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in exchange.extract_record_batches(batches, extract_occurrences):
            records, records["owner"] = _lowest_owners(records)
            is_local_owner = records["id"] == records["owner"]
            partition_keys = np.where(
                is_local_owner, records["key"], records["owner"].astype(np.uint64)
            )
            yield exchange.pack_into_buckets(records, partition_keys, n_buckets)

    def resolve_global_owners(records: np.ndarray) -> pa.RecordBatch:
        records, owners = _lowest_owners(records)
        non_owner_indices = np.flatnonzero(records["id"] > owners)
        records, local_owners = (
            records.take(non_owner_indices),
            records["owner"][non_owner_indices],
        )
        records["owner"] = owners[non_owner_indices]
        return exchange.pack_into_buckets(records, local_owners, n_buckets)

    def count_overlap(records: np.ndarray) -> pa.RecordBatch:
        records, owners = _lowest_owners(records)
        order = np.lexsort((owners, records["id"]))
        ids, owners = records["id"][order], owners[order]
        starts, shared_counts = find_runs(ids, owners)
        return pa.record_batch(
            [ids[starts], owners[starts], shared_counts], ["id", "region", "shared"]
        )

    packed = texts.select("id", "text").mapInArrow(
        assign_local_owners, exchange.PACKED_SCHEMA
    )
    resolved = exchange.apply_per_bucket(
        packed, _OWNERSHIP_DTYPE, resolve_global_owners
    )
    return exchange.apply_per_bucket(
        resolved,
        _OWNERSHIP_DTYPE,
        count_overlap,
        "id bigint, region bigint, shared bigint",
    )


def _lowest_owners(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    records = records.take(np.argsort(records["key"]))
    starts, counts = find_runs(records["key"])
    return records, np.minimum.reduceat(records["owner"], starts).repeat(counts)
