"""Exact byte-level substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a shuffle for each merge pass. Instead, the corpus is
partitioned so that identical windows are co-located. A window's seed is its minimizer (the
substring with the lowest hash), and a piece is a run of windows with the same seed. Pieces with a
unique seed contain no duplicates. The rest are hash-partitioned into buckets by seed, and each
bucket is split into shards. Tasks compute one BWT per shard; each bucket's BWTs are then shuffled
together and merged by interleave refinement. Duplicates are read from the longest common prefix
(LCP) intervals of the result.

Hashes are only used to select candidates. Every removal is based on an exact byte match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lightyard.llm import bwt, exchange
from lightyard.llm.batches import (
    SPANS_TYPE,
    annotate,
    arrow_schema,
    iter_chunk_slices,
    row_key,
    text_bytes,
)
from lightyard.llm.text import (
    remove_spans,
    enumerate_within,
    merge_spans,
    mix64,
    offsets,
    find_runs,
    window_hashes,
)
from lightyard.operators.lookups import lookup
from lightyard.session import Scratch, pin

_PIECE_WINDOWS = 512
_SEED_DTYPE = np.dtype(
    [*exchange.HEADER_FIELDS, ("seeds", "i4"), ("starts", "i4"), ("counts", "i4")]
)
_OCCURRENCES_SCHEMA = (
    "id bigint, variant int, starts array<int>, copies bigint, seed int, text binary"
)
_SHARD_SCHEMA = "bucket int, ids array<bigint>, variants array<int>, copies array<bigint>, symbols binary"
_REPEATS_SCHEMA = "id bigint, variant int, start int, stop int"
_RESULT_SCHEMA = f"n_bytes bigint, removed {SPANS_TYPE}, kept_bytes binary"


def remove_repeats(
    docs: DataFrame, length: int = 200, bucket_bytes: int = 2**20, shards: int = 4
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including the first, overlapping ones and those within a single
    document. Matches never span document boundaries. Adds ``n_bytes``, ``removed`` (the maximal
    removed spans, as UTF-8 byte offsets) and ``kept_bytes``, which is binary because a span may end
    inside a character. A null text is treated as empty. Duplicate rows count as separate occurrences.

    Each merge processes about ``bucket_bytes`` of text, split into ``shards`` BWTs. Neither setting
    affects the result.
    """
    texts = docs.select(*row_key(), text_bytes(), lit(1).cast("bigint").alias("copies"))
    with Scratch(docs.sparkSession) as scratch:
        finder = _DuplicateSpanFinder(scratch, length, bucket_bytes, shards)
        duplicate_spans = pin(
            finder.repeats(texts, seed_bytes=min(32, length))
            .groupBy("id", "variant")
            .agg(
                collect_list("start").alias("starts"),
                collect_list("stop").alias("stops"),
            )
        )
    return annotate(
        docs,
        duplicate_spans.hint("merge"),
        lambda spans: _remove_spans(spans["starts"], spans["stops"]),
    )


class _DuplicateSpanFinder:
    def __init__(self, scratch: Scratch, length: int, bucket_bytes: int, shards: int):
        self.scratch, self.length = scratch, length
        self.bucket_bytes = bucket_bytes
        self.shards = shards

    def repeats(self, texts: DataFrame, seed_bytes: int) -> DataFrame:
        """Return possibly overlapping spans covering duplicate windows, counting each text's ``copies``.

        A skewed seed whose distinct pieces exceed the bucket size, such as a widely quoted phrase,
        is split by recursing on those pieces with longer seeds. Recursion stops at the latest when
        the seed length equals the window length.
        """
        occurrences = self._places(texts, seed_bytes)
        piece_key = [xxhash64("text").alias("id"), F.hash("text").alias("variant")]
        pieces = self.scratch.pin(
            occurrences.groupBy("seed", "text")
            .agg(F.sum("copies").alias("copies"))
            .select(*piece_key, "*", F.length("text").alias("size"))
        )
        bytes_per_seed = pieces.groupBy("seed").agg(F.sum("size").alias("size"))
        should_split = (col("size") > self.bucket_bytes) & lit(seed_bytes < self.length)
        skewed_seeds, n_skewed = self.scratch.pin_and_count(
            bytes_per_seed.filter(should_split).select("seed")
        )
        if n_skewed:
            piece_spans = self._merged(pieces.join(skewed_seeds, "seed", "anti")).union(
                self.repeats(
                    pieces.join(skewed_seeds, "seed", "semi"),
                    self._longer_seed(seed_bytes),
                )
            )
        else:
            piece_spans = self._merged(pieces)
        piece_spans = self.scratch.pin(
            piece_spans.groupBy(struct("id", "variant").alias("piece")).agg(
                collect_list(struct("start", "stop")).alias("spans")
            )
        )
        self.scratch.release(pieces)
        occurrences = occurrences.select(
            "id", "variant", "starts", struct(*piece_key).alias("piece")
        )
        return (
            lookup(occurrences, piece_spans, ["piece"], "inner", spread_by="id")
            .select("id", "variant", "starts", inline("spans"))
            .withColumn("at", explode("starts"))
            .selectExpr("id", "variant", "at + start AS start", "at + stop AS stop")
        )

    def _longer_seed(self, seed_bytes: int) -> int:
        return self.length - (self.length - seed_bytes) // 4

    def _places(self, texts: DataFrame, seed_bytes: int) -> DataFrame:
        """Return the pieces with a non-unique seed and their start offsets in each text."""
        total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
        seeds = self.scratch.pin(
            exchange.find_duplicate_records(
                texts.select("id", "variant", "text", "copies"),
                partial(_seed_records, self.length, seed_bytes),
                _SEED_DTYPE,
                exchange.anywhere_else,
                expected=2 * total_bytes / (self.length - seed_bytes + 2),
            )
        )
        extract_pieces = partial(
            _extract_pieces, self.length, arrow_schema(_OCCURRENCES_SCHEMA)
        )
        texts_with_seeds = texts.join(seeds.hint("merge"), ["id", "variant"])
        occurrences = self.scratch.pin(
            texts_with_seeds.mapInArrow(extract_pieces, _OCCURRENCES_SCHEMA)
        )
        self.scratch.release(seeds)
        return occurrences

    def _merged(self, pieces: DataFrame) -> DataFrame:
        """Find duplicate spans in distinct pieces by merging the BWTs of each bucket."""
        total_bytes = pieces.agg(F.sum("size")).first()[0] or 0
        n_buckets = exchange.bucket_count(
            pieces.sparkSession, total_bytes, self.bucket_bytes
        )
        length = self.length
        shard_schema = arrow_schema(_SHARD_SCHEMA)
        repeats_schema = arrow_schema(_REPEATS_SCHEMA)

        def transform_shard(shard: pa.Table) -> pa.Table:
            symbols = bwt.transform(shard["text"].to_pylist())
            list_columns = [
                [shard[name].to_numpy()] for name in ("id", "variant", "copies")
            ]
            return pa.table(
                [shard["bucket"][:1], *list_columns, [symbols.tobytes()]], shard_schema
            )

        def merge_shards(shards: pa.Table) -> pa.Table:
            return pa.table(_find_repeated_spans(shards, length), repeats_schema)

        return (
            pieces.withColumn("bucket", pmod(F.hash("seed"), n_buckets))
            .withColumn("shard", pmod("variant", self.shards))
            .groupBy("bucket", "shard")
            .applyInArrow(transform_shard, _SHARD_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(merge_shards, _REPEATS_SCHEMA)
        )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum, by upper 32 bits, in each window of ``width`` hashes."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _seed_records(
    length: int, seed_bytes: int, batch: pa.RecordBatch, texts: list[bytes]
) -> np.ndarray:
    """Build one record per piece with its seed, start offset and window count."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = mix64(window_hashes(data.astype(np.uint64), seed_bytes))
    seed_positions = _minimizer_positions(hashes, length - seed_bytes + 1)
    seeds = hashes[seed_positions]
    bounds = offsets([len(text) for text in texts])

    starts = np.union1d(find_runs(seeds)[0], bounds[bounds < len(seeds)])
    rows = np.searchsorted(bounds, starts, "right") - 1
    stops = np.minimum(np.append(starts, len(seeds))[1:], bounds[rows + 1] - length + 1)
    run_indices, split_indices = enumerate_within(-((starts - stops) // _PIECE_WINDOWS))
    rows = rows[run_indices]
    starts = starts[run_indices] + split_indices * _PIECE_WINDOWS
    stops = np.minimum(stops[run_indices], starts + _PIECE_WINDOWS)

    records = exchange.allocate_records(_SEED_DTYPE, batch, rows)
    records["key"], records["seeds"] = seeds[starts], seeds[starts].astype(np.int32)
    records["starts"], records["counts"] = starts - bounds[rows], stops - starts
    has_repeated_seed = seed_positions[starts] != seed_positions[stops - 1]
    records["hit"] = has_repeated_seed | (batch["copies"].to_numpy()[rows] > 1)
    return records


def _extract_pieces(
    length: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct piece in each text, with all of its start offsets in that text."""
    for batch in batches:
        for rows in iter_chunk_slices(pc.binary_length(batch["text"]).to_numpy()):
            occurrences = []
            for row in batch[rows].to_pylist():
                starts_by_piece = defaultdict(list)
                for seed, start, count in zip(
                    row["seeds"], row["starts"], row["counts"]
                ):
                    starts_by_piece[
                        seed, row["text"][start : start + count + length - 1]
                    ].append(start)
                occurrences += [
                    (
                        row["id"],
                        row["variant"],
                        starts,
                        row["copies"] * len(starts),
                        *piece,
                    )
                    for piece, starts in starts_by_piece.items()
                ]
            yield pa.record_batch(list(zip(*occurrences)), schema)


def _find_repeated_spans(shards: pa.Table, length: int) -> list[np.ndarray]:
    """Merge a bucket's BWTs and return the id, variant, start and stop of each duplicate span."""
    transforms = [
        np.frombuffer(symbols, np.uint16) for symbols in shards["symbols"].to_pylist()
    ]
    ids, variants, copies = (
        pc.list_flatten(shards[name]).to_numpy()
        for name in ("ids", "variants", "copies")
    )
    merged = bwt.merge(transforms, depth=length)
    suffix_pieces, suffix_lengths, piece_lengths = bwt.locate_suffixes(merged)

    # Suffixes in an LCP interval start with the same window, which is a duplicate if their copy
    # counts sum to more than one.
    intervals = np.cumsum(merged.common_prefixes < length)
    is_duplicate = (np.bincount(intervals, copies[suffix_pieces]) > 1)[intervals] & (
        suffix_lengths >= length
    )
    bounds = offsets(piece_lengths + 1)
    window_starts = np.sort(
        bounds[suffix_pieces[is_duplicate] + 1] - 1 - suffix_lengths[is_duplicate]
    )
    starts, stops = merge_spans(window_starts, window_starts + length)
    span_pieces = np.searchsorted(bounds, starts, "right") - 1
    return [
        ids[span_pieces],
        variants[span_pieces],
        starts - bounds[span_pieces],
        stops - bounds[span_pieces],
    ]


def _remove_spans(starts: Column, stops: Column) -> Column:
    """Remove the given, possibly overlapping, spans from each text and return the result struct."""
    result_type = pa.struct(list(arrow_schema(_RESULT_SCHEMA)))

    def process_batch(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        results = []
        for text, span_starts, span_stops in zip(texts, starts, stops):
            text = text.as_py() or b""
            if span_starts.is_valid:
                span_starts, span_stops = merge_spans(
                    span_starts.values.to_numpy(), span_stops.values.to_numpy()
                )
                spans = list(zip(span_starts.tolist(), span_stops.tolist()))
                results.append(
                    (len(text), spans, remove_spans(text, span_starts, span_stops))
                )
            else:
                results.append((len(text), [], text))
        return pa.array(results, result_type)

    return arrow_udf(process_batch, _RESULT_SCHEMA).asNondeterministic()(
        text_bytes(), starts, stops
    )
