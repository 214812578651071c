"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions land in the set
after a common shift smaller than the period (Burkhardt and Kärkkäinen, 2003). Two identical windows
therefore share an anchor regardless of their offsets: a shorter n-gram that starts at a cover
position in both documents. Only anchors, about a fifth of all positions, are hashed and shuffled.
Each shared anchor is then extended to the full windows containing it, and those are compared.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from lightyard.llm import exchange
from lightyard.llm.batches import (
    SPANS_TYPE,
    annotate,
    arrow_schema,
    row_key,
    text_bytes,
    iter_text_chunks,
)
from lightyard.llm.text import (
    MULTIPLIERS,
    remove_spans,
    enumerate_within,
    merge_spans,
    split_words,
)
from lightyard.session import Scratch, pin

_LONGEST_PERIOD = 31
_RECORD_DTYPE = np.dtype([*exchange.HEADER_FIELDS, ("starts", "i4")])
_RESULT_SCHEMA = (
    f"kept_text binary, n_words bigint, n_removed bigint, removed {SPANS_TYPE}"
)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every ``window``-word sequence that also occurs in a document with a lower ``doc_id``.

    Adds ``kept_text``, ``n_words``, ``n_removed`` and ``removed`` (the removed spans, as word
    indices). Words are split on ASCII whitespace and compared without normalization, using 96-bit
    hashes. Duplicates are detected on the original input. ``kept_text`` preserves whitespace; a null
    text stays null and has zero words. Repeats within a text, or between rows with the same id, are
    not removed.
    """
    period = min(_LONGEST_PERIOD, 2 * window // 3 + 1)
    cover = difference_cover(period)
    texts = docs.select(*row_key(), text_bytes())
    with Scratch(docs.sparkSession) as scratch:
        # Assume about five bytes per word. The estimate only affects the number of buckets.
        estimated_words = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) / 5
        anchors = scratch.pin(
            exchange.find_duplicate_records(
                texts,
                partial(_anchor_records, window, period, cover),
                _RECORD_DTYPE,
                exchange.anywhere_else,
                expected=estimated_words * len(cover) / period,
            )
        )
        n_shared_anchors = anchors.agg(F.sum(F.size("starts"))).first()[0] or 0
        repeats = pin(
            exchange.find_duplicate_records(
                texts.join(anchors.hint("merge"), ["id", "variant"]),
                partial(_extend_anchors, window, period),
                _RECORD_DTYPE,
                exchange.in_earlier_row,
                expected=n_shared_anchors * period / len(cover),
            )
        )
    deduplicated = annotate(
        docs,
        repeats.hint("merge"),
        lambda matches: _remove_repeated_windows(window, matches["starts"]),
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover all residues modulo ``period``."""
    # Every cover has two members that differ by one, so it can be rotated to contain 0 and 1.
    for size in range(period - 1):
        for extra_residues in combinations(range(2, period), size):
            cover = (0, 1, *extra_residues)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    return (0,)


def _anchor_records(
    window: int,
    period: int,
    cover: tuple[int, ...],
    batch: pa.RecordBatch,
    texts: list[bytes],
) -> np.ndarray:
    """Build records for the n-grams at cover positions, sized to fit a window at the maximum shift."""
    words = split_words(texts)
    anchor_length = window - period + 1
    word_counts = words.counts()
    rows, starts = enumerate_within(
        np.where(word_counts >= window, word_counts - anchor_length + 1, 0)
    )
    in_cover = np.isin(np.arange(period), cover)[starts % period]
    rows, starts = rows[in_cover], starts[in_cover]
    return _build_hash_records(
        batch, rows, starts, words.hashes(), words.bounds[rows] + starts, anchor_length
    )


def _extend_anchors(
    window: int, period: int, batch: pa.RecordBatch, texts: list[bytes]
) -> np.ndarray:
    """Build one record per window that contains any of the batch's shared anchors."""
    words = split_words(texts)
    rows = batch["starts"].value_parent_indices().to_numpy()
    anchor_starts = batch["starts"].flatten().to_numpy()
    span_starts, span_stops = merge_spans(
        words.bounds[rows] + np.maximum(anchor_starts - period + 1, 0),
        words.bounds[rows]
        + np.minimum(anchor_starts, words.counts()[rows] - window)
        + 1,
    )
    span_indices, span_offsets = enumerate_within(span_stops - span_starts)
    positions = span_starts[span_indices] + span_offsets
    rows = np.searchsorted(words.bounds, positions, "right") - 1
    return _build_hash_records(
        batch, rows, positions - words.bounds[rows], words.hashes(), positions, window
    )


def _build_hash_records(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    word_hashes: np.ndarray,
    positions: np.ndarray,
    length: int,
) -> np.ndarray:
    """Build records for the ``length``-word n-grams at ``positions``, hashed using prefix sums."""

    def powers(base: int) -> np.ndarray:
        return np.full(len(word_hashes), base, np.uint64).cumprod()

    def hash_ngrams(multiplier: int) -> np.ndarray:
        sums = np.concatenate(
            [np.zeros(1, np.uint64), (word_hashes * powers(multiplier)).cumsum()]
        )
        return (sums[positions + length] - sums[positions]) * powers(
            pow(multiplier, -1, 2**64)
        )[positions]

    records = exchange.allocate_records(_RECORD_DTYPE, batch, rows)
    records["key"], records["check"] = (
        hash_ngrams(MULTIPLIERS[0]),
        hash_ngrams(MULTIPLIERS[1]) >> 32,
    )
    records["starts"] = starts
    return records


def _remove_repeated_windows(window: int, repeat_starts: Column) -> Column:
    """Remove the windows at the word indices in ``repeat_starts`` and return the result struct."""
    result_type = pa.struct(list(arrow_schema(_RESULT_SCHEMA)))

    def process_batch(text_array: pa.Array, repeat_starts: pa.Array) -> pa.Array:
        results = []
        for rows, texts in iter_text_chunks(text_array):
            words = split_words(texts)
            is_not_null = text_array[rows].is_valid().to_pylist()
            word_counts = words.counts().tolist()
            for row, (text, matches) in enumerate(zip(texts, repeat_starts[rows])):
                if not matches.is_valid:
                    results.append(
                        (text if is_not_null[row] else None, word_counts[row], 0, [])
                    )
                    continue
                starts = matches.values.to_numpy()
                starts, stops = merge_spans(starts, starts + window)
                word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
                byte_offsets = np.append(
                    word_starts - words.text_starts[row], len(text)
                )
                kept_text = remove_spans(
                    text, byte_offsets[starts], byte_offsets[stops]
                )
                spans = list(zip(starts.tolist(), stops.tolist()))
                results.append(
                    (kept_text, word_counts[row], int((stops - starts).sum()), spans)
                )
        return pa.array(results, result_type)

    return arrow_udf(process_batch, _RESULT_SCHEMA).asNondeterministic()(
        text_bytes(), repeat_starts
    )
