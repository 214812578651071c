"""Vectorized NumPy tokenization and hashing, run inside a task on a few megabytes of text at a time."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Odd 64-bit multipliers. Hashes computed with different multipliers are independent in practice.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_LONG_WORD = 64
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_FOLD = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
).lower()
_WIDE_PUNCTUATION = re.compile(
    r"[\x80-\xbf\u2000-\u2bff\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]"
)
_UNSPACED_LETTER = re.compile(r"[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")
# Bytes that are never the UTF-8 lead byte of a character matched by the two patterns above.
_NEVER_WIDE = bytes(byte for byte in range(0xE0) if byte != 0xC2)


class Words(NamedTuple):
    """A batch of tokenized texts. Text ``i`` has the words at indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.stops - self.starts
        hashes = lengths.astype(np.uint64) * MULTIPLIERS[0]
        for offset in range(0, _LONG_WORD, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            byte_masks = _LOW_BYTES[np.minimum(lengths[active] - offset, 8)]
            hashes[active] = mix64(
                hashes[active] ^ (blocks[self.starts[active] + offset] & byte_masks)
            )
        for i in np.flatnonzero(lengths > _LONG_WORD):
            digest = hashlib.blake2b(
                self.data[self.starts[i] : self.stops[i]], digest_size=8
            )
            hashes[i] = int.from_bytes(digest.digest(), "little")
        return hashes


def split_words(texts: Sequence[bytes]) -> Words:
    """Split texts on ASCII whitespace."""
    data = b" ".join([b"", *texts, b" " * 7])
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == 32) | (byte_values - 9 < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2].copy()
    stops = boundaries[1::2].copy()
    text_starts = offsets([len(text) + 1 for text in texts]) + 1
    return Words(data, text_starts, starts, stops, np.searchsorted(starts, text_starts))


def normalize_text(text: bytes) -> bytes:
    """Lowercase, replace punctuation with spaces and split unspaced scripts into one word per character."""
    if not text.isascii():
        normalized = text.decode(errors="replace").lower()
        if text.translate(None, _NEVER_WIDE):
            normalized = _UNSPACED_LETTER.sub(
                r" \g<0> ", _WIDE_PUNCTUATION.sub(" ", normalized)
            )
        text = normalized.encode()
    return text.translate(_ASCII_FOLD)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on every input bit."""
    values = (values ^ (values >> 32)) * MULTIPLIERS[1]
    values = (values ^ (values >> 32)) * MULTIPLIERS[1]
    return values ^ (values >> 32)


def window_hashes(
    values: np.ndarray, width: int, multiplier: int = MULTIPLIERS[0]
) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` values by repeated doubling."""
    if len(values) < width:
        return values[:0]
    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * pow(multiplier, current_width, 2**64)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * multiplier + values[current_width:]
            current_width += 1
    return hashes


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated items with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_within(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j`` in ``range(counts[i])``, in order, as two arrays."""
    counts = np.maximum(counts, 0)
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return group_indices, np.arange(len(group_indices)) - offsets(counts)[group_indices]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_span_start], max_stops[np.roll(is_span_start, -1)]


def remove_spans(text: bytes, starts: Sequence[int], stops: Sequence[int]) -> bytes:
    """Remove the given spans from ``text``. The spans must be sorted and disjoint."""
    return b"".join(
        text[start:stop] for start, stop in zip([0, *stops], [*starts, len(text)])
    )
