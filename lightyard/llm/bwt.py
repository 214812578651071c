"""Task-local routines to build and merge Burrows-Wheeler transforms (BWTs) of string collections.

Each string ends in a unique terminator that sorts before every byte. Row ``r`` of a BWT represents
the ``r``-th smallest suffix and stores the preceding symbol, so the first rows correspond to the
strings' terminators, in order. A symbol is a byte value plus one, or 0 if the suffix is a whole
string.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lightyard.llm.text import offsets

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
_FIRST_SYMBOL = _SYMBOL_BITS * (_SYMBOLS_PER_KEY - 1)
_TOP_BITS = sum(
    1 << _SYMBOL_BITS * (position + 1) - 1 for position in range(_SYMBOLS_PER_KEY)
)


class MergedBWT(NamedTuple):
    """Concatenated shard BWTs and the permutation that interleaves their rows.

    ``symbols[interleave]`` is the BWT of all strings together, and ``longer`` is the LF mapping
    within each shard. ``common_prefixes[i]`` is the length in bytes of the longest common prefix
    (LCP) of merged row ``i`` and the previous row, capped at the merge depth.
    """

    symbols: np.ndarray
    longer: np.ndarray
    terminators: np.ndarray
    interleave: np.ndarray
    common_prefixes: np.ndarray


class _RefinementPass(NamedTuple):
    """The state of one prefix-doubling pass.

    ``ranks`` ranks each row by its first ``agreed`` bytes. For tied rows, ``beyond`` holds the row
    of the suffix that starts after that prefix.
    """

    agreed: int
    ranks: np.ndarray
    beyond: np.ndarray


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    lengths = np.array([len(string) + 1 for string in strings])
    ends = np.cumsum(lengths) - 1
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    text[ends] = 0
    size = len(text)
    suffix_ends = ends.repeat(lengths)

    padded = np.append(text, np.zeros(_SYMBOLS_PER_KEY, np.int64))
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]
    for n_bytes in range(1, _SYMBOLS_PER_KEY):
        keys[ends[lengths > n_bytes] - n_bytes] &= -1 << _SYMBOL_BITS * (
            _SYMBOLS_PER_KEY - n_bytes
        )
    keys[ends] = np.arange(len(strings))

    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    active, depth = np.arange(size), _SYMBOLS_PER_KEY
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = active = active.take(order)
        keys = keys.take(order)
        is_boundary = np.append(True, keys[1:] != keys[:-1])
        ranks[active] = np.maximum.accumulate(tied * is_boundary)
        still_tied = _find_tied_rows(is_boundary)
        tied = tied.take(still_tied)
        active = active.take(still_tied)
        keys = (
            ranks[active] * size
            + ranks[np.minimum(active + depth, suffix_ends[active])]
        )
        depth *= 2
    return text[suffix_array - 1]


def merge(shards: Sequence[np.ndarray], depth: int) -> MergedBWT:
    """Merge shard BWTs, ordering rows by the first ``depth`` bytes of their suffixes.

    Given rows sorted by their first ``h`` bytes, a stable sort on the preceding symbol orders the
    suffixes that are one byte longer by ``h + 1`` bytes (Holt and McMillan, 2014). After seven such
    passes, each further pass doubles ``h``; see :func:`_refine_order`.
    """
    symbols = np.concatenate(shards)
    size = len(symbols)
    shard_offsets = offsets([len(shard) for shard in shards])
    # lf_mapping[r] is the row, in the same shard, of the suffix starting one byte before row r's.
    lf_mapping = np.empty(size, np.intp)
    for offset, shard in zip(shard_offsets, shards):
        lf_mapping[offset + np.argsort(shard, kind="stable")] = offset + np.arange(
            len(shard)
        )
    terminators = lf_mapping[symbols == 0]
    first_symbols = np.sort(symbols, kind="stable").astype(np.int64) << _FIRST_SYMBOL

    # Each prefix packs the symbols that its row has been sorted by so far into one integer.
    interleave = np.arange(size)
    prefixes = np.zeros(size, np.int64)
    for _ in range(_SYMBOLS_PER_KEY):
        order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave).take(order)
        prefixes = prefixes.take(order)
        prefixes >>= _SYMBOL_BITS
        prefixes |= first_symbols
        interleave[: len(terminators)], prefixes[: len(terminators)] = terminators, 0

    inverse_lf = np.empty(size, np.intp)
    inverse_lf[lf_mapping] = np.arange(size)
    jumps = interleave
    for _ in range(_SYMBOLS_PER_KEY):
        jumps = inverse_lf.take(jumps)
    positions = np.empty(size, np.int32)
    positions[interleave] = np.arange(size, dtype=np.int32)
    order, lcp = _refine_order(prefixes, positions.take(jumps), depth)
    return MergedBWT(symbols, lf_mapping, terminators, interleave.take(order), lcp)


def _refine_order(
    prefixes: np.ndarray, jumps: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend a sort by packed prefix to ``depth`` bytes, and return the order and its LCP array.

    ``jumps[r]`` is the row whose suffix starts where the sorted prefix of row ``r`` ends. Breaking
    ties by the rank of that row doubles the sorted prefix length. A row that differs from both
    neighbors is final, and later passes skip it (Egidi and Manzini, 2017).
    """
    size = len(prefixes)
    lcp = np.append(0, _count_common_symbols(prefixes[1:], prefixes[:-1]))
    is_boundary = lcp < _SYMBOLS_PER_KEY
    order = np.arange(size)
    ranks = np.empty(size, np.int32)
    # `pos` holds the unresolved positions and `rows` the rows at them. `is_boundary` marks rows
    # that differ from the previous row. A row's rank is the start position of its bucket of ties.
    pos = np.arange(size)
    rows = np.arange(size)
    prefix_len = _SYMBOLS_PER_KEY
    passes = []
    while prefix_len < depth:
        ranks[rows] = buckets = np.maximum.accumulate(pos * is_boundary)
        tied = _find_tied_rows(is_boundary)
        pos = pos[tied]
        rows = rows[tied]
        is_boundary = is_boundary[tied]
        buckets = buckets[tied]
        targets = jumps.take(rows)
        if passes:
            targets, jumps = jumps.take(targets), jumps.copy()
            jumps[rows] = targets
        keys = buckets * size + ranks.take(targets)
        key_order = np.argsort(keys, kind="stable")
        keys = keys.take(key_order)
        rows = rows.take(key_order)
        splits = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_boundary[1:]) + 1
        pairs = targets.take(key_order.take(splits - 1)), targets.take(
            key_order.take(splits)
        )
        lcp[pos.take(splits)] = prefix_len + _common_prefix_length(
            *pairs, prefixes, passes
        )
        order[pos], is_boundary[splits] = rows, True
        passes.append(_RefinementPass(prefix_len, ranks.copy(), jumps))
        prefix_len *= 2
    lcp[pos[~is_boundary]] = depth
    return order, np.minimum(lcp, depth)


def _find_tied_rows(is_boundary: np.ndarray) -> np.ndarray:
    """Return the indices of rows tied with a neighbor, given a mask of bucket starts."""
    return np.flatnonzero(~(is_boundary & np.append(is_boundary[1:], True)))


def _common_prefix_length(
    a: np.ndarray, b: np.ndarray, prefixes: np.ndarray, passes: list[_RefinementPass]
) -> np.ndarray:
    """Return the LCP lengths of rows ``a`` and ``b``, which ``passes`` must have separated."""
    lcp = np.zeros(len(a), np.int64)
    for prefix_len, ranks, jumps in reversed(passes):
        tied = np.flatnonzero(ranks.take(a) == ranks.take(b))
        a[tied], b[tied] = jumps.take(a[tied]), jumps.take(b[tied])
        lcp[tied] += prefix_len
    return lcp + _count_common_symbols(prefixes.take(a), prefixes.take(b))


def _count_common_symbols(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the leading symbols that two packed keys share, stopping before a terminator."""
    # Only zeros follow a terminator, so the symbols below the lowest set bit count as different.
    difference = a ^ b | (a - 1) & ~a & _TOP_BITS
    count = np.zeros(len(a), np.int8)
    for shift in range(0, _FIRST_SYMBOL + 1, _SYMBOL_BITS):
        count += difference < 1 << shift
    return count.astype(np.int64)


def locate_suffixes(merged: MergedBWT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each merged row's string ID and suffix length, and the length of each string.

    Strings are numbered consecutively across shards. All are traversed backward together, following
    the LF mapping from their terminators.
    """
    string_ids, suffix_lengths = np.empty((2, len(merged.symbols)), np.int32)
    rows = merged.terminators
    active_ids = np.arange(len(merged.terminators))
    lengths = np.zeros(len(active_ids), np.int64)
    step = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows], lengths[active_ids] = (
            active_ids,
            step,
            step,
        )
        has_prev = merged.symbols[rows] != 0
        rows = merged.longer[rows[has_prev]]
        active_ids = active_ids[has_prev]
        step = step + 1
    return string_ids[merged.interleave], suffix_lengths[merged.interleave], lengths
