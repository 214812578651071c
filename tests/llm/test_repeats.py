"""Tests for substring and suffix deduplication against brute-force references."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from lightyard.llm import bwt, substring_dedup, suffix_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def make_overlapping_rows(n_words):
    """Build rows sharing passages of about ``n_words`` words at varied offsets, plus edge cases."""
    passage = generate_text("passage", 2 * n_words).split()
    base = generate_text("base", 6 * n_words, "fr")
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        perturb_text(base, 1, 1 / n_words),
        base.replace(" ", "\n "),
    ]
    for i in range(60):
        excerpt = " ".join(passage[i % 7 : i % 7 + n_words - 2 + i % 5])
        texts.append(
            f"{generate_text(i, i)} {excerpt} {generate_text(-i - 1, i % 3 * 20, 'de')}"
        )
    texts += [
        f"{generate_text('twice', 2 * n_words)} " * 2,
        generate_text("long", 30_000),
        "ab" * 2000,
        "z" * 5000,
    ]
    duplicate_text = generate_text("twin", 2 * n_words)
    return [
        *enumerate(texts),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-5, generate_text(0, 99, "ru")),
        (None, base),
    ]


def remove_duplicate_windows(rows, window):
    first_rank = {}
    ranked = [
        (float("inf") if i is None else i, i, split_words(text)) for i, text in rows
    ]
    for rank, _, words in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(words) - window + 1):
            first_rank.setdefault(tuple(words[start : start + window]), rank)
    for rank, doc_id, words in ranked:
        removed_mask = np.zeros(len(words), bool)
        for start in range(len(words) - window + 1):
            removed_mask[start : start + window] |= (
                first_rank[tuple(words[start : start + window])] < rank
            )
        yield doc_id, len(words), int(removed_mask.sum()), [
            w for w, is_removed in zip(words, removed_mask) if not is_removed
        ]


def remove_repeated_bytes(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + length] for _, data in rows for i in range(len(data) - length + 1)
    )
    for doc_id, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


@pytest.mark.parametrize("window", [50, 7, 1])
def test_removes_passages_seen_in_earlier_documents(spark, window):
    rows = make_overlapping_rows(max(window, 3))
    result = substring_dedup.remove_repeats(
        documents(spark, rows, clashing=True), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in result
    ]
    assert_rows(actual, remove_duplicate_windows(rows, window))
    assert all(row.kept_text == row.text for row in result if not row.n_removed)
    assert {row["a.b"] for row in result} == {"a.b"}


@pytest.mark.parametrize("period", [1, 2, 5, 13, 31])
def test_difference_cover_is_small_and_covers_all_residues(period):
    cover = substring_dedup.difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1.5 * period**0.5


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(200, 2**20), (200, 1500), (24, 2**20)]
)
def test_removes_all_occurrences_of_repeated_bytes(spark, length, bucket_bytes):
    rows = make_overlapping_rows(length // 6)
    docs = documents(spark, rows, clashing=True)
    result = suffix_dedup.remove_repeats(docs, length, bucket_bytes).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(list, r.removed)), bytes(r.kept_bytes))
        for r in result
    ]
    assert_rows(actual, remove_repeated_bytes(rows, length))


@pytest.mark.parametrize("seed", range(25))
def test_merged_bwt_matches_sorted_suffixes(seed):
    rng = random.Random(seed)
    depth = [99, 99, 4, 1][seed % 4]
    shards = [
        [
            bytes(rng.choices(b"\0a\xff"[: 1 + seed % 3], k=rng.randint(0, 40)))
            for _ in range(4)
        ]
        for _ in range(rng.randint(1, 4))
    ]
    strings = [string for shard in shards for string in shard]
    merged = bwt.merge([bwt.transform(shard) for shard in shards], depth)
    string_ids, suffix_lengths, lengths = bwt.locate_suffixes(merged)
    suffixes = [
        strings[i][lengths[i] - suffix_len :][:depth]
        for i, suffix_len in zip(string_ids, suffix_lengths)
    ]

    assert suffixes == sorted(s[i:][:depth] for s in strings for i in range(len(s) + 1))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert merged.common_prefixes.tolist() == [0, *expected_lcp]
    if depth > 40:
        assert (
            merged.symbols[merged.interleave].tolist()
            == bwt.transform(strings).tolist()
        )


def test_deep_bwt_merge_uses_few_sort_passes(monkeypatch):
    text = generate_text("deep", 150).encode()
    strings = [text, text[:600] + b"?" + text[601:], text[100:], b"ab" * 300]
    shards = [bwt.transform(strings[:2]), bwt.transform(strings[2:])]
    sort_calls = []

    def make_spy(sort_fn):
        return lambda *args, **kwargs: sort_calls.append(sort_fn) or sort_fn(
            *args, **kwargs
        )

    for name in ("sort", "argsort"):
        monkeypatch.setattr(np, name, make_spy(getattr(np, name)))
    merged = bwt.merge(shards, depth=500)
    assert len(sort_calls) < 20

    string_ids, suffix_lengths, lengths = bwt.locate_suffixes(merged)
    suffixes = [
        strings[i][lengths[i] - suffix_len :][:500]
        for i, suffix_len in zip(string_ids, suffix_lengths)
    ]
    assert suffixes == sorted(s[i:][:500] for s in strings for i in range(len(s) + 1))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert merged.common_prefixes.tolist() == [0, *expected_lcp]


@pytest.mark.parametrize("remover", [substring_dedup, suffix_dedup])
def test_removes_nothing_when_all_texts_are_short(spark, remover):
    result = remover.remove_repeats(documents(spark, [None, "", "short", "short"]))
    assert [row.removed for row in result.collect()] == [[]] * 4
