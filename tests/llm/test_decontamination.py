"""Tests for benchmark leak detection, with components checked against reference implementations."""

import random

import numpy as np
import pytest

from lightyard.llm import decontamination, latent
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    ids,
    generate_text,
)

BENCHMARK_ITEMS = [
    generate_text(f"item {i}", 15 + i, ["en", "fr"][i % 2]) for i in range(40)
] + [generate_text("long", 400)]


def benchmark(spark, rows=None):
    edge_cases = [
        (90, None, None),
        (91, "", None),
        (92, "the and", None),
        (0, BENCHMARK_ITEMS[0], None),
    ]
    rows = (
        rows or [(i, text, None) for i, text in enumerate(BENCHMARK_ITEMS)] + edge_cases
    )
    return spark.createDataFrame(rows, "item_id bigint, text string, answer string")


def make_contaminated_text(seed, passage):
    return f"{generate_text(seed, seed % 70)} {passage} {generate_text(-seed, seed % 3 * 90)}"


@pytest.mark.parametrize("changes", [{}, {"rank": 24, "block_bytes": 8000}])
def test_detects_copies_and_paraphrases_without_false_positives(spark, changes):
    leaks = [
        (i, text.upper().replace(" ", ", ")) for i, text in enumerate(BENCHMARK_ITEMS)
    ]
    leaks += [
        (i, perturb_text(text, i, 0.25)) for i, text in enumerate(BENCHMARK_ITEMS)
    ]
    leaks.append((40, " ".join(BENCHMARK_ITEMS[40].split()[150:300])))
    leaks.append((39, " ".join(BENCHMARK_ITEMS[39].split()[10:28])))
    texts = [
        make_contaminated_text(seed, passage) for seed, (_, passage) in enumerate(leaks)
    ]
    shuffled = [" ".join(sorted(text.split())) for text in BENCHMARK_ITEMS[10:40]]
    texts += [
        f"{generate_text(1, 30_000)} {BENCHMARK_ITEMS[3]}",
        *EDGE_CASE_TEXTS,
        *shuffled,
    ]
    texts += [generate_text(i, 300, ["en", "fr"][i % 2]) for i in range(200)]

    docs = documents(spark, texts, clashing=True)
    settings = decontamination.Settings(**changes)
    result = decontamination.find_leaks(docs, benchmark(spark), settings).collect()
    leaks_by_doc = {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in result if row.leaks
    }
    assert leaks_by_doc == {
        doc_id: [item_id] for doc_id, (item_id, _) in enumerate([*leaks, (3, None)])
    }
    assert len(result) == len(texts)


def test_partial_match_is_a_leak_only_when_answer_is_present(spark):
    partial_item = " ".join(
        word if i % 2 else "hm" for i, word in enumerate(BENCHMARK_ITEMS[24].split())
    )
    texts = [
        make_contaminated_text(1, partial_item),
        make_contaminated_text(2, f"{partial_item}: Forty-two!"),
        make_contaminated_text(4, "forty two"),
        None,
    ]
    docs = documents(
        spark, texts + [generate_text(i, 300) for i in range(50)], clashing=True
    )
    clean_docs = decontamination.drop_leaks(
        docs, benchmark(spark, [(None, BENCHMARK_ITEMS[24], "forty two")])
    )
    assert ids(clean_docs) == [0, *range(2, 54)] and clean_docs.columns == docs.columns


def test_detects_quote_spanning_chunk_boundary(spark):
    words = generate_text("border", 100, "fr").split()
    quotes = [
        words[38:62],
        *(words[start : start + 13] for start in range(38, 50)),
        words[44:56],
    ]
    texts = [make_contaminated_text(3, " ".join(quote)) for quote in quotes] + [
        generate_text(i, 300) for i in range(50)
    ]
    items = benchmark(spark, [(1, " ".join(words), None)])
    assert ids(decontamination.drop_leaks(documents(spark, texts), items)) == [
        *range(13, 64)
    ]


def test_short_items_require_full_match_and_ignore_chance_matches(spark):
    # These questions are synthetic test data.
    items = [(1, "Who first climbed Mount Zorb?", None), (2, "the and", "forty two")]
    texts = [
        "who first climbed mount zorb",
        make_contaminated_text(4, items[0][1]),
        "The, and!",
    ]
    texts += [
        make_contaminated_text(5, "the and: forty-two"),
        make_contaminated_text(7, "the and"),
        "Who first",
        "climbed Mount",
    ]
    docs = documents(
        spark, [*texts, "Zorb", None, *(generate_text(i, 300) for i in range(50))]
    )
    result = decontamination.find_leaks(docs, benchmark(spark, items)).collect()
    leaks_by_doc = {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in result if row.leaks
    }
    assert leaks_by_doc == {0: [1], 1: [1], 2: [2], 3: [2]}


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, [(1, "text"), (1, "text"), (None, None)])
    assert ids(decontamination.drop_leaks(docs, benchmark(spark).limit(0))) == [
        1,
        1,
        None,
    ]


def test_randomized_svd_recovers_leading_singular_vectors():
    rng = np.random.default_rng(0)
    dense = (
        rng.normal(size=(200, 60))
        * (rng.random((200, 60)) < 0.1)
        * 0.8 ** np.arange(60)
    )
    blocks = [
        latent.build_sparse_matrix(*block.nonzero(), block[block != 0])
        for block in np.split(dense, 2)
    ]
    values, vectors = latent.randomized_svd(
        lambda x: latent.gram_product(blocks, x, 55), 60, 5, 3
    )
    _, expected_values, expected_vectors = np.linalg.svd(dense)
    assert values == pytest.approx(expected_values[:5], rel=1e-3)
    assert np.abs(expected_vectors[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-2)


@pytest.mark.parametrize("seed", range(20))
def test_lcs_length_matches_dynamic_programming_reference(seed):
    rng = random.Random(seed)
    a, b = (rng.choices(range(5), k=rng.randint(0, 90)) for _ in "ab")
    dp = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        dp[i + 1, j + 1] = max(dp[i, j] + (a[i] == b[j]), dp[i, j + 1], dp[i + 1, j])
    chunk = decontamination.ItemChunk(0, np.array(a), answer=np.array([]))
    assert chunk.common_subsequence(b) == dp[-1, -1]
