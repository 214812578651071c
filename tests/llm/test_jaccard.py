"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from lightyard.llm import jaccard
from lightyard.llm.shingles import first_regions
from lightyard.llm.voronoi import MetricSpace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    ids,
    generate_text,
    split_words,
)
from tests.support import assert_rows

SMALL_TASK_SETTINGS = jaccard.Settings(task_bytes=6000, pivots=3)


def make_corpus():
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "X",
        "x\n",
        "É a",
        "é A",
        "one two three four",
        "a a a a a",
    ]
    base = generate_text(1, 150)
    chain_words = generate_text(2, 600).split()
    shared_prefix = generate_text(3, 100)
    texts += [base, base, base.upper()] + [
        perturb_text(base, i, i / 1500) for i in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 480, 12)]
    texts += [
        f"{shared_prefix} {generate_text(100 + i, i, 'de')}" for i in range(5, 45)
    ]
    # Boundary cases: 75 of 100 shared shingles meets the threshold, but 75 of 101 does not.
    for seed, n_words in ((4, 104), (5, 105)):
        texts += [generate_text(seed, 79), generate_text(seed, n_words)]
    texts += [generate_text(6, 20_000), perturb_text(generate_text(6, 20_000), 0, 0.01)]
    return [(i * 37 % 1009, text) for i, text in enumerate(texts)]


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_similar_pairs(rows):
    for (id_a, set_a), (id_b, set_b) in combinations(
        sorted((i, shingles(text)) for i, text in rows), 2
    ):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= 75 * (
            union_size := len(set_a) + len(set_b) - overlap
        ):
            yield id_a, id_b, overlap / union_size


@pytest.mark.parametrize("settings", [jaccard.Settings(), SMALL_TASK_SETTINGS])
def test_connected_components_match_brute_force(spark, settings):
    rows = make_corpus()
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b, _ in brute_force_similar_pairs(rows):
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    expected = [(i, len(shingles(text)), min(components[i])) for i, text in rows]
    assert_rows(
        jaccard.find_components(documents(spark, rows, clashing=True), settings),
        expected,
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_corpus()
    min_id_by_text = {text or "": doc_id for doc_id, text in sorted(rows, reverse=True)}
    pairs, members = jaccard.find_similar_pairs(
        documents(spark, rows), SMALL_TASK_SETTINGS._replace(pivots=8)
    )
    assert_rows(
        pairs,
        brute_force_similar_pairs(
            (doc_id, text) for text, doc_id in min_id_by_text.items()
        ),
    )
    assert_rows(
        members, [(doc_id, min_id_by_text[text or ""]) for doc_id, text in rows]
    )


def test_deduplicate_keeps_one_unmodified_row_per_component(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (7, text_a),
        (3, f"{text_a} more"),
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (5, f"{text_b} too"),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, [*rows, (None, "alone")], clashing=True)
    deduped_df = jaccard.deduplicate(docs)
    assert ids(deduped_df) == [3, 5, 8, 9, None]
    assert deduped_df.columns == docs.columns and deduped_df.exceptAll(docs).isEmpty()


def test_shingle_owner_lookup_only_runs_on_candidate_texts(spark, monkeypatch):
    searched_texts = []

    def spy_first_regions(scratch, texts, *settings):
        searched_texts.extend(bytes(row.text).decode() for row in texts.collect())
        return first_regions(scratch, texts, *settings)

    monkeypatch.setattr(jaccard, "first_regions", spy_first_regions)
    header = generate_text("header", 15)
    near_duplicates = [generate_text("near", 79), generate_text("near", 104)]
    unrelated = [f"{header} {generate_text(i, 600)}" for i in range(30)]
    deduped_df = jaccard.deduplicate(
        documents(
            spark, [near_duplicates[0], *unrelated, unrelated[0], near_duplicates[1]]
        )
    )
    assert ids(deduped_df) == list(range(31))
    assert sorted(searched_texts) == near_duplicates


def test_outliers_are_not_compared_with_every_member_of_large_cluster(monkeypatch):
    def make_variant(variant_id, n_replaced):
        return np.append(
            np.arange(n_replaced, 100), 1000 * variant_id + np.arange(n_replaced)
        )

    members = [make_variant(variant_id, 5) for variant_id in range(1, 51)]
    outliers = [make_variant(variant_id, 16) for variant_id in range(50, 100)]
    space = MetricSpace([make_variant(0, 0), *members, *outliers], 75, every_link=False)
    (cell,), _ = space.divide(np.arange(1), np.arange(1, 101))
    probed, original_probe = [], space.probe
    monkeypatch.setattr(
        space,
        "probe",
        lambda query, candidates: probed.append(query)
        or original_probe(query, candidates),
    )
    space.join_across(cell)
    assert (len(cell.window), probed) == (50, [51])
    assert [link[:2] for link in space.links[50:]] == [(51, 50)]
