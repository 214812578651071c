"""Tests for language identification on held-out text, and Viterbi decoding against brute force."""

from itertools import product

import numpy as np
import pytest

from lightyard.llm import language
from tests.llm.corpus import SYLLABLES, documents, ids, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 300, lang), lang) for i in range(8) for lang in SYLLABLES
    ]
    return language.train(
        documents(spark, [*rows, (1, None, "xx"), (2, "123", "yy"), (3, "abc")])
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        (i, generate_text(-i, 5 * i, lang).title(), lang)
        for i in range(1, 30)
        for lang in SYLLABLES
    ]
    rows.append((None, generate_text(0, 30_000, "de"), "de"))
    result = language.identify(documents(spark, rows, clashing=True), model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in result)


def test_segments_multilingual_text_at_language_boundaries(spark, model):
    english = (
        f"{generate_text(1, 30)} {generate_text(2, 1, 'de')} {generate_text(3, 30)}"
    )
    segments = [
        (generate_text(4, 20, "fr"), "fr"),
        (english, "en"),
        ("но", "ru"),
        (generate_text(5, 15, "de"), "de"),
    ]
    text = "😀 " + ". ".join(segment for segment, _ in segments)
    row = language.identify(documents(spark, [text]), model).first()
    assert [
        (text[start:stop], lang) for start, stop, lang in row.lang_spans
    ] == segments
    assert row.lang_pred == "en" and 0.5 < row.score < 0.7


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs = documents(
        spark,
        [None, "", "12 - 3 \u0301", "καλή μέρα", generate_text(1, 9)],
        clashing=True,
    )
    result = language.identify(docs, model).sort("doc_id").collect()
    assert [(r.lang_pred, r.score, r.lang_spans) for r in result[:3]] == [
        ("und", 0, [])
    ] * 3
    assert result[3].lang_pred in model.languages and result[3].score == 0
    assert (
        language.filter_by_language(docs, model).collect()
        == docs.filter("doc_id = 4").collect()
    )
    assert ids(language.filter_by_language(docs, model, languages=["de"])) == []


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words", "42"])
    untrained_model = language.train(docs)
    assert language.identify(docs, untrained_model).first().lang_pred == "und"
    assert ids(language.filter_by_language(docs, untrained_model)) == [0]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_path_is_optimal(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, 7, 6)
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    labels = language.viterbi_decode(scores, lengths, 1.5)

    def score_path(emissions, path):
        return emissions[
            np.arange(len(emissions)), list(path)
        ].sum() - 1.5 * np.count_nonzero(np.diff(path))

    for emissions, path in zip(
        *(np.split(a, lengths.cumsum()[:-1]) for a in (scores, labels))
    ):
        best_score = max(
            score_path(emissions, candidate)
            for candidate in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, path) == pytest.approx(best_score)
