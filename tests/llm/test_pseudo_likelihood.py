"""Tests for the masked language model: held-out scoring and numerical gradient checks."""

import math
import random

import numpy as np
import pytest

from lightyard.llm import pseudo_likelihood
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def generate_sentences(seed, count):
    """Generate three-word phrases where predicting the middle word requires both neighbors."""
    rng = random.Random(seed)
    pairs = ((rng.randrange(4), rng.randrange(4)) for _ in range(count))
    return " ".join(f"left{a} mid{a}{b} right{b}" for a, b in pairs)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [generate_sentences(i, 200) for i in range(200)] + EDGE_CASE_TEXTS[:6]
    )
    return pseudo_likelihood.train(
        docs, listed_words=24, mask_rate=1.0, rounds_per_epoch=2
    )


def scores(spark, model, texts):
    docs = documents(spark, texts, clashing=True)
    return pseudo_likelihood.score(docs, model).sort("doc_id").collect()


def test_held_out_text_has_lower_perplexity_than_shuffled_or_out_of_domain_text(
    spark, model
):
    text = generate_sentences("held out", 100)
    shuffled = " ".join(random.Random(0).sample(text.split(), 300))
    held_out, *others = scores(spark, model, [text, shuffled, generate_text(1, 300)])
    assert held_out.pseudo_perplexity < 1.5
    assert all(row.pseudo_perplexity > 24 for row in others)


def test_score_uses_left_and_right_context(spark, model):
    phrases = ["left1 mid12 right2", "left3 mid12 right2", "left1 mid12 right3"]
    correct, *corrupted = scores(
        spark,
        model,
        [f"{generate_sentences(1, 2)} {p} {generate_sentences(2, 2)}" for p in phrases],
    )
    assert all(correct.log_prob > row.log_prob + 2 for row in corrupted)


def test_documents_are_scored_independently_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_sentences(1, 10_000), *EDGE_CASE_TEXTS[::-1]]
    rows = scores(spark, model, texts)
    assert [(r.n_tokens, r.log_prob, r.pseudo_perplexity) for r in rows[:3]] == [
        (0, 0, None)
    ] * 3
    assert rows[len(EDGE_CASE_TEXTS)].n_tokens == 30_000
    assert [r.log_prob for r in rows] == pytest.approx(
        [r.log_prob for r in rows[::-1]], rel=1e-5
    )
    assert all(-math.inf < row.log_prob < 0 for row in rows if row.n_tokens)


def test_word_counts_are_preserved_regardless_of_listed_words_limit(spark):
    # Synthetic words with the same word shape, all less frequent than the filler words.
    rare_words = ["zzfive"] * 5 + ["zztwo"] * 2 + ["zzone"]
    docs = documents(
        spark, [" ".join([f"filler{i}" for i in range(200)] * 9 + rare_words)]
    )
    texts = ["zzfive", "zztwo", "zzone", "zznever", "zztwo zzfive zztwo filler7"]
    texts += [(4, texts[4]), (4, "zzfive zzfive"), (5, None)]
    limited_scores, full_scores = (
        sorted(
            scores(
                spark,
                pseudo_likelihood.train(docs, listed_words, rounds_per_epoch=1),
                texts,
            )
        )
        for listed_words in (10, 1000)
    )
    assert (
        limited_scores[0].log_prob
        > limited_scores[1].log_prob
        > limited_scores[2].log_prob
        > limited_scores[3].log_prob
    )
    assert [row.log_prob for row in limited_scores] == pytest.approx(
        [row.log_prob for row in full_scores]
    )
    assert len(limited_scores) == len(texts)


def test_probabilities_sum_to_one_and_gradient_matches_finite_difference(model):
    rng = np.random.default_rng(0)
    weights = model.weights.astype(np.float64)
    contexts = rng.integers(0, 257, (9, 4))
    targets = rng.integers(0, 256, 9)
    network = pseudo_likelihood.Network(weights)
    step = rng.normal(0, 1e-6, len(weights))
    log_probs = network.log_probabilities(contexts[[0] * 256], np.arange(256))
    assert np.exp(log_probs).sum() == pytest.approx(1)

    def compute_loss(params):
        return (
            -pseudo_likelihood.Network(params)
            .log_probabilities(contexts, targets)
            .mean()
        )

    central_diff = (compute_loss(weights + step) - compute_loss(weights - step)) / 2
    assert network.gradient(contexts, targets) @ step == pytest.approx(
        central_diff, rel=1e-4
    )
