"""Tests for quality metrics against a pure-Python reference, and for per-group thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from lightyard.llm import quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, ids, generate_text, split_words
from tests.support import assert_rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def counted(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_counts(spark):
    repeated_passage = generate_text(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n\n \nx\nx \r\nx\n \n",
        "<a> #*$%&| ",
        generate_text(2, 30_000),
    ]
    texts += [
        f"{repeated_passage} {generate_text(3, n, 'de')}\n{repeated_passage}"
        for n in (69, 70)
    ] + [
        generate_text(4, 19),
        generate_text(4, 20),
    ]
    result = quality.compute_metrics(documents(spark, texts, clashing=True)).select(
        *COUNT_COLUMNS, "base_failed"
    )
    assert_rows(result, [counted(*row) for row in enumerate(texts)])


def test_thresholds_are_applied_per_language_and_source(spark):
    def make_table_text(seed):
        return generate_text(seed, 60).replace(" ", " | ")

    valid_rows = [(i, generate_text(i, 40 + i), "en", "web") for i in range(120)]
    valid_rows += [(200 + i, make_table_text(i), "en", None) for i in range(30)]
    valid_rows += [
        (300, generate_text(1, 50), "en", "rare"),
        (None, generate_text(2, 50), None, None),
        valid_rows[0],
    ]
    low_quality_rows = [
        (400, make_table_text(0), "en", "web"),
        (401, make_table_text(0), "en", "rare"),
        (402, make_table_text(0), "xx", None),
    ]
    low_quality_rows += [
        (403, generate_text(1, 50).upper(), "en", "web"),
        (404, None, "en", "web"),
    ]
    low_quality_rows.append(
        (405, " ".join(sorted(generate_text(1, 9).split() * 4)), "en", "web")
    )
    docs = documents(spark, valid_rows + low_quality_rows, clashing=True)

    failed = (
        quality.evaluate_quality(docs, min_docs=25)
        .filter("NOT kept")
        .sort("doc_id")
        .collect()
    )
    assert [row.doc_id for row in failed] == [400, 401, 402, 403, 404, 405]
    assert "symbols" in failed[0].failed_rules and failed[3].failed_rules == [
        "capitals"
    ]
    filtered_df = quality.filter_by_quality(docs, min_docs=25)
    assert (
        ids(filtered_df) == ids(documents(spark, valid_rows))
        and filtered_df.columns == docs.columns
    )


def test_threshold_falls_back_to_tail_percentiles_when_iqr_is_zero(spark):
    def make_page(seed, n_dup_lines):
        lines = [generate_text(f"{seed} {line}", 6) for line in range(20)]
        return "\n".join(
            line + "\nmenu" * (i <= n_dup_lines) for i, line in enumerate(lines)
        )

    rows = [(500 + i, make_page(i, 0), "en", "books") for i in range(300)]
    rows += [(200 + i, make_page(i, 5 * (i < 20)), "en", "forum") for i in range(150)]
    rows += [
        (400, make_page(0, 10), "en", "books"),
        (401, make_page(0, 10), "en", "forum"),
    ]
    rows.append((402, make_page(0, 2), "en", "books"))
    failed = (
        quality.evaluate_quality(documents(spark, rows)).filter("NOT kept").collect()
    )
    assert [(row.doc_id, row.failed_rules) for row in failed] == [
        (400, ["duplicate_lines"])
    ]


def test_sketches_merge_exactly_and_estimate_quartiles_within_one_percent(spark):
    texts = [f"{generate_text(i, 100)} {'#' * (1 + i * i % 89)}" for i in range(200)]
    metrics_df = quality.compute_metrics(documents(spark, texts))
    partial_sketches = (
        quality.sketch(metrics_df.filter(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    )
    merged = quality.merge_sketches(*partial_sketches)
    assert_rows(merged, quality.sketch(metrics_df))
    estimated = (
        quality.estimate_quantiles(merged, []).filter("rule = 'symbols'").first()
    )
    exact = np.quantile(
        [text.count("#") / 101 for text in texts], [0.25, 0.75], method="inverted_cdf"
    )
    assert [estimated.q1, estimated.q3] == pytest.approx(exact, rel=0.01)
