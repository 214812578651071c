"""Tests for source mixing: targets against a reference allocation, and sampling properties."""

from collections import Counter

import pytest

from lightyard.llm import mixing
from tests.llm.corpus import documents, split_words
from tests.support import assert_rows

SOURCES = {"B": 600, "a": 12, "b": 150, "é": 90, "\uffff": 1, "😀": 200, None: 60}
ROWS = [
    (1000 * s + i, "word " * (1 + i * i % 97), None, source)
    for s, (source, count) in enumerate(SOURCES.items())
    for i in range(count)
]
ROWS += [
    (1, None, None, "b"),
    (2, " ", None, "blank"),
    (None, "no id", None, "b"),
    ROWS[700],
]


def compute_expected_targets(sizes, weights, budget):
    targets, active_sources = dict.fromkeys(sizes, 0.0), {
        s for s in sizes if weights.get(s)
    }
    while active_sources:
        scale = (budget - sum(targets.values())) / sum(
            weights[s] for s in active_sources
        )
        capped = {s for s in active_sources if scale * weights[s] > 3 * sizes[s]}
        targets |= {
            s: min(scale * weights[s], 3.0 * sizes[s]) for s in capped or active_sources
        }
        active_sources = active_sources - capped if capped else None
    return targets


@pytest.mark.parametrize(
    ("weights", "share"),
    [((1, 2, 3), 1.0), ({"B": 2, None: 1, "a": 5, "b": 0}, 0.5), ((1,), 9.0)],
)
def test_sampled_size_per_source_is_within_tolerance_of_target(spark, weights, share):
    plan = mixing.plan_mix(
        documents(spark, ROWS, clashing=True), weights, share
    ).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    if isinstance(weights, tuple):
        sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = {
            source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
        }
    targets = compute_expected_targets(sizes, weights, share * sizes.total())

    expected = [
        (i, len(split_words(text)), sizes[s], targets[s]) for i, text, _, s in ROWS
    ]
    assert_rows([(r.doc_id, r.size, r.source_size, r.target) for r in plan], expected)
    for row in plan:
        sampled_sizes[row.source] += row.copies * row.size
        assert row.copies <= 3 and (
            not row.size or abs(row.copies - row.target / row.source_size) < 1
        )
    assert all(
        abs(sampled_sizes[source] - target) <= 97 for source, target in targets.items()
    )


def test_sampling_rates_match_inclusion_probabilities(spark):
    rows = [(i, "w " * [1, 4, 100][i % 3], None, "only") for i in range(6000)]
    plan = mixing.plan_mix(documents(spark, rows), [1], share=0.97, length_bias=1.0)
    rates = plan.groupBy("size", "inclusion").avg("copies").sort("size").collect()
    assert [rate.inclusion for rate in rates] == pytest.approx([1.85 / 17, 7.4 / 17, 1])
    assert all(
        observed == pytest.approx(inclusion, abs=0.03)
        for _, inclusion, observed in rates
    )


def test_mix_matches_planned_copies_regardless_of_partitioning(spark):
    docs = documents(spark, ROWS, clashing=True)
    plan = mixing.plan_mix(docs, (1, 2, 3)).collect()
    mixed_df = mixing.mix(docs.repartition(5), (1, 2, 3))
    expected = [
        (row.doc_id, row.source, i + 1) for row in plan for i in range(row.copies)
    ]
    assert_rows(mixed_df.select("doc_id", "source", "copy"), expected)
    assert mixed_df.columns == docs.columns
