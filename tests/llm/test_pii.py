"""Tests for rule-based and context-based PII detection. All identifiers are synthetic."""

import random
import re

import pytest

from lightyard.llm import pii
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    doubled = (
        n * 2 - 9 * (n > 4) if i % 2 else n for i, n in enumerate(reversed(digits))
    )
    return sum(doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(extract_digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(extract_digits(v)) <= 15),
}


def found(result_df):
    rows = result_df.collect()
    return {
        r.doc_id: [(s.kind, r.text[s.start : s.stop]) for s in r.pii_spans]
        for r in rows
    }


@pytest.mark.parametrize("kind", REFERENCE_RULES)
def test_rule_matches_reference_regex(kind):
    fragments = [
        "1",
        "0255",
        "256",
        "4242",
        ".",
        ".7",
        ".00",
        " ",
        "-",
        "+1",
        "(",
        "@",
        "a",
        "_",
        "é",
    ]
    text = "".join(random.Random(0).choices(fragments, k=200_000))
    pattern, is_valid = REFERENCE_RULES[kind]
    expected = [
        (kind, *match.span())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert (
        [span for span in pii.find_rule_spans(text) if span[0] == kind]
        == expected
        != []
    )


def test_bootstraps_new_identifiers_from_seed_context_patterns(spark):
    texts = [
        f"{generate_text(i, 5)} reach me at: user{i}@example.com {generate_text(-i, 5)}"
        for i in range(40)
    ]
    texts += [f"reach me at: fox_{i}00 or not. Chat handle fox_{i}00" for i in range(8)]
    texts += [f"made of part XR-{i}500" for i in range(20)] + [
        "part 10.0.0.1",
        "part 10.0.0.2",
    ] * 9
    positive_cases = [
        "Reach me at: owl_4711",
        "my chat handle elk_0815",
        "who is elk_0815?",
    ]
    negative_cases = [
        "part ZZ-9999",
        "part 10.0.0.3",
        "reach me at: home",
        "reach me at: 2024-05-06",
    ]
    docs = documents(spark, positive_cases + negative_cases + texts)

    spans = found(pii.find_pii(docs))
    assert [spans[i] for i in range(7)] == [
        *([("identifier", value)] for value in ("owl_4711", "elk_0815", "elk_0815")),
        *([], [("ip", "10.0.0.3")], [], []),
    ]
    assert found(pii.find_pii(docs, settings=pii.Settings(rounds=1)))[1] == []


def test_custom_seeds_detect_identifiers_not_covered_by_rules(spark):
    docs = documents(spark, [f"patient number P-{i}0000" for i in range(6)])
    seeds = spark.createDataFrame(
        [(f"P-{i}0000",) for i in range(5)] + [(None,)], "value string"
    )
    assert found(pii.find_pii(docs, seeds))[5] == [("identifier", "P-50000")]


def test_reliable_pattern_extracts_handles_and_short_values(spark):
    cases = [
        "reach me at: @fox_100",
        "ask @fox_100",
        "reach me at: 4821",
        "we sold 4821 hats",
    ]
    texts = [f"reach me at: user{i}@example.com" for i in range(10)]
    spans = found(pii.find_pii(documents(spark, cases + texts)))
    expected = [[("identifier", value)] for value in ("@fox_100", "@fox_100", "4821")]
    assert [spans[i] for i in range(4)] == [*expected, []]


def test_seeds_of_any_format_are_detected_and_propagate_confidence(spark):
    seed_values = ["johndoe", "4821", "@fox_100", "Zoë O'Doe"]
    texts = [f"😀 known as {value}." for value in [*seed_values, "owl_4711"]]
    docs = documents(spark, [*texts, "johndoes 48210", "johndoe@example.com", None])
    spans = found(
        pii.find_pii(docs, spark.createDataFrame(zip(seed_values), "value string"))
    )
    expected = [[("identifier", value)] for value in [*seed_values, "owl_4711"]]
    assert [spans[i] for i in range(8)] == [
        *expected,
        [],
        [("email", "johndoe@example.com")],
        [],
    ]


def test_masking_only_modifies_pii_spans(spark):
    pii_text = "😀 a.b@example.org, 4242 4242 4242 4242; +1 (555) 010.0.0.1 end"
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "7" * 100_000,
        "x" * 100_000 + "@",
        generate_text(1, 30_000),
    ]
    rows = [
        (1, pii_text),
        (1, pii_text),
        (None, pii_text),
        *((1, text) for text in clean_texts),
    ]
    docs = documents(spark, rows, clashing=True)
    masked_df = pii.mask_pii(docs)
    expected = ["😀 [EMAIL], [CARD]; [PHONE] end"] * 3 + clean_texts
    assert sorted(repr(row.text) for row in masked_df.collect()) == sorted(
        map(repr, expected)
    )
    assert masked_df.columns == docs.columns
