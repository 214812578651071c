"""Detect and mask PII using regex rules and context patterns learned from the corpus.

Rules match email addresses, IP addresses, card numbers and phone numbers. These matches and any
caller-supplied values are the seeds. Every other token containing a digit, ``@`` or ``_`` is a
candidate, unless it is a date or an amount. Plain words are indistinguishable from prose, so they
are only detected when supplied as seeds.

The words around a mention define lexical patterns such as ``account number: _``. Patterns and
values form a bipartite graph over which trust scores propagate iteratively: a pattern is scored by
the values it extracts, and a value by the reliable patterns that extract it (Agichtein and Gravano,
"Snowball", 2000). A trusted value is labeled ``identifier`` wherever it occurs. Candidates shorter
than six characters are ambiguous, so they are labeled ``identifier`` only where a reliable pattern
extracts them and are excluded from trust propagation.

Materialized intermediate tables contain only hashes of values and patterns, never the raw text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    crc32,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lightyard.llm.batches import (
    BroadcastModel,
    annotate,
    row_key,
    text_bytes,
    apply_text_udf,
    with_array_column,
)
from lightyard.operators.lookups import lookup
from lightyard.session import Scratch, pin

RULE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"

# A match only counts if it captures `full`. The email and IP patterns also consume runs that fail
# to start an address, since no later position in the run could match. This keeps the scan linear.
_RULES = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]+(?P<full>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"
    ),
    "ip": re.compile(r"[0-9]+(?P<full>(?:\.[0-9]+){3})?"),
    "card": re.compile(r"(?P<full>[0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(?P<full>\+[0-9][ ().0-9-]+[0-9])"),
}
_NON_TRIGGER_BYTES = bytes(set(range(256)) - set(b"0123456789@_"))
_CANDIDATE = re.compile(
    r"(?<![\w@.+/-])(?=[\w.+/-]*?[0-9@_])@?\w(?:[\w@.+/-]*\w(?: [0-9]{2,}\b)*)?"
)
_SEED_START = re.compile(r"(?<!\w)\w|[^\w\s]")
_SEED_STOP = re.compile(r"\w(?!\w)|[^\w\s]")
_DATE_OR_AMOUNT = re.compile(
    r"\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{2,4}|\d+\.\d+"
)
_CONTEXT_WORD = re.compile(r"\W*\w+")
_MIN_DISTINCTIVE_CHARS = 6
_SEED_FILTER_SLOTS = 2**22
# Provisional kinds, promoted to `LEARNED_KIND` by context alone or by a seed match, respectively.
_SHORT, _SIEVED = "short", "sieved"
_CONTEXT_CHARS = 80
_MENTIONS_SCHEMA = """found array<struct<
    kind string, start int, stop int, value string, patterns array<string>>>"""


class Settings(NamedTuple):
    """Settings for trust propagation, which runs for at most ``rounds`` iterations.

    Only reliable patterns propagate trust. A pattern is reliable if it extracts at least
    ``min_support`` distinct trusted values and the mean trust of all its values, smoothed with one
    extra zero-trust value, is at least ``min_confidence``.
    """

    rounds: int = 3
    min_support: int = 3
    min_confidence: float = 0.6


class _SeedFilter(NamedTuple):
    """Fixed-size, single-hash Bloom filter of the seeds. A later join drops false positives."""

    lengths: list[int]
    slots: np.ndarray

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        stops = {match.end() for match in _SEED_STOP.finditer(text)}
        for start in (match.start() for match in _SEED_START.finditer(text)):
            for stop in stops.intersection(start + length for length in self.lengths):
                if self.slots[
                    zlib.crc32(text[start:stop].encode()) % _SEED_FILTER_SLOTS
                ]:
                    yield start, stop


def find_pii(
    docs: DataFrame, seeds: DataFrame | None = None, settings: Settings = Settings()
) -> DataFrame:
    """Add ``pii_spans``, an array of ``(kind, start, stop)`` sorted by start and then by kind.

    Offsets are in code points. Each rule returns its leftmost non-overlapping matches, excluding
    those that fail validation. Learned spans never overlap rule matches. ``seeds`` supplies
    additional known identifiers in a ``value`` column. These are matched regardless of format, but
    not inside a longer word. Duplicate texts do not increase a pattern's support. Null or empty
    texts have no spans.
    """
    return with_array_column(
        docs, _find_spans_by_row(docs, seeds, settings), "pii_spans"
    )


def mask_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: Settings = Settings(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span that :func:`find_pii` detects in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. If given, ``length_column`` is
    updated with the new length of each changed text. No columns are added, and nulls stay null.
    """

    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and _mask_spans(text, row_spans) for text, row_spans in pairs],
            pa.string(),
        )

    def build_updates(annotation: Column) -> Column:
        text_to_mask = when(annotation.isNotNull(), text_bytes())
        masked = arrow_udf(mask_batch, "string")(text_to_mask, annotation["pii_spans"])
        updates = {"text": masked} | (
            {length_column: F.length(masked)} if length_column else {}
        )
        return struct(
            *(coalesce(value, name).alias(name) for name, value in updates.items())
        )

    return annotate(docs, _find_spans_by_row(docs, seeds, settings), build_updates)


def find_rule_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, stop)`` for each regex rule match that passes validation."""
    for kind, rule in _RULES.items():
        if kind != "email" or "@" in text:
            for match in rule.finditer(text):
                if match["full"] and _is_valid(kind, match[0]):
                    yield kind, *match.span()


def _find_spans_by_row(
    docs: DataFrame, seeds: DataFrame | None, settings: Settings
) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        seed_filter = BroadcastModel(
            docs.sparkSession, None if seeds is None else _build_seed_filter(seeds)
        )
        mentions_col = apply_text_udf(
            lambda chunk: [[_extract_mentions(t, seed_filter.value) for t in chunk]],
            _MENTIONS_SCHEMA,
        )
        mentions = scratch.pin(
            docs.select(*row_key(), mentions_col.alias("listed"))
            .select("id", "variant", inline("listed.found"))
            .withColumn("value", xxhash64("value"))
            .withColumn(
                "patterns", transform("patterns", lambda pattern: xxhash64(pattern))
            )
        )
        is_rule_match = col("kind").isin(*RULE_KINDS)
        known_values = mentions.filter(is_rule_match).select("value")
        distinctive = mentions.filter(~col("kind").isin(_SHORT, _SIEVED))
        if seeds is not None:
            seed_hashes = seeds.select(
                xxhash64(col("value").cast("string")).alias("value")
            )
            seed_matches = mentions.filter(col("kind") == _SIEVED).join(
                seed_hashes, "value", "semi"
            )
            known_values, distinctive = known_values.union(
                seed_hashes
            ), distinctive.unionByName(seed_matches)
        edges = scratch.pin(
            distinctive.select(explode("patterns").alias("pattern"), "value").distinct()
        )
        trusted, count = scratch.pin_and_count(
            known_values.distinct().withColumn("trust", lit(1.0))
        )
        reliable_patterns = edges.select("pattern").limit(0)
        for _ in range(settings.rounds):
            prev_count, reliable_patterns = count, scratch.pin(
                _find_reliable_patterns(edges, trusted, settings)
            )
            trusted, count = scratch.pin_and_count(
                _propagate_trust(edges, trusted, reliable_patterns)
            )
            if count == prev_count:
                break

        short_matches = (
            mentions.filter(col("kind") == _SHORT)
            .withColumn("pattern", explode("patterns"))
            .join(reliable_patterns, "pattern", "semi")
        )
        learned_mentions = (
            distinctive.filter(~is_rule_match)
            .join(trusted, "value", "semi")
            .unionByName(short_matches.drop("pattern"))
            .withColumn("kind", lit(LEARNED_KIND))
        )
        kind_rank = array_position(lit([*RULE_KINDS, LEARNED_KIND]), col("kind"))
        sorted_spans = sort_array(
            collect_set(struct("start", kind_rank, "kind", "stop"))
        )
        return pin(
            mentions.filter(is_rule_match)
            .unionByName(learned_mentions)
            .groupBy("id", "variant")
            .agg(transform(sorted_spans, _span_struct).alias("pii_spans"))
        )


def _span_struct(mention: Column) -> Column:
    return struct(*(mention[name].alias(name) for name in ("kind", "start", "stop")))


def _find_reliable_patterns(
    edges: DataFrame, trusted: DataFrame, settings: Settings
) -> DataFrame:
    """Score patterns by their values' trust and keep those with enough support and confidence."""
    return (
        edges.join(trusted, "value", "left")
        .groupBy("pattern")
        .agg(
            F.count("trust").alias("support"),
            (F.sum("trust") / (F.count("*") + 1)).alias("trust"),
        )
        .withColumn("trust", F.round("trust", 9))
        .filter(col("support") >= settings.min_support)
        .filter(col("trust") >= settings.min_confidence)
    )


def _propagate_trust(
    edges: DataFrame, trusted: DataFrame, reliable_patterns: DataFrame
) -> DataFrame:
    """Set each value's trust to the maximum of its own score and its reliable patterns' scores."""
    return (
        lookup(edges, reliable_patterns, ["pattern"], "inner", spread_by="value")
        .select("value", "trust")
        .unionByName(trusted)
        .groupBy("value")
        .agg(F.max("trust").alias("trust"))
    )


def _build_seed_filter(seeds: DataFrame) -> _SeedFilter:
    values = seeds.select(col("value").cast("string")).filter("value <> ''")
    lengths = values.select(F.length("value")).distinct().collect()
    slot_ids = values.select(
        crc32(col("value").cast("binary")) % _SEED_FILTER_SLOTS
    ).distinct()
    slots = np.zeros(_SEED_FILTER_SLOTS, bool)
    slots[slot_ids.toArrow()[0].to_numpy()] = True
    return _SeedFilter([row[0] for row in lengths], slots)


def _extract_mentions(data: bytes, seed_filter: _SeedFilter | None) -> list[tuple]:
    """Extract rule matches, candidates and possible seed matches with their context patterns."""
    if seed_filter is None and not data.translate(None, _NON_TRIGGER_BYTES):
        return []
    text = data.decode(errors="replace")
    spans, rule_mask = list(find_rule_spans(text)), np.zeros(len(text), bool)
    for _, start, stop in spans:
        rule_mask[start:stop] = True
    candidates = [
        (
            _SHORT if len(match[0]) < _MIN_DISTINCTIVE_CHARS else LEARNED_KIND,
            *match.span(),
        )
        for match in _CANDIDATE.finditer(text)
        if not _DATE_OR_AMOUNT.fullmatch(match[0])
    ]
    if seed_filter is not None:
        candidates += [(_SIEVED, *span) for span in seed_filter.spans(text)]
    spans += [(kind, a, b) for kind, a, b in candidates if not rule_mask[a:b].any()]
    return [
        (kind, a, b, text[a:b], _extract_context_patterns(text, a, b))
        for kind, a, b in spans
    ]


def _extract_context_patterns(text: str, start: int, stop: int) -> list[str]:
    """Return the context patterns around a mention, preserving punctuation.

    A pattern is one or two words before the mention, two words after it, or one on each side.
    """

    def tokenize_context(context: str) -> list[str]:
        return _CONTEXT_WORD.findall(
            re.sub(r"\s+", " ", re.sub(r"\d+", "0", context.lower()))
        )[:2]

    before = tokenize_context(text[max(start - _CONTEXT_CHARS, 0) : start][::-1])
    after = tokenize_context(text[stop : stop + _CONTEXT_CHARS])
    return [
        f"{''.join(before[:n_left])[::-1]}\0{''.join(after[:n_right])}"
        for n_left, n_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_left <= len(before) and n_right <= len(after)
    ]


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _mask_spans(data: bytes, spans: list[dict]) -> str:
    text = data.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["stop"])
    return "".join([*parts, text[cursor:]])
