"""Quality filters with adaptive thresholds per language and source. No Python runs on executors.

A value that is normal for one source is an outlier in another, so each metric's thresholds come
from its distribution in the document's group. The distribution is stored as a sketch with
logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019): a small table of counts that estimates
any quantile to within 1%, is independent of row order, and can be merged by adding counts.

Thresholds lie a multiple of the interquartile range (IQR) beyond the quartiles rather than at a
fixed percentile, so a group without outliers loses no rows. When Q1 equals Q3, the spread comes
from the p1-p99 range. Outliers can only widen the spread up to a cap, as long as they make up less
than a quarter of the group.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from lightyard.functions.arrays import bind, evaluate_once
from lightyard.llm.batches import row_key, unique_column_name
from lightyard.llm.text import WORD
from lightyard.operators.lookups import lookup
from lightyard.session import pin

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_BUCKET_RATIO = 1.02
_SMALLEST_VALUE = 1e-6
_QUANTILES = {"q1": 0.25, "q3": 0.75, "p1": 0.01, "p99": 0.99}


class QualityRule(NamedTuple):
    """An outlier rule on the ratio ``part / whole``, with ``least_spread`` as a floor on the IQR.

    When Q1 equals Q3, the p1-p99 range is used instead if it is smaller than ``least_spread``.
    """

    part: str
    whole: str
    least_spread: float
    limits_low: bool = False
    limits_high: bool = True


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.5, limits_low=True),
    "symbols": QualityRule("n_symbols", "n_words", 0.025),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.125),
    "echoes": QualityRule("n_echoes", "n_words", 0.075),
    "capitals": QualityRule("n_capitals", "word_chars", 0.05),
}


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, row key and the counts used by the rules.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by an 8-gram that occurs more than once in the text, and ``n_echoes`` counts words
    equal to the previous word. All counts are zero for a null text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_echoes": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    key_cols = ["doc_id", "lang", "source", "row_key"]
    return (
        docs.select(*key_cols[:3], struct(*row_key()), coalesce(text, lit("")))
        .toDF(*key_cols, "text")
        .withColumn(
            "lines",
            evaluate_once(F.filter(split(text, "\n"), lambda line: line.rlike(WORD))),
        )
        .withColumn("words", evaluate_once(regexp_extract_all(text, lit(WORD), 0)))
        .select(
            *key_cols,
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
        .withColumn(
            "base_failed",
            (col("n_words") < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")),
        )
    )


def sketch(metrics: DataFrame) -> DataFrame:
    """Build a ``(lang, source, rule, bucket, n)`` sketch of documents that pass the fixed rules."""
    value = greatest("value", lit(_SMALLEST_VALUE))
    return (
        metrics.filter(~col("base_failed"))
        .select("lang", "source", explode(_ratios()).alias("rule", "value"))
        .withColumn("bucket", F.round(log(value) / math.log(_BUCKET_RATIO)).cast("int"))
        .groupBy("lang", "source", "rule", "bucket")
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing bucket counts, equivalent to sketching all their documents at once."""
    combined = reduce(DataFrame.unionByName, sketches)
    return combined.groupBy("lang", "source", "rule", "bucket").agg(
        F.sum("n").alias("n")
    )


def estimate_quantiles(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return ``n_docs``, ``q1``, ``q3``, ``p1`` and ``p99`` per rule, grouped by ``group_cols``."""
    group_window = Window.partitionBy(*group_cols, "rule")

    def quantile(probability: float) -> Column:
        eligible_bucket = when(
            col("so_far") >= probability * col("n_docs"), col("bucket")
        )
        return F.pow(lit(_BUCKET_RATIO), F.min(eligible_bucket))

    return (
        sketches.groupBy(*group_cols, "rule", "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumn("so_far", F.sum("n").over(group_window.orderBy("bucket")))
        .withColumn("n_docs", F.sum("n").over(group_window))
        .groupBy(*group_cols, "rule", "n_docs")
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in _QUANTILES.items()
            )
        )
    )


def evaluate_quality(
    docs: DataFrame,
    prior_sketch: DataFrame | None = None,
    reach: float = 4.0,
    min_docs: int = 100,
) -> DataFrame:
    """Return the output of :func:`compute_metrics` with ``failed_rules`` and ``kept`` added.

    A document is kept unless ``base_failed`` is true or a ratio lies more than ``reach`` IQRs
    outside the quartiles for its language and source. Groups with fewer than ``min_docs`` documents
    fall back to the language-level sketch, then to the corpus-level one. A null language or source
    forms its own group. ``prior_sketch`` is a stored sketch of previous batches to merge in.
    """
    metrics = pin(compute_metrics(docs))
    sketches = sketch(metrics)
    sketches = pin(
        sketches if prior_sketch is None else merge_sketches(sketches, prior_sketch)
    )

    quantiles = struct(*_QUANTILES)
    levels = {"of_source": ["lang", "source"], "of_language": ["lang"], "of_corpus": []}
    for name, group_cols in levels.items():
        group_key = struct(lit(name).alias("level"), *group_cols).alias("group")
        group_quantiles = (
            estimate_quantiles(sketches, group_cols)
            .filter(col("n_docs") >= (min_docs if group_cols else 0))
            .groupBy(group_key)
            .agg(map_from_entries(collect_list(struct("rule", quantiles))).alias(name))
        )
        metrics = lookup(
            metrics.select("*", group_key),
            group_quantiles,
            ["group"],
            "left",
            spread_by="row_key",
        )
        metrics = metrics.drop("group")

    def is_outlier(rule: Column, value: Column) -> Column:
        bounds = _outlier_bounds(rule, coalesce(*levels)[rule], reach)
        return (value < bounds["low"]) | (value > bounds["high"])

    return (
        metrics.withColumn("failed_rules", map_keys(map_filter(_ratios(), is_outlier)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(*levels)
    )


def filter_by_quality(docs: DataFrame, **settings: object) -> DataFrame:
    """Return the input rows, unchanged, that pass :func:`evaluate_quality` with ``settings``."""
    join_key = unique_column_name(docs, "key")
    passing_keys = (
        evaluate_quality(docs, **settings)
        .filter("kept")
        .select(struct("row_key.*", "lang", "source"))
    )
    keyed_docs = docs.withColumn(join_key, struct(*row_key(), "lang", "source"))
    return keyed_docs.join(passing_keys.toDF(join_key), join_key, "semi").drop(join_key)


def _ratios() -> Column:
    entries = (
        (lit(name), try_divide(rule.part, rule.whole)) for name, rule in RULES.items()
    )
    return create_map(*(column for entry in entries for column in entry))


def _outlier_bounds(rule: Column, quantiles: Column, reach: float) -> Column:
    """Compute a metrics row's outlier bounds from its group's quantiles. An unbounded side is null."""

    def get_rule_field(field: str, as_column: Callable[..., Column] = lit) -> Column:
        values = [as_column(getattr(rule_spec, field)) for rule_spec in RULES.values()]
        return map_from_arrays(lit(list(RULES)), array(*values))[rule]

    q1 = quantiles["q1"]
    q3 = quantiles["q3"]
    min_spread = get_rule_field("least_spread")
    # A ratio of counts changes in steps of 1 / denominator, so use that as a floor on the range.
    outer_range = greatest(
        quantiles["p99"] - quantiles["p1"],
        try_divide(lit(1), get_rule_field("whole", col)),
    )
    margin = reach * when(q1 == q3, least(outer_range, min_spread)).otherwise(
        greatest(q3 - q1, min_spread)
    )
    return struct(
        when(get_rule_field("limits_low"), q1 - margin).alias("low"),
        when(get_rule_field("limits_high"), q3 + margin).alias("high"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, verifying hash matches against the actual text."""

    def double_window(hashes: Column, width: int) -> Column:
        def combine_halves(half_hashes: Column) -> Column:
            halves = (
                F.slice(half_hashes, start, size(half_hashes) - width)
                for start in (1, 1 + width)
            )
            return zip_with(*halves, lambda left, right: F.hash(left, right))

        return bind(hashes, combine_halves)

    def extract_ngram(packed_entry: Column) -> Column:
        start = packed_entry.bitwiseAND(2**32 - 1).cast("int")
        ngram = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        window_size = lit(REPEAT_WINDOW)
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), window_size)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = reduce(
        double_window, (1, 2, 4), transform(words, lambda word: F.hash(word))
    )
    packed_entries = transform(
        hashes, lambda value, start: value.cast("bigint") * 2**32 + start
    )
    candidates = _entries_with_duplicate_keys(
        packed_entries, lambda entry: shiftright(entry, 32)
    )
    repeats = _entries_with_duplicate_keys(
        transform(candidates, extract_ngram), lambda entry: entry["words"]
    )
    total = bind(sort_array(repeats["start"]), count_covered_words)
    return when(size(words) > REPEAT_WINDOW, total).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return entries with a non-unique ``key``. Sorting the entries must also order them by key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key = key(get(sorted_entries, i - 1))
            next_key = key(get(sorted_entries, i + 1))
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return bind(sort_array(entries), filter_duplicates)
