"""Mix sources to target weights using Pareto order sampling. No Python runs on executors.

A source upsampled to 2.4 times its word count contributes two full copies of every document. For
the remainder, each document gets an inclusion probability, which may favor longer documents. Those
with probability 1 are always selected. The others are ranked by random odds divided by inclusion
odds and selected in rank order (Rosén, "On sampling with probability proportional to size", 1997).
The sample size is fixed in words, so a source misses its target by at most half a document.

No window function runs over all documents of a source. Running totals are computed on aggregates
per distinct size and per rank bin, and documents are only sorted within their bin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lightyard.llm.batches import row_key, unique_column_name
from lightyard.llm.text import WORD
from lightyard.operators.lookups import lookup
from lightyard.session import Scratch, pin

_RANK_BINS = 2**14

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix. Requires a ``source`` column.

    The word budget is ``share`` times the word count of ``docs``. ``weights`` is either a mapping
    from source to weight, where omitted sources are excluded, or a sequence assigned round-robin
    to the sources in code point order, nulls last. Each target is capped at ``max_copies`` times
    the source size, and the excess is redistributed to the other sources by weight. Inclusion
    probability is proportional to ``size ** length_bias``, so 0 weights all lengths equally.

    Returns ``doc_id``, ``source``, ``row_key``, ``size`` (words), ``source_size``, ``target``,
    ``inclusion`` and ``copies`` per row. Null or blank texts are never selected. Duplicate rows
    are sampled together. The result depends only on the rows and ``seed``, not on partitioning.
    """
    size = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("bigint")
    with Scratch(docs.sparkSession) as scratch:
        # Wrap the source in a struct to make it a null-safe join key.
        sampling_units = scratch.pin(
            docs.select("doc_id", struct("source"), struct(*row_key()), size)
            .toDF("doc_id", "origin", "row_key", "size")
            .groupBy("doc_id", "origin", "row_key", "size")
            .agg(count("*").alias("rows"), F.sum("size").alias("words"))
        )
        by_size = scratch.pin(
            sampling_units.groupBy("origin", "size").agg(F.sum("words").alias("words"))
        )
        sources = by_size.groupBy("origin").agg(F.sum("words").alias("source_size"))
        targets = scratch.pin(
            _compute_targets(_with_weights(sources, weights), share, max_copies)
        )
        scales = _compute_inclusion_scales(by_size, targets, length_bias)
        ranked = scratch.pin(
            _with_sampling_rank(
                lookup(
                    sampling_units, scales, ["origin"], "inner", spread_by="row_key"
                ),
                length_bias,
                seed,
            )
        )
        copies = when(
            col("size") > 0, col("whole") + col("drawn").cast("int")
        ).otherwise(0)
        return pin(
            _mark_sampled(ranked)
            .withColumn("repeat", explode(sequence(lit(1), "rows")))
            .select(
                *(
                    "doc_id",
                    "origin.source",
                    "row_key",
                    "size",
                    "source_size",
                    "target",
                ),
                *("inclusion", copies.cast("int").alias("copies")),
            )
        )


def mix(docs: DataFrame, weights: Weights, **settings: float) -> DataFrame:
    """Sample and replicate rows according to :func:`plan_mix`, adding a 1-based ``copy`` index."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        plan_mix(docs, weights, **settings)
        .filter("copies > 0")
        .select(
            struct("row_key.*", "source").alias(key_col),
            col("copies").alias(copies_col),
        )
        .distinct()
    )
    return (
        docs.withColumn(key_col, struct(*row_key(), "source"))
        .join(copy_counts, key_col)
        .withColumn("copy", explode(sequence(lit(1), copies_col)))
        .drop(key_col, copies_col)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_col = col("origin.source")
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0.")
    if isinstance(weights, Mapping):
        cases = (
            when(source_col.eqNullSafe(source), w) for source, w in zip(weights, values)
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    source_index = row_number().over(Window.orderBy(source_col.asc_nulls_last())) - 1
    return sources.withColumn("weight", lit(values)[source_index % len(values)])


def _water_filling_level(
    budget: Column, cap: Column, weight: Column, window: Window
) -> Column:
    """Find the level at which ``min(cap, level * weight)`` sums to ``budget`` over ``window``.

    Rows saturate in order of ``cap / weight``. Each row yields a candidate level by assuming that
    only the preceding rows are capped. No candidate exceeds the true level and one is exact, so
    the maximum is the solution.
    """
    ordered = window.orderBy(try_divide(cap, weight).asc_nulls_last(), cap)
    preceding_cap = (
        F.sum(cap).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    preceding_weight = (
        F.sum(weight).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - weight
    )
    full_frame = ordered.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_weight = F.sum(weight).over(full_frame)
    level = when(
        weight > 0, try_divide(budget - preceding_cap, total_weight - preceding_weight)
    )
    return coalesce(F.max(level).over(window), lit(0.0))


def _compute_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count, split into ``whole`` copies and ``rest`` words."""
    global_window = Window.partitionBy()
    size = col("source_size")
    weight = col("weight")
    level = _water_filling_level(
        share * F.sum(size).over(global_window),
        max_copies * size,
        weight,
        global_window,
    )
    return (
        sources.withColumn("target", least(max_copies * size, level * weight))
        .withColumn("whole", floor(coalesce(try_divide("target", size), lit(0))))
        .withColumn("rest", col("target") - col("whole") * size)
    )


def _compute_inclusion_scales(
    by_size: DataFrame, targets: DataFrame, length_bias: float
) -> DataFrame:
    """Return ``targets`` with the probability ``scale`` that samples ``rest`` words on average."""
    weight = col("words") * F.pow("size", length_bias)
    scale = _water_filling_level(
        col("rest"), col("words"), weight, Window.partitionBy("origin")
    )
    return (
        by_size.join(targets, "origin")
        .select(*targets.columns, scale.alias("scale"))
        .distinct()
    )


def _with_sampling_rank(
    sampling_units: DataFrame, length_bias: float, seed: int
) -> DataFrame:
    """Add ``inclusion``, ``rank`` and ``bin``. The rank is ``q / (1 + q)`` for odds ratio ``q``."""
    inclusion = least(col("scale") * F.pow("size", length_bias), lit(1.0))
    uniform = (shiftrightunsigned(xxhash64("row_key", lit(seed)), 12) + 0.5) / 2**52
    q_num = uniform * (1 - inclusion)
    q_denom = (1 - uniform) * inclusion
    return (
        sampling_units.withColumns(
            {"inclusion": inclusion, "rank": q_num / (q_num + q_denom)}
        )
        # Documents with probability 1 would all have rank 0. Spread them over negative bins, which
        # sort first, to avoid skew.
        .withColumn(
            "rank", when(col("inclusion") < 1, col("rank")).otherwise(-uniform)
        ).withColumn("bin", floor(col("rank") * _RANK_BINS))
    )


def _mark_sampled(ranked: DataFrame) -> DataFrame:
    """Flag as ``drawn`` the first documents by rank whose word total is closest to ``rest``."""
    source_window = Window.partitionBy("origin").orderBy("bin")
    bin_offsets = (
        ranked.groupBy("origin", "bin")
        .agg(F.sum("words").alias("words"))
        .select(
            "origin",
            "bin",
            (F.sum("words").over(source_window) - col("words")).alias("before"),
        )
    )
    bin_window = Window.partitionBy("origin", "bin").orderBy("rank", "row_key")
    midpoint = col("before") + F.sum("words").over(bin_window) - col("words") / 2
    return ranked.join(bin_offsets, ["origin", "bin"]).withColumn(
        "drawn", midpoint < col("rest")
    )
