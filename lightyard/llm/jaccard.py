"""Exact document similarity join using Jaccard distance as the metric.

Pivots partition a region into Voronoi cells, and the triangle inequality determines which documents
outside a cell must be replicated to it. Spark recursively splits every region too large for a task,
and each task continues locally until all links are found (Jacox and Samet, "Metric space similarity
joins", 2008). A region that pivots fail to shrink falls back to a tiled join, so no pairs are
missed.

Unrelated texts are all at distance 1 from each other and from any pivot, so the triangle inequality
cannot prune them. The initial regions are therefore based on shared shingles; see :mod:`.shingles`.
Identical texts are deduplicated before any comparison.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    isnull,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from lightyard.llm.batches import arrow_schema, unique_column_name, with_struct_fields
from lightyard.llm.shingles import first_regions, low_shingles, screen, shingle_sets
from lightyard.llm.voronoi import Cell, MetricSpace
from lightyard.operators.graphs import component_labels
from lightyard.operators.lookups import lookup
from lightyard.session import Scratch, pin

_MIN_PROGRESS = 0.1
# Shuffle shingles in at most this many passes to limit peak disk usage.
_STEPS = 3
_LINK_SCHEMA = "a bigint, b bigint, distance double"
_ASSIGNMENT_SCHEMA = """role string, region bigint, pivot bigint, id bigint, size int, centrality double,
    distance double, parent_size bigint"""


class Settings(NamedTuple):
    """Join settings. Documents link if they share ``percent`` of their distinct ``width``-word shingles.

    The other settings do not affect results. A region is split using ``pivots`` pivots if it exceeds
    ``task_bytes`` of text or ``task_texts`` texts, since a join can be quadratic in the text count.
    """

    percent: int = 75
    width: int = 5
    task_bytes: int = 2**21
    task_texts: int = 200
    pivots: int = 8


def find_components(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest connected id).

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    width forms one shingle. A null or blank text has no shingles or links and forms its own
    component. Near-duplicates connected through a pivot are not compared pairwise.
    """
    is_blank = col("n_shingles") == 0
    return _join_to_docs(docs, _find_text_components(docs, settings)).select(
        "doc_id",
        "n_shingles",
        when(is_blank, col("doc_id"))
        .otherwise(col("component_id"))
        .alias("component_id"),
    )


def deduplicate(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep one unmodified row per connected component: the lowest by id, then by digest.

    Null and blank texts are retained, but rows with the same id and text are kept only once.
    """
    text_components = _find_text_components(docs, settings)
    retained_keys = (
        _join_to_docs(docs, text_components)
        .filter("n_shingles = 0 OR (doc_id <=> component_id AND digest = first_digest)")
        .select(struct("doc_id", "digest"))
    )
    key = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key, struct("doc_id", _text_digest()))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        keyed_docs.join(retained_keys.toDF(key), key, "semi")
        .withColumn(key, row_number == 1)
        .filter(key)
        .drop(key)
    )


def find_similar_pairs(
    docs: DataFrame, settings: Settings = Settings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a document-to-representative mapping.

    Pairs are ``(doc_a, doc_b, similarity)``, with the lower id in ``doc_a``. A text is identified by
    its ``representative``, the lowest id with that text; the mapping gives this for each ``doc_id``.
    """
    with Scratch(docs.sparkSession) as scratch:
        texts = _get_distinct_texts(scratch, docs, settings)
        representatives = pin(texts.select("digest", "id", "representative"))
        links = (
            _SimilarityJoin(scratch, settings, every_link=True)
            .links(docs, texts)
            .selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b", "1 - distance AS similarity"
            )
            .distinct()
            .join(representatives.selectExpr("id AS a", "representative AS x"), "a")
            .join(representatives.selectExpr("id AS b", "representative AS y"), "b")
        )
        pairs = pin(
            links.selectExpr(
                "least(x, y) AS doc_a",
                "if(x = least(x, y), y, x) AS doc_b",
                "similarity",
            )
        )
    return pairs, _join_to_docs(docs, representatives).select(
        "doc_id", "representative"
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _join_to_docs(docs: DataFrame, text_lookup: DataFrame) -> DataFrame:
    return lookup(
        docs.select("doc_id", _text_digest()),
        text_lookup,
        ["digest"],
        "inner",
        spread_by="doc_id",
    )


def _get_distinct_texts(
    scratch: Scratch, docs: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``id``, ``representative``, ``n_shingles`` and ``may_link`` for each ``digest``."""
    if not 0 < settings.percent <= 100:
        raise ValueError("percent must be from 1 to 100.")
    shingled_docs = with_struct_fields(
        docs.select("doc_id", "text", _text_digest()),
        low_shingles(settings.width, settings.percent),
    )
    doc_features = scratch.pin(shingled_docs.drop("text"))
    texts = scratch.pin(
        doc_features.groupBy("digest", "n_shingles", "n_low")
        .agg(F.min("doc_id").alias("representative"))
        .transform(screen, doc_features, settings.percent)
        .withColumn("id", monotonically_increasing_id())
    )
    scratch.release(doc_features)
    return texts


def _get_candidate_texts(
    docs: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Return the distinct texts that may have a match, with their ``text`` and ``size``."""
    size = greatest(length("text"), lit(settings.task_bytes // settings.task_texts))
    return (
        docs.groupBy(_text_digest())
        .agg(first("text").cast("binary").alias("text"))
        .join(texts.filter("may_link"), "digest")
        .select("id", "n_shingles", "text", size.alias("size"))
    )


def _find_text_components(docs: DataFrame, settings: Settings) -> DataFrame:
    """Return ``digest``, ``n_shingles``, ``component_id`` and ``first_digest`` per distinct text."""
    with Scratch(docs.sparkSession) as scratch:
        texts = _get_distinct_texts(scratch, docs, settings)
        links = _SimilarityJoin(scratch, settings, every_link=False).links(docs, texts)
        labels = component_labels(links.select("a", "b")).toDF("id", "label")
        sort_key = struct(isnull("representative"), "representative", "digest")
        linked_texts = scratch.pin(
            texts.join(labels, "id").select("id", "label", sort_key.alias("own"))
        )
        component_min_keys = linked_texts.groupBy("label").agg(
            F.min("own").alias("first")
        )
        linked_texts = lookup(
            linked_texts, component_min_keys, ["label"], "inner", spread_by="id"
        )
        min_key = coalesce("first", sort_key)
        return pin(
            texts.join(linked_texts, "id", "left").select(
                "digest",
                "n_shingles",
                min_key["representative"].alias("component_id"),
                min_key["digest"].alias("first_digest"),
            )
        )


class _SimilarityJoin:
    def __init__(self, scratch: Scratch, settings: Settings, every_link: bool):
        self.scratch = scratch
        self.settings = settings
        self.every_link = every_link

    def links(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return all links or a spanning subset as ``(a, b, distance)``, possibly with duplicates."""
        scratch, settings = self.scratch, self.settings
        shingles_per_pass = (
            texts.agg(F.sum("n_shingles")).first()[0] or 0
        ) // _STEPS + 1
        candidates = scratch.pin(_get_candidate_texts(docs, texts, settings))
        members = scratch.pin(
            first_regions(
                scratch, candidates, settings.width, settings.percent, shingles_per_pass
            )
        )
        texts = scratch.pin(candidates.join(members, "id", "semi").select("id", "text"))
        scratch.release(candidates)
        members = members.withColumn("parent_size", lit(2**62))
        should_split = (col("region_size") > settings.task_bytes) & (
            col("region_size") <= (1 - _MIN_PROGRESS) * col("parent_size")
        )
        links, join_inputs = [], []
        while True:
            region_sizes = members.groupBy("region").agg(
                F.sum("size").alias("region_size")
            )
            members = lookup(members, region_sizes, ["region"], "inner", spread_by="id")
            members, n_to_split = scratch.pin_and_count(
                members.filter("region_size > size"), should_split
            )
            leaf_members = members.filter(~should_split)
            join_inputs.append(
                leaf_members.selectExpr(
                    "region", "'both' AS role", "id", "size", "0d AS distance"
                )
            )
            if not n_to_split:
                break
            assignments = scratch.pin(self._divide(members.filter(should_split), texts))
            links.append(
                assignments.filter("role = 'link'").select("pivot", "id", "distance")
            )
            boundary_inputs = assignments.filter("role IN ('inside', 'window')")
            join_inputs.append(
                boundary_inputs.select(
                    xxhash64("pivot", "region"), "role", "id", "size", "distance"
                )
            )
            # A cell is already connected through its pivot, so recurse only if all links are needed.
            pending_roles = ["rest", "inside"] if self.every_link else ["rest"]
            members = (
                assignments.filter(col("role").isin(pending_roles))
                .withColumn("region", xxhash64("region", "pivot"))
                .select("region", "id", "size", "centrality", "parent_size")
            )
        return reduce(
            DataFrame.union,
            links,
            self._join_tiles(reduce(DataFrame.union, join_inputs), texts),
        )

    def _parts(self, size: Column) -> Column:
        return ceil(size / self.settings.task_bytes).cast("int")

    def _divide(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Select each region's pivots, replicate them to its partitions and assign members to cells."""
        settings = self.settings
        every_link = self.every_link
        schema = arrow_schema(_ASSIGNMENT_SCHEMA)
        pivots = members.groupBy("region", pmod(xxhash64("id"), settings.pivots)).agg(
            max_by("id", struct("centrality", "id")).alias("id")
        )
        n_partitions = self._parts(col("region_size"))
        target_partitions = when(
            col("is_pivot"), sequence(lit(0), n_partitions - 1)
        ).otherwise(array(pmod(F.hash("id"), n_partitions)))

        def assign_to_cells(partition: pa.Table) -> pa.Table:
            space = _build_metric_space(partition, settings, every_link)
            is_pivot = partition["is_pivot"].is_valid().to_numpy()
            cells, unassigned = space.divide(
                np.flatnonzero(is_pivot), np.flatnonzero(~is_pivot)
            )
            assignments = [("link", *link) for link in space.links]
            assignments += [("rest", None, member, None) for member in unassigned]
            for cell in cells:
                assignments += [
                    ("inside", cell.pivot, *entry)
                    for entry in zip(cell.inside, cell.inside_distances)
                ]
                assignments += [
                    ("window", cell.pivot, *entry)
                    for entry in zip(cell.window, cell.window_distances)
                ]
            if not assignments:
                return schema.empty_table()
            roles, pivot_rows, member_rows, distances = map(list, zip(*assignments))
            metadata = partition.drop_columns("text").take(member_rows)
            pivot_ids = partition["id"].take(pa.array(pivot_rows, pa.int64()))
            columns = [
                metadata["region"],
                pivot_ids,
                metadata["id"],
                metadata["size"],
                metadata["centrality"],
            ]
            return pa.table(
                [roles, *columns, distances, metadata["region_size"]], schema
            )

        return (
            members.join(
                pivots.selectExpr("region", "id", "true AS is_pivot"),
                ["region", "id"],
                "left",
            )
            .join(texts, "id")
            .withColumn("part", explode(target_partitions))
            .groupBy("region", "part")
            .applyInArrow(assign_to_cells, _ASSIGNMENT_SCHEMA)
        )

    def _join_tiles(self, join_input: DataFrame, texts: DataFrame) -> DataFrame:
        """Self-join regions and join cells with their windows, in task-sized tiles."""
        settings = self.settings
        every_link = self.every_link
        schema = arrow_schema(_LINK_SCHEMA)
        role = col("role")
        part = col("part")
        other_part = col("other")
        grid_shapes = join_input.groupBy("region").agg(
            self._parts(F.sum(when(role != "window", col("size")))).alias("rows"),
            self._parts(F.sum(when(role != "inside", col("size")))).alias("columns"),
        )

        def join_tile(tile: pa.Table) -> pa.Table:
            space = _build_metric_space(tile, settings, every_link)
            roles, ids, pivot_distances = (
                tile[name].to_numpy() for name in ("role", "id", "distance")
            )
            inside, window, both = (
                np.flatnonzero(roles == r) for r in ("inside", "window", "both")
            )
            space.join_within(both, settings.pivots)
            space.join_across(
                Cell(
                    -1, inside, pivot_distances[inside], window, pivot_distances[window]
                )
            )
            links = [
                {"a": ids[a], "b": ids[b], "distance": distance}
                for a, b, distance in space.links
            ]
            return pa.Table.from_pylist(links, schema)

        return (
            lookup(
                join_input, grid_shapes.dropna(), ["region"], "inner", spread_by="id"
            )
            .join(texts, "id")
            .withColumn(
                "part", expr("pmod(hash(id), if(role = 'window', `columns`, `rows`))")
            )
            .withColumn(
                "other",
                expr(
                    "explode(sequence(0, if(role = 'window', `rows`, `columns`) - 1))"
                ),
            )
            .withColumn(
                "role",
                when((role != "both") | (part == other_part), role)
                .when(part < other_part, "inside")
                .otherwise("window"),
            )
            .withColumn(
                "tile",
                when(role == "window", array(other_part, part)).otherwise(
                    array(part, other_part)
                ),
            )
            .select("region", "tile", "role", "id", "distance", "text")
            .groupBy("region", "tile")
            .applyInArrow(join_tile, _LINK_SCHEMA)
        )


def _build_metric_space(
    table: pa.Table, settings: Settings, every_link: bool
) -> MetricSpace:
    sets = shingle_sets(table["text"].to_pylist(), settings.width)
    return MetricSpace(sets, settings.percent, every_link)
