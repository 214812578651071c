"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Documents and items are split into TF-IDF passages and projected into a latent space; see
:mod:`.latent`. A document passage with high cosine similarity to an item passage is a candidate.
Around each candidate, the longest common subsequence (LCS) measures how much of the item appears in
order, regardless of insertions, deletions and substitutions. The threshold is lower if the item's
answer also appears. Items too short for this are matched exactly.

Items are searched sequentially in blocks of bounded size, each with its own latent space. The index
is broadcast, so the search does not shuffle document text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lightyard.llm.batches import (
    BroadcastModel,
    row_key,
    text_bytes,
    apply_text_udf,
    unique_column_name,
    with_array_column,
)
from lightyard.llm.latent import (
    PASSAGE_WORDS,
    NUM_TERMS,
    Passages,
    TermWeighting,
    compute_idf,
    compute_latent_basis,
    sparse_matmul,
    iter_row_batches,
    hash_words,
)
from lightyard.llm.text import offsets, find_runs, window_hashes
from lightyard.session import Scratch, pin

_PART_WORDS = 96
_CLOSING_WORDS = 5
_RETAINED_ENERGY = 0.9
_MAX_SPAN_RATIO = 1.5
_CHANCE_MATCH_THRESHOLD = 0.01


class Settings(NamedTuple):
    """Match thresholds and search parameters for decontamination.

    A match needs at least ``min_words`` words and a ``min_overlap`` fraction of an item's words, in
    order. The fraction drops to ``min_overlap_with_answer`` if the answer is present. A run of
    ``quote_words`` consecutive words also matches.

    Candidates need a similarity of ``min_cosine`` in a latent space of ``rank`` dimensions,
    computed in ``svd_passes`` passes. Each block holds about ``block_bytes`` of items.
    """

    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 7
    quote_words: int = 13
    min_cosine: float = 0.2
    rank: int = 128
    svd_passes: int = 1
    block_bytes: int = 2**18


class ItemChunk:
    """The word hashes of a benchmark item, or of one chunk of a long item.

    The last ``overlap`` words are shared with the next chunk.
    """

    def __init__(
        self, item_id: object, words: np.ndarray, answer: np.ndarray, overlap: int = 0
    ):
        self.item_id = item_id
        self.words = words
        self.answer = answer
        self.n_own = len(words) - overlap
        self.places: dict[int, int] = {}
        for position, word in enumerate(words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def common_subsequence(self, doc_words: list[int]) -> int:
        """Return the LCS length with ``doc_words``, using bit parallelism (Hyyrö, 2004)."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self.places.get, doc_words)):
            matched = unmatched & position_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return len(self.words) - unmatched.bit_count()

    def is_quoted(self, doc_words: list[int], n: int) -> bool:
        """Return whether ``doc_words`` contains ``n`` consecutive words of this chunk."""

        def ngrams(words: list[int]) -> set[tuple[int, ...]]:
            return set(zip(*(words[shift:] for shift in range(n))))

        has_run = b"\1" * n in bytes(map(self.places.__contains__, doc_words))
        return has_run and not ngrams(doc_words).isdisjoint(ngrams(self.words.tolist()))


class _BenchmarkIndex(NamedTuple):
    """The search index for one block of items. ``probes`` has one column per item passage."""

    parts: list[ItemChunk]
    passages: Passages
    weighting: TermWeighting
    basis: np.ndarray
    probes: np.ndarray


class _Phrase(NamedTuple):
    """A short item. ``is_telling`` is true if it is unlikely to occur in the corpus by chance."""

    item_id: object
    answer: np.ndarray
    is_telling: bool


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add a ``leaks`` array with one ``(item_id, overlap, has_answer, cosine)`` per matched item.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. An item without an answer is
    treated as a completion task whose answer is its last five words. Case and punctuation are
    ignored. Items longer than 96 words are split into equal chunks, and a match on any chunk is a
    leak. Chunks overlap so that every run of ``quote_words`` words falls within a single chunk.

    An item shorter than ``min_words`` must match exactly. If its words are common enough to match
    by chance, the text must also contain its explicit answer, or the item must make up at least
    ``min_overlap`` of the text. Items and texts without words never match.
    """
    return with_array_column(
        docs, _find_leaks_by_row(docs, benchmark, settings), "leaks"
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags and return the rest unchanged."""
    key = unique_column_name(docs, "key")
    leak_keys = _find_leaks_by_row(docs, benchmark, settings).select(
        struct("id", "variant").alias(key)
    )
    return (
        docs.withColumn(key, struct(*row_key())).join(leak_keys, key, "anti").drop(key)
    )


def _find_leaks_by_row(
    docs: DataFrame, benchmark: DataFrame, settings: Settings
) -> DataFrame:
    """Return the row key and ``leaks`` array of each contaminated document."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    leak_type = (
        f"struct<item_id {id_type}, overlap double, has_answer boolean, cosine double>"
    )

    def search(func: Callable, block: object) -> DataFrame:
        index = BroadcastModel(docs.sparkSession, block)
        hits = apply_text_udf(
            lambda t: [func(index.value, t, settings)], f"all array<{leak_type}>"
        )
        hits_by_row = docs.select(*row_key(), hits.alias("leaks"))
        return hits_by_row.select("id", "variant", explode("leaks.all"))

    with Scratch(docs.sparkSession) as scratch:
        idf, n_passages = compute_idf(docs)
        matches = docs.select(
            *row_key(), lit(None).cast(leak_type).alias("leak")
        ).limit(0)
        for items in _iter_benchmark_blocks(benchmark, settings.block_bytes):
            if chunks := list(_parts(items, settings)):
                index = _build_index(docs, chunks, idf, n_passages, settings)
                matches = matches.union(scratch.pin(search(_search_index, index)))
            if phrases := _build_phrase_index(items, idf, n_passages, settings):
                matches = matches.union(scratch.pin(search(_search_phrases, phrases)))
        leaks = sort_array(collect_set("leak")).alias("leaks")
        return pin(matches.groupBy("id", "variant").agg(leaks))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.filter("text IS NOT NULL").select(
        "item_id", text_bytes(), answer.cast("string").cast("binary").alias("answer")
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_bytes
    )
    for block in range(n_blocks):
        block_items = items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block)
        yield sorted(block_items.distinct().collect(), key=repr)


def _spelled(items: list[Row]) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    for item_id, text, answer in items:
        hashes, bounds = hash_words([bytes(text), bytes(answer or b"")])
        yield item_id, *np.split(hashes, [bounds[1]])


def _parts(items: list[Row], settings: Settings) -> Iterator[ItemChunk]:
    for item_id, words, answer in _spelled(items):
        if len(words) >= max(settings.min_words, 1):
            answer = answer if len(answer) else words[-_CLOSING_WORDS:]
            for idx in np.array_split(
                np.arange(len(words)), math.ceil(len(words) / _PART_WORDS)
            ):
                chunk = words[idx[0] : idx[-1] + settings.quote_words]
                yield ItemChunk(item_id, chunk, answer, len(chunk) - len(idx))


def _build_phrase_index(
    items: list[Row], idf: np.ndarray, n_passages: int, settings: Settings
) -> dict[int, dict[int, list[_Phrase]]]:
    """Index the items shorter than ``min_words`` by word count, then by hash."""
    phrases = {}
    n_positions = (n_passages + 1) * PASSAGE_WORDS
    for item_id, words, answer in _spelled(items):
        if 0 < len(words) < settings.min_words:
            probs = 1 / (
                np.expm1(idf[words & (NUM_TERMS - 1)], dtype=np.float64) * PASSAGE_WORDS
            )
            phrase = _Phrase(
                item_id, answer, n_positions * probs.prod() < _CHANCE_MATCH_THRESHOLD
            )
            key = window_hashes(words, len(words)).item()
            phrases.setdefault(len(words), {}).setdefault(key, []).append(phrase)
    return phrases


def _build_index(
    docs: DataFrame,
    chunks: list[ItemChunk],
    idf: np.ndarray,
    n_passages: int,
    settings: Settings,
) -> _BenchmarkIndex:
    """Build a latent-space index over the highest-weighted terms of each item passage.

    The corpus is downweighted so its total weight does not exceed that of the items. Otherwise it
    would dominate, and the space would only distinguish languages and frequent words.
    """
    words = np.concatenate([chunk.words for chunk in chunks])
    passages = Passages(words, offsets([len(chunk.words) for chunk in chunks]))
    tfidf = TermWeighting(idf, np.append(np.arange(NUM_TERMS), -1)).matrix(passages)
    tfidf = tfidf[np.lexsort((-tfidf["weight"], tfidf["row"]))]
    cum_energy = (
        np.cumsum(tfidf["weight"] ** 2, dtype=np.float64) - tfidf["weight"] ** 2
    )
    starts, lengths = find_runs(tfidf["row"])
    terms = np.unique(
        tfidf["column"][
            cum_energy - cum_energy[starts].repeat(lengths) < _RETAINED_ENERGY
        ]
    )

    weighting = TermWeighting(idf, np.full(NUM_TERMS + 1, -1, np.int32))
    weighting.columns[terms[np.argsort(idf[terms], kind="stable")]] = np.arange(
        len(terms)
    )
    matrix = weighting.matrix(passages)
    weight = len(passages.texts) / max(n_passages, len(passages.texts))
    basis = compute_latent_basis(
        docs, weighting, matrix, weight, settings.rank, settings.svd_passes
    )
    # Divide by the squared norm to compensate for the magnitude an item loses in the projection.
    projected = sparse_matmul(matrix, basis, len(passages.texts))
    probes = projected / np.maximum(
        np.square(projected).sum(axis=1, keepdims=True), 1e-6
    )
    return _BenchmarkIndex(chunks, passages, weighting, basis, probes.T.copy())


def _find_candidate_pairs(
    index: _BenchmarkIndex, passages: Passages, min_cosine: float
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(document passage, item passage, cosine)`` for pairs that reach ``min_cosine``."""
    matrix = index.weighting.matrix(passages)
    # Prune passages with too little weight on the items' terms to reach the threshold.
    energies = np.bincount(matrix["row"], matrix["weight"] ** 2)
    for rows, columns, weights in iter_row_batches(
        matrix.compress(energies[matrix["row"]] >= min_cosine**2)
    ):
        cosines = (weights[:, None] @ index.basis.take(columns, axis=0))[
            :, 0
        ] @ index.probes
        hits, probes = np.divmod(
            np.flatnonzero(cosines >= min_cosine), cosines.shape[1]
        )
        yield from zip(
            rows[hits].tolist(), probes.tolist(), cosines[hits, probes].tolist()
        )


def _search_index(
    index: _BenchmarkIndex, texts: list[bytes], settings: Settings
) -> list[list[tuple]]:
    hashes, bounds = hash_words(texts)
    passages = Passages(hashes, bounds)
    candidates = defaultdict(list)
    for passage, probe, cosine in _find_candidate_pairs(
        index, passages, settings.min_cosine
    ):
        start = int(passages.starts[passage] - index.passages.starts[probe])
        candidates[passages.texts[passage], index.passages.texts[probe]].append(
            (start, cosine)
        )

    leaks: list[dict] = [{} for _ in texts]
    for (row, chunk_idx), hits in candidates.items():
        chunk, (starts, cosines) = index.parts[chunk_idx], zip(*hits)
        if match := _find_best_match(
            hashes[bounds[row] : bounds[row + 1]], chunk, starts, settings
        ):
            leak = (*match, min(max(cosines), 1.0))
            leaks[row][chunk.item_id] = max(leak, leaks[row].get(chunk.item_id, leak))
    return [
        [(item_id, *leak) for item_id, leak in matches.items()] for matches in leaks
    ]


def _search_phrases(
    phrases: dict[int, dict[int, list[_Phrase]]], texts: list[bytes], settings: Settings
) -> list[list[tuple]]:
    hashes, bounds = hash_words(texts)
    leaks: list[dict] = [{} for _ in texts]
    for length, by_hash in phrases.items():
        windows = window_hashes(hashes, length)
        starts = np.flatnonzero(np.isin(windows, np.fromiter(by_hash, np.uint64)))
        rows = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts + length <= bounds[rows + 1]
        for row, key in set(
            zip(rows[in_bounds].tolist(), windows[starts[in_bounds]].tolist())
        ):
            words, matches = hashes[bounds[row] : bounds[row + 1]], leaks[row]
            meets_overlap = length >= settings.min_overlap * len(words)
            for item_id, answer, is_distinctive in by_hash[key]:
                has_answer = answer.tobytes() in words.tobytes()
                if is_distinctive or meets_overlap or (has_answer and len(answer)):
                    matches[item_id] = has_answer or matches.get(item_id, False)
    return [
        [(item, 1.0, answered, 1.0) for item, answered in matches.items()]
        for matches in leaks
    ]


def _find_best_match(
    words: np.ndarray, chunk: ItemChunk, starts: Sequence[int], settings: Settings
) -> tuple[float, bool] | None:
    """Return ``(overlap, has_answer)`` for the best match of ``chunk`` near ``starts``, or None."""
    length, matches = len(chunk.words), []
    span = int(_MAX_SPAN_RATIO * length)
    step = max(length // 4, 1)
    margin = PASSAGE_WORDS + length // 2
    for start in sorted(set(starts)):
        region = words[
            max(start - margin, 0) : start + margin + span + len(chunk.answer)
        ]
        region_words, has_answer = (
            region.tolist(),
            chunk.answer.tobytes() in region.tobytes(),
        )
        min_overlap = (
            settings.min_overlap_with_answer if has_answer else settings.min_overlap
        )
        min_lcs = max(settings.min_words, min_overlap * chunk.n_own)
        if chunk.is_quoted(region_words, settings.quote_words):
            min_lcs = min(min_lcs, settings.quote_words)
        if chunk.common_subsequence(region_words) >= min_lcs:
            windows = (
                region_words[i : i + span] for i in range(0, len(region_words), step)
            )
            if (lcs_length := max(map(chunk.common_subsequence, windows))) >= min_lcs:
                matches.append((min(lcs_length / chunk.n_own, 1.0), has_answer))
        if (1, True) in matches:
            break
    return max(matches, default=None)
