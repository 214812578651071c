"""Language identification for whole texts and for spans of multilingual texts.

A word's script restricts its candidate languages, and character n-grams score it under each
candidate. Viterbi decoding then picks the best language for every word, with a penalty for each
language switch, so a foreign sentence starts a new span but a name or loanword does not.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from lightyard.llm.batches import (
    BroadcastModel,
    arrow_schema,
    iter_chunk_slices,
    text_bytes,
    apply_text_udf,
    with_struct_fields,
)
from lightyard.llm.text import enumerate_within, offsets, find_runs

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The main Unicode blocks of each script. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}

_BLANK, _MARK, _OTHER_SCRIPT = 0, 1, 2
_NUM_CHAR_KINDS = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)
_NUM_CODE_POINTS = 0x40000
_MAX_NGRAM_ORDER = 4
_FEATURE_BITS = 17
_NUM_FEATURES = 2**_FEATURE_BITS
_UNSEEN_SHARE = 0.01
_MIN_SCRIPT_SHARE = 0.05
_LATTICE_CELLS = 2**23
_RESULT_SCHEMA = """lang_pred string, score double,
    lang_spans array<struct<start int, stop int, lang string>>"""


class LanguageModel(NamedTuple):
    """Model parameters: ``weights`` is hashed n-grams by languages, ``writes`` scripts by languages."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray


class _Alphabet(NamedTuple):
    """Lookup tables from code point to script or character kind, and to lowercase (0 if non-word)."""

    kinds: np.ndarray
    lowered: np.ndarray


class _ScoredWords(NamedTuple):
    """Words located by text index and code point offset. ``scores`` has a column per language."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    in_known_script: np.ndarray
    scores: np.ndarray


def train(labeled: DataFrame) -> LanguageModel:
    """Train a model from n-gram and script counts over the full ``text`` of rows with a ``lang``.

    Languages whose texts contain no letters are skipped. The model uses 512 KiB per language.
    Raises ``ValueError`` if there are more than :data:`MAX_LANGUAGES` labels.
    """
    labeled = labeled.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", text_bytes()
    )
    if labeled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")
    output_ddl = "lang string, feature bigint, n bigint"
    schema = arrow_schema(output_ddl)
    alphabet = _build_alphabet()

    def count_by_language(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_language = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts_by_language[lang].append(text)
            for lang, texts in texts_by_language.items():
                chunks = iter_chunk_slices([len(text) for text in texts])
                counts = sum(_count_features(alphabet, texts[rows]) for rows in chunks)
                feature_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    [
                        pa.repeat(lang, len(feature_ids)),
                        feature_ids,
                        counts[feature_ids],
                    ],
                    schema,
                )

    totals = (
        labeled.mapInArrow(count_by_language, output_ddl)
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
    )
    totals_by_language = totals.groupBy("lang").agg(
        collect_list("feature"), collect_list("n")
    )
    languages, feature_lists, count_lists = (
        totals_by_language.toArrow().sort_by("lang").columns
    )
    counts = np.zeros((_NUM_FEATURES + _NUM_CHAR_KINDS, len(languages)), np.float32)
    for lang_index, (feature_ids, feature_counts) in enumerate(
        zip(feature_lists, count_lists)
    ):
        counts[feature_ids.values.to_numpy(), lang_index] = (
            feature_counts.values.to_numpy()
        )

    ngram_counts = counts[:_NUM_FEATURES]
    script_counts = counts[_NUM_FEATURES:]
    # A word's n-grams overlap, so average the log probabilities across n-gram orders.
    weights = (
        np.log(
            ngram_counts / ngram_counts.sum(axis=0)
            + np.float32(_UNSEEN_SHARE / _NUM_FEATURES)
        )
        / _MAX_NGRAM_ORDER
    )
    uses_script = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    return LanguageModel(languages.to_pylist(), weights, uses_script)


def identify(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_spans`` (in code points), ``lang_pred`` and ``score``, using only ``text``.

    ``lang_pred`` is the language whose spans cover the most letters, with ties broken by name.
    ``score`` is its fraction of the letters times its probability on those spans. Letters in a
    script that no trained language uses lower the score. Null texts and texts without letters get
    ``und`` with score 0 and no spans, as do all texts if the model has no languages.
    """
    return with_struct_fields(
        docs, _predict_language(docs.sparkSession, model, switch_penalty)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Iterable[str] | None = None,
    switch_penalty: float = 20.0,
) -> DataFrame:
    """Return unmodified rows scoring at least ``min_score`` in one of ``languages`` (default: any).

    If ``languages`` is None and the model has no languages, keep all texts that contain a letter.
    """
    if languages is None and not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, model, switch_penalty)
    return (
        docs.select(struct("*").alias("row"), prediction.alias("verdict"))
        .filter(col("verdict.lang_pred").isin(list(languages or model.languages)))
        .filter(col("verdict.score") >= min_score)
        .select("row.*")
    )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi label of each word, for consecutive texts of ``word_counts`` words.

    The lattice is time-major, longest text first, so each step is vectorized across all texts.
    """
    ranks = np.argsort(np.argsort(-word_counts, kind="stable"))
    active_counts = len(word_counts) - np.cumsum(np.bincount(word_counts))[:-1]
    rows, steps = enumerate_within(word_counts)
    lattice_indices = offsets(active_counts)[steps] + ranks[rows]
    bounds = offsets(active_counts).tolist()
    lattice = np.empty_like(scores)
    lattice[lattice_indices] = scores

    prev_scores = np.zeros((len(word_counts), scores.shape[1]), scores.dtype)
    for start, stop in zip(bounds, bounds[1:]):
        step_scores = lattice[start:stop]
        step_scores += np.maximum(prev_scores[: stop - start], -penalty)
        step_scores -= step_scores.max(axis=1, keepdims=True)
        prev_scores = step_scores

    labels = lattice.argmax(axis=1)
    keep_label = lattice >= -penalty
    text_indices = np.arange(len(word_counts))
    for start, middle, stop in reversed(list(zip(bounds, bounds[1:], bounds[2:]))):
        next_labels = labels[middle:stop]
        active = slice(start, start + stop - middle)
        np.copyto(
            labels[active],
            next_labels,
            where=keep_label[active][text_indices[: stop - middle], next_labels],
        )
    return labels[lattice_indices]


def _predict_language(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    broadcast_model = BroadcastModel(spark, (_build_alphabet(), model))
    # Each word takes roughly four or more bytes of text and one lattice cell per language.
    max_batch_bytes = 4 * _LATTICE_CELLS // max(len(model.languages), 6)

    def predict_batch(texts: list[bytes]) -> list[list]:
        alphabet, local_model = broadcast_model.value
        if not local_model.languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        scored_chunks = [
            _score_words(alphabet, local_model, texts[rows], rows.start, penalty)
            for rows in iter_chunk_slices(
                [len(text) for text in texts], max_batch_bytes // 16
            )
        ]
        words = _ScoredWords(*map(np.concatenate, zip(*scored_chunks)))
        labels = viterbi_decode(
            words.scores, np.bincount(words.rows, minlength=len(texts)), penalty
        )
        return _summarize(local_model.languages, words, labels, len(texts))

    return apply_text_udf(predict_batch, _RESULT_SCHEMA, max_batch_bytes)


@cache
def _build_alphabet() -> _Alphabet:
    characters = list(map(chr, range(_NUM_CODE_POINTS)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    scripts = np.full(_NUM_CODE_POINTS, _OTHER_SCRIPT)
    for script, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in ranges:
            scripts[first : last + 1] = script
    kinds = np.select([categories == "L", categories == "M"], [scripts, _MARK], _BLANK)
    lowered = np.where(
        kinds, [ord(character.lower()[0]) for character in characters], 0
    )
    return _Alphabet(kinds.astype(np.uint8), lowered.astype(np.uint32))


class _NormalizedTexts:
    """A batch of texts normalized to lowercase words, each followed by a single separator."""

    def __init__(self, alphabet: _Alphabet, texts: list[bytes]):
        decoded = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer(
            " ".join([*decoded, ""]).encode("utf-32-le"), np.uint32
        )
        in_word = alphabet.kinds.take(code_points, mode="clip") != _BLANK
        self.text_starts = offsets([len(text) + 1 for text in decoded])
        self.places = np.flatnonzero(in_word | np.roll(in_word, 1))
        code_points = code_points[self.places].astype(np.intp)
        self.kinds = alphabet.kinds.take(code_points, mode="clip")
        self.codes = alphabet.lowered.take(code_points, mode="clip")

    def features(self) -> Iterator[np.ndarray]:
        """Yield, per order, the hashed n-gram ending at each position. N-grams never span words."""
        hashes = np.zeros_like(self.codes)
        in_word = self.kinds != _BLANK
        for order in range(1, _MAX_NGRAM_ORDER + 1):
            hashes = (
                np.roll(hashes * in_word, 1) + (self.codes << 3) + order
            ) * 0x9E3779B1
            hashes ^= hashes >> 15
            yield hashes >> (32 - _FEATURE_BITS)


def _count_features(alphabet: _Alphabet, texts: list[bytes]) -> np.ndarray:
    normalized = _NormalizedTexts(alphabet, texts)
    script_counts = np.bincount(normalized.kinds, minlength=_NUM_CHAR_KINDS)
    script_counts[:_OTHER_SCRIPT] = 0
    ngram_counts = sum(
        np.bincount(ngrams, minlength=_NUM_FEATURES) for ngrams in normalized.features()
    )
    return np.append(ngram_counts * script_counts.any(), script_counts)


def _score_words(
    alphabet: _Alphabet,
    model: LanguageModel,
    texts: list[bytes],
    row_offset: int,
    penalty: float,
) -> _ScoredWords:
    normalized = _NormalizedTexts(alphabet, texts)
    stops = np.flatnonzero(normalized.kinds == _BLANK)
    starts = np.append(0, stops + 1)[:-1]
    char_scores = sum(
        model.weights.take(ngrams, axis=0) for ngrams in normalized.features()
    )
    scripts = np.maximum.reduceat(normalized.kinds, starts)
    scores = np.array([np.add.reduceat(column, starts) for column in char_scores.T])

    in_known_script = model.writes.any(axis=1)[scripts]
    candidates = model.writes.T[:, scripts] | ~in_known_script
    scores = np.where(candidates, scores * in_known_script, -np.inf)
    # Clip candidate scores so that a single outlier word cannot outweigh the switch penalty.
    np.maximum(scores - scores.max(axis=0), -penalty / 2, out=scores, where=candidates)

    words_with_letters = np.flatnonzero(scripts > _MARK)
    positions = normalized.places[starts[words_with_letters]]
    rows = np.searchsorted(normalized.text_starts, positions, "right") - 1
    return _ScoredWords(
        (row_offset + rows).astype(np.int32),
        (positions - normalized.text_starts[rows]).astype(np.int32),
        (stops - starts)[words_with_letters].astype(np.int32),
        in_known_script[words_with_letters],
        scores.T.take(words_with_letters, axis=0),
    )


def _summarize(
    languages: list[str], words: _ScoredWords, labels: np.ndarray, n_texts: int
) -> list[list]:
    predictions = [UNDETERMINED] * n_texts
    scores = np.zeros(n_texts)
    spans: list[list] = [[] for _ in range(n_texts)]
    first_words, word_counts = find_runs(words.rows, labels)
    rows, labels, last_words = (
        words.rows[first_words],
        labels[first_words],
        first_words + word_counts - 1,
    )

    letter_counts, known_letter_counts, log_scores = np.zeros(
        (3, n_texts, len(languages))
    )
    np.add.at(
        letter_counts, (rows, labels), np.add.reduceat(words.lengths, first_words)
    )
    np.add.at(
        known_letter_counts,
        (rows, labels),
        np.add.reduceat(words.lengths * words.in_known_script, first_words),
    )
    top_labels = letter_counts.argmax(axis=1)
    is_top_label = labels == top_labels[rows]
    np.add.at(
        log_scores,
        rows[is_top_label],
        np.add.reduceat(words.scores, first_words)[is_top_label],
    )
    likelihoods = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    weighted_counts = (
        known_letter_counts * likelihoods / likelihoods.sum(axis=1, keepdims=True)
    )[rows, top_labels[rows]]
    scores[rows] = weighted_counts / letter_counts.sum(axis=1)[rows]

    starts = words.starts[first_words]
    stops = words.starts[last_words] + words.lengths[last_words]
    for row, start, stop, label in zip(
        *(a.tolist() for a in (rows, starts, stops, labels))
    ):
        spans[row].append((start, stop, languages[label]))
        predictions[row] = languages[top_labels[row]]
    return [predictions, scores.tolist(), spans]
