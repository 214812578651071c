"""Score texts by masked pseudo-likelihood, using a small neural network trained on the corpus.

The network predicts the class of a masked word from the two words on either side. The most frequent
words each have their own class, and the others are grouped by word shape. Within a class, a word's
probability is proportional to its corpus frequency. A text's score is the sum of these conditional
log-probabilities over all its words (Salazar et al., "Masked language model scoring", 2020). Texts
are tokenized on ASCII whitespace, preserving case and punctuation.

Training uses parameter averaging: in each round, every task trains a copy of the weights on its own
partition, and the results are averaged. Failed tasks can safely be retried.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from lightyard.llm import exchange
from lightyard.llm.batches import (
    BroadcastModel,
    annotate,
    row_key,
    sum_over_tasks,
    text_bytes,
    iter_text_chunks,
    apply_text_udf,
)
from lightyard.llm.text import Words, enumerate_within, offsets, find_runs, split_words
from lightyard.session import Scratch, pin

_NUM_SHAPES = 128
_NUM_CLASSES = 256
_PADDING_CLASS = _NUM_CLASSES
_CONTEXT_OFFSETS = np.array([-2, -1, 1, 2])
_EMBEDDING, _HIDDEN = 16, 32
_PARAMETER_SHAPES = [
    (_NUM_CLASSES + 1, _EMBEDDING),
    (len(_CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN),
    (_HIDDEN,),
    (_HIDDEN, _NUM_CLASSES),
    (_NUM_CLASSES,),
]
_TRAINING_BATCH, _SCORING_BATCH = 256, 512
_TOKEN_DTYPE = np.dtype([("word", "i8"), ("shape", "i2")])
_UNSEEN_COUNT = 0.5
_SCORES_SCHEMA = "n_tokens bigint, log_prob double, unlisted array<struct<word bigint, times bigint>>"


class Vocabulary(NamedTuple):
    """Vocabulary words sorted by hash, with their classes and within-class log-probabilities.

    ``unseen_log_shares`` holds the within-class log-probability, indexed by word shape, for words
    that do not occur in the corpus.
    """

    hashes: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    unseen_log_shares: np.ndarray
    class_counts: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's class, within-class log-probability and in-vocabulary flag.

        Out-of-vocabulary (OOV) tokens are treated as unseen.
        """
        shapes = tokens["shape"]
        hashes, inverse = np.unique(tokens["word"], return_inverse=True)
        indices = np.searchsorted(self.hashes, hashes)
        in_vocab = (self.hashes[indices] == hashes)[inverse]
        indices = indices[inverse]
        return (
            np.where(in_vocab, self.classes[indices], shapes),
            np.where(
                in_vocab, self.log_shares[indices], self.unseen_log_shares[shapes]
            ),
            in_vocab,
        )


class MaskedModel(NamedTuple):
    """A trained model. ``unlisted`` is a materialized table of OOV counts (``word``, ``n``)."""

    vocabulary: Vocabulary
    weights: np.ndarray
    unlisted: DataFrame


class Network:
    """Context embeddings, a tanh layer and a softmax. Parameters are views of one flat vector."""

    def __init__(self, weights: np.ndarray):
        parts = np.split(
            weights, offsets([math.prod(shape) for shape in _PARAMETER_SHAPES])[1:-1]
        )
        layers = (part.reshape(shape) for part, shape in zip(parts, _PARAMETER_SHAPES))
        (
            self.embedding,
            self.to_hidden,
            self.hidden_bias,
            self.to_class,
            self.class_bias,
        ) = layers

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        logits = self._forward(contexts)[2]
        target_logits = logits[np.arange(len(targets)), targets]
        return target_logits - np.log(
            np.exp(logits, out=logits) @ np.ones(_NUM_CLASSES, logits.dtype)
        )

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, flattened like the weights."""
        inputs, hidden, logits = self._forward(contexts)
        logit_grad = np.exp(logits, out=logits)
        logit_grad /= logit_grad.sum(axis=1, keepdims=True)
        logit_grad[np.arange(len(targets)), targets] -= 1
        hidden_grad = (logit_grad @ self.to_class.T) * (1 - hidden**2)
        flat_indices = (
            contexts[..., None] * _EMBEDDING + np.arange(_EMBEDDING)
        ).ravel()
        embedding_grad = np.bincount(
            flat_indices, (hidden_grad @ self.to_hidden.T).ravel(), self.embedding.size
        )
        grads = [
            embedding_grad,
            inputs.T @ hidden_grad,
            hidden_grad.sum(0),
            hidden.T @ logit_grad,
            logit_grad.sum(0),
        ]
        return np.concatenate(
            [grad.ravel() for grad in grads], dtype=logit_grad.dtype
        ) / len(targets)

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = self.embedding.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(inputs @ self.to_hidden + self.hidden_bias)
        logits = hidden @ self.to_class
        logits += self.class_bias
        logits -= logits.max(axis=1, keepdims=True)
        return inputs, hidden, logits


def train(
    docs: DataFrame,
    listed_words: int = 2**18,
    mask_rate: float = 0.15,
    epochs: int = 1,
    rounds_per_epoch: int = 4,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> MaskedModel:
    """Build the vocabulary and train on every text, masking a ``mask_rate`` fraction of the words.

    Word counts are exact, and unseen words get a pseudocount of 0.5. Counts for roughly the
    ``listed_words`` most frequent words are broadcast and the rest are joined. This cutoff does not
    affect the scores. The weights depend on how ``docs`` is partitioned. With an empty corpus, all
    classes are equally likely.
    """
    vocabulary, oov_counts = _count_words(docs, listed_words)
    weights = np.random.default_rng(seed).normal(
        0, 0.1, sum(map(math.prod, _PARAMETER_SHAPES))
    )
    network = Network(weights)
    network.to_class[:] = 0
    network.class_bias[:] = np.log(
        vocabulary.class_counts / vocabulary.class_counts.sum()
    )

    broadcast_vocab = BroadcastModel(docs.sparkSession, vocabulary)
    n_rounds = epochs * rounds_per_epoch
    bucket = pmod(xxhash64("doc_id", lit(seed)), rounds_per_epoch)
    for round_index in range(n_rounds):
        texts = docs.filter(bucket == round_index % rounds_per_epoch).select(
            text_bytes()
        )
        rate = learning_rate * (1 - round_index / n_rounds) ** 2
        train_fn = partial(
            _train_partition,
            broadcast_vocab,
            weights.astype(np.float32),
            mask_rate,
            rate,
            [seed, round_index],
        )
        total = sum_over_tasks(texts, train_fn, len(weights) + 1)
        if total[-1]:
            weights = total[:-1] / total[-1]
    return MaskedModel(vocabulary, weights.astype(np.float32), oov_counts)


def score(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_prob`` (in nats) and ``pseudo_perplexity``.

    Garbled text has an unusually high perplexity, and repetitive text an unusually low one. A null
    or blank text has no tokens, a ``log_prob`` of 0 and a null ``pseudo_perplexity``.
    """
    broadcast_model = BroadcastModel(
        docs.sparkSession, (model.vocabulary, model.weights)
    )

    def score_texts(texts: list[bytes]) -> list[np.ndarray | pa.Array]:
        vocabulary, weights = broadcast_model.value
        words = split_words(texts)
        network = Network(weights)
        tokens = _encode_tokens(words)
        classes, log_probs, in_vocab = vocabulary.look_up(tokens)
        rows, contexts = _build_contexts(words, classes)
        for start in range(0, len(classes), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            log_probs[batch] += network.log_probabilities(
                contexts[batch], classes[batch]
            )
        oov_counts = _count_words_per_row(
            rows[~in_vocab], tokens["word"][~in_vocab], len(texts)
        )
        return [words.counts(), np.bincount(rows, log_probs, len(texts)), oov_counts]

    with Scratch(docs.sparkSession) as scratch:
        base_scores = scratch.pin(
            docs.select(
                *row_key(), apply_text_udf(score_texts, _SCORES_SCHEMA).alias("score")
            ).select(
                "id", "variant", "score.*", monotonically_increasing_id().alias("row")
            )
        )
        # OOV words were scored as unseen. Replace that pseudocount with their actual corpus count.
        oov_corrections = (
            base_scores.select("row", inline("unlisted"))
            .join(model.unlisted, "word")
            .groupBy("row")
            .agg(F.sum(col("times") * log(col("n") / _UNSEEN_COUNT)).alias("gain"))
        )
        log_prob = col("log_prob") + coalesce("gain", lit(0.0))
        scores = pin(
            base_scores.join(oov_corrections, "row", "left")
            .select("id", "variant", "n_tokens", log_prob.alias("log_prob"))
            .dropDuplicates(["id", "variant"])
        )
    scored = annotate(
        docs, scores, lambda annotation: annotation.dropFields("id", "variant")
    )
    return scored.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_prob", "n_tokens"))
    )


def _encode_tokens(words: Words) -> np.ndarray:
    return np.rec.fromarrays(
        [words.hashes().view(np.int64), _classify_word_shapes(words)], _TOKEN_DTYPE
    )


def _count_words_per_row(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> pa.Array:
    """Return the distinct word hashes in each row with their occurrence counts."""
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    pairs, counts = np.unique(rows << 32 | codes, return_counts=True)
    bounds = pa.array(np.searchsorted(pairs >> 32, np.arange(n_rows + 1)), pa.int32())
    entries = pa.StructArray.from_arrays(
        [unique_hashes[pairs % 2**32], counts], ["word", "times"]
    )
    return pa.ListArray.from_arrays(bounds, entries)


def _classify_word_shapes(words: Words) -> np.ndarray:
    """Assign each word a shape from its first two bytes, capitalization and last byte's type."""
    data = np.frombuffer(words.data, np.uint8)
    suffix_types = np.array(
        [0 if byte > 127 or chr(byte).isalpha() else 3 for byte in range(256)]
    )
    suffix_types[list(b".?!")], suffix_types[list(b",;:")] = 1, 2
    first = data[words.starts]
    second = np.maximum(data[words.starts + 1], 32)
    prefix_hash = ((first | 32) * 7 + (second | 32)) % 16
    return (
        prefix_hash + 16 * (first - 65 < 26) + 32 * suffix_types[data[words.stops - 1]]
    )


def _build_contexts(words: Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and the classes of the words in its context window."""
    rows = enumerate_within(words.counts())[0]
    pad_width = _CONTEXT_OFFSETS.max()
    positions = np.arange(len(rows)) + pad_width * (rows + 1)
    padded = np.full(len(rows) + pad_width * len(words.bounds), _PADDING_CLASS)
    padded[positions] = classes
    return rows, padded[positions[:, None] + _CONTEXT_OFFSETS]


def _train_partition(
    vocabulary: BroadcastModel[Vocabulary],
    weights: np.ndarray,
    mask_rate: float,
    rate: float,
    seeds: list[int],
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Train on one partition with Adam.

    Returns the weights multiplied by the step count, followed by the step count, so that the
    caller can compute a weighted average across partitions.
    """
    weights, steps = weights.copy(), 0
    network = Network(weights)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for _, texts in (
        chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        words = split_words(texts)
        classes = vocabulary.value.look_up(_encode_tokens(words))[0]
        _, contexts = _build_contexts(words, classes)
        rng = np.random.default_rng([*seeds, zlib.crc32(words.data)])
        masked = rng.choice(
            len(classes), math.ceil(mask_rate * len(classes)), replace=False
        )
        for start in range(0, len(masked), _TRAINING_BATCH):
            minibatch = masked[start : start + _TRAINING_BATCH]
            steps = steps + 1
            gradient = network.gradient(contexts[minibatch], classes[minibatch]) * (
                len(minibatch) / _TRAINING_BATCH
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            step_size = rate * math.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return np.append(weights.astype(np.float64) * steps, steps)


def _count_words(docs: DataFrame, listed_words: int) -> tuple[Vocabulary, DataFrame]:
    def tokenize(batch: pa.RecordBatch, texts: list[bytes]) -> np.ndarray:
        return _encode_tokens(split_words(texts))

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in exchange.extract_record_batches(batches, tokenize, 2**21):
            tokens = tokens.take(np.argsort(tokens["word"]))
            starts, run_lengths = find_runs(tokens["word"])
            columns = [tokens["word"][starts], tokens["shape"][starts], run_lengths]
            yield pa.record_batch(columns, ["word", "shape", "n"])

    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.pin(
            docs.select(text_bytes())
            .mapInArrow(count_tokens, "word bigint, shape smallint, n bigint")
            .groupBy("word", "shape")
            .agg(F.sum("n").alias("n"))
        )
        # The global window stays small: N tokens have fewer than sqrt(2 * N) distinct word counts.
        cumulative_words = F.sum("count").over(Window.orderBy(desc("n")))
        vocab_sizes = (
            counts.groupBy("n").count().select("n", cumulative_words.alias("words"))
        )
        cutoff = (
            vocab_sizes.filter(col("words") > listed_words).agg(F.max("n")).first()[0]
            or 0
        )
        top_words = counts.sort(desc("n"), "word").take(_NUM_CLASSES - _NUM_SHAPES)
        in_vocab = (col("n") > cutoff) | col("word").isin(
            [row.word for row in top_words]
        )
        vocab_table = counts.filter(in_vocab).toArrow().sort_by("word")
        oov_counts = pin(counts.filter(~in_vocab))
        oov_by_shape = oov_counts.groupBy("shape").agg(F.sum("n")).toArrow()

    # Add a pseudocount to every class to reserve probability mass for one unseen word.
    oov_class_counts = np.full(_NUM_CLASSES, _UNSEEN_COUNT)
    oov_class_counts[oov_by_shape[0].to_numpy()] += oov_by_shape[1].to_numpy()
    classes = vocab_table["shape"].to_numpy().astype(np.intp)
    word_counts = vocab_table["n"].to_numpy()
    top_indices = np.argsort(-word_counts, kind="stable")[: _NUM_CLASSES - _NUM_SHAPES]
    classes[top_indices] = _NUM_SHAPES + np.arange(len(top_indices))
    class_counts = np.bincount(classes, word_counts, _NUM_CLASSES) + oov_class_counts
    # Append a sentinel with the maximum hash to keep `searchsorted` results in bounds.
    vocabulary = Vocabulary(
        np.append(vocab_table["word"].to_numpy(), np.iinfo(np.int64).max),
        np.append(classes, 0),
        np.append(np.log(word_counts / class_counts[classes]), 0),
        np.log(_UNSEEN_COUNT / class_counts),
        class_counts,
    )
    return vocabulary, oov_counts.select("word", "n")
