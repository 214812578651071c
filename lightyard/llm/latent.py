"""TF-IDF vectors for overlapping text passages, and latent semantic analysis by randomized SVD."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lightyard.llm.batches import (
    BroadcastModel,
    sum_over_tasks,
    text_bytes,
    iter_text_chunks,
)
from lightyard.llm.text import enumerate_within, normalize_text, find_runs, split_words

PASSAGE_WORDS = 32
NUM_TERMS = 2**20

_STRIDE = PASSAGE_WORDS // 2
_OVERSAMPLING = 8
_BATCH_ENTRIES = 2048
_FREQUENT_COLUMNS = 3072
_SUBLINEAR_TF = np.append(0, 1 + np.log(np.arange(1, PASSAGE_WORDS + 1))).astype(
    np.float32
)


def build_sparse_matrix(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Build a sparse matrix in coordinate (COO) format. Consumers expect entries sorted by row."""
    matrix = np.empty(len(rows), [("row", "i4"), ("column", "i4"), ("weight", "f4")])
    matrix["row"], matrix["column"], matrix["weight"] = rows, columns, weights
    return matrix


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and punctuation, and each text's offsets into them."""
    words = split_words([normalize_text(text) for text in texts])
    return words.hashes(), words.bounds


class Passages:
    """Hashed term counts for sliding-window passages that cover the texts with 50% overlap."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        lengths = np.diff(bounds)
        last_starts = np.maximum(lengths - PASSAGE_WORDS, 0)
        self.texts, steps = enumerate_within(
            (lengths > 0) * (1 - (-last_starts // _STRIDE))
        )
        self.starts = np.minimum(steps * _STRIDE, last_starts[self.texts])

        # Short texts are padded with the term ID `NUM_TERMS`, which has zero weight.
        terms = np.append(
            hashes & (NUM_TERMS - 1), np.zeros(PASSAGE_WORDS, np.uint64)
        ).astype(np.int32)
        windows = sliding_window_view(terms, PASSAGE_WORDS)[
            bounds[self.texts] + self.starts
        ]
        short_rows = np.flatnonzero(lengths[self.texts] < PASSAGE_WORDS)
        is_padding = np.arange(PASSAGE_WORDS) >= lengths[self.texts[short_rows], None]
        windows[short_rows] = np.where(is_padding, NUM_TERMS, windows[short_rows])
        windows.sort(axis=1)
        is_run_start = np.ones(windows.shape, bool)
        is_run_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        self.rows = run_starts // PASSAGE_WORDS
        self.terms = windows.ravel()[run_starts].astype(np.intp)
        self.counts = np.diff(run_starts, append=windows.size)


class TermWeighting(NamedTuple):
    """Each term's passage-level IDF and matrix column index (-1 if the term is excluded)."""

    idf: np.ndarray
    columns: np.ndarray

    def matrix(self, passages: Passages) -> np.ndarray:
        """Build the sparse TF-IDF matrix, L2-normalizing rows before dropping excluded terms."""
        weights = _SUBLINEAR_TF[passages.counts] * self.idf[passages.terms]
        norms = np.sqrt(np.add.reduceat(weights**2, find_runs(passages.rows)[0]))
        columns = self.columns[passages.terms]
        included = np.flatnonzero(columns >= 0)
        rows = passages.rows[included]
        return build_sparse_matrix(
            rows, columns[included], weights[included] / norms[rows]
        )


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed passage-level IDF and the total number of passages."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_TERMS + 2, np.int64)
        for passages in _iter_passages(batches):
            np.add.at(counts, passages.terms, 1)
            counts[-1] += len(passages.texts)
        return counts

    counts = sum_over_tasks(docs.select(text_bytes()), count_terms, NUM_TERMS + 2)
    idf = np.append(np.log1p((counts[-1] + 1) / (counts[:NUM_TERMS] + 1)), 0)
    return idf.astype(np.float32), int(counts[-1])


def iter_row_batches(
    matrix: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows, columns, weights)`` for small batches of rows with equal entry counts."""
    starts, lengths = find_runs(matrix["row"])
    for length in np.flatnonzero(np.bincount(lengths)):
        row_starts = starts[lengths == length]
        batch_size = max(_BATCH_ENTRIES // length, 1)
        for i in range(0, len(row_starts), batch_size):
            entries = matrix.take(
                row_starts[i : i + batch_size, None] + np.arange(length)
            )
            yield entries["row"][:, 0], entries["column"].astype(np.intp), entries[
                "weight"
            ].copy()


def sparse_matmul(matrix: np.ndarray, dense: np.ndarray, n_rows: int) -> np.ndarray:
    """Multiply a sparse matrix with ``n_rows`` rows by a dense matrix."""
    product = np.zeros((n_rows, dense.shape[1]), np.float32)
    for rows, columns, weights in iter_row_batches(matrix):
        product[rows] = (weights[:, None] @ dense.take(columns, axis=0))[:, 0]
    return product


def gram_product(
    blocks: Iterable[np.ndarray], dense: np.ndarray, n_frequent: int = _FREQUENT_COLUMNS
) -> np.ndarray:
    """Compute ``A.T @ A @ dense``, where ``A`` is the vertical stack of the sparse ``blocks``.

    Most rows only use the first ``n_frequent`` columns, so it is much cheaper to accumulate their
    contribution to ``A.T @ A`` and multiply once. The remaining rows are multiplied per block.
    """
    n_frequent = min(n_frequent, len(dense))
    total = np.zeros(dense.shape)
    gram = np.zeros((n_frequent, n_frequent), np.float32)
    for matrix in blocks:
        has_rare = np.bincount(matrix["row"], matrix["column"] >= n_frequent) > 0
        for _, columns, weights in iter_row_batches(
            matrix.compress(~has_rare[matrix["row"]])
        ):
            i, j = np.triu_indices(columns.shape[1])
            flat_indices = columns.T[i] * n_frequent + columns.T[j]
            np.add.at(
                gram.ravel(),
                flat_indices.ravel(),
                (weights.T[i] * weights.T[j]).ravel(),
            )
        if len(rare := matrix.compress(has_rare[matrix["row"]])):
            transposed = build_sparse_matrix(
                rare["column"], rare["row"], rare["weight"]
            )[np.argsort(rare["column"])]
            total += sparse_matmul(
                transposed, sparse_matmul(rare, dense, len(has_rare)), len(dense)
            )
    top = dense[:n_frequent]
    total[:n_frequent] += gram @ top + gram.T @ top - gram.diagonal()[:, None] * top
    return total


def randomized_svd(
    gram_fn: Callable[[np.ndarray], np.ndarray],
    n_cols: int,
    rank: int,
    passes: int = 1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading singular values and right singular vectors of a matrix ``A``.

    ``gram_fn(X)`` must return ``A.T @ A @ X``. Each pass is a power iteration that moves a random
    sketch toward the leading subspace. The last pass also yields the factors, using a
    Nyström approximation (Tropp, Yurtsever, Udell and Cevher, 2017).
    """
    sketch = np.random.default_rng(seed).normal(
        size=(n_cols, min(rank + _OVERSAMPLING, n_cols))
    )
    for _ in range(passes):
        basis, _ = np.linalg.qr(sketch)
        sketch = gram_fn(basis.astype(np.float32))
    # A small shift keeps the core matrix positive definite despite rounding errors.
    shift = 1e-5 * np.linalg.norm(sketch)
    sketch = sketch + shift * basis
    factor = np.linalg.solve(np.linalg.cholesky(basis.T @ sketch), sketch.T)
    _, values, vectors = np.linalg.svd(factor, full_matrices=False)
    return np.sqrt(np.maximum(values[:rank] ** 2 - shift, 0)), vectors[:rank].T.astype(
        "f4", "C"
    )


def compute_latent_basis(
    docs: DataFrame,
    weighting: TermWeighting,
    queries: np.ndarray,
    passage_weight: float,
    rank: int,
    passes: int,
) -> np.ndarray:
    """Return the leading right singular vectors of ``queries`` stacked with all corpus passages.

    ``passage_weight`` is the weight of each passage in ``docs`` relative to a query.
    """

    def apply_gram(dense: np.ndarray) -> np.ndarray:
        broadcast_model = BroadcastModel(docs.sparkSession, (weighting, dense))

        def multiply_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            term_weighting, factor = broadcast_model.value
            return gram_product(
                map(term_weighting.matrix, _iter_passages(batches)), factor
            )

        corpus_product = sum_over_tasks(
            docs.select(text_bytes()), multiply_partition, dense.size
        )
        return gram_product([queries], dense) + passage_weight * corpus_product.reshape(
            dense.shape
        )

    return randomized_svd(apply_gram, int(weighting.columns.max()) + 1, rank, passes)[1]


def _iter_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[Passages]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            yield Passages(*hash_words(texts))
