"""Cumulative-link regression (McCullagh, "Regression models for ordinal data", 1980) on a bounded labelled sample."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from panelmill.llm.arrays import lengths_to_offsets, find_runs
from panelmill.llm.texts import split_batches, get_texts

log = logging.getLogger(__name__)

# Features present in fewer rows than this would only overfit, so their weight stays 0.
_MIN_SUPPORT = 3

_SPARSE_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])

_MAX_ITERATIONS = 1000
_RELATIVE_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in CSR format. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> SparseRows:
        """Build a count matrix from (row, column) pairs. Column indices must be below 2 ** 31."""
        keys = np.sort(rows << 31 | columns)
        starts, counts = find_runs(keys)
        keys = keys[starts]
        return cls(
            np.searchsorted(keys >> 31, np.arange(num_rows + 1)),
            (keys & 2**31 - 1).astype(np.int32),
            counts,
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> SparseRows:
        """Convert a dense matrix, storing every entry including zeros."""
        num_rows, width = matrix.shape
        return cls(
            np.arange(num_rows + 1) * width,
            np.tile(np.arange(width, dtype=np.int32), num_rows),
            matrix.ravel(),
        )

    def with_columns(self, column_mask: np.ndarray) -> SparseRows:
        """Return the submatrix of the columns selected by a boolean mask."""
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        offsets = np.searchsorted(np.flatnonzero(entry_mask), self.offsets)
        return SparseRows(
            offsets, new_indices[self.columns[entry_mask]], self.values[entry_mask]
        )

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        terms = weights[self.columns]
        sums = np.zeros(len(self.offsets) - 1)
        is_nonempty = np.diff(self.offsets) > 0
        terms *= self.values
        sums[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return sums

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        terms = np.repeat(row_weights, np.diff(self.offsets))
        terms *= self.values
        return np.bincount(self.columns, terms, width)


@dataclass(frozen=True)
class OrdinalModel:
    """``P(grade > grades[k]) = sigmoid(features @ weights - thresholds[k])``, with increasing thresholds."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    converged: bool

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return the tail probability ``P(grade >= g)`` for each row and each ``g`` in ``grades``."""
        return _sigmoid(
            features.times(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )

    def at_least(self, tail_probs: np.ndarray, grade: float) -> np.ndarray:
        """Return the probability of ``grade`` or higher from ``tails`` output, even for a grade unseen in training."""
        return np.pad(tail_probs, ((0, 0), (0, 1)))[
            :, np.searchsorted(self.grades, grade)
        ]

    def expected_grade(self, tail_probs: np.ndarray) -> np.ndarray:
        """Return the probability-weighted mean grade from ``tails`` output."""
        return tail_probs @ np.diff(self.grades, prepend=0)


def sample_labelled_documents(
    documents: DataFrame, ratings: DataFrame, max_rows: int
) -> DataFrame:
    """Return the ``text`` and ``grade`` of at most ``max_rows`` rated documents, sampled by the hash of their id.

    Ratings with a null id, a null grade or no matching document are dropped. Duplicate ratings resolve to the lowest
    grade, and duplicate document ids to the last text in byte order.
    """
    grades = (
        ratings.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_grades = grades.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_grades = matched_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    rated_documents = documents.select("doc_id", "text").join(
        broadcast(sampled_grades), "doc_id"
    )
    return rated_documents.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))


def fit_on_sample(
    sample: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    width: int,
    penalty: float,
    default_grade: float,
) -> OrdinalModel:
    """Featurize the output of ``sample_labelled_documents`` on the executors and fit a model.

    An empty sample produces a model that always predicts ``default_grade``.
    """
    features, labels = _collect_features(sample, featurize)
    if not len(labels):
        return OrdinalModel(
            np.array([float(default_grade)]),
            np.empty(0),
            np.zeros(width),
            converged=True,
        )
    has_support = np.bincount(features.columns, minlength=width) >= _MIN_SUPPORT
    features = features.with_columns(has_support)
    model = fit_ordinal(features, labels, int(has_support.sum()), penalty)
    weights = np.zeros(width)
    weights[has_support] = model.weights
    return replace(model, weights=weights)


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, width: int, penalty: float
) -> OrdinalModel:
    """Maximise the log likelihood minus an L2 term of ``penalty / 2`` times the sum of squared weights.

    Thresholds are parameterised as the first value plus the logarithms of successive gaps, which keeps them ordered.
    """
    grades, grade_indices, frequencies = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(grades) == 1:
        return OrdinalModel(grades, np.empty(0), np.zeros(width), converged=True)

    def decode_thresholds(parameters: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(parameters[width], np.exp(parameters[width + 1 :])))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:width]
        cutpoints = np.concatenate([[-np.inf], decode_thresholds(parameters), [np.inf]])
        latent = features.times(weights)
        low = cutpoints[grade_indices] - latent
        high = cutpoints[grade_indices + 1] - latent
        gap_factor = -np.expm1(low - high)
        loss = (
            np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(gap_factor)
        ).sum()
        grad_low = _sigmoid(low) + 1 / gap_factor - 1
        grad_high = 1 - 1 / gap_factor - _sigmoid(-high)
        grad_thresholds = (
            np.bincount(grade_indices, grad_low)[1:]
            + np.bincount(grade_indices, grad_high)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(parameters[width + 1 :])
        )
        grad_weights = penalty * weights - features.transposed_times(
            grad_low + grad_high, width
        )
        return loss + penalty / 2 * (weights @ weights), np.append(
            grad_weights, grad_gaps
        )

    cumulative_probs = np.cumsum(frequencies)[:-1] / len(labels)
    cutpoints = np.log(cumulative_probs / (1 - cumulative_probs))
    solution, converged = _minimize_lbfgs(
        objective,
        np.concatenate([np.zeros(width), cutpoints[:1], np.log(np.diff(cutpoints))]),
    )
    if not converged:
        log.warning(
            "The ordinal regression did not converge in %d iterations.", _MAX_ITERATIONS
        )
    return OrdinalModel(
        grades, decode_thresholds(solution), solution[:width], converged
    )


def _collect_features(
    sample: DataFrame, featurize: Callable[[pa.Array], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's feature matrix and grades to the driver, ordered by ``doc_id``."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = featurize(get_texts(batch))
            entries = np.rec.fromarrays(
                [features.columns, features.values], _SPARSE_ENTRY_DTYPE
            )
            serialized_rows = [
                row.tobytes() for row in np.split(entries, features.offsets[1:-1])
            ]
            yield batch.drop_columns("text").append_column(
                "cells", pa.array(serialized_rows, pa.binary())
            )

    typed_sample = sample.selectExpr(
        "bigint(doc_id) AS doc_id", "double(grade) AS grade", "text"
    )
    rows = sorted(
        typed_sample.mapInArrow(
            featurize_batches, "doc_id bigint, grade double, cells binary"
        ).collect()
    )
    entries = np.frombuffer(b"".join(row.cells for row in rows), _SPARSE_ENTRY_DTYPE)
    offsets = lengths_to_offsets(
        [len(row.cells) // _SPARSE_ENTRY_DTYPE.itemsize for row in rows]
    )
    return SparseRows(offsets, entries["column"], entries["value"]), np.array(
        [row.grade for row in rows]
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Run limited-memory BFGS with a backtracking line search. Return the best parameters and whether it converged."""
    loss, gradient = objective(parameters)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    scale = 1 / max(1.0, np.linalg.norm(gradient))
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for step, grad_delta, curvature in history:
            direction += (alphas.pop() - grad_delta @ direction / curvature) * step

        while not (trial := objective(parameters + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        parameters, (loss, gradient) = parameters + direction, trial
        if improvement <= _RELATIVE_TOLERANCE * max(1.0, loss):
            return parameters, True
        if (curvature := direction @ grad_delta) > 0:
            history.append((direction, grad_delta, curvature))
            scale = curvature / (grad_delta @ grad_delta)
    return parameters, False


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
