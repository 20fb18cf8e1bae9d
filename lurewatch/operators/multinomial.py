"""Multinomial logistic regression on sparse vectors, with one Spark aggregation per iteration.

Spark ML optimises on standardised features, where rare terms and rare classes make it converge very
slowly. Here tasks sum the loss and its gradient, and L-BFGS (Nocedal, 1980) is preconditioned with
a Kronecker-factored Hessian approximation, following Böhning (1992). The factors are the term Gram
matrix and the predicted class covariance. Without preconditioning, co-occurring terms increasingly
slow convergence as the number of texts grows.
"""

import pickle
import sys
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt

from lurewatch.operators.frames import cached, coalesce_small_partitions

MAX_PASSES = 1000
LBFGS_HISTORY_SIZE = 20

# The fit has converged when a full step changes no weight by more than this.
TOLERANCE = 1e-3

# Maximum change to any weight in a single step.
_MAX_STEP_SIZE = 4

# Approximate number of cells (vector entries times classes) that a task processes at a time.
_CELLS_PER_SLICE = 2**23

# Number of entries multiplied at once, chosen so that the products fit in the CPU cache.
_ENTRIES_PER_TILE = 2048

# The loss at the given weights, its gradient, and the summed covariance of the predicted classes.
LossTerms = tuple[float, np.ndarray, np.ndarray]

# A sparse matrix as (row indices, column indices, values) tiles. Rows in a tile have equal length.
Tiles = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


class _Examples(NamedTuple):
    """A slice of training examples: the labels, the feature matrix and its transpose."""

    labels: np.ndarray
    by_text: Tiles
    by_term: Tiles


def fit_multinomial(examples: DataFrame, width: int, n_classes: int) -> np.ndarray:
    """Fit weights, one column per class, to sparse `features` and a zero-based `label`.

    Minimises the summed log loss plus an L2 penalty of half the squared coefficients. The last row
    holds the unregularised intercepts. Raises ArithmeticError if the fit does not converge.
    """
    initial_weights = np.zeros((width + 1, n_classes))
    with cached(_pack_slices(examples, *initial_weights.shape)) as slices:
        class_counts, gram = np.split(
            _sum_over(
                slices,
                partial(_moments, initial_weights.shape),
                n_classes + len(initial_weights) ** 2,
            ),
            [n_classes],
        )
        initial_weights[-1] = np.log(class_counts)
        slices = coalesce_small_partitions(slices, int(class_counts.sum()))

        def evaluate(weights: np.ndarray) -> LossTerms:
            total = _sum_over(
                slices,
                partial(_compute_loss_terms, weights),
                1 + weights.size + n_classes**2,
            )
            gradient, class_cov = np.split(
                total[1:].reshape(-1, n_classes), [len(weights)]
            )
            return _add_l2_penalty((total[0], gradient, class_cov), weights)

        return _minimise(
            evaluate,
            initial_weights,
            gram.reshape(len(initial_weights), -1) / class_counts.sum(),
        )


def class_probabilities(features_column: str, weights: np.ndarray) -> Column:
    """Predict class probabilities for a column of sparse vectors."""
    n_classes = weights.shape[1]

    @arrow_udf("array<double>")
    def probabilities(vectors: pa.Array) -> pa.Array:
        matrices = (
            _entries_with_intercept(vectors[row_slice], len(weights))
            for row_slice in _slices(vectors, n_classes)
        )
        logits = (_logits(_build_tiles(*matrix), weights) for matrix in matrices)
        probs = np.concatenate(
            [_softmax(slice_logits)[0] for slice_logits in logits], axis=None
        )
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1) * n_classes, probs)

    # Pass the whole struct: selecting fields here would make Spark recompute the vector per field.
    return probabilities(unwrap_udt(features_column))


def _minimise(
    evaluate: Callable[[np.ndarray], LossTerms], weights: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    (loss, gradient, class_cov), history, step_size = (
        evaluate(weights),
        deque([], LBFGS_HISTORY_SIZE),
        1,
    )
    term_eigenpairs = np.linalg.eigh(gram)
    for _ in range(MAX_PASSES):
        step = _lbfgs_step(
            gradient,
            partial(_precondition, term_eigenpairs, np.linalg.eigh(class_cov)),
            history,
        )
        if abs(step).max() <= TOLERANCE:
            return weights + step
        step *= step_size / max(1, abs(step).max() / _MAX_STEP_SIZE)
        new_loss, new_gradient, new_class_cov = evaluate(weights + step)
        # The loss is convex, so a negative directional derivative guarantees a decrease even if
        # rounding error hides it.
        if new_loss < loss or np.vdot(step, new_gradient) < 0:
            history.append((step, new_gradient - gradient))
            weights, step_size = weights + step, 1
            loss = new_loss
            gradient = new_gradient
            class_cov = new_class_cov
        else:
            step_size /= 3
    raise ArithmeticError(f"The fit has not settled in {MAX_PASSES} passes")


def _precondition(terms: tuple, classes: tuple, slope: np.ndarray) -> np.ndarray:
    """Apply the inverse of the regularised Hessian approximation to the gradient `slope`.

    `terms` and `classes` are the eigendecompositions of its two Kronecker factors.
    """
    (term_eigvals, term_eigvecs), (class_eigvals, class_eigvecs) = terms, classes
    curvature = np.outer(term_eigvals.clip(0), class_eigvals.clip(0)) + 1
    return (
        term_eigvecs
        @ (term_eigvecs.T @ slope @ class_eigvecs / curvature)
        @ class_eigvecs.T
    )


def _lbfgs_step(
    gradient: np.ndarray, precondition: Callable, history: deque
) -> np.ndarray:
    """Compute the search direction using the L-BFGS two-loop recursion."""
    step, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(np.vdot(weight_delta, step) / np.vdot(weight_delta, grad_delta))
        step = step - alphas[-1] * grad_delta
    step = precondition(step)
    if history:
        weight_delta, grad_delta = history[-1]
        step *= np.vdot(weight_delta, grad_delta) / np.vdot(
            grad_delta, precondition(grad_delta)
        )
    for weight_delta, grad_delta in history:
        step += (
            alphas.pop() - np.vdot(grad_delta, step) / np.vdot(weight_delta, grad_delta)
        ) * weight_delta
    return step


def _add_l2_penalty(sums: LossTerms, weights: np.ndarray) -> LossTerms:
    loss, gradient, class_cov = sums
    coefficients = np.vstack([weights[:-1], np.zeros_like(weights[-1])])
    return (
        loss + np.vdot(coefficients, coefficients) / 2,
        gradient + coefficients,
        class_cov,
    )


def _pack_slices(examples: DataFrame, n_columns: int, n_classes: int) -> DataFrame:
    """Serialise one slice of examples per row, tiled up front so that each pass only multiplies."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slices(batch["entries"], n_classes):
                lengths, columns, values = matrix = _entries_with_intercept(
                    batch["entries"][row_slice], n_columns
                )
                order = np.argsort(columns, kind="stable")
                rows = np.arange(len(lengths)).repeat(lengths)[order]
                by_term = _build_tiles(np.bincount(columns), rows, values[order])
                content = pickle.dumps(
                    (
                        batch["label"][row_slice].to_numpy(),
                        _build_tiles(*matrix),
                        by_term,
                    )
                )
                yield pa.record_batch([[content]], ["content"])

    rows = examples.select(unwrap_udt("features").alias("entries"), "label")
    return rows.mapInArrow(pack_partition, "content binary")


def _sum_over(
    slices: DataFrame, sums: Callable[[_Examples], tuple], size: int
) -> np.ndarray:
    """Apply `sums` to each slice and sum the results into a flat array of length `size`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for content in batch["content"]:
                examples = _Examples(*pickle.loads(content.as_buffer()))
                total += np.concatenate(sums(examples), axis=None)
        yield pa.record_batch(
            [np.flatnonzero(total), total[total != 0]], ["place", "amount"]
        )

    partial_sums = slices.mapInArrow(sum_partition, "place long, amount double")
    total = np.zeros(size)
    indices, values = partial_sums.groupBy("place").sum("amount").toArrow().columns
    total[indices.to_numpy()] = values.to_numpy()
    return total


def _moments(
    shape: tuple[int, int], examples: _Examples
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class counts and the lower triangle of the feature Gram matrix."""
    vectors = np.zeros((len(examples.labels), shape[0]), np.float32)
    for rows, columns, values in examples.by_text:
        nonzero = values.nonzero()
        vectors[rows[nonzero[0]], columns[nonzero]] = values[nonzero]
    return np.bincount(examples.labels, minlength=shape[1]), np.tril(
        vectors.T @ vectors
    )


def _compute_loss_terms(weights: np.ndarray, examples: _Examples) -> LossTerms:
    logits = _logits(examples.by_text, weights)
    (errors, exp_sums), label_indices = _softmax(logits), (
        np.arange(len(logits)),
        examples.labels,
    )
    class_cov = np.diag(errors.sum(axis=0)) - errors.T @ errors
    errors[label_indices] -= 1
    return (
        (np.log(exp_sums) - logits[label_indices]).sum(),
        _sparse_matmul(examples.by_term, errors),
        class_cov,
    )


def _logits(vectors: Tiles, weights: np.ndarray) -> np.ndarray:
    """Compute the class logits, shifted so that each row's maximum is zero."""
    logits = _sparse_matmul(vectors, weights)
    logits -= logits.max(axis=1, keepdims=True)
    return logits


def _softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax probabilities and each row's normalising constant."""
    probs = np.exp(logits)
    exp_sums = probs.sum(axis=1)
    probs /= exp_sums[:, None]
    return probs, exp_sums


def _entries_with_intercept(
    vectors: pa.StructArray, n_columns: int
) -> tuple[np.ndarray, ...]:
    """Return row lengths, column indices and values, appending an intercept of 1 to each vector."""
    *_, indices, values = vectors.flatten()
    lengths = indices.value_lengths().to_numpy()
    return (
        lengths + 1,
        np.insert(indices.flatten().to_numpy(), lengths.cumsum(), n_columns - 1),
        np.insert(values.flatten().to_numpy().astype(np.float32), lengths.cumsum(), 1),
    )


def _build_tiles(lengths: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Tiles:
    """Tile a row-major sparse matrix, zero-padding rows of similar length to a common width."""
    granularity = 2 ** np.maximum(np.frexp(lengths)[1] - 4, 0)
    widths = -(-lengths // granularity) * granularity
    row_offsets = lengths.cumsum() - lengths
    tiles = []
    columns = columns.astype(np.min_scalar_type(columns.max()))
    for width in np.unique(widths):
        rows, size = (
            np.flatnonzero(widths == width),
            _ENTRIES_PER_TILE // (width + 1) + 1,
        )
        mask = np.arange(width) < lengths[rows, None]
        indices = (row_offsets[rows, None] + np.arange(width)) * mask
        arrays, tile_starts = (rows, columns[indices], values[indices] * mask), range(
            0, len(rows), size
        )
        tiles += (
            tuple(array[start : start + size] for array in arrays)
            for start in tile_starts
        )
    return tiles


def _sparse_matmul(sparse: Tiles, dense: np.ndarray) -> np.ndarray:
    product = np.empty((sum(len(rows) for rows, _, _ in sparse), dense.shape[1]))
    for rows, columns, values in sparse:
        product[rows] = (values[:, None].astype(float) @ dense.take(columns, axis=0))[
            :, 0
        ]
    return product


def _slices(vectors: pa.StructArray, n_classes: int) -> Iterator[slice]:
    n_cells = (len(vectors.field("indices").flatten()) + len(vectors) + 1) * n_classes
    size = max(1, len(vectors) * _CELLS_PER_SLICE // n_cells)
    return (slice(start, start + size) for start in range(0, len(vectors), size))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
