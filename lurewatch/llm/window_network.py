"""A small feed-forward network that predicts a token from its left and right context."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import prod

import numpy as np
import pyarrow as pa

from lurewatch.llm.token_tree import NO_DECISIONS, BranchDecisions

# Logits up to this magnitude can be exponentiated without float32 overflow or underflow.
_SAFE_LOGIT = 30

# Branch decisions and weight rows are processed in tiles so scratch arrays fit in the CPU cache.
TURNS_PER_TILE = 9216
ROWS_PER_TILE = 4096

# BLAS multiplies tiles of this many examples directly, but copies larger matrices first.
EXAMPLES_PER_TILE = 64


@dataclass(frozen=True)
class WindowNetwork:
    """A network with one hidden layer over the embeddings of `window` tokens on each side.

    A softmax over the hidden layer predicts the token's class. At each tree node on the path from
    the class to the token, the log-odds are adjusted by the dot product of the node's vector and a
    projection of the hidden layer. Nodes whose ids are equal modulo `n_forks` share a vector.

    Weights are passed in as one flat vector, which makes replicas easy to average. Its length is
    a multiple of `embedding_size`, and updates index it in rows of that width.
    """

    n_inputs: int
    n_classes: int
    window: int = 2
    embedding_size: int = 8
    hidden_size: int = 32
    n_forks: int = 0

    def initial_weights(self, log_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights that predict the token priors for every context."""
        size = sum(map(prod, self._shapes()))
        weights = np.zeros(size + -size % self.embedding_size, np.float32)
        embeddings, _, hidden_weights, _, output_weights, projection = self._layers(
            weights
        )
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, (2 / len(hidden_weights)) ** 0.5, hidden_weights.shape
        )
        projection[:] = rng.normal(0, self.hidden_size**-0.5, projection.shape)
        output_weights[:, -1] = log_priors
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        classes: np.ndarray,
        decisions: BranchDecisions = NO_DECISIONS,
    ) -> np.ndarray:
        """Return the log-probability of the target class for each row of input ids.

        With `decisions`, the result includes the context's adjustment to the token's
        log-probability within its class. Passing them as a 2-D grid with one column per example
        is faster.
        """
        embeddings, nodes, hidden_weights, hidden_bias, output_weights, projection = (
            self._layers(weights)
        )
        _, hidden = _compute_activations(
            contexts, embeddings, hidden_weights, hidden_bias
        )
        exp_logits, target_logits = _softmax_terms(output_weights, hidden, classes)
        log_probs = target_logits - np.log(_column_sums(exp_logits)[: len(classes)])
        rows = _node_rows(nodes, decisions.forks)
        adjustments = np.empty(decisions.forks.shape)
        for tile, *_, log_odds in _node_terms(
            nodes, rows, projection, hidden, decisions
        ):
            adjustments[tile] = _log_sigmoid(log_odds) - _log_sigmoid(
                decisions.log_odds[tile]
            )
        if adjustments.ndim == 2:
            return log_probs + adjustments.sum(axis=0)
        return log_probs + np.bincount(decisions.examples, adjustments, len(classes))

    def gradient(self, weights: np.ndarray, *batch) -> np.ndarray:
        """Return the dense gradient of the mean negative log-probability."""
        gradient = np.zeros_like(weights)
        rows, grads = self.sparse_gradient(weights, *batch)
        gradient.reshape(-1, self.embedding_size)[rows] = grads
        return gradient

    def sparse_gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        classes: np.ndarray,
        decisions: BranchDecisions = NO_DECISIONS,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and gradients of the weight rows used by a batch."""
        embeddings, nodes, hidden_weights, hidden_bias, output_weights, projection = (
            self._layers(weights)
        )
        inputs, hidden = _compute_activations(
            contexts, embeddings, hidden_weights, hidden_bias
        )
        used_inputs, input_inverse = _unique_with_inverse(
            contexts.ravel(), len(embeddings)
        )
        used_nodes, node_inverse = _unique_with_inverse(
            _node_rows(nodes, decisions.forks), len(nodes)
        )
        dense_start = len(embeddings) + len(nodes)
        dense_end = len(weights) // self.embedding_size
        used_rows = np.concatenate(
            [
                used_inputs,
                len(embeddings) + used_nodes,
                np.arange(dense_start, dense_end),
            ]
        )
        grads = _aligned_zeros((len(used_rows), self.embedding_size), weights.dtype)
        node_grads = grads[len(used_inputs) :]

        batch_size, width = len(classes), hidden.shape[1]
        projected_errors = _aligned_zeros((width, self.embedding_size), weights.dtype)
        terms = _node_terms(
            nodes.take(used_nodes, axis=0), node_inverse, projection, hidden, decisions
        )
        for tile, vectors, projected, log_odds in terms:
            decision_errors = (
                decisions.sides[tile] * (np.tanh(log_odds * 0.5) - 1) / (2 * batch_size)
            )
            decision_errors = _broadcast_to_rows(decision_errors, self.embedding_size)
            vectors *= decision_errors
            projected *= decision_errors
            _scatter_add_rows(projected_errors, decisions.examples[tile], vectors)
            _scatter_add_rows(node_grads, node_inverse[tile], projected)
        projection_grads = projected_errors[:batch_size].T @ hidden[:, :batch_size].T

        errors, _ = _softmax_terms(output_weights, hidden, classes)
        totals = _column_sums(errors[:, :batch_size])
        errors.ravel()[_target_indices(classes, width)] -= totals
        # Leave the errors unnormalised and scale the hidden layer instead, since it is smaller.
        scale = np.zeros(width, weights.dtype)
        scale[:batch_size] = 1 / (totals * batch_size)
        hidden_errors = _tiled_matmul(output_weights[:, :-1].T, errors)
        hidden_errors *= scale
        hidden_errors += _tiled_matmul(projection[:, :-1].T, projected_errors.T.copy())
        hidden_errors *= hidden[:-1] > 0
        hidden *= scale
        output_grads = errors[:, :batch_size] @ hidden[:, :batch_size].T
        input_errors = (_as_tiles(hidden_errors).mT @ hidden_weights).reshape(
            -1, self.embedding_size
        )
        _scatter_add_rows(grads, input_inverse, input_errors[: len(input_inverse)])

        hidden_errors = hidden_errors[:, :batch_size]
        dense_grads = (
            hidden_errors @ inputs,
            hidden_errors.sum(axis=1),
            output_grads,
            projection_grads,
        )
        dense_grads = np.concatenate(dense_grads, None)
        node_grads[len(used_nodes) :].ravel()[: len(dense_grads)] = dense_grads
        return used_rows, grads

    def _shapes(self) -> list[tuple[int, int]]:
        """Return the layer shapes in storage order.

        The order is embeddings, node vectors, hidden weights, hidden bias, output weights and
        projection. The last two include a bias column.
        """
        return [
            (self.n_inputs, self.embedding_size),
            (self.n_forks, self.embedding_size),
            (self.hidden_size, 2 * self.window * self.embedding_size),
            (self.hidden_size, 1),
            (self.n_classes, self.hidden_size + 1),
            (self.embedding_size, self.hidden_size + 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        bounds = pairwise(accumulate(map(prod, shapes), initial=0))
        return [
            weights[a:b].reshape(shape)
            for (a, b), shape in zip(bounds, shapes, strict=True)
        ]


def _compute_activations(
    contexts: np.ndarray,
    embeddings: np.ndarray,
    hidden_weights: np.ndarray,
    hidden_bias: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inputs (one row per example) and hidden activations (one column per example).

    Each example's column ends in a 1 for the bias. The activations are zero-padded to an odd
    number of tiles, because a power-of-two row length would cause CPU cache conflict misses.
    """
    batch_size = len(contexts)
    inputs = embeddings.take(contexts, axis=0).reshape(batch_size, -1)
    width = (-(-batch_size // EXAMPLES_PER_TILE) | 1) * EXAMPLES_PER_TILE
    hidden = _aligned_empty((len(hidden_weights) + 1, width), inputs.dtype)
    units = hidden[:-1]
    np.matmul(hidden_weights, inputs.T, out=units[:, :batch_size])
    units[:, batch_size:] = -hidden_bias
    units += hidden_bias
    np.maximum(units, np.zeros(width, units.dtype), out=units)
    hidden[-1, :batch_size], hidden[-1, batch_size:] = 1, 0
    return inputs, hidden


def _softmax_terms(
    output_weights: np.ndarray, hidden: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exponentiated logits and the logit of each example's target class."""
    logits = _tiled_matmul(output_weights, hidden)
    target_indices = _target_indices(classes, hidden.shape[1])
    target_logits = logits.take(target_indices)
    # Subtracting the max leaves softmax unchanged but costs two passes, so only do it when needed.
    if logits.max() > _SAFE_LOGIT or target_logits.min() < -_SAFE_LOGIT:
        logits -= logits.max(axis=0)
        target_logits = logits.take(target_indices)
    return np.exp(logits, out=logits), target_logits


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    return np.ones(len(matrix), matrix.dtype) @ matrix


def _target_indices(classes: np.ndarray, width: int) -> np.ndarray:
    """Return the flat index of each example's target in a matrix with one row per class."""
    return classes.astype(np.intp) * width + np.arange(len(classes))


def _as_tiles(columns: np.ndarray) -> np.ndarray:
    """View a matrix with one column per example as a stack of column tiles."""
    return columns.reshape(len(columns), -1, EXAMPLES_PER_TILE).swapaxes(0, 1)


def _tiled_matmul(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute `matrix @ columns` one tile at a time."""
    product = _aligned_empty((len(matrix), columns.shape[1]), columns.dtype)
    np.matmul(matrix, _as_tiles(columns), out=_as_tiles(product))
    return product


def _tile_slices(length: int, tile_size: int) -> Iterator[slice]:
    return (slice(start, start + tile_size) for start in range(0, length, tile_size))


def _node_rows(nodes: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Map node ids to rows, by bitmask where possible: NumPy vectorises masks but not modulo."""
    return (
        node_ids & len(nodes) - 1
        if len(nodes).bit_count() == 1
        else node_ids % len(nodes)
    )


def _node_terms(
    nodes: np.ndarray,
    rows: np.ndarray,
    projection: np.ndarray,
    hidden: np.ndarray,
    decisions: BranchDecisions,
) -> Iterator[tuple]:
    """Yield (slice, node vectors, projected contexts, adjusted log-odds) per tile of decisions."""
    by_example = hidden.T @ projection.T
    is_grid = rows.ndim == 2
    width = prod(rows.shape[1:])
    for tile in _tile_slices(len(rows), -(-TURNS_PER_TILE // width)):
        vectors = nodes.take(rows[tile], axis=0)
        projected = (
            by_example[:width]
            if is_grid
            else by_example.take(decisions.examples[tile], axis=0)
        )
        shifts = _row_sums(vectors * projected)
        shifts *= decisions.sides[tile]
        yield tile, vectors, projected, decisions.log_odds[tile] + shifts


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sum along the last axis. NumPy is slow on short axes, so length 8 is summed pairwise."""
    if rows.shape[-1] != 8:
        return rows.sum(axis=-1)
    pairs = rows.view(np.promote_types(rows.dtype, np.complex64))
    left = pairs[..., 0] + pairs[..., 2]
    right = pairs[..., 1] + pairs[..., 3]
    return (left.real + left.imag) + (right.real + right.imag)


def _broadcast_to_rows(values: np.ndarray, width: int) -> np.ndarray:
    """Repeat each value across a row. BLAS is faster than `repeat`, which copies per element."""
    columns = np.zeros((2, len(values)), values.dtype)
    selector = np.zeros((2, width), values.dtype)
    columns[0], selector[0] = values, 1
    return columns.T @ selector


def _log_sigmoid(values: np.ndarray) -> np.ndarray:
    negative_part = np.minimum(values, np.zeros(values.shape, values.dtype))
    return negative_part - np.log(1 + np.exp(-np.abs(values)))


def _scatter_add_rows(sums: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
    """Accumulate `rows` into `sums` at `ids`. A complex view handles two columns per pass."""
    dtype = (
        rows.dtype if rows.shape[1] % 2 else np.promote_types(rows.dtype, np.complex64)
    )
    sums, rows = sums.view(dtype), rows.view(dtype)
    for column in range(rows.shape[1]):
        np.add.at(sums[:, column], ids, rows[:, column])


def _scatter_rows(table: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
    """Write `rows` into `table` at `ids`. A void view copies each row as a single element."""
    row_dtype = f"V{rows.shape[1] * rows.itemsize}"
    table.view(row_dtype).put(ids, rows.view(row_dtype))


def _unique_with_inverse(
    rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique row indices and the position of each input among them."""
    sorted_rows = rows.astype(np.int32)
    is_new = np.ones(len(rows), bool)
    sorted_rows.sort()
    np.not_equal(sorted_rows[1:], sorted_rows[:-1], out=is_new[1:])
    unique_rows = sorted_rows.compress(is_new).astype(np.intp)
    index_by_row = np.empty(n_rows, np.min_scalar_type(len(unique_rows)))
    index_by_row[unique_rows] = np.arange(len(unique_rows), dtype=index_by_row.dtype)
    return unique_rows, index_by_row.take(rows).astype(np.intp)


def _aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialised array, using an Arrow buffer for cache-line alignment."""
    return np.ndarray(shape, dtype, pa.allocate_buffer(prod(shape) * dtype.itemsize))


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    zeros = _aligned_empty(shape, dtype)
    zeros.view(np.uint8).fill(0)
    return zeros


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates its own copy of the weights."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = _aligned_empty(weights.shape, weights.dtype)
        self._rate = learning_rate
        self._steps = 0
        self.weights[:] = weights
        # Store each row's first and second moments next to each other for memory locality.
        self._moments = _aligned_zeros((2 * len(weights),), weights.dtype)

    def step(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Apply a sparse update to `rows`, which must be distinct. Other rows are unchanged."""
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        width = gradient.shape[1]
        table = self.weights.reshape(-1, width)
        moments = self._moments.reshape(-1, width)
        scratch = _aligned_empty((5, ROWS_PER_TILE, width), gradient.dtype)
        for tile in _tile_slices(len(rows), ROWS_PER_TILE):
            weight_rows = rows[tile]
            moment_rows = 2 * rows[tile]
            values, mean, mean_sq, grads, delta = scratch[:, : len(weight_rows)]
            state = (
                (table, weight_rows, values),
                (moments, moment_rows, mean),
                (moments[1:], moment_rows, mean_sq),
            )
            for stored, indices, buffer in state:
                stored.take(indices, axis=0, out=buffer, mode="clip")
            # The offset keeps zero-gradient moments from decaying into slow subnormal floats.
            np.add(gradient[tile], 1e-15, out=grads)
            np.subtract(grads, mean, out=delta)
            mean += np.multiply(delta, 0.1, out=delta)
            grads *= grads
            grads -= mean_sq
            mean_sq += np.multiply(grads, 0.01, out=grads)
            denominator = np.sqrt(mean_sq, out=grads)
            denominator += 1e-6
            np.multiply(mean, step_size, out=delta)
            values -= np.divide(delta, denominator, out=delta)
            for stored, indices, buffer in state:
                _scatter_rows(stored, indices, buffer)
