"""Test that masked batches are equivalent across layouts and keep peak memory low."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lurewatch.llm.arrays import lengths_to_offsets, compress_array, unsqueeze
from lurewatch.llm.masked_lm import TOKENS_PER_STEP, _iter_masked_batches
from lurewatch.llm.token_tree import TokenTree, BranchDecisions
from lurewatch.llm.vocabulary import N_CLASSES, N_INPUTS, PADDING_ID, Tokens
from lurewatch.llm.window_network import Adam, WindowNetwork

NETWORK = WindowNetwork(N_INPUTS, N_CLASSES, n_forks=2**10)


def measure_peak_memory(func, *args) -> int:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def tokens() -> Tokens:
    """Sample four texts from one class of 5,000 Zipf-distributed tokens. Some have no count."""
    rng = np.random.default_rng(0)
    text_lengths = np.array([3000, 0, 1, 3142])
    counts = 5000 // np.arange(1, 5001)
    tree = TokenTree(
        np.array([0, 5000]), np.arange(5001.0), lengths_to_offsets(counts).astype(float)
    )
    leaves = rng.choice(5000, text_lengths.sum(), p=counts / counts.sum()) - 1
    inputs = rng.integers(PADDING_ID, size=len(leaves))
    classes = leaves % N_CLASSES
    return Tokens(
        text_lengths, inputs, classes, np.zeros(len(leaves)), tree.paths(leaves)
    )


@pytest.fixture(scope="module")
def weights() -> np.ndarray:
    size = len(NETWORK.initial_weights(np.zeros(N_CLASSES), 0))
    return np.random.default_rng(1).normal(0, 0.3, size).astype(np.float32)


@pytest.mark.parametrize("mixed", [True, False])
def test_each_token_is_batched_once_with_correct_context_and_path(tokens, mixed):
    expected = []
    for input_ids in np.split(tokens.inputs, np.cumsum(tokens.per_text)[:-1]):
        padded = [PADDING_ID] * 2 + input_ids.tolist() + [PADDING_ID] * 2
        expected += [
            padded[i : i + 2] + padded[i + 3 : i + 5] for i in range(len(input_ids))
        ]
    batches = []
    for selector, (contexts, classes, decisions) in _iter_masked_batches(
        tokens, 2, mixed
    ):
        indices = np.arange(len(expected))[selector]
        assert contexts.tolist() == [expected[i] for i in indices]
        assert np.array_equal(classes, tokens.classes[indices])
        for example, i in enumerate(indices):
            token_decisions = tokens.paths.of(slice(i, i + 1))
            for field, expected_field in zip(
                decisions[1:], token_decisions[1:], strict=True
            ):
                assert np.array_equal(
                    field[decisions.examples == example], expected_field
                )
        batches.append(sorted(indices))
    assert sorted(i for batch in batches for i in batch) == list(range(len(expected)))
    assert max(map(len, batches)) <= TOKENS_PER_STEP
    if mixed:
        assert batches == [list(range(start, len(expected), 3)) for start in range(3)]


def test_results_are_identical_across_tile_sizes(tokens, weights, monkeypatch):
    def train_and_score() -> tuple[np.ndarray, np.ndarray]:
        optimiser = Adam(weights, 0.01)
        for _, batch in _iter_masked_batches(tokens, 2):
            optimiser.step(*NETWORK.sparse_gradient(optimiser.weights, *batch))
        return optimiser.weights, NETWORK.log_probabilities(optimiser.weights, *batch)

    baseline = train_and_score()
    monkeypatch.setattr("lurewatch.llm.window_network.TURNS_PER_TILE", 101)
    monkeypatch.setattr("lurewatch.llm.window_network.ROWS_PER_TILE", 37)
    assert all(map(np.array_equal, train_and_score(), baseline))


def test_scoring_does_not_materialize_all_branch_vectors(weights):
    indices = np.arange(200_000)
    decisions = BranchDecisions(
        indices % 10, indices, *np.ones((2, len(indices)), np.float32)
    )
    batch = np.zeros((10, 4), np.intp), np.zeros(10, np.intp), decisions
    total_vector_bytes = len(indices) * NETWORK.embedding_size * weights.itemsize
    assert (
        measure_peak_memory(NETWORK.log_probabilities, weights, *batch)
        < total_vector_bytes
    )


def test_adam_step_peak_memory_is_below_gradient_size(weights):
    gradient = np.ones((60_000, NETWORK.embedding_size), np.float32)
    step = Adam(weights, 0.01).step
    assert (
        measure_peak_memory(step, np.arange(len(gradient)), gradient) < gradient.nbytes
    )


def test_sparse_adam_update_matches_reference_formula(weights):
    rng = np.random.default_rng(3)
    optimiser = Adam(weights, 0.01)
    expected = weights.reshape(-1, 8).astype(float)
    first_moment = np.zeros_like(expected)
    second_moment = np.zeros_like(expected)
    for step in range(1, 4):
        rows = rng.choice(8000, 5000, replace=False)
        gradient = rng.normal(size=(5000, 8)).astype(np.float32)
        optimiser.step(rows, gradient)
        first_moment[rows] = 0.9 * first_moment[rows] + 0.1 * gradient
        second_moment[rows] = 0.99 * second_moment[rows] + 0.01 * gradient**2
        step_size = 0.01 * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        expected[rows] -= (
            step_size * first_moment[rows] / (np.sqrt(second_moment[rows]) + 1e-6)
        )
    np.testing.assert_allclose(optimiser.weights, expected.ravel(), atol=1e-6)


def test_padded_and_flat_branch_decisions_give_same_scores(tokens, weights):
    for indices, (contexts, classes, padded_decisions) in _iter_masked_batches(
        tokens, 2, mixed=False
    ):
        assert padded_decisions.forks.shape == (
            tokens.paths.lengths[indices].max(),
            len(indices),
        )
        flat_decisions = tokens.paths.take(indices).of(slice(None))
        scores = (
            NETWORK.log_probabilities(weights, contexts, classes, d)
            for d in (padded_decisions, flat_decisions)
        )
        np.testing.assert_allclose(*scores, rtol=1e-12)


@pytest.mark.parametrize("kind", [np.uint8, np.int16, np.float32, np.int64])
@pytest.mark.parametrize("size", [0, 1, 1000])
def test_array_compression_round_trips(kind, size):
    values = np.random.default_rng(0).integers(-(2**40), 2**40, size).astype(kind)
    restored = unsqueeze(pa.scalar(compress_array(values)), kind)
    assert restored.dtype == kind
    assert np.array_equal(restored, values)
