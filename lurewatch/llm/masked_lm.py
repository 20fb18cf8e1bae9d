"""Score document naturalness using masked pseudo-log-likelihood.

Based on Salazar, Liang, Nguyen and Kirchhoff, "Masked language model scoring" (2020). Each token
is masked in turn and predicted from its left and right context, and a document's score is the sum
of those log-probabilities. A window network uses a hierarchical softmax: it predicts the token's
class, then the token's path through a tree over all counted tokens of that class.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, try_divide

from lurewatch.llm.arrays import lengths_to_offsets
from lurewatch.llm.token_parcels import (
    count_parcels,
    tokenize_parcels,
    read_parcels,
    encode_parcels,
)
from lurewatch.llm.token_tree import Paths
from lurewatch.llm.vocabulary import (
    N_CLASSES,
    N_INPUTS,
    PADDING_ID,
    Tokens,
    Vocabulary,
    fit_vocabulary,
)
from lurewatch.llm.window_network import Adam, WindowNetwork
from lurewatch.llm.workers import row_builder
from lurewatch.sources.scratch import delete_materialized, materialize, release_shuffles

LISTED_TOKENS = 2**16
FORK_VECTORS = 2**16
TOKENS_PER_STEP = 2048
WEIGHTS_PER_BLOCK = 2**14

# Weight updates are quantized to multiples of this value, so their sum is order-independent.
_RESOLUTION = 2**-12


@dataclass(frozen=True)
class MaskedModel:
    """A trained model with fixed-size weights and a vocabulary stored in Spark."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply `score_tokens` to a few in-memory texts. Use `score_documents` for a corpus."""
        return self.score_tokens(self.vocabulary.read(texts))

    def score_tokens(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and sum of conditional log-probabilities."""
        scores = np.empty(len(tokens.inputs))
        for indices, examples in _iter_masked_batches(
            tokens, self.network.window, mixed=False
        ):
            scores[indices] = self.network.log_probabilities(self.weights, *examples)
        scores += tokens.log_share_in_class
        text_indices = np.repeat(np.arange(len(tokens.per_text)), tokens.per_text)
        return tokens.per_text, np.bincount(text_indices, scores, len(tokens.per_text))


def fit_masked_model(docs: DataFrame, **train_options) -> MaskedModel:
    """Train a model for one epoch over all tokens in the corpus.

    The corpus is split into fixed-size shards (parcels), which are assigned to `merges` sequential
    rounds. In each round, every parcel trains a replica of the network and Spark averages the
    replicas. The model therefore depends only on ids and texts, not on files, partitions or cores.

    Null texts contribute nothing, duplicate rows each count, and an empty corpus produces a model
    with a uniform distribution over bytes. `train_options` accepts `window`, `merges`,
    `learning_rate`, `seed` and `vocabulary_size` (the number of tokens sent to every task instead
    of being joined).
    """
    model, parcels = _train_model(docs, **train_options)
    delete_materialized(parcels)
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity` for each input row.

    Perplexity is per token, so it is comparable across text lengths; lower is more natural. A null
    or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Identical texts get
    the same score up to rounding, regardless of id. Empty input returns no rows.
    """
    n_parcels = count_parcels(docs)
    return _scored(
        encode_parcels(tokenize_parcels(docs, n_parcels), model.vocabulary, n_parcels),
        model,
    )


def fit_and_score(docs: DataFrame, **train_options) -> DataFrame:
    """Combine `fit_masked_model` and `score_documents`, encoding the corpus only once.

    Every row is trained on and scored in full, including duplicates and rows with a null id. A null
    or blank text scores 0 with a null perplexity, other columns are ignored, and empty input
    returns no rows.
    """
    model, parcels = _train_model(docs, **train_options)
    delete_materialized(model.vocabulary.table)
    return _scored(parcels, model)


def _train_model(
    docs: DataFrame,
    vocabulary_size: int = LISTED_TOKENS,
    window: int = 2,
    merges: int = 4,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> tuple[MaskedModel, DataFrame]:
    """Train a model and return it with its materialized training parcels."""
    n_parcels = count_parcels(docs, multiple_of=merges)
    tokenized = tokenize_parcels(docs, n_parcels)
    vocabulary = fit_vocabulary(tokenized, vocabulary_size)
    release_shuffles(docs.sparkSession)
    parcels = encode_parcels(tokenized, vocabulary, n_parcels)
    parcels = parcels.withColumn("share", col("parcel") % merges)
    parcels = materialize(parcels, "parcels", partitionBy="share")
    delete_materialized(tokenized)
    release_shuffles(docs.sparkSession)
    network = WindowNetwork(N_INPUTS, N_CLASSES, window, n_forks=FORK_VECTORS)
    model = MaskedModel(
        vocabulary, network, network.initial_weights(vocabulary.log_classes, seed)
    )
    avg_tokens = np.exp(vocabulary.log_total) / n_parcels
    for round_id in range(merges):
        lr = learning_rate * (1 - round_id / merges)
        update = _compute_mean_update(
            parcels.filter(col("share") == round_id), model, lr, avg_tokens
        )
        model = replace(model, weights=model.weights + update)
    return model, parcels


def _scored(parcels: DataFrame, model: MaskedModel) -> DataFrame:
    schema = "doc_id long, n_tokens long, log_likelihood double"
    build_batch = row_builder(schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, encoded in read_parcels(batches):
            yield build_batch(
                [doc_ids, *model.score_tokens(model.vocabulary.expand(encoded))]
            )

    scores = parcels.mapInArrow(score_partition, schema)
    return scores.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def _compute_mean_update(
    parcels: DataFrame, model: MaskedModel, lr: float, avg_tokens: float
) -> np.ndarray:
    """Return the mean weight update across parcels, weighted by token count.

    Each task pre-aggregates the updates of its parcels and emits only the nonzero entries.
    """
    schema = "start long, changed binary, amounts binary, n_tokens long"
    build_batch = row_builder(schema)
    n_weights = len(model.weights)
    starts = np.arange(0, n_weights, WEIGHTS_PER_BLOCK)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(starts) * WEIGHTS_PER_BLOCK, np.int64)
        token_count = 0
        for _, encoded in read_parcels(batches):
            tokens = model.vocabulary.expand(encoded)
            optimizer = Adam(model.weights, lr)
            for _, examples in _iter_masked_batches(tokens, model.network.window):
                optimizer.step(
                    *model.network.sparse_gradient(optimizer.weights, *examples)
                )
            scale = len(tokens.inputs) / avg_tokens / _RESOLUTION
            total[:n_weights] += np.rint(
                (optimizer.weights - model.weights) * scale
            ).astype(np.int64)
            token_count += len(tokens.inputs)
        if token_count:
            bitmaps, values = zip(
                *map(_encode_sparse, total.reshape(len(starts), -1)), strict=True
            )
            yield build_batch(
                [starts, bitmaps, values, np.full_like(starts, token_count)]
            )

    def sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, token_count = 0, 0
        for block in (block for batch in batches for block in batch.to_pylist()):
            total += _decode_sparse(block["changed"], block["amounts"])
            token_count += block["n_tokens"]
        yield build_batch(
            [value] for value in (block["start"], *_encode_sparse(total), token_count)
        )

    sums = (
        parcels.mapInArrow(train_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_updates, schema)
    )
    mean_update = np.zeros(len(starts) * WEIGHTS_PER_BLOCK, np.float32)
    for start, bitmap, values, n_tokens in sums.collect():
        scale = n_tokens / avg_tokens / _RESOLUTION
        mean_update[start : start + WEIGHTS_PER_BLOCK] = (
            _decode_sparse(bitmap, values) / scale
        )
    return mean_update[:n_weights]


def _encode_sparse(block: np.ndarray) -> tuple[bytes, bytes]:
    """Return a bitmap of the nonzero entries and their values in the smallest dtype that fits."""
    dtype = np.min_scalar_type(-np.abs(block).max() - 1)
    return np.packbits(block != 0).tobytes(), block[block != 0].astype(dtype).tobytes()


def _decode_sparse(bitmap: bytes, values: bytes) -> np.ndarray:
    """Decode the output of `_encode_sparse` into a dense block."""
    block = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(np.int64)
    if values:
        block[block != 0] = np.frombuffer(values, f"i{len(values) // block.sum()}")
    return block


def _iter_masked_batches(
    tokens: Tokens, window: int, mixed: bool = True
) -> Iterator[tuple[np.ndarray, tuple]]:
    """Yield all tokens in batches of (indices, (context input ids, classes, branch decisions)).

    A `mixed` batch takes every n-th token, so each training step samples many texts. Otherwise
    tokens are batched by path length, so their branch decisions form a rectangular array.
    """
    if not len(tokens.inputs):
        return
    pad_offsets = window * np.arange(1, len(tokens.per_text) + 1)
    positions = np.arange(len(tokens.inputs)) + np.repeat(pad_offsets, tokens.per_text)
    padded = np.full(
        len(positions) + window * (len(pad_offsets) + 1),
        PADDING_ID,
        tokens.inputs.dtype,
    )
    padded[positions] = tokens.inputs
    order, bounds = (
        _batch_by_stride(len(positions))
        if mixed
        else _batch_by_path_length(tokens.paths)
    )
    # Gather up front: gathering per batch would miss the CPU cache on every field of every token.
    neighbours = [
        padded[shift:][: len(padded) - 2 * window] for shift in range(2 * window + 1)
    ]
    del neighbours[window]
    contexts = np.stack(neighbours, axis=1).take(positions.take(order) - window, axis=0)
    classes = tokens.classes.take(order)
    paths = tokens.paths.take(order)
    get_branches = paths.of if mixed else paths.grid_of
    for batch in starmap(slice, pairwise(bounds.tolist())):
        yield order[batch], (contexts[batch], classes[batch], get_branches(batch))


def _batch_by_stride(n_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the token order and batch boundaries for batches that take every n-th token."""
    n_batches = -(-n_tokens // TOKENS_PER_STEP)
    indices = np.arange(n_batches)[:, None] + n_batches * np.arange(TOKENS_PER_STEP)
    is_token = indices < n_tokens
    return indices[is_token], lengths_to_offsets(np.count_nonzero(is_token, axis=1))


def _batch_by_path_length(paths: Paths) -> tuple[np.ndarray, np.ndarray]:
    """Return the token order and batch boundaries for batches of equal path length."""
    ranges = pairwise(lengths_to_offsets(np.bincount(paths.lengths)))
    starts = [np.arange(*bounds, TOKENS_PER_STEP) for bounds in ranges]
    return paths.order(), np.concatenate([*starts, [len(paths.lengths)]])
