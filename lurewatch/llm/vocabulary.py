"""An open vocabulary: every token has an input id, a class, a tree path and a probability.

Texts are split on whitespace, periods and commas are separate tokens, and case is preserved. A
Spark table stores the count of every token in the corpus. The most frequent tokens also form a
shortlist that is sent to each task; the rest are joined to the texts that contain them, using their
64-bit hash as the join key. Unseen tokens share a pseudocount of one, distributed according to a
byte-bigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    conv,
    desc,
    length,
    lit,
    nullif,
    substring,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lurewatch.llm.arrays import (
    as_bytes,
    flatten,
    iter_text_chunks,
    lengths_to_offsets,
    compress_array,
    unflatten,
    unsqueeze,
)
from lurewatch.llm.tallies import hash_strings, summarise_counts
from lurewatch.llm.token_tree import Paths, TokenTree, build_tree
from lurewatch.sources.scratch import delete_materialized, materialize

# The most frequent tokens each get a dedicated class; the rest are bucketed by their last byte.
DEDICATED_CLASSES = 64
SUFFIX_CLASSES = 32
N_CLASSES = DEDICATED_CLASSES + SUFFIX_CLASSES

# The most frequent tokens each get a dedicated input id; the rest are bucketed by a hash of the
# whole token. One extra id pads positions beyond either end of a text.
DEDICATED_INPUTS = 4096
HASHED_INPUTS = 2**16
PADDING_ID = DEDICATED_INPUTS + HASHED_INPUTS
N_INPUTS = PADDING_ID + 1

# Longer tokens are excluded from the shortlist to bound its size.
MAX_VOCAB_TOKEN_BYTES = 64

# Binary columns holding the distinct tokens and counts produced by `serialize_token_counts`.
TOKEN_COUNT_COLUMNS = ("spellings", "lengths", "counts")

# The seed of Spark's `xxhash64`.
_KEY_SEED = 42


class Encoded(NamedTuple):
    """A batch of dictionary-encoded texts. Each token's code indexes the last four arrays."""

    per_text: np.ndarray
    codes: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    log_share_in_class: np.ndarray
    leaves: np.ndarray


ENCODED_TYPES = Encoded(np.int64, np.int32, np.int32, np.int16, np.float32, np.int64)


class Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts."""

    per_text: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    log_share_in_class: np.ndarray
    paths: Paths


@dataclass(frozen=True)
class Vocabulary:
    """The token count `table`, and log-probabilities of shortlisted tokens, bigrams and classes."""

    table: DataFrame
    tree: TokenTree
    log_total: float
    listed: pa.Array
    listed_leaves: np.ndarray
    log_listed: np.ndarray
    log_unlisted: float
    log_byte_pairs: np.ndarray
    log_classes: np.ndarray

    def __getstate__(self) -> dict:
        """Exclude `table` from pickling; tasks receive its rows through a join."""
        return vars(self) | {"table": None}

    def by_key(self) -> DataFrame:
        """Return the `key` and `leaf` of every counted token. The tree provides the counts."""
        return self.table.select(xxhash64("token").alias("key"), "leaf")

    def unlisted(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and join keys of the tokens that are not in the shortlist."""
        indices = np.flatnonzero(_lookup_indices(tokens, self.listed) < 0)
        return indices, _hash_tokens(tokens.take(indices))

    def expand(self, encoded: Encoded) -> Tokens:
        """Expand dictionary-encoded texts to one entry per token occurrence."""
        text_lengths, codes, *features, leaves = encoded
        paths = self.tree.paths(leaves).take(codes)
        return Tokens(
            text_lengths, *(feature.take(codes) for feature in features), paths
        )

    def read(self, texts: pa.Array) -> Tokens:
        """Tokenize a small batch on the driver, running a Spark job to look up rare tokens."""
        text_lengths, codes, tokens = tokenize_texts(texts)
        indices, keys = self.unlisted(tokens)
        keys_df = self.table.sparkSession.createDataFrame(pa.table({"key": keys}))
        leaves = lookup_leaves(
            keys, self.by_key().join(keys_df, "key", "semi").toArrow()
        )
        return self.expand(
            Encoded(text_lengths, codes, *self.describe(tokens, indices, leaves))
        )

    def describe(
        self,
        tokens: pa.Array,
        unlisted_indices: np.ndarray,
        unlisted_leaves: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute the last four `Encoded` arrays, given the unlisted tokens' indices and leaves."""
        ranks = _lookup_indices(tokens, self.listed)
        leaves = np.full(len(tokens), -1)
        leaves[unlisted_indices] = unlisted_leaves
        leaves[ranks >= 0] = self.listed_leaves[ranks[ranks >= 0]]
        pairs, offsets = _byte_pairs(tokens.filter(leaves < 0))
        log_probs = np.empty(len(tokens))
        log_probs[leaves < 0] = np.add.reduceat(
            self.log_byte_pairs[pairs], offsets[:-1]
        )
        log_probs[leaves >= 0] = np.log(self.tree.counts(leaves[leaves >= 0]))
        log_probs -= self.log_total
        hashed_ids = DEDICATED_INPUTS + (hash_strings(tokens) % HASHED_INPUTS).astype(
            np.int32
        )
        input_ids = np.where(
            (ranks >= 0) & (ranks < DEDICATED_INPUTS), ranks, hashed_ids
        )
        classes = _assign_classes(tokens, ranks)
        features = input_ids, classes, log_probs - self.log_classes[classes], leaves
        return tuple(map(np.asarray, features, ENCODED_TYPES[2:]))


def fit_vocabulary(docs: DataFrame, size: int) -> Vocabulary:
    """Count the tokens in `text`, shortlist the top `size`, and fit the model for unseen tokens.

    Pre-tokenized input provides `TOKEN_COUNT_COLUMNS` instead of `text`.
    """
    is_tokenized = set(TOKEN_COUNT_COLUMNS) <= set(docs.columns)
    source = (
        (TOKEN_COUNT_COLUMNS, open_tallies)
        if is_tokenized
        else (["text"], _count_text_tokens)
    )
    summaries = summarise_counts(
        docs, *source, _summarize_shard, "token binary, pair long, n long"
    )
    summaries = materialize(summaries, "token-counts")
    counts = summaries.filter("token IS NOT NULL").select("token", "n")
    dedicated = _most_frequent_tokens(counts, min(size, DEDICATED_CLASSES))[
        "token"
    ].to_pylist()
    tree, table = build_tree(
        counts.withColumn("class", _class_column(dedicated)), N_CLASSES
    )
    top_tokens = _most_frequent_tokens(table, size)
    shortlist = top_tokens["token"].combine_chunks().cast(pa.large_binary())
    shortlist_counts = top_tokens["n"].to_numpy()

    pair_totals = summaries.filter("pair IS NOT NULL").groupBy("pair").sum("n")
    pair, count = (column.to_numpy() for column in pair_totals.toArrow().columns)
    delete_materialized(summaries)
    pair_counts = np.bincount(pair, count, 2**16) - _count_byte_pairs(
        shortlist, shortlist_counts
    )
    # Additive smoothing worth one extra token gives every byte sequence a nonzero probability.
    pair_counts = pair_counts.reshape(256, 256) + 1 / 256
    unlisted_by_last_byte = pair_counts[:, 0]

    total = shortlist_counts.sum() + unlisted_by_last_byte.sum()
    classes = _assign_classes(shortlist, np.arange(len(shortlist)))
    class_counts = np.bincount(
        DEDICATED_CLASSES + np.arange(256) % SUFFIX_CLASSES, unlisted_by_last_byte
    )
    class_counts += np.bincount(classes, shortlist_counts, N_CLASSES)
    return Vocabulary(
        table,
        tree,
        log_total=np.log(total),
        listed=shortlist,
        listed_leaves=top_tokens["leaf"].to_numpy(),
        log_listed=np.log(shortlist_counts / total),
        log_unlisted=np.log(unlisted_by_last_byte.sum() / total),
        log_byte_pairs=np.log(
            pair_counts / pair_counts.sum(axis=1, keepdims=True)
        ).ravel(),
        log_classes=np.log(np.maximum(class_counts / total, 1e-20)),
    )


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat token array and return it with each text's token count."""
    data, offsets = flatten(texts)
    is_visible = data > ord(" ")
    in_word = is_visible & (data != ord(".")) & (data != ord(","))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(is_visible.take(bounds[:-1]))
    text_lengths = np.diff(
        np.searchsorted(token_indices, np.searchsorted(bounds, offsets))
    )
    return unflatten(data, bounds).take(token_indices), text_lengths


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's token count, each token's dictionary code, and the distinct tokens."""
    text_lengths = np.zeros(len(texts), np.int64)
    chunks = [pa.array([], pa.large_binary())]
    for row_indices, batch in iter_text_chunks(texts):
        tokens, counts = split_tokens(batch)
        text_lengths[row_indices] += counts
        chunks.append(tokens)
    encoded = pa.concat_arrays(chunks).dictionary_encode()
    return text_lengths, encoded.indices.to_numpy(), encoded.dictionary


def serialize_token_counts(codes: np.ndarray, tokens: pa.Array) -> tuple[bytes, ...]:
    """Serialize the output of `tokenize_texts` into values for `TOKEN_COUNT_COLUMNS`."""
    data, offsets = flatten(tokens)
    return (
        compress_array(data),
        compress_array(np.diff(offsets)),
        compress_array(np.bincount(codes)),
    )


def open_tallies(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Deserialize each row's `TOKEN_COUNT_COLUMNS` into distinct tokens and their counts."""
    for data, lengths, counts in zip(
        *(rows[name] for name in TOKEN_COUNT_COLUMNS), strict=True
    ):
        offsets = lengths_to_offsets(unsqueeze(lengths, np.int64))
        yield unflatten(unsqueeze(data, np.uint8), offsets), unsqueeze(counts, np.int64)


def lookup_leaves(keys: np.ndarray, lookup: pa.Table) -> np.ndarray:
    """Look up each key's leaf in rows from `Vocabulary.by_key`, returning -1 if it is missing."""
    return np.append(lookup["leaf"].to_numpy(), -1).take(
        _lookup_indices(pa.array(keys), lookup["key"])
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Hash tokens to the same join keys as `Vocabulary.by_key`."""
    keys = map(xxh64_intdigest, as_bytes(tokens), repeat(_KEY_SEED))
    return np.fromiter(keys, np.uint64, len(tokens)).view(np.int64)


def _most_frequent_tokens(counts_df: DataFrame, size: int) -> pa.Table:
    eligible_df = counts_df.filter(length("token") <= MAX_VOCAB_TOKEN_BYTES)
    return eligible_df.orderBy(desc("n"), "token").limit(size).toArrow()


def _lookup_indices(tokens: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each token in `value_set`, or -1 if it is missing."""
    return pc.index_in(tokens, value_set.cast(tokens.type)).fill_null(-1).to_numpy()


def _assign_classes(tokens: pa.Array, ranks: np.ndarray) -> np.ndarray:
    """Return each token's class: its rank if it has a dedicated class, else its suffix class."""
    data, offsets = flatten(tokens)
    suffix_class = (
        DEDICATED_CLASSES + data[offsets[1:] - 1].astype(np.int16) % SUFFIX_CLASSES
    )
    return np.where(
        (ranks >= 0) & (ranks < DEDICATED_CLASSES), ranks, suffix_class
    ).astype(np.int16)


def _class_column(dedicated: list[bytes]) -> Column:
    """Express `_assign_classes` on the `token` column, given the tokens with dedicated classes."""
    rank = (
        array_position(array(*map(lit, dedicated)).cast("array<binary>"), col("token"))
        - 1
    )
    last_byte = conv(F.hex(substring("token", -1, 1)), 16, 10).cast("long")
    return coalesce(
        nullif(rank, lit(-1)), DEDICATED_CLASSES + last_byte % SUFFIX_CLASSES
    )


def _byte_pairs(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of each token, zero-padded at both ends, and per-token offsets."""
    data, offsets = flatten(tokens)
    padded = np.insert(data, offsets, 0).astype(np.uint16)
    return padded[:-1] << 8 | padded[1:], offsets + np.arange(len(offsets))


def _count_byte_pairs(tokens: pa.Array, counts: np.ndarray) -> np.ndarray:
    pairs, offsets = _byte_pairs(tokens)
    return np.bincount(pairs, np.repeat(counts, np.diff(offsets)), 2**16)


def _count_text_tokens(rows: pa.RecordBatch) -> Iterator[list[pa.Array]]:
    return (
        split_tokens(chunk)[0].value_counts().flatten()
        for _, chunk in iter_text_chunks(rows["text"])
    )


def _summarize_shard(tokens: pa.Array, counts: np.ndarray) -> Iterator[tuple]:
    """Yield a shard's token counts, followed by its byte-bigram counts."""
    yield tokens, pa.nulls(len(tokens)), counts
    pair_counts = _count_byte_pairs(tokens, counts).astype(np.int64)
    pairs = np.flatnonzero(pair_counts)
    yield pa.nulls(len(pairs)), pairs, pair_counts[pairs]
