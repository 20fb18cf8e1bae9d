"""Encode a corpus into parcels (document buckets) that are independent of its storage layout.

Documents are hash-partitioned into parcels by id and text. Each parcel is tokenized once and
stored as one row. Counts and vocabulary lookups then only need its distinct tokens.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from lurewatch.llm.arrays import (
    lengths_to_offsets,
    compress_array,
    unflatten,
    unsqueeze,
)
from lurewatch.llm.documents import select_id_and_text
from lurewatch.llm.vocabulary import (
    ENCODED_TYPES,
    TOKEN_COUNT_COLUMNS,
    Encoded,
    Vocabulary,
    tokenize_texts,
    lookup_leaves,
    open_tallies,
    serialize_token_counts,
)
from lurewatch.llm.workers import row_builder, ship_package
from lurewatch.sources.scratch import materialize, release_shuffles

# Approximate maximum text size per parcel, roughly half a million tokens.
PARCEL_BYTES = 3 * 2**20

# Number of parcels per vocabulary shard for out-of-vocabulary (OOV) token lookups.
PARCELS_PER_SHARD = 16

# A slot identifies a token: the parcel id in the high bits, its position in this many low bits.
_POSITION_BITS = 32

_PASSTHROUGH_COLUMNS = ["parcel", "doc_ids", *Encoded._fields[:2]]


def count_parcels(docs: DataFrame, multiple_of: int = 1) -> int:
    """Return the number of parcels needed for the corpus, as a multiple of `multiple_of`."""
    n_bytes = select_id_and_text(docs).agg(F.sum(octet_length("text"))).first()[0] or 0
    return (n_bytes // (PARCEL_BYTES * multiple_of) + 1) * multiple_of


def tokenize_parcels(docs: DataFrame, n_parcels: int) -> DataFrame:
    """Tokenize the documents and materialize one row per non-empty `parcel`."""
    ship_package(docs.sparkSession)
    texts = select_id_and_text(docs).withColumn("lot", xxhash64("doc_id", "text"))
    texts = texts.withColumn("parcel", pmod("lot", lit(n_parcels)))
    schema = _schema(TOKEN_COUNT_COLUMNS)
    build_batch = row_builder(schema)

    def tokenize_parcel(parcel_docs: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        parcel_docs = parcel_docs.sort_by("lot")
        text_lengths, codes, tokens = tokenize_texts(
            parcel_docs["text"].combine_chunks()
        )
        doc_ids = pa.ListArray.from_arrays(
            [0, len(parcel_docs)], parcel_docs["doc_id"].combine_chunks()
        )
        fields = (
            compress_array(text_lengths),
            compress_array(codes),
            *serialize_token_counts(codes, tokens),
        )
        parcel_id = parcel_docs["parcel"][:1].combine_chunks()
        return pa.table(
            build_batch([parcel_id, doc_ids, *([field] for field in fields)])
        )

    parcels = materialize(
        texts.groupBy("parcel").applyInArrow(tokenize_parcel, schema), "cut-parcels"
    )
    release_shuffles(docs.sparkSession)
    return parcels


def encode_parcels(
    parcels: DataFrame, vocabulary: Vocabulary, n_parcels: int
) -> DataFrame:
    """Encode the output of `tokenize_parcels` with a vocabulary. Read the result with `read_parcels`."""
    oov_leaves = _lookup_oov_leaves(
        parcels, vocabulary, 1 + n_parcels // PARCELS_PER_SHARD
    )
    schema = _schema(Encoded._fields[2:])
    build_batch = row_builder(schema)

    def encode_parcel(parcel: pa.Table, oov_results: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        [(tokens, _)] = open_tallies(parcel)
        positions = _unpack_int64(oov_results["slots"]) & 2**_POSITION_BITS - 1
        encoded_fields = vocabulary.describe(
            tokens, positions, _unpack_int64(oov_results["leaves"])
        )
        passthrough = (parcel[name].combine_chunks() for name in _PASSTHROUGH_COLUMNS)
        return pa.table(
            build_batch(
                [*passthrough, *([compress_array(field)] for field in encoded_fields)]
            )
        )

    return (
        parcels.groupBy("parcel")
        .cogroup(oov_leaves.groupBy("parcel"))
        .applyInArrow(encode_parcel, schema)
    )


def read_parcels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Encoded]]:
    """Yield the document ids and encoded texts of each parcel."""
    # Release memory Arrow retained from the worker's previous task. The remaining work runs in
    # NumPy, which cannot reuse it.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        for doc_ids, *fields in zip(
            batch["doc_ids"], *batch.select(Encoded._fields), strict=True
        ):
            yield doc_ids.values, Encoded(*map(unsqueeze, fields, ENCODED_TYPES))


def _schema(extra_columns: Iterable[str]) -> str:
    fields = ", ".join(
        f"{name} binary" for name in (*_PASSTHROUGH_COLUMNS[2:], *extra_columns)
    )
    return f"parcel long, doc_ids array<long>, {fields}"


def _lookup_oov_leaves(
    parcels: DataFrame, vocabulary: Vocabulary, n_shards: int
) -> DataFrame:
    """Return the packed `slots` and `leaves` of OOV tokens, one row per `parcel` and queried shard.

    A parcel has tens of thousands of OOV tokens, and Spark's overhead is per row. Lookup keys are
    therefore packed into binary values for the shuffle to their vocabulary shard, as are the
    results. A parcel requests each key once, regardless of how often it occurs in its texts.
    """
    request_schema = "shard long, keys binary, slots binary"
    result_schema = "parcel long, slots binary, leaves binary"
    build_requests = row_builder(request_schema)
    build_results = row_builder(result_schema)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parcel_ids = batch["parcel"].to_pylist()
            for parcel_id, (tokens, _) in zip(
                parcel_ids, open_tallies(batch), strict=True
            ):
                positions, keys = vocabulary.unlisted(tokens)
                yield build_requests(
                    _pack_by_group(
                        keys % n_shards, keys, parcel_id << _POSITION_BITS | positions
                    )
                )

    def resolve_requests(shard_requests: pa.Table, shard_vocab: pa.Table) -> pa.Table:
        slots = _unpack_int64(shard_requests["slots"])
        leaves = lookup_leaves(_unpack_int64(shard_requests["keys"]), shard_vocab)
        return pa.table(
            build_results(_pack_by_group(slots >> _POSITION_BITS, slots, leaves))
        )

    requests = parcels.select("parcel", *TOKEN_COUNT_COLUMNS).mapInArrow(
        emit_requests, request_schema
    )
    vocab_entries = vocabulary.by_key().withColumn("shard", pmod("key", lit(n_shards)))
    return (
        requests.groupBy("shard")
        .cogroup(vocab_entries.groupBy("shard"))
        .applyInArrow(resolve_requests, result_schema)
    )


def _pack_by_group(group_ids: np.ndarray, *columns: np.ndarray) -> tuple:
    """Return the distinct group ids and each int64 column packed into one binary value per group."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(group_ids)
    distinct_groups = np.flatnonzero(sizes)
    group_offsets = lengths_to_offsets(sizes[distinct_groups])
    return distinct_groups, *(
        unflatten(column.take(order), group_offsets) for column in columns
    )


def _unpack_int64(packed_values: pa.ChunkedArray) -> np.ndarray:
    """Unpack binary values from `_pack_by_group` into a flat int64 array."""
    return np.frombuffer(b"".join(packed_values.to_pylist()), np.int64)
