"""Exact counts of byte strings over a corpus, with partial counts packed for the shuffle.

Most distinct tokens in a corpus are rare, so map-side aggregation still leaves many small rows.
Each task therefore hash-partitions its counts by string and emits one packed row (a parcel) per
shard. The shard count scales with the input, and a frequent string takes only one entry per parcel.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lurewatch.llm.arrays import flatten, lengths_to_offsets, unflatten, xxhash64
from lurewatch.llm.workers import row_builder, ship_package
from lurewatch.operators.frames import input_bytes, repartition_if_small

# Bytes of stored input per shard.
SHARD_INPUT_BYTES = 64 * 2**20

# Number of partial counts a task buffers before aggregating them.
PENDING_COUNTS = 500_000

_PARTIAL_COUNTS_SCHEMA = "shard long, strings binary, lengths binary, counts binary"


def summarise_counts(
    docs: DataFrame,
    columns: Sequence[str],
    count_batch: Callable[[pa.RecordBatch], Iterable[Sequence]],
    summarise_shard: Callable[[pa.Array, np.ndarray], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Aggregate the string counts that `count_batch` extracts from `columns`, then summarise by shard.

    `summarise_shard` receives a shard's distinct strings and their corpus-wide counts, and yields
    columns matching `schema`. Each string belongs to exactly one shard. Empty input returns no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    n_bytes = input_bytes(docs)
    parallelism = spark.sparkContext.defaultParallelism
    n_shards = parallelism if n_bytes is None else 1 + n_bytes // SHARD_INPUT_BYTES
    build_parcels = row_builder(_PARTIAL_COUNTS_SCHEMA)
    build_summary = row_builder(schema)
    flush_threshold = PENDING_COUNTS

    def map_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            _build_count_batch(*result)
            for batch in batches
            for result in count_batch(batch)
        )
        for buffer in _buffer_count_batches(partial_counts, flush_threshold):
            yield build_parcels(_serialize_counts(_added(buffer), n_shards))

    def reduce_counts(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _build_count_batch([], [])
        for buffer in _buffer_count_batches(
            map(_deserialize_counts, parcels), flush_threshold
        ):
            totals = _added([totals, *buffer])
        yield from map(
            build_summary, summarise_shard(totals["string"], totals["n"].to_numpy())
        )

    parcels = repartition_if_small(docs.select(*columns)).mapInArrow(
        map_counts, _PARTIAL_COUNTS_SCHEMA
    )
    return parcels.groupBy("shard").applyInArrow(reduce_counts, schema)


def _build_count_batch(strings: Sequence, counts: Sequence) -> pa.RecordBatch:
    columns = [pa.array(strings, pa.large_binary()), pa.array(counts, pa.int64())]
    return pa.record_batch(columns, ["string", "n"])


def _buffer_count_batches(
    batches: Iterable[pa.RecordBatch], flush_threshold: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer non-empty batches, flushing at `flush_threshold` rows and at the end of the input."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= flush_threshold:
            yield buffer
            buffer, n_rows = [], 0
    if buffer:
        yield buffer


def _added(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    strings, counts = pa.concat_batches(batches).columns
    strings = strings.dictionary_encode()
    totals = np.zeros(len(strings.dictionary), np.int64)
    np.add.at(totals, strings.indices.to_numpy(), counts.to_numpy())
    return _build_count_batch(strings.dictionary, totals)


def _serialize_counts(batch: pa.RecordBatch, n_shards: int) -> tuple:
    """Hash-partition counts by string and return columns with one packed row per non-empty shard."""
    shard_ids = (hash_strings(batch["string"]) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    strings, counts = batch.take(np.argsort(shard_ids, kind="stable")).columns
    distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
    shard_offsets = lengths_to_offsets(sizes)
    data, offsets = flatten(strings)
    int_columns = (
        unflatten(values, shard_offsets)
        for values in (np.diff(offsets), counts.to_numpy())
    )
    return distinct_shards, unflatten(data, offsets[shard_offsets]), *int_columns


def _deserialize_counts(parcels: pa.RecordBatch) -> pa.RecordBatch:
    data, lengths, counts = (
        flatten(parcels[name])[0] for name in ("strings", "lengths", "counts")
    )
    return _build_count_batch(
        unflatten(data, lengths_to_offsets(lengths.view(np.int64))),
        counts.view(np.int64),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string by its byte bigrams. The result is deterministic across processes."""
    data, offsets = flatten(strings)
    padded = np.insert(data, offsets, 0).astype(np.uint16)
    hash_lookup = xxhash64(np.arange(2**16)).astype(np.uint32)
    bigram_hashes = hash_lookup[padded[:-1] << 8 | padded[1:]]
    return xxhash64(
        np.add.reduceat(
            bigram_hashes, offsets[:-1] + np.arange(len(strings)), dtype=np.uint32
        )
    )
