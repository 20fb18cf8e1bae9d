"""Write a corpus as raw token ids with a perfect-hash index, and fetch documents by key.

See `token_files` for the file format. Executors read and write the files directly through
PyArrow file systems, so the store must be on storage that every executor can access.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from lurewatch.llm.arrays import split_batches_by_size, lengths_to_offsets, unflatten
from lurewatch.llm.documents import select_id_and_text
from lurewatch.llm.token_files import (
    ADDRESS_FIELDS,
    KEY_TYPE,
    TokenStore,
    published,
    shard_path,
    write_index,
)
from lurewatch.llm.tokenizer import ID_TYPE, Encoder, TokenizerFile, encoder_for
from lurewatch.llm.workers import qualify_path, row_builder, ship_package
from lurewatch.operators.ordering import with_running_aggregates
from lurewatch.sources import storage
from lurewatch.sources.scratch import materialize

KEYS_PER_BUCKET = 2**18

# Documents that start in the same chunk of this many tokens in a shard are fetched in one read.
TOKENS_PER_READ = 2**20

# Shard id = partition id * _SHARDS_PER_TASK + shard index within the task.
_SHARDS_PER_TASK = 10**6
_TASKS_PER_BLOCK = 1000


def write_store(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_tokens: int = 2**28,
) -> TokenStore:
    """Encode documents into a new directory in `doc_id` order, appending `end_id` to each.

    Texts are range-partitioned by `doc_id` in a single shuffle, then streamed into shards of
    about `shard_tokens` tokens. Token ids are stored in two bytes if the vocabulary fits.

    Null texts are treated as empty. Keys are unique: rows with a null `doc_id` are dropped, and
    the rest are deduplicated by `doc_id`, keeping the text that sorts first. An empty DataFrame
    produces an empty store.
    """
    spark = docs.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(f"A token store needs a new folder, but {path} exists")
    ship_package(spark)
    root = qualify_path(spark, path)
    id_type = (
        "<u2"
        if max(encoder_for(tokenizer).backend.largest_id, end_id) < 2**16
        else "<u4"
    )
    schema = "doc_id long, shard long, offset long, n_tokens long"
    build_batch = row_builder(schema)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _encode_shard_runs(batches, encoder_for(tokenizer), end_id, shard_tokens)
        first_shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        for shard, (_, shard_runs) in enumerate(
            groupby(runs, itemgetter(0)), first_shard
        ):
            tokens_written = 0
            with (
                published(shard_path(root, shard, "ids")) as id_file,
                published(shard_path(root, shard, "keys")) as key_file,
            ):
                for _, keys, ids, lengths in shard_runs:
                    id_file.write(ids.astype(id_type))
                    key_file.write(keys.astype(KEY_TYPE))
                    offsets = tokens_written + lengths_to_offsets(lengths)[:-1]
                    tokens_written += len(ids)
                    yield build_batch(
                        [keys, np.full(len(keys), shard), offsets, lengths]
                    )

    partitioned = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
    )
    entries = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shards, schema
    )
    entries = materialize(entries, "token-entries")
    catalog = _write_catalog(entries, path)
    totals = catalog.agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in ("n_documents", "n_tokens"))
    )
    manifest = {"id_type": id_type, **totals.first().asDict()}
    manifest["n_buckets"] = max(
        spark.sparkContext.defaultParallelism,
        -(-manifest["n_documents"] // KEYS_PER_BUCKET),
    )
    _write_indexes(entries, catalog, root, manifest["n_buckets"])
    with published(f"{root}/manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore.open(root)


def read_doc_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the `doc_id` of every document from a store's shards."""
    ship_package(spark)
    store = TokenStore.open(qualify_path(spark, path))
    to_batch = row_builder("doc_id long")

    def read_shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                to_batch([store.read_keys(shard)])
                for shard in batch["shard"].to_pylist()
            )

    shards = spark.read.schema("shard long").parquet(f"{path}/catalog")
    return shards.repartition(store.n_buckets).mapInArrow(
        read_shard_keys, "doc_id long"
    )


def fetch_documents(keys: DataFrame, path: str) -> DataFrame:
    """Look up each distinct `doc_id` in a store and return `doc_id`, `start`, `n_tokens`, `ids`.

    `start` is the document's global token offset, and `ids` holds little-endian 32-bit
    integers. Null and missing keys are dropped. Only keys and addresses are shuffled.
    """
    ship_package(keys.sparkSession)
    store = TokenStore.open(qualify_path(keys.sparkSession, path))
    address_schema = ", ".join(f"{name} long" for name in ("doc_id", *ADDRESS_FIELDS))
    document_schema = "doc_id long, start long, n_tokens long, ids binary"
    build_addresses, build_documents = map(
        row_builder, (address_schema, document_schema)
    )

    def lookup_addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, slots = store.locate(
                batch["bucket"][0].as_py(), batch["doc_id"].to_numpy()
            )
            yield build_addresses(
                [doc_ids, *(slots[name].copy() for name in ADDRESS_FIELDS)]
            )

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, lengths = batch["offset"].to_numpy(), batch["n_tokens"].to_numpy()
            start, end = offsets.min(), (offsets + lengths).max()
            chunk = store.read_ids(batch["shard"][0].as_py(), start, end - start)
            doc_tokens = [
                chunk[i : i + n] for i, n in zip(offsets - start, lengths, strict=True)
            ]
            ids = unflatten(
                np.concatenate(doc_tokens, dtype=ID_TYPE), lengths_to_offsets(lengths)
            )
            yield build_documents([batch["doc_id"], batch["start"], lengths, ids])

    return (
        keys.select(col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .withColumn("bucket", _bucket(store.n_buckets))
        .groupBy("bucket")
        .applyInArrow(lookup_addresses, address_schema)
        .withColumn("stretch", expr(f"offset DIV {TOKENS_PER_READ}"))
        .groupBy("shard", "stretch")
        .applyInArrow(read_documents, document_schema)
    )


def _encode_shard_runs(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Deduplicate and encode sorted rows into runs of (shard label, keys, token ids, lengths)."""
    last_key, total_tokens = None, 0
    for batch in split_batches_by_size(batches):
        keys = batch["doc_id"].to_numpy()
        is_new_key = np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        last_key, keys = keys[-1], keys[is_new_key]
        ids, offsets = encoder.encode(batch["text"].filter(is_new_key), end_id)
        shard_labels = (total_tokens + offsets[:-1]) // shard_tokens
        for shard_label in np.unique(shard_labels):
            start, end = np.searchsorted(shard_labels, [shard_label, shard_label + 1])
            bounds = offsets[start : end + 1]
            yield shard_label, keys[start:end], ids[bounds[0] : bounds[-1]], np.diff(
                bounds
            )
        total_tokens += len(ids)


def _write_catalog(entries: DataFrame, path: str) -> DataFrame:
    shards = entries.groupBy("shard").agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    block = expr(f"shard DIV {_SHARDS_PER_TASK * _TASKS_PER_BLOCK}")
    catalog = with_running_aggregates(
        shards, [], ["shard"], {"start": "n_tokens"}, block=block
    )
    catalog.write.parquet(f"{path}/catalog")
    return entries.sparkSession.read.schema(catalog.schema).parquet(f"{path}/catalog")


def _write_indexes(
    entries: DataFrame, catalog: DataFrame, root: str, n_buckets: int
) -> None:
    """Write one index file per bucket, including empty buckets."""

    def write_bucket(bucket: pa.Table, addresses: pa.Table) -> pa.Table:
        write_index(root, bucket["id"][0].as_py(), addresses)
        return bucket

    addresses = entries.join(catalog.select("shard", "start"), "shard").withColumns(
        {"start": col("start") + col("offset"), "bucket": _bucket(n_buckets)}
    )
    buckets = entries.sparkSession.range(n_buckets).groupBy("id")
    written = buckets.cogroup(addresses.groupBy("bucket")).applyInArrow(
        write_bucket, "id long"
    )
    written.write.format("noop").mode("append").save()


def _bucket(n_buckets: int) -> Column:
    """Return the unsigned hash of `doc_id` modulo `n_buckets`."""
    key_hash = xxhash64("doc_id")
    sign_correction = when(key_hash < 0, 2**64 % n_buckets).otherwise(0)
    return (pmod(key_hash, lit(n_buckets)) + sign_correction) % n_buckets
