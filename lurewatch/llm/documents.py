"""Read corpora and join per-document results back to the source rows."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from lurewatch.operators.bloom import split_by_membership
from lurewatch.operators.frames import union_all
from lurewatch.operators.joins import fits_broadcast
from lurewatch.sources.catalog import table_path

DOCUMENT_KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the `documents`, `benchmark` or `conversations` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the composite key `document` and `text`.

    The key combines the ID with a hash of the text. It is never null, and it distinguishes rows
    that have duplicate or null IDs but different text.
    """
    return docs.select(_build_document_key(), col("text").cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    # Fast path: on pure ASCII, `lower` is equivalent and many times faster.
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join materialized results, at most one per `document` key, back to the source rows.

    Input columns are nested in the `row` struct to avoid name collisions. Results are broadcast
    if they fit within the broadcast threshold. Otherwise a Bloom filter of their keys selects the
    candidate rows, and only those rows are shuffled.
    """
    keyed_docs = docs.select(struct("*").alias("row"), _build_document_key())
    if fits_broadcast(results):
        return keyed_docs.join(broadcast(results), "document", how)
    candidates, unmatched = split_by_membership(keyed_docs, results, "document")
    joined = candidates.join(results.hint("shuffle_hash"), "document", how)
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined


def _build_document_key() -> Column:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("document")
