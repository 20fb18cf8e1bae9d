"""Predefined queries over the `documents` and `benchmark` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lower,
    lpad,
    size,
    sort_array,
)

from lurewatch.llm.decontamination import build_contamination_report
from lurewatch.llm.documents import load
from lurewatch.llm.language_id import fit_language_filters, identify_languages
from lurewatch.llm.licenses import scan_licenses
from lurewatch.llm.line_templates import strip_templates
from lurewatch.llm.masked_lm import fit_and_score
from lurewatch.llm.packing import split_into_pieces, assign_pieces_to_sequences
from lurewatch.llm.simhash import find_near_duplicate_groups
from lurewatch.llm.token_counts import count_tokens
from lurewatch.llm.token_store import fetch_documents, read_doc_ids, write_store
from lurewatch.llm.tokenizer import TokenizerFile
from lurewatch.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    return build_contamination_report(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model fit on the full corpus."""
    return fit_and_score(load(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2048 tokens."""
    return count_tokens(load(spark, data_dir), TokenizerFile.read(WORD_TOKENIZER))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    docs = load(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's boilerplate lines, whose templates recur across the corpus."""
    return strip_templates(load(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(
        load(spark, data_dir), TokenizerFile.read(BYTE_TOKENIZER), EOS_TOKEN_ID
    )
    return assign_pieces_to_sequences(_replace_ids_with_checksum(pieces))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, read every document back through the index, and checksum its token ids."""
    path = scratch_path(spark, "token-store")
    write_store(
        load(spark, data_dir), path, TokenizerFile.read(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    return _replace_ids_with_checksum(fetch_documents(read_doc_ids(spark, path), path))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's explicit license mentions and positions, plus labels from notices."""
    base_labels = sort_array(array_distinct("mentions.label"))
    return scan_licenses(load(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
