"""Read raw input files on the executors that parse them.

A source is a Parquet table, a single file, or a directory that is searched recursively. Message
files can number in the millions, so the executors list and read them. Mailboxes and CSV files are
few and large, and use Spark's built-in readers. Those silently skip empty files, as well as
unreadable ones when configured to ignore errors. Their output is therefore reconciled with the
listing, so that every file is accounted for.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, regexp_replace, when, xxhash64

from lurewatch.operators.frames import single_row, repartition_if_small
from lurewatch.schemas import UNREADABLE
from lurewatch.sources import catalog, discovery, storage
from lurewatch.sources.scratch import materialize
from lurewatch.sources.tables import is_table

# A mailbox is read in segments that end where the next envelope line begins.
MBOX_SEPARATOR = "\nFrom "
MBOX_BLOCK_BYTES = 16 * 2**20

# Set to 'driver' to read messages with Spark's built-in reader too, using its Hadoop credentials.
LISTING_SETTING = "spark.lurewatch.messageListing"

# The JVM cannot hold a larger message in one value. Mailboxes and CSV files have no limit.
MAX_MESSAGE_BYTES = 2**31 - 2**20
TOO_LARGE = "too_large"

_SKIP_UNREADABLE_OPTIONS = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}


class Messages(NamedTuple):
    """Single-message `files` as `eml_files` rows, and their `ids`, available without reading content.

    `skipped` takes a results DataFrame and returns `mail_id`, `path` and `reason` for the files
    missing from it.
    """

    files: DataFrame
    ids: DataFrame
    skipped: Callable[[DataFrame], DataFrame] | None = None


def open_eml(spark: SparkSession, source: str) -> Messages:
    """Load messages from a table, file or directory. A file's ID is a hash of its path and mtime."""
    if is_table(spark, source):
        table_df = catalog.read_checked(spark, source, "eml_files")
        return Messages(repartition_if_small(table_df), table_df.select("mail_id"))
    if spark.conf.get(LISTING_SETTING, "") != "driver" and discovery.is_reachable(
        spark, source
    ):
        listing_df = materialize(list_eml(single_row(spark), source), "listing")
        repartitioned_df = listing_df.filter(~is_too_large()).repartition(
            discovery.estimate_read_tasks(listing_df), "path"
        )
        messages_df = read_listed_eml(repartitioned_df).drop("length")
    else:
        files_df = _read_binary_files(spark, source, "eml")
        listing_df = _list_indexed_files(files_df).withColumn("mail_id", _mail_id())
        messages_df = repartition_if_small(_build_message_rows(files_df, listing_df))
    return Messages(
        messages_df,
        listing_df.select("mail_id"),
        partial(_find_skipped_files, listing_df),
    )


def list_eml(requests_df: DataFrame, source: str) -> DataFrame:
    """List `mail_id`, `path`, `modified_at` and `length` of each message file, per request row."""
    return discovery.list_files(requests_df, source, "eml").select(_mail_id(), "*")


def read_listed_eml(listed: DataFrame) -> DataFrame:
    """Add `content` to the output of `list_eml`. Unreadable files have null content."""
    return discovery.with_content(listed, MAX_MESSAGE_BYTES)


def is_too_large() -> Column:
    """Return a predicate for files whose `length` exceeds the maximum message size."""
    return col("length") > MAX_MESSAGE_BYTES


def list_mailboxes(spark: SparkSession, source: str) -> DataFrame:
    """List `mbox_id`, `path` and `length` of each non-empty mailbox file."""
    return _read_binary_files(spark, source, "mbox").select(
        _mbox_id(), _uri(), "length"
    )


def read_mbox_blocks(spark: SparkSession, source: str) -> DataFrame:
    """Read mailboxes byte for byte as rows (mbox_id, path, block, content), split at `From ` lines."""
    listing_df = materialize(
        discovery.list_files(single_row(spark), source, "mbox"), "listing"
    )
    blocks_df = discovery.with_blocks(
        listing_df, MBOX_BLOCK_BYTES, MBOX_SEPARATOR[1:].encode()
    )
    blocks_df = blocks_df.filter("block = 0 OR content IS DISTINCT FROM X''")
    return blocks_df.select(
        xxhash64("path").alias("mbox_id"), "path", "block", "content"
    )


def read_mbox_segments(spark: SparkSession, source: str) -> DataFrame:
    """Read mailboxes as rows (mbox_id, path, block, opens_file, content), using many tasks per file.

    Each task emits a block's rows in order. Unreadable data is skipped.
    """

    @arrow_udf("boolean")
    def differs_from_previous_row(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for ids in map(np.asarray, batches):
            yield pa.array(np.append(ids[0] != previous_id, ids[1:] != ids[:-1]))
            previous_id = ids[-1]

    segments_df = _read_segments(spark, source, "mbox", MBOX_SEPARATOR, _mbox_id())
    is_first_in_block = differs_from_previous_row.asNondeterministic()(
        xxhash64("mbox_id", "block")
    )
    return segments_df.withColumn("opens_file", is_first_in_block & (col("block") == 0))


def list_csv(spark: SparkSession, source: str) -> DataFrame:
    """List `path` and `length` of each CSV file."""
    return _list_indexed_files(_read_binary_files(spark, source, "csv")).select(
        "path", "length"
    )


def read_csv_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV files of any size as rows (path, block, next_block, content), one per line.

    Each task emits a block's rows in order. `next_block` is null in a file's last block.
    Unreadable data is skipped.
    """
    block_end = col("_metadata.file_block_start") + col("_metadata.file_block_length")
    next_block = when(block_end < col("_metadata.file_size"), block_end).alias(
        "next_block"
    )
    return _read_segments(spark, source, "csv", "\n", next_block)


def _read_binary_files(spark: SparkSession, source: str, extension: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        **_file_filter_options(spark, source, extension)
    )
    return reader.load(storage.literal_glob(source), **_SKIP_UNREADABLE_OPTIONS)


def _list_indexed_files(files_df: DataFrame) -> DataFrame:
    """List all files in Spark's file index. Files the reader skips get length 0 and a null mtime.

    The paths are converted to a DataFrame inside the JVM, without passing through Python.
    """
    spark = files_df.sparkSession
    jvm = files_df.sparkSession._jvm
    paths = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            files_df._jdf.inputFiles()
        ),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    metadata_df = files_df.select(_uri(), _modified_at(), "length")
    indexed_df = DataFrame(paths.toDF(), spark).toDF("path")
    return indexed_df.join(metadata_df, "path", "left").fillna({"length": 0})


def _find_skipped_files(listed: DataFrame, results: DataFrame) -> DataFrame:
    reason = when(is_too_large(), TOO_LARGE).otherwise(UNREADABLE)
    skipped_df = listed.join(results.select("path"), "path", "left_anti")
    return skipped_df.select("mail_id", "path", reason.alias("reason"))


def _build_message_rows(files_df: DataFrame, listed: DataFrame) -> DataFrame:
    within_limit_df = files_df.filter(~is_too_large())
    empty_files_df = listed.filter("length = 0").select("path", "modified_at", lit(b""))
    return (
        within_limit_df.select(_uri(), _modified_at(), "content")
        .union(empty_files_df)
        .select(_mail_id(), "*")
    )


def _read_segments(
    spark: SparkSession,
    source: str,
    extension: str,
    separator: str,
    extra_column: Column,
) -> DataFrame:
    reader = spark.read.options(
        **_file_filter_options(spark, source, extension), **_SKIP_UNREADABLE_OPTIONS
    )
    return reader.text(storage.literal_glob(source), lineSep=separator).select(
        _uri(),
        col("_metadata.file_block_start").alias("block"),
        extra_column,
        col("value").cast("binary").alias("content"),
    )


def _file_filter_options(
    spark: SparkSession, source: str, extension: str
) -> dict[str, str]:
    """Return reader options for a recursive lookup by extension. A single file is not filtered."""
    if storage.is_file(spark, source):
        return {}
    extension_glob = "".join(f"[{letter}{letter.upper()}]" for letter in extension)
    return {"recursiveFileLookup": "true", "pathGlobFilter": f"*.{extension_glob}"}


def _mail_id() -> Column:
    return xxhash64("path", "modified_at").alias("mail_id")


def _uri() -> Column:
    """Return the file URI as `path`, normalized to match `DataFrame.inputFiles`."""
    return regexp_replace("_metadata.file_path", "^([^:/]+):/(?!/)", "$1:///").alias(
        "path"
    )


def _mbox_id() -> Column:
    return xxhash64(_uri()).alias("mbox_id")


def _modified_at() -> Column:
    return col("modificationTime").alias("modified_at")
