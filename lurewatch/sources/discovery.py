"""List and read files on the executors, without collecting all paths on a single node.

Spark's built-in readers keep every path on the driver, which does not scale to a landing directory
with millions of small messages. Here the listing is a DataFrame: directories are repartitioned
level by level and listed in parallel. Tasks use Arrow file systems, which take credentials from
the executor environment.
"""

import os
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import batched
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lurewatch.sources import storage

# Supported Hadoop URI schemes, mapped to their Arrow equivalents.
ARROW_SCHEMES = dict(
    file="file", hdfs="hdfs", s3="s3", s3a="s3", gs="gs", abfss="abfss"
)

# Number of directory levels followed by a repartition. Deeper levels are traversed within a task.
FAN_OUT_LEVELS = 2

# A task emits a batch once it has listed this many files or read this many bytes.
BATCH_FILES = 1000
BATCH_BYTES = 2**20

BYTES_PER_TASK = 128 * 2**20

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_millis": pa.int64(),
        "length": pa.int64(),
    }
)

# Characters that Hadoop escapes in a path URI.
_URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\xa0]')

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def is_reachable(spark: SparkSession, path: str) -> bool:
    """Return whether executors can open the path's file system through Arrow."""
    return urlsplit(storage.path_to_uri(spark, path)).scheme in ARROW_SCHEMES


def resolve_executor_uri(spark: SparkSession, path: str) -> str:
    """Return the URI executors use for a path. Raises ValueError if its scheme is unsupported."""
    if not is_reachable(spark, path):
        raise ValueError(
            f"{path} must lie in one of these stores: {', '.join(ARROW_SCHEMES)}"
        )
    return storage.path_to_uri(spark, path)


def list_files(requests_df: DataFrame, source: str, extension: str) -> DataFrame:
    """List `path`, `modified_at` and `length` of the files under a source, once per request row.

    `requests_df` may be a streaming DataFrame. Names starting with a dot or an underscore are
    skipped. If the source is a single file, it is listed regardless of its extension.
    """
    spark = requests_df.sparkSession
    storage.require_path(spark, source)
    entries_df = requests_df.select(
        lit(resolve_executor_uri(spark, source)), lit(True), lit(0), lit(0)
    )
    entries_df = entries_df.toDF(*_ENTRY_SCHEMA.names).to(
        from_arrow_schema(_ENTRY_SCHEMA)
    )
    for level in range(FAN_OUT_LEVELS + 1):
        expand = partial(
            _expand_folders,
            suffix=f".{extension}",
            to_the_bottom=level == FAN_OUT_LEVELS,
        )
        if level:
            entries_df = entries_df.repartition(
                spark.sparkContext.defaultParallelism, "path"
            )
        entries_df = entries_df.mapInArrow(expand, from_arrow_schema(_ENTRY_SCHEMA))
    modified_at = timestamp_millis("modified_millis").alias("modified_at")
    return entries_df.select("path", modified_at, "length")


def with_content(listing_df: DataFrame, max_bytes: int) -> DataFrame:
    """Add each file's `content`, or null if it is too large, unreadable or modified since listing."""

    def read_file(row: dict) -> bytes | None:
        if row["length"] > max_bytes:
            return None
        filesystem, path = locate(row["path"])
        with filesystem.open_input_file(path) as file:
            content = file.read()
        _verify_checksums(filesystem, path, 0, content)
        return (
            content
            if _mtime_millis(filesystem.get_file_info(path)) == row["_millis"]
            else None
        )

    with_mtime_df = listing_df.withColumn("_millis", unix_millis("modified_at"))
    return _with_binary_content(with_mtime_df, read_file).drop("_millis")


def with_blocks(
    listing_df: DataFrame, block_bytes: int, line_prefix: bytes
) -> DataFrame:
    """Read listed files of any size as rows with a `block` number and its `content`.

    Files are split only before lines starting with `line_prefix`, so a block may be empty.
    Concatenating the blocks reproduces the file exactly. Unreadable blocks have null content.
    """

    def read_block(row: dict) -> bytes:
        filesystem, path = locate(row["path"])
        split_start, split_end = (
            min(n * block_bytes, row["length"])
            for n in (row["block"], row["block"] + 1)
        )
        with filesystem.open_input_file(path) as file:
            start = (
                _find_next_line(file, line_prefix, split_start, split_end)
                if split_start
                else 0
            )
            end = (
                _find_next_line(file, line_prefix, split_end, row["length"])
                if start < split_end
                else start
            )
            content = file.read_at(end - split_start, split_start)
        _verify_checksums(
            filesystem, path, split_start, content[: split_end - split_start]
        )
        return content[start - split_start :]

    last_block = greatest(expr(f"(length - 1) DIV {block_bytes}"), lit(0))
    blocks_df = listing_df.withColumn("block", explode(sequence(lit(0), last_block)))
    return _with_binary_content(
        blocks_df.repartition(estimate_read_tasks(listing_df), "path", "block"),
        read_block,
    )


def estimate_read_tasks(listing_df: DataFrame) -> int:
    """Estimate the number of tasks needed to read the files in a materialized listing."""
    n_files, n_bytes = listing_df.agg(count("*"), zeroifnull(F.sum("length"))).first()
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n_files, parallelism), n_bytes // BYTES_PER_TASK)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `resolve_executor_uri`."""
    parts = urlsplit(uri)
    base_uri = f"{ARROW_SCHEMES[parts.scheme]}://{parts.netloc}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + unquote(parts.path)


def _expand_folders(
    batches: Iterable[pa.RecordBatch], suffix: str, to_the_bottom: bool
) -> Iterator[pa.RecordBatch]:
    """Pass files through and expand directories into their entries, recursively if `to_the_bottom`."""
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(_ENTRY_SCHEMA)
        pending = batch["path"].filter(is_folder).to_pylist()
        while pending:
            for entries in batched(_list_entries(pending.pop(), suffix), BATCH_FILES):
                if to_the_bottom:
                    pending += [
                        entry["path"] for entry in entries if entry["is_folder"]
                    ]
                    entries = [entry for entry in entries if not entry["is_folder"]]
                yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _list_entries(uri: str, suffix: str) -> Iterator[dict]:
    def build_entry(path: str, info: fs.FileInfo) -> dict:
        values = (
            path,
            info.type == fs.FileType.Directory,
            _mtime_millis(info),
            info.size or 0,
        )
        return dict(zip(_ENTRY_SCHEMA.names, values, strict=True))

    filesystem, path = locate(uri)
    if (path_info := filesystem.get_file_info(path)).is_file:
        yield build_entry(uri, path_info)
        return
    for info in _list_children(filesystem, path):
        name = info.base_name
        matches_filter = info.type == fs.FileType.Directory or name.lower().endswith(
            suffix
        )
        if matches_filter and not name.startswith((".", "_")):
            yield build_entry(
                f"{uri}/{_URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), name)}",
                info,
            )


def _list_children(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries. Arrow lists eagerly, but local directories are scanned lazily."""
    if filesystem.type_name != "local":
        yield from filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        return
    with suppress(FileNotFoundError), os.scandir(folder) as children:
        infos = (filesystem.get_file_info(child.path) for child in children)
        yield from (info for info in infos if info.type != fs.FileType.NotFound)


def _mtime_millis(info: fs.FileInfo) -> int:
    return (info.mtime_ns or 0) // 10**6


def _with_binary_content(
    df: DataFrame, read_content: Callable[[dict], bytes | None]
) -> DataFrame:
    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, n_bytes = [], 0
            chunks = (
                batch.slice(offset, BATCH_FILES)
                for offset in range(0, len(batch), BATCH_FILES)
            )
            for end, row in enumerate(
                (row for chunk in chunks for row in chunk.to_pylist()), start=1
            ):
                try:
                    buffer.append(read_content(row))
                except OSError:
                    buffer.append(None)
                n_bytes += len(buffer[-1] or b"")
                if n_bytes >= BATCH_BYTES or end == len(batch):
                    contents = pa.array(buffer, pa.binary())
                    yield batch[end - len(buffer) : end].append_column(
                        "content", contents
                    )
                    buffer, n_bytes = [], 0

    return df.mapInArrow(
        read_partition, df.withColumn("content", lit(None).cast("binary")).schema
    )


def _find_next_line(
    file: pa.NativeFile, line_prefix: bytes, start: int, limit: int
) -> int:
    """Return the offset of the first line with `line_prefix` from `start` on, capped at `limit`."""
    for offset in range(start, limit, 2**16):
        match_index = file.read_at(2**16 + len(line_prefix), offset - 1).find(
            b"\n" + line_prefix
        )
        if match_index >= 0:
            return min(offset + match_index, limit)
    return limit


def _verify_checksums(
    filesystem: fs.FileSystem, path: str, offset: int, content: bytes
) -> None:
    """Raise OSError if a byte range of a local file does not match its Hadoop `.crc` sidecar, if any.

    The sidecar contains a magic number, the bytes per checksum, and then one CRC-32 per chunk.
    """
    folder, _, name = path.rpartition("/")
    if (
        filesystem.type_name != "local"
        or not filesystem.get_file_info(f"{folder}/.{name}.crc").is_file
    ):
        return
    with filesystem.open_input_file(f"{folder}/.{name}.crc") as crc_file:
        chunk_size = int.from_bytes(crc_file.read_at(4, 4)) or 1
        file_size = filesystem.get_file_info(path).size
        for start in range(-offset % chunk_size, len(content), chunk_size):
            chunk, crc_offset = content[start : start + chunk_size], min(
                8 + (offset + start) // chunk_size * 4, crc_file.size()
            )
            is_complete = len(chunk) == min(chunk_size, file_size - offset - start)
            if is_complete and zlib.crc32(chunk).to_bytes(4) != crc_file.read_at(
                4, crc_offset
            ):
                raise OSError(f"{path} fails its checksum")


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
