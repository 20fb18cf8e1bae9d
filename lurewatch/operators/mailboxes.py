"""Split mailbox archives into indexed messages: (mbox_id, path, msg_index, piece).

An unreadable archive produces one row with a null `msg_index` and a null `piece`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    decode,
    encode,
    expr,
    isnotnull,
    length,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from lurewatch.functions.text import SPACE_CLASS, decode_utf8
from lurewatch.operators.frames import Step, with_columns_once, rebalance
from lurewatch.operators.joins import lookup
from lurewatch.operators.messages import parse_messages
from lurewatch.sources.scratch import materialize

# Every line with this prefix starts a new message, even inside a body.
ENVELOPE_START = "From "

# Archives are split before UTF-8 decoding so that decoding runs in parallel. The split uses a
# single-byte charset and must allow for invalid bytes in an envelope line, which decoding drops.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"
_UTF8_CHARACTER = (
    r"(?:[\xc2-\xdf]|\xe0[\xa0-\xbf]|\xed[\x80-\x9f]|[\xe1-\xec\xee\xef][\x80-\xbf]"
    r"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf])[\x80-\xbf]"
)
_INVALID_BYTES = rf"(?:(?=[\x80-\xff])(?!{_UTF8_CHARACTER})[\x80-\xff])*+"
_AT_ENVELOPE = f"(?={''.join(_INVALID_BYTES + char for char in ENVELOPE_START)})"


def split_archives(archives: DataFrame, strict_separator: bool = False) -> DataFrame:
    """Split archives that are fully loaded into a `content` column.

    With `strict_separator`, an envelope line starts a message only after an empty line.
    """
    pieces = _split_raw_pieces(col("content"), strict_separator)
    exploded = (
        archives.withColumn("unreadable", col("content").isNull())
        .select("*", posexplode_outer(pieces).alias("msg_index", "piece"))
        .filter(col("unreadable") | col("piece").isNotNull())
        .select("mbox_id", "path", "msg_index", "piece")
    )
    return with_columns_once(
        rebalance(exploded, "mbox_id", "msg_index"), piece=_decode_piece(col("piece"))
    )


def split_segments(
    segments: DataFrame, archives: DataFrame, transform: Step
) -> DataFrame:
    """Split archives read in segments, applying `transform` to each piece before any shuffle.

    `transform` must return one row per input row and pass `mbox_id` and `msg_index` through without
    using them. Only its output is materialized, then indexed using per-block piece counts.
    An archive whose segments total less than its listed `length` is treated as entirely unreadable.
    """
    results = materialize(transform(_index_pieces(segments)), "mailbox-results")
    results = results.withColumn("block", col("msg_index.block"))
    archive_window = Window.partitionBy("mbox_id")
    preceding_count = F.sum("pieces").over(archive_window.orderBy("block")) - col(
        "pieces"
    )
    block_offsets = materialize(
        results.select("mbox_id", "msg_index.*")
        .groupBy("mbox_id", "block")
        .agg(
            count("serial").alias("pieces"),
            F.min("serial").alias("first_serial"),
            F.sum("bytes").alias("bytes"),
        )
        .withColumn("shift", preceding_count - col("first_serial"))
        .withColumn("bytes_read", F.sum("bytes").over(archive_window))
        .join(archives, "mbox_id")
        .filter("bytes_read >= length")
        .select("mbox_id", "block", "shift"),
        "mailbox-blocks",
    )
    indexed = (
        lookup(
            results.filter("msg_index.serial IS NOT NULL"),
            block_offsets,
            ["mbox_id", "block"],
        )
        .withColumn("msg_index", expr("int(msg_index.serial + shift)"))
        .drop("block", "shift")
    )
    unreadable = archives.join(block_offsets, "mbox_id", "left_anti").selectExpr(
        "mbox_id", "path", "int(NULL) AS msg_index", "string(NULL) AS piece"
    )
    return transform(unreadable).unionByName(indexed)


def split_blocks_losslessly(
    blocks: DataFrame, of_uneven_size: bool = False
) -> DataFrame:
    """Losslessly split the `content` of each `block` into pieces numbered by `index`.

    Each row has the decoded `piece` and its raw bytes in `owned`, including the line feed that
    separates it from the next piece. A blank or empty leading piece is kept and flagged `is_blank`.
    """
    raw_pieces = split(
        decode("content", _BYTE_PRESERVING_CHARSET), rf"(?<=\n){_AT_ENVELOPE}"
    )
    exploded = blocks.select(
        "*", posexplode_outer(raw_pieces).alias("index", "raw")
    ).select(
        "mbox_id",
        "path",
        "block",
        "index",
        encode("raw", _BYTE_PRESERVING_CHARSET).alias("owned"),
    )
    if of_uneven_size:
        exploded = rebalance(exploded, "mbox_id", "index")
    decoded = with_columns_once(exploded, piece=decode_utf8(col("owned")))
    return decoded.withColumn("is_blank", ~col("piece").rlike(f"[^{SPACE_CLASS}]"))


def parse_pieces(pieces: DataFrame) -> DataFrame:
    """Parse each piece as a single-message file."""
    return parse_messages(
        pieces.withColumn("content", col("piece").cast("binary")).drop("piece")
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Return each piece's envelope line, length and checksum, to audit a split without its text."""
    return pieces.select(
        "mbox_id",
        "msg_index",
        _envelope(),
        length("piece").cast("bigint").alias("n_chars"),
        md5("piece").alias("piece_md5"),
    )


def find_false_separators(pieces: DataFrame) -> DataFrame:
    """Return pieces whose 'From ' line has no timestamp and is therefore probably body text."""
    envelopes = pieces.select("mbox_id", "msg_index", "path", _envelope())
    return envelopes.filter(~col("envelope").rlike(r"^From +\S+ .*\d:\d\d"))


def _envelope() -> Column:
    first_line = regexp_replace(substring_index("piece", "\n", 1), r"\r\z", "")
    return when(col("piece").startswith(ENVELOPE_START), first_line).alias("envelope")


def _split_raw_pieces(content: Column, strict_separator: bool = False) -> Column:
    after_empty_line = r"(?<=\n\n|\n\r\n)" if strict_separator else ""
    return F.filter(
        split(
            decode(content, _BYTE_PRESERVING_CHARSET),
            rf"\n{_AT_ENVELOPE}{after_empty_line}",
        ),
        lambda raw: raw.startswith(ENVELOPE_START)
        | _decode_piece(raw).rlike(f"[^{SPACE_CLASS}]"),
    )


def _decode_piece(raw_piece: Column) -> Column:
    return decode_utf8(encode(raw_piece, _BYTE_PRESERVING_CHARSET))


def _index_pieces(segments: DataFrame) -> DataFrame:
    """Split segments into pieces with a `msg_index` struct of block, serial number and bytes read.

    The reader strips the delimiter (a line feed and 'From ') before every segment except a file's
    first. Only that segment can be blank, so serial numbers are contiguous within a block.
    """
    stripped_prefix = when(col("opens_file"), b"").otherwise(ENVELOPE_START.encode())
    pieces = segments.select(
        "mbox_id",
        "path",
        "block",
        (octet_length("content") + 1 + len(ENVELOPE_START)).alias("bytes"),
        posexplode_outer(_split_raw_pieces(concat(stripped_prefix, "content"))).alias(
            "index", "piece"
        ),
    )
    index_struct = struct(
        "block",
        when(isnotnull("piece"), monotonically_increasing_id()).alias("serial"),
        when(zeroifnull("index") == 0, col("bytes")).alias("bytes"),
    )
    indexed = pieces.select("mbox_id", "path", index_struct.alias("msg_index"), "piece")
    return with_columns_once(indexed, piece=_decode_piece(col("piece")))
