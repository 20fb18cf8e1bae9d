"""A Bloom filter built from DataFrame operations, used to prefilter wide rows before a shuffle.

The filter is a broadcast table of at most `FILTER_ROWS` rows, each holding an array of 64-bit words
sized for the member count. The false positive rate is at most about 1 in 60 until the 512 MB size
cap is reached at 268 million members. Beyond that the rate rises, to about 1 in 7 at a billion
members, but there are never false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    shiftright,
    when,
    xxhash64,
)

from lurewatch.operators.frames import input_bytes

FILTER_ROWS = 2**20
MEMBERS_PER_WORD = 4
MAX_WORDS_PER_ROW = 64


def bloom_filter_rows(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in `members`, plus some false positives, without shuffling `df`.

    The key must have the same type in both DataFrames.
    """
    return df.join(*_build_filter(members, key), "left_semi")


def split_by_membership(
    df: DataFrame, members: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that `bloom_filter_rows` keeps and the definite non-members."""
    bloom_df, condition = _build_filter(members, key)
    return df.join(bloom_df, condition, "left_semi"), df.join(
        bloom_df, condition, "left_anti"
    )


def _build_filter(members: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter table and the join condition that tests membership."""
    width = _words_per_row(members)
    row_idx, word_idx, mask = _probe(members[key], width)
    words = array(
        *(bit_or(when(word_idx == i, mask).otherwise(0)) for i in range(width))
    )
    bloom_df = members.groupBy(row_idx.alias("_row")).agg(words.alias("_words"))
    row_idx, word_idx, mask = _probe(col(key), width)
    has_bits = get("_words", word_idx).bitwiseAND(mask) == mask
    return broadcast(bloom_df), (row_idx == col("_row")) & has_bits


def _words_per_row(members: DataFrame) -> int:
    """Return the words needed per row, skipping the count if the input size shows one is enough."""
    capacity = FILTER_ROWS * MEMBERS_PER_WORD
    size_bytes = input_bytes(members)
    if size_bytes is not None and size_bytes <= capacity * 8:
        return 1
    return min(members.count() // capacity + 1, MAX_WORDS_PER_ROW)


def _probe(key: Column, width: int) -> tuple[Column, Column, Column]:
    """Hash a key to its row index, word index and two-bit mask."""
    key_hash = xxhash64(key)
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
        )
        for position in (shiftright(key_hash, 52), shiftright(key_hash, 58))
    )
    word_idx = (shiftright(key_hash, 32).bitwiseAND(2**20 - 1) % width).cast("int")
    return (
        key_hash.bitwiseAND(FILTER_ROWS - 1),
        word_idx,
        first_bit.bitwiseOR(second_bit),
    )
