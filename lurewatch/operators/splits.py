"""Exact, deterministic train/test splits of labelled rows.

Each split finds a cutoff key using only the id columns, then assigns every row by comparing it
with that key. The texts are never sorted or shuffled.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)

from lurewatch.operators.datasets import usable
from lurewatch.operators.ordering import with_position

SEED = 42
TEST_FRACTION = Fraction(3, 10)
TRAIN_FRACTION = 1 - TEST_FRACTION

# The leading bits of the hash partition the random order into 2 ** 12 evenly sized blocks.
_HASH_BLOCK_BITS = 12


def with_stratified_split(texts: DataFrame, seed: int = SEED) -> DataFrame:
    """Mark 30 percent of each label's usable rows, rounded up, as 'test' and the rest 'train'."""
    keyed = _with_random_key(usable(texts), seed)
    is_test = _is_within_quota(
        keyed,
        ["label"],
        ["_draw"],
        lambda n: math.ceil(n * TEST_FRACTION),
        _hash_block(),
    )
    return keyed.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "_draw"
    )


def with_training_sample(texts: DataFrame, seed: int = SEED) -> DataFrame:
    """Mark a random 70 percent of the usable rows as `in_training`, without stratification."""
    keyed = _with_random_key(usable(texts), seed)
    is_train = _is_within_quota(
        keyed, [], ["_draw"], lambda n: round(n * TRAIN_FRACTION), _hash_block()
    )
    return keyed.withColumn("in_training", is_train).drop("_draw")


def with_time_split(mails: DataFrame) -> DataFrame:
    """Mark the earliest 70 percent of the mails, rounded down, as `in_training`."""
    keyed = mails.withColumn("_at", unix_micros("received_at"))
    is_train = _is_within_quota(
        keyed, [], ["_at", "mail_id"], lambda n: math.floor(n * TRAIN_FRACTION)
    )
    return keyed.withColumn("in_training", is_train).drop("_at")


def with_folds(texts: DataFrame, num_folds: int) -> DataFrame:
    """Assign each label's usable rows to folds round-robin, in id order."""
    indexed = with_position(usable(texts), ["label"], ["text_id"])
    return indexed.withColumn("fold", (col("position") % num_folds).cast("int")).drop(
        "position"
    )


def _with_random_key(texts: DataFrame, seed: int) -> DataFrame:
    """Add a hashed sort key. For a fixed seed, the hash is collision-free on 64-bit ids."""
    return texts.withColumn("_draw", xxhash64(lit(seed), "text_id"))


def _hash_block() -> Column:
    return shiftright("_draw", 64 - _HASH_BLOCK_BITS)


def _is_within_quota(
    df: DataFrame,
    strata_cols: Sequence[str],
    order_cols: Sequence[str],
    quota: Callable[[int], int],
    block: Column | None = None,
) -> Column:
    """Build a predicate that matches the first `quota(n)` of each stratum's n rows.

    Only a count and a cutoff key are collected per stratum, with at most one stratum per label.
    """

    def literal_array(values: Sequence) -> Column:
        return array(*(lit(value).cast("bigint") for value in values))

    stratum = array(*strata_cols).cast("array<bigint>")
    sort_key = array(*order_cols)
    keys = df.select(stratum.alias("stratum"), *order_cols)
    is_cutoff = lit(False)
    for values, size in keys.groupBy("stratum").count().collect():
        is_cutoff |= (col("stratum") == literal_array(values)) & (
            col("position") == quota(size) - 1
        )
    cutoffs = (
        with_position(keys, ["stratum"], order_cols, block)
        .filter(is_cutoff)
        .select("stratum", sort_key)
    )
    within_quota = lit(False)
    for values, cutoff_key in cutoffs.collect():
        within_quota |= (stratum == literal_array(values)) & (
            sort_key <= literal_array(cutoff_key)
        )
    return within_quota
