"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lurewatch.operators.bloom import bloom_filter_rows, split_by_membership
from lurewatch.operators.frames import input_bytes, union_all

ROWS_PER_SALT = 10_000
MAX_SALTS = 10_000

# Salt only the most frequent keys to bound the size of the broadcast hot key list. Every other
# key has less than 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


def fits_broadcast(side: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold."""
    threshold = (
        side.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = input_bytes(side)
    return size_bytes is not None and size_bytes <= threshold


def lookup(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join skewed `facts` to `side`, a lookup table with one row per join key.

    `side` is broadcast if it is known to be small. Otherwise each hot key is salted in proportion
    to its row count, and its `side` row is replicated for each salt. Detecting hot keys scans
    `facts` a second time. If that is expensive, pass a materialised DataFrame with the same keys
    as `counted_in`; it affects only partition balance, never the join result.
    """
    keys = list(keys)
    if fits_broadcast(side):
        return facts.join(broadcast(side), keys, how)
    hot_keys = broadcast(
        (facts if counted_in is None else counted_in)
        .groupBy(*keys)
        .agg(least(ceil(count("*") / ROWS_PER_SALT), lit(MAX_SALTS)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    # Null keys never match, so any salt is safe; unsalted, they would all hash to one partition.
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    salt = pmod(
        xxhash64(*facts.columns), when(has_null_key, MAX_SALTS).otherwise(num_salts)
    )
    salted_facts = facts.join(hot_keys, keys, "left").select(
        *facts.columns, salt.alias("_salt")
    )
    salted_side = side.join(hot_keys, keys, "left").select(
        *side.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_facts.join(salted_side, [*keys, "_salt"], how).drop("_salt")


def sparse_left_join(facts: DataFrame, side: DataFrame, join_key: str) -> DataFrame:
    """Run a left `lookup` on materialised facts with few matches, shuffling only candidate rows."""
    if fits_broadcast(side):
        return lookup(facts, side, [join_key], "left")
    candidates_df, unmatched_df = split_by_membership(facts, side, join_key)
    return union_all([lookup(candidates_df, side, [join_key], "left"), unmatched_df])


def prefilter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Drop most rows with no match in `keys_df` ahead of an inner join, without shuffling `df`."""
    if not fits_broadcast(keys_df):
        return bloom_filter_rows(df, keys_df, join_key)
    return df.join(broadcast(keys_df.select(join_key)), join_key, "left_semi")
