"""Pair each document with its predecessor in id order, without a global sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lit, shiftright, zeroifnull

from lurewatch.llm.documents import select_id_and_text
from lurewatch.operators.bloom import bloom_filter_rows
from lurewatch.operators.ordering import with_running_aggregates
from lurewatch.sources.scratch import materialize

# Ids that differ only in this many low bits form a block, which is sorted by a single task.
BLOCK_BITS = 6


def add_next_text(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `next_text`, the text of the next smaller id.

    The smallest id wraps around to the largest. Texts are shuffled once, by block. The last
    document of each block is replicated to the following block as a boundary row, so blocks can be
    processed independently.

    Null texts are treated as empty. Rows with the same id are ordered by text, and a null id sorts
    as 0. A single document is paired with itself, and empty input returns no rows.
    """
    texts = (
        select_id_and_text(docs)
        .fillna({"text": ""})
        .withColumn("place", zeroifnull("doc_id"))
    )
    texts = texts.withColumn("block", shiftright("place", BLOCK_BITS))
    blocks = texts.groupBy("block").agg(F.max("place").alias("last"))
    blocks = with_running_aggregates(
        blocks, [], ["block"], {}, {"guest": "last"}, shiftright("block", 16)
    )
    max_id = lit(texts.agg(F.max("place")).first()[0]).cast("long")
    boundary_keys = blocks.select("block", coalesce("guest", max_id).alias("place"))
    boundary_keys = materialize(boundary_keys, "guests")
    boundary_rows = bloom_filter_rows(texts.drop("block"), boundary_keys, "place").join(
        boundary_keys, "place"
    )
    combined = texts.withColumn("at_home", lit(True)).unionByName(
        boundary_rows.withColumn("at_home", lit(False))
    )
    block_window = Window.partitionBy("block").orderBy("at_home", "place", "text")
    return (
        combined.withColumn("next_text", lag("text", 1, "").over(block_window))
        .filter("at_home")
        .select("doc_id", "text", "next_text")
    )
