"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Based on Ding et al., "Fewer truncations improve language modeling" (2024). Spark counts pieces by
length, `packing_plan` turns those counts into patterns, and each piece is assigned a slot by its
rank among pieces of the same length. The plan is global, so no space is wasted per partition.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lurewatch.llm.arrays import lengths_to_offsets, unflatten
from lurewatch.llm.documents import select_id_and_text
from lurewatch.llm.packing_plan import PackingPattern, plan_patterns
from lurewatch.llm.tokenizer import TokenizerFile, encoder_for
from lurewatch.llm.workers import map_texts
from lurewatch.operators.ordering import with_position
from lurewatch.sources.scratch import materialize

# Pieces of the same length are ranked in blocks of about this many rows.
ROWS_PER_BLOCK = 10_000

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)


def split_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize and split documents into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    Every piece except a document's first has exactly `capacity` tokens. `ids` holds little-endian
    32-bit integers. A null or empty text produces one piece containing only `eos_id`. Every row is
    processed regardless of its id, and empty input returns no pieces.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")

    def split_batch(batch: pa.RecordBatch) -> tuple:
        ids, offsets = encoder_for(tokenizer).encode(batch["text"], eos_id)
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        row = np.repeat(np.arange(len(batch)), piece_counts)
        piece = np.arange(len(row)) - lengths_to_offsets(piece_counts)[row]
        start = np.maximum(
            token_counts[row] - (piece_counts[row] - piece) * capacity, 0
        )
        bounds = np.append(offsets[row] + start, len(ids))
        return (
            batch["doc_id"].take(row),
            piece,
            start,
            np.diff(bounds),
            unflatten(ids, bounds),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(select_id_and_text(docs), split_batch, schema)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` between 1 and `capacity`.

    Every row gets its own slot, including duplicates. Pieces within a sequence are contiguous, and
    sequence ids are unique but not consecutive. Existing columns with either name are replaced.
    """
    rows = pieces.select(
        struct("*").alias("row"),
        zeroifnull("length").cast("long").alias("length"),
        monotonically_increasing_id().alias("serial"),
    )
    rows = materialize(rows, "pieces")
    # Map out-of-range lengths to 0 to bound the histogram size; the planner rejects them.
    short_pieces = rows.filter(col("length") != capacity)
    length_key = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = dict(short_pieces.groupBy(length_key).count().collect())
    patterns = plan_patterns(counts, capacity)

    # Each pattern nearly exhausts one length, so the capacity bounds the number of slots.
    slots = np.array(list(_iter_slots(patterns)), np.int64).reshape(
        -1, len(_SLOT_FIELDS)
    )
    slots = rows.sparkSession.createDataFrame(pa.table(list(slots.T), _SLOT_FIELDS))
    n_blocks = 1 + max(counts.values(), default=0) // ROWS_PER_BLOCK
    short_pieces = short_pieces.withColumn(
        "block", pmod(xxhash64("serial"), lit(n_blocks))
    )
    packed_pieces = (
        with_position(short_pieces, ["length"], ["block", "serial"], col("block"))
        .join(broadcast(slots), "length")
        .filter("position >= first_rank AND position < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (position - first_rank) DIV per_sequence AS sequence_id",
            "offset + (position - first_rank) % per_sequence * length AS offset",
        )
    )
    # A full piece forms its own sequence, so it needs no shuffle.
    sequence_id = col("serial") + sum(pattern.repeats for pattern in patterns)
    full_pieces = rows.filter(col("length") == capacity).select(
        "row", sequence_id, lit(0)
    )
    output_row = col("row")
    for name in ("sequence_id", "offset"):
        output_row = output_row.withField(name, col(name))
    return (
        packed_pieces.union(full_pieces).select(output_row.alias("row")).select("row.*")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`.

    Expects the output of `assign_pieces_to_sequences`, where each row has a unique slot. Null and
    duplicate document ids are preserved, and a piece with null `ids` makes its sequence's `ids`
    null. Other columns are dropped, and empty input returns no rows.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the piece rank range and placement for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in sorted(lengths.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * repeats
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += repeats
