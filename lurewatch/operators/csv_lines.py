"""Assemble CSV lines into multiline records within the scan tasks, with many tasks per file.

A task cannot tell whether its block starts inside a quoted field. However, each line either
preserves that quote state, toggles it or resets it to a fixed value, and so does a whole block. The
first pass computes only each block's state transition. The second pass then knows each block's
initial state and assembles its records. The only text shuffled is each block's first record and the
fragments that cross block boundaries.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    last,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurewatch.functions import delimited
from lurewatch.functions.text import decode_utf8
from lurewatch.operators.datasets import with_layout
from lurewatch.operators.frames import with_columns_once
from lurewatch.operators.ordering import with_position
from lurewatch.sources.scratch import materialize

# A block is identified by the hash of its file path and its starting byte offset.
_BLOCK_KEY = ["file", "block"]

# Spark's line reader silently strips a byte order mark.
_BYTE_ORDER_MARK_BYTES = 3

_ROWS_PER_BATCH = 2000


def assemble_records(
    lines: DataFrame, file_listing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the listed files and their records with `dataset_id`, `layout` and 1-based `row_no`.

    Files are numbered from 0 in path order, so numbering is independent of block boundaries. They
    are returned as `dataset_files` rows whose content is only the header line, or null if the file
    could not be read completely.

    Two tables are broadcast. Each holds at most a few numbers per block, which is smaller than the
    block list that Spark keeps to schedule the scan.
    """
    fragments = materialize(_build_record_fragments(lines), "csv-fragments")
    blocks = materialize(_summarize_blocks(fragments), "csv-blocks")
    fully_read = F.col("bytes_read") >= F.col("length") - _BYTE_ORDER_MARK_BYTES
    files = (
        with_position(file_listing, [], ["path"])
        .withColumn("file", xxhash64("path"))
        .join(blocks.where("block = 0"), "file", "left")
        .select(
            "file",
            F.col("position").alias("dataset_id"),
            "path",
            when(fully_read | (F.col("length") == 0), concat_ws("", "header")).alias(
                "content"
            ),
        )
    )
    files = materialize(files, "csv-files")
    readable_blocks = with_layout(blocks).join(
        files.where("content IS NOT NULL"), "file"
    )
    offsets = broadcast(
        readable_blocks.select(*_BLOCK_KEY, "dataset_id", "layout", "earlier")
    )
    inner_records = fragments.where("number > 0 AND block_bytes IS NULL").join(
        offsets, _BLOCK_KEY
    )
    last_records = readable_blocks.where("n_records > 0").withColumnsRenamed(
        {"n_records": "number", "last_record": "record"}
    )
    output_exprs = ("dataset_id", "layout", "earlier + number - 1 AS row_no", "record")
    records = inner_records.selectExpr(*output_exprs).union(
        last_records.selectExpr(*output_exprs)
    )
    return files.drop("file"), records.where("row_no > 0")


def _build_record_fragments(lines: DataFrame) -> DataFrame:
    """Return each block's `record` fragments. Only the last one in a block has `block_bytes` set.

    `number` is the 1-based record index in the block; 0 continues a record from an earlier block.
    """
    line = F.col("line")
    lines = with_columns_once(
        lines.withColumn("file", xxhash64("path")), line=decode_utf8(F.col("content"))
    )
    state_cols = {
        "from_outside": delimited.has_unclosed_quote(line),
        "from_inside": delimited.has_unclosed_quote(concat(lit('"'), line)),
    }
    lines = lines.withColumns(state_cols)
    # Key each block's state transition by the next block, whose initial state it determines.
    rekeyed = lines.dropna(subset="next_block").selectExpr(
        "file", "next_block AS block", *state_cols
    )
    transitions = _map_blocks(
        rekeyed, _quote_state_transition, "from_outside boolean, from_inside boolean"
    )
    joined = lines.join(
        broadcast(_blocks_starting_in_quotes(transitions)), _BLOCK_KEY, "left"
    )
    joined = joined.select(
        *_BLOCK_KEY, "inside", "line", octet_length("content") + 1, *state_cols
    )
    return _map_blocks(
        joined, _assemble_block_records, "number long, record string, block_bytes long"
    )


def _blocks_starting_in_quotes(transitions: DataFrame) -> DataFrame:
    """Find blocks that start inside quotes, using the last state reset and the toggles since."""
    window = Window.partitionBy("file").orderBy("block")
    from_outside, from_inside, flipped = map(
        F.col, ("from_outside", "from_inside", "flipped")
    )
    reset_state = when(from_outside == from_inside, from_outside != flipped)
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(window), lit(False)
    )
    return (
        transitions.withColumn(
            "flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .select(*_BLOCK_KEY, (last_reset_state != flipped).alias("inside"))
        .where("inside")
    )


def _summarize_blocks(fragments: DataFrame) -> DataFrame:
    """Compute each block's `n_records`, offset (`earlier`), full `last_record` and file totals."""

    def record_where(condition: str) -> Column:
        return F.max(when(expr(condition), F.col("record")))

    file_window = Window.partitionBy("file")
    blocks = (
        fragments.where("number <= 1 OR block_bytes IS NOT NULL")
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.max("number").alias("n_records"),
            F.max("block_bytes").alias("bytes"),
            record_where("number = 0").alias("continuation"),
            record_where("number = 1").alias("first"),
            record_where("number > 0 AND block_bytes IS NOT NULL").alias("last"),
        )
        .withColumn("through", F.sum("n_records").over(file_window.orderBy("block")))
        .withColumn("earlier", F.col("through") - F.col("n_records"))
    )
    parts = sort_array(collect_list(struct("block", "continuation")))["continuation"]
    continuations = blocks.groupBy("file", F.col("earlier").alias("through")).agg(
        parts.alias("rest")
    )
    last_record = concat_ws("\n", "last", "rest")
    first_record = when(F.col("n_records") == 1, last_record).otherwise(F.col("first"))
    return blocks.join(continuations, ["file", "through"], "left").select(
        *_BLOCK_KEY,
        "n_records",
        "earlier",
        last_record.alias("last_record"),
        F.max(when(F.col("earlier") == 0, first_record))
        .over(file_window)
        .alias("header"),
        F.sum("bytes").over(file_window).alias("bytes_read"),
    )


def _map_blocks(
    lines: DataFrame,
    block_fn: Callable[[Iterable[tuple]], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Apply `block_fn` to each block's lines, relying on a single task reading them in order."""
    schema = StructType.fromDDL(f"file long, block long, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_cols = (
            [col.to_numpy(zero_copy_only=False).tolist() for col in b] for b in batches
        )
        blocks = groupby(
            chain.from_iterable(zip(*cols) for cols in batch_cols), itemgetter(0, 1)
        )
        rows = (
            (*key, *row) for key, block_lines in blocks for row in block_fn(block_lines)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), arrow_schema)

    return lines.mapInArrow(process_partition, schema)


def _quote_state_transition(lines: Iterable[tuple]) -> Iterator[tuple]:
    from_outside, from_inside = False, True
    for _, _, *transition in lines:
        from_outside = transition[from_outside]
        from_inside = transition[from_inside]
    yield from_outside, from_inside


def _assemble_block_records(lines: Iterable[tuple]) -> Iterator[tuple]:
    record_no = 0
    buffer = []
    n_bytes = 0
    ends_in_quotes = None
    for _, _, initial_state, line, line_bytes, *transition in lines:
        starts_in_quotes = (
            bool(initial_state) if ends_in_quotes is None else ends_in_quotes
        )
        ends_in_quotes = transition[starts_in_quotes]
        n_bytes = n_bytes + line_bytes
        text = line if ends_in_quotes else line.removesuffix("\r")
        if starts_in_quotes:
            buffer.append(text)
        elif text:
            if buffer:
                yield record_no, "\n".join(buffer), None
            record_no, buffer = record_no + 1, [text]
    yield record_no, "\n".join(buffer) if buffer else None, n_bytes


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
