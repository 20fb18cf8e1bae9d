"""DataFrame utilities, mainly to parallelise expensive per-row work and avoid recomputing it."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Step = Callable[[DataFrame], DataFrame]

# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20

# Bounds on the compressed on-disk input size per task when rows are expensive to process.
MIN_TASK_BYTES = 64 * 2**10
MAX_TASK_BYTES = 128 * 2**20

MIN_ROWS_PER_TASK = 25_000

_UNKNOWN_SIZE = 2**62


def input_bytes(frame: DataFrame) -> int | None:
    """Return the total stored size of a DataFrame's sources, or None if Spark has no estimate."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return size_bytes if size_bytes < _UNKNOWN_SIZE else None


def is_partitioned_by(frame: DataFrame, key: str) -> bool:
    """Return whether a DataFrame is already hash-partitioned by `key`, as in a bucketed table."""
    partitioning = (
        frame._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    )
    return bool(re.fullmatch(rf"hashpartitioning\({key}#\w+, \d+\)", partitioning))


def referenced_columns(frame: DataFrame, expression: Column) -> frozenset[str]:
    """Return the DataFrame columns that Spark needs to evaluate an expression."""
    names = set()
    stack = [frame.select(expression)._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        references, children = node.references().toSeq(), node.children()
        names.update(
            references.apply(i).name().lower() for i in range(references.size())
        )
        stack += map(children.apply, range(children.size()))
    return frozenset(name for name in frame.columns if name.lower() in names)


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition an input that is too small to produce one file split per core.

    Larger inputs are returned unchanged to avoid a shuffle.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(frame)
    if size_bytes is None or size_bytes >= cores * MIN_SPLIT_BYTES:
        return frame
    num_partitions = _task_count(size_bytes, cores)
    return frame.repartition(num_partitions) if num_partitions > 1 else frame


def rebalance(frame: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition by a unique key to remove skew after exploding values of very uneven size.

    The partition count is derived from the input size. It is set explicitly because AQE would
    otherwise coalesce partitions by byte size, ignoring the remaining per-row cost.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(frame)
    if size_bytes is None:
        return frame.repartition(*unique_key)
    return frame.repartition(_task_count(size_bytes, cores), *unique_key)


def coalesce_small_partitions(frame: DataFrame, row_count: int) -> DataFrame:
    """Coalesce nearly empty partitions to reduce task overhead in each training iteration."""
    return frame.coalesce(1 + row_count // MIN_ROWS_PER_TASK)


def with_columns_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    Predicate pushdown inlines projected expressions into the filter, which repeats a text search
    or parse for every reference. Spark does not push filters into generators, so a single-row
    generator is used as an optimisation barrier.
    """
    quoted_names = ", ".join(f"`{name}`" for name in columns)
    generator = f"inline(array(struct({quoted_names})))"
    return frame.withColumns(columns).selectExpr(
        f"* EXCEPT ({quoted_names})", generator
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for several actions, keeping its lineage so lost blocks are recomputed.

    The cache is populated eagerly; otherwise concurrent actions would each compute it.
    """
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, action: Callable, items: Collection) -> list:
    """Run a Spark action concurrently on a few items, one thread each, in the caller's job group."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def single_row(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, as a base for small constant DataFrames."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def deduplicate_mails(frame: DataFrame) -> DataFrame:
    """Deduplicate redelivered mails by `mail_id`. Project first to avoid shuffling mail bodies."""
    return frame.dropDuplicates(["mail_id"])


def _task_count(size_bytes: int, cores: int) -> int:
    return max(
        1, min(cores, size_bytes // MIN_TASK_BYTES), size_bytes // MAX_TASK_BYTES
    )
