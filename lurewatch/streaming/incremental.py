"""Shared support for incremental jobs: batch numbering, restart recovery and deduplication.

Mail and verdicts can arrive days late and more than once, which must not affect the results. A
watermark would drop the late rows, and without one Spark's state store would grow without bound.
These jobs therefore keep their state in tables, and each batch rewrites only the affected parts.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from lurewatch.factors import get_added_factors
from lurewatch.functions.dates import MICROS_PER_SECOND, truncate_to_utc_hour
from lurewatch.functions.risk import Weights
from lurewatch.lexicon import STANDARD_WEIGHTS
from lurewatch.operators.factor_tests import mail_columns
from lurewatch.operators.frames import union_all
from lurewatch.sources import storage
from lurewatch.sources.buckets import BucketPartitionedTable, choose_bucket_count
from lurewatch.sources.scratch import tidy_scope
from lurewatch.sources.tables import Table
from lurewatch.sources.weights import pin_weights

BACKFILL_BATCHES = 3

# Maximum number of key or time ranges in the filter that a batch uses to read stored state.
RANGES_PER_READ = 32

# Columns that every streaming mail job needs for scoring and deduplication.
MAIL_COLUMNS = ("mail_id", "received_at", "subject", "body_text")

# Far-future timestamp in microseconds, so the period of an empty DataFrame matches no stored rows.
_INFINITY_SENTINEL = 2**57


class Period(NamedTuple):
    """An inclusive time range in microseconds. Filters use literals for Parquet predicate pushdown."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, time_col: str, margin_seconds: int = 0) -> "Period":
        """Return the range of a timestamp column, padded by the margin at both ends."""
        first, last = df.agg(
            unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
        ).first()
        if first is None:
            return cls(_INFINITY_SENTINEL, _INFINITY_SENTINEL)
        return cls(
            first - margin_seconds * MICROS_PER_SECOND,
            last + margin_seconds * MICROS_PER_SECOND,
        )

    def reached_by(self, time_col: str) -> Column:
        """True where the timestamp is at or after the start of this period."""
        return col(time_col) >= timestamp_micros(lit(self.first))

    def holds(self, time_col: str) -> Column:
        """True where the timestamp falls within this period."""
        return self.overlaps(time_col, time_col)

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """True where the interval between two columns overlaps this period."""
        return self.reached_by(end_col) & (
            col(start_col) <= timestamp_micros(lit(self.last))
        )

    def split(self, n_parts: int) -> list["Period"]:
        """Split this period into equal, non-overlapping periods."""
        length = self.last + 1 - self.first
        boundaries = (self.first + length * i // n_parts for i in range(n_parts + 1))
        return [Period(start, end - 1) for start, end in pairwise(boundaries)]


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter from a few literal ranges that cover every value of `key` in `df`.

    It is pushed down to Parquet, so a small batch reads only a small part of a table sorted by key.
    """
    partitioned_keys = df.select(key).dropna().repartitionByRange(RANGES_PER_READ, key)
    ranges = (
        partitioned_keys.groupBy(spark_partition_id())
        .agg(F.min(key), F.max(key))
        .toArrow()
    )
    _, lower_bounds, upper_bounds = ranges.to_pydict().values()
    return reduce(or_, map(col(key).between, lower_bounds, upper_bounds), lit(False))


def time_range_filter(df: DataFrame, time_col: str) -> Column:
    """Like `key_range_filter`, but split at the largest gaps, so a late row adds only its own hour."""
    return is_within_periods(get_covering_periods(df, time_col), time_col)


def is_within_periods(periods: Iterable[Period], time_col: str) -> Column:
    """True where the timestamp falls within any of the periods."""
    return reduce(or_, (period.holds(time_col) for period in periods), lit(False))


def overlaps_periods(periods: Iterable[Period], start_col: str, end_col: str) -> Column:
    """True where the interval between two columns overlaps any of the periods."""
    return reduce(
        or_, (period.overlaps(start_col, end_col) for period in periods), lit(False)
    )


def get_covering_periods(
    df: DataFrame, time_col: str, margin_seconds: int = 0
) -> list[Period]:
    """Return a few periods that cover every value of a timestamp column, padded by the margin."""
    micros = unix_micros(time_col)
    hours = df.groupBy(truncate_to_utc_hour(time_col)).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")
    )
    # Unpartitioned windows are safe here: there is only one row per hour.
    gaps = hours.dropna().select(
        lag("last").over(Window.orderBy("first")).alias("until"),
        "first",
        F.max("last").over(Window.partitionBy()).alias("end"),
    )
    largest_gaps = gaps.orderBy(col("until") - col("first")).take(RANGES_PER_READ)
    splits = sorted(largest_gaps, key=lambda gap: gap.first)
    ends = [gap.until for gap in splits[1:]] + [gap.end for gap in splits[:1]]
    margin = margin_seconds * MICROS_PER_SECOND
    return [
        Period(gap.first - margin, end + margin)
        for gap, end in zip(splits, ends, strict=True)
    ]


def read_affected_rows(
    table: Table, keys: DataFrame, batch_id: int | None = None, **options
) -> DataFrame:
    """Read the rows for the given keys from a keyed table, as of just before the given batch."""
    keys = keys.select(*table.key).distinct()
    return table.read(
        batch_id, among=keys, where=key_range_filter(keys, table.key[0]), **options
    )


class DeduplicatedLog(Table):
    """An append-only table that deduplicates rows by ID, within and across batches."""

    def __init__(self, spark: SparkSession, path: str, identity: str, time_col: str):
        super().__init__(spark, path)
        self.identity = identity
        self.time = time_col

    def admit(
        self, df: DataFrame, batch_id: int, source: DataFrame | None = None
    ) -> DataFrame:
        """Append the rows not seen in earlier batches, and return them as stored.

        Duplicates share a timestamp, so only the batch's own time ranges are scanned. If `df` is
        expensive to compute, pass its `source` to derive those ranges from instead.
        """
        new_rows = df.dropDuplicates([self.identity])
        if self.exists(before=batch_id):
            time_filter = time_range_filter(df if source is None else source, self.time)
            new_rows = new_rows.join(
                self.read(before=batch_id, where=time_filter),
                self.identity,
                "left_anti",
            )
        return self.write(new_rows.select(df.columns), batch_id)


class IncrementalJob(ABC):
    """Updates `table` as batches arrive. All state is stored under one output directory.

    Each batch commits to `table` last. An interrupted batch is replayed on restart, and any writes
    that it had already completed are detected and kept.
    """

    # Lower batch IDs are reserved for the table's initial load.
    first_batch = 0

    # Required input columns, or empty for all. Spark cannot prune the stream's columns itself,
    # because `foreachBatch` is opaque to the optimizer.
    reads: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        key: Sequence[str] = (),
        weights: Weights = STANDARD_WEIGHTS,
    ):
        self.spark = spark
        self.output = output
        self.weights = weights
        self.table = Table(spark, f"{output}/{name}", key)
        self._side_tables: list[Table | BucketPartitionedTable] = []
        self._n_buckets = 0
        pin_weights(spark, output, weights)

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch's changes. The write to `table` must come last."""

    def result(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()

    def side_table(self, name: str, key: Sequence[str] = ()) -> Table:
        """Open an auxiliary table that every batch writes to."""
        self._side_tables.append(Table(self.spark, f"{self.output}/{name}", key))
        return self._side_tables[-1]

    def bucket_folders(
        self,
        name: str,
        schema: str,
        key: str = "mail_id",
        sized_for: DataFrame | None = None,
    ) -> BucketPartitionedTable:
        """Open a bucketed table for unclustered keys, such as IDs, using the job's shared bucket count."""
        self._n_buckets = self._n_buckets or choose_bucket_count(self.spark, sized_for)
        table = BucketPartitionedTable(
            self.spark, f"{self.output}/{name}", schema, self._n_buckets, key
        )
        self._n_buckets = table.n_buckets
        self._side_tables.append(table)
        return table

    def ledger(
        self, name: str, identity: str = "mail_id", time_col: str = "received_at"
    ) -> DeduplicatedLog:
        """Open an append-only side table that deduplicates on the `identity` column."""
        log = DeduplicatedLog(self.spark, f"{self.output}/{name}", identity, time_col)
        self._side_tables.append(log)
        return log

    def apply_batches(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Apply the batches that are not yet committed. On a restart, pass them in the same order."""
        if self._checkpoints():
            raise ValueError(
                f"{self.output} follows a stream, which numbers its batches itself"
            )
        for batch_id, batch_df in enumerate(batches, start=self.first_batch):
            self._apply(batch_df, batch_id)
        return self.result()

    def backfill(
        self, log: DataFrame, time_col: str, n_batches: int = BACKFILL_BATCHES
    ) -> DataFrame:
        """Load a static log in equal time ranges, to limit the work lost to an interruption.

        A restart skips completed ranges, so it rejects a log whose row count has changed.
        """
        marker = f"backfill-of-{log.count()}-rows"
        existing_markers = storage.glob_paths(self.spark, self.output, "backfill-of-*")
        if existing_markers and not existing_markers[0].endswith(marker):
            raise ValueError(
                f"The log behind {self.output} has changed; follow it as a stream"
            )
        storage.write_text(self.spark, f"{self.output}/{marker}", "")
        periods = Period.of(log, time_col).split(n_batches)
        return self.apply_batches(
            log.filter(period.holds(time_col)) for period in periods
        )

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream, at an interval such as '1 minute' or once for all available data.

        The checkpoint's name records how many batches a backfill had applied before the stream.
        """
        checkpoints = self._checkpoints()
        if not checkpoints and any(
            t.next_batch > self.table.next_batch for t in self._side_tables
        ):
            raise ValueError(
                f"{self.output} has a half-applied batch; finish the backfill first"
            )
        offset = (
            int(checkpoints[0].rpartition("-")[2])
            if checkpoints
            else self.table.next_batch
        )
        required_columns = {
            *(self.reads or stream.columns),
            *mail_columns(get_added_factors(self.weights)),
        }
        return (
            stream.select([name for name in stream.columns if name in required_columns])
            .writeStream.foreachBatch(
                lambda batch_df, epoch_id: self._apply(batch_df, offset + epoch_id)
            )
            .option("checkpointLocation", f"{self.output}/checkpoint-from-{offset}")
            .trigger(**trigger(every))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process the data that has arrived in a stream since the last run, and return the result."""
        self.follow(stream).awaitTermination()
        return self.result()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self.table.next_batch:
            with tidy_scope(self.spark):
                self.update(batch_df, batch_id)

    def _checkpoints(self) -> list[str]:
        return storage.glob_paths(self.spark, self.output, "checkpoint-from-*")


def trigger(every: str | None) -> dict:
    """Return trigger arguments: `processingTime` if an interval is given, otherwise `availableNow`."""
    return {"processingTime": every} if every else {"availableNow": True}


def upsert_aggregates(
    table: Table,
    changes: DataFrame,
    batch_id: int,
    aggregations: Mapping[str, Column],
    deleted: Column | bool = False,
) -> DataFrame:
    """Upsert by aggregating the changes together with the stored rows for the same keys.

    Resulting rows that match `deleted` are soft-deleted and still contribute to later aggregations.
    """
    if table.exists(before=batch_id):
        changes = union_all(
            [changes, read_affected_rows(table, changes, batch_id, with_deleted=True)]
        )
    aggregated = changes.groupBy(*table.key).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return table.write(aggregated, batch_id, deleted=deleted)


def add_counts(table: Table, counts: DataFrame, batch_id: int) -> DataFrame:
    """Upsert counts by adding each non-key column to its stored value."""
    sums = {name: F.sum(name) for name in counts.columns if name not in table.key}
    return upsert_aggregates(table, counts, batch_id, sums)
