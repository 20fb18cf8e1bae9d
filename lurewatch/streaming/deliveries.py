"""Count delivered mail per hour with a watermarked, stateful streaming aggregation.

Spark advances the watermark per micro-batch, and micro-batch boundaries depend on timing. To make
the results deterministic, one query scores incoming deliveries and forwards them one gateway batch
at a time. A second query aggregates them, so the same log always yields the same micro-batches.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from lurewatch.functions.dates import (
    SECONDS_PER_HOUR,
    add_seconds,
    truncate_to_utc_hour,
)
from lurewatch.functions.metrics import total
from lurewatch.functions.risk import Weights
from lurewatch.lexicon import STANDARD_WEIGHTS
from lurewatch.operators.joins import lookup, prefilter
from lurewatch.operators.scoring import score_mails
from lurewatch.sources import storage
from lurewatch.sources.publish import write_table
from lurewatch.sources.tables import read_table
from lurewatch.sources.weights import pin_weights
from lurewatch.streaming.incremental import key_range_filter, trigger

LATENESS_SECONDS = 6 * SECONDS_PER_HOUR

# Spark's initial watermark is the Unix epoch. This offset shifts event times past it.
_EVENT_TIME_OFFSET_SECONDS = 2**25 * SECONDS_PER_HOUR

_DELIVERY_SCHEMA = "mail_id bigint, received_at timestamp, score bigint, band string"

# Use few state stores: counting is much cheaper than scoring, and each store writes a file per batch.
_CORES_PER_STATE_STORE = 4

_AGGREGATION_SETTINGS = {
    # Drop late rows using the eviction watermark instead of the previous batch's watermark.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # One trailing empty batch closes the last windows; by default Spark adds one after every batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def hourly_counts(deliveries: DataFrame) -> DataFrame:
    """Deduplicate a mail stream and aggregate by `window` and band, evicting closed windows' state.

    The watermark applies to the window end, so a row is dropped only if its window is closed.
    """
    return (
        deliveries.withColumn(
            "event_time", add_seconds("received_at", _EVENT_TIME_OFFSET_SECONDS)
        )
        .withWatermark("event_time", f"{LATENESS_SECONDS} seconds")
        .select(window("event_time", "1 hour"), "mail_id", "band", "score")
        .dropDuplicates(["window", "mail_id"])
        .groupBy("window", "band")
        .agg(count("*").alias("mail_count"), F.sum("score").alias("score_sum"))
    )


class WatermarkedWindows:
    """Maintains `band_windows` from a stream of `mail_arrivals`, and logs each batch in `progress`.

    The watermark is the maximum `received_at` of all earlier batches minus six hours. A window that
    ends at or before it is finalized and appended to `closed_hours`, and its late rows are dropped.
    `band_windows` is the union of the closed windows and the open ones read from the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        read_mails: Callable[[], DataFrame],
        weights: Weights = STANDARD_WEIGHTS,
    ):
        pin_weights(spark, output, weights)
        self.spark = spark
        self.output = output
        self.read_mails = read_mails
        self.weights = weights
        self.inbox = f"{output}/inbox"
        self.counting_checkpoint = f"{output}/counting-checkpoint"

    def follow(self, arrivals: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing the arrivals stream. Each trigger must consume all available files."""
        writer = arrivals.writeStream.foreachBatch(self._take).trigger(**trigger(every))
        return writer.start(checkpointLocation=f"{self.output}/arrivals-checkpoint")

    def _take(self, arrivals: DataFrame, epoch_id: int) -> None:
        """Score all new arrivals in one pass, then aggregate their gateway batches in order."""
        staging_dir = f"{self.output}/staged-{uuid.uuid4().hex}"
        deliveries = self._scored(arrivals)
        try:
            deliveries.hint("rebalance", "batch_no").write.parquet(
                staging_dir, partitionBy="batch_no"
            )
            staged = self.spark.read.schema(deliveries.schema).parquet(
                storage.literal_glob(staging_dir)
            )
            write_table(
                self._progress(staged, epoch_id),
                f"{self.output}/progress/epoch={epoch_id}",
            )
            batch_dirs = storage.glob_paths(self.spark, staging_dir, "batch_no=*")
            batch_numbers = sorted(int(path.rpartition("=")[2]) for path in batch_dirs)
            staged.limit(0).write.parquet(f"{staging_dir}/batch_no=end")
            self._count(
                {
                    f"{epoch_id}-{n}": f"{staging_dir}/batch_no={n}"
                    for n in [*batch_numbers, "end"]
                }
            )
        finally:
            storage.remove(self.spark, staging_dir)
        write_table(self._windows(), f"{self.output}/band_windows")

    def _scored(self, arrivals: DataFrame) -> DataFrame:
        mails = self.read_mails().filter(key_range_filter(arrivals, "mail_id"))
        scored = score_mails(
            prefilter(mails, arrivals, "mail_id"), "received_at", weights=self.weights
        )
        scored = scored.select(
            "mail_id", "received_at", col("score").cast("bigint"), "band"
        )
        return lookup(arrivals.select("mail_id", "batch_no"), scored, ["mail_id"])

    def _count(self, batch_dirs: dict[str, str]) -> None:
        """Move each batch to the inbox, unless an earlier run did, and wait until it is processed.

        Processed batches are replaced by marker files, so no mail ID is retained after its window closes.
        """
        moved_batches, query = [], self._start_counting()
        try:
            query.processAllAvailable()
            for name, path in batch_dirs.items():
                if not storage.glob_paths(
                    self.spark, self.inbox, f"{{{name},_counted-{name}}}"
                ):
                    storage.move(self.spark, path, f"{self.inbox}/{name}")
                    moved_batches.append(name)
                    query.processAllAvailable()
        finally:
            query.stop()
        for name in moved_batches:
            storage.write_text(self.spark, f"{self.inbox}/_counted-{name}", "")
            storage.remove(self.spark, f"{self.inbox}/{name}")

    def _start_counting(self) -> StreamingQuery:
        """Start the aggregation query in a separate Spark session."""
        session = self.spark.newSession()
        cores = self.spark.sparkContext.defaultParallelism
        overrides = _AGGREGATION_SETTINGS | {
            "spark.sql.shuffle.partitions": -(-cores // _CORES_PER_STATE_STORE)
        }
        for name, value in (self.spark.conf.getAll | overrides).items():
            if session.conf.isModifiable(name):
                session.conf.set(name, value)
        storage.make_folder(self.spark, self.inbox)
        reader = session.readStream.schema(_DELIVERY_SCHEMA)
        deliveries = reader.parquet(
            storage.literal_glob(self.inbox), recursiveFileLookup=True
        )
        return _with_window_start(hourly_counts(deliveries)).writeStream.start(
            f"{self.output}/closed_hours",
            "parquet",
            checkpointLocation=self.counting_checkpoint,
        )

    def _windows(self) -> DataFrame:
        closed_windows = read_table(self.spark, f"{self.output}/closed_hours")
        state = self.spark.read.load(self.counting_checkpoint, "statestore")
        open_windows = _with_window_start(state.select("key.*", "value.*")).withColumn(
            "closed", lit(False)
        )
        return closed_windows.withColumn("closed", lit(True)).union(open_windows)

    def _progress(self, deliveries: DataFrame, epoch_id: int) -> DataFrame:
        """Count each batch's deliveries and how many were dropped because their window was closed.

        Spark reports the same dropped-row count, but that metric can be lost if the query stops.
        """
        previous_max = lit(None).cast("timestamp")
        if epoch_id:
            progress_log = read_table(self.spark, f"{self.output}/progress").filter(
                col("epoch") < epoch_id
            )
            previous_max = progress_log.select(F.max("latest_receipt")).scalar()
        hourly_stats = deliveries.groupBy(
            "batch_no", truncate_to_utc_hour("received_at").alias("hour")
        ).agg(count("*").alias("deliveries"), F.max("received_at").alias("latest"))
        # An unpartitioned window is safe here: there is only one row per batch and hour.
        prior_batches = Window.orderBy("batch_no").rangeBetween(
            Window.unboundedPreceding, -1
        )
        watermark = add_seconds(
            greatest(F.max("latest").over(prior_batches), previous_max),
            -LATENESS_SECONDS,
        )
        is_closed = add_seconds("hour", SECONDS_PER_HOUR) <= col("watermark")
        return (
            hourly_stats.withColumn("watermark", watermark)
            .groupBy("batch_no", "watermark")
            .agg(
                total("deliveries").alias("delivered_count"),
                total("deliveries", where=is_closed).alias("dropped_count"),
                F.max("latest").alias("latest_receipt"),
            )
        )


def _with_window_start(counts: DataFrame) -> DataFrame:
    start = add_seconds("window.start", -_EVENT_TIME_OFFSET_SECONDS).alias(
        "window_start"
    )
    return counts.select(start, "*").drop("window")
