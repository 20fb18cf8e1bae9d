"""Sessionize each sender's mail into bursts, split on gaps over a limit (default ten minutes)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lurewatch.functions.dates import periods_since_epoch, add_seconds
from lurewatch.operators.joins import lookup

GAP_SECONDS = 600


def with_burst(intervals: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Add the `burst_start` of the burst containing each (sender_address, since, until) interval.

    Start times are bucketed into slots of `gap_seconds`, and intervals in the same slot always
    share a burst. The per-sender window therefore runs over slots (144 a day by default),
    regardless of the sender's mail volume.
    """
    slot_keys = ["sender_address", "slot"]
    bucketed = intervals.withColumn("slot", periods_since_epoch("since", gap_seconds))
    sender_window = Window.partitionBy("sender_address").orderBy("slot")
    prev_max_end = F.max("until").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_burst = col("since") <= add_seconds(prev_max_end, gap_seconds)
    burst_starts = (
        bucketed.groupBy(*slot_keys)
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .withColumn("opening", when(continues_burst, None).otherwise(col("since")))
        .select(*slot_keys, F.max("opening").over(sender_window).alias("burst_start"))
    )
    return lookup(bucketed, burst_starts, slot_keys).drop("slot")
