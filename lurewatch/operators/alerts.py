"""Throttle alerts to one per sender per hour while avoiding skew from high-volume senders.

Whether a mail triggers an alert depends on the previous alert, which creates a sequential
dependency across the sender's history. That history is split into blocks of a few hours and
processed in three steps:

1. For each block, in parallel, map every possible first alert to the resulting last alert.
2. Scan this small set of transitions in order to find the last alert before each block.
3. Assign each block's mails to their covering alerts, again in parallel.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from lurewatch.functions.dates import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    periods_since_epoch,
    add_seconds,
)
from lurewatch.operators.bursts import with_burst
from lurewatch.operators.frames import union_all
from lurewatch.operators.joins import lookup
from lurewatch.sources.scratch import materialize

COOLDOWN_SECONDS = SECONDS_PER_HOUR

# Block length in cooldown periods, and therefore the maximum alerts per sender in a block.
PERIODS_PER_BLOCK = 6

# Keep collapsing a sender's rows, an hour at a time, while any of its blocks has more timestamps.
MAX_BLOCK_INSTANTS = 500_000

# If a day's worth of collapse passes does not shrink the largest block, treat the sender as
# continuously active and sort its blocks in parallel instead.
MAX_IDLE_COLLAPSES = 24

_COOLDOWN_MICROS = COOLDOWN_SECONDS * MICROS_PER_SECOND
_MIN_TIMESTAMP = -(2**62)
_BLOCK_KEY = ["sender_address", "block"]


def throttle_alerts(risky_mails: DataFrame) -> DataFrame:
    """Return the mails that trigger an alert, each with its count of `suppressed` mails.

    Expects distinct rows of `mail_id`, `sender_address`, `received_at` and `score`. A mail with
    a null sender address always triggers an alert.
    """
    is_anonymous = col("sender_address").isNull()
    events = _aggregate_by_timestamp(risky_mails.filter(~is_anonymous))
    alerts = (
        _assign_covering_alerts(
            events.join(_find_previous_alerts(_block_transitions(events)), _BLOCK_KEY)
        )
        .groupBy("sender_address", "alert_at")
        .agg(F.min("first").alias("first"), (F.sum("mails") - 1).alias("suppressed"))
        .select(
            "first.mail_id",
            "sender_address",
            "first.received_at",
            "first.score",
            "suppressed",
        )
    )
    return alerts.unionByName(
        risky_mails.filter(is_anonymous).withColumn("suppressed", lit(0))
    )


def with_covering_alert(risky_mails: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add `covered_by`: the id of the alert that suppresses a mail, or null if there is none."""
    join_keys = ["sender_address", "period"]
    sort_key = struct("received_at", "mail_id")
    period = periods_since_epoch("received_at", COOLDOWN_SECONDS)
    # A cooldown extends into the next period, so each period has at most two candidate alerts.
    candidates = (
        alerts.withColumn("period", explode(array(period, period + 1)))
        .groupBy(*join_keys)
        .agg(collect_list(sort_key).alias("nearby"))
    )
    latest = array_max(F.filter("nearby", lambda alert: alert < sort_key))
    in_cooldown = col("received_at") < add_seconds(
        latest["received_at"], COOLDOWN_SECONDS
    )
    return lookup(
        risky_mails.withColumn("period", period), candidates, join_keys, "left"
    ).select(
        *risky_mails.columns, when(in_cooldown, latest["mail_id"]).alias("covered_by")
    )


def _aggregate_by_timestamp(risky_mails: DataFrame) -> DataFrame:
    """Count `mails` per sender and candidate alert time `at`, keeping each group's `first` mail."""
    events = _collapse_first_cooldowns(
        risky_mails.select(
            "sender_address",
            lit(1).alias("mails"),
            struct("received_at", "mail_id", "score").alias("first"),
            lit(False).alias("folded"),
        )
    )
    finished, max_sizes = [], []
    while True:
        oversized = (
            events.groupBy(*_BLOCK_KEY)
            .count()
            .filter(col("count") > MAX_BLOCK_INSTANTS)
        )
        max_sizes.append(oversized.agg(F.max("count")).first()[0])
        if not max_sizes[-1] or max_sizes.count(max_sizes[-1]) > MAX_IDLE_COLLAPSES:
            return union_all([*finished, events])
        skewed_senders = oversized.select(
            "sender_address", lit(True).alias("busy")
        ).distinct()
        flagged = lookup(events, skewed_senders, ["sender_address"], "left")
        finished.append(
            materialize(flagged.filter("busy IS NULL").drop("busy"), "alert-instants")
        )
        events = _collapse_first_cooldowns(flagged.filter("busy").drop("busy"))


def _collapse_first_cooldowns(events: DataFrame) -> DataFrame:
    """Collapse the first cooldown period of each burst of uncollapsed mail into one row.

    The first mail of such a burst always triggers an alert. Collapsing uses a salted join and an
    aggregation, so it can reduce a burst of any size, an hour at a time, before the per-block sort.
    """
    received_at = col("first.received_at")
    spans = events.filter("NOT folded").withColumns(
        {"since": received_at, "until": received_at}
    )
    collapsed_at = when(
        received_at < add_seconds("burst_start", COOLDOWN_SECONDS), col("burst_start")
    )
    aggregated = (
        with_burst(spans, COOLDOWN_SECONDS)
        .groupBy(
            "sender_address",
            unix_micros(coalesce(collapsed_at, received_at)).alias("at"),
        )
        .agg(
            F.sum("mails").alias("mails"),
            F.min("first").alias("first"),
            bool_or(collapsed_at.isNotNull()).alias("folded"),
        )
        .withColumn(
            "block",
            periods_since_epoch(received_at, PERIODS_PER_BLOCK * COOLDOWN_SECONDS),
        )
    )
    return materialize(
        union_all([aggregated, events.filter("folded")]), "alert-instants"
    )


def _block_transitions(events: DataFrame) -> DataFrame:
    """Map each block's possible first alert time (`at`) to its last alert time (`exit`).

    Only timestamps up to the first one after the block's first cooldown period can be the first
    alert. Consecutive candidates with the same `exit` are represented by the latest one.
    """
    desc_window = Window.partitionBy(*_BLOCK_KEY).orderBy(desc("at"))
    after_cooldown = desc_window.rangeBetween(
        Window.unboundedPreceding, -_COOLDOWN_MICROS
    )
    transitions = events.select(*_BLOCK_KEY, "at", col("at").alias("exit"))
    for _ in range(PERIODS_PER_BLOCK - 1):
        transitions = transitions.withColumn(
            "exit", coalesce(last("exit").over(after_cooldown), "exit")
        )
    first_period_end = (col("block") * PERIODS_PER_BLOCK + 1) * _COOLDOWN_MICROS
    is_candidate = lead("at", 1, _MIN_TIMESTAMP).over(desc_window) < first_period_end
    same_as_next = lag("exit").over(desc_window).eqNullSafe(col("exit"))
    is_needed = is_candidate & ((col("at") >= first_period_end) | ~same_as_next)
    return transitions.withColumn("needed", is_needed).filter("needed").drop("needed")


def _find_previous_alerts(transitions: DataFrame) -> DataFrame:
    """Find the sender's last alert before each block, using a constant-memory streaming scan."""
    cooldown = _COOLDOWN_MICROS
    min_timestamp = _MIN_TIMESTAMP

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = block = None
        alert_at = min_timestamp
        for batch in batches:
            previous_alerts = []
            for row_sender, row_block, entry_at, exit_at in zip(
                *batch.to_pydict().values()
            ):
                if row_sender != sender:
                    sender = row_sender
                    block = None
                    alert_at = min_timestamp
                previous_alerts.append(alert_at if row_block != block else None)
                block = row_block
                if entry_at >= alert_at + cooldown:
                    alert_at = exit_at
            result = batch.select([0, 1]).append_column(
                "alert_at", pa.array(previous_alerts, pa.int64())
            )
            yield result.drop_null()

    sorted_df = transitions.repartition("sender_address").sortWithinPartitions(
        "sender_address", "at"
    )
    return sorted_df.mapInArrow(
        scan_partition, "sender_address string, block bigint, alert_at bigint"
    )


def _assign_covering_alerts(events: DataFrame) -> DataFrame:
    """Advance `alert_at` from the last alert before the block to the alert covering each row."""
    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    uncovered_at = when(col("at") >= col("alert_at") + _COOLDOWN_MICROS, col("at"))
    next_alert = coalesce(F.min(uncovered_at).over(running_window), "alert_at")
    for _ in range(PERIODS_PER_BLOCK):
        events = events.withColumn("alert_at", next_alert)
    return events
