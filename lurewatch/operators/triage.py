"""Analyst review queues and turnaround metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    row_number,
    struct,
    unix_micros,
)

from lurewatch.functions.dates import SECONDS_PER_HOUR, MICROS_PER_SECOND
from lurewatch.operators.scoring import score_mails
from lurewatch.operators.verdicts import get_current_labels
from lurewatch.sources.scratch import materialize

MAX_QUEUE_LENGTH = 10


def build_review_queues(
    mails: DataFrame,
    responses: DataFrame | None,
    verdicts: DataFrame,
    max_length: int = MAX_QUEUE_LENGTH,
) -> DataFrame:
    """Return each mailbox's highest-risk unlabelled mails and its total pending count.

    The count is a separate aggregate because a second window would prevent Spark from pushing the
    per-mailbox top-N limit below the shuffle.
    """
    candidates = materialize(
        score_mails(mails, "mailbox_id", "received_at", responses=responses)
        .filter("score > 0")
        .join(get_current_labels(verdicts), "mail_id", "left_anti")
        .select("mailbox_id", "mail_id", "received_at", "score", "band"),
        "unsettled-mail",
    )
    rank_window = Window.partitionBy("mailbox_id").orderBy(
        desc("score"), desc("received_at"), "mail_id"
    )
    pending_counts = candidates.groupBy("mailbox_id").agg(
        count("*").alias("waiting_count")
    )
    return (
        candidates.withColumn("queue_rank", row_number().over(rank_window))
        .filter(col("queue_rank") <= max_length)
        .select("mailbox_id", "queue_rank", "mail_id", "received_at", "score", "band")
        .join(pending_counts, "mailbox_id")
    )


def compute_review_turnaround(mails: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute mail, review and revision counts and mean time to first verdict per offline band."""
    verdict_struct = struct("decided_at", "verdict_id", "label")
    first = F.min(verdict_struct)
    last = F.max(verdict_struct)
    reviews = verdicts.groupBy("mail_id").agg(
        first["decided_at"].alias("first_decided_at"),
        (~first["label"].eqNullSafe(last["label"])).alias("revised"),
    )
    wait_seconds = (
        unix_micros("first_decided_at") - unix_micros("received_at")
    ) / MICROS_PER_SECOND
    return (
        score_mails(mails, "received_at")
        .join(reviews, "mail_id", "left")
        .groupBy("band")
        .agg(
            count("*").alias("mail_count"),
            count("first_decided_at").alias("reviewed_count"),
            count_if("revised").alias("revised_count"),
            (avg(wait_seconds) / SECONDS_PER_HOUR).alias("mean_wait_hours"),
        )
    )
