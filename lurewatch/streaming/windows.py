"""Hourly counts of streaming mail by risk band."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, when, window

from lurewatch.functions import risk
from lurewatch.functions.dates import SECONDS_PER_HOUR, truncate_to_utc_hour
from lurewatch.functions.risk import Weights
from lurewatch.lexicon import STANDARD_WEIGHTS
from lurewatch.operators.headers import with_sent_time
from lurewatch.operators.scoring import score_mails, with_offline_score
from lurewatch.streaming.incremental import MAIL_COLUMNS, IncrementalJob, add_counts

LATE_AFTER_SECONDS = SECONDS_PER_HOUR


class BandWindows(IncrementalJob):
    """Maintain the `band_windows` table: counts by received hour and band, including late mail."""

    reads = MAIL_COLUMNS

    def __init__(
        self, spark: SparkSession, output: str, weights: Weights = STANDARD_WEIGHTS
    ):
        super().__init__(
            spark, output, "band_windows", ["window_start", "band"], weights
        )
        self.seen = self.ledger("seen_mail")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_mails(
            batch_df, "received_at", _has_links(), weights=self.weights
        )
        events_df = scored_df.select(
            "mail_id", "received_at", "has_links", "score", "band"
        )
        new_events_df = self.seen.admit(events_df, batch_id, source=batch_df)
        hour = truncate_to_utc_hour("received_at").alias("window_start")
        add_counts(
            self.table,
            new_events_df.groupBy(hour, "band").agg(*_volume_aggregates()),
            batch_id,
        )


class SentWindows(IncrementalJob):
    """Maintain the `sent_windows` table: mail counts by Date header hour and band.

    Undated, future-dated and late mail is recorded in `set_aside`. Lateness is determined from
    each mail's own delay. With a watermark on the sender's timestamp, one forged date could cause
    all correctly dated mail to be dropped.
    """

    reads = (*MAIL_COLUMNS, "date_header")

    def __init__(
        self, spark: SparkSession, output: str, weights: Weights = STANDARD_WEIGHTS
    ):
        super().__init__(spark, output, "sent_windows", ["window_start"], weights)
        self.seen = self.ledger("seen_mail")
        self.set_aside = self.side_table("set_aside")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        delay = col("delay_seconds")
        reason = col("reason")
        scored_df = score_mails(
            batch_df, "received_at", "date_header", weights=self.weights
        )
        events_df = with_sent_time(scored_df).select(
            "mail_id",
            "received_at",
            "sent_at",
            "band",
            when(delay.isNull(), "undated")
            .when(delay < 0, "future_dated")
            .when(delay > LATE_AFTER_SECONDS, "late")
            .alias("reason"),
        )
        new_events_df = self.seen.admit(events_df, batch_id, source=batch_df)
        self.set_aside.write(new_events_df.filter(reason.isNotNull()), batch_id)
        counts_df = (
            new_events_df.filter(reason.isNull() | (reason == "late"))
            .groupBy(truncate_to_utc_hour("sent_at").alias("window_start"))
            .agg(
                *risk.band_counts(when(reason.isNull(), col("band"))),
                count("reason").alias("late_count"),
            )
        )
        add_counts(self.table, counts_df, batch_id)


def watermarked_band_windows(
    mails: DataFrame, watermark_delay: str, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Compute the `BandWindows` counts as a native streaming aggregation for any sink and trigger.

    This needs no tables and keeps state bounded, but drops mail that is more than
    `watermark_delay` (such as '3 days') behind the latest mail seen.
    """
    return (
        with_offline_score(mails, weights)
        .select("mail_id", "received_at", _has_links(), "score", "band")
        .withWatermark("received_at", watermark_delay)
        .dropDuplicates(["mail_id", "received_at"])
        .groupBy(window("received_at", "1 hour"), "band")
        .agg(*_volume_aggregates())
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def _has_links() -> Column:
    return (size("links") > 0).alias("has_links")


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("mail_count"),
        F.sum("score").alias("score_sum"),
        count_if("has_links").alias("with_links"),
    ]
