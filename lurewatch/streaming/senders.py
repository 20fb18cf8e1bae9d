"""Monitor senders incrementally: throttle alerts on high-risk mail and detect bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit

from lurewatch.functions import risk
from lurewatch.functions.dates import SECONDS_PER_HOUR, MICROS_PER_SECOND, add_seconds
from lurewatch.functions.risk import Weights
from lurewatch.lexicon import STANDARD_WEIGHTS
from lurewatch.operators.alerts import (
    COOLDOWN_SECONDS,
    throttle_alerts,
    with_covering_alert,
)
from lurewatch.operators.bursts import GAP_SECONDS, with_burst
from lurewatch.operators.frames import union_all
from lurewatch.operators.headers import sender_address
from lurewatch.operators.joins import lookup, prefilter
from lurewatch.operators.scoring import score_mails, filter_high_risk_mails
from lurewatch.sources.scratch import materialize
from lurewatch.streaming.incremental import (
    MAIL_COLUMNS,
    IncrementalJob,
    Period,
    get_covering_periods,
    time_range_filter,
    overlaps_periods,
    is_within_periods,
)

MIN_BURST_MAILS = 3

# Factor by which the lookahead grows on each attempt to find a sender's next inactivity gap.
REACH_GROWTH = 12

_BURST_KEY = ("sender_address", "burst_start")


class HighRiskAlerts(IncrementalJob):
    """Maintains `alerts` for mail in the HIGH band, with at most one alert per sender in any hour.

    A new mail within an existing alert's cooldown only increments its suppressed count. Any other
    can shift the sender's later alerts, but only up to the next gap of over an hour. Only that
    session is reread and recomputed, so a late mail does not force reprocessing of all later mail.
    """

    reads = (*MAIL_COLUMNS, "sender")

    def __init__(
        self, spark: SparkSession, output: str, weights: Weights = STANDARD_WEIGHTS
    ):
        super().__init__(spark, output, "alerts", ["mail_id"], weights)
        self.risky = self.ledger("risky_mail")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        high_risk = filter_high_risk_mails(
            batch_df, sender_address(), "received_at", weights=self.weights
        )
        new_mails = self.risky.admit(high_risk, batch_id, source=batch_df)
        if self.table.exists():
            self._revise(new_mails, batch_id)
        else:
            self.table.write(throttle_alerts(new_mails), batch_id)

    def _revise(self, new_mails: DataFrame, batch_id: int) -> None:
        has_sender = col("sender_address").isNotNull()
        in_range = is_within_periods(
            get_covering_periods(new_mails, "received_at", COOLDOWN_SECONDS),
            "received_at",
        )
        existing = prefilter(
            self.table.read(where=in_range & has_sender), new_mails, "sender_address"
        )
        annotated = materialize(
            with_covering_alert(new_mails.filter(has_sender), existing), "placed-mail"
        )
        affected_mails = self._runs_from(annotated.filter("covered_by IS NULL"))

        # Alerts outside the affected sessions stay valid; only their suppressed count increases.
        suppressed = annotated.dropna(subset="covered_by").join(
            affected_mails, "mail_id", "left_anti"
        )
        increments = suppressed.groupBy(col("covered_by").alias("mail_id")).count()
        updated = existing.join(increments, "mail_id")
        updated = updated.withColumn("suppressed", col("suppressed") + col("count"))

        recomputed = throttle_alerts(
            union_all([affected_mails, new_mails.filter(~has_sender)])
        )
        time_filter = time_range_filter(affected_mails, "received_at")
        stale = self.table.read(
            among=affected_mails.select("mail_id"), where=time_filter
        )
        self.table.write(
            recomputed.unionByName(updated.select(recomputed.columns)),
            batch_id,
            replacing=stale.select(recomputed.columns),
        )

    def _runs_from(self, start_mails: DataFrame) -> DataFrame:
        """Return all high-risk mail from each starting mail up to its sender's next inactivity gap."""
        periods = get_covering_periods(start_mails, "received_at")
        senders = start_mails.select("sender_address").distinct()
        markers = start_mails.select(
            "sender_address", "received_at", col("received_at").alias("opens")
        )
        lookahead = COOLDOWN_SECONDS
        while True:
            lookahead *= REACH_GROWTH
            ranges = [
                Period(first, last + lookahead * MICROS_PER_SECOND)
                for first, last in periods
            ]
            history = _join_affected_senders(
                self.risky.read(where=is_within_periods(ranges, "received_at")), senders
            )
            spans = _as_spans(
                union_all([history, markers]), "received_at", "received_at"
            )
            spans = materialize(with_burst(spans, COOLDOWN_SECONDS), "risky-runs")
            sessions = spans.groupBy(*_BURST_KEY).agg(
                F.min("opens").alias("earliest"),
                (
                    F.max("until")
                    > add_seconds(F.max("opens"), lookahead - COOLDOWN_SECONDS)
                ).alias("goes_on"),
            )
            if sessions.filter("goes_on").isEmpty():
                break
        mails = lookup(spans.filter("opens IS NULL"), sessions, _BURST_KEY).filter(
            "since >= earliest"
        )
        mails = mails.withColumnRenamed("since", "received_at").select(history.columns)
        return materialize(mails, "reopened-mail")


class SenderBursts(IncrementalJob):
    """Sessionizes each sender's mail into `bursts`, including bursts still too small to report.

    New mail is merged with the aggregates of the bursts it may affect, so a long-running burst's
    individual mails are never reread. For exact distinct mailbox counts, `reached` stores one
    timestamp per mailbox per burst.
    """

    reads = (*MAIL_COLUMNS, "sender", "mailbox_id")

    def __init__(
        self, spark: SparkSession, output: str, weights: Weights = STANDARD_WEIGHTS
    ):
        super().__init__(spark, output, "bursts", _BURST_KEY, weights)
        self.seen = self.ledger("seen_mail")
        self.reached = self.side_table("reached")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        scored = score_mails(
            batch_df,
            sender_address(),
            "mailbox_id",
            "received_at",
            weights=self.weights,
        )
        mails = scored.select(
            "mail_id", "sender_address", "mailbox_id", "received_at", "score"
        )
        new_mails = self.seen.admit(
            mails.filter("sender_address IS NOT NULL"), batch_id, source=batch_df
        )
        spans = _as_spans(new_mails, "received_at", "received_at").withColumns(
            {
                "mail_count": lit(1),
                "high_count": risk.is_high_risk().cast("int"),
                "max_score": col("score"),
            }
        )
        affected_bursts = None
        if self.table.exists():
            affected_bursts, deliveries = self._touched_by(new_mails, batch_id)
            burst_spans = _as_spans(affected_bursts, "burst_start", "burst_end")
            spans = union_all(
                [spans, burst_spans, _as_spans(deliveries, "reached_at", "reached_at")]
            )
        by_mailbox = materialize(
            _aggregate_by_mailbox(with_burst(spans)), "burst-mailboxes"
        )
        new_deliveries = by_mailbox.filter("newly_reached").select(
            "sender_address", "mailbox_id", col("until").alias("reached_at")
        )
        self.reached.write(new_deliveries, batch_id)
        self.table.write(
            _aggregate_by_burst(by_mailbox), batch_id, replacing=affected_bursts
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(col("mail_count") >= MIN_BURST_MAILS)

    def _touched_by(
        self, new_mails: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read the bursts that new mail may extend or merge, and the mailbox deliveries around them."""
        senders = new_mails.select("sender_address").distinct()
        mail_periods = get_covering_periods(new_mails, "received_at", GAP_SECONDS)
        bursts = self.table.read(
            among=senders,
            where=overlaps_periods(mail_periods, "burst_start", "burst_end"),
        )
        affected_bursts = materialize(bursts, "reopened-bursts")
        hourly_expr = "explode(sequence(burst_start, burst_end, INTERVAL 1 HOUR)) AS at"
        burst_periods = get_covering_periods(
            affected_bursts.selectExpr(hourly_expr), "at", SECONDS_PER_HOUR
        )
        deliveries = self.reached.read(
            before=batch_id, where=is_within_periods(burst_periods, "reached_at")
        )
        return affected_bursts, _join_affected_senders(
            deliveries, affected_bursts.select("sender_address").distinct()
        )


def _join_affected_senders(state: DataFrame, senders: DataFrame) -> DataFrame:
    """Join stored rows to the affected senders, prefiltering to avoid shuffling other senders' rows."""
    return lookup(
        prefilter(state, senders, "sender_address"), senders, ["sender_address"]
    )


def _as_spans(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return df.withColumns({"since": col(start_col), "until": col(end_col)}).drop(
        start_col, end_col
    )


def _aggregate_by_mailbox(spans: DataFrame) -> DataFrame:
    """Aggregate by burst and mailbox. Stored bursts have no mailbox; only new mail has a `mail_id`."""
    return spans.groupBy(*_BURST_KEY, "mailbox_id").agg(
        F.max("until").alias("until"),
        F.sum("mail_count").alias("mail_count"),
        F.sum("high_count").alias("high_count"),
        F.max("max_score").alias("max_score"),
        bool_and(col("mail_id").isNotNull()).alias("newly_reached"),
    )


def _aggregate_by_burst(by_mailbox: DataFrame) -> DataFrame:
    """Aggregate by burst, dropping groups with no mail count, which belong to unaffected bursts."""
    bursts = by_mailbox.groupBy(*_BURST_KEY).agg(
        F.max("until").alias("burst_end"),
        F.sum("mail_count").alias("mail_count"),
        count("mailbox_id").alias("mailbox_count"),
        F.sum("high_count").alias("high_count"),
        F.max("max_score").alias("max_score"),
    )
    return bursts.filter("mail_count IS NOT NULL")
