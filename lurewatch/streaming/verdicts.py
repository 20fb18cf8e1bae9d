"""Streaming jobs that process analyst verdicts, including corrections and withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, greatest, try_divide

from lurewatch.functions.metrics import total
from lurewatch.functions.risk import Weights
from lurewatch.lexicon import STANDARD_WEIGHTS
from lurewatch.operators.frames import union_all
from lurewatch.operators.scoring import score_mails
from lurewatch.operators.verdicts import has_decision, latest_verdict
from lurewatch.schemas import TABLE_SCHEMAS
from lurewatch.streaming.incremental import IncrementalJob, upsert_aggregates

_LABELS_SCHEMA = (
    "mail_id bigint, verdict_id bigint, decided_at timestamp, label int, subtype string, "
    "verdict_count bigint, disputed boolean"
)
_JUDGED_MAIL_SCHEMA = (
    "mail_id bigint, band string, verdict struct<decided_at: timestamp, verdict_id: bigint, "
    "label: int>, label_before int"
)


class CurrentLabels(IncrementalJob):
    """Maintain the `labels` table: the latest verdict for each reviewed mail.

    All verdicts are stored in `history`, which uses the same `mail_id` buckets. Each batch is
    merged into the affected buckets and their labels are recomputed. A withdrawal therefore
    deletes the mail's label, and a late-arriving older verdict cannot restore it.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "labels")
        self.history = self.bucket_folders("history", TABLE_SCHEMAS["verdicts"])
        self.table = self.bucket_folders("labels", _LABELS_SCHEMA)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_buckets = self.history.touched_by(batch_df)
        history_df = self.history.read(affected_buckets)
        self.history.write(
            history_df.union(batch_df.select(history_df.columns)).distinct(), batch_id
        )
        latest = latest_verdict("label", "subtype")
        by_mail = self.history.read(affected_buckets).groupBy("mail_id")
        labels_df = by_mail.agg(
            *(
                latest[f].alias(f)
                for f in ("verdict_id", "decided_at", "label", "subtype")
            ),
            count("*").alias("verdict_count"),
            expr("bool_or(label <=> 0) AND bool_or(label <=> 1)").alias("disputed"),
        )
        self.table.write(labels_df.filter(has_decision()), batch_id, affected_buckets)


class LiveMetrics(IncrementalJob):
    """Maintain the `band_metrics` table: the confirmed phishing rate of stored mail per risk band.

    The first batch scores the mail and writes it to `judged_mail`. Each batch of verdicts then
    applies a delta for the affected buckets: their current counts minus their previous counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        mails: DataFrame,
        weights: Weights = STANDARD_WEIGHTS,
    ):
        super().__init__(spark, output, "band_metrics", ["band"], weights)
        self.mails = self.bucket_folders(
            "judged_mail", _JUDGED_MAIL_SCHEMA, sized_for=mails
        )
        self.bands = score_mails(mails, weights=weights).select("mail_id", "band")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_buckets = self.mails.touched_by(batch_df)
        stored_df = self.mails.read(affected_buckets)
        if not self.mails.exists():
            stored_df = union_all([stored_df, self.bands])
        latest_df = batch_df.groupBy("mail_id").agg(
            latest_verdict("label").alias("offered")
        )
        updated_df = stored_df.join(latest_df, "mail_id", "left").withColumns(
            {
                "verdict": greatest("verdict", "offered"),
                "label_before": col("verdict.label"),
            }
        )
        self.mails.write(updated_df.drop("offered"), batch_id)
        deltas_df = self.mails.read(affected_buckets).selectExpr(
            "band",
            "int(verdict.label <=> 1) - int(label_before <=> 1) AS phishing_count",
            "int(verdict.label <=> 0) - int(label_before <=> 0) AS legitimate_count",
        )
        phishing = total("phishing_count")
        legitimate = total("legitimate_count")
        metrics = {
            "phishing_count": phishing,
            "legitimate_count": legitimate,
            "phishing_share": try_divide(phishing, phishing + legitimate),
        }
        upsert_aggregates(
            self.table,
            deltas_df,
            batch_id,
            metrics,
            deleted=col("phishing_share").isNull(),
        )
