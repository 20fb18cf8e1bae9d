"""Derive current labels from the log of analyst decisions, corrections and withdrawals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from lurewatch.functions.risk import Weights
from lurewatch.lexicon import STANDARD_WEIGHTS
from lurewatch.operators.datasets import LABELS
from lurewatch.operators.joins import prefilter
from lurewatch.operators.scoring import score_mails


def latest_verdict(*fields: str) -> Column:
    """Build an aggregate returning the latest verdict's `decided_at`, `verdict_id` and `fields`."""
    return F.max(struct("decided_at", "verdict_id", *fields))


def has_decision() -> Column:
    """Check whether `label` is a decision; any other value withdraws earlier decisions."""
    return coalesce(col("label").isin(*LABELS), lit(False))


def get_current_labels(verdicts: DataFrame) -> DataFrame:
    """Return `mail_id`, `label` and `decided_at` for mails whose latest verdict is a decision."""
    latest = verdicts.groupBy("mail_id").agg(latest_verdict("label").alias("verdict"))
    return latest.select("mail_id", "verdict.label", "verdict.decided_at").filter(
        has_decision()
    )


def prefilter_labelled_mails(mails: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return a superset of the labelled mails without shuffling any text."""
    return prefilter(mails, verdicts, "mail_id")


def score_labelled_mails(
    mails: DataFrame,
    verdicts: DataFrame,
    *passthrough_cols: Column | str,
    responses: DataFrame | None = None,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Run `score_mails` on the mails that have a current label, and add that `label`."""
    if responses is not None:
        responses = prefilter(responses, verdicts, "mail_id")
    scored_mails = score_mails(
        prefilter_labelled_mails(mails, verdicts),
        *passthrough_cols,
        responses=responses,
        weights=weights,
    )
    return scored_mails.join(
        get_current_labels(verdicts).select("mail_id", "label"), "mail_id"
    )


def with_labels(scored_mails: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add the current `label` and its `decided_at`; both are null for unlabelled mails."""
    return scored_mails.join(get_current_labels(verdicts), "mail_id", "left")
