"""Measure how added risk factors affect scores and detection quality, in batch or streaming mode.

Factors come from the `added` argument, the `added_factors` section of a weights file, or both.
A weights file must define a weight for each of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lurewatch.factors import AddedFactor
from lurewatch.jobs.inputs import read_mail_records, read_optional, read_responses
from lurewatch.jobs.outputs import write_tables
from lurewatch.operators.factor_trials import trial_metrics, trial_scores
from lurewatch.operators.reports import explode_factors
from lurewatch.operators.scoring import score_mails
from lurewatch.sources.catalog import read_stream
from lurewatch.sources.publish import write_table
from lurewatch.sources.weights import WeightsSource, read_weights
from lurewatch.streaming.factor_scans import FactorScans


def scan_factors(
    spark: SparkSession,
    mails: str,
    output: str,
    responses: str | None = None,
    verdicts: str | None = None,
    weights: WeightsSource = None,
    *,
    added: Sequence[AddedFactor] = (),
) -> DataFrame:
    """Score stored mail with added factors; write `scores`, `breakdown` and `metrics`.

    `breakdown` has one row per mail and factor. `metrics` has precision, recall and F1 for the
    mail labelled in `verdicts`, with and without the added factors.
    """
    factor_weights = read_weights(spark, weights, added)
    responses_df = read_responses(spark, responses)
    scored_mails_df = score_mails(
        read_mail_records(spark, mails), responses=responses_df, weights=factor_weights
    )
    scores_df = trial_scores(
        scored_mails_df, read_optional(spark, verdicts, "verdicts"), factor_weights
    )
    scores_df = write_table(scores_df, f"{output}/scores")
    write_tables(
        output, breakdown=explode_factors(scores_df), metrics=trial_metrics(scores_df)
    )
    return scores_df


def watch_factors(
    spark: SparkSession,
    mails: str,
    output: str,
    responses: str | None = None,
    verdicts: str | None = None,
    every: str | None = None,
    weights: WeightsSource = None,
    *,
    added: Sequence[AddedFactor] = (),
) -> StreamingQuery:
    """Score a mail stream with added factors, writing the same tables as `scan-factors`.

    The query resumes from the previous run on the same output and fails if the factors changed.
    """
    job = FactorScans(
        output,
        read_responses(spark, responses),
        read_optional(spark, verdicts, "verdicts"),
        read_weights(spark, weights, added),
    )
    return job.follow(read_stream(spark, mails, "mails"), every)
