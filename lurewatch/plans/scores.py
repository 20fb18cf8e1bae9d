"""Queries that score stored mail and explain the scores."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.factors import AddedFactor
from lurewatch.functions.addresses import address
from lurewatch.jobs import factors, scan, tune
from lurewatch.lexicon import FACTOR_NAMES
from lurewatch.operators.evasion import find_obfuscated_mails
from lurewatch.operators.headers import domains_differ
from lurewatch.operators.reports import explain_scores, format_factors
from lurewatch.operators.scoring import score_mails
from lurewatch.sources.catalog import load, table_path
from lurewatch.sources.scratch import scratch_path
from lurewatch.sources.tables import read_table


def scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable report of each mail's headers, score, factors, links and intent."""
    return scan.report_mails(
        spark,
        table_path(data_dir, "mails"),
        scratch_path(spark, "report"),
        responses=table_path(data_dir, "model_responses"),
    )


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mail's five risk factors offline."""
    return score_mails(load(spark, data_dir, "mails")).select("mail_id", *FACTOR_NAMES)


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mail's offline risk score (0 to 100) and band."""
    return score_mails(load(spark, data_dir, "mails")).select(
        "mail_id", "score", "band"
    )


def factor_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each factor's weight, contribution and status per mail, using model responses."""
    responses = load(spark, data_dir, "model_responses")
    return explain_scores(
        score_mails(load(spark, data_dir, "mails"), responses=responses)
    )


def scan_with_added_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed mail with a sixth factor for mismatched sender and Reply-To domains."""
    output_path = scratch_path(spark, "added-factor")
    reply_mismatch = AddedFactor(
        "reply_mismatch",
        20,
        lambda: domains_differ(address("sender"), address("reply_to")),
    )
    factors.watch_factors(
        spark,
        table_path(data_dir, "mails"),
        output_path,
        responses=table_path(data_dir, "model_responses"),
        verdicts=table_path(data_dir, "verdicts"),
        added=[reply_mismatch],
    ).awaitTermination()
    scores = read_table(spark, f"{output_path}/scores")
    return scores.withColumn("factors", format_factors()).drop("label", "batch")


def disguised_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mail evading the rules with invisible characters, unusual whitespace or homoglyphs."""
    return find_obfuscated_mails(load(spark, data_dir, "mails"))


def whole_word_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mail's default score with its score under whole-word matching."""
    output_path = scratch_path(spark, "whole-words")
    return scan.score_whole_words(spark, table_path(data_dir, "mails"), output_path)


def rescore_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore mail under each weight profile and report the transitions between bands."""
    return tune.rescore(
        spark,
        table_path(data_dir, "mails"),
        table_path(data_dir, "weight_profiles"),
        scratch_path(spark, "rescore"),
    )


def custom_factor_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each mail after adding the user-defined factors from the `custom_factors` table."""
    return scan.score_custom(
        spark,
        table_path(data_dir, "mails"),
        table_path(data_dir, "custom_factors"),
        scratch_path(spark, "custom-scores"),
    )
