"""Queries that evaluate and tune the rules against analyst verdicts on real mail."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.envelope_factors import add_envelope_factors
from lurewatch.jobs import tune
from lurewatch.operators import corpus, evaluation, weighting
from lurewatch.operators.phrases import propose_phrases
from lurewatch.operators.scoring import score_mails
from lurewatch.operators.verdicts import score_labelled_mails, with_labels
from lurewatch.sources.catalog import load, load_all, table_path
from lurewatch.sources.scratch import scratch_path


def weekly_verdict_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scan's precision, recall and F1 by week and graph source."""
    tables = load_all(spark, data_dir, "mails", "model_responses", "verdicts")
    return evaluation.metrics_by_week(*tables)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at each threshold and flag the best one."""
    return weighting.sweep_thresholds(_count_offline_patterns(spark, data_dir))


def factor_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mail count and phishing rate for each combination of triggered factors."""
    return weighting.describe_patterns(_count_offline_patterns(spark, data_dir))


def factor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each factor's impact by scoring the labelled mail without it."""
    scored_mails = score_labelled_mails(*load_all(spark, data_dir, "mails", "verdicts"))
    return weighting.ablate_factors(weighting.count_patterns(scored_mails))


def keyword_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per keyword to find those that mostly match legitimate mail."""
    return corpus.keyword_quality(*load_all(spark, data_dir, "mails", "verdicts"))


def propose_risk_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose up to 20 phrases that together cover the confirmed phishing missed by the rules."""
    return propose_phrases(*load_all(spark, data_dir, "mails", "verdicts"))


def profile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the configured weight profiles by F1 on the labelled mail."""
    profiles = load(spark, data_dir, "weight_profiles")
    return weighting.rank_profiles(_count_resolved_patterns(spark, data_dir), profiles)


def tune_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten weight sets that best match the analyst verdicts."""
    return tune.tune_weights(spark, *_job_paths(spark, data_dir))


def ablate_added_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test by ablation whether adding address and attachment factors improves the standard set."""
    return tune.ablate_factors(
        spark, *_job_paths(spark, data_dir), add_envelope_factors(spark)
    )


def tune_added_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten tuned weight sets for the standard, address and attachment factors combined."""
    return tune.tune_weights(
        spark, *_job_paths(spark, data_dir), add_envelope_factors(spark)
    )


def learn_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest factor weights by fitting a logistic regression to the analyst verdicts."""
    return weighting.learn_weights(_count_resolved_patterns(spark, data_dir))


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Return the paths of the mails table, the verdicts table and a new output directory."""
    output_path = scratch_path(spark, "tuning")
    return table_path(data_dir, "mails"), table_path(data_dir, "verdicts"), output_path


def _count_offline_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all mails, labelled or not, by offline factor combination."""
    mails, verdicts = load_all(spark, data_dir, "mails", "verdicts")
    return weighting.count_patterns(with_labels(score_mails(mails), verdicts))


def _count_resolved_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled mails by factor combination after applying model responses."""
    mails, responses, verdicts = load_all(
        spark, data_dir, "mails", "model_responses", "verdicts"
    )
    return weighting.count_patterns(
        score_labelled_mails(mails, verdicts, responses=responses)
    )
