"""Queries that evaluate the detectors on labelled texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurewatch.jobs import evaluate
from lurewatch.operators import detectors, evaluation
from lurewatch.operators.drift import weekly_drift
from lurewatch.operators.significance import compare_detectors
from lurewatch.plans.labelled import load_labelled_set, load_and_fit_baseline
from lurewatch.sources.catalog import load, table_path
from lurewatch.sources.scratch import scratch_path
from lurewatch.sources.tables import read_table


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and the rules on the test set, with rule metrics by subtype."""
    return evaluate.evaluate(
        spark,
        table_path(data_dir, "test_texts"),
        scratch_path(spark, "evaluation"),
        train=table_path(data_dir, "train_texts"),
        responses=table_path(data_dir, "model_responses"),
    )


def evaluate_without_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a baseline trained on a sample of the test set itself."""
    output_path = scratch_path(spark, "self-evaluation")
    evaluate.evaluate(spark, table_path(data_dir, "test_texts"), output_path)
    predictions = read_table(spark, f"{output_path}/predictions")
    return predictions.select(
        "text_id", "label", "in_training", "probability", "pred_label"
    )


def evaluate_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for both detectors on each input CSV file."""
    return evaluate.evaluate_files(
        spark,
        table_path(data_dir, "dataset_files"),
        table_path(data_dir, "train_texts"),
        scratch_path(spark, "file-evaluation"),
    )


def evaluate_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules on the test set for each weight profile, overall and by subtype."""
    return evaluate.evaluate_weights(
        spark,
        table_path(data_dir, "test_texts"),
        table_path(data_dir, "weight_profiles"),
        scratch_path(spark, "weight-evaluation"),
        responses=table_path(data_dir, "model_responses"),
    )


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly vocabulary drift between incoming mail and the baseline's training set."""
    return weekly_drift(
        load_labelled_set(spark, data_dir, "train"), load(spark, data_dir, "mails")
    )


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based score, probability and predicted label for each usable test text."""
    return _score_with_rules(spark, data_dir).select(
        "text_id",
        "label",
        "graph_source",
        "score",
        detectors.rule_probability().alias("probability"),
        col("rule_label").alias("pred_label"),
        "offline_score",
    )


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule precision, recall and F1 on the test set, with and without model responses."""
    return evaluation.evaluate_rules(_score_with_rules(spark, data_dir))


def subtype_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule precision, recall and F1 for each subtype that has both classes."""
    return evaluation.metrics_by_subtype(
        _score_with_rules(spark, data_dir), "rule_label"
    )


def detector_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent ranking and calibration metrics for both detectors."""
    return evaluation.ranking_metrics(_score_with_both_detectors(spark, data_dir))


def detector_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed phishing rate in each of ten probability bins for both detectors."""
    return evaluation.calibration(_score_with_both_detectors(spark, data_dir))


def detector_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the rules and the baseline differ significantly, overall and by subtype."""
    return compare_detectors(_score_with_both_detectors(spark, data_dir))


def misjudged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test texts misclassified by one or both detectors."""
    return detectors.find_misclassified(
        load_labelled_set(spark, data_dir, "test"),
        load_and_fit_baseline(spark, data_dir),
        load(spark, data_dir, "model_responses"),
    )


def _score_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = load(spark, data_dir, "model_responses")
    return detectors.with_rule_score(
        load_labelled_set(spark, data_dir, "test"), responses
    )


def _score_with_both_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.with_both_detectors(
        load_labelled_set(spark, data_dir, "test"),
        load_and_fit_baseline(spark, data_dir),
        load(spark, data_dir, "model_responses"),
    )
