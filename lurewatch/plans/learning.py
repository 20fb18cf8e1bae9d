"""Queries that train or inspect the baseline model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lurewatch.jobs import train
from lurewatch.operators import clusters, detectors, evaluation, splits
from lurewatch.operators.baseline import select_top_terms, fit_vocabulary, require_terms
from lurewatch.operators.precedents import find_similar_labelled_mails
from lurewatch.plans.labelled import load_labelled_set, load_and_fit_baseline
from lurewatch.sources.catalog import load, load_all, table_path
from lurewatch.sources.scratch import scratch_path


def baseline_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1000 most frequent training terms with their inverse document frequencies."""
    return select_top_terms(load_labelled_set(spark, data_dir, "train"))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format, L2-normalized TF-IDF for both sets, using the training vocabulary."""
    train_texts, test_texts = (
        load_labelled_set(spark, data_dir, split).withColumn("dataset", lit(split))
        for split in ("train", "test")
    )
    all_texts = train_texts.unionByName(test_texts)
    return fit_vocabulary(train_texts).weights(all_texts, "dataset", "text_id")


def baseline_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's term coefficients and intercept."""
    return (
        load_and_fit_baseline(spark, data_dir)
        .to_frame(spark)
        .select("term", "coefficient")
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's probability and predicted label for each usable test text."""
    predictions = load_and_fit_baseline(spark, data_dir).predict(
        load_labelled_set(spark, data_dir, "test")
    )
    return predictions.select("text_id", "label", "probability", "pred_label")


def baseline_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing terms for each test text that the baseline flags."""
    texts = load_labelled_set(spark, data_dir, "test")
    return load_and_fit_baseline(spark, data_dir).explain(texts, "text_id")


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-readable baseline predictions for the first five test texts."""
    model = load_and_fit_baseline(spark, data_dir)
    return detectors.sample_predictions(
        load_labelled_set(spark, data_dir, "test"), model
    )


def train_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and test the baseline; return one row of sizes, confusion counts and F1."""
    return train.train_and_test(
        spark,
        table_path(data_dir, "train_texts"),
        table_path(data_dir, "test_texts"),
        scratch_path(spark, "training"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70/30 split of the training texts, stratified by label."""
    split_texts = splits.with_stratified_split(load(spark, data_dir, "train_texts"))
    return split_texts.select("text_id", "label", "split")


def split_and_train_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training texts into two CSV datasets, fit on one and predict on the other."""
    output_path = scratch_path(spark, "split-training")
    return train.split_and_train(
        spark, table_path(data_dir, "train_texts"), output_path
    )


def baseline_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's three-fold log loss and F1 at three regularization strengths."""
    return evaluation.cross_validate(load(spark, data_dir, "train_texts"))


def retrain_from_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on earlier analyst-labelled mail and predict on the later mail."""
    return train.retrain(
        spark,
        table_path(data_dir, "mails"),
        table_path(data_dir, "verdicts"),
        scratch_path(spark, "retraining"),
    )


def dual_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both detectors on all stored mail and report which of them flags each mail."""
    mails, responses = load_all(spark, data_dir, "mails", "model_responses")
    return detectors.compare_on_mail(
        mails, load_and_fit_baseline(spark, data_dir), responses
    )


def combined_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test texts with one model trained on both text features and risk factors."""
    return detectors.combined_predictions(
        load_labelled_set(spark, data_dir, "train"),
        load_labelled_set(spark, data_dir, "test"),
    )


def tag_mail_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training set and return each mail's predicted subtype with its risk band."""
    paths = (table_path(data_dir, name) for name in ("train_texts", "mails"))
    return train.tag_mails(spark, *paths, scratch_path(spark, "subtype-tags"))


def similar_reviewed_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar analyst-labelled mails for each unlabelled mail."""
    vocabulary = require_terms(
        fit_vocabulary(load_labelled_set(spark, data_dir, "train"))
    )
    return find_similar_labelled_mails(
        *load_all(spark, data_dir, "mails", "verdicts"), vocabulary
    )


def lure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the phishing training texts into eight clusters by wording, with rule-based scores."""
    return clusters.cluster_lures(load_labelled_set(spark, data_dir, "train"))
