"""Compare the rule-based detector and the baseline classifier on labelled texts and stored mail."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, length, lit, when

from lurewatch.factors import get_factor_names
from lurewatch.functions import risk
from lurewatch.functions.risk import Weights
from lurewatch.functions.text import classifier_text, preview
from lurewatch.lexicon import FACTOR_NAMES, STANDARD_WEIGHTS
from lurewatch.operators import scoring
from lurewatch.operators.baseline import Baseline, fit_vocabulary, require_terms
from lurewatch.operators.frames import deduplicate_mails, repartition_if_small
from lurewatch.operators.intent import texts_as_mails
from lurewatch.operators.logistic import fit_logistic, predicted_label

PREVIEW_ROWS = 5

# Class names for labels 0 and 1.
CLASS_NAMES = ("Legitimate", "Phishing")


def with_offline_score(
    texts: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add the heuristic factors of each `text` and their `offline_score`."""
    factors = scoring.with_heuristic_factors(texts_as_mails(texts), weights)
    offline_score = risk.score(weights).alias("offline_score")
    return factors.select(
        *texts.columns, *scoring.get_scoring_columns(weights), offline_score
    )


def with_rule_score(texts: DataFrame, responses: DataFrame | None = None) -> DataFrame:
    """Add `offline_score`, plus the `score` and `rule_label` after applying model responses."""
    return _with_rule_label(with_resolved_factors(texts, responses), STANDARD_WEIGHTS)


def with_resolved_factors(
    texts: DataFrame, responses: DataFrame | None, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add each text's factors, using the model's graph where its response is valid."""
    scored = with_offline_score(repartition_if_small(texts), weights)
    return _override_with_model(scored, responses, texts.select("text_id"), weights)


def rule_probability() -> Column:
    """Scale the rule-based `score` to a probability."""
    return col("score") / risk.MAX_SCORE


def with_both_detectors(
    texts: DataFrame,
    model: Baseline,
    responses: DataFrame | None = None,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Add the columns of `Baseline.predict` and `with_rule_score` in one pass over the texts."""
    scored = with_offline_score(model.predict(repartition_if_small(texts)), weights)
    resolved = _override_with_model(scored, responses, texts.select("text_id"), weights)
    return _with_rule_label(resolved, weights)


def with_classifier_text(mails: DataFrame) -> DataFrame:
    """Add the `text` column used as input to the baseline classifier."""
    return mails.withColumn("text", classifier_text("subject", "body_text"))


def compare_on_mail(
    mails: DataFrame, model: Baseline, responses: DataFrame | None
) -> DataFrame:
    """Score each mail with both detectors and report which of them flag it."""
    predictions = model.predict(with_classifier_text(repartition_if_small(mails)))
    factors = scoring.with_heuristic_factors(predictions).select(
        "mail_id",
        length("text").cast("bigint").alias("text_chars"),
        "probability",
        *FACTOR_NAMES
    )
    scored = scoring.with_score(
        scoring.resolve_factors(deduplicate_mails(factors), responses)
    )
    flagged_by = _detector_category(
        predicted_label() == 1, risk.rule_label(col("score")) == 1
    )
    return scored.select(
        "mail_id", "text_chars", "probability", "score", flagged_by.alias("flagged_by")
    )


def find_misclassified(
    texts: DataFrame, model: Baseline, responses: DataFrame | None
) -> DataFrame:
    """Return the texts misclassified by at least one detector, and which detector was wrong."""
    scored = with_both_detectors(
        texts.withColumn("preview", preview("text")), model, responses
    )
    misclassified_by = _detector_category(
        col("pred_label") != col("label"), col("rule_label") != col("label")
    )
    return scored.select(
        "text_id",
        "label",
        "subtype",
        "probability",
        "score",
        misclassified_by.alias("wrong"),
        "preview",
    ).filter(col("wrong") != "neither")


def sample_predictions(texts: DataFrame, model: Baseline) -> DataFrame:
    """Return baseline predictions with class names for the first `PREVIEW_ROWS` texts."""
    class_names = lit(list(CLASS_NAMES))
    return model.predict(texts.orderBy("text_id").limit(PREVIEW_ROWS)).select(
        "text_id",
        preview("text").alias("preview"),
        get(class_names, "label").alias("true_class"),
        "probability",
        get(class_names, "pred_label").alias("pred_class"),
    )


def combined_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit one model on the text features and the five factors, and apply it to the test texts."""
    vocabulary = require_terms(fit_vocabulary(train))
    assembler = VectorAssembler(
        inputCols=["words", *FACTOR_NAMES], outputCol="features"
    )
    metadata = {"ml_attr": {"num_attrs": len(vocabulary.terms)}}

    def with_features(texts: DataFrame) -> DataFrame:
        vectors = vocabulary.vectorize(with_offline_score(repartition_if_small(texts)))
        text_features = vectors.withColumnRenamed("features", "words").withMetadata(
            "words", metadata
        )
        return assembler.transform(text_features)

    [model] = fit_logistic(
        with_features(train), len(vocabulary.terms) + len(FACTOR_NAMES)
    )
    predictions = model.predict(with_features(test))
    return predictions.select(
        "text_id", "label", "offline_score", "probability", "pred_label"
    )


def _override_with_model(
    scored: DataFrame,
    responses: DataFrame | None,
    ids: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Apply model responses to the factors, using `text_id` as the response log's `mail_id` key."""
    as_mail = scored.withColumn("mail_id", col("text_id"))
    return scoring.resolve_factors(
        as_mail, responses, ids.toDF("mail_id"), weights
    ).drop("mail_id")


def _with_rule_label(factors: DataFrame, weights: Weights) -> DataFrame:
    scored = factors.withColumn("score", risk.score(weights)).drop(
        *get_factor_names(weights)
    )
    return scored.withColumn("rule_label", risk.rule_label(col("score")))


def _detector_category(by_baseline: Column, by_rules: Column) -> Column:
    return (
        when(by_baseline & by_rules, "both")
        .when(by_baseline, "baseline")
        .when(by_rules, "rules")
        .otherwise("neither")
    )
