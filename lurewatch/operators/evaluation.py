"""Evaluate predictions against labels. All metrics are aggregations with a map-side combine."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    ln,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lurewatch.functions.dates import utc_week
from lurewatch.functions.metrics import (
    CONFUSION_MATRIX_CELLS,
    confusion_counts,
    classification_metrics,
    total,
)
from lurewatch.functions.risk import Weights, rule_label
from lurewatch.operators.baseline import Baseline, fit_baselines
from lurewatch.operators.detectors import rule_probability, with_offline_score
from lurewatch.operators.frames import run_concurrently, single_row, union_all
from lurewatch.operators.ordering import with_running_aggregates
from lurewatch.operators.splits import with_folds
from lurewatch.operators.verdicts import score_labelled_mails
from lurewatch.sources.scratch import materialize

REPORT_DECIMALS = 4
FOLDS = 3
CALIBRATION_BINS = 10
DETECTORS = ("baseline", "rules")

# Multipliers of the baseline's default regularisation penalty to compare in cross-validation.
PENALTY_SETTINGS = {"strong": 10.0, "default": 1.0, "weak": 0.1}


def compute_metrics(
    df: DataFrame, prediction_col: str, *group_cols: Column | str
) -> DataFrame:
    """Compute support, confusion counts, precision, recall and F1, overall or per group."""
    counts = df.groupBy(*group_cols).agg(
        count("*").alias("support"), *confusion_counts(prediction_col)
    )
    return counts.withColumns(classification_metrics())


def metrics_by_prediction(
    df: DataFrame, name_col: str, **predictions: Column
) -> DataFrame:
    """Compute one row of metrics per prediction in a single pass, identified by `name_col`."""
    predictions_df = df.withColumns(
        {f"_{name}": prediction for name, prediction in predictions.items()}
    )
    count_structs = (
        struct(
            lit(name).alias(name_col),
            count("*").alias("support"),
            *confusion_counts(f"_{name}"),
        )
        for name in predictions
    )
    counts = predictions_df.agg(array(*count_structs).alias("lines")).select(
        inline("lines")
    )
    return counts.withColumns(classification_metrics())


def evaluate_rules(scored_df: DataFrame) -> DataFrame:
    """Compute metrics for the rules with and without model responses."""
    offline_prediction = rule_label(col("offline_score"))
    return metrics_by_prediction(
        scored_df, "run_mode", with_model=col("rule_label"), offline=offline_prediction
    )


def metrics_by_subtype(df: DataFrame, prediction_col: str) -> DataFrame:
    """Compute metrics for each subtype that has both classes; empty without a `subtype` column."""
    if "subtype" not in df.columns:
        df = df.withColumn("subtype", lit(None).cast("string"))
    return (
        df.filter(col("subtype").isNotNull())
        .groupBy("subtype")
        .agg(
            F.min("text_id").alias("first_text_id"),
            count("*").alias("support"),
            *confusion_counts(prediction_col),
        )
        .filter("tp + fn > 0 AND fp + tn > 0")
        .withColumns(classification_metrics())
    )


def comparison_report(predictions_df: DataFrame) -> DataFrame:
    """Build numbered report rows for the baseline, the rules, then the rules per subtype."""
    overall_metrics = metrics_by_prediction(
        predictions_df, "section", baseline=col("pred_label"), rules=col("rule_label")
    )
    subtype_metrics = metrics_by_subtype(predictions_df, "rule_label").withColumn(
        "section", lit("subtype")
    )
    section_no = array_position(lit([*DETECTORS, "subtype"]), col("section"))
    # An unpartitioned window is safe here because there is only one row per report line.
    report_window = Window.orderBy(section_no, "first_text_id")
    return union_all([overall_metrics, subtype_metrics]).select(
        row_number().over(report_window).alias("line_no"),
        "section",
        "subtype",
        "support",
        *(
            F.round(name, REPORT_DECIMALS).alias(name)
            for name in classification_metrics()
        ),
    )


def metrics_by_dataset(
    files: DataFrame, records: DataFrame, model: Baseline, weights: Weights
) -> DataFrame:
    """Compute both detectors' metrics for each validated CSV file from its parsed records."""
    is_valid = col("status") == "ok"
    predictions_df = model.predict(with_offline_score(records, weights)).withColumns(
        {
            "label": when(is_valid, col("label")),
            "rule_label": rule_label(col("offline_score")),
        }
    )
    metric_exprs = {
        **classification_metrics("rule_"),
        **classification_metrics("baseline_"),
    }
    metrics = (
        predictions_df.groupBy("dataset_id")
        .agg(
            count_if(is_valid).alias("support"),
            count_if(~is_valid).alias("bad_rows"),
            *confusion_counts("rule_label", "rule_"),
            *confusion_counts("pred_label", "baseline_"),
        )
        .withColumns(metric_exprs)
    )
    is_accepted = col("reason").isNull()
    metric_cols = ("support", "bad_rows", *metric_exprs)
    return (
        files.select("dataset_id", "reason")
        .join(metrics, "dataset_id", "left")
        .select(
            "dataset_id",
            when(is_accepted, "evaluated").otherwise("rejected").alias("status"),
            *(when(is_accepted, zeroifnull(name)).alias(name) for name in metric_cols),
        )
    )


def metrics_by_week(
    mails: DataFrame, responses: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Evaluate the full scan against analyst labels, by week received and graph source."""
    week = utc_week("received_at").alias("week_start")
    labelled_df = score_labelled_mails(mails, verdicts, week, responses=responses)
    predictions_df = labelled_df.withColumn("rule_label", rule_label(col("score")))
    return compute_metrics(predictions_df, "rule_label", "week_start", "graph_source")


def ranking_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute exact ROC AUC, average precision and Brier score for both detectors.

    Rows are first counted per distinct probability. Cumulative sums in descending order then give
    the number of rows of each class above each threshold, which avoids pairwise comparisons.
    """
    threshold_counts = (
        _unpivot_detectors(predictions_df)
        .groupBy("detector", "p")
        .agg(F.sum("label").alias("pos"), F.sum(1 - col("label")).alias("neg"))
        .withColumn("descending", -col("p"))
    )
    cumulative_counts = with_running_aggregates(
        threshold_counts,
        ["detector"],
        ["descending"],
        {"pos_above": "pos", "neg_above": "neg"},
    )
    p, pos, neg, pos_above, neg_above = map(
        col, ("p", "pos", "neg", "pos_above", "neg_above")
    )
    positives, negatives = total("pos"), total("neg")
    mann_whitney_u = F.sum(neg * (pos_above + pos / 2))
    precision_sum = F.sum(
        pos * ((pos_above + pos) / (pos_above + pos + neg_above + neg))
    )
    squared_error = F.sum(pos * (1 - p) ** 2 + neg * p**2)
    has_both_classes = (positives > 0) & (negatives > 0)
    # Placeholder rows keep both detectors in the output even when the input is empty.
    detector_names = explode(lit(list(DETECTORS))).alias("detector")
    return (
        union_all(
            [
                cumulative_counts,
                single_row(predictions_df.sparkSession).select(detector_names),
            ]
        )
        .groupBy("detector")
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            when(has_both_classes, mann_whitney_u / positives / negatives).alias(
                "roc_auc"
            ),
            when(has_both_classes, precision_sum / positives).alias(
                "average_precision"
            ),
            try_divide(squared_error, positives + negatives).alias("brier"),
        )
    )


def calibration(predictions_df: DataFrame) -> DataFrame:
    """Compare mean probability with the observed phishing rate per 0-indexed probability bin."""
    bin_index = least(floor(col("p") * CALIBRATION_BINS), lit(CALIBRATION_BINS - 1))
    return (
        _unpivot_detectors(predictions_df)
        .groupBy("detector", bin_index.cast("int").alias("bin"))
        .agg(
            count("*").alias("support"),
            avg("p").alias("mean_probability"),
            avg("label").alias("phishing_share"),
        )
    )


def cross_validate(texts: DataFrame) -> DataFrame:
    """Compute the baseline's held-out log loss and F1 for each fold and penalty setting."""
    folds_df = materialize(
        with_folds(texts.select("text_id", "text", "label"), FOLDS), "folds"
    )

    def fit_and_predict_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        models = fit_baselines(
            folds_df.filter(~is_held_out), list(PENALTY_SETTINGS.values())
        )
        return union_all(
            model.predict(folds_df.filter(is_held_out)).withColumn(
                "setting", lit(setting)
            )
            for setting, model in zip(PENALTY_SETTINGS, models, strict=True)
        )

    probability = col("probability")
    likelihood = when(col("label") == 1, probability).otherwise(1 - probability)
    return (
        union_all(
            run_concurrently(texts.sparkSession, fit_and_predict_fold, range(FOLDS))
        )
        .groupBy("setting", "fold")
        .agg(
            (folds_df.count() - count("*")).alias("train_rows"),
            count("*").alias("test_rows"),
            avg(-ln(likelihood)).alias("log_loss"),
            *confusion_counts(),
        )
        .withColumn("f1", classification_metrics()["f1"])
        .drop(*CONFUSION_MATRIX_CELLS)
    )


def _unpivot_detectors(predictions_df: DataFrame) -> DataFrame:
    """Unpivot to one row per text and detector, with `label`, `detector` and probability `p`."""
    wide_df = predictions_df.select("label", "probability", rule_probability()).toDF(
        "label", *DETECTORS
    )
    return wide_df.unpivot("label", DETECTORS, "detector", "p")
