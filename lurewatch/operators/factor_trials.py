"""Measure how added factors affect mail scores and metrics against analyst labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from lurewatch.functions import risk
from lurewatch.functions.metrics import CONFUSION_MATRIX_CELLS, classification_metrics
from lurewatch.functions.risk import Weights
from lurewatch.operators.evaluation import metrics_by_prediction
from lurewatch.operators.reports import factor_details
from lurewatch.operators.verdicts import with_labels


def trial_scores(
    scored_df: DataFrame, verdicts: DataFrame, weights: Weights
) -> DataFrame:
    """Return each mail's `factors` breakdown and its score with and without the added factors.

    Labelled mails also get their `label` and their confusion matrix cell as `outcome`.
    """
    return with_labels(scored_df, verdicts).select(
        "mail_id",
        "graph_source",
        factor_details(weights).alias("factors"),
        risk.score(dict(weights)).alias("standard_score"),
        "score",
        "band",
        "label",
        _confusion_outcome(risk.rule_label(col("score"))).alias("outcome"),
    )


def trial_metrics(
    scores: DataFrame, previous_metrics: DataFrame | None = None
) -> DataFrame:
    """Compute metrics on labelled mails for each `factor_set`: 'standard' and 'with_added'.

    Counts from `previous_metrics`, which must cover different mails, are added to the totals.
    """
    metrics = metrics_by_prediction(
        scores.filter("label IS NOT NULL"),
        "factor_set",
        standard=risk.rule_label(col("standard_score")),
        with_added=risk.rule_label(col("score")),
    )
    if previous_metrics is None:
        return metrics
    counts = (F.sum(name).alias(name) for name in ("support", *CONFUSION_MATRIX_CELLS))
    return (
        metrics.unionByName(previous_metrics)
        .groupBy("factor_set")
        .agg(*counts)
        .withColumns(classification_metrics())
    )


def _confusion_outcome(prediction: Column) -> Column:
    cells = (
        when((col("label") == true_label) & (prediction == pred_label), name)
        for name, (true_label, pred_label) in CONFUSION_MATRIX_CELLS.items()
    )
    return coalesce(*cells)
