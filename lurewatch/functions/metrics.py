"""Confusion matrix counts and classification metrics. The positive class is phishing (label 1)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

# (true label, predicted label) for each cell of the confusion matrix.
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(
    prediction_col: str = "pred_label", prefix: str = ""
) -> list[Column]:
    """Return tp, fp, fn and tn aggregates comparing `prediction_col` with the `label` column."""
    return [
        expr(f"count_if(label = {actual} AND `{prediction_col}` = {predicted})").alias(
            prefix + cell
        )
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def classification_metrics(prefix: str = "") -> dict[str, Column]:
    """Compute precision, recall and F1 from the columns produced by `confusion_counts`."""
    tp, fp, fn = (col(prefix + cell) for cell in ("tp", "fp", "fn"))
    return {
        f"{prefix}precision": safe_divide(tp, tp + fp),
        f"{prefix}recall": safe_divide(tp, tp + fn),
        f"{prefix}f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by `where`. Return 0 if no rows match."""
    count = col(count) if isinstance(count, str) else count
    return coalesce(F.sum(count if where is None else when(where, count)), lit(0))
