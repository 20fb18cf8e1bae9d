"""Test whether the two detectors differ significantly, using a paired bootstrap (Efron, 1979).

A text's label and two predictions place it in one of eight contingency table cells, and every
metric depends only on the cell counts. Resampling the texts is therefore equivalent to drawing
those counts from a multinomial distribution, so one aggregation supports any number of resamples.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, expr, inline, when
from pyspark.sql.pandas.types import from_arrow_type

NUM_RESAMPLES = 20_000
CONFIDENCE_LEVEL = 0.95
METRICS = ("precision", "recall", "f1")

_STAT_COLUMNS = ("baseline_value", "rules_value", "gap", "gap_low", "gap_high")
_METRIC_ROWS_TYPE = pa.list_(
    pa.struct({"metric": pa.string(), **dict.fromkeys(_STAT_COLUMNS, pa.float64())})
)


def compare_detectors(predictions: DataFrame) -> DataFrame:
    """Return each metric's gap (rules minus baseline), its confidence interval and the `winner`.

    Results are reported overall and for each subtype that has both classes. Resampling is seeded
    with the cell counts, so the result does not depend on row order.
    """
    cell_aggs = (
        expr(
            f"count_if(label = {label} AND pred_label = {baseline} AND rule_label = {rules})"
        )
        for label, baseline, rules in product((0, 1), repeat=3)
    )
    group_expr = (
        "stack(2, 'overall', '(all)', 'subtype', subtype) AS (section, subtype)"
    )
    counts = (
        predictions.selectExpr("label", "pred_label", "rule_label", group_expr)
        .where("subtype IS NOT NULL")
        .groupBy("section", "subtype")
        .agg(
            array(*cell_aggs).alias("cells"),
            count("*").alias("support"),
            (F.min("label") < F.max("label")).alias("has_both_classes"),
        )
        .where("section = 'overall' OR has_both_classes")
    )

    def compute_metrics(confusion: np.ndarray) -> np.ndarray:
        """Compute precision, recall and F1 from confusion matrices shaped (..., label, prediction)."""
        tp = confusion[..., 1, 1]
        fp = confusion[..., 0, 1]
        fn = confusion[..., 1, 0]
        return np.stack([tp, tp, 2 * tp]) / np.maximum(
            [tp + fp, tp + fn, 2 * tp + fp + fn], 1
        )

    def bootstrap_group(cell_counts: list[int]) -> list[tuple]:
        observed = np.array(cell_counts)
        support = sum(cell_counts)
        resamples = np.random.default_rng(cell_counts).multinomial(
            support, observed / support, NUM_RESAMPLES
        )
        tables = np.vstack([observed, resamples]).reshape(-1, 2, 2, 2)
        baseline = compute_metrics(tables.sum(axis=3))
        rules = compute_metrics(tables.sum(axis=2))
        gaps = rules - baseline
        quantiles = [(1 - CONFIDENCE_LEVEL) / 2, (1 + CONFIDENCE_LEVEL) / 2]
        interval = np.quantile(gaps[:, 1:], quantiles, axis=1, method="inverted_cdf")
        return list(
            zip(
                METRICS, baseline[:, 0], rules[:, 0], gaps[:, 0], *interval, strict=True
            )
        )

    @arrow_udf(from_arrow_type(_METRIC_ROWS_TYPE))
    def bootstrap(groups: pa.Array) -> pa.Array:
        return pa.array(map(bootstrap_group, groups.to_pylist()), _METRIC_ROWS_TYPE)

    winner = when(col("gap_low") > 0, "rules").when(col("gap_high") < 0, "baseline")
    return (
        counts.select("*", inline(bootstrap("cells")))
        .select("section", "subtype", "metric", "support", *_STAT_COLUMNS)
        .withColumn("winner", winner.otherwise("undecided"))
    )
