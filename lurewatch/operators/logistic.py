"""Spark ML logistic regression, configured to minimise a summed, unscaled, L2-regularised loss."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    exp,
    lit,
    unwrap_udt,
)

from lurewatch.operators.frames import (
    cached,
    run_concurrently,
    coalesce_small_partitions,
    with_columns_once,
    single_row,
)

MAX_ITERATIONS = 2000

# The convergence tolerance is this times the per-example penalty, clamped to TOLERANCE_RANGE. A
# fixed tolerance would leave the coefficients further from the optimum as the training set grows.
SUMMED_TOLERANCE = 0.002
TOLERANCE_RANGE = (1e-13, 1e-6)

# Second derivative of the log loss, p * (1 - p), for a typical example.
_TYPICAL_CURVATURE = 0.1
_NEGLIGIBLE_WEIGHT = 1e-24


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients as plain floats, independent of the training data and Spark session."""

    coefficients: tuple[float, ...]
    intercept: float

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add `probability`, `pred_label` and `votes` (per-feature log-odds contributions)."""
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.coefficients),
            inputCol="features",
            outputCol="votes",
        )
        contributions = with_columns_once(
            scaler.transform(examples), votes=unwrap_udt("votes")
        )
        margin = aggregate("votes.values", lit(self.intercept), lambda acc, x: acc + x)
        scored_df = contributions.withColumn("probability", 1 / (1 + exp(-margin)))
        return scored_df.withColumn("pred_label", predicted_label())


def predicted_label() -> Column:
    """Return 1 where `probability` is above 0.5; exactly 0.5 gives 0."""
    return (col("probability") > 0.5).cast("int")


def fit_logistic(
    examples: DataFrame, num_features: int, penalties: Sequence[float] = (1.0,)
) -> list[LogisticModel]:
    """Fit one model per penalty on rows of `features`, `label` and an optional `weight`.

    Each minimises the summed log loss plus penalty / 2 times the squared L2 norm of the
    coefficients; the intercept is not regularised. Raises ValueError unless both classes are
    present, and ArithmeticError if a fit does not converge.
    """
    spark = examples.sparkSession
    weight = col("weight") if "weight" in examples.columns else lit(1)
    train_df = examples.select(
        "features", "label", weight.cast("double").alias("weight")
    )
    with cached(train_df):
        row_count, weight_sum, has_both_classes = train_df.agg(
            count("*"), F.sum("weight"), F.min("label") < F.max("label")
        ).first()
        if not has_both_classes:
            raise ValueError("Training needs both phishing and legitimate examples")
        min_tol, max_tol = TOLERANCE_RANGE

        def fit(penalty: float) -> LogisticModel:
            # Spark minimises the mean loss, so the penalty is divided by the total example weight.
            model = LogisticRegression(
                family="binomial",
                weightCol="weight",
                regParam=penalty / weight_sum,
                standardization=False,
                tol=max(min_tol, min(SUMMED_TOLERANCE * penalty / weight_sum, max_tol)),
                maxIter=MAX_ITERATIONS,
            ).fit(
                coalesce_small_partitions(
                    train_df.union(
                        _variance_floor_example(spark, num_features, penalty)
                    ),
                    row_count,
                )
            )
            if model.summary.totalIterations >= MAX_ITERATIONS:
                raise ArithmeticError(
                    f"The fit has not settled in {MAX_ITERATIONS} iterations"
                )
            return LogisticModel(
                tuple(model.coefficients.toArray().tolist()), model.intercept
            )

        return run_concurrently(spark, fit, penalties)


def _variance_floor_example(
    spark: SparkSession, num_features: int, penalty: float
) -> DataFrame:
    """Build a negligible-weight example that floors feature variances without moving the optimum.

    Spark always scales features by their standard deviation internally. A rare term has a tiny
    standard deviation, so its scaled penalty is very large and convergence takes hundreds of
    iterations. With the floor, the scale matches the loss curvature and a few dozen suffice.
    """
    feature_value = math.sqrt(penalty / _TYPICAL_CURVATURE / _NEGLIGIBLE_WEIGHT)
    features = array_to_vector(array_repeat(lit(feature_value), num_features))
    return single_row(spark).select(features, lit(0), lit(_NEGLIGIBLE_WEIGHT))
