"""Column expressions that derive the risk score, band and predicted label from factor columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, count_if, least, lit, when

from lurewatch.factors import get_factor_names
from lurewatch.lexicon import STANDARD_WEIGHTS

# Weights for the five standard factors, or a `FactorRegistry` with additional factors.
Weights = Mapping[str, int | Column]

MAX_SCORE = 100
HIGH_MIN_SCORE = 70
MEDIUM_MIN_SCORE = 40
FLAG_THRESHOLD = 50
BANDS = ("HIGH", "MEDIUM", "LOW", "MINIMAL")


def factor_contribution(factor: str, weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Return the factor's weight when its column is true, otherwise 0."""
    return when(col(factor), weights[factor]).otherwise(0)


def cap_score(total: Column) -> Column:
    """Cap a score at `MAX_SCORE`. Negative weights can still take it below zero."""
    return least(total, lit(MAX_SCORE))


def score(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Return the capped sum of all factor contributions."""
    first, *rest = (
        factor_contribution(factor, weights) for factor in get_factor_names(weights)
    )
    return cap_score(sum(rest, first))


def band(points: Column) -> Column:
    """Map a score to its risk band."""
    return (
        when(points >= HIGH_MIN_SCORE, "HIGH")
        .when(points >= MEDIUM_MIN_SCORE, "MEDIUM")
        .when(points > 0, "LOW")
        .otherwise("MINIMAL")
    )


def is_high_risk() -> Column:
    """Return true when the `score` column is in the HIGH band."""
    return col("score") >= HIGH_MIN_SCORE


def band_counts(risk_band: Column) -> list[Column]:
    """Return one count aggregate per band, `high_count` to `minimal_count`, ignoring null bands."""
    return [
        count_if(risk_band == name).alias(f"{name.lower()}_count") for name in BANDS
    ]


def rule_label(points: Column) -> Column:
    """Return 1 (phishing) when the score is strictly greater than `FLAG_THRESHOLD`."""
    return (points > FLAG_THRESHOLD).cast("int")


def triggered_factors(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Return the names of the triggered factors, in reporting order."""
    return array_compact(
        array(*(when(col(name), name) for name in get_factor_names(weights)))
    )
