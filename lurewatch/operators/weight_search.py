"""Search for the factor weights, summing to 100, that best fit the labels.

In steps of five, five factors have 10,626 combinations, which a grid search covers exhaustively.
Eight factors have 888,030 and twelve have 85 million, so added factors are weighted by a beam
search seeded with the best weights for the standard factors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, sequence

from lurewatch.factors import get_added_factors, get_factor_names
from lurewatch.functions import risk
from lurewatch.lexicon import FACTOR_NAMES, STANDARD_WEIGHTS
from lurewatch.operators.frames import single_row
from lurewatch.operators.weighting import WEIGHT_STEP, select_best_candidates

NUM_TOP_CANDIDATES = 10

# Candidates retained per iteration. A wide beam lets the search cross plateaus of equal F1.
BEAM_WIDTH = 50


def search_weights(
    patterns: DataFrame,
    current_weights: risk.Weights = STANDARD_WEIGHTS,
    best: int = NUM_TOP_CANDIDATES,
) -> DataFrame:
    """Return the top weight candidates, as ranked by `select_best_candidates`.

    `patterns` holds materialized counts for the factors in `current_weights`. With only standard
    factors, the result is globally optimal. With added factors, the top candidate is a local
    optimum: it is at least as good as any candidate without them, and no transfer of weight from
    one factor to another improves it.
    """
    spark = patterns.sparkSession
    added_factors = get_added_factors(current_weights)
    candidates = _build_standard_weight_grid(spark).select(
        "*", *(lit(0).alias(f.name) for f in added_factors)
    )
    if not added_factors:
        return select_best_candidates(patterns, candidates, current_weights, best)
    # Each expansion includes the current beam and ranks have no ties, so the search cannot cycle.
    beam, width = None, max(best, BEAM_WIDTH)
    while (
        next_beam := select_best_candidates(
            patterns, candidates, current_weights, width
        ).toArrow()
    ) != beam:
        beam = next_beam
        candidates = _expand_candidates(
            spark.createDataFrame(beam), get_factor_names(current_weights)
        )
    return spark.createDataFrame(beam).filter(col("candidate_rank") <= best)


def _build_standard_weight_grid(spark: SparkSession) -> DataFrame:
    """Build the grid of standard factor weights that sum to the maximum score."""
    grid = single_row(spark)
    remaining_weight = lit(risk.MAX_SCORE)
    for name in FACTOR_NAMES[:-1]:
        grid = grid.withColumn(
            name, explode(sequence(lit(0), remaining_weight, lit(WEIGHT_STEP)))
        )
        remaining_weight -= col(name)
    return grid.withColumn(FACTOR_NAMES[-1], remaining_weight)


def _expand_candidates(candidates: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return the candidates and all neighbours reachable by one weight transfer between factors."""
    factor_indices = explode(lit(list(range(len(factors)))))
    source, target, delta = map(col, ("_giver", "_taker", "_points"))
    valid_deltas = sequence(lit(0), array(*factors)[source], lit(WEIGHT_STEP))
    adjusted_weights = (
        (
            col(name) + delta * ((target == i).cast("int") - (source == i).cast("int"))
        ).alias(name)
        for i, name in enumerate(factors)
    )
    return (
        candidates.withColumn("_giver", factor_indices)
        .withColumn("_taker", factor_indices)
        .withColumn("_points", explode(valid_deltas))
        .select(*adjusted_weights)
        .repartition(candidates.sparkSession.sparkContext.defaultParallelism, *factors)
        .distinct()
    )
