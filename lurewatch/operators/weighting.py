"""What other weights or thresholds would do, answered without scoring any mail again.

Five boolean factors allow only 32 patterns, and each added factor doubles that. The mail is counted
per pattern once, and every question about weights is then arithmetic on those few rows. Their
bound, `2**MAX_FACTORS`, is what makes it safe to broadcast them; the windows here see one row per
pattern or per weighting. The factors of a table of patterns are its boolean columns.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    getbit,
    inline,
    lit,
    posexplode,
    rank,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from lurewatch.factors import get_factor_names
from lurewatch.functions import risk
from lurewatch.functions.metrics import (
    CONFUSION_MATRIX_CELLS,
    classification_metrics,
    total,
)
from lurewatch.lexicon import FACTOR_NAMES, STANDARD_WEIGHTS
from lurewatch.operators.baseline import INTERCEPT
from lurewatch.operators.frames import single_row
from lurewatch.operators.logistic import fit_logistic
from lurewatch.sources.scratch import materialize

WEIGHT_STEP = 5
ALL_SUBTYPES = "(all)"

# Maximum number of factors, standard plus added, in a weight comparison.
MAX_FACTORS = 16

_SCORE_GRID = list(range(0, risk.MAX_SCORE + 1, WEIGHT_STEP))


def count_patterns(
    scored_mails: DataFrame, *group_cols: str, factors: Sequence[str] = FACTOR_NAMES
) -> DataFrame:
    """Compute `mail_count` per factor pattern, plus `phishing` and `legitimate` if labelled."""
    if len(factors) > MAX_FACTORS:
        raise ValueError(
            f"Weights can be compared for {MAX_FACTORS} factors, not {len(factors)}"
        )
    counts = [count("*").alias("mail_count")]
    if "label" in scored_mails.columns:
        counts.append(count_if(col("label") == 1).alias("phishing"))
        counts.append(count_if(col("label") == 0).alias("legitimate"))
    return scored_mails.groupBy(*group_cols, *factors).agg(*counts)


def describe_patterns(patterns: DataFrame) -> DataFrame:
    """Return each pattern's score, share of all mail, and phishing rate among labelled mail."""
    labelled_count = col("phishing") + col("legitimate")
    total_mail_count = F.sum("mail_count").over(Window.partitionBy())
    return patterns.select(
        *FACTOR_NAMES,
        risk.score().alias("score"),
        "mail_count",
        (col("mail_count") / total_mail_count).alias("mail_share"),
        labelled_count.alias("labelled_count"),
        try_divide("phishing", labelled_count).alias("phishing_share"),
    )


def validate_profiles(
    profiles: DataFrame, factors: Sequence[str] = FACTOR_NAMES
) -> DataFrame:
    """Return one row per profile with a `weights` struct and a `missing_factors` array."""
    weights = (
        F.max(when(col("factor") == name, col("weight"))).cast("bigint").alias(name)
        for name in factors
    )
    missing = (when(col("weights")[name].isNull(), name) for name in factors)
    return (
        profiles.groupBy("profile")
        .agg(struct(*weights).alias("weights"))
        .withColumn("missing_factors", array_compact(array(*missing)))
    )


def get_valid_profiles(
    profiles: DataFrame, factors: Sequence[str] = FACTOR_NAMES
) -> DataFrame:
    """Return the profiles that have a weight for every factor, with their `weights` struct."""
    validated = validate_profiles(profiles, factors)
    return validated.filter(size("missing_factors") == 0).drop("missing_factors")


def weights_to_profile(
    spark: SparkSession, name: str, weights: risk.Weights
) -> DataFrame:
    """Convert a set of weights to the `weight_profiles` schema."""
    profile = single_row(spark).select(
        lit(name).alias("profile"), _weights_struct(weights)
    )
    flattened = profile.select("profile", "weights.*")
    return flattened.unpivot("profile", get_factor_names(weights), "factor", "weight")


def unusable_profiles(
    profiles: DataFrame, factors: Sequence[str] = FACTOR_NAMES
) -> DataFrame:
    """Return the profiles that are missing a weight for at least one factor."""
    return (
        validate_profiles(profiles, factors)
        .filter(size("missing_factors") > 0)
        .drop("weights")
    )


def compute_band_transitions(patterns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate mail by its standard band and its band under each valid profile."""
    return (
        _apply_weightings(
            get_valid_profiles(profiles, _get_factor_columns(patterns)), patterns
        )
        .filter(col("mail_count") > 0)
        .groupBy(
            "profile",
            risk.band(risk.score()).alias("standard_band"),
            risk.band(col("score")).alias("profile_band"),
        )
        .agg(
            F.sum("mail_count").alias("mail_count"),
            F.sum(col("score") * col("mail_count")).alias("score_sum"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )


def rank_profiles(patterns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute classification metrics for each valid profile and rank the profiles by F1."""
    return (
        _apply_weightings(
            get_valid_profiles(profiles, _get_factor_columns(patterns)), patterns
        )
        .groupBy("profile")
        .agg(*_confusion_counts(_is_flagged()))
        .withColumns(classification_metrics())
        .withColumn("f1_rank", rank().over(Window.orderBy(desc("f1"))))
    )


def evaluate_profiles(patterns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Evaluate each valid profile overall and on each subtype that has both labels.

    `patterns` must be counted by `subtype`. Subtype cardinality is unbounded, so those counts are
    joined without a broadcast hint. `changed_count` is the number of predictions that differ from
    those under the standard weights.
    """
    sums = [
        F.sum(name).alias(name) for name in ("mail_count", "phishing", "legitimate")
    ]
    factors = _get_factor_columns(patterns)
    weightings = get_valid_profiles(profiles, factors)
    overall = _apply_weightings(
        weightings, patterns.groupBy(*factors).agg(*sums)
    ).withColumns({"section": lit("rules"), "subtype": lit(ALL_SUBTYPES)})
    by_subtype = _score_all_patterns(weightings, factors).join(
        patterns.filter("subtype IS NOT NULL"), factors
    )
    return (
        overall.unionByName(by_subtype.withColumn("section", lit("subtype")))
        .groupBy("profile", "section", "subtype")
        .agg(
            total("mail_count").alias("support"),
            *_confusion_counts(_is_flagged()),
            _changed_count(),
        )
        .filter("section = 'rules' OR (tp + fn > 0 AND fp + tn > 0)")
        .withColumns(classification_metrics())
        .select(
            "profile",
            "section",
            "subtype",
            "support",
            *CONFUSION_MATRIX_CELLS,
            *classification_metrics(),
            "changed_count",
        )
    )


def sweep_thresholds(patterns: DataFrame) -> DataFrame:
    """Compute alert volume and classification metrics for score thresholds in steps of five."""
    thresholds = single_row(patterns.sparkSession).select(
        explode(lit(_SCORE_GRID)).alias("threshold"), _weights_struct(STANDARD_WEIGHTS)
    )
    flagged = col("score") > col("threshold")
    rank_window = Window.orderBy(desc("f1"), desc("threshold"))
    return (
        _apply_weightings(thresholds, patterns)
        .groupBy("threshold")
        .agg(
            total("mail_count", flagged).alias("flagged_count"),
            *_confusion_counts(flagged),
        )
        .withColumns(classification_metrics())
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def ablate_factors(
    patterns: DataFrame, weights: risk.Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Zero each factor's weight in turn and report metrics and the count of changed predictions."""
    ablated_weights = {
        name: when(col("removed") == name, 0).otherwise(weights[name])
        for name in get_factor_names(weights)
    }
    removed_factor = explode(lit(["none", *ablated_weights])).alias("removed")
    ablations = single_row(patterns.sparkSession).select(removed_factor)
    return (
        _apply_weightings(
            ablations.select("removed", _weights_struct(ablated_weights)), patterns
        )
        .groupBy("removed")
        .agg(*_confusion_counts(_is_flagged()), _changed_count(weights))
        .withColumns(classification_metrics())
        .select(
            "removed",
            *CONFUSION_MATRIX_CELLS,
            *classification_metrics(),
            "changed_count",
        )
    )


def select_best_candidates(
    patterns: DataFrame,
    candidates: DataFrame,
    current_weights: risk.Weights,
    top_n: int,
) -> DataFrame:
    """Return the `top_n` best candidates, given distinct rows with one weight column per factor.

    They are ranked by F1, then by their `distance` from the current weights, then by their weights.
    """
    factors = _get_factor_columns(patterns)
    distance = sum(F.abs(col(name) - current_weights[name]) for name in factors)
    order_cols = [desc("f1"), "distance", *factors]
    return (
        _apply_weightings(
            candidates.select(struct(*factors).alias("weights")), patterns
        )
        .groupBy(*(col("weights")[name].alias(name) for name in factors))
        .agg(*_confusion_counts(_is_flagged()))
        .select(*factors, distance.alias("distance"), "tp", "fp", "fn")
        .withColumn("f1", classification_metrics()["f1"])
        .orderBy(*order_cols)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*order_cols)).alias("candidate_rank"), "*"
        )
    )


def learn_weights(patterns: DataFrame) -> DataFrame:
    """Fit logistic coefficients for the factors and scale the positive ones to sum to 100."""
    patterns = materialize(patterns, "patterns")
    examples = patterns.select(
        array_to_vector(array(*FACTOR_NAMES).cast("array<double>")).alias("features"),
        posexplode(array("legitimate", "phishing")).alias("label", "weight"),
    )
    [model] = fit_logistic(examples.filter("weight > 0"), len(FACTOR_NAMES))
    positive_sum = sum(coef for coef in model.coefficients if coef > 0)

    def build_row(
        name: str, condition: Column | None, coef: float, suggested_weight: float | None
    ) -> Column:
        return struct(
            lit(name).alias("factor"),
            total("mail_count", condition).alias("true_count"),
            lit(coef).alias("coefficient"),
            lit(suggested_weight).cast("double").alias("suggested_weight"),
        )

    rows = [
        build_row(
            name,
            col(name),
            coef,
            risk.MAX_SCORE * coef / positive_sum if coef > 0 else 0.0,
        )
        for name, coef in zip(FACTOR_NAMES, model.coefficients, strict=True)
    ]
    rows.append(build_row(INTERCEPT, None, model.intercept, None))
    return patterns.agg(array(*rows).alias("lines")).select(inline("lines"))


def _get_factor_columns(patterns: DataFrame) -> list[str]:
    return [name for name, dtype in patterns.dtypes if dtype == "boolean"]


def _weights_struct(weights: risk.Weights) -> Column:
    return struct(*(lit(value).alias(name) for name, value in weights.items())).alias(
        "weights"
    )


def _apply_weightings(weightings: DataFrame, patterns: DataFrame) -> DataFrame:
    """Score every possible pattern with each row's `weights` struct and join the pattern counts."""
    factors = _get_factor_columns(patterns)
    return _score_all_patterns(weightings, factors).join(
        broadcast(patterns), factors, "left"
    )


def _score_all_patterns(weightings: DataFrame, factors: Sequence[str]) -> DataFrame:
    bitmasks = explode(sequence(lit(0), lit(2 ** len(factors) - 1)))
    factor_flags = {
        name: getbit("pattern", lit(bit)) == 1 for bit, name in enumerate(factors)
    }
    weights = {name: col("weights")[name] for name in factors}
    score = risk.cap_score(
        sum(risk.factor_contribution(name, weights) for name in factors)
    )
    return (
        weightings.withColumn("pattern", bitmasks)
        .withColumns(factor_flags)
        .withColumn("score", score)
    )


def _changed_count(reference_weights: risk.Weights = STANDARD_WEIGHTS) -> Column:
    changed = _is_flagged() != (risk.score(reference_weights) > risk.FLAG_THRESHOLD)
    return total("mail_count", changed).alias("changed_count")


def _is_flagged() -> Column:
    return col("score") > risk.FLAG_THRESHOLD


def _confusion_counts(flagged: Column) -> list[Column]:
    return [
        total(
            "phishing" if actual else "legitimate", flagged if predicted else ~flagged
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    ]
