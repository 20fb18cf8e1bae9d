"""Evaluate and tune factor weights on stored mail. All jobs include factors added by `weights`."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.factors import FactorRegistry, get_factor_names
from lurewatch.jobs.inputs import read_mail_records
from lurewatch.jobs.outputs import write_tables
from lurewatch.operators import weighting
from lurewatch.operators.scoring import score_mails
from lurewatch.operators.verdicts import score_labelled_mails
from lurewatch.operators.weight_search import search_weights
from lurewatch.sources import catalog
from lurewatch.sources.publish import write_table
from lurewatch.sources.scratch import materialize
from lurewatch.sources.weights import WeightsSource, read_weights, write_weights


def rescore(
    spark: SparkSession,
    mails: str,
    profiles: str,
    output: str,
    weights: WeightsSource = None,
) -> DataFrame:
    """Write band transitions per weight profile, and invalid profiles to `unusable_profiles`."""
    registry = read_weights(spark, weights)
    profiles_df = catalog.read_checked(spark, profiles, "weight_profiles")
    scored = score_mails(read_mail_records(spark, mails), weights=registry)
    patterns = weighting.count_patterns(scored, factors=get_factor_names(registry))
    return write_tables(
        output,
        band_moves=weighting.compute_band_transitions(patterns, profiles_df),
        unusable_profiles=weighting.unusable_profiles(
            profiles_df, get_factor_names(registry)
        ),
    )["band_moves"]


def ablate_factors(
    spark: SparkSession,
    mails: str,
    verdicts: str,
    output: str,
    weights: WeightsSource = None,
) -> DataFrame:
    """Evaluate the rules against analyst verdicts with each factor removed; write `ablation`."""
    registry = read_weights(spark, weights)
    patterns = _build_labelled_patterns(spark, mails, verdicts, registry)
    return write_table(
        weighting.ablate_factors(patterns, registry), f"{output}/ablation"
    )


def tune_weights(
    spark: SparkSession,
    mails: str,
    verdicts: str,
    output: str,
    weights: WeightsSource = None,
) -> DataFrame:
    """Search for the weights that best match analyst verdicts and write `candidates`.

    Ties are broken by smallest distance to the given `weights`. The best candidate is also written
    to `weights.yaml` for scans and to the `profile` table for `rescore`.
    """
    current = read_weights(spark, weights)
    candidates = search_weights(
        _build_labelled_patterns(spark, mails, verdicts, current), current
    )
    saved_df = write_table(candidates, f"{output}/candidates")
    tuned = FactorRegistry(
        current.added, saved_df.filter("candidate_rank = 1").first().asDict()
    )
    write_table(
        weighting.weights_to_profile(spark, "tuned", tuned), f"{output}/profile"
    )
    write_weights(spark, f"{output}/weights.yaml", tuned)
    return saved_df


def _build_labelled_patterns(
    spark: SparkSession, mails: str, verdicts: str, weights: FactorRegistry
) -> DataFrame:
    verdicts_df = catalog.read_checked(spark, verdicts, "verdicts")
    labelled = score_labelled_mails(
        read_mail_records(spark, mails), verdicts_df, weights=weights
    )
    patterns = weighting.count_patterns(labelled, factors=get_factor_names(weights))
    return materialize(patterns, "patterns")
