"""Compare the baseline classifier with the rule-based detector on labelled texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lurewatch.factors import get_factor_names
from lurewatch.jobs import markdown
from lurewatch.jobs.ingest import get_rejected_files
from lurewatch.jobs.inputs import read_csv, read_labelled, read_responses
from lurewatch.jobs.outputs import quarantine_unusable, write_tables
from lurewatch.operators import evaluation, weighting
from lurewatch.operators.baseline import fit_baseline
from lurewatch.operators.datasets import find_unusable_rows, usable
from lurewatch.operators.detectors import with_both_detectors, with_resolved_factors
from lurewatch.operators.frames import union_all
from lurewatch.operators.splits import with_training_sample
from lurewatch.sources import catalog
from lurewatch.sources.publish import write_table
from lurewatch.sources.scratch import materialize
from lurewatch.sources.tables import is_table
from lurewatch.sources.weights import WeightsSource, read_weights


def evaluate(
    spark: SparkSession,
    dataset: str,
    output: str,
    train: str | None = None,
    responses: str | None = None,
    weights: WeightsSource = None,
) -> DataFrame:
    """Evaluate both detectors on a dataset; write `predictions`, `metrics` and `report.md`.

    Without a training set, the baseline is trained on a sample of the dataset itself. Those rows
    are flagged `in_training`, and the report warns about the train/test overlap.
    """
    factor_weights = read_weights(spark, weights)
    inputs = {"test": read_labelled(spark, dataset)}
    if train:
        inputs["train"] = read_labelled(spark, train)
        texts_df = usable(inputs["test"]).withColumn("in_training", lit(False))
        model = fit_baseline(usable(inputs["train"]))
    else:
        texts_df = with_training_sample(inputs["test"])
        model = fit_baseline(texts_df.filter("in_training"))
    responses_df = read_responses(spark, responses) if responses else None
    scored_df = with_both_detectors(texts_df, model, responses_df, factor_weights).drop(
        "text"
    )
    quarantine_unusable(output, **inputs)
    predictions_df = write_table(scored_df, f"{output}/predictions")
    metrics_df = write_table(
        evaluation.comparison_report(predictions_df), f"{output}/metrics"
    )
    report_lines = markdown.render_comparison_report(metrics_df, overlap=not train)
    markdown.write_document(spark, f"{output}/report.md", report_lines)
    return metrics_df


def evaluate_files(
    spark: SparkSession,
    source: str,
    train: str,
    output: str,
    weights: WeightsSource = None,
) -> DataFrame:
    """Evaluate both detectors on each input CSV file separately and write `output/metrics`."""
    factor_weights = read_weights(spark, weights)
    file_checks_df, records_df = read_csv(spark, source)
    model = fit_baseline(usable(read_labelled(spark, train)))
    records_df = materialize(records_df.drop("text_id"), "csv-records")
    invalid_df = records_df.filter("status != 'ok'").withColumnRenamed(
        "status", "reason"
    )
    return write_tables(
        output,
        metrics=evaluation.metrics_by_dataset(
            file_checks_df, records_df, model, factor_weights
        ),
        quarantine=union_all([invalid_df, get_rejected_files(file_checks_df)]),
    )["metrics"]


def evaluate_weights(
    spark: SparkSession,
    dataset: str,
    profiles: str,
    output: str,
    responses: str | None = None,
    weights: WeightsSource = None,
) -> DataFrame:
    """Judge the rules on a dataset under other weights; write `metrics` and `report.md`.

    `profiles` is a `weight_profiles` table or a weights file; `tune-weights` writes one of each.
    Factors that such a file or `weights` add count like the standard ones. The texts are read once
    for all profiles. Those that lack a factor go to `unusable_profiles`.
    """
    factor_weights = read_weights(spark, weights)
    if is_table(spark, profiles):
        profiles_df = catalog.read_checked(spark, profiles, "weight_profiles")
    else:
        factor_weights = read_weights(spark, profiles, factor_weights.added)
        profiles_df = weighting.weights_to_profile(
            spark, profiles.rpartition("/")[2], factor_weights
        )
    texts_df = read_labelled(spark, dataset)
    factors = get_factor_names(factor_weights)
    responses_df = read_responses(spark, responses) if responses else None
    factors_df = with_resolved_factors(usable(texts_df), responses_df, factor_weights)
    patterns_df = materialize(
        weighting.count_patterns(factors_df, "subtype", factors=factors), "patterns"
    )
    metrics_df = write_tables(
        output,
        metrics=weighting.evaluate_profiles(patterns_df, profiles_df),
        unusable_profiles=weighting.unusable_profiles(profiles_df, factors),
        quarantine=find_unusable_rows(texts_df),
    )["metrics"]
    report_df = metrics_df.join(
        weighting.get_valid_profiles(profiles_df, factors), "profile"
    )
    markdown.write_document(
        spark, f"{output}/report.md", markdown.render_profiles_report(report_df)
    )
    return metrics_df
