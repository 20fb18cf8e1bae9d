"""Queries on language model responses."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.jobs import model
from lurewatch.operators import model_audit
from lurewatch.operators.reports import with_lists_as_text
from lurewatch.operators.scoring import score_replies
from lurewatch.sources.catalog import load, load_all, table_path
from lurewatch.sources.scratch import scratch_path


def resolve_intent_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mail's model graph if usable, otherwise its heuristic graph, with the reason."""
    graphs = model.store_graphs(
        spark,
        table_path(data_dir, "mails"),
        scratch_path(spark, "graphs"),
        responses=table_path(data_dir, "model_responses"),
    )
    return with_lists_as_text(graphs)


def model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue prompts for mails that still need a model response."""
    return model.queue_requests(
        spark,
        table_path(data_dir, "mails"),
        scratch_path(spark, "requests"),
        responses=table_path(data_dir, "model_responses"),
    )


def ungrounded_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model-reported signals that do not appear in the mail, using co-located tables."""
    output_path = scratch_path(spark, "co-located")
    input_paths = (table_path(data_dir, name) for name in ("mails", "model_responses"))
    model.co_locate(spark, *input_paths, output_path)
    return model.audit_signals(
        spark, f"{output_path}/mails", f"{output_path}/responses", output_path
    )


def evaluation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue prompts for test texts that still need a model response."""
    return model.queue_text_requests(
        spark,
        table_path(data_dir, "test_texts"),
        scratch_path(spark, "text-requests"),
        responses=table_path(data_dir, "model_responses"),
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response's code fence and whether its graph passes strict validation."""
    output_path = scratch_path(spark, "validation")
    return model.validate_responses(
        spark, table_path(data_dir, "model_responses"), output_path
    )


def response_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factors, score and band of each valid response independently."""
    return score_replies(load(spark, data_dir, "model_responses"))


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate retries, failures, unusable responses and latency by day and model."""
    return model_audit.daily_reliability(load(spark, data_dir, "model_responses"))


def model_heuristic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement with the offline heuristic by model and factor."""
    mails, responses = load_all(spark, data_dir, "mails", "model_responses")
    return model_audit.agreement_with_heuristic(mails, responses)


def ungrounded_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets that the model hallucinated and links that it missed."""
    return model_audit.find_target_mismatches(
        *load_all(spark, data_dir, "mails", "model_responses")
    )


def approx_answer_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail response latency per model."""
    return model_audit.answer_latency_quantiles(
        *load_all(spark, data_dir, "mails", "model_responses")
    )
