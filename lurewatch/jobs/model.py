"""Language model jobs: queue prompts, call the model, and validate and apply its responses."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurewatch.functions import prompts
from lurewatch.jobs.inputs import read_labelled, read_mail_records, read_responses
from lurewatch.jobs.outputs import write_tables
from lurewatch.operators import answers, model_audit, model_calls
from lurewatch.operators.datasets import find_unusable_rows, usable
from lurewatch.operators.frames import run_concurrently
from lurewatch.sources.buckets import choose_bucket_count, write_bucketed
from lurewatch.sources.publish import write_table
from lurewatch.sources.scratch import (
    delete_materialized,
    materialize,
    read_materialized_files,
)
from lurewatch.sources.tables import Table

# Model calls are slow and billed. Small tasks limit how many are repeated after an executor loss.
REQUESTS_PER_TASK = 2000

# Each commit has a fixed overhead, so the batch size grows until a batch takes about this long.
SLICE_SECONDS = 60
MAX_SLICE_GROWTH = 4


def co_locate(
    spark: SparkSession,
    mails: str,
    responses: str,
    output: str,
    buckets: int | None = None,
) -> DataFrame:
    """Write mail and model responses as co-bucketed tables `output/mails` and `output/responses`.

    This shuffles the mail bodies once, so downstream jobs can join the two tables without a
    shuffle. All rows for a mail share a bucket, so avoid bucketing a skewed log in which one mail
    accounts for a large share of the calls.
    """
    tables = dict(
        mails=read_mail_records(spark, mails),
        responses=read_responses(spark, responses),
    )
    n_buckets = buckets or choose_bucket_count(spark, tables["mails"])

    def write_bucketed_table(name: str) -> DataFrame:
        return write_bucketed(tables[name], f"{output}/{name}", n_buckets)

    return run_concurrently(spark, write_bucketed_table, tables)[0]


def audit_signals(
    spark: SparkSession, mails: str, responses: str, output: str
) -> DataFrame:
    """Write model-reported signals that do not appear in the mail to `output/ungrounded_signals`."""
    records_df = read_mail_records(spark, mails)
    responses_df = read_responses(spark, responses)
    return write_table(
        model_audit.ungrounded_signals(records_df, responses_df),
        f"{output}/ungrounded_signals",
    )


def queue_requests(
    spark: SparkSession, mails: str, output: str, responses: str | None = None
) -> DataFrame:
    """Overwrite `output/requests` with prompts for mails that still need a model response."""
    requests_df = model_calls.pending_requests(
        read_mail_records(spark, mails), read_responses(spark, responses)
    )
    return write_table(requests_df, f"{output}/requests")


def queue_text_requests(
    spark: SparkSession, dataset: str, output: str, responses: str | None = None
) -> DataFrame:
    """Overwrite `output/requests` with prompts for labelled texts that still need a model response.

    Log each response with the request's `text_id` as its `mail_id` so that `evaluate` can join it.
    """
    texts_df = read_labelled(spark, dataset)
    requests_df = model_calls.pending_text_requests(
        usable(texts_df), read_responses(spark, responses)
    )
    return write_tables(
        output, requests=requests_df, quarantine=find_unusable_rows(texts_df)
    )["requests"]


def run_model_calls(
    spark: SparkSession,
    mails: str,
    output: str,
    model_client: Callable[[str], str | None],
    model_name: str,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Call the model, append each call to the `output/responses` log and return the log.

    Calls are committed in batches, so an interruption loses at most one batch: one small task per
    core, or about `SLICE_SECONDS` of calls if the model is faster than that. A rerun only sends
    requests for mails that are still pending according to the log.
    """
    response_log = Table(spark, f"{output}/responses")
    requests_df = model_calls.pending_requests(
        read_mail_records(spark, mails),
        response_log.read() if response_log.exists() else read_responses(spark, None),
    )
    queue_df = materialize(
        requests_df.drop("prompt"), "requests", rows_per_file=REQUESTS_PER_TASK
    )
    n_cores = spark.sparkContext.defaultParallelism
    pending_files = sorted(queue_df.inputFiles())
    n_files = n_cores
    while pending_files:
        start_time = time.monotonic()
        # Read only the queue files assigned to this batch.
        batch_files = pending_files[:n_files]
        pending_files = pending_files[n_files:]
        batch_df = read_materialized_files(queue_df, batch_files).withColumn(
            "prompt", prompts.prompt("mail_block")
        )
        calls_df = model_calls.call_model(
            batch_df, model_client, model_name, backoff_seconds
        )
        response_log.write(calls_df, response_log.next_batch)
        growth_factor = min(
            SLICE_SECONDS / (time.monotonic() - start_time), MAX_SLICE_GROWTH
        )
        n_files = n_cores * max(1, int(n_files * growth_factor / n_cores))
    delete_materialized(queue_df)
    return response_log.read()


def validate_responses(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Validate responses and write `output/validation`; quarantine invalid ones with their text."""
    validated_df = answers.validated_replies(read_responses(spark, responses))
    validated_df = materialize(validated_df, "checked-replies")
    invalid_df = validated_df.filter(~answers.is_valid()).withColumnRenamed(
        "status", "reason"
    )
    written_tables = write_tables(
        output, validation=validated_df.drop("response"), quarantine=invalid_df
    )
    return written_tables["validation"]


def store_graphs(
    spark: SparkSession, mails: str, output: str, responses: str | None = None
) -> DataFrame:
    """Write each mail's intent graph to `output/graphs` and record why responses were rejected."""
    graphs_df = answers.resolve_graphs(
        read_mail_records(spark, mails), read_responses(spark, responses)
    )
    written_df = write_table(graphs_df, f"{output}/graphs")
    rejected_df = written_df.filter(col("fallback_reason") == "invalid_answer")
    reasons_df = rejected_df.select(
        "mail_id", "response_id", col("status").alias("reason")
    )
    write_table(reasons_df, f"{output}/rejected_answers")
    return written_df.drop("status")
