"""Path-based entry points for incremental jobs. Each resumes from its last run on that output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lurewatch.jobs.outputs import load_model
from lurewatch.sources.catalog import read_checked, read_stream
from lurewatch.sources.tables import is_table
from lurewatch.sources.weights import WeightsSource, read_weights
from lurewatch.streaming.answers import AnswerJoin, LateAnswers
from lurewatch.streaming.deliveries import WatermarkedWindows
from lurewatch.streaming.incremental import trigger
from lurewatch.streaming.scans import (
    BaselineScores,
    CurrentFileScans,
    DropFolderScans,
    FileScans,
)
from lurewatch.streaming.senders import HighRiskAlerts, SenderBursts
from lurewatch.streaming.verdicts import CurrentLabels, LiveMetrics
from lurewatch.streaming.windows import (
    BandWindows,
    SentWindows,
    watermarked_band_windows,
)


def watch_folder(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery | DataFrame:
    """Scan every file version that arrives in a drop folder or an `eml_files` table."""
    registry = read_weights(spark, weights)
    if is_table(spark, source):
        stream = read_stream(spark, source, "eml_files")
        return FileScans(spark, output, registry).follow(stream, every)
    job = DropFolderScans(spark, output, source, registry)
    return job.follow(every) if every else job.poll()


def watch_versions(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery:
    """Maintain the scan result for the latest version of each path in an `eml_files` stream."""
    job = CurrentFileScans(spark, output, read_weights(spark, weights))
    return job.follow(read_stream(spark, source, "eml_files"), every)


def watch_bands(
    spark: SparkSession,
    mails: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery:
    """Count incoming mail by hour received and risk band."""
    job = BandWindows(spark, output, read_weights(spark, weights))
    return job.follow(read_stream(spark, mails, "mails"), every)


def watch_closed_hours(
    spark: SparkSession,
    mails: str,
    lateness: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery:
    """Append the final band counts for each hourly window once the watermark passes it.

    `lateness` is the watermark delay, such as '3 days'. Mail that arrives any later is dropped.
    """
    stream = read_stream(spark, mails, "mails")
    return (
        watermarked_band_windows(stream, lateness, read_weights(spark, weights))
        .writeStream.trigger(**trigger(every))
        .start(
            f"{output}/closed_hours",
            "parquet",
            checkpointLocation=f"{output}/checkpoint",
        )
    )


def watch_deliveries(
    spark: SparkSession,
    mails: str,
    arrivals: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery:
    """Count batched gateway deliveries by hour and risk band with a six-hour watermark.

    The `progress` table records the number of late deliveries dropped from each batch.
    """
    read_mails = partial(read_checked, spark, mails, "mails")
    job = WatermarkedWindows(spark, output, read_mails, read_weights(spark, weights))
    return job.follow(
        read_stream(spark, arrivals, "mail_arrivals", bytes_per_batch=None), every
    )


def watch_sent_times(
    spark: SparkSession,
    mails: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery:
    """Count incoming mail by hour sent (from the Date header) and risk band."""
    job = SentWindows(spark, output, read_weights(spark, weights))
    return job.follow(read_stream(spark, mails, "mails"), every)


def watch_alerts(
    spark: SparkSession,
    mails: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery:
    """Emit throttled alerts for incoming high-risk mail."""
    job = HighRiskAlerts(spark, output, read_weights(spark, weights))
    return job.follow(read_stream(spark, mails, "mails"), every)


def watch_bursts(
    spark: SparkSession,
    mails: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery:
    """Track bursts of incoming mail per sender."""
    job = SenderBursts(spark, output, read_weights(spark, weights))
    return job.follow(read_stream(spark, mails, "mails"), every)


def watch_baseline(
    spark: SparkSession, mails: str, model: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Score incoming mail with a saved baseline model."""
    job = BaselineScores(spark, output, load_model(spark, model))
    return job.follow(read_stream(spark, mails, "mails"), every)


def watch_timely_answers(
    spark: SparkSession,
    mails: str,
    responses: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery:
    """Score incoming mail using model responses that arrive within 15 minutes."""
    events = AnswerJoin.interleave(
        read_stream(spark, mails, "mails"),
        read_stream(spark, responses, "model_responses"),
    )
    return AnswerJoin(spark, output, read_weights(spark, weights)).follow(events, every)


def watch_late_answers(
    spark: SparkSession,
    mails: str,
    responses: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery:
    """Update the scores of stored mail as model responses arrive, with no lateness limit."""
    mails_df = read_checked(spark, mails, "mails")
    job = LateAnswers(spark, output, mails_df, read_weights(spark, weights))
    return job.follow(read_stream(spark, responses, "model_responses"), every)


def watch_labels(
    spark: SparkSession, verdicts: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the current label for each reviewed mail as verdicts arrive."""
    return CurrentLabels(spark, output).follow(
        read_stream(spark, verdicts, "verdicts"), every
    )


def watch_metrics(
    spark: SparkSession,
    mails: str,
    verdicts: str,
    output: str,
    every: str | None = None,
    weights: WeightsSource = None,
) -> StreamingQuery:
    """Track the analyst-confirmed phishing rate per risk band as verdicts arrive."""
    mails_df = read_checked(spark, mails, "mails")
    job = LiveMetrics(spark, output, mails_df, read_weights(spark, weights))
    return job.follow(read_stream(spark, verdicts, "verdicts"), every)
