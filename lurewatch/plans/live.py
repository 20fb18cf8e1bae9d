"""Queries that run an incremental job over a whole data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.jobs.watch import watch_deliveries
from lurewatch.plans.labelled import load_and_fit_baseline
from lurewatch.sources.catalog import load, load_stream, table_path
from lurewatch.sources.scratch import scratch_path
from lurewatch.sources.tables import read_table
from lurewatch.streaming.answers import AnswerJoin, LateAnswers
from lurewatch.streaming.scans import BaselineScores, CurrentFileScans, FileScans
from lurewatch.streaming.senders import HighRiskAlerts, SenderBursts
from lurewatch.streaming.verdicts import CurrentLabels, LiveMetrics
from lurewatch.streaming.windows import BandWindows, SentWindows


def rescan_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally scan files and return the result for each path's latest readable version."""
    job = CurrentFileScans(spark, scratch_path(spark, "file-scans"))
    return job.backfill(load(spark, data_dir, "eml_files"), "modified_at")


def merge_late_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update heuristic scores from batches of late model responses and flag escalated mails."""
    job = LateAnswers(
        spark, scratch_path(spark, "late-answers"), load(spark, data_dir, "mails")
    )
    return job.backfill(load(spark, data_dir, "model_responses"), "responded_at")


def merge_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches of verdicts and return the current label of each reviewed mail."""
    job = CurrentLabels(spark, scratch_path(spark, "labels"))
    return job.backfill(load(spark, data_dir, "verdicts"), "decided_at")


def stream_scan_eml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a stream of EML files and return one result per file."""
    job = FileScans(spark, scratch_path(spark, "arriving-files"))
    return job.catch_up(load_stream(spark, data_dir, "eml_files"))


def stream_band_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed mails by hour received and risk band."""
    job = BandWindows(spark, scratch_path(spark, "band-windows"))
    return job.catch_up(load_stream(spark, data_dir, "mails"))


def stream_watermarked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered mails by hourly window and band, with a six-hour watermark for late data."""
    output_path = scratch_path(spark, "watermarked-windows")
    input_paths = (table_path(data_dir, name) for name in ("mails", "mail_arrivals"))
    watch_deliveries(spark, *input_paths, output_path).awaitTermination()
    return read_table(spark, f"{output_path}/band_windows")


def stream_sent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed mail risk by Date header hour, excluding late mail and suspect dates."""
    job = SentWindows(spark, scratch_path(spark, "sent-windows"))
    return job.catch_up(load_stream(spark, data_dir, "mails"))


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on high-risk streamed mail, throttled to one alert per sender in any hour."""
    job = HighRiskAlerts(spark, scratch_path(spark, "alerts"))
    return job.catch_up(load_stream(spark, data_dir, "mails"))


def stream_sender_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least three streamed mails from one sender, with their reach and risk."""
    job = SenderBursts(spark, scratch_path(spark, "bursts"))
    return job.catch_up(load_stream(spark, data_dir, "mails"))


def stream_answer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed mail by a model response received within 15 minutes, otherwise by keywords."""
    job = AnswerJoin(spark, scratch_path(spark, "answer-join"))
    mails = load_stream(spark, data_dir, "mails")
    return job.catch_up(
        job.interleave(mails, load_stream(spark, data_dir, "model_responses"))
    )


def stream_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each streamed mail's phishing probability with the saved baseline model."""
    output_path = scratch_path(spark, "baseline-scores")
    job = BaselineScores(spark, output_path, load_and_fit_baseline(spark, data_dir))
    return job.catch_up(load_stream(spark, data_dir, "mails"))


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the confirmed phishing rate per band as analyst verdicts arrive and are revised."""
    job = LiveMetrics(
        spark, scratch_path(spark, "live-metrics"), load(spark, data_dir, "mails")
    )
    return job.catch_up(load_stream(spark, data_dir, "verdicts"))
