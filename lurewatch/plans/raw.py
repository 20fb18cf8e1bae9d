"""Queries on raw files: EML messages, mbox archives, labelled CSV files and web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lurewatch.functions.html import strip_html
from lurewatch.jobs import clean, ingest, scan
from lurewatch.operators import evasion, mailboxes, messages
from lurewatch.operators.frames import repartition_if_small
from lurewatch.operators.reports import flatten_records, format_results
from lurewatch.sources.catalog import load, table_path
from lurewatch.sources.scratch import scratch_path


def scan_eml_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each readable EML file, preferring a valid model response to the heuristic."""
    return scan.scan_eml(
        spark,
        table_path(data_dir, "eml_files"),
        scratch_path(spark, "scan-eml"),
        responses=table_path(data_dir, "model_responses"),
    )


def complete_eml_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the score, factor contributions, links and intent graph of each EML file."""
    results = scan.explain_eml(
        spark,
        table_path(data_dir, "eml_files"),
        scratch_path(spark, "explain-eml"),
        responses=table_path(data_dir, "model_responses"),
    )
    return format_results(results)


def scan_mbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message in the mbox archives offline."""
    output_path = scratch_path(spark, "scan-mbox")
    return scan.scan_mbox(spark, table_path(data_dir, "mbox_files"), output_path)


def clean_mbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each mbox into clean and high-risk archives and return their sizes and digests."""
    output_path = scratch_path(spark, "clean-mbox")
    return clean.clean_mbox(spark, table_path(data_dir, "mbox_files"), output_path)


def ingest_eml_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each readable EML file as a mail record and return the flattened records."""
    output_path = scratch_path(spark, "ingest-eml")
    return flatten_records(
        ingest.ingest_eml(spark, table_path(data_dir, "eml_files"), output_path)
    )


def ingest_mbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each mbox message as a mail record and return the flattened records."""
    output_path = scratch_path(spark, "ingest-mbox")
    records = ingest.ingest_mbox(spark, table_path(data_dir, "mbox_files"), output_path)
    return flatten_records(records.drop("mail_id"))


def eml_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five unfolded and decoded headers of each readable EML file."""
    return messages.header_records(load(spark, data_dir, "eml_files"))


def eml_body_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected body text and its source part type for each readable EML file."""
    return _load_mail_records(spark, data_dir).select(
        "mail_id", "body_source", "body_text"
    )


def eml_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name and MIME type of each attachment in the EML files."""
    return messages.attachment_rows(_load_mail_records(spark, data_dir))


def eml_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed EML files and their defects."""
    output_path = scratch_path(spark, "audit-eml")
    return ingest.audit_eml(spark, table_path(data_dir, "eml_files"), output_path)


def hidden_html_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links the scan misses because they appear only in markup or an unselected MIME part."""
    return evasion.hidden_links(_load_mail_records(spark, data_dir))


def misleading_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find HTML links whose displayed host differs from their target host."""
    return evasion.misleading_anchors(_load_mail_records(spark, data_dir))


def mbox_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index, envelope line, length and checksum of each mbox message."""
    segments = mailboxes.split_archives(load(spark, data_dir, "mbox_files"))
    return mailboxes.piece_digests(segments.filter("msg_index IS NOT NULL"))


def mbox_stray_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spurious mbox messages caused by a 'From ' body line being parsed as a separator."""
    return mailboxes.find_false_separators(
        mailboxes.split_archives(load(spark, data_dir, "mbox_files"))
    )


def load_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input CSV files into typed records, with a status that flags invalid ones."""
    output_path = scratch_path(spark, "ingest-csv")
    return ingest.ingest_csv(spark, table_path(data_dir, "dataset_files"), output_path)


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert web pages to plain text using the same rules as for HTML mail."""
    pages = load(spark, data_dir, "pages").select(
        "page_id", strip_html("html").alias("plain_text")
    )
    return pages.withColumn("n_chars", length("plain_text").cast("bigint"))


def _load_mail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.mail_records(
        repartition_if_small(load(spark, data_dir, "eml_files"))
    )
