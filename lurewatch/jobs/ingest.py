"""Ingest raw mail and labelled CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, xxhash64

from lurewatch.jobs.inputs import read_csv, read_mailboxes
from lurewatch.jobs.outputs import write_with_quarantine
from lurewatch.operators.frames import union_all
from lurewatch.operators.mailboxes import parse_pieces, piece_digests
from lurewatch.operators.messages import RECORD_COLUMNS, message_defects, parse_messages
from lurewatch.sources import files
from lurewatch.sources.publish import write_table
from lurewatch.sources.scratch import materialize
from lurewatch.sources.tables import read_table

EML_KEY_COLUMNS = ("mail_id", "path")
MBOX_KEY_COLUMNS = ("mbox_id", "msg_index", "path")


def ingest_eml(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse single-message files into `output/records`, leaving out all raw bytes."""
    eml_source = files.open_eml(spark, source)
    parsed_df = parse_messages(eml_source.files)
    records_df = parsed_df.select(*EML_KEY_COLUMNS, *RECORD_COLUMNS, "reason")
    return write_with_quarantine(
        records_df, output, "records", EML_KEY_COLUMNS, eml_source.skipped
    )


def ingest_mbox(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Split mailbox archives and parse every message into `output/records`.

    Each record is assigned a `mail_id` so that downstream jobs can read it as stored mail.
    """
    columns = (*MBOX_KEY_COLUMNS, *RECORD_COLUMNS, "reason")
    parsed_df = read_mailboxes(
        spark, source, lambda df: parse_pieces(df).select(*columns)
    )
    records_df = parsed_df.select(
        xxhash64("mbox_id", "msg_index").alias("mail_id"), *columns
    )
    return write_with_quarantine(records_df, output, "records", MBOX_KEY_COLUMNS)


def index_mbox(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write an index of mailbox archive messages and their checksums to `output/messages`."""
    digests_df = read_mailboxes(spark, source, piece_digests)
    return write_table(digests_df.filter("msg_index IS NOT NULL"), f"{output}/messages")


def audit_eml(spark: SparkSession, source: str, output: str) -> DataFrame:
    """List the malformed single-message files in `output/defects`."""
    eml_files_df, _, get_skipped_files = files.open_eml(spark, source)
    audit_df = message_defects(eml_files_df)
    if get_skipped_files:
        audit_df = materialize(audit_df, "judged-files")
        audit_df = union_all(
            [
                audit_df,
                get_skipped_files(audit_df).withColumnRenamed("reason", "defect"),
            ]
        )
    return write_table(audit_df.filter("defect IS NOT NULL"), f"{output}/defects")


def ingest_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load labelled CSV files into `output/records`; return valid and invalid rows with `status`."""
    file_checks_df, records_df = read_csv(spark, source)
    columns = records_df.drop("text_id", "status").columns
    records_df = records_df.select(
        *columns, nullif("status", lit("ok")).alias("reason")
    )
    valid_df = write_with_quarantine(
        records_df,
        output,
        "records",
        columns,
        lambda _: get_rejected_files(file_checks_df),
    )
    invalid_df = read_table(spark, f"{output}/quarantine").filter("row_no IS NOT NULL")
    return valid_df.withColumn("status", lit("ok")).union(
        invalid_df.select(*columns, "reason")
    )


def get_rejected_files(file_checks_df: DataFrame) -> DataFrame:
    """Return quarantine rows for CSV files that failed file-level validation."""
    return file_checks_df.filter("reason IS NOT NULL").select(
        "dataset_id", "path", "reason"
    )
