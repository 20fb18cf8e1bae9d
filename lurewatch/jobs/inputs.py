"""Shared readers for job inputs that support multiple source formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, shiftleft, when

from lurewatch.operators import datasets, mailboxes
from lurewatch.operators.csv_lines import assemble_records
from lurewatch.operators.frames import Step
from lurewatch.operators.ordering import with_position
from lurewatch.schemas import MAIL_RECORD_DDL, TABLE_SCHEMAS, require_columns
from lurewatch.sources import catalog, files, storage
from lurewatch.sources.buckets import read_stored
from lurewatch.sources.scratch import materialize, materialize_result
from lurewatch.sources.tables import is_table, read_table

# Generated ids for CSV rows combine the file id and row number, with this many bits for the row.
_ROW_BITS = 32


def read_mail_records(spark: SparkSession, source: str) -> DataFrame:
    """Read a mail table written by the gateway or an ingest job and validate its schema."""
    return require_columns(
        read_stored(spark, source), MAIL_RECORD_DDL, f"The mail table at {source}"
    )


def read_optional(
    spark: SparkSession, source: str | None, table_name: str
) -> DataFrame:
    """Read a standard table, or return an empty DataFrame with its schema if `source` is None."""
    if source is None:
        # limit(0) tells the optimiser that the table is empty, so it can eliminate joins with it.
        return spark.createDataFrame([], TABLE_SCHEMAS[table_name]).limit(0)
    return catalog.read_checked(spark, source, table_name)


def read_responses(spark: SparkSession, source: str | None) -> DataFrame:
    """Read the model response log, or return an empty DataFrame if `source` is None."""
    return read_optional(spark, source, "model_responses")


def read_mailboxes(spark: SparkSession, source: str, transform: Step) -> DataFrame:
    """Apply a row-wise transform to the messages in an `mbox_files` table, file or directory."""
    if is_table(spark, source):
        return transform(
            mailboxes.split_archives(catalog.read_checked(spark, source, "mbox_files"))
        )
    segments_df = files.read_mbox_segments(spark, source)
    return mailboxes.split_segments(
        segments_df, files.list_mailboxes(spark, source), transform
    )


def read_csv(
    spark: SparkSession, source: str, keep_quoted_empty: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return file checks and parsed records for a `dataset_files` table, file or directory."""
    if is_table(spark, source):
        csv_files_df = catalog.read_checked(spark, source, "dataset_files")
        return datasets.check_headers(csv_files_df), datasets.parse_csv_files(
            csv_files_df
        )
    lines_df = files.read_csv_lines(spark, source)
    csv_files_df, records_df = assemble_records(lines_df, files.list_csv(spark, source))
    return datasets.check_headers(csv_files_df), datasets.parse_records(
        records_df, keep_quoted_empty
    )


def read_labelled(spark: SparkSession, source: str) -> DataFrame:
    """Read `text_id`, `text`, `label` and `subtype` from a table, CSV file or CSV directory.

    Only `text` and `label` are required. If ids are missing, rows are numbered in storage order.
    """
    storage.require_path(spark, source, "Dataset")
    if is_table(spark, source):
        texts_df = _read_labelled_table(spark, source)
    else:
        texts_df = materialize_result(
            spark, lambda: _read_labelled_csv(spark, source), "texts"
        )
    return texts_df.select("text_id", "text", "label", "subtype")


def _read_labelled_table(spark: SparkSession, source: str) -> DataFrame:
    texts_df = read_table(spark, source)
    for column, data_type in {
        "text_id": "bigint",
        "label": "double",
        "subtype": "string",
    }.items():
        if column in texts_df.columns:
            texts_df = texts_df.withColumn(column, col(column).try_cast(data_type))
    require_columns(texts_df, "text string, label double", f"The dataset at {source}")
    # Set non-integer labels to null; a plain cast would truncate 0.9 to 0.
    int_label = col("label").try_cast("int")
    texts_df = texts_df.withColumn("label", when(int_label == col("label"), int_label))
    if "subtype" not in texts_df.columns:
        texts_df = texts_df.withColumn("subtype", lit(None).cast("string"))
    if "text_id" not in texts_df.columns:
        metadata_columns = ("_metadata.file_path", "_metadata.row_index")
        with_metadata_df = texts_df.select(
            "text", "label", "subtype", *metadata_columns
        )
        numbered_df = with_position(with_metadata_df, [], ["file_path", "row_index"])
        texts_df = materialize(
            numbered_df.withColumnRenamed("position", "text_id"), "texts"
        )
    return texts_df


def _read_labelled_csv(spark: SparkSession, source: str) -> DataFrame:
    file_checks_df, records_df = read_csv(spark, source, keep_quoted_empty=True)
    first_check = (
        file_checks_df.select("reason", "path")
        .orderBy(desc_nulls_last("reason"), "path")
        .first()
    )
    if first_check is None:
        raise ValueError(f"The dataset at {source} holds no CSV file")
    if first_check.reason:
        raise ValueError(
            f"{first_check.path} needs the columns text and label: {first_check.reason}"
        )
    generated_id = shiftleft("dataset_id", _ROW_BITS) + col("row_no")
    # A record with extra fields was probably split incorrectly, so set its label to null.
    label = when(col("status") != "extra_fields", col("label"))
    return records_df.withColumns(
        {"text_id": coalesce("text_id", generated_id), "label": label}
    )
