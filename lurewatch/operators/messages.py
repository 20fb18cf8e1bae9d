"""Parse raw message bytes in a `content` column into mail records and detect defects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from lurewatch.functions.html import strip_html
from lurewatch.functions.links import extract_links
from lurewatch.functions.mime import parse_message
from lurewatch.functions.text import empty_to_null
from lurewatch.operators.frames import with_columns_once
from lurewatch.schemas import HEADER_COLUMNS, UNREADABLE

RECORD_COLUMNS = (*HEADER_COLUMNS, "body_text", "links", "attachments")


def parse_messages(files: DataFrame) -> DataFrame:
    """Replace `content` with the record columns, message structure metadata and `reason`.

    The metadata columns are `has_headers`, `body_source` and `html_parts`.
    `reason` is null for a valid record and otherwise holds the quarantine reason.
    """
    return _with_record(_unpack_messages(files)).drop("content", "message")


def mail_records(files: DataFrame) -> DataFrame:
    """Return only the valid records from `parse_messages`."""
    return parse_messages(files).filter(col("reason").isNull()).drop("reason")


def header_records(files: DataFrame) -> DataFrame:
    """Return the five headers of each record, parsing only up to the first empty line."""
    header_text = col("content").cast("string")
    for empty_line in ("\n\n", "\n\r\n"):
        header_text = substring_index(header_text, empty_line, 1)
    records = mail_records(files.withColumn("content", header_text.cast("binary")))
    return records.select("mail_id", *HEADER_COLUMNS)


def attachment_rows(records: DataFrame) -> DataFrame:
    """Explode each record into one row per attachment, numbered from 1."""
    exploded = records.select(
        "mail_id", posexplode("attachments").alias("index", "attachment")
    )
    return exploded.select(
        "mail_id", (col("index") + 1).alias("attachment_no"), "attachment.*"
    )


def message_defects(files: DataFrame) -> DataFrame:
    """Return each file's highest-priority `defect`, which is null for a well-formed file."""
    message = col("message")
    declared_multipart = get(message.parts, 0).mime_type.startswith("multipart/")
    defect = (
        when(message.isNull() | message.error.isNotNull(), UNREADABLE)
        .when(col("size_bytes") == 0, "empty")
        .when(~message.has_headers, "no_headers")
        .when(declared_multipart & ~_has_parts(), "boundary_missing")
        .when(declared_multipart & ~message.closed, "truncated")
        .when(empty_to_null(message.sender).isNull(), "no_sender")
    )
    files_with_size = files.withColumn(
        "size_bytes", octet_length("content").cast("bigint")
    )
    return _unpack_messages(files_with_size).select(
        "mail_id", "path", defect.alias("defect"), "size_bytes"
    )


def _unpack_messages(files: DataFrame) -> DataFrame:
    return with_columns_once(files, message=parse_message("content"))


def _has_parts() -> Column:
    return size("message.parts") > 1


def _with_record(parsed: DataFrame) -> DataFrame:
    """Add the record columns, using the first part with text as the body.

    HTML tags are stripped only in multipart messages.
    """
    message, body = col("message"), col("_body")
    is_html = _has_parts() & (body.mime_type == "text/html")
    attachment_parts = F.filter(
        message.parts,
        lambda part: _has_parts()
        & part.disposition.contains("attachment")
        & (part.filename != ""),
    )
    columns = {
        **{header: message[header] for header in HEADER_COLUMNS},
        "sender": coalesce(message.sender, lit("")),
        "has_headers": message.has_headers,
        "body_source": when(~_has_parts(), "single")
        .when(body.isNull(), "none")
        .when(is_html, "html")
        .otherwise("plain"),
        "body_text": coalesce(when(is_html, strip_html(body.text)), body.text, lit("")),
        "attachments": transform(attachment_parts, _attachment),
        "html_parts": F.filter(
            message.parts, lambda part: part.mime_type == "text/html"
        ).text,
        "reason": when(message.isNull(), UNREADABLE).otherwise(message.error),
    }
    first_text_part = get(
        F.filter(message.parts, lambda part: part.text.isNotNull()), 0
    )
    records = parsed.withColumn("_body", first_text_part).withColumns(columns)
    return records.withColumn("links", extract_links("body_text")).drop("_body")


def _attachment(part: Column) -> Column:
    return struct(part.filename.alias("filename"), part.mime_type.alias("mime_type"))
