"""Parse mail headers for the sent time and the Reply-To and Return-Path addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, unix_seconds, when

from lurewatch.functions import dates
from lurewatch.functions.addresses import address, extract_domain
from lurewatch.functions.text import empty_to_null
from lurewatch.operators.frames import deduplicate_mails, with_columns_once


def sender_address() -> Column:
    """Return the normalised address from the `sender` column, aliased as `sender_address`."""
    return address("sender").alias("sender_address")


def domains_differ(left: Column | str, right: Column | str) -> Column:
    """Return true when both address columns have a value and their domains differ."""
    return coalesce(extract_domain(left) != extract_domain(right), lit(False))


def with_sent_time(mails: DataFrame) -> DataFrame:
    """Add `sent_at` and `delay_seconds` until receipt; both are null for an unparseable date."""
    parsed_df = with_columns_once(mails, _date=dates.parse_date_fields("date_header"))
    parsed_df = with_columns_once(
        parsed_df, sent_at=dates.fields_to_timestamp("_date")
    ).drop("_date")
    delay = unix_seconds("received_at") - unix_seconds("sent_at")
    return parsed_df.withColumn("delay_seconds", delay)


def sent_times(mails: DataFrame) -> DataFrame:
    """Return each mail's sent time and delivery delay, with a parse `status` explaining nulls."""
    status = (
        when(empty_to_null(trim("date_header")).isNull(), "missing")
        .when(col("sent_at").isNull(), "unreadable")
        .otherwise("ok")
    )
    parsed_df = with_sent_time(mails).withColumn("status", status)
    return deduplicate_mails(
        parsed_df.select("mail_id", "status", "sent_at", "delay_seconds")
    )


def domain_mismatches(mails: DataFrame) -> DataFrame:
    """Return each mail's addresses, flagging Reply-To or Return-Path outside the sender's domain."""
    addresses = mails.select(
        "mail_id",
        sender_address(),
        address("reply_to").alias("reply_address"),
        address("return_path").alias("return_address"),
    )
    return deduplicate_mails(addresses).select(
        "mail_id",
        "sender_address",
        extract_domain("sender_address").alias("sender_domain"),
        "reply_address",
        extract_domain("reply_address").alias("reply_domain"),
        extract_domain("return_address").alias("return_domain"),
        domains_differ("sender_address", "reply_address").alias("reply_mismatch"),
        domains_differ("sender_address", "return_address").alias("return_mismatch"),
    )
