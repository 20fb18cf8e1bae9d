"""Queries that extract per-mail signals: links, headers and the keyword intent graph."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.operators import headers, hosts, intent
from lurewatch.operators.frames import deduplicate_mails, repartition_if_small
from lurewatch.operators.reports import with_lists_as_text
from lurewatch.schemas import GRAPH_FIELDS
from lurewatch.sources.catalog import load


def mail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link and its host from each mail body."""
    return hosts.link_rows(load(spark, data_dir, "mails"))


def mail_sent_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each mail's Date header as a timestamp and compute the delivery delay."""
    return headers.sent_times(load(spark, data_dir, "mails"))


def sender_domain_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mail's addresses and flag Reply-To or Return-Path domain mismatches."""
    return headers.domain_mismatches(load(spark, data_dir, "mails"))


def urgency_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mail and matched urgency term."""
    return intent.term_rows(load(spark, data_dir, "mails"), "urgency")


def authority_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mail and matched authority term."""
    return intent.term_rows(load(spark, data_dir, "mails"), "authority")


def identity_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the team that each mail claims to come from."""
    return intent.identity_claims(load(spark, data_dir, "mails"))


def action_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each mail's requested action and the surrounding text."""
    return intent.requested_actions(load(spark, data_dir, "mails"))


def heuristic_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each mail's five-field intent graph offline from keywords and links."""
    graphs = intent.with_heuristic_graph(
        repartition_if_small(load(spark, data_dir, "mails"))
    )
    return deduplicate_mails(
        with_lists_as_text(graphs.select("mail_id", *GRAPH_FIELDS))
    )
