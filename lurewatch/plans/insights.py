"""Corpus-wide queries: trends, senders, hosts, campaigns and review queues."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.jobs import scan
from lurewatch.operators import corpus, hosts, networks, senders, sketches, triage
from lurewatch.operators.borrowed_names import find_impersonated_names
from lurewatch.operators.frames import repartition_if_small
from lurewatch.operators.lookalikes import lookalike_domains
from lurewatch.sources.catalog import load, load_all, table_path
from lurewatch.sources.scratch import scratch_path
from lurewatch.sql_functions import register_functions

# The factors array is never empty. Without OUTER, Spark would push a non-empty filter down to the
# scan, duplicating the entire text search expression once per factor.
_DOMAIN_FACTOR_PROFILE_SQL = """
WITH graphs AS (
    SELECT mail_id, sender, intent_graph(subject, body_text) AS graph FROM {mails}
), judged AS (
    SELECT DISTINCT mail_id, address_domain(sender) AS sender_domain,
        risk_factors(graph) AS factors, risk_score(graph) AS score
    FROM graphs
), parts AS (
    SELECT sender_domain, factor, status, risk_band(score) AS band,
        risk_band(score - contribution) AS band_without
    FROM judged LATERAL VIEW OUTER inline(factors) part
)
SELECT sender_domain, factor, count(*) AS mail_count,
    count_if(status = 'TRIGGERED') AS triggered_count,
    count_if(band = 'HIGH' AND band_without != 'HIGH') AS decisive_count
FROM parts WHERE sender_domain IS NOT NULL GROUP BY sender_domain, factor
"""


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mail volume and risk per day, with a seven-day trend."""
    return scan.summarize_days(
        spark,
        table_path(data_dir, "mails"),
        scratch_path(spark, "daily"),
        responses=table_path(data_dir, "model_responses"),
    )


def signal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and substring-only matches for each urgency and authority signal."""
    return corpus.signal_counts(load(spark, data_dir, "mails"))


def attachment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mail risk by attachment type."""
    return corpus.attachment_types(load(spark, data_dir, "mails"))


def mailbox_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk unlabelled mails per mailbox."""
    return triage.build_review_queues(
        *load_all(spark, data_dir, "mails", "model_responses", "verdicts")
    )


def verdict_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review counts, time to first verdict and revision counts per band."""
    return triage.compute_review_turnaround(
        *load_all(spark, data_dir, "mails", "verdicts")
    )


def sender_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, reach, risk and reply mismatches per sender address."""
    return senders.build_sender_profiles(load(spark, data_dir, "mails"))


def sender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mail with its sender's history as of the time it was received."""
    return senders.compute_sender_history(load(spark, data_dir, "mails"))


def display_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mail whose display name is usually associated with another domain."""
    return senders.find_spoofed_display_names(load(spark, data_dir, "mails"))


def domain_factor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per domain how often each factor triggers and is decisive for HIGH, using Spark SQL."""
    register_functions(spark)
    return spark.sql(
        _DOMAIN_FACTOR_PROFILE_SQL,
        mails=repartition_if_small(load(spark, data_dir, "mails")),
    )


def borrowed_sender_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mail that mentions a known sender in the corpus but comes from another domain."""
    return find_impersonated_names(load(spark, data_dir, "mails"))


def lookalike_sender_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains of delivered or held mail at edit distance one from a trusted sender domain."""
    return lookalike_domains(
        *load_all(spark, data_dir, "mails", "held_mails", "verdicts")
    )


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, senders, suspicious links and risk per linked host."""
    return hosts.host_profiles(load(spark, data_dir, "mails"))


def confirmed_host_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreviewed mail that links to hosts seen in confirmed phishing."""
    return hosts.find_mails_linking_phishing_hosts(
        *load_all(spark, data_dir, "mails", "verdicts")
    )


def campaign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk mail grouped into campaigns through shared addresses and hosts."""
    return networks.find_campaigns(load(spark, data_dir, "mails"))


def sender_host_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk between senders and the hosts they link to."""
    return networks.propagate_reputation(load(spark, data_dir, "mails"))


def approx_host_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct mailboxes and senders per host by merging stored daily sketches."""
    return scan.summarize_reach(
        spark, table_path(data_dir, "mails"), scratch_path(spark, "reach")
    )


def approx_frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent links using an approximate top-k sketch."""
    return sketches.estimate_frequent_links(load(spark, data_dir, "mails"))
