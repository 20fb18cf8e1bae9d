"""Link and host analysis. Hosts are skewed: a few appear in a large share of all mails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode,
    struct,
    when,
)

from lurewatch.functions import risk
from lurewatch.functions.links import distinct_hosts, link_host
from lurewatch.operators.frames import deduplicate_mails, with_columns_once
from lurewatch.operators.headers import sender_address
from lurewatch.operators.intent import with_links
from lurewatch.operators.joins import lookup
from lurewatch.operators.scoring import score_mails, with_suspicious
from lurewatch.operators.verdicts import with_labels
from lurewatch.sources.scratch import materialize


def filter_mails_with_links(mails: DataFrame) -> DataFrame:
    """Keep mails that may contain a link and add `links`; filtering first skips needless parsing."""
    return with_links(mails.filter(col("body_text").contains("://")))


def link_rows(mails: DataFrame) -> DataFrame:
    """Return one row per link, with its host and 1-based position in the mail."""
    return (
        deduplicate_mails(filter_mails_with_links(mails).select("mail_id", "links"))
        .select("mail_id", posexplode("links").alias("index", "url"))
        .select(
            "mail_id",
            (col("index") + 1).alias("link_no"),
            "url",
            link_host("url").alias("host"),
        )
    )


def host_profiles(mails: DataFrame) -> DataFrame:
    """Compute exact volume, sender, suspicious link and high-risk counts for each linked host."""
    mail_cols = ("mail_id", "sender_address", "received_at", "score")
    scored_df = score_mails(
        filter_mails_with_links(mails), "received_at", sender_address(), "links"
    )
    links = with_columns_once(
        scored_df.select(*mail_cols, explode("links").alias("url")),
        host=link_host("url"),
    )
    per_mail_counts = (
        with_suspicious(links.filter(col("host").isNotNull()))
        .groupBy("host", *mail_cols)
        .agg(count("*").alias("links"), count_if("suspicious").alias("suspicious"))
    )
    return per_mail_counts.groupBy("host").agg(
        F.sum("links").alias("link_count"),
        F.sum("suspicious").alias("suspicious_count"),
        count("*").alias("mail_count"),
        count_if(risk.is_high_risk()).alias("high_count"),
        count_distinct("sender_address").alias("sender_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def find_mails_linking_phishing_hosts(
    mails: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return unlabelled mails that link to a host whose labelled mails are mostly phishing."""
    mail_cols = ("mail_id", "mailbox_id", "received_at", "score")
    hosts = distinct_hosts("links").alias("hosts")
    scored_df = score_mails(
        filter_mails_with_links(mails), "mailbox_id", "received_at", hosts
    )
    labelled_df = with_labels(scored_df, verdicts)
    mail_hosts = materialize(
        labelled_df.select(
            *mail_cols, "label", "decided_at", explode("hosts").alias("host")
        ),
        "host-sightings",
    )
    is_phishing = col("label") == 1
    phishing_hosts = (
        mail_hosts.filter(col("label").isNotNull())
        .groupBy("host")
        .agg(
            F.min(when(is_phishing, col("decided_at"))).alias("confirmed_at"),
            (count_if(is_phishing) > count_if(~is_phishing)).alias("mostly_phishing"),
        )
        .filter("mostly_phishing")
    )
    return (
        lookup(
            mail_hosts.filter(col("label").isNull()).select("host", *mail_cols),
            phishing_hosts,
            ["host"],
        )
        .groupBy(*mail_cols)
        .agg(
            F.min(struct("confirmed_at", "host")).alias("first"),
            count("*").alias("hosts"),
        )
        .select(
            "mail_id",
            "mailbox_id",
            "first.host",
            "first.confirmed_at",
            col("hosts").cast("int").alias("host_count"),
            (col("received_at") > col("first.confirmed_at")).alias("arrived_after"),
            "score",
        )
    )
