"""Sender profiles, rolling sender history and display name spoofing detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    median,
    struct,
    try_divide,
    when,
)

from lurewatch.functions import risk
from lurewatch.functions.addresses import address, extract_display_name, extract_domain
from lurewatch.functions.dates import SECONDS_PER_DAY, add_seconds
from lurewatch.operators.headers import domains_differ, sender_address
from lurewatch.operators.joins import lookup
from lurewatch.operators.ordering import with_running_aggregates
from lurewatch.operators.scoring import score_mails
from lurewatch.sources.scratch import materialize

HISTORY_SECONDS = 7 * SECONDS_PER_DAY


def build_sender_profiles(mails: DataFrame) -> DataFrame:
    """Aggregate mail volume, mailbox count and risk metrics per sender address.

    Every metric supports map-side partial aggregation, including the exact median, whose state is
    a count for each of the few possible scores.
    """
    reply_address = address("reply_to").alias("reply_address")
    # Bitwise NOT reverses the ID order, so the maximum breaks ties by the lowest ID.
    riskiest = F.max(struct("score", "received_at", bitwise_not("mail_id").alias("id")))
    return (
        score_mails(mails, "mailbox_id", "received_at", sender_address(), reply_address)
        .filter(col("sender_address").isNotNull())
        .groupBy("sender_address")
        .agg(
            count("*").alias("mail_count"),
            count_distinct("mailbox_id").alias("mailbox_count"),
            count_if(risk.is_high_risk()).alias("high_count"),
            count_if(domains_differ("sender_address", "reply_address")).alias(
                "mismatch_count"
            ),
            avg("score").alias("mean_score"),
            median("score").alias("median_score"),
            bitwise_not(riskiest["id"]).alias("riskiest_mail_id"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def compute_sender_history(mails: DataFrame) -> DataFrame:
    """Compute point-in-time sender history for each mail, as of when it was received."""
    scored = score_mails(mails, "mailbox_id", "received_at", sender_address())
    sender_mails = materialize(
        scored.filter(col("sender_address").isNotNull()).select(
            "mail_id", "sender_address", "mailbox_id", "received_at", "score"
        ),
        "sender-mail",
    )
    contact_keys = ["sender_address", "mailbox_id"]
    first_contacts = sender_mails.groupBy(*contact_keys).agg(
        F.min("received_at").alias("first_at")
    )
    return lookup(
        _with_rolling_totals(sender_mails),
        first_contacts,
        contact_keys,
        counted_in=sender_mails,
    ).select(
        "mail_id",
        "sender_address",
        "score",
        "prior_count",
        "prior_high",
        try_divide("prior_points", "prior_count").alias("prior_mean_score"),
        "previous_at",
        (col("received_at") == col("first_at")).alias("first_contact"),
    )


def find_spoofed_display_names(mails: DataFrame) -> DataFrame:
    """Return mails whose sender domain is not the most common one for their display name."""
    display_name = extract_display_name("sender").alias("display_name")
    named_mails = materialize(
        score_mails(
            mails,
            display_name,
            extract_domain(address("sender")).alias("sender_domain"),
        )
        .filter((col("display_name") != "") & col("sender_domain").isNotNull())
        .select("mail_id", "display_name", "sender_domain", "score"),
        "display-names",
    )
    join_keys = ["display_name", "sender_domain"]
    domain_counts = named_mails.groupBy(*join_keys).agg(
        count("*").alias("domain_count")
    )
    most_common = F.min(struct((-col("domain_count")).alias("rarity"), "sender_domain"))
    usual_domains = domain_counts.groupBy("display_name").agg(
        most_common["sender_domain"].alias("usual_domain"),
        F.max("domain_count").alias("usual_count"),
    )
    mismatches = lookup(domain_counts, usual_domains, ["display_name"]).filter(
        "sender_domain != usual_domain"
    )
    return lookup(named_mails, mismatches, join_keys).select(
        "mail_id", *join_keys, "usual_domain", "usual_count", "domain_count", "score"
    )


def _with_rolling_totals(sender_mails: DataFrame) -> DataFrame:
    """Add the sender's rolling seven-day totals and previous receipt time to each mail.

    Each mail emits an add event on receipt (sign 1), an expiry event seven days later (-1) and a
    read event (0) that sorts before all changes at the same timestamp. This turns the sliding window
    into a running sum, which can be split across tasks even when the data is skewed by sender.
    """
    sign = col("sign")
    received_at = col("received_at")
    events = sender_mails.withColumn("sign", explode(lit([0, 1, -1]))).withColumns(
        {
            "at": when(sign < 0, add_seconds(received_at, HISTORY_SECONDS)).otherwise(
                received_at
            ),
            "is_change": sign != 0,
        }
    )
    running_totals = with_running_aggregates(
        events,
        within=["sender_address"],
        order=["at", "is_change", "mail_id"],
        sums={
            "prior_count": sign,
            "prior_high": sign * risk.is_high_risk().cast("int"),
            "prior_points": sign * col("score"),
        },
        maxima={"previous_at": when(sign > 0, received_at)},
    )
    return running_totals.filter(sign == 0)
