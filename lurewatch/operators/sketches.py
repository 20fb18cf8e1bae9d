"""Approximate link statistics computed from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from lurewatch.functions.dates import to_utc_date
from lurewatch.functions.links import distinct_hosts
from lurewatch.operators.frames import deduplicate_mails
from lurewatch.operators.headers import sender_address
from lurewatch.operators.hosts import filter_mails_with_links

# 2 ** 13 HyperLogLog buckets: at most 8 KB per sketch and a standard error of about 1.2 percent.
REACH_SKETCH_PRECISION = 13

# Minimum fraction of all mail-link pairs that a link needs to be reported.
MIN_LINK_FREQUENCY = 0.0015

# Top-k sketch capacity. Bounds the count error at 0.03 percent of all pairs.
MAX_TRACKED_LINKS = 10_000

# Partial sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 128


def build_daily_reach_sketches(mails: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of mailboxes and senders per linked host and UTC day.

    Sketch updates are idempotent, so redelivered mail needs no deduplication shuffle.
    """
    mail_cols = ("mailbox_id", "sender_address", "mail_day")
    return (
        filter_mails_with_links(mails)
        .select(
            "mailbox_id",
            sender_address(),
            to_utc_date("received_at").alias("mail_day"),
            "links",
        )
        .select(*mail_cols, explode(distinct_hosts("links")).alias("host"))
        .groupBy("host", "mail_day")
        .agg(
            hll_sketch_agg("mailbox_id", REACH_SKETCH_PRECISION).alias("mailboxes"),
            hll_sketch_agg("sender_address", REACH_SKETCH_PRECISION).alias("senders"),
        )
    )


def estimate_total_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each host's total reach by merging sketches from `build_daily_reach_sketches`."""
    return daily_sketches.groupBy("host").agg(
        count("*").cast("int").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("mailboxes")).alias("approx_mailboxes"),
        hll_sketch_estimate(hll_union_agg("senders")).alias("approx_senders"),
    )


def estimate_frequent_links(mails: DataFrame) -> DataFrame:
    """Return the most frequent links with their approximate mail counts."""
    links = filter_mails_with_links(mails).select(
        "mail_id", array_distinct("links").alias("links")
    )
    pairs = deduplicate_mails(links).select(
        explode("links").alias("url"),
        (spark_partition_id() % MERGE_GROUPS).alias("group"),
    )
    merged = (
        pairs.groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(url, {MAX_TRACKED_LINKS})").alias("sketch"),
            count("*").alias("pairs"),
        )
        # Grouping by a constant returns no rows on empty input; a global aggregate would fail.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_LINKS})").alias("sketch"),
            F.sum("pairs").alias("total_pairs"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_LINKS})"))
    return merged.select(estimates.alias("url", "approx_mails"), "total_pairs").filter(
        col("approx_mails") >= MIN_LINK_FREQUENCY * col("total_pairs")
    )
