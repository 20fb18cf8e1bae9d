"""Campaign detection and risk propagation on the graph of addresses and hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    lit,
    size,
    when,
)

from lurewatch.functions.addresses import address
from lurewatch.functions.links import distinct_hosts
from lurewatch.operators.components import connected_components
from lurewatch.operators.headers import sender_address
from lurewatch.operators.hosts import filter_mails_with_links
from lurewatch.operators.joins import lookup
from lurewatch.operators.scoring import score_mails, filter_high_risk_mails
from lurewatch.sources.scratch import materialize

PROPAGATION_STEPS = 10

# Steps between checkpoints. Truncating lineage bounds plan size and the cost of a lost executor.
CHECKPOINT_INTERVAL = 5

# The fraction of a node's reputation that comes from its own mail rather than its neighbours.
SELF_WEIGHT = 0.5


def find_campaigns(mails: DataFrame) -> DataFrame:
    """Group HIGH-risk mails that are connected through shared addresses or link hosts.

    Graph nodes are indicators (addresses and hosts), not mails: each mail adds edges from its first
    indicator to the rest. This avoids pairing mails, and copies of a mail add no new edges.
    """
    # Addresses always contain '@' and hosts never do, so they can share one namespace.
    addresses = array_compact(array(address("sender"), address("reply_to")))
    indicators = concat(addresses, distinct_hosts("links")).alias("traits")
    high_risk_mails = materialize(
        filter_high_risk_mails(mails, "mailbox_id", indicators), "risky-mail"
    )
    first_indicator = get("traits", 0)
    components = connected_components(
        high_risk_mails.select(first_indicator.alias("a"), explode("traits").alias("b"))
    )
    mail_nodes = high_risk_mails.select(
        "mail_id", "mailbox_id", first_indicator.alias("node")
    )
    members = materialize(
        lookup(mail_nodes, components, ["node"], "left").select(
            "mail_id", "mailbox_id", coalesce("component", "node").alias("component")
        ),
        "campaign-members",
    )
    campaigns = members.groupBy("component").agg(
        F.min("mail_id").alias("campaign_id"),
        count("*").alias("campaign_size"),
        count_distinct("mailbox_id").alias("mailbox_count"),
    )
    # A mail without indicators has a null join key, so it becomes a single-mail campaign.
    return lookup(members, campaigns, ["component"], "left").select(
        "mail_id",
        coalesce("campaign_id", "mail_id").alias("campaign_id"),
        coalesce("campaign_size", lit(1)).alias("campaign_size"),
        coalesce("mailbox_count", lit(1)).alias("mailbox_count"),
    )


def propagate_reputation(mails: DataFrame, steps: int = PROPAGATION_STEPS) -> DataFrame:
    """Iteratively average each sender's and host's mean score with its neighbours' reputation.

    Every step joins the same materialized edges in the same way, so Spark reuses their shuffle
    output and only the node values are reshuffled between steps.
    """
    mails_with_links = materialize(
        score_mails(
            filter_mails_with_links(mails),
            sender_address(),
            distinct_hosts("links").alias("hosts"),
        )
        .filter(col("sender_address").isNotNull() & (size("hosts") > 0))
        .select("sender_address", "hosts", "score"),
        "linking-mail",
    )
    endpoints = explode(array_prepend("hosts", col("sender_address")))
    nodes = materialize(
        mails_with_links.select(endpoints.alias("node"), "score")
        .groupBy("node")
        .agg(count("*").alias("mail_count"), avg("score").alias("own_risk")),
        "nodes",
    )
    edges = mails_with_links.select("sender_address", explode("hosts").alias("host"))
    bidirectional_expr = (
        "stack(2, sender_address, host, host, sender_address) AS (node, neighbour)"
    )
    weighted_edges = (
        edges.groupBy("sender_address", "host")
        .count()
        .selectExpr(bidirectional_expr, "count")
    )
    directed_edges = materialize(lookup(weighted_edges, nodes, ["node"]), "arcs")

    neighbour_mean = F.sum(col("count") * col("reputation")) / F.sum("count")
    updated_reputation = (
        SELF_WEIGHT * col("own_risk") + (1 - SELF_WEIGHT) * neighbour_mean
    )
    state = nodes.withColumn("reputation", col("own_risk"))
    for step in range(steps):
        if step and step % CHECKPOINT_INTERVAL == 0:
            state = materialize(state, "reputation")
        neighbours = state.select(col("node").alias("neighbour"), "reputation")
        contributions = lookup(directed_edges, neighbours, ["neighbour"])
        state = contributions.groupBy(*nodes.columns).agg(
            updated_reputation.alias("reputation")
        )
    node_type = when(col("node").contains("@"), "sender").otherwise("host")
    return state.select(node_type.alias("kind"), "*")
