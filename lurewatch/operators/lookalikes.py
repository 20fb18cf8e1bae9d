"""Detect lookalike sender domains that are one edit away from a trusted domain.

Uses an equi-join instead of pairwise comparison. Each domain generates a few join keys per
character, such that two distinct domains share a key if and only if they are one edit apart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    overlay,
    reverse,
    sequence,
    struct,
    substr,
)

from lurewatch.functions.addresses import address, extract_domain
from lurewatch.operators.frames import deduplicate_mails, with_columns_once, union_all
from lurewatch.operators.joins import lookup, prefilter
from lurewatch.operators.verdicts import with_labels
from lurewatch.sources.scratch import materialize

# A trusted domain has at least this many legitimate mails, and more legitimate than phishing mails.
MIN_LEGITIMATE_MAILS = 5

EDITS = ("insert", "delete", "replace", "swap")


def lookalike_domains(
    mails: DataFrame, held_mails: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return one row per lookalike pair of untrusted and trusted domains, with the `edit` type."""
    delivered = with_labels(deduplicate_mails(_with_domain(mails, "mail_id")), verdicts)
    domain_stats = materialize(
        union_all(
            [delivered, _with_domain(held_mails, "held_id").dropDuplicates(["held_id"])]
        )
        .groupBy("sender_domain")
        .agg(
            count_if(col("label") == 0).alias("legitimate_count"),
            count_if(col("label") == 1).alias("phishing_count"),
            count("mail_id").alias("mail_count"),
            count("held_id").alias("held_count"),
            count_distinct("mailbox_id").alias("mailbox_count"),
            F.min("received_at").alias("first_seen"),
        ),
        "domains",
    )
    legitimate_count = col("legitimate_count")
    is_trusted = (legitimate_count >= MIN_LEGITIMATE_MAILS) & (
        legitimate_count > col("phishing_count")
    )
    trusted = domain_stats.filter(is_trusted).select(
        col("sender_domain").alias("trusted_domain"), legitimate_count
    )
    candidates = domain_stats.filter(~is_trusted).drop(
        "legitimate_count", "phishing_count"
    )
    return join_one_edit_apart(candidates, trusted).select(
        "sender_domain",
        "trusted_domain",
        "edit",
        legitimate_count,
        *candidates.columns[1:]
    )


def join_one_edit_apart(candidates: DataFrame, trusted: DataFrame) -> DataFrame:
    """Join rows whose `sender_domain` is one `edit` from a `trusted_domain`, and deduplicate."""
    lengths = sequence(length("trusted_domain") - 1, length("trusted_domain") + 1)
    valid_lengths = trusted.select(explode(lengths).alias("length")).distinct()
    filtered = prefilter(
        candidates.withColumn("length", length("sender_domain")),
        valid_lengths,
        "length",
    )

    domain = col("sender_domain")
    position = col("at")
    swapped = overlay(domain, reverse(substr(domain, position, lit(2))), position)
    candidate_keys = _edit_join_keys(
        filtered, domain, _delete_char(domain), domain, _delete_char(domain), swapped
    )
    domain = col("trusted_domain")
    trusted_keys = materialize(
        _edit_join_keys(
            trusted, domain, domain, _delete_char(domain), _delete_char(domain), domain
        ),
        "edits",
    )
    return (
        lookup(prefilter(candidate_keys, trusted_keys, "key"), trusted_keys, ["key"])
        .filter("sender_domain != trusted_domain")
        .select(*candidates.columns, *trusted.columns, "key.edit")
        .distinct()
    )


def _with_domain(mails: DataFrame, id_column: str) -> DataFrame:
    mails_with_domain = with_columns_once(
        mails, sender_domain=extract_domain(address("sender"))
    ).filter("sender_domain IS NOT NULL")
    return mails_with_domain.select(
        id_column, "sender_domain", "mailbox_id", "received_at"
    )


def _edit_join_keys(domains: DataFrame, domain: Column, *variants: Column) -> DataFrame:
    """Generate a join `key` per character position `at` and edit type.

    `variants` gives, in `EDITS` order, the string that must match on both sides of the join.
    """
    keys = (
        struct(
            lit(edit).alias("edit"),
            (col("at") if edit == "replace" else lit(0)).alias("place"),
            variant.alias("form"),
        )
        for edit, variant in zip(EDITS, variants, strict=True)
    )
    with_positions = domains.withColumn("at", explode(sequence(lit(1), length(domain))))
    with_keys = with_positions.withColumn("key", explode(array(*keys)))
    # Keep keys for the unmodified domain only at the first position to avoid duplicates.
    return with_keys.filter((col("key.form") != domain) | (col("at") == 1)).drop("at")


def _delete_char(domain: Column) -> Column:
    return overlay(domain, lit(""), col("at"), 1)
