"""Vocabulary drift of incoming mail relative to the baseline's training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_prepend,
    col,
    collect_list,
    concat,
    count,
    exists,
    expr,
    lit,
    log2,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from lurewatch.functions.dates import utc_week
from lurewatch.functions.metrics import total
from lurewatch.functions.terms import string_array
from lurewatch.functions.text import classifier_text, tokens
from lurewatch.operators.baseline import fit_vocabulary
from lurewatch.operators.frames import (
    deduplicate_mails,
    with_columns_once,
    repartition_if_small,
)
from lurewatch.operators.joins import prefilter
from lurewatch.sources.scratch import materialize

# Sentinels, not real tokens: each mail emits one, depending on whether it has a vocabulary term.
_SEEING, _BLIND = "+", "-"


def weekly_drift(train_df: DataFrame, mails: DataFrame) -> DataFrame:
    """Compute the weekly out-of-vocabulary (OOV) rate and divergence from the training data.

    Tokens are grouped into one bucket per vocabulary term plus one OOV bucket. `divergence` is the
    Jensen-Shannon divergence of the bucket distributions in bits, `blind_count` counts mails with
    no vocabulary term, and `top_unknown` is the OOV token with the highest document frequency.
    """
    vocabulary = fit_vocabulary(train_df)
    train_token_count = train_df.agg(total(size(tokens("text")))).first()[0]
    train_bucket_counts = [entry.occurrences for entry in vocabulary.terms]
    train_bucket_counts.append(train_token_count - sum(train_bucket_counts))

    token, occurrences, is_known = map(col, ("token", "occurrences", "known"))
    is_unknown = ~is_known & ~token.isin(_SEEING, _BLIND)
    weekly_counts = (
        _token_counts(mails, vocabulary.names)
        .groupBy("week_start")
        .agg(
            total("mails", token.isin(_SEEING, _BLIND)).alias("mail_count"),
            total("mails", token == _BLIND).alias("blind_count"),
            total(occurrences).alias("token_count"),
            total(occurrences, is_unknown).alias("unknown_count"),
            collect_list(when(is_known, struct(token, occurrences))).alias("terms"),
            F.min(when(is_unknown, struct(-col("mails"), token)))["token"].alias(
                "top_unknown"
            ),
        )
    )
    term_counts = transform(
        string_array(vocabulary.names), lambda term: col("terms")[term]
    )
    contributions = zip_with(
        array_append(term_counts, col("unknown_count")),
        expr(f"array({', '.join(map(str, train_bucket_counts))})"),
        lambda week_count, train_count: _js_divergence_term(
            try_divide(zeroifnull(week_count), "token_count"),
            try_divide(train_count, lit(train_token_count)),
        ),
    )
    divergence = aggregate(contributions, lit(0.0), lambda acc, x: acc + x)
    unknown_share = when(
        lit(train_token_count > 0), try_divide("unknown_count", "token_count")
    )
    return with_columns_once(weekly_counts, terms=map_from_entries("terms")).select(
        "week_start",
        "mail_count",
        "blind_count",
        "token_count",
        unknown_share.alias("unknown_share"),
        divergence.alias("divergence"),
        "top_unknown",
    )


def _token_counts(mails: DataFrame, terms: list[str]) -> DataFrame:
    """Count `occurrences` and `mails` per week and `token`, and flag vocabulary terms as `known`.

    Each mail emits its sentinel and distinct tokens (for document frequency), followed by all of
    its tokens (for term frequency).
    """
    weighted_df = _with_dedup_weight(
        mails.select("mail_id", "received_at", "subject", "body_text")
    )
    tokenized_df = with_columns_once(
        repartition_if_small(weighted_df),
        tokens=tokens(classifier_text("subject", "body_text")),
    )
    sentinel = when(
        exists("tokens", lambda token: token.isin(terms)), _SEEING
    ).otherwise(_BLIND)
    is_distinct = col("place") < col("distinct_count")
    return (
        with_columns_once(
            tokenized_df, once=array_prepend(array_distinct("tokens"), sentinel)
        )
        .withColumns(
            {"week_start": utc_week("received_at"), "distinct_count": size("once")}
        )
        .select("*", posexplode(concat("once", "tokens")).alias("place", "token"))
        .groupBy("week_start", "token")
        .agg(
            total("weight", ~is_distinct).alias("occurrences"),
            total("weight", is_distinct).alias("mails"),
        )
        .withColumn("known", col("token").isin(terms))
    )


def _with_dedup_weight(mails: DataFrame) -> DataFrame:
    """Return rows whose `weight` sums to 1 per mail, shuffling text only for duplicated mails."""
    duplicate_weights = (
        mails.groupBy("mail_id")
        .agg((1 - count("*")).alias("weight"))
        .filter("weight < 0")
    )
    duplicate_weights = materialize(duplicate_weights, "redelivered")
    corrections = deduplicate_mails(
        prefilter(mails, duplicate_weights, "mail_id")
    ).join(duplicate_weights, "mail_id")
    return mails.withColumn("weight", lit(1)).unionByName(corrections)


def _js_divergence_term(p: Column, q: Column) -> Column:
    """Return one bucket's Jensen-Shannon divergence term, or null if `p` or `q` is null."""
    return (
        sum(prob * zeroifnull(log2(try_divide(2 * prob, p + q))) for prob in (p, q)) / 2
    )
