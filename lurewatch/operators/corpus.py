"""Corpus-level aggregates: daily volume, dictionary term statistics and attachment types."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    getbit,
    inline,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_count,
    size,
    substring_index,
    unix_date,
    when,
)

from lurewatch.functions import risk, terms
from lurewatch.functions.dates import to_utc_date, utc_midnight
from lurewatch.functions.metrics import safe_divide, total
from lurewatch.functions.text import UNKNOWN, default_if_empty
from lurewatch.lexicon import DICTIONARIES
from lurewatch.operators.frames import (
    deduplicate_mails,
    single_row,
    repartition_if_small,
    union_all,
)
from lurewatch.operators.intent import with_term_bits
from lurewatch.operators.scoring import score_mails, with_heuristic_factors, with_score
from lurewatch.operators.verdicts import get_current_labels, prefilter_labelled_mails

TREND_DAYS = 7
SIGNAL_KINDS = ("urgency", "authority")


def daily_summary(
    mails: DataFrame, responses: DataFrame | None, days: list[date] | None = None
) -> DataFrame:
    """Aggregate volume and risk per UTC day, with the rolling seven-day share of HIGH-risk mail.

    If `days` is given, report only those days and read only the date range their windows need.
    """
    if days:
        start = min(days) - timedelta(TREND_DAYS - 1)
        end = max(days) + timedelta(1)
        received = col("received_at")
        mails = mails.filter(
            (received >= utc_midnight(start)) & (received < utc_midnight(end))
        )
    exposed_mailbox = when(risk.is_high_risk(), col("mailbox_id"))
    daily = (
        score_mails(
            mails,
            "mailbox_id",
            to_utc_date("received_at").alias("mail_day"),
            responses=responses,
        )
        .groupBy("mail_day")
        .agg(
            count("*").alias("mail_count"),
            *risk.band_counts(col("band")),
            count_if(col("graph_source") == "model").alias("model_count"),
            avg("score").alias("mean_score"),
            count_distinct(exposed_mailbox).alias("exposed_mailboxes"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    trend_window = Window.orderBy(unix_date("mail_day")).rangeBetween(1 - TREND_DAYS, 0)
    high_share = F.sum("high_count").over(trend_window) / F.sum("mail_count").over(
        trend_window
    )
    summary = daily.withColumn("high_share_7d", high_share)
    return summary.filter(col("mail_day").isin(days)) if days else summary


def signal_counts(mails: DataFrame) -> DataFrame:
    """Count mails matching each signal term: overall, HIGH-risk, and only inside longer words."""
    matched = with_term_bits(
        with_score(with_heuristic_factors(repartition_if_small(mails))), *SIGNAL_KINDS
    )
    whole_word_cols = (
        terms.match_whole_words("search_text", kind, DICTIONARIES[kind]).alias(
            f"free_{kind}"
        )
        for kind in SIGNAL_KINDS
    )
    bitmask_counts = (
        deduplicate_mails(
            matched.select("mail_id", "score", *SIGNAL_KINDS, *whole_word_cols)
        )
        .groupBy(
            risk.is_high_risk().alias("high"),
            *SIGNAL_KINDS,
            *(f"free_{k}" for k in SIGNAL_KINDS),
        )
        .count()
    )
    is_match = _has_term(SIGNAL_KINDS)
    return (
        _group_by_term(bitmask_counts, SIGNAL_KINDS)
        .agg(
            total("count", is_match).alias("mail_count"),
            (total("count", is_match) / F.sum("count")).alias("mail_share"),
            total("count", is_match & col("high")).alias("high_count"),
            total("count", is_match & ~_has_term(SIGNAL_KINDS, "free_")).alias(
                "embedded_count"
            ),
        )
        .filter("mail_count > 0")
    )


def keyword_quality(mails: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute the precision and recall of each dictionary term as a standalone detector."""
    kinds = tuple(DICTIONARIES)
    matched = with_term_bits(
        repartition_if_small(prefilter_labelled_mails(mails, verdicts)), *kinds
    )
    bitmask_counts = (
        deduplicate_mails(matched.select("mail_id", *kinds))
        .join(get_current_labels(verdicts), "mail_id")
        .groupBy("label", *kinds)
        .count()
    )
    # A placeholder row makes every term appear even when no mail is labelled. It adds no counts.
    bitmask_counts = union_all([bitmask_counts, single_row(mails.sparkSession)])
    is_phishing = col("label") == 1
    is_legitimate = col("label") == 0
    true_positives = total("count", _has_term(kinds) & is_phishing)
    false_positives = total("count", _has_term(kinds) & is_legitimate)
    return _group_by_term(bitmask_counts, kinds).agg(
        true_positives.alias("phishing_hits"),
        false_positives.alias("legitimate_hits"),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        safe_divide(true_positives, total("count", is_phishing)).alias("recall"),
    )


def attachment_types(mails: DataFrame) -> DataFrame:
    """Aggregate attachment counts and mail risk by file extension and MIME type."""
    scored = score_mails(mails.filter(size("attachments") > 0), "attachments")
    n_dots = regexp_count("filename", lit(r"\."))
    extension = when(n_dots > 0, lower(substring_index("filename", ".", -1)))
    per_mail = (
        scored.select("mail_id", "score", inline("attachments"))
        .filter(col("filename").isNotNull())
        .groupBy(
            "mail_id",
            "score",
            default_if_empty(extension, "(none)").alias("extension"),
            coalesce(lower("mime_type"), lit(UNKNOWN)).alias("mime_type"),
        )
        .agg(count("*").alias("attachments"), count_if(n_dots > 1).alias("multi_dot"))
    )
    return per_mail.groupBy("extension", "mime_type").agg(
        F.sum("attachments").alias("attachment_count"),
        F.sum("multi_dot").alias("multi_dot_count"),
        count("*").alias("mail_count"),
        count_if(risk.is_high_risk()).alias("high_count"),
        avg("score").alias("mean_score"),
    )


def _group_by_term(bitmask_counts: DataFrame, kinds: tuple[str, ...]) -> GroupedData:
    """Explode each bitmask combination to one row per dictionary term, then group by term."""
    dictionaries = map_from_arrays(
        terms.string_array(kinds),
        array(*(terms.string_array(DICTIONARIES[k]) for k in kinds)),
    )
    return (
        bitmask_counts.select("*", explode(dictionaries).alias("kind", "terms"))
        .select("*", posexplode("terms").alias("bit", "term"))
        .groupBy("kind", "term")
    )


def _has_term(kinds: tuple[str, ...], prefix: str = "") -> Column:
    bitmask = coalesce(
        *(when(col("kind") == kind, col(prefix + kind)) for kind in kinds)
    )
    return getbit(bitmask, "bit") == 1
