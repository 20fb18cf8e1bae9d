"""Audit language model reliability: failures, agreement, grounding and latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    col,
    concat,
    contains,
    count,
    count_if,
    create_map,
    exists,
    explode,
    inline,
    lit,
    lower,
    percentile_approx,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
)

from lurewatch.functions.dates import MICROS_PER_SECOND, to_utc_date
from lurewatch.functions.terms import string_array
from lurewatch.functions.text import search_text
from lurewatch.lexicon import (
    AUTHORITY_FACTOR,
    FACTOR_NAMES,
    IDENTITY_FACTOR,
    URGENCY_FACTOR,
    Factor,
)
from lurewatch.operators.answers import (
    is_answered,
    get_earliest_answers,
    select_deciding_calls,
    is_valid,
    model_label,
    with_validation,
)
from lurewatch.operators.frames import (
    deduplicate_mails,
    with_columns_once,
    repartition_if_small,
)
from lurewatch.operators.intent import with_links
from lurewatch.operators.joins import lookup, prefilter
from lurewatch.operators.scoring import score_mails, get_model_factors
from lurewatch.schemas import GRAPH_LIST_FIELDS
from lurewatch.sources.scratch import materialize

LATENCY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The relative rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_reliability(responses: DataFrame) -> DataFrame:
    """Aggregate retries, failures, graph validity and mean latency per day and model."""
    calls = with_validation(repartition_if_small(responses)).dropDuplicates(
        ["response_id"]
    )
    return calls.groupBy(
        to_utc_date("responded_at").alias("call_day"), model_label()
    ).agg(
        count("*").alias("call_count"),
        count_if(col("attempt") > 1).alias("retry_count"),
        count_if(~is_answered()).alias("failed_count"),
        count_if(is_valid()).alias("valid_count"),
        count_if(is_answered() & ~is_valid()).alias("invalid_count"),
        (count_if(is_valid()) / count("*")).alias("valid_share"),
        avg(when(is_answered(), col("latency_ms"))).alias("mean_latency_ms"),
    )


def agreement_with_heuristic(mails: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the model-heuristic agreement rate and Cohen's kappa per model and factor."""
    outcomes = (
        struct(
            lit(name).alias("factor"),
            col("model")[name].alias("by_model"),
            col(name).alias("by_heuristic"),
        )
        for name in FACTOR_NAMES
    )
    by_model = col("by_model")
    by_heuristic = col("by_heuristic")
    counts = (
        score_mails(prefilter(mails, responses, "mail_id"))
        .join(get_model_factors(responses), "mail_id")
        .select(model_label(), inline(array(*outcomes)))
        .groupBy("model_name", "factor")
        .agg(
            count_if(by_model & by_heuristic).alias("both_count"),
            count_if(by_model & ~by_heuristic).alias("model_only"),
            count_if(~by_model & by_heuristic).alias("heuristic_only"),
            count_if(~by_model & ~by_heuristic).alias("neither_count"),
        )
    )
    both, model_only, heuristic_only, neither = map(col, counts.columns[2:])
    n = both + model_only + heuristic_only + neither
    p = (both + model_only) / n
    q = (both + heuristic_only) / n
    observed = (both + neither) / n
    expected = p * q + (1 - p) * (1 - q)
    kappa = try_divide(observed - expected, 1 - expected)
    return counts.withColumns({"agreement": observed, "kappa": kappa})


def find_target_mismatches(mails: DataFrame, responses: DataFrame) -> DataFrame:
    """Find model-reported targets absent from the mail, and links that the model missed."""
    model_targets = array_distinct(array_remove("graph.payload_targets", ""))
    targets = (
        get_earliest_answers(responses)
        .filter(is_valid())
        .select("mail_id", model_targets.alias("targets"))
    )
    targets = materialize(targets, "model-targets")
    texts = prefilter(
        mails.select("mail_id", "subject", "body_text"), targets, "mail_id"
    )
    mails_with_targets = with_columns_once(
        with_links(lookup(texts, targets, ["mail_id"])),
        text=search_text("subject", "body_text"),
        needles=transform("targets", lambda target: lower(target)),
    )
    hallucinated = F.filter(
        "targets", lambda target: ~col("text").contains(lower(target))
    )
    missed = F.filter(
        array_distinct("links"),
        lambda url: ~exists("needles", lambda target: lower(url).contains(target)),
    )
    findings = create_map(lit("invented"), hallucinated, lit("missed"), missed)
    return (
        mails_with_targets.select(
            "mail_id", explode(findings).alias("finding", "found")
        )
        .select("mail_id", "finding", explode("found").alias("target"))
        .distinct()
    )


def answer_latency_quantiles(mails: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute approximate quantiles of receipt-to-answer latency per model, in seconds."""
    received_times = deduplicate_mails(mails.select("mail_id", "received_at"))
    latency = (
        unix_micros("responded_at") - unix_micros("received_at")
    ) / MICROS_PER_SECOND
    quantiles = percentile_approx(
        latency, list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        select_deciding_calls(responses.filter(is_answered()))
        .join(received_times, "mail_id")
        .groupBy(model_label())
        .agg(
            count("*").alias("mail_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


def ungrounded_signals(mails: DataFrame, responses: DataFrame) -> DataFrame:
    """Find identity, urgency and authority signals in valid answers that are absent from the mail.

    `fires_factor` flags signals that contribute to the score. Each answer is joined to its mail's
    text, which requires no shuffle if both tables have matching bucketing.
    """

    def get_ungrounded_claims(factor: Factor) -> Column:
        def build_claim(signal: Column) -> Column:
            matches_term = exists(
                string_array(factor.terms), lambda t: lower(signal).contains(t)
            )
            fields = lit(factor.field).alias("field"), signal.alias("signal")
            return struct(*fields, matches_term.alias("fires_factor"))

        value = col("graph")[factor.field]
        signals = (
            array_distinct(value) if factor.field in GRAPH_LIST_FIELDS else array(value)
        )
        return transform(
            F.filter(signals, lambda s: ~contains("text", lower(s))), build_claim
        )

    graphs = (
        get_earliest_answers(responses).filter(is_valid()).select("mail_id", "graph")
    )
    text = search_text("subject", "body_text").alias("text")
    texts = deduplicate_mails(
        prefilter(mails, responses, "mail_id").select("mail_id", text)
    )
    claims = concat(
        *map(get_ungrounded_claims, (IDENTITY_FACTOR, URGENCY_FACTOR, AUTHORITY_FACTOR))
    )
    return texts.join(graphs, "mail_id").select("mail_id", inline(claims))
