"""Compute risk factors, score and band from a mail's text or from an existing graph."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    getbit,
    lit,
    lower,
    struct,
    when,
)

from lurewatch.factors import get_factor_names
from lurewatch.functions import risk, terms
from lurewatch.functions.risk import Weights
from lurewatch.lexicon import (
    ACTION_FACTOR,
    ACTION_TERMS,
    AUTHORITY_FACTOR,
    AUTHORITY_TERMS,
    FACTOR_NAMES,
    FACTORS,
    IDENTITY_FACTOR,
    IDENTITY_TERMS,
    PAYLOAD_FACTOR,
    STANDARD_WEIGHTS,
    URGENCY_FACTOR,
    URGENCY_TERMS,
    Factor,
)
from lurewatch.operators import answers, factor_tests
from lurewatch.operators.frames import (
    deduplicate_mails,
    with_columns_once,
    repartition_if_small,
)
from lurewatch.operators.intent import with_heuristic_graph, with_links, with_matches
from lurewatch.operators.joins import prefilter
from lurewatch.schemas import GRAPH_FIELDS

# Holds the heuristic graph fields that custom factors read. A model's graph may override it.
_HEURISTIC_GRAPH_COLUMN = "_own_graph"

_RESPONSE_COLUMNS = ("response_id", "mail_id", "model_name", "responded_at")


def with_graph_factors(
    graphs: DataFrame, factors: tuple[Factor, ...] = FACTORS
) -> DataFrame:
    """Add one boolean column per factor, evaluated on the graph fields regardless of their source.

    Lists are joined with newlines, which no term contains, so a match cannot span two elements.
    """
    lowercased = {f"_{f.field}": lower(concat_ws("\n", f.field)) for f in factors}
    conditions = {f.name: terms.contains_any(f"_{f.field}", f.terms) for f in factors}
    return with_columns_once(
        with_columns_once(graphs, **lowercased), **conditions
    ).drop(*lowercased)


def with_heuristic_factors(
    mails: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add the factors that the heuristic graph would produce, without building the graph.

    The graph contains only lexicon terms, so the terms that trigger a factor are known in advance
    and the search can stop at the first match. The claimed identity is the highest-priority match,
    so identity terms are grouped into consecutive runs by whether they trigger the factor.

    Custom factors in `weights` are also evaluated, building only the graph fields they read.
    """
    signals = {
        URGENCY_FACTOR: URGENCY_TERMS,
        AUTHORITY_FACTOR: AUTHORITY_TERMS,
        ACTION_FACTOR: ACTION_TERMS,
    }
    identity_groups = [
        list(group) for _, group in groupby(IDENTITY_TERMS, IDENTITY_FACTOR.fires_on)
    ]
    trigger_indices = [
        i
        for i, group in enumerate(identity_groups)
        if IDENTITY_FACTOR.fires_on(group[0])
    ]
    matched = with_matches(
        with_links(mails),
        _signals=[
            list(filter(factor.fires_on, words)) for factor, words in signals.items()
        ],
        _identity=identity_groups,
    )
    factors = matched.withColumns(
        {
            IDENTITY_FACTOR.name: terms.lowest_set_bit(col("_identity")).isin(
                trigger_indices
            ),
            **{
                f.name: getbit("_signals", lit(bit)) == 1
                for bit, f in enumerate(signals)
            },
            PAYLOAD_FACTOR.field: col("links"),
        }
    )
    factors = with_graph_factors(factors, (PAYLOAD_FACTOR,)).drop(
        "_signals", "_identity", PAYLOAD_FACTOR.field
    )
    factors = factor_tests.with_mail_tests(factors, weights)
    if not factor_tests.graph_tests(weights):
        return factors
    graph = factor_tests.tested_graph(weights, answers.graph_source(lit(False)))
    factors = (
        with_heuristic_graph(factors)
        .withColumn(_HEURISTIC_GRAPH_COLUMN, graph)
        .drop(*GRAPH_FIELDS)
    )
    return factor_tests.with_graph_tests(factors, weights, col(_HEURISTIC_GRAPH_COLUMN))


def get_scoring_columns(weights: Weights) -> list[str]:
    """Return the columns from `with_heuristic_factors` that `resolve_and_score` requires."""
    graph_cols = [_HEURISTIC_GRAPH_COLUMN] if factor_tests.graph_tests(weights) else []
    names = (
        *get_factor_names(weights),
        *factor_tests.pending_columns(weights),
        *graph_cols,
    )
    return list(dict.fromkeys(names))


def score_graphs(graphs: DataFrame, weights: Weights) -> DataFrame:
    """Add all factors, `score` and `band` to resolved graphs that include their pending columns."""
    graph = factor_tests.tested_graph(weights, col("graph_source"))
    factors = factor_tests.with_graph_tests(with_graph_factors(graphs), weights, graph)
    return with_score(factors, weights)


def with_suspicious(links: DataFrame) -> DataFrame:
    """Add `suspicious`: whether the link in `url` alone would trigger the link factor."""
    lowercased = with_columns_once(links, _url=lower("url"))
    return lowercased.withColumn(
        "suspicious", terms.contains_any("_url", PAYLOAD_FACTOR.terms)
    ).drop("_url")


def with_score(factors: DataFrame, weights: Weights = STANDARD_WEIGHTS) -> DataFrame:
    """Add `score` and `band` to rows that have the factor columns."""
    scored = factors.withColumn("score", risk.score(weights))
    return scored.withColumn("band", risk.band(col("score")))


def with_reply_factors(responses: DataFrame, *keep: Column) -> DataFrame:
    """Return answered model calls with `status` and graph factors, all false for invalid graphs."""
    validated = answers.with_validation(
        repartition_if_small(responses.filter(answers.is_answered()))
    )
    factors = with_graph_factors(validated.select("*", "graph.*"))
    return factors.select(*_RESPONSE_COLUMNS, "status", *FACTOR_NAMES, *keep)


def extract_model_findings(responses: DataFrame, weights: Weights) -> DataFrame:
    """Return answered model calls with their factors in a `model` struct, null for invalid graphs.

    If custom factors read the graph, the fields they need are included as `model.graph`.
    """
    graph = factor_tests.tested_graph(weights, answers.graph_source(lit(True))).alias(
        "graph"
    )
    fields = (
        [*FACTOR_NAMES, "graph"] if factor_tests.graph_tests(weights) else FACTOR_NAMES
    )
    model = when(answers.is_valid(), struct(*fields)).alias("model")
    return with_reply_factors(responses, graph).select(*_RESPONSE_COLUMNS, model)


def get_model_factors(
    responses: DataFrame,
    about: DataFrame | None = None,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Return `model_name` and the `model` struct for each mail whose selected response is valid.

    `extract_model_findings` runs before the shuffle to keep the shuffled rows small. To process
    only part of the response log, pass the relevant `mail_id` values in `about`; nearly all other
    responses are then filtered out before parsing.
    """
    if about is not None:
        responses = prefilter(responses, about, "mail_id")
    valid = answers.select_deciding_calls(
        extract_model_findings(responses, weights)
    ).filter("model IS NOT NULL")
    return valid.select("mail_id", "model_name", "model")


def resolve_factors(
    factors: DataFrame,
    responses: DataFrame | None,
    about: DataFrame | None = None,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Use the model's factors for mails with a valid response, and add `graph_source`."""
    if responses is None:
        offline = factors.withColumn("graph_source", answers.graph_source(lit(False)))
        return offline.drop(_HEURISTIC_GRAPH_COLUMN, factor_tests.EVIDENCE)
    model_factors = get_model_factors(responses, about, weights).drop("model_name")
    return apply_model_factors(factors.join(model_factors, "mail_id", "left"), weights)


def apply_model_factors(factors: DataFrame, weights: Weights) -> DataFrame:
    """Like `resolve_factors`, for mails already joined to their nullable `model` struct."""
    overrides = {name: coalesce(col("model")[name], name) for name in FACTOR_NAMES}
    source = answers.graph_source(col("model").isNotNull())
    resolved = factor_tests.with_graph_tests(
        factors.withColumns({**overrides, "graph_source": source}),
        weights,
        coalesce("model.graph", _HEURISTIC_GRAPH_COLUMN),
    )
    return resolved.drop("model", _HEURISTIC_GRAPH_COLUMN, factor_tests.EVIDENCE)


def resolve_and_score(
    factors: DataFrame,
    responses: DataFrame | None,
    weights: Weights,
    about: DataFrame | None = None,
) -> DataFrame:
    """Resolve factors and score deduplicated mails that have the `get_scoring_columns` columns."""
    return with_score(resolve_factors(factors, responses, about, weights), weights)


def score_mails(
    mails: DataFrame,
    *keep: Column | str,
    responses: DataFrame | None = None,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Return one row per mail: `mail_id`, `keep` columns, factors, `graph_source`, score and band.

    Text is evaluated map-side, so only a few columns reach the shuffle that deduplicates
    redelivered mails. Without `responses`, scoring is fully offline. The `keep` columns
    may reference the `links` extracted from the body.
    """
    factors = with_heuristic_factors(repartition_if_small(mails), weights)
    projected = factors.select("mail_id", *keep, *get_scoring_columns(weights))
    return resolve_and_score(deduplicate_mails(projected), responses, weights)


def with_offline_score(
    mails: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add the heuristic factors, `score` and `band` to every row, without a shuffle."""
    return with_score(with_heuristic_factors(mails, weights), weights)


def filter_high_risk_mails(
    mails: DataFrame, *keep: Column | str, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Return `mail_id`, the `keep` columns and `score` for mails whose offline band is HIGH."""
    high_risk = with_offline_score(repartition_if_small(mails), weights).filter(
        risk.is_high_risk()
    )
    return deduplicate_mails(high_risk.select("mail_id", *keep, "score"))


def score_replies(responses: DataFrame) -> DataFrame:
    """Return the factors, score and band of each valid model response, without reading the mails."""
    valid = with_reply_factors(responses).filter(answers.is_valid())
    factors = valid.select("response_id", "mail_id", *FACTOR_NAMES)
    return with_score(factors.dropDuplicates(["response_id"]))
