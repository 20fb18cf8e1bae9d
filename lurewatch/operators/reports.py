"""Format scan results for display, filling in missing values and rendering lists as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    format_string,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from lurewatch.factors import get_factor_names
from lurewatch.functions import risk
from lurewatch.functions.risk import Weights
from lurewatch.functions.text import UNKNOWN, listed, default_if_empty
from lurewatch.lexicon import STANDARD_WEIGHTS
from lurewatch.operators import scoring
from lurewatch.schemas import GRAPH_FIELDS, GRAPH_LIST_FIELDS, GRAPH_TEXT_FIELDS

# Placeholders for a missing subject, an undetected field and an empty list.
NO_SUBJECT = "(no subject)"
NONE_DETECTED = "(none detected)"
NONE = "(none)"

# Mail columns included in a report alongside the graph fields.
REPORTED_COLUMNS = ("sender", "subject", "date_header", "links")


def score_records(
    records: DataFrame,
    *keep: str,
    responses: DataFrame | None = None,
    about: DataFrame | None = None,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Return the headers, factor contributions, score and band of each parsed record.

    See `scoring.get_model_factors` for `responses` and `about`.
    """
    factors = scoring.with_heuristic_factors(records, weights).select(
        *keep,
        *_format_headers(),
        *scoring.get_scoring_columns(weights),
        size("links").alias("link_count"),
    )
    return scoring.resolve_and_score(factors, responses, weights, about).select(
        *keep,
        "sender",
        "subject",
        "date_header",
        "graph_source",
        *(
            risk.factor_contribution(name, weights).alias(name)
            for name in get_factor_names(weights)
        ),
        "score",
        "band",
        "link_count",
    )


def full_report(
    graphs: DataFrame, *keep: str, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Return one formatted row per mail: headers, score, band, triggered factors, links and intent.

    `graphs` must be resolved graphs that include `REPORTED_COLUMNS` and, for custom factors, the
    columns from `factor_tests.with_mail_tests`.
    """
    return scoring.score_graphs(graphs, weights).select(
        "mail_id",
        *keep,
        *_format_headers(),
        "graph_source",
        "score",
        "band",
        listed(risk.triggered_factors(weights), NONE).alias("triggered"),
        *(column.alias(name) for name, column in _format_findings().items()),
    )


def complete_results(
    graphs: DataFrame, *keep: str, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Like `full_report`, but include details of all `factors` and leave lists as arrays."""
    return scoring.score_graphs(graphs, weights).select(
        "mail_id",
        *keep,
        *_format_headers(),
        "graph_source",
        "score",
        "band",
        factor_details(weights).alias("factors"),
        "links",
        *GRAPH_FIELDS,
    )


def format_results(results: DataFrame) -> DataFrame:
    """Format `complete_results` rows with lists as text and placeholders for missing values."""
    return results.withColumns({"factors": format_factors(), **_format_findings()})


def format_factors() -> Column:
    """Format the `factor_details` in the `factors` column as a single line."""

    def format_factor(factor: Column) -> Column:
        parts = (factor[name] for name in ("name", "contribution", "weight", "status"))
        return format_string("%s %s/%s %s", *parts)

    return listed(transform("factors", format_factor))


def explain_scores(scored: DataFrame, weights: Weights = STANDARD_WEIGHTS) -> DataFrame:
    """Return one row per scored mail and factor, numbered in reporting order."""
    return explode_factors(scored.withColumn("factors", factor_details(weights)))


def explode_factors(results: DataFrame) -> DataFrame:
    """Like `explain_scores`, for rows that already have `factor_details` in a `factors` column."""
    return results.select("mail_id", "score", posexplode("factors")).select(
        "mail_id",
        (col("pos") + 1).alias("factor_no"),
        col("col.name").alias("factor"),
        "col.weight",
        "col.contribution",
        "col.status",
        "score",
    )


def with_lists_as_text(graphs: DataFrame) -> DataFrame:
    """Convert the graph's three list fields to comma-separated strings."""
    return graphs.withColumns({field: listed(field) for field in GRAPH_LIST_FIELDS})


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten mail records by joining links with spaces and replacing attachments with a count."""
    flat_cols = {
        "links": array_join("links", " "),
        "attachment_count": size("attachments"),
    }
    return records.withColumns(flat_cols).drop("attachments")


def factor_details(weights: Weights) -> Column:
    """Return each factor's `name`, `weight`, `contribution` and `status`, in reporting order."""

    def build_factor_struct(name: str) -> Column:
        contribution = risk.factor_contribution(name, weights)
        return struct(
            lit(name).alias("name"),
            lit(weights[name]).alias("weight"),
            contribution.alias("contribution"),
            when(contribution > 0, "TRIGGERED")
            .otherwise("not triggered")
            .alias("status"),
        )

    return array(*map(build_factor_struct, get_factor_names(weights)))


def _format_findings() -> dict[str, Column]:
    return {
        "links": listed("links", NONE),
        **{
            field: default_if_empty(field, NONE_DETECTED) for field in GRAPH_TEXT_FIELDS
        },
        **{field: listed(field, NONE) for field in GRAPH_LIST_FIELDS},
    }


def _format_headers() -> list[Column]:
    return [
        col("sender"),
        default_if_empty("subject", NO_SUBJECT).alias("subject"),
        default_if_empty("date_header", UNKNOWN).alias("date_header"),
    ]
