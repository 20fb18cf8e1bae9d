"""User-defined risk factors, supplied as rows of (factor, field_name, terms, weight)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    exists,
    explode,
    lower,
    transform,
    when,
)

from lurewatch.functions import risk
from lurewatch.operators.dictionaries import searched_texts, with_hits
from lurewatch.operators.frames import repartition_if_small
from lurewatch.operators.scoring import with_heuristic_factors

TEXT_FIELDS = ("subject", "body_text", "sender", "reply_to")
LIST_FIELDS = {"link": "links", "filename": "attachments.filename"}


def find_invalid_factors(factors: DataFrame) -> DataFrame:
    """Return the factors that can never fire, each with a `reason`."""
    return factors.withColumn("reason", _invalid_reason()).filter(
        col("reason").isNotNull()
    )


def score_with_custom_factors(mails: DataFrame, factors: DataFrame) -> DataFrame:
    """Return each mail's base score, matching custom factors and combined score.

    All terms are matched in a single search, regardless of how many there are.
    """
    dictionary = (
        factors.filter(_invalid_reason().isNull())
        .withColumn("term", explode("terms"))
        .selectExpr(
            "field_name AS field",
            "lower(term) AS term",
            "struct(factor, weight) AS entry",
        )
    )
    texts = searched_texts(
        **{name: array(lower(name)) for name in TEXT_FIELDS},
        **{name: transform(column, lower) for name, column in LIST_FIELDS.items()},
    )
    mail_factors = with_heuristic_factors(repartition_if_small(mails))
    scored = mail_factors.select(
        "mail_id", risk.score().alias("base_score"), texts.alias("texts")
    )
    raw_score = aggregate(
        "hits", col("base_score").cast("bigint"), lambda acc, hit: acc + hit.weight
    )
    combined_scores = with_hits(scored, dictionary, "mail_id").select(
        "mail_id",
        "base_score",
        array_join("hits.factor", ", ").alias("fired"),
        risk.cap_score(raw_score).alias("score"),
    )
    return combined_scores.withColumn("band", risk.band(col("score")))


def _invalid_reason() -> Column:
    has_term = exists("terms", lambda term: term != "").eqNullSafe(True)
    return (
        when(~col("field_name").isin(*TEXT_FIELDS, *LIST_FIELDS), "unknown_field")
        .when(col("weight").isNull(), "no_weight")
        .when(~has_term, "no_terms")
    )
