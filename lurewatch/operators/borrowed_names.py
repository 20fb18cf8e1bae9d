"""Detect impersonation: mail that mentions a known sender's name but comes from another domain.

The standard authority list covers about thirty brands and departments. Here every display name
that is frequent in the corpus counts as an authority, so the dictionary grows with the corpus.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    inline,
    length,
    row_number,
)

from lurewatch.functions import risk
from lurewatch.functions.addresses import address, extract_display_name, extract_domain
from lurewatch.operators.dictionaries import searched_texts, with_hits
from lurewatch.operators.frames import repartition_if_small
from lurewatch.operators.scoring import with_heuristic_factors
from lurewatch.sources.scratch import materialize

# A name is known once a domain has sent this many mails under it. Short names are excluded because
# they match by chance.
MIN_MAILS = 3
MIN_NAME_CHARS = 6


def find_known_names(mails: DataFrame) -> DataFrame:
    """Return each known `sender_name` and its most frequent domain; ties break alphabetically."""
    rank_window = Window.partitionBy("sender_name").orderBy(
        desc("usual_count"), "usual_domain"
    )
    return (
        mails.select(
            "mail_id", extract_display_name("sender"), extract_domain(address("sender"))
        )
        .toDF("mail_id", "sender_name", "usual_domain")
        .groupBy("sender_name", "usual_domain")
        .agg(count_distinct("mail_id").alias("usual_count"))
        .dropna()
        .filter(
            (col("usual_count") >= MIN_MAILS)
            & (length("sender_name") >= MIN_NAME_CHARS)
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .drop("rank")
    )


def find_impersonated_names(mails: DataFrame) -> DataFrame:
    """Return one row per mail and known name from another domain found in its subject or body."""
    dictionary = materialize(find_known_names(mails), "known-names").selectExpr(
        "'text' AS field", "sender_name AS term", "struct(*) AS entry"
    )
    scored = with_heuristic_factors(repartition_if_small(mails)).select(
        "mail_id",
        extract_domain(address("sender")).alias("sender_domain"),
        risk.score().alias("score"),
        searched_texts(text=array("search_text")).alias("texts"),
    )
    return (
        with_hits(scored, dictionary, "mail_id")
        .select("mail_id", inline("hits"), "sender_domain", "score")
        .filter("sender_domain IS DISTINCT FROM usual_domain")
    )
