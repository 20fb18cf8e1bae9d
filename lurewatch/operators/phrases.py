"""Propose phrases for a new risk factor that covers phishing mails missed by the rules."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
)

from lurewatch.functions import risk
from lurewatch.functions.text import WORD_CLASS
from lurewatch.operators.frames import (
    cached,
    deduplicate_mails,
    with_columns_once,
    repartition_if_small,
)
from lurewatch.operators.joins import lookup, prefilter
from lurewatch.operators.scoring import with_heuristic_factors
from lurewatch.operators.verdicts import get_current_labels, prefilter_labelled_mails
from lurewatch.sources.scratch import materialize

MAX_SELECTED_PHRASES = 20
MAX_PHRASE_TOKENS = 3

# A phrase is eligible if it occurs in at least this many phishing mails per legitimate mail.
MIN_PHISHING_RATIO = 9

# Matches a sequence of tokens separated by single spaces.
_TOKEN_SEQUENCE_PATTERN = rf"[{WORD_CLASS}]{{2,}}+(?: [{WORD_CLASS}]{{2,}}+)*+"

_COUNT_COLUMNS = ("phishing_count", "legitimate_count", "new_count", "still_missed")
_SELECTED_PHRASES_SCHEMA = pa.schema(
    {
        "pick_no": pa.int32(),
        "phrase": pa.string(),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
    }
)


def propose_phrases(
    mails: DataFrame, verdicts: DataFrame, max_phrases: int = MAX_SELECTED_PHRASES
) -> DataFrame:
    """Select phrases by greedy set cover of confirmed phishing that scores too low to be flagged.

    Each iteration selects the eligible phrase found in the most uncovered mails, breaking ties
    lexicographically. It runs one aggregation over those mails and collects only the top row.
    """
    factors = with_heuristic_factors(
        repartition_if_small(prefilter_labelled_mails(mails, verdicts))
    )
    labelled = materialize(
        deduplicate_mails(
            factors.select("mail_id", "search_text", risk.score().alias("score"))
        )
        .join(get_current_labels(verdicts), "mail_id")
        .withColumn(
            "missed", (col("label") == 1) & (col("score") <= risk.FLAG_THRESHOLD)
        ),
        "labelled-mail",
    )
    eligible = materialize(
        _explode_phrases(repartition_if_small(labelled))
        .groupBy("phrase")
        .agg(
            count_if(col("label") == 1).alias("phishing_count"),
            count_if(col("label") == 0).alias("legitimate_count"),
            bool_or("missed").alias("helps"),
        )
        .filter(f"helps AND phishing_count >= {MIN_PHISHING_RATIO} * legitimate_count"),
        "eligible-phrases",
    )
    missed = labelled.filter("missed")
    occurrences = prefilter(
        _explode_phrases(missed).select("mail_id", "phrase"), eligible, "phrase"
    )
    candidate = struct("phrase", "phishing_count", "legitimate_count")
    per_mail = lookup(occurrences, eligible, ["phrase"]).groupBy("mail_id")
    selected, still_missed = [], missed.count()
    with cached(per_mail.agg(collect_list(candidate).alias("candidates"))) as uncovered:
        while len(selected) < max_phrases and (
            best := _get_most_common_phrase(uncovered)
        ):
            still_missed -= best["new_count"]
            selected.append(
                {"pick_no": len(selected) + 1, **best, "still_missed": still_missed}
            )
            uncovered = uncovered.filter(
                ~array_contains("candidates.phrase", best["phrase"])
            )
    return mails.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, _SELECTED_PHRASES_SCHEMA)
    )


def _explode_phrases(mails: DataFrame) -> DataFrame:
    """Return one row per mail and distinct `phrase` in its search text."""

    def build_ngrams(tokens: Column) -> Column:
        def build_ngrams_at(_: Column, index: Column) -> Column:
            # Near the end of a sequence, longer n-grams are truncated and duplicate shorter ones.
            words = [get(tokens, index + n) for n in range(MAX_PHRASE_TOKENS)]
            return array(
                *(concat_ws(" ", *words[: n + 1]) for n in range(MAX_PHRASE_TOKENS))
            )

        return flatten(transform(tokens, build_ngrams_at))

    sequences = regexp_extract_all("search_text", lit(_TOKEN_SEQUENCE_PATTERN), 0)
    phrases = flatten(
        transform(transform(sequences, lambda seq: split(seq, " ")), build_ngrams)
    )
    mail_phrases = with_columns_once(mails, phrases=array_distinct(phrases))
    return mail_phrases.select(
        "mail_id", "label", "missed", explode("phrases").alias("phrase")
    )


def _get_most_common_phrase(mails: DataFrame) -> dict | None:
    candidates = mails.select(inline("candidates"))
    phrase_counts = candidates.groupBy(*candidates.columns).agg(
        count("*").alias("new_count")
    )
    best = phrase_counts.orderBy(desc("new_count"), "phrase").first()
    return best and best.asDict()
