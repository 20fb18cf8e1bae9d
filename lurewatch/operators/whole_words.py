"""Rescore mail with whole-word matching, so that "hr" does not match inside "three"."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lower, when

from lurewatch.functions import risk, terms
from lurewatch.lexicon import (
    ACTION_FACTOR,
    AUTHORITY_FACTOR,
    DICTIONARIES,
    FACTOR_NAMES,
    IDENTITY_FACTOR,
    PAYLOAD_FACTOR,
    URGENCY_FACTOR,
)
from lurewatch.operators.frames import (
    deduplicate_mails,
    with_columns_once,
    repartition_if_small,
)
from lurewatch.operators.intent import with_links, with_term_bits
from lurewatch.operators.scoring import with_score

_FACTOR_BY_NAME = {
    "identity": IDENTITY_FACTOR,
    "urgency": URGENCY_FACTOR,
    "authority": AUTHORITY_FACTOR,
    "payload": PAYLOAD_FACTOR,
    "action": ACTION_FACTOR,
}
_TERMS_BY_NAME = {**DICTIONARIES, "payload": PAYLOAD_FACTOR.terms}


def compute_whole_word_scores(mails: DataFrame) -> DataFrame:
    """Return each mail's offline and whole-word scores and bands, and the `changed` factors.

    Word boundaries are checked only for terms already matched by the substring search.
    """
    matches = with_term_bits(with_links(repartition_if_small(mails)), *DICTIONARIES)
    matches = with_columns_once(matches, link_text=lower(concat_ws("\n", "links")))
    matches = with_columns_once(
        matches,
        payload=terms.builtin_search(
            "link_text", terms.to_singleton_groups(PAYLOAD_FACTOR.terms)
        ),
    )
    text_cols = dict.fromkeys(DICTIONARIES, "search_text") | {"payload": "link_text"}
    whole_word_bitsets = {
        f"free_{kind}": terms.match_whole_words(text_col, kind, _TERMS_BY_NAME[kind])
        for kind, text_col in text_cols.items()
    }
    factor_flags = with_columns_once(matches, **whole_word_bitsets).select(
        "mail_id", *_factors_from_bitsets(""), *_factors_from_bitsets("free_")
    )
    whole_word_factors = {name: col(f"free_{name}") for name in FACTOR_NAMES}
    changed_factors = (
        when(col(name) != whole_word_factors[name], name) for name in FACTOR_NAMES
    )
    return (
        with_score(deduplicate_mails(factor_flags))
        .withColumn("changed", concat_ws(", ", *changed_factors))
        .withColumns(whole_word_factors)
        .withColumns({"word_score": risk.score(), "word_band": risk.band(risk.score())})
        .select("mail_id", "score", "band", "word_score", "word_band", "changed")
    )


def _factors_from_bitsets(prefix: str) -> Iterator[Column]:
    """Yield the five factor flags from the matched-term bitset columns with the given prefix."""
    for kind, factor in _FACTOR_BY_NAME.items():
        bits = col(prefix + kind)
        if factor is IDENTITY_FACTOR:
            # Keep only the highest-priority identity claim (the lowest set bit).
            bits = bits.bitwiseAND(-bits)
        trigger_mask = sum(
            1 << bit
            for bit, term in enumerate(_TERMS_BY_NAME[kind])
            if factor.fires_on(term)
        )
        yield (bits.bitwiseAND(trigger_mask) != 0).alias(prefix + factor.name)
