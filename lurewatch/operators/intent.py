"""Build the offline intent graph (a mail's claims, requests and links) by keyword matching."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    col,
    explode,
    greatest,
    instr,
    lit,
    substr,
)

from lurewatch.functions import terms
from lurewatch.functions.links import extract_links
from lurewatch.functions.text import search_text, strip_space
from lurewatch.lexicon import (
    ACTION_TERMS,
    AUTHORITY_TERMS,
    DICTIONARIES,
    IDENTITY_TERMS,
    URGENCY_TERMS,
)
from lurewatch.operators.frames import (
    deduplicate_mails,
    with_columns_once,
    repartition_if_small,
)

SEARCH_SETTING = "spark.lurewatch.termSearch"
SEARCHES = {"builtin": terms.builtin_search, "arrow": terms.arrow_search}

# Bounds of the `requested_action` snippet, both measured from the start of the matched term.
ACTION_CHARS_BEFORE = 20
ACTION_CHARS_AFTER = 50


def with_matches(mails: DataFrame, **groups: terms.TermGroups) -> DataFrame:
    """Add `search_text` and, per keyword argument, a bitmask of the term groups it matches."""
    search_fn = _choose_search(mails)
    if "search_text" not in mails.columns:
        mails = with_columns_once(
            mails, search_text=search_text("subject", "body_text")
        )
    return with_columns_once(
        mails, **{name: search_fn("search_text", g) for name, g in groups.items()}
    )


def with_term_bits(mails: DataFrame, *dictionary_names: str) -> DataFrame:
    """Add a bitmask column per named dictionary, with a bit set for each matched term."""
    return with_matches(
        mails,
        **{
            name: terms.to_singleton_groups(DICTIONARIES[name])
            for name in dictionary_names
        },
    )


def with_links(mails: DataFrame) -> DataFrame:
    """Extract `links` from the body unless the column already exists."""
    if "links" in mails.columns:
        return mails
    return mails.withColumn("links", extract_links("body_text"))


def with_heuristic_graph(mails: DataFrame) -> DataFrame:
    """Add the five fields of the intent graph."""
    matches = _with_action(with_term_bits(with_links(mails), *DICTIONARIES))
    graphs = matches.withColumns(
        {
            "claimed_identity": _claimed_identity(),
            "urgency_signals": terms.matched_terms("urgency", URGENCY_TERMS),
            "authority_signals": terms.matched_terms("authority", AUTHORITY_TERMS),
            "payload_targets": col("links"),
        }
    )
    return graphs.drop("search_text", "action_term", "term_offset", *DICTIONARIES)


def texts_as_mails(texts: DataFrame) -> DataFrame:
    """Convert plain texts to mails with an empty subject and no links, even if they contain URLs."""
    empty_links = array().cast("array<string>")
    return texts.withColumns(
        {"subject": lit(""), "body_text": col("text"), "links": empty_links}
    )


def term_rows(mails: DataFrame, dictionary_name: str) -> DataFrame:
    """Return one row per mail and matched term, with the term's 1-based dictionary position."""
    dictionary = DICTIONARIES[dictionary_name]
    matches = (
        with_term_bits(repartition_if_small(mails), dictionary_name)
        .filter(col(dictionary_name) != 0)
        .select("mail_id", dictionary_name)
    )
    term_position = array_position(terms.string_array(dictionary), col("term"))
    return (
        deduplicate_mails(matches)
        .select(
            "mail_id",
            explode(terms.matched_terms(dictionary_name, dictionary)).alias("term"),
        )
        .withColumn("term_no", term_position.cast("int"))
    )


def identity_claims(mails: DataFrame) -> DataFrame:
    """Return each mail's claimed identity and the number of distinct identity terms it matches."""
    bitmasks = deduplicate_mails(
        with_term_bits(repartition_if_small(mails), "identity").select(
            "mail_id", "identity"
        )
    )
    return bitmasks.select(
        "mail_id",
        _claimed_identity().alias("claimed_identity"),
        bit_count("identity").alias("claim_count"),
    )


def requested_actions(mails: DataFrame) -> DataFrame:
    """Return each mail's requested action term, its offset and the surrounding snippet."""
    actions = _with_action(with_term_bits(repartition_if_small(mails), "action"))
    columns = ("mail_id", "action_term", "term_offset", "requested_action")
    return deduplicate_mails(actions.select(*columns))


def _claimed_identity() -> Column:
    return terms.first_matched_term(
        col("identity"), [term.title() for term in IDENTITY_TERMS]
    )


def _with_action(matches: DataFrame) -> DataFrame:
    offset = col("term_offset")
    start = greatest(offset - ACTION_CHARS_BEFORE, lit(0))
    snippet = substr("search_text", start + 1, offset + ACTION_CHARS_AFTER - start)
    return (
        matches.withColumn(
            "action_term", terms.first_matched_term(col("action"), ACTION_TERMS)
        )
        .withColumn("term_offset", instr("search_text", col("action_term")) - 1)
        .withColumn("requested_action", strip_space(snippet))
    )


def _choose_search(mails: DataFrame) -> Callable[[str, terms.TermGroups], Column]:
    backend = mails.sparkSession.conf.get(SEARCH_SETTING, "builtin")
    if backend not in SEARCHES:
        raise ValueError(f"{SEARCH_SETTING} must be builtin or arrow, not {backend!r}")
    return SEARCHES[backend]
