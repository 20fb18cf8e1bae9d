"""Detect rule evasion through obfuscated text and links hidden in HTML."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    concat_ws,
    explode,
    get,
    inline,
    length,
    octet_length,
    regexp_replace,
    transform,
    translate,
)

from lurewatch.functions import risk
from lurewatch.functions.html import extract_anchors, strip_html
from lurewatch.functions.links import clean_link, extract_links, link_host
from lurewatch.functions.text import listed
from lurewatch.operators.frames import (
    deduplicate_mails,
    with_columns_once,
    repartition_if_small,
)
from lurewatch.operators.scoring import with_heuristic_factors, with_suspicious

# Maps the Unicode names of Cyrillic and Greek letters to the Latin letters they resemble.
HOMOGLYPHS = {
    "CYRILLIC SMALL LETTER A": "a",
    "CYRILLIC SMALL LETTER ES": "c",
    "CYRILLIC SMALL LETTER IE": "e",
    "CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I": "i",
    "CYRILLIC SMALL LETTER O": "o",
    "CYRILLIC SMALL LETTER ER": "p",
    "CYRILLIC SMALL LETTER DZE": "s",
    "CYRILLIC SMALL LETTER HA": "x",
    "CYRILLIC SMALL LETTER U": "y",
    "GREEK SMALL LETTER OMICRON": "o",
    "GREEK SMALL LETTER NU": "v",
}


def find_obfuscated_mails(mails: DataFrame) -> DataFrame:
    """Return mails that score higher after their text is deobfuscated.

    `unmasked` lists the factors triggered only after deobfuscation. ASCII-only mails are skipped
    because deobfuscation would not change them.
    """
    text = concat_ws(" ", "subject", "body_text")
    factors_df = with_heuristic_factors(
        repartition_if_small(mails.filter(length(text) < octet_length(text)))
    )
    deobfuscated_df = factors_df.select(
        "mail_id",
        "links",
        risk.score().alias("score"),
        risk.triggered_factors().alias("triggered"),
        _deobfuscate("search_text").alias("search_text"),
    )
    rescored_df = with_heuristic_factors(deobfuscated_df).filter(
        risk.score() > col("score")
    )
    return deduplicate_mails(
        rescored_df.select(
            "mail_id",
            "score",
            risk.score().alias("unmasked_score"),
            listed(array_except(risk.triggered_factors(), "triggered")).alias(
                "unmasked"
            ),
        )
    )


def hidden_links(records: DataFrame) -> DataFrame:
    """Return links that appear in a record's HTML parts but not in its scanned body text."""
    html_links = transform(extract_links(concat_ws(" ", "html_parts")), clean_link)
    html_only_links = array_except(html_links, transform("links", clean_link))
    return with_suspicious(
        records.select("mail_id", explode(html_only_links).alias("url"))
    )


def misleading_anchors(records: DataFrame) -> DataFrame:
    """Return HTML anchors whose display text is a URL with a different host from the href."""
    anchors = records.select("mail_id", explode("html_parts").alias("html")).select(
        "mail_id", inline(extract_anchors("html"))
    )
    links = with_columns_once(
        anchors, url=_first_link("href"), shown_url=_first_link(strip_html("label"))
    )
    hosts = with_columns_once(
        links, host=link_host("url"), shown_host=link_host("shown_url")
    )
    mismatches = hosts.filter("host != shown_host")
    return mismatches.select("mail_id", "shown_host", "host", "url").distinct()


def _deobfuscate(text_col: str) -> Column:
    """Strip invisible characters from lower-case text and normalise its spaces and homoglyphs."""
    cleaned_text = regexp_replace(
        regexp_replace(text_col, r"\p{Cf}", ""), r"[\p{Zs}&&[^ ]]", " "
    )
    homoglyph_chars = "".join(map(unicodedata.lookup, HOMOGLYPHS))
    return translate(cleaned_text, homoglyph_chars, "".join(HOMOGLYPHS.values()))


def _first_link(text: Column | str) -> Column:
    return clean_link(get(extract_links(text), 0))
