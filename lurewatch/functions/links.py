"""Extract links and their hosts from text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    substring_index,
    transform,
)

from lurewatch.functions.text import SPACE_CLASS, empty_to_null

# Matches from the scheme up to whitespace or a character that is not allowed in a URL.
LINK_PATTERN = rf'https?://[^{SPACE_CLASS}<>"{{}}|\\^`\[\]]+'

# Trailing characters that belong to the surrounding sentence rather than the link.
SENTENCE_PUNCTUATION = ".,;!)'"


def extract_links(text: Column | str) -> Column:
    """Extract all links verbatim, preserving order and duplicates."""
    return regexp_extract_all(text, lit(LINK_PATTERN), 0)


def link_host(url: Column | str) -> Column:
    """Return a link's lowercased host without userinfo or port, or null if it has no host.

    `parse_url` would reject the malformed links that are common in phishing mail.
    """
    authority = regexp_extract(url, "://([^/?#]*)", 1)
    host = substring_index(substring_index(authority, "@", -1), ":", 1)
    return empty_to_null(lower(rtrim(host, lit(SENTENCE_PUNCTUATION))))


def distinct_hosts(links: Column | str) -> Column:
    """Return the distinct non-null hosts in an array of links."""
    return array_distinct(array_compact(transform(links, link_host)))


def clean_link(url: Column | str) -> Column:
    """Normalize a link so that its HTML and plain-text forms compare equal."""
    return rtrim(replace(url, lit("&amp;"), lit("&")), lit(SENTENCE_PUNCTUATION))
