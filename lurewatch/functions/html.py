"""Extract visible text and links from HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    when,
)

from lurewatch.functions.text import SPACE_CLASS

_CODE_TAGS = ("script", "style")
_CODE_BLOCK = rf"(?is)<({'|'.join(_CODE_TAGS)})[^>]*+>.*?</\1>"

# `_MARK` is a sentinel that cannot occur in the text once its ESC characters are escaped.
_ESCAPE = "\x1b"
_QUOTED_ESCAPE = "\x1b0"
_MARK = "\x1b1"

_LINE_BREAK = rf"[bB][rR][{SPACE_CLASS}]*+/?>"

# In a well-formed page, every script and style is closed, and every '<' outside them opens a tag
# with no nested '<'. Matches cannot overlap, so one pass can remove all markup except line breaks.
_CLOSED_CODE = rf"({'|'.join(_CODE_TAGS)})[^>]*+>(?:[^<]++|<(?!/\1>))*+</\1>"
_PLAIN_TAG = rf"(?!{'|'.join(_CODE_TAGS)})[^<>]++>"
_WELL_FORMED_PAGE = rf"(?i)\A[^<]*+(?:<(?:{_PLAIN_TAG}|{_CLOSED_CODE})[^<]*+)*+\z"
_WELL_FORMED_MARKUP = rf"(?i)<(?:{_CLOSED_CODE}|(?!{_LINE_BREAK})[^>]++>)"

# (pattern, replacement) pairs, applied in order: line breaks, then all other tags. The last rule
# preserves an unclosed remainder in one match; otherwise a run of '<' would take quadratic time.
_TAG_RULES = (
    (f"<{_LINE_BREAK}", "\n"),
    (r"<(?=[^>])(?:[^>]++>|(?<=(<))([^>]++))", "$1$2"),
)

# Captures an anchor's href and its label, up to the next opening or closing anchor tag.
_ANCHOR = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?([^\s"'<>]++)[^<>]*+>((?:[^<]++|<(?!/?a\b))*+)"""


def strip_html(html: Column | str) -> Column:
    """Remove scripts, styles and tags, preserving entities, case and whitespace.

    Runs in linear time on any input. Well-formed pages use a fast path with a third of the passes.
    """
    fast_path = regexp_replace(
        regexp_replace(html, _WELL_FORMED_MARKUP, ""), *_TAG_RULES[0]
    )
    fallback = _strip_scripts_and_styles(html)
    for pattern, replacement in _TAG_RULES:
        fallback = regexp_replace(fallback, pattern, replacement)
    return when(rlike(html, lit(_WELL_FORMED_PAGE)), fast_path).otherwise(fallback)


def extract_anchors(html: Column | str) -> Column:
    """Extract all anchors as (`href`, `label`) structs. Labels may contain nested tags."""
    href, label = (regexp_extract_all(html, lit(_ANCHOR), group) for group in (1, 2))
    return arrays_zip(href.alias("href"), label.alias("label"))


def _strip_scripts_and_styles(html: Column | str) -> Column:
    """Remove closed script and style elements in linear time.

    Each unclosed opening tag would trigger a scan to the end of the text. These tags all occur
    after the last '>' that precedes a closing tag, and are temporarily masked with a sentinel.
    """
    html = replace(html, lit(_ESCAPE), lit(_QUOTED_ESCAPE))
    for tag in _CODE_TAGS:
        closable_prefix = rf"\A.*>(?=[^>]*+(?<=</{tag})>)"
        html = regexp_replace(html, rf"(?is){closable_prefix}|<(?={tag})", f"$0{_MARK}")
    html = replace(regexp_replace(html, _CODE_BLOCK, ""), lit(_MARK))
    return replace(html, lit(_QUOTED_ESCAPE), lit(_ESCAPE))
