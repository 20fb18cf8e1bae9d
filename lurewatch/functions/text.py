"""Text normalisation and display formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    replace,
    size,
    substring,
    try_validate_utf8,
    when,
)

# Whitespace is Unicode White_Space plus the separators U+001C to U+001F. The separators are listed
# individually because Java matches a character class with ranges several times slower.
SPACE_CLASS = r"\p{IsWhite_Space}\x1c\x1d\x1e\x1f"
SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

WORD_CLASS = r"\p{L}\p{N}_"
PREVIEW_CHARS = 80
UNKNOWN = "(unknown)"


def search_text(subject: Column | str, body: Column | str) -> Column:
    """Join subject and body with a space and lowercase the result for dictionary search."""
    return lower(concat(coalesce(subject, lit("")), lit(" "), body))


def classifier_text(subject: Column | str, body: Column | str) -> Column:
    """Build the baseline classifier's input from the subject, if present, and the body."""
    return concat_ws(" ", empty_to_null(subject), body)


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, in text order."""
    return regexp_extract_all(lower(text), lit(f"[{WORD_CLASS}]{{2,}}"), 0)


def strip_space(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; `trim` only removes spaces."""
    return btrim(text, lit(SPACE_CHARACTERS))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty values with `default`."""
    return coalesce(empty_to_null(text), lit(default))


def listed(items: Column | str, default: str = "") -> Column:
    """Join array elements with commas, or return `default` for a null or empty array."""
    return when(size(items) > 0, array_join(items, ", ")).otherwise(default)


def preview(text: Column | str) -> Column:
    """Return the first `PREVIEW_CHARS` characters, followed by an ellipsis."""
    return concat(substring(text, 1, PREVIEW_CHARS), lit("..."))


def decode_utf8(content: Column) -> Column:
    """Decode binary content as UTF-8, dropping invalid bytes.

    Spark can only replace invalid bytes with U+FFFD, so existing U+FFFD characters are escaped
    before the replacements are removed and restored afterwards.
    """
    raw = content.cast("string")
    escapes = [("\x1b", "\x1b0"), ("\ufffd", "\x1b1")]
    text = raw
    for char, escaped in escapes:
        text = replace(text, lit(char), lit(escaped))
    text = replace(make_valid_utf8(text), lit("\ufffd"))
    for char, escaped in reversed(escapes):
        text = replace(text, lit(escaped), lit(char))
    return coalesce(try_validate_utf8(raw), text)
