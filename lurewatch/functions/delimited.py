"""Parse RFC 4180 records and fields from CSV text stored in a column.

Spark's CSV reader expects files with a single known column order, but user-supplied datasets are
stored as column values, each with its own header. All quantifiers are possessive, so the patterns
run in linear time and constant stack space on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def extract_header_record(content: Column | str) -> Column:
    """Return the CSV header record, or an empty string if there are no records."""
    return regexp_extract(content, rf"\A{_RECORD}", 1)


def split_records(content: Column | str) -> Column:
    """Split CSV text into records, dropping the byte order mark, line endings and empty lines."""
    return regexp_extract_all(content, lit(rf"\G{_RECORD}"), 1)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Any text after the closing quote is kept unchanged."""
    quoted, trailing = (
        regexp_extract(field, f'(?s)"({_QUOTED_TEXT})"?(.*)', n) for n in (1, 2)
    )
    value = concat(replace(quoted, lit('""'), lit('"')), trailing)
    return when(field.startswith('"'), value).otherwise(field)
