"""Substring search for dictionary terms.

A search returns a BIGINT bitmask in which bit i is set when term (or term group) i matches.
Signal lists, priorities and factors are derived with bitwise operations, so a shuffle moves
eight bytes per dictionary instead of the full text.

The search functions take a column name rather than an expression: they read the column once per
term, so it must be precomputed.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_count, expr, get, getbit

from lurewatch.functions.text import WORD_CLASS

TermGroups = Sequence[Sequence[str]]


def contains_any(column: str, terms: Sequence[str]) -> Column:
    """Return true when the column contains any of the terms. Null values return false."""
    return expr(f"coalesce({_contains_any_sql(column, terms)}, false)")


def to_singleton_groups(terms: Sequence[str]) -> TermGroups:
    """Wrap each term in a single-element group so that it gets its own bit."""
    return [[term] for term in terms]


def builtin_search(column: str, groups: TermGroups) -> Column:
    """Set bit i when the column contains any term in group i, using one `contains` per term."""
    return _build_bitmask([_contains_any_sql(column, group) for group in groups])


def arrow_search(column: str, groups: TermGroups) -> Column:
    """Compute the same bitmask as `builtin_search` using Arrow's vectorised RE2 matcher.

    Spark has no multi-pattern search: `contains` scans the text once per term and Java's regex
    alternation is slower still. RE2 matches a whole group in one pass, which outweighs the Python
    worker overhead on large inputs.
    """
    patterns = ["|".join(map(re.escape, group)) for group in groups]

    @arrow_udf("bigint")
    def term_bits(texts: pa.Array) -> pa.Array:
        has_match = pc.fill_null(
            pc.match_substring_regex(texts, "|".join(patterns)), False
        )
        candidates = texts.filter(has_match)
        bitmask = pa.repeat(0, len(candidates))
        for position, pattern in enumerate(patterns):
            matches = pc.match_substring_regex(candidates, pattern)
            bitmask = pc.add(bitmask, pc.if_else(matches, 1 << position, 0))
        return pc.replace_with_mask(pa.repeat(0, len(texts)), has_match, bitmask)

    return term_bits(column)


def match_whole_words(column: str, bitmask_column: str, terms: Sequence[str]) -> Column:
    """Return a bitmask of the terms set in `bitmask_column` that also match as whole words."""
    predicates = []
    for position, term in enumerate(map(re.escape, terms)):
        # Starting with the literal lets Java's regex engine skip ahead. Its look-behind counts
        # UTF-16 code units, and a letter may take two of them.
        pattern = sql_literal(
            f"{term}(?![{WORD_CLASS}])(?<![{WORD_CLASS}]{{1,2}}{term})"
        )
        predicates.append(
            f"getbit(`{bitmask_column}`, {position}) = 1 AND `{column}` RLIKE {pattern}"
        )
    return _build_bitmask(predicates)


def string_array(values: Sequence[str]) -> Column:
    """Build a string array literal in a single JVM call, regardless of its length."""
    return expr(sql_array(values))


def sql_array(values: Sequence[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"array({', '.join(map(sql_literal, values))})"


def sql_literal(value: str) -> str:
    """Format a SQL string literal, escaping everything except ASCII letters, digits and spaces."""
    return (
        "'"
        + re.sub("[^A-Za-z0-9 ]", lambda match: f"\\U{ord(match[0]):08x}", value)
        + "'"
    )


def matched_terms(bitmask: Column | str, terms: Sequence[str]) -> Column:
    """Return the terms whose bits are set, in dictionary order."""
    return F.filter(
        string_array(terms), lambda _, position: getbit(bitmask, position) == 1
    )


def lowest_set_bit(bitmask: Column) -> Column:
    """Return the position of the lowest set bit, or 64 if none is set."""
    return bit_count(bitmask.bitwiseAND(-bitmask) - 1)


def first_matched_term(bitmask: Column, terms: Sequence[str]) -> Column:
    """Return the highest-priority matched term, or null if none matched."""
    return get(string_array(terms), lowest_set_bit(bitmask))


def _build_bitmask(predicates: Sequence[str]) -> Column:
    return expr(
        " + ".join(
            f"if({predicate}, {1 << bit}L, 0L)"
            for bit, predicate in enumerate(predicates)
        )
    )


def _contains_any_sql(column: str, terms: Sequence[str]) -> str:
    """Build an OR of `contains` predicates, skipping redundant terms that contain a shorter term."""
    minimal_terms = [
        term
        for term in terms
        if not any(other in term for other in terms if other != term)
    ]
    return (
        " OR ".join(
            f"contains(`{column}`, {sql_literal(term)})" for term in minimal_terms
        )
        or "false"
    )
