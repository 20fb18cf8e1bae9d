"""Strictly parse and validate an LLM reply as an intent graph.

Typed `from_json` coerces values, reading 5 as "5", and VARIANT rejects objects with duplicate keys.
Every JSON string is therefore prefixed with a type tag before the fields are parsed as text, so
the tag identifies which values were originally strings. Each function takes the names of columns
that hold the results of earlier steps.

Spark's parser limits nesting depth and the length of keys and numbers. Payloads are normalized to
fit those limits without changing their validity or graph, so the limits do not apply to replies.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, octet_length, regexp_replace, when

from lurewatch.functions.terms import sql_literal
from lurewatch.functions.text import strip_space
from lurewatch.schemas import GRAPH_FIELDS, GRAPH_LIST_FIELDS, GRAPH_TEXT_FIELDS

FENCE = "```"

# Opening code fences by type, in order of precedence.
OPENING_FENCES = {"json": FENCE + "json", "plain": FENCE}

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# No non-string JSON value starts with this letter.
_STRING_TAG = "s"
_REST_OF_STRING = r'(?:[^"\\]++|\\(?s:.))*+"?'

# Spark's parser rejects keys longer than this. Graph keys stay under 200 characters,
# even if every character is escaped.
_MAX_KEY_LENGTH = 50_000
_VALID_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_LONG_KEY = rf'(")(?={_VALID_CONTENT}"\s*+:)(?:[^"\\]|\\.){{200}}(?:[^"\\]++|\\.)*+(")'

# Spark's parser rejects 1000 levels of nesting, so parse at most this many at a time.
_LEVELS_PER_PARSE = 500
_PIECES_PER_CHUNK = 1024
_OPENING_BRACKET = r"[\[{]"
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_REST_OF_STRING})++'


def detect_fence_type(reply: str) -> Column:
    """Return the type of code fence around the payload: 'json', 'plain' or 'none'."""
    cases = (
        f"WHEN contains({reply}, '{f}') THEN '{kind}'"
        for kind, f in OPENING_FENCES.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 'none' END")


def extract_reply_payload(reply: str) -> Column:
    """Return the trimmed content of the preferred code fence, or of the whole reply if unfenced."""
    cases = (
        f"WHEN contains({reply}, '{fence}') THEN "
        f"substring_index(substr({reply}, instr({reply}, '{fence}') + {len(fence)}), '{FENCE}', 1)"
        for fence in OPENING_FENCES.values()
    )
    return strip_space(expr(f"CASE {' '.join(cases)} ELSE {reply} END"))


def tag_strings(payload: Column) -> Column:
    """Prefix each string in a payload with the type tag, without affecting JSON validity.

    Numbers are truncated because their values are unused and the parser limits their length.
    """
    truncated = regexp_replace(payload, rf'("{_REST_OF_STRING})|(\d\d)\d++', "$1$2")
    return regexp_replace(truncated, f'"({_REST_OF_STRING})', f'"{_STRING_TAG}$1')


def blank_long_keys(payload: str) -> Column:
    """Replace oversized keys in a tagged payload with empty strings, unless they are malformed."""
    blanked = regexp_replace(payload, f'{_LONG_KEY}|("{_REST_OF_STRING})', "$1$2$3")
    return when(octet_length(payload) > _MAX_KEY_LENGTH, blanked).otherwise(
        col(payload)
    )


def truncate_deep_nesting(payload: str) -> Column:
    """Replace each deeply nested value in a tagged payload with `[]`, or with `?` if malformed.

    Each opening marker from `_mark_depth_splits` pushes a segment onto a stack. Each closing marker
    pops the nested value, validates it separately and resumes the enclosing segment.
    """
    placeholder = f"if({_is_valid_json_sql('held[0]')}, '[]', '?')"
    flattened = f"""aggregate(
        split('(' || {_mark_depth_splits(payload)}, chr(0)),
        array()::array<string>,
        (held, part) -> if(
            startswith(part, '('),
            array_prepend(held, substr(part, 2)),
            array_prepend(slice(held, 3, size(held)), held[1] || {placeholder} || substr(part, 2))),
        held -> held[0])"""
    may_exceed_depth = (
        f"octet_length({payload}) >= {2 * _LEVELS_PER_PARSE} "
        f"AND regexp_count({payload}, {sql_literal(_OPENING_BRACKET)}) >= {_LEVELS_PER_PARSE}"
    )
    return expr(f"if({may_exceed_depth}, {flattened}, {payload})")


def extract_raw_fields(payload: str) -> Column:
    """Extract a tagged payload's five graph fields as text. Duplicate keys use the last value."""
    schema = ", ".join(f"{_STRING_TAG}{name} string" for name in GRAPH_FIELDS)
    return expr(f"from_json({payload}, '{schema}', {_STRICT_JSON})")


def parse_graph_fields(fields: str) -> Column:
    """Convert `extract_raw_fields` output to an intent graph. Type mismatches become null."""

    def parse_string(value: str) -> str:
        return f"if(startswith({value}, '{_STRING_TAG}'), substr({value}, 2), NULL)"

    def parse_string_array(value: str) -> str:
        items = (
            f"from_json(if(startswith({value}, '['), {value}, NULL), 'array<string>')"
        )
        return f"transform({items}, item -> {parse_string('item')})"

    parsers = dict.fromkeys(GRAPH_TEXT_FIELDS, parse_string) | dict.fromkeys(
        GRAPH_LIST_FIELDS, parse_string_array
    )
    columns = (
        f"{parse(f'{fields}.{_STRING_TAG}{name}')} AS {name}"
        for name, parse in parsers.items()
    )
    return expr(f"struct({', '.join(columns)})")


def reply_status(payload: str, fields: str, graph: str) -> Column:
    """Return 'valid' or the first validation error for a tagged payload."""
    type_checks = [
        *(
            f"isnull({graph}.{name}) = isnull({fields}.{_STRING_TAG}{name})"
            for name in GRAPH_TEXT_FIELDS
        ),
        *(
            f"forall({graph}.{name}, item -> item IS NOT NULL)"
            for name in GRAPH_LIST_FIELDS
        ),
    ]
    required_keys = ", ".join(f"'{_STRING_TAG}{name}'" for name in GRAPH_FIELDS)
    return expr(f"""
        CASE
            WHEN {payload} IS NULL OR {payload} = '' THEN 'empty'
            WHEN NOT {_is_valid_json_sql(payload)} THEN 'not_json'
            WHEN NOT startswith({payload}, '{{') THEN 'not_object'
            WHEN size(array_except(array({required_keys}), json_object_keys({payload}))) > 0
                THEN 'missing_key'
            WHEN {" AND ".join(type_checks)} THEN 'valid'
            ELSE 'wrong_type'
        END
        """)


def _mark_depth_splits(payload: str) -> str:
    """Build SQL that marks values every `_LEVELS_PER_PARSE` levels, or returns `?` if unbalanced.

    The markers are a NUL byte (never valid in JSON) plus `(` before the value, and NUL plus `)`
    after it. Spark copies the accumulator at every step, so each chunk is aggregated separately.
    """
    chunk_pattern = f"(?:{_BRACKET_OR_CONTENT}){{1,{_PIECES_PER_CHUNK}}}+"
    is_opening = "piece IN ('[', '{')"
    is_closing = "piece IN (']', '}')"
    return f"""aggregate(
        regexp_extract_all(replace({payload}, chr(0), chr(1)), {sql_literal(chunk_pattern)}, 0),
        named_struct('depth', 0, 'text', ''),
        (done, chunk) -> aggregate(
            regexp_extract_all(chunk, {sql_literal(_BRACKET_OR_CONTENT)}, 0),
            named_struct('depth', done.depth, 'text', ''),
            (walk, piece) -> named_struct(
                'depth', walk.depth + int({is_opening}) - int({is_closing}),
                'text', walk.text || CASE
                    WHEN walk.depth <= 0 THEN piece
                    WHEN {is_opening} AND (walk.depth + 1) % {_LEVELS_PER_PARSE} = 0
                        THEN chr(0) || '(' || piece
                    WHEN {is_closing} AND walk.depth % {_LEVELS_PER_PARSE} = 0
                        THEN piece || chr(0) || ')'
                    ELSE piece
                END),
            walk -> named_struct('depth', walk.depth, 'text', done.text || walk.text)),
        done -> if(done.depth = 0, done.text, '?'))"""


def _is_valid_json_sql(text: str) -> str:
    """Build a SQL predicate that checks whether the text is exactly one JSON value.

    Spark's parsers ignore trailing content after the first value. The text is therefore wrapped in
    a two-element array, followed by its own MD5 digest as a sentinel that it cannot contain.
    """
    wrapped = f"""concat('[', {text}, ',"', md5({text}), '"]')"""
    return f"(get(from_json({wrapped}, 'array<string>', {_STRICT_JSON}), 1) <=> md5({text}))"
