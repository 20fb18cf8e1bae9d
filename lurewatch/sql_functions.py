"""Expose the email scan as SQL functions for use in `spark.sql`.

The functions are SQL UDFs, so Spark inlines and optimizes them like any other expression, and no
Python runs on the executors. They are temporary: register them once per session. They call no
other UDFs except the predicates of added factors, because Spark reanalyzes a nested function at
every call.
"""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lurewatch.factors import (
    GRAPH_INPUT_SCHEMA,
    MAIL_INPUT_SCHEMA,
    AddedFactor,
    get_added_factors,
    get_factor_names,
)
from lurewatch.functions import addresses, html, links, risk, text
from lurewatch.functions.risk import Weights
from lurewatch.functions.terms import sql_array, sql_literal
from lurewatch.lexicon import DICTIONARIES, FACTORS, STANDARD_WEIGHTS
from lurewatch.operators.intent import ACTION_CHARS_AFTER, ACTION_CHARS_BEFORE
from lurewatch.schemas import GRAPH_DDL, GRAPH_FIELDS

_FACTOR_BREAKDOWN_SCHEMA = (
    "factor_no INT, factor STRING, weight INT, contribution INT, status STRING"
)


def register_functions(
    spark: SparkSession, weights: Weights = STANDARD_WEIGHTS
) -> None:
    """Register the functions from `register_text_functions`, plus these using the given weights:

    intent_graph(subject, body)   the offline intent graph, as a struct of its five fields
    risk_factors(graph)           an array with each factor's weight, contribution and status
    factor_breakdown(graph)       the same data as a table, with one row per factor
    risk_score(graph)             the capped sum of the contributions
    risk_band(score)              HIGH, MEDIUM, LOW or MINIMAL

    Each added factor is registered as `factor_<name>`, which takes its predicate's inputs in
    alphabetical order. Inputs outside the graph also follow `graph` in `risk_factors` and
    `risk_score`, as in `risk_score(graph, sender => sender)`. Omitting one raises an error rather
    than lowering the score. Spark does not allow SQL UDF calls in generators, so with added factors
    `factor_breakdown` instead takes a column containing the result of `risk_factors`.
    """
    register_text_functions(spark)
    added_factors = get_added_factors(weights)
    for factor in added_factors:
        _register_factor_predicate(spark, factor)
    extra_inputs = (
        set()
        .union(*(factor.reads for factor in added_factors))
        .difference(GRAPH_FIELDS)
    )
    params = ", ".join(
        [f"graph STRUCT<{GRAPH_DDL}>", *_format_parameters(extra_inputs)]
    )
    breakdown_sql = _factor_breakdown_sql(weights)
    total_sql = " + ".join(_contributions_sql(weights))
    breakdown_params, rows_sql = (
        (f"factors ARRAY<STRUCT<{_FACTOR_BREAKDOWN_SCHEMA}>>", "factors")
        if added_factors
        else (params, breakdown_sql)
    )
    definitions = {
        "intent_graph(subject STRING, body STRING)": _intent_graph_sql(spark),
        f"risk_factors({params})": breakdown_sql,
        f"factor_breakdown({breakdown_params}) RETURNS TABLE ({_FACTOR_BREAKDOWN_SCHEMA})": f"SELECT * FROM inline({rows_sql})",
        f"risk_score({params})": f"least({total_sql}, {risk.MAX_SCORE})",
        "risk_band(score BIGINT)": _column_to_sql(spark, risk.band(col("score"))),
    }
    _create_temp_functions(spark, definitions)


def register_text_functions(spark: SparkSession) -> None:
    """Register the functions that parse email text and headers:

    mail_links(body)              every link, in order
    link_host(url)                a link's host, or null
    html_to_text(page)            the text without scripts, styles and tags
    mail_address(header)          the address in a From, Reply-To or Return-Path header, or null
    address_domain(header)        that address's domain
    """
    columns = {
        "mail_links(body STRING)": links.extract_links("body"),
        "link_host(url STRING)": links.link_host("url"),
        "html_to_text(page STRING)": html.strip_html("page"),
        "mail_address(header STRING)": addresses.address("header"),
        "address_domain(header STRING)": addresses.extract_domain(
            addresses.address("header")
        ),
    }
    _create_temp_functions(
        spark,
        {
            signature: _column_to_sql(spark, column)
            for signature, column in columns.items()
        },
    )


def _register_factor_predicate(spark: SparkSession, factor: AddedFactor) -> None:
    signature = f"factor_{factor.name}({', '.join(_format_parameters(factor.reads))})"
    try:
        predicate = (
            factor.test
            if isinstance(factor.test, str)
            else _column_to_sql(spark, factor.condition())
        )
        _create_temp_functions(spark, {signature: f"({predicate}\n) IS TRUE"})
    except AnalysisException as error:
        raise ValueError(
            f"The test of {factor.name} has no SQL form; give it as text"
        ) from error


def _format_parameters(input_names: Iterable[str]) -> list[str]:
    input_schema = StructType.fromDDL(f"{MAIL_INPUT_SCHEMA}, {GRAPH_INPUT_SCHEMA}")
    return [
        f"{name} {input_schema[name].dataType.simpleString()}"
        for name in sorted(input_names)
    ]


def _predicate_call_sql(factor: AddedFactor) -> str:
    args = (
        f"graph.{name}" if name in GRAPH_FIELDS else name
        for name in sorted(factor.reads)
    )
    return f"factor_{factor.name}({', '.join(args)})"


def _intent_graph_sql(spark: SparkSession) -> str:
    matches_sql = {
        category: f"filter({sql_array(terms)}, term -> contains(searched, term))"
        for category, terms in DICTIONARIES.items()
    }
    start_sql = f"greatest(place - {ACTION_CHARS_BEFORE}, 1)"
    snippet_sql = (
        f"substr(searched, {start_sql}, place + {ACTION_CHARS_AFTER} - {start_sql})"
    )
    snippet_sql = _let_binding_sql(
        "place", f"instr(searched, get({matches_sql['action']}, 0))", snippet_sql
    )
    graph_sql = f"""named_struct(
        'claimed_identity', initcap(get({matches_sql["identity"]}, 0)),
        'requested_action', btrim({snippet_sql}, {sql_literal(text.SPACE_CHARACTERS)}),
        'urgency_signals', {matches_sql["urgency"]},
        'authority_signals', {matches_sql["authority"]},
        'payload_targets', {_column_to_sql(spark, links.extract_links("body"))})"""
    return _let_binding_sql(
        "searched",
        _column_to_sql(spark, text.search_text("subject", "body")),
        graph_sql,
    )


def _contributions_sql(weights: Weights) -> list[str]:
    """Build SQL for each factor's contribution, from `graph` and the added factors' extra inputs."""
    predicates = [
        _let_binding_sql(
            "held",
            rf"lower(concat_ws('\n', graph.{factor.field}))",
            f"exists({sql_array(factor.terms)}, term -> contains(held, term))",
        )
        for factor in FACTORS
    ]
    predicates += map(_predicate_call_sql, get_added_factors(weights))
    named_predicates = zip(get_factor_names(weights), predicates, strict=True)
    return [
        f"if({predicate}, {weights[name]}, 0)" for name, predicate in named_predicates
    ]


def _factor_breakdown_sql(weights: Weights) -> str:
    names = get_factor_names(weights)
    return f"""transform(array({", ".join(_contributions_sql(weights))}), (points, n) -> named_struct(
        'factor_no', n + 1,
        'factor', {sql_array(names)}[n],
        'weight', array({", ".join(str(weights[name]) for name in names)})[n],
        'contribution', points,
        'status', if(points > 0, 'TRIGGERED', 'not triggered')))"""


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in SQL so it is evaluated once, however often `body` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _create_temp_functions(spark: SparkSession, definitions: dict[str, str]) -> None:
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _column_to_sql(spark: SparkSession, column: Column) -> str:
    """Convert a Column to SQL text, so the DataFrame and SQL APIs share one definition."""
    return spark._jsparkSession.expression(column._jc).sql()
