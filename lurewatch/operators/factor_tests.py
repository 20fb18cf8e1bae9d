"""Evaluate the predicates of added factors as soon as their inputs are available.

Mail-only predicates run in the scan stage, so only their results are shuffled. Graph-dependent
predicates are deferred until it is known whether a model response replaces the heuristic graph.
Until then, each row carries only the mail columns they read, in the `EVIDENCE` struct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from lurewatch.factors import MAIL_INPUT_SCHEMA, AddedFactor, get_added_factors
from lurewatch.functions.risk import Weights
from lurewatch.operators.frames import with_columns_once
from lurewatch.operators.intent import with_links
from lurewatch.schemas import GRAPH_FIELDS

EVIDENCE = "_evidence"


def graph_tests(weights: Weights) -> list[AddedFactor]:
    """Return the added factors that depend on the graph."""
    return [factor for factor in get_added_factors(weights) if factor.reads_graph]


def mail_columns(factors: Sequence[AddedFactor]) -> list[str]:
    """Return the mail columns that the given factors read."""
    input_cols = set().union(*(factor.reads for factor in factors))
    return sorted(input_cols.difference(GRAPH_FIELDS, ["graph_source"]))


def tested_graph(weights: Weights, source: Column) -> Column:
    """Build a struct of `graph_source` and the graph fields that added factors read."""
    input_cols = set().union(*(factor.reads for factor in graph_tests(weights)))
    return struct(
        source.alias("graph_source"),
        *(name for name in GRAPH_FIELDS if name in input_cols),
    )


def pending_columns(weights: Weights) -> list[str]:
    """Return the columns added by `with_mail_tests` that must be kept until `with_graph_tests`."""
    mail_factor_cols = [
        factor.name for factor in get_added_factors(weights) if not factor.reads_graph
    ]
    return mail_factor_cols + [EVIDENCE] * bool(mail_columns(graph_tests(weights)))


def with_mail_tests(mails: DataFrame, weights: Weights) -> DataFrame:
    """Add the mail-only factor columns and the `EVIDENCE` struct for graph-dependent factors."""
    added_factors = get_added_factors(weights)
    if conflicts := [
        factor.name for factor in added_factors if factor.name in mails.columns
    ]:
        raise ValueError(f"The name {conflicts[0]} is taken by a column of the input")
    new_cols = {
        factor.name: factor.fires()
        for factor in added_factors
        if not factor.reads_graph
    }
    if evidence_cols := mail_columns(graph_tests(weights)):
        new_cols[EVIDENCE] = struct(*evidence_cols)
    if not new_cols:
        return mails
    mails = with_links(mails)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in StructType.fromDDL(MAIL_INPUT_SCHEMA)
        if field.name not in mails.columns
    }
    return with_columns_once(mails.withColumns(missing_cols), **new_cols).drop(
        *missing_cols
    )


def with_graph_tests(df: DataFrame, weights: Weights, graph: Column) -> DataFrame:
    """Evaluate graph-dependent factors on a `tested_graph` struct; requires `pending_columns`."""
    factors = graph_tests(weights)
    if not factors:
        return df
    # Nest the row so predicates resolve inputs by their original names, despite later transforms.
    row_struct = struct(*df.drop(*(factor.name for factor in factors)).columns).alias(
        "_row"
    )
    evidence_cols = [f"_row.{EVIDENCE}.*"] if mail_columns(factors) else []
    inputs = df.select(row_struct, graph.alias("_tested")).select(
        "_row", "_tested.*", *evidence_cols
    )
    return inputs.select("_row.*", *(factor.fires() for factor in factors))
