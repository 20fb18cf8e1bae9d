"""Tests that the SQL functions match the DataFrame operators without using Python UDFs."""

import re

import pytest

from lurewatch import cli, read_table, register_functions
from lurewatch.lexicon import FACTOR_NAMES
from lurewatch.operators.intent import with_heuristic_graph
from lurewatch.operators.reports import explain_scores
from lurewatch.operators.scoring import score_mails
from lurewatch.plans import insights, raw, signals
from lurewatch.schemas import GRAPH_FIELDS
from lurewatch.sources.catalog import load
from lurewatch.sources.weights import read_weights
from tests.support import (
    PHISHING_TEXT,
    assert_same_rows,
    create_df,
    mail,
    get_query_plan,
    collect_rows,
    write_rows,
)

WEIGHTS = dict(zip(FACTOR_NAMES, [60, -30, 0, 15, 51], strict=True))
GRAPHS_SUBQUERY = (
    "(SELECT mail_id, intent_graph(subject, body_text) AS graph FROM {mails})"
)


@pytest.fixture(scope="module")
def expect(spark, awkward_dir):
    """Provide a helper that checks a query on the edge-case data and returns its DataFrame."""
    register_functions(spark, WEIGHTS)
    tables = {name: load(spark, awkward_dir, name) for name in ("mails", "pages")}

    def assert_query_matches(query: str, expected_df):
        result = spark.sql(query, **tables)
        assert_same_rows(
            result.distinct(),
            collect_rows(expected_df.select(result.columns).distinct()),
        )
        return result

    return assert_query_matches


def test_link_address_and_html_functions(spark, awkward_dir, expect):
    expect(
        """SELECT mail_id, place + 1 AS link_no, url, link_host(url) AS host
        FROM (SELECT mail_id, mail_links(body_text) AS links FROM {mails})
        LATERAL VIEW posexplode(links) link AS place, url""",
        signals.mail_links(spark, awkward_dir),
    )
    expect(
        """SELECT mail_id, mail_address(sender) AS sender_address,
        address_domain(return_path) AS return_domain FROM {mails}""",
        signals.sender_domain_mismatch(spark, awkward_dir),
    )
    query = "SELECT page_id, html_to_text(html) AS plain_text FROM {pages}"
    expect(query, raw.html_to_text(spark, awkward_dir))


def test_graph_score_and_breakdown_functions(spark, awkward_dir, expect, capsys):
    mails = load(spark, awkward_dir, "mails")
    scored_df = score_mails(mails, weights=WEIGHTS)
    graphs = expect(
        f"SELECT mail_id, graph.* FROM {GRAPHS_SUBQUERY}", with_heuristic_graph(mails)
    )
    assert graphs.columns[1:] == list(GRAPH_FIELDS)
    scores_query = f"SELECT mail_id, risk_score(graph) AS score FROM {GRAPHS_SUBQUERY}"
    results = [
        expect(f"SELECT *, risk_band(score) AS band FROM ({scores_query})", scored_df),
        expect(
            f"SELECT mail_id, part.* FROM {GRAPHS_SUBQUERY}, LATERAL factor_breakdown(graph) AS part",
            explain_scores(scored_df, WEIGHTS),
        ),
    ]
    for result in results:
        assert not re.search(
            "Python|Arrow|Exchange|Join", get_query_plan(result, capsys)
        )


def test_added_factor_can_call_sql_text_functions(spark, tmp_path):
    weights_yaml = "".join(
        f"  {name}: 1\n" for name in (*FACTOR_NAMES, "foreign_reply")
    )
    predicate = "address_domain(sender) != address_domain(reply_to)"
    path = tmp_path / "weights.yaml"
    path.write_text(
        f"factor_weights:\n{weights_yaml}added_factors:\n  foreign_reply: {predicate}\n"
    )
    registry = read_weights(spark, str(path))
    assert registry.added[0].reads == {"sender", "reply_to"}
    mails = create_df(
        spark, "mails", [mail(1), mail(2, reply_to="<x@elsewhere.example>")]
    )
    assert sorted(score_mails(mails, weights=registry).select("score").collect()) == [
        (0,),
        (1,),
    ]


def test_sql_command_writes_query_result(spark, tmp_path):
    write_rows(tmp_path / "mails.parquet", "mails", [mail(1, PHISHING_TEXT)])
    query = "SELECT risk_score(intent_graph(subject, body_text)) AS score FROM mails"
    assert cli.main(["sql", query, str(tmp_path), f"--output={tmp_path}/out"]) == 0
    assert collect_rows(read_table(spark, f"{tmp_path}/out")) == [{"score": 100}]


def test_domain_profile_builds_each_graph_once(spark, sample_dir, capsys):
    plan = get_query_plan(
        insights.domain_factor_profile(spark.newSession(), sample_dir), capsys
    )
    assert plan.count("regexp_extract_all(") == 1
