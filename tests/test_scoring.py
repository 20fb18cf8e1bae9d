"""Tests for intent graphs, factors and scores against hand-computed expected values."""

from itertools import combinations

import pytest

from lurewatch.lexicon import DICTIONARIES, FACTOR_NAMES, STANDARD_WEIGHTS
from lurewatch.operators import answers, custom_factors, reports, scoring
from lurewatch.operators.detectors import with_rule_score
from lurewatch.operators.evaluation import compute_metrics, metrics_by_subtype
from lurewatch.operators.intent import SEARCH_SETTING, with_heuristic_graph
from lurewatch.schemas import GRAPH_FIELDS
from lurewatch.sources.catalog import load, load_all
from tests import awkward
from tests.support import (
    EMPTY_GRAPH,
    PHISHING_TEXT,
    assert_same_rows,
    by_key,
    make_model_response,
    create_df,
    mail,
    make_reply_json,
    collect_rows,
    run_duckdb_query,
)


def test_heuristic_graph(spark):
    body = (
        "Please confirm the audit team's three notes, then CLICK https://a.example/Go. "
    )
    body += "x" * 60
    mails = create_df(
        spark, "mails", [mail(1, body, subject="Expires today"), mail(2, "")]
    )
    graphs = collect_rows(
        with_heuristic_graph(mails).orderBy("mail_id").select(*GRAPH_FIELDS)
    )
    assert graphs[0] == {
        "claimed_identity": "It Team",
        "requested_action": "s three notes, then click https://a.example/go. "
        + "x" * 22,
        "urgency_signals": ["expire", "expires today"],
        "authority_signals": ["hr"],
        "payload_targets": ["https://a.example/Go."],
    }
    assert graphs[1] == EMPTY_GRAPH


def test_offline_scores(spark):
    expected_scores = {
        PHISHING_TEXT: 100,
        "": 0,
        "final notice, last chance": 0,
        "project updates": 10,
        "help desk: restore your files": 20,
        "billing department": 25,
        "billing department and customer service": 0,
        "deadline at the bank": 50,
        "login at https://a.example/ or https://b.example/": 10,
        "https://a.example/SignIn": 15,
        "x" * 300_000 + " asap": 30,
    }
    mails = create_df(
        spark, "mails", [mail(i, body) for i, body in enumerate(expected_scores)] * 2
    )
    actual = collect_rows(scoring.score_mails(mails).orderBy("mail_id"))
    assert [row["score"] for row in actual] == list(expected_scores.values())


@pytest.mark.parametrize("search", ["builtin", "arrow"])
def test_heuristic_factors_match_graph_factors_for_all_term_pairs(
    spark, configure, search
):
    configure({SEARCH_SETTING: search})
    terms = ["", *(term for dictionary in DICTIONARIES.values() for term in dictionary)]
    bodies = map(" ".join, combinations(terms, 2))
    mails = create_df(spark, "mails", [mail(i, body) for i, body in enumerate(bodies)])
    graph_factors_df = scoring.with_graph_factors(with_heuristic_graph(mails))
    expected = collect_rows(graph_factors_df.select("mail_id", *FACTOR_NAMES))
    heuristic_factors_df = scoring.with_heuristic_factors(mails)
    assert_same_rows(heuristic_factors_df.select("mail_id", *FACTOR_NAMES), expected)


def test_rejects_unknown_search_setting(spark, configure):
    configure({SEARCH_SETTING: "fastest"})
    with pytest.raises(ValueError, match="fastest"):
        scoring.score_mails(create_df(spark, "mails", []))


def test_scores_graphs_from_model_replies(spark):
    expected_scores = {
        awkward.RISKY_REPLY: 100,
        make_reply_json(): 0,
        make_reply_json(
            claimed_identity="Security Team", urgency_signals=["urgent"]
        ): 55,
        make_reply_json(
            claimed_identity="Ann from sales", payload_targets=["https://a.example/q4"]
        ): 0,
        make_reply_json(urgency_signals=["ur", "gent"]): 0,
    }
    responses = create_df(
        spark,
        "model_responses",
        [make_model_response(i, 1, text) for i, text in enumerate(expected_scores)],
    )
    actual = collect_rows(scoring.score_replies(responses).orderBy("response_id"))
    assert [row["score"] for row in actual] == list(expected_scores.values())


def test_reply_statuses(spark):
    rows = [
        make_model_response(i, 1, text) for i, text in enumerate(awkward.REPLY_STATUSES)
    ]
    responses = create_df(spark, "model_responses", rows)
    actual = by_key(answers.validated_replies(responses), "response_id")
    assert {
        row["response"]: actual[row["response_id"]]["status"] for row in rows
    } == awkward.REPLY_STATUSES


def test_resolve_graphs_uses_only_earliest_answer(spark):
    responses = [
        make_model_response(1, 1, None, seconds=1, error_code="timeout"),
        make_model_response(2, 1, make_reply_json(), seconds=2),
        make_model_response(3, 2, "no idea", seconds=1),
        make_model_response(4, 2, make_reply_json(), seconds=1),
        make_model_response(5, 3, make_reply_json(), error_code=""),
    ]
    mails = create_df(
        spark, "mails", [mail(mail_id, PHISHING_TEXT) for mail_id in (1, 2, 3, 4)]
    )
    resolved_df = answers.resolve_graphs(
        mails, create_df(spark, "model_responses", responses)
    )
    graphs = collect_rows(resolved_df.orderBy("mail_id"))
    assert [
        (g["response_id"], g["fallback_reason"], g["claimed_identity"]) for g in graphs
    ] == [
        (2, None, None),
        (3, "invalid_answer", "Security Team"),
        (None, "calls_failed", "Security Team"),
        (None, "not_asked", "Security Team"),
    ]


def test_custom_weights_cap_score_and_report_contributions(spark):
    weights = STANDARD_WEIGHTS | {"urgency_high": 90, "action_request": 0}
    scored_df = scoring.score_mails(
        create_df(spark, "mails", [mail(1, PHISHING_TEXT)]), weights=weights
    )
    breakdown = collect_rows(reports.explain_scores(scored_df, weights))
    assert [row["contribution"] for row in breakdown] == [25, 90, 20, 15, 0]
    assert (breakdown[-1]["status"], breakdown[-1]["score"]) == ("not triggered", 100)


def test_rule_score_ignores_links_and_does_not_flag_at_threshold(spark):
    rows = [
        {"text_id": 1, "text": PHISHING_TEXT},
        {"text_id": 2, "text": "deadline at the bank"},
    ]
    actual = collect_rows(
        with_rule_score(create_df(spark, "test_texts", rows)).orderBy("text_id")
    )
    assert [(row["score"], row["rule_label"]) for row in actual] == [(85, 1), (50, 0)]


def test_metrics_without_positives_or_subtypes(spark):
    predictions_df = create_df(
        spark, "text_id bigint, label int, guess int", [{"label": 0, "guess": 0}]
    )
    [metrics] = collect_rows(compute_metrics(predictions_df, "guess"))
    assert (metrics["tn"], metrics["precision"], metrics["recall"], metrics["f1"]) == (
        1,
        0,
        0,
        0,
    )
    assert metrics_by_subtype(predictions_df, "guess").isEmpty()


def test_custom_factor_index_join_matches_duckdb(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("lurewatch.operators.dictionaries.MAX_AUTOMATON_BYTES", 0)
    mails, factors = load_all(spark, awkward_dir, "mails", "custom_factors")
    scores = custom_factors.score_with_custom_factors(mails, factors)
    assert_same_rows(scores, run_duckdb_query(awkward_dir, "custom_factor_score"))


def test_finds_invalid_custom_factors(spark, awkward_dir):
    invalid_factors = collect_rows(
        custom_factors.find_invalid_factors(load(spark, awkward_dir, "custom_factors"))
    )
    assert {row["factor"]: row["reason"] for row in invalid_factors} == {
        "no_terms": "no_terms",
        "only_blanks": "no_terms",
        "no_weight": "no_weight",
        "wrong_field": "unknown_field",
    }


def test_validates_replies_with_long_or_deeply_nested_extra_fields(spark):
    def make_reply_with_field(key: str, value: str = "1") -> str:
        return f'{{"{key}" : {value}, {make_reply_json(requested_action="x" * 300)[1:]}'

    # Synthetic replies that exercise the JSON parser's length and nesting limits.
    long_text = "k" * 60_000
    expected_statuses = {
        make_reply_with_field(long_text): "valid",
        make_reply_with_field(
            "a", f'{{"{long_text}\\u00e9\\"": "{long_text}"}}'
        ): "valid",
        make_reply_with_field(long_text + "\\q"): "not_json",
        make_reply_with_field(long_text + "\n"): "not_json",
        make_reply_with_field("deep", "[" * 998 + "]" * 998): "valid",
        make_reply_with_field("deep", "[" * 999 + "]" * 999): "valid",
    }
    responses = create_df(
        spark,
        "model_responses",
        [make_model_response(i, 1, text) for i, text in enumerate(expected_statuses)],
    )
    validated = collect_rows(answers.with_validation(responses).orderBy("response_id"))
    assert [row["status"] for row in validated] == list(expected_statuses.values())
    assert validated[0]["graph"]["requested_action"] == "x" * 300
