"""Test that added factors apply to scans, reports, evaluations and streams, using synthetic mail."""

import re

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import col, udf

from lurewatch import AddedFactor, FactorRegistry, cli, read_table
from lurewatch.functions.addresses import address
from lurewatch.jobs import evaluate, factors, scan, watch
from lurewatch.lexicon import FACTOR_NAMES, STANDARD_WEIGHTS
from lurewatch.operators.headers import domains_differ
from lurewatch.operators.reports import explain_scores
from lurewatch.operators.scoring import score_mails
from lurewatch.sources.catalog import load, load_all
from lurewatch.sources.weights import read_weights, write_weights
from lurewatch.sql_functions import register_functions, register_text_functions
from tests.support import (
    PHISHING_TEXT,
    BENIGN_TEXT,
    assert_same_rows,
    at,
    by_key,
    make_model_response,
    mail,
    get_query_plan,
    make_reply_json,
    collect_rows,
    get_shuffled_columns,
    write_rows,
)

# One factor reads mail columns, one reads the intent graph, and one reads both.
REGISTRY = (
    FactorRegistry()
    .add(
        "reply_mismatch",
        20,
        lambda: domains_differ(address("sender"), address("reply_to")),
    )
    .add("many_signals", 7, "size(urgency_signals) >= 2")
    .add(
        "own_brand",
        -15,
        "exists(authority_signals, s -> contains(sender, lower(s) || '.'))",
    )
)

MAILS = [
    mail(1, "urgent bank", reply_to="x@elsewhere.example"),
    mail(
        2, "urgent bank asap", sender="desk@bank.example", reply_to="help@BANK.example"
    ),
    mail(3, "urgent asap", sender="desk@acme.example"),
    mail(4, "urgent asap"),
    mail(5, PHISHING_TEXT, reply_to="x@elsewhere.example"),
    mail(6, BENIGN_TEXT, sender=""),
]
MODEL_RESPONSES = [
    make_model_response(1, 3, make_reply_json(authority_signals=["ACME"])),
    make_model_response(2, 4, "no graph"),
]
VERDICTS = [
    {"verdict_id": n, "mail_id": mail_id, "label": label, "decided_at": at(n)}
    for n, (mail_id, label) in enumerate(
        [(1, 1), (2, 0), (4, 1), (5, 0), (6, 1), (6, None)]
    )
]

# mail_id -> (graph source, added factor contributions, standard score, score, band, outcome)
EXPECTED = {
    1: ("heuristic", [20, 0, 0], 50, 70, "HIGH", "tp"),
    2: ("heuristic", [0, 7, -15], 50, 42, "MEDIUM", "tn"),
    3: ("model", [0, 0, -15], 0, -15, "MINIMAL", None),
    4: ("heuristic", [0, 7, 0], 30, 37, "LOW", "fn"),
    5: ("heuristic", [20, 0, 0], 100, 100, "HIGH", "fp"),
    6: ("heuristic", [0, 0, 0], 0, 0, "MINIMAL", None),
}


@pytest.fixture
def logs(tmp_path) -> dict[str, str]:
    return {
        "responses": write_rows(
            tmp_path / "calls.parquet", "model_responses", MODEL_RESPONSES
        ),
        "verdicts": write_rows(tmp_path / "verdicts.parquet", "verdicts", VERDICTS),
    }


def assert_expected_tables(spark, output_dir: str) -> None:
    actual = {
        mail_id: (
            row["graph_source"],
            [factor["contribution"] for factor in row["factors"][5:]],
            *(row[name] for name in ("standard_score", "score", "band", "outcome")),
        )
        for mail_id, row in by_key(
            read_table(spark, f"{output_dir}/scores"), "mail_id"
        ).items()
    }
    assert actual == EXPECTED
    breakdown = collect_rows(
        read_table(spark, f"{output_dir}/breakdown").orderBy("mail_id", "factor_no")
    )
    assert [row["factor"] for row in breakdown] == list(REGISTRY) * len(MAILS)
    assert list(breakdown[5].values())[:7] == [
        1,
        6,
        "reply_mismatch",
        20,
        20,
        "TRIGGERED",
        70,
    ]
    metrics = collect_rows(
        read_table(spark, f"{output_dir}/metrics").orderBy("factor_set")
    )
    assert [tuple(row.values()) for row in metrics] == [
        ("standard", 4, 0, 1, 2, 1, 0.0, 0.0, 0.0),
        ("with_added", 4, 1, 1, 1, 1, 0.5, 0.5, 0.5),
    ]


def test_batch_scan_and_report_include_added_factors(spark, tmp_path, logs):
    mails_path = write_rows(tmp_path / "mails.parquet", "mails", MAILS * 2)
    output_dir = f"{tmp_path}/out"
    factors.scan_factors(spark, mails_path, output_dir, **logs, added=REGISTRY.added)
    assert_expected_tables(spark, output_dir)
    report = scan.report_mails(
        spark, mails_path, output_dir, logs["responses"], weights=REGISTRY
    )
    report = by_key(report, "mail_id")
    assert {n: row["score"] for n, row in report.items()} == {
        n: e[3] for n, e in EXPECTED.items()
    }
    assert (
        report[2]["triggered"]
        == "urgency_high, authority_spoof, many_signals, own_brand"
    )


def test_stream_matches_batch_output_after_restart(spark, tmp_path, logs, monkeypatch):
    def run_stream(name: str, rows: list[dict], added=REGISTRY.added) -> None:
        write_rows(tmp_path / "in" / f"{name}.parquet", "mails", rows)
        paths = f"{tmp_path}/in", f"{tmp_path}/out"
        factors.watch_factors(spark, *paths, **logs, added=added).awaitTermination()

    def simulate_failure(*_):
        raise InterruptedError("stopped")

    run_stream("first", MAILS[3:] * 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(
            "lurewatch.streaming.factor_scans.trial_metrics", simulate_failure
        )
        run_stream("second", MAILS[1:5])
    run_stream("third", MAILS[:2])
    assert_expected_tables(spark, f"{tmp_path}/out")
    with pytest.raises(ValueError, match="other weights or factors"):
        run_stream("fourth", [], REGISTRY.added[:2])


def test_cli_loads_added_factors_from_weights_file(spark, tmp_path):
    weights_path = f"{tmp_path}/weights.yaml"
    output_dir = f"{tmp_path}/out"
    registry = FactorRegistry().add(
        "untitled", 9, "subject IS NULL AND graph_source = 'heuristic'"
    )
    write_weights(
        spark, weights_path, registry.add("at_night", 4, "hour(received_at) < 6")
    )
    assert read_weights(spark, weights_path).added[0] == registry.added[0]
    (tmp_path / "note.eml").write_bytes(b"\nurgent")
    for command in ("scan-eml", "explain-eml"):
        assert (
            cli.main(
                [
                    command,
                    f"{tmp_path}/note.eml",
                    output_dir,
                    f"--weights={weights_path}",
                ]
            )
            == 0
        )
    [result] = collect_rows(read_table(spark, f"{output_dir}/results"))
    [details] = collect_rows(read_table(spark, f"{output_dir}/details"))
    assert (result["untitled"], result["at_night"], result["score"]) == (9, 0, 39)
    assert tuple(details["factors"][5].values()) == ("untitled", 9, 9, "TRIGGERED")


def test_evaluation_and_band_stream_apply_added_factors(spark, tmp_path):
    (tmp_path / "set.csv").write_text(
        "text,label\n" + f"urgent asap gift card,1\n{BENIGN_TEXT},0\n" * 5
    )
    registry = REGISTRY.add(
        "gift_cards", 14, lambda: col("body_text").contains("gift card")
    )
    metrics_df = evaluate.evaluate(
        spark, f"{tmp_path}/set.csv", f"{tmp_path}/e", weights=registry
    )
    assert by_key(metrics_df, "section")["rules"]["f1"] == 1

    mails_path = write_rows(tmp_path / "mails.parquet", "mails", MAILS)
    watch.watch_bands(
        spark, mails_path, f"{tmp_path}/bands", weights=REGISTRY
    ).awaitTermination()
    high_band = by_key(read_table(spark, f"{tmp_path}/bands/band_windows"), "band")[
        "HIGH"
    ]
    assert (high_band["mail_count"], high_band["score_sum"]) == (2, 170)


@pytest.mark.parametrize("job", [watch.watch_late_answers, watch.watch_timely_answers])
def test_late_model_response_recomputes_added_factors(spark, tmp_path, job):
    mails_path = write_rows(tmp_path / "mails.parquet", "mails", MAILS)
    for index, response in enumerate(reversed(MODEL_RESPONSES)):
        write_rows(
            tmp_path / "calls" / f"{index}.parquet", "model_responses", [response]
        )
        job(
            spark, mails_path, f"{tmp_path}/calls", f"{tmp_path}/out", None, REGISTRY
        ).awaitTermination()
    scores = by_key(read_table(spark, f"{tmp_path}/out/scores"), "mail_id")
    assert {n: row["score"] for n, row in scores.items()} == {
        n: e[3] for n, e in EXPECTED.items()
    }


def test_sql_functions_score_and_explain_added_factors(spark, tmp_path, capsys):
    registry = REGISTRY.add("at_home", 3, "address_domain(sender) = 'home.example'")
    registry = registry.add("always", 1, "true -- reads nothing")
    register_functions(spark, registry)
    mails_df = read_table(spark, write_rows(tmp_path / "mails.parquet", "mails", MAILS))
    sql_args = "graph, sender => sender, reply_to => reply_to"
    graphs_sql = "(SELECT *, intent_graph(subject, body_text) AS graph FROM {mails})"
    scoring_sql = f"SELECT *, risk_factors({sql_args}) AS factors, risk_score({sql_args}) AS score"
    actual_df = spark.sql(
        f"""SELECT mail_id, part.*, score
        FROM ({scoring_sql} FROM {graphs_sql}), LATERAL factor_breakdown(factors) AS part""",
        mails=mails_df,
    )
    expected_df = explain_scores(
        score_mails(mails_df, weights=registry), registry
    ).select(actual_df.columns)
    assert_same_rows(actual_df, collect_rows(expected_df))
    assert not re.search(
        "Python|Arrow|Exchange|Join", get_query_plan(actual_df, capsys)
    )
    with pytest.raises(AnalysisException, match="risk_score"):
        spark.sql(f"SELECT risk_score(graph) FROM {graphs_sql}", mails=mails_df)


def test_sql_registration_rejects_python_udf_factor(spark):
    is_title = udf(str.istitle, "boolean")
    with pytest.raises(ValueError, match="titled has no SQL form"):
        register_functions(
            spark, FactorRegistry().add("titled", 1, lambda: is_title("sender"))
        )


def test_weights_file_must_include_added_factors(spark, tmp_path):
    weights_path = f"{tmp_path}/weights.yaml"
    write_weights(spark, weights_path, STANDARD_WEIGHTS)
    with pytest.raises(ValueError, match="no integer weight for reply_mismatch"):
        read_weights(spark, weights_path, REGISTRY.added[:1])
    reweighted = FactorRegistry(REGISTRY.added[:1], dict.fromkeys(REGISTRY, 33))
    write_weights(spark, weights_path, reweighted)
    assert (
        read_weights(spark, weights_path, REGISTRY.added[:1]) == reweighted != REGISTRY
    )
    assert list(reweighted) == [*FACTOR_NAMES, "reply_mismatch"]


@pytest.mark.parametrize(
    ("name", "test", "complaint"),
    [
        ("Odd name", "true", "lower-case identifier"),
        ("sender", "true", "is taken"),
        ("score", "true", "is taken"),
        ("urgency_high", "true", "name of its own"),
        ("typo", "sendr = ''", "typo is unfit.*sendr"),
        ("number", "length(sender)", "number is unfit"),
        ("across_mails", "count(*) > 1", "across_mails is unfit"),
        ("broken", "sender = = ''", "broken is unfit"),
    ],
)
def test_invalid_factors_raise_descriptive_errors(spark, name, test, complaint):
    with pytest.raises(ValueError, match=complaint):
        assert FactorRegistry([AddedFactor(name, 1, test)]).added[0].reads


def test_shuffle_excludes_columns_not_needed_after_graph_join(
    spark, awkward_dir, as_if_large, capsys
):
    mails_df, responses_df = load_all(spark, awkward_dir, "mails", "model_responses")
    registry = REGISTRY.add(
        "shouting", 0, "body_text = upper(body_text) AND size(links) = 0"
    )
    scored_df = score_mails(mails_df, responses=responses_df, weights=registry)
    plan = get_query_plan(scored_df, capsys)
    assert not re.search(
        "body_text|reply_to|search_text|response#", get_shuffled_columns(plan)
    )
    assert plan.count("/mails.parquet") == 1
    standard_df = score_mails(mails_df, responses=responses_df).select(
        "mail_id", "graph_source", *FACTOR_NAMES
    )
    assert_same_rows(scored_df.select(standard_df.columns), collect_rows(standard_df))
