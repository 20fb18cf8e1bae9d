"""End-to-end tests that run jobs through the CLI, from input files to output tables."""

import json
from collections import Counter
from datetime import date

import pytest

from lurewatch import cli
from lurewatch.jobs.inputs import read_labelled
from lurewatch.jobs.markdown import OVERLAP_WARNING
from lurewatch.lexicon import FACTOR_NAMES, STANDARD_WEIGHTS
from lurewatch.sources.tables import read_table
from lurewatch.sources.weights import read_weights, write_weights
from tests import awkward
from tests.support import (
    PHISHING_TEXT,
    BENIGN_TEXT,
    by_key,
    make_model_response,
    mail,
    make_reply_json,
    collect_rows,
    write_rows,
    write_corrupt_file,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns a reader for its output tables."""

    def run_command(command: str, *inputs, **options):
        flags = [f"--{name}={value}" for name, value in options.items()]
        assert (
            cli.main([command, *map(str, inputs), str(tmp_path / "out"), *flags]) == 0
        )
        return lambda table: collect_rows(read_table(spark, f"{tmp_path}/out/{table}"))

    return run_command


def test_help_describes_every_command(capsys):
    for args in [
        [],
        *([command.__name__.replace("_", "-")] for command in cli.COMMANDS),
    ]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    stdout = capsys.readouterr().out
    assert "Scan single-message files" in stdout
    assert "campaign_groups: High-risk mail grouped" in stdout


@pytest.mark.parametrize(
    "command", ["scan-eml", "scan-mbox", "ingest-csv", "evaluate", "watch-folder"]
)
def test_missing_input_fails_with_clear_error(spark, tmp_path, capsys, command):
    assert cli.main([command, str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert f"not found: {tmp_path}/absent" in capsys.readouterr().err


def test_scan_single_file_with_custom_weights(spark, run, tmp_path, capsys):
    (tmp_path / "lure.txt").write_bytes(awkward.MESSAGES["plain"])
    write_weights(spark, str(tmp_path / "w.yaml"), dict.fromkeys(FACTOR_NAMES, 9))
    [row] = run("scan-eml", tmp_path / "lure.txt")("results")
    assert (row["score"], row["band"], row["graph_source"]) == (
        100,
        "HIGH",
        "heuristic",
    )
    assert "ann@home.example" in capsys.readouterr().out
    [row] = run("scan-eml", tmp_path / "lure.txt", weights=tmp_path / "w.yaml")(
        "results"
    )
    assert (row["urgency_high"], row["score"], row["band"]) == (9, 45, "MEDIUM")


def test_ingest_folder_then_report_on_records(run, tmp_path):
    input_dir = tmp_path / "in box 100%"
    (input_dir / "deep").mkdir(parents=True)
    for name in ("plain", "empty", "deep/attachments"):
        (input_dir / f"{name}.eml").write_bytes(
            awkward.MESSAGES[name.removeprefix("deep/")]
        )
    records = run("ingest-eml", input_dir)("records")
    counts = [(len(row["links"]), len(row["attachments"])) for row in records]
    assert sorted(counts) == [(0, 0), (0, 3), (1, 0)]
    assert "content" not in records[0]
    report = run("report-mails", tmp_path / "out" / "records")("report")
    assert sorted(row["score"] for row in report) == [0, 30, 100]


def test_full_report_for_single_file(run, tmp_path):
    (tmp_path / "lure.eml").write_bytes(awkward.MESSAGES["plain"])
    [row] = run("report-eml", tmp_path / "lure.eml")("report")
    assert row["path"] == (tmp_path / "lure.eml").as_uri()
    assert row["triggered"] == ", ".join(FACTOR_NAMES)
    assert row["claimed_identity"] == "Security Team"
    assert row["links"] == row["payload_targets"] == "https://portal.example/login"


def test_explain_eml_shows_configured_weights(spark, run, tmp_path):
    (tmp_path / "note.eml").write_bytes(b"\nUrgent: http://a.example http://a.example")
    write_weights(spark, str(tmp_path / "w.yaml"), dict.fromkeys(FACTOR_NAMES, 9))
    [row] = run("explain-eml", tmp_path / "note.eml", weights=tmp_path / "w.yaml")(
        "details"
    )
    assert [tuple(factor.values()) for factor in row["factors"][:2]] == [
        ("claimed_identity_mismatch", 9, 0, "not triggered"),
        ("urgency_high", 9, 9, "TRIGGERED"),
    ]
    assert (row["score"], row["urgency_signals"]) == (9, ["urgent"])
    assert row["links"] == ["http://a.example"] * 2


def test_scan_mbox_file(run, tmp_path):
    (tmp_path / "box.mbox").write_bytes(
        b"From a\n\nhello\nFrom b\n" + awkward.MESSAGES["plain"]
    )
    results = run("scan-mbox", tmp_path / "box.mbox")("results")
    assert sorted(
        (row["msg_index"], row["subject"], row["score"]) for row in results
    ) == [
        (0, "(no subject)", 0),
        (1, "Hi", 100),
    ]
    assert len(run("index-mbox", tmp_path / "box.mbox")("messages")) == 2
    run("ingest-mbox", tmp_path / "box.mbox")
    assert len(run("queue-requests", tmp_path / "out" / "records")("requests")) == 2


@pytest.mark.parametrize("kind", ["eml", "mbox"])
def test_unreadable_files_are_quarantined(run, tmp_path, kind):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / f"good.{kind}").write_bytes(awkward.MESSAGES["plain"])
    corrupt_path = write_corrupt_file(input_dir / f"bad.{kind}")
    read_output = run(f"scan-{kind}", input_dir)
    assert [row["path"] for row in read_output("results")] == [
        (input_dir / f"good.{kind}").as_uri()
    ]
    [quarantined] = read_output("quarantine")
    assert (quarantined["path"], quarantined["reason"]) == (
        corrupt_path.as_uri(),
        "unreadable",
    )


def test_oversized_file_is_quarantined(run, tmp_path, monkeypatch):
    monkeypatch.setattr("lurewatch.sources.files.MAX_MESSAGE_BYTES", 10)
    (tmp_path / "large.eml").write_bytes(awkward.MESSAGES["plain"])
    [quarantined] = run("ingest-eml", tmp_path / "large.eml")("quarantine")
    assert quarantined["reason"] == "too_large"


def test_audit_reports_empty_and_unreadable_files(run, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("plain", "empty"):
        (tmp_path / "in" / f"{name}.eml").write_bytes(awkward.MESSAGES[name])
    write_corrupt_file(tmp_path / "in" / "bad.eml")
    defects = run("audit-eml", tmp_path / "in")("defects")
    assert sorted(row["defect"] for row in defects) == ["empty", "unreadable"]


def test_ingest_counts_accepted_and_rejected_rows(run, awkward_dir, tmp_path):
    read_output = run("ingest-csv", f"{awkward_dir}/dataset_files.parquet")
    rejected_counts = Counter(row["reason"] for row in read_output("quarantine"))
    assert len(rejected_counts) == 7
    counts = json.loads((tmp_path / "out" / "row_counts.json").read_text())
    assert counts == {
        "records": {"accepted": len(read_output("records")), "refused": rejected_counts}
    }
    run("ingest-eml", write_rows(tmp_path / "none.parquet", "eml_files", []))
    counts = json.loads((tmp_path / "out" / "row_counts.json").read_text())
    assert counts == {"records": {"accepted": 0, "refused": {}}}


def test_training_collects_row_counts_during_quarantine_write(
    run, tmp_path, written_plans
):
    rows = [
        (PHISHING_TEXT, 1),
        (BENIGN_TEXT, 0),
        (BENIGN_TEXT, 0),
        (None, 1),
        (BENIGN_TEXT, 2),
        (BENIGN_TEXT, None),
    ]
    rows = [
        {"text_id": n, "text": text, "label": label}
        for n, (text, label) in enumerate(rows)
    ]
    train_path = write_rows(tmp_path / "learn.parquet", "train_texts", rows)
    test_path = write_rows(tmp_path / "judge.parquet", "test_texts", rows[:2])
    [metrics] = run("train-and-test", train_path, test_path)("metrics")
    assert (metrics["train_rows"], metrics["test_rows"], metrics["rejected_rows"]) == (
        3,
        2,
        3,
    )
    assert json.loads((tmp_path / "out" / "row_counts.json").read_text()) == {
        "train": {"accepted": 3, "refused": {"no_text": 1, "bad_label": 2}},
        "test": {"accepted": 2, "refused": {}},
    }
    assert "".join(written_plans).count("learn.parquet") == 1


def test_report_rejects_mail_table_with_invalid_schema(spark, tmp_path, capsys):
    path = write_rows(tmp_path / "mails.parquet", "mail_id string, subject string", [])
    assert cli.main(["report-mails", path, str(tmp_path / "out")]) == 1
    assert (
        "has mail_id as string, not bigint; lacks column sender"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("factor_weights: {urgency_high: 30}", "payload_links"),
        ("- 1", "no factor_weights"),
        ("[", "YAML"),
    ],
)
def test_invalid_weights_file_raises(spark, tmp_path, text, complaint):
    (tmp_path / "w.yaml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read_weights(spark, str(tmp_path / "w.yaml"))


def test_rejected_responses_are_recorded(run, tmp_path):
    mails_path = write_rows(
        tmp_path / "mails.parquet", "mails", [mail(1, PHISHING_TEXT), mail(2)]
    )
    responses = [
        make_model_response(7, 1, "{}"),
        make_model_response(8, 2, make_reply_json()),
    ]
    responses_path = write_rows(
        tmp_path / "calls.parquet", "model_responses", responses
    )
    read_output = run("store-graphs", mails_path, responses=responses_path)
    assert read_output("rejected_answers") == [
        {"mail_id": 1, "response_id": 7, "reason": "missing_key"}
    ]
    assert sorted(row["urgency_signals"] for row in read_output("graphs")) == [
        [],
        ["urgent"],
    ]
    [quarantined] = run("validate-responses", responses_path)("quarantine")
    assert (quarantined["reason"], quarantined["response"]) == ("missing_key", "{}")


def test_evaluation_writes_markdown_report(run, awkward_dir, tmp_path):
    train_path = f"{awkward_dir}/train_texts.parquet"
    test_path = f"{awkward_dir}/test_texts.parquet"
    read_output = run("evaluate", test_path, train=train_path)
    report = (tmp_path / "out" / "report.md").read_text()
    for row in read_output("metrics"):
        assert f"| {row['recall']:.4f} | {row['f1']:.4f} | {row['support']} |" in report
    assert r"| a\|b |" in report
    assert OVERLAP_WARNING not in report
    assert {row["reason"] for row in read_output("quarantine")} == {
        "no_text",
        "bad_label",
    }


def test_evaluation_of_minimal_csv_file(run, tmp_path):
    (tmp_path / "set.csv").write_text(
        "text,label\n" + f"{PHISHING_TEXT},1\n{BENIGN_TEXT},0\n" * 5
    )
    metrics = run("evaluate", tmp_path / "set.csv")("metrics")
    assert [(row["support"], row["f1"]) for row in metrics] == [(10, 1.0), (10, 1.0)]
    report = (tmp_path / "out" / "report.md").read_text()
    assert OVERLAP_WARNING in report
    assert "ubtype" not in report


def test_custom_weights_change_rule_metrics_and_all_subtypes_are_reported(
    spark, run, tmp_path
):
    rows = [
        {
            "text_id": n,
            "text": ["hello", "urgent"][n % 2],
            "label": n % 2,
            "subtype": f"s{n // 2}",
        }
        for n in range(2400)
    ]
    dataset_path = write_rows(tmp_path / "set.parquet", "test_texts", rows)
    weights_path = f"{tmp_path}/w.yaml"
    write_weights(spark, weights_path, STANDARD_WEIGHTS | {"urgency_high": 51})
    for options, expected_f1 in [({}, 0.0), ({"weights": weights_path}, 1.0)]:
        metrics = run("evaluate", dataset_path, **options)("metrics")
        assert [row["f1"] for row in metrics if row["section"] == "rules"] == [
            expected_f1
        ]
        assert (tmp_path / "out" / "report.md").read_text().count("\n| s") == 1200

    metrics = run("evaluate-weights", dataset_path, weights_path)("metrics")
    [overall] = [row for row in metrics if row["section"] == "rules"]
    assert (overall["profile"], overall["f1"], overall["changed_count"]) == (
        "w.yaml",
        1.0,
        1200,
    )
    report = (tmp_path / "out" / "report.md").read_text()
    assert report.count("| 1.0000 | 1.0000 | 1.0000 |") == len(metrics) == 1201
    assert "urgency_high 51" in report


def test_split_files_round_trip_and_can_be_reused(spark, run, tmp_path):
    texts = [
        "",
        " pad ",
        'say "hi", ok',
        "two\r\nlines\n",
        "cr\r",
        "\\",
        '""',
        "#no",
        "\N{BELL} é",
    ]
    texts *= 2
    rows = [
        {"text_id": n, "text": text, "label": n % 2} for n, text in enumerate(texts)
    ]
    dataset_path = write_rows(tmp_path / "set.parquet", "train_texts", rows)
    [metrics] = run("split-and-train", dataset_path)("metrics")
    train_path, test_path = (
        f"{tmp_path}/out/split-1/{name}" for name in ("train", "test")
    )
    combined_df = read_labelled(spark, train_path).union(
        read_labelled(spark, test_path)
    )
    assert [
        row["text"] for row in collect_rows(combined_df.orderBy("text_id"))
    ] == texts
    assert metrics["support"] == 6
    [swapped_metrics] = run(
        "split-and-train", dataset_path, train=test_path, test=train_path
    )("metrics")
    assert swapped_metrics["support"] == 12


def test_tuned_weights_can_be_loaded(spark, run, awkward_dir, tmp_path):
    read_output = run(
        "tune-weights",
        f"{awkward_dir}/mails.parquet",
        f"{awkward_dir}/verdicts.parquet",
    )
    best_candidate = min(
        read_output("candidates"), key=lambda row: row["candidate_rank"]
    )
    loaded_weights = read_weights(spark, f"{tmp_path}/out/weights.yaml")
    assert loaded_weights == {name: best_candidate[name] for name in STANDARD_WEIGHTS}
    assert loaded_weights == {
        row["factor"]: row["weight"] for row in read_output("profile")
    }


def test_invalid_profiles_are_reported(run, awkward_dir):
    read_output = run(
        "rescore",
        f"{awkward_dir}/mails.parquet",
        f"{awkward_dir}/weight_profiles.parquet",
    )
    missing_factors = {
        row["profile"]: row["missing_factors"]
        for row in read_output("unusable_profiles")
    }
    assert missing_factors == {
        "blank": ["urgency_high"],
        "short": list(FACTOR_NAMES[2:]),
    }


def test_rerun_overwrites_only_selected_day_partitions(spark, run, tmp_path):
    day_seconds = 86400
    on_time_mails = [
        mail(1, PHISHING_TEXT),
        mail(2, seconds=day_seconds),
        mail(3, seconds=2 * day_seconds),
    ]
    late_mails = [mail(4, seconds=day_seconds), mail(5, seconds=2 * day_seconds)]
    write_rows(tmp_path / "mails" / "1.parquet", "mails", on_time_mails)
    run("summarize-days", tmp_path / "mails")
    write_rows(tmp_path / "mails" / "2.parquet", "mails", late_mails)
    run("summarize-days", tmp_path / "mails", days="2025-03-04")
    summary = by_key(read_table(spark, f"{tmp_path}/out/daily_summary"), "mail_day")
    assert [row["mail_count"] for _, row in sorted(summary.items())] == [1, 2, 1]
    assert summary[date(2025, 3, 4)]["high_share_7d"] == pytest.approx(1 / 3)
    assert list(tmp_path.glob("out/daily_summary/*/mail_day=2025-03-03"))


def test_watch_and_query_commands(run, awkward_dir, capsys):
    assert run("watch-bands", f"{awkward_dir}/mails.parquet")("band_windows")
    assert cli.main(["query", "rule_metrics", awkward_dir]) == 0
    assert "with_model" in capsys.readouterr().out
    assert cli.main(["query", "no_such_query", awkward_dir]) == 1
