"""Tests for prompts, retries and the HTTP client. The model is always stubbed."""

import io
import json
import time

import pyarrow.parquet as pq
import pytest

from lurewatch.jobs.model import run_model_calls, queue_requests
from lurewatch.operators.answers import with_validation
from lurewatch.operators.model_calls import call_model
from lurewatch.plans.model import evaluation_requests, model_requests
from lurewatch.schemas import GRAPH_FIELDS, TABLE_SCHEMAS, require_columns
from lurewatch.sources.chat import make_chat_client
from lurewatch.sources.tables import Table
from tests import brute_force
from tests.support import (
    by_key,
    make_model_response,
    create_df,
    mail,
    make_reply_json,
    collect_rows,
    read_table_rows,
    write_rows,
)


def test_builds_requests_for_pending_mails(spark, data_dir):
    calls = {
        row["response_id"]: row for row in read_table_rows(data_dir, "model_responses")
    }.values()
    requests = by_key(model_requests(spark, data_dir), "mail_id")
    for row in read_table_rows(data_dir, "mails"):
        error_codes = [
            call["error_code"] for call in calls if call["mail_id"] == row["mail_id"]
        ]
        request = requests.get(row["mail_id"])
        assert (request is None) == (None in error_codes or len(error_codes) >= 3)
        if request:
            headers = {
                "Reply-To": "reply_to",
                "Return-Path": "return_path",
                "Subject": "subject",
                "Date": "date_header",
            }
            lines = [
                f"From: {row['sender']}",
                *(
                    f"{name}: {row[column] or 'N/A'}"
                    for name, column in headers.items()
                ),
                *("", "Body:", row["body_text"], ""),
                f"Links found: {brute_force.URL_PATTERN.findall(row['body_text'])}",
            ]
            assert request["next_attempt"] == len(error_codes) + 1
            assert request["mail_block"] == "\n".join(lines)
            for part in (request["mail_block"], "JSON only", *GRAPH_FIELDS):
                assert part in request["prompt"]


def test_builds_requests_for_labelled_texts(spark, tmp_path):
    texts = [
        {"text_id": n, "text": "see http://a.example", "label": 1} for n in range(4)
    ]
    texts += [
        {"text_id": 4, "text": "", "label": 0},
        {"text_id": 5, "text": "a", "label": 2},
    ]
    failures = [(1, 1), (1, 1), (2, 1), (3, 2), (4, 2), (5, 2)]
    responses = [
        make_model_response(*ids, None, error_code="timeout") for ids in failures
    ] + [make_model_response(6, 3, "invalid")]
    write_rows(tmp_path / "test_texts.parquet", "test_texts", texts)
    write_rows(tmp_path / "model_responses.parquet", "model_responses", responses)
    requests = by_key(evaluation_requests(spark, str(tmp_path)), "text_id")
    assert {text_id: row["next_attempt"] for text_id, row in requests.items()} == {
        0: 1,
        1: 3,
        4: 1,
    }
    assert requests[0]["prompt"] == requests[1]["prompt"]
    assert requests[0]["mail_block"] == (
        "From: unknown@example.com\nReply-To: N/A\nReturn-Path: N/A\nSubject: N/A\nDate: N/A\n\n"
        "Body:\nsee http://a.example\n\nLinks found: []"
    )


def test_requeueing_leaves_no_duplicates_for_parquet_readers(spark, tmp_path):
    mails_path = write_rows(
        tmp_path / "mails.parquet", "mails", [mail(1), mail(2), mail(2)]
    )
    for _ in range(2):
        queue_requests(spark, mails_path, f"{tmp_path}/out")
    assert sorted(pq.read_table(f"{tmp_path}/out/requests")["mail_id"].to_pylist()) == [
        1,
        2,
    ]
    assert spark.read.parquet(f"{tmp_path}/out/requests").count() == 2


def test_retries_failed_calls_with_backoff(spark):
    remaining_failures = {"fine": 0, "flaky": 1, "down": 9, "last try": 9}

    def fake_model(prompt: str) -> str:
        remaining_failures[prompt] -= 1
        if remaining_failures[prompt] >= 0:
            raise TimeoutError
        return prompt.upper()

    rows = [
        {
            "mail_id": n,
            "prompt": prompt,
            "next_attempt": 3 if prompt == "last try" else 1,
        }
        for n, prompt in enumerate(remaining_failures)
    ]
    requests_df = create_df(
        spark, "mail_id bigint, next_attempt int, prompt string", rows
    )
    responses_df = call_model(requests_df, fake_model, "made-up", backoff_seconds=0.1)
    require_columns(responses_df, TABLE_SCHEMAS["model_responses"], "The log")
    calls = collect_rows(responses_df)
    outcomes = [
        (c["mail_id"], c["attempt"], c["error_code"] or c["response"]) for c in calls
    ]
    assert sorted(outcomes) == [
        (0, 1, "FINE"),
        (1, 1, "TimeoutError"),
        (1, 2, "FLAKY"),
        *((2, attempt, "TimeoutError") for attempt in (1, 2, 3)),
        (3, 3, "TimeoutError"),
    ]
    first, second, third = sorted(
        c["responded_at"].timestamp() for c in calls if c["mail_id"] == 2
    )
    assert second - first >= 0.1
    assert third - second >= 0.2


def test_rerun_calls_model_only_for_new_mails(spark, tmp_path):
    def fake_model(prompt: str) -> str:
        return str(time.time())

    mails_dir = tmp_path / "mails"
    output_dir = str(tmp_path / "out")
    write_rows(mails_dir / "1.parquet", "mails", [mail(1), mail(1)])
    before = by_key(
        run_model_calls(spark, str(mails_dir), output_dir, fake_model, "clock"),
        "mail_id",
    )
    write_rows(mails_dir / "2.parquet", "mails", [mail(2)])
    after = by_key(
        run_model_calls(spark, str(mails_dir), output_dir, fake_model, "clock"),
        "mail_id",
    )
    assert set(after) == {1, 2}
    assert after[1] == before[1]


def test_interrupted_run_preserves_completed_calls(spark, tmp_path, monkeypatch):
    mails_path = write_rows(
        tmp_path / "mails.parquet", "mails", [mail(n) for n in range(40)]
    )
    output_dir = f"{tmp_path}/out"
    responses_path = f"{tmp_path}/out/responses"

    def interrupt_after_first_write(*args):
        if Table(spark, responses_path).exists():
            raise InterruptedError
        return call_model(*args)

    monkeypatch.setattr("lurewatch.jobs.model.REQUESTS_PER_TASK", 6)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "lurewatch.operators.model_calls.call_model", interrupt_after_first_write
        )
        run_model_calls(spark, mails_path, output_dir, str.lower, "first")
    calls = by_key(
        run_model_calls(spark, mails_path, output_dir, str.lower, "second"), "mail_id"
    )
    assert set(calls) == set(range(40))
    assert {row["model_name"] for row in calls.values()} == {"first", "second"}


def test_fast_model_is_called_in_few_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "lurewatch.sources.scratch._shared_folder", lambda _: f"{tmp_path}/a 100%"
    )
    monkeypatch.setattr("lurewatch.jobs.model.REQUESTS_PER_TASK", 2)
    mails_path = write_rows(
        tmp_path / "mails.parquet", "mails", [mail(n) for n in range(120)]
    )
    for _ in range(2):
        calls = by_key(
            run_model_calls(spark, mails_path, f"{tmp_path}/out", str.lower, "fast"),
            "mail_id",
        )
        assert set(calls) == set(range(120))
    assert Table(spark, f"{tmp_path}/out/responses").next_batch <= 8
    prompt = queue_requests(spark, mails_path, f"{tmp_path}/queue").first().prompt
    assert {row["response"] for row in calls.values()} == {prompt.lower()}


def test_validation_uses_last_value_of_duplicate_json_key(spark):
    duplicate_key_json = '{"a": [{"b": 1, "b": 2}], "a": 2}'
    valid_json = make_reply_json(requested_action='"1234"')
    cases = {
        f'{{"claimed_identity": {duplicate_key_json}, {valid_json[1:]}': "valid",
        f'{valid_json[:-1]}, "claimed_identity": {duplicate_key_json}}}': "wrong_type",
        f'{{"extra": {"9" * 1200}.{"0" * 1200}, {valid_json[1:]}': "valid",
        f'{{"extra": 0{"9" * 1200}, {valid_json[1:]}': "not_json",
        make_reply_json(urgency_signals='["sly"]'): "wrong_type",
    }
    responses_df = create_df(
        spark,
        "model_responses",
        [make_model_response(n, n, text) for n, text in enumerate(cases)],
    )
    validated_rows = collect_rows(with_validation(responses_df))
    assert {row["response"]: row["status"] for row in validated_rows} == cases
    assert validated_rows[0]["graph"] == json.loads(valid_json)


def test_chat_client(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b'{"choices": [{"message": {"content": "pong"}}]}')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    # The URL and API key are dummy values.
    assert (
        make_chat_client("https://models.example/v1/", "tiny", "not-a-key")("ping")
        == "pong"
    )
    [request] = sent_requests
    assert request.full_url == "https://models.example/v1/chat/completions"
    assert request.get_header("Authorization") == "Bearer not-a-key"
    assert json.loads(request.data)["messages"] == [{"role": "user", "content": "ping"}]
