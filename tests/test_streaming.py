"""Tests that incremental jobs match batch results despite out-of-order data and interruptions."""

import os
import random
import time
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from lurewatch.jobs.outputs import write_tables
from lurewatch.jobs.watch import (
    watch_bands,
    watch_closed_hours,
    watch_folder,
    watch_labels,
)
from lurewatch.lexicon import FACTOR_NAMES
from lurewatch.plans.labelled import load_and_fit_baseline
from lurewatch.sources.catalog import load, read_stream
from lurewatch.sources.tables import Table, read_table
from lurewatch.sources.weights import write_weights
from lurewatch.streaming.answers import AnswerJoin, LateAnswers
from lurewatch.streaming.scans import BaselineScores, CurrentFileScans, DropFolderScans
from lurewatch.streaming.senders import HighRiskAlerts, SenderBursts
from lurewatch.streaming.verdicts import CurrentLabels, LiveMetrics
from lurewatch.streaming.windows import BandWindows, SentWindows
from tests import awkward
from tests.support import (
    PHISHING_TEXT,
    assert_same_rows,
    at,
    by_key,
    create_df,
    mail,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    write_rows,
    write_corrupt_file,
)

TIME_COLUMNS = {
    "mails": "received_at",
    "model_responses": "responded_at",
    "verdicts": "decided_at",
}


def make_micro_batches(data_dir: str, table: str) -> list[list[dict]]:
    """Split a table into three batches by event time, assigning about a third of rows at random.

    The last batch also contains duplicates of rows from the first.
    """
    rng = random.Random(table)
    rows = sorted(
        read_table_rows(data_dir, table), key=lambda row: row[TIME_COLUMNS[table]]
    )
    batches = [[], [], []]
    for i, row in enumerate(rows):
        batches[rng.randrange(3) if rng.random() < 0.35 else 3 * i // len(rows)].append(
            row
        )
    return [batches[0], batches[1], batches[2] + batches[0][:40]]


def backdate(path, days: int) -> None:
    os.utime(path, (time.time() - days * 86400,) * 2)


@contextmanager
def stopped_before_its_last_write(job):
    def interrupt_write(*args, **kwargs):
        raise InterruptedError("stopped")

    job.table.write = interrupt_write
    with pytest.raises((InterruptedError, StreamingQueryException), match="stopped"):
        yield job


@pytest.mark.parametrize(
    ("query", "job_class", "table", "fixed"),
    [
        ("stream_band_windows", BandWindows, "mails", []),
        ("stream_sent_windows", SentWindows, "mails", []),
        ("stream_high_risk_alerts", HighRiskAlerts, "mails", []),
        ("stream_sender_bursts", SenderBursts, "mails", []),
        ("merge_verdicts", CurrentLabels, "verdicts", []),
        ("stream_live_metrics", LiveMetrics, "verdicts", ["mails"]),
        ("merge_late_answers", LateAnswers, "model_responses", ["mails"]),
    ],
)
def test_handles_late_rows_duplicates_and_restart(
    spark, awkward_dir, tmp_path, query, job_class, table, fixed
):
    def create_job():
        return job_class(
            spark, f"{tmp_path}/out", *(load(spark, awkward_dir, t) for t in fixed)
        )

    def read_input_stream():
        return read_stream(spark, str(tmp_path / "in"), table, files_per_batch=1)

    first_batch, *later_batches = make_micro_batches(awkward_dir, table)
    write_rows(tmp_path / "in" / "0.parquet", table, first_batch)
    committed_rows = collect_rows(create_job().catch_up(read_input_stream()))
    for batch_id, rows in enumerate(later_batches, start=1):
        write_rows(tmp_path / "in" / f"{batch_id}.parquet", table, rows)
    with stopped_before_its_last_write(create_job()) as job:
        job.catch_up(read_input_stream())
    assert_same_rows(create_job().result(), committed_rows)
    assert_same_rows(
        create_job().catch_up(read_input_stream()), run_duckdb_query(awkward_dir, query)
    )


def test_answer_join_handles_either_arrival_order(spark, awkward_dir, tmp_path):
    mail_batches = make_micro_batches(awkward_dir, "mails")
    response_batches = make_micro_batches(awkward_dir, "model_responses")
    batches = [
        AnswerJoin.interleave(
            create_df(spark, "mails", mails),
            create_df(spark, "model_responses", responses),
        )
        for mails, responses in zip(
            [*mail_batches, []], [[], *reversed(response_batches)], strict=True
        )
    ]
    AnswerJoin(spark, str(tmp_path)).apply_batches(batches[:2])
    with stopped_before_its_last_write(AnswerJoin(spark, str(tmp_path))) as job:
        job.apply_batches(batches)
    result = AnswerJoin(spark, str(tmp_path)).apply_batches(batches)
    assert_same_rows(result, run_duckdb_query(awkward_dir, "stream_answer_join"))


def test_late_mail_recomputes_subsequent_alerts(spark, tmp_path):
    on_time = [
        mail(i, PHISHING_TEXT, seconds)
        for i, seconds in enumerate([1000, 4000, 4600, 7700], 1)
    ]
    batches = [
        create_df(spark, "mails", rows)
        for rows in (on_time, [], [mail(9, PHISHING_TEXT, 400)])
    ]
    alerts = by_key(
        HighRiskAlerts(spark, str(tmp_path)).apply_batches(batches), "mail_id"
    )
    assert {mail_id: row["suppressed"] for mail_id, row in alerts.items()} == {
        9: 1,
        2: 1,
        4: 0,
    }


def test_late_mail_merges_two_bursts(spark, tmp_path):
    on_time = [
        mail(1, seconds=0),
        mail(2, seconds=1200),
        mail(3, seconds=1201, mailbox_id=2),
    ]
    batches = [
        create_df(spark, "mails", rows)
        for rows in (on_time, [], [mail(4, PHISHING_TEXT, 600)])
    ]
    [burst] = collect_rows(SenderBursts(spark, str(tmp_path)).apply_batches(batches))
    assert list(burst.values())[1:] == [at(0), at(1201), 4, 2, 1, 100]


def test_quarantines_late_future_dated_and_undated_mails(spark, tmp_path):
    date_headers = [
        "3 Mar 2025 00:00 GMT",
        "2 Mar 2025 23:59:59 GMT",
        "1 Jan 2999 00:00 GMT",
        None,
    ]
    mails = [
        mail(i, seconds=3600, date_header=header)
        for i, header in enumerate(date_headers)
    ]
    windows = SentWindows(spark, str(tmp_path)).apply_batches(
        [create_df(spark, "mails", mails)]
    )
    counts = {
        w["window_start"]: (w["minimal_count"], w["late_count"])
        for w in collect_rows(windows)
    }
    assert counts == {at(0): (1, 0), at(-3600): (0, 1)}
    quarantined = collect_rows(
        read_table(spark, f"{tmp_path}/set_aside").orderBy("mail_id")
    )
    assert [row["reason"] for row in quarantined] == ["late", "future_dated", "undated"]


def test_stale_unreadable_and_replayed_versions_do_not_overwrite_scan(spark, tmp_path):
    def create_version_df(mail_id: int, seconds: int, content: bytes | None):
        row = {
            "mail_id": mail_id,
            "path": "a.eml",
            "modified_at": at(seconds),
            "content": content,
        }
        return create_df(spark, "eml_files", [row])

    latest_df = create_version_df(2, 20, awkward.MESSAGES["plain"])
    batches = [
        latest_df,
        create_version_df(1, 10, b"\nold").union(create_version_df(3, 30, None)),
        latest_df,
    ]
    CurrentFileScans(spark, str(tmp_path)).apply_batches(batches[:1])
    with stopped_before_its_last_write(CurrentFileScans(spark, str(tmp_path))) as job:
        job.apply_batches(batches)
    [row] = collect_rows(CurrentFileScans(spark, str(tmp_path)).apply_batches(batches))
    assert (row["mail_id"], row["versions"], row["score"]) == (2, 2, 100)
    quarantined = collect_rows(read_table(spark, f"{tmp_path}/quarantine"))
    assert quarantined == [{"mail_id": 3, "path": "a.eml", "reason": "unreadable"}]


def test_drop_folder_files_are_scanned_once_across_restarts(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    (drop_dir / "deep").mkdir(parents=True)
    corrupt_file = write_corrupt_file(drop_dir / "0.eml")
    input_files = {
        "1.eml": awkward.MESSAGES["plain"],
        "deep/2.EML": b"\nasap",
        "3.eml": b"",
    }
    for name, content in input_files.items():
        (drop_dir / name).write_bytes(content)
        job = DropFolderScans(spark, str(tmp_path / "out"), str(drop_dir))
        result = job.poll()
    quarantined = collect_rows(read_table(spark, f"{tmp_path}/out/quarantine"))
    assert [row["path"] for row in quarantined] == [corrupt_file.as_uri()]
    scores = {path: row["score"] for path, row in by_key(result, "path").items()}
    paths = [(drop_dir / name).as_uri() for name in input_files]
    assert scores == dict(zip(paths, [100, 30, 0], strict=True))


def test_scans_backdated_and_modified_files_across_restart(
    spark, tmp_path, monkeypatch
):
    def write_then_interrupt(*args, **tables):
        write_tables(*args, **tables)
        raise InterruptedError("stopped")

    drop_dir = tmp_path / "drop"
    output_dir = str(tmp_path / "out")
    drop_dir.mkdir()
    (drop_dir / "a.eml").write_bytes(b"\nharmless")
    backdate(drop_dir / "a.eml", days=1)
    watch_folder(spark, str(drop_dir), output_dir)
    (drop_dir / "a.eml").write_bytes(awkward.MESSAGES["plain"])
    (drop_dir / "old.eml").write_bytes(b"\nasap")
    backdate(drop_dir / "old.eml", days=30)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr("lurewatch.streaming.scans.write_tables", write_then_interrupt)
        watch_folder(spark, str(drop_dir), output_dir)
    (drop_dir / "meanwhile.eml").write_bytes(b"\nbank")
    query = watch_folder(spark, str(drop_dir), output_dir, every="1 hour")
    while not query.awaitTermination(0.2) and not query.lastProgress:
        pass
    query.stop()
    results = collect_rows(read_table(spark, f"{output_dir}/results"))
    scores = sorted((row["path"].rpartition("/")[2], row["score"]) for row in results)
    assert scores == [
        ("a.eml", 0),
        ("a.eml", 100),
        ("meanwhile.eml", 20),
        ("old.eml", 30),
    ]


def test_resumed_stream_reads_backdated_file_and_rejects_changed_weights(
    spark, tmp_path
):
    input_dir, output_dir, weights_path = (
        f"{tmp_path}/{name}" for name in ("in", "out", "w.yaml")
    )
    write_weights(spark, weights_path, dict.fromkeys(FACTOR_NAMES, 9))
    for days in (0, 30):
        backdate(
            write_rows(
                tmp_path / "in" / f"{days}.parquet",
                "mails",
                [mail(days, PHISHING_TEXT)],
            ),
            days,
        )
        watch_bands(
            spark, input_dir, output_dir, weights=weights_path
        ).awaitTermination()
    [window] = collect_rows(read_table(spark, f"{output_dir}/band_windows"))
    assert (window["band"], window["mail_count"], window["score_sum"]) == (
        "MEDIUM",
        2,
        90,
    )
    with pytest.raises(ValueError, match="other weights"):
        watch_bands(spark, input_dir, output_dir)


def test_stream_resumes_from_backfill_with_saved_model(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    backfill_df = create_df(
        spark, "mails", [mail(1, PHISHING_TEXT), mail(2, seconds=9)]
    )
    model = load_and_fit_baseline(spark, awkward_dir)
    BaselineScores(spark, output_dir, model).backfill(backfill_df, "received_at")
    write_rows(
        tmp_path / "in" / "0.parquet",
        "mails",
        [mail(1, PHISHING_TEXT), mail(3, PHISHING_TEXT)],
    )
    job = BaselineScores(spark, output_dir)
    scores = by_key(
        job.catch_up(read_stream(spark, str(tmp_path / "in"), "mails")), "mail_id"
    )
    assert (
        scores[3]["probability"] == scores[1]["probability"] != scores[2]["probability"]
    )
    with pytest.raises(ValueError, match="follows a stream"):
        job.apply_batches([backfill_df])


def test_rejects_restarts_that_would_lose_data(spark, awkward_dir, tmp_path):
    verdicts = load(spark, awkward_dir, "verdicts")
    with stopped_before_its_last_write(CurrentLabels(spark, str(tmp_path))) as job:
        job.backfill(verdicts, "decided_at")
    with pytest.raises(ValueError, match="has changed"):
        CurrentLabels(spark, str(tmp_path)).backfill(
            verdicts.union(verdicts), "decided_at"
        )
    with pytest.raises(ValueError, match="half-applied"):
        watch_labels(spark, f"{awkward_dir}/verdicts.parquet", str(tmp_path))


def test_streams_from_table_written_by_another_job(spark, awkward_dir, tmp_path):
    Table(spark, f"{tmp_path}/log").write(load(spark, awkward_dir, "verdicts"), 0)
    watch_labels(spark, f"{tmp_path}/log", f"{tmp_path}/out").awaitTermination()
    labels = by_key(read_table(spark, f"{tmp_path}/out/labels"), "mail_id")
    assert set(labels) == {
        row["mail_id"] for row in run_duckdb_query(awkward_dir, "merge_verdicts")
    }


def test_windows_drop_late_mail_only_beyond_watermark(spark, tmp_path):
    on_time = [mail(1), mail(1), mail(2, seconds=7200)]
    late, too_late = [mail(1), mail(3)], [mail(5)]
    for batch_id, rows in enumerate(
        [on_time, [*late, mail(4, seconds=90000)], too_late]
    ):
        write_rows(tmp_path / "in" / f"{batch_id}.parquet", "mails", rows)
        watch_closed_hours(
            spark, f"{tmp_path}/in", "3 hours", f"{tmp_path}/out"
        ).awaitTermination()
    closed_windows = by_key(
        read_table(spark, f"{tmp_path}/out/closed_hours"), "window_start"
    )
    assert {start: row["mail_count"] for start, row in closed_windows.items()} == {
        at(0): 2,
        at(7200): 1,
    }
