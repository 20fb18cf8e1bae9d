"""Test shuffle-free joins and per-bucket updates on tables bucketed by `mail_id`."""

import pytest

from lurewatch import read_table
from lurewatch.jobs import model
from lurewatch.operators.intent import SEARCH_SETTING
from lurewatch.sources import storage
from lurewatch.sources.buckets import MIN_BUCKETS, read_stored
from lurewatch.sources.catalog import load
from lurewatch.streaming.answers import LateAnswers
from lurewatch.streaming.verdicts import CurrentLabels
from tests.support import (
    PHISHING_TEXT,
    assert_same_rows,
    at,
    by_key,
    make_model_response,
    create_df,
    mail,
    make_reply_json,
    collect_rows,
    run_duckdb_query,
)


@pytest.fixture(scope="module")
def co_located(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("stored") / "co located 100%")
    table_paths = (
        f"{awkward_dir}/{name}.parquet" for name in ("mails", "model_responses")
    )
    model.co_locate(spark, *table_paths, output_dir, buckets=5)
    return output_dir


@pytest.mark.parametrize(
    "job", [model.queue_requests, model.store_graphs, model.audit_signals]
)
def test_bucketed_join_with_responses_does_not_shuffle_mails(
    spark, awkward_dir, co_located, tmp_path, as_if_large, configure, written_plans, job
):
    configure({SEARCH_SETTING: "builtin"})
    bucketed_paths = {name: f"{co_located}/{name}" for name in ("mails", "responses")}
    bucketed_rows = collect_rows(
        job(spark, output=f"{tmp_path}/bucketed", **bucketed_paths)
    )
    plan = written_plans[0]
    assert plan.count("Bucketed: true") == 2
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(mail_id" not in plan
    unbucketed_paths = (
        f"{awkward_dir}/mails.parquet",
        f"{awkward_dir}/model_responses.parquet",
    )
    assert_same_rows(
        job(
            spark,
            unbucketed_paths[0],
            responses=unbucketed_paths[1],
            output=f"{tmp_path}/plain",
        ),
        bucketed_rows,
    )


def test_bucketing_writes_plain_parquet_and_leaves_no_catalog_table(
    spark, awkward_dir, co_located
):
    mails_df = spark.read.parquet(f"{co_located}/mails")
    assert_same_rows(mails_df, collect_rows(load(spark, awkward_dir, "mails")))
    assert len(read_stored(spark.newSession(), f"{co_located}/mails").inputFiles()) == 5
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_batch_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    def list_bucket_files() -> set:
        return set(tmp_path.glob("scores/bucket=*/*.parquet"))

    mails_df = create_df(spark, "mails", [mail(n, PHISHING_TEXT) for n in range(99)])
    job = LateAnswers(spark, str(tmp_path), mails_df)
    snapshot = {path: path.read_bytes() for path in list_bucket_files()}
    assert len(snapshot) == MIN_BUCKETS
    [target_row] = collect_rows(
        spark.read.parquet(f"{tmp_path}/scores").filter("mail_id = 7")
    )
    unaffected_files = {
        path
        for path in snapshot
        if path.parent.name != f"bucket={target_row['bucket']}"
    }
    # Deliberately corrupt the other buckets so that any attempt to read them fails.
    for path in unaffected_files:
        path.write_bytes(b"not Parquet")
    job.update(
        create_df(
            spark, "model_responses", [make_model_response(1, 7, make_reply_json())]
        ),
        1,
    )
    assert list_bucket_files() & set(snapshot) == unaffected_files
    for path in unaffected_files:
        path.write_bytes(snapshot[path])
    scores = by_key(spark.read.parquet(f"{tmp_path}/scores"), "mail_id")
    assert [scores[n]["score"] for n in range(99)] == [100] * 7 + [0] + [100] * 91


def test_interrupted_bucket_swap_loses_no_data(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def create_job() -> LateAnswers:
        return LateAnswers(spark, str(tmp_path), load(spark, awkward_dir, "mails"))

    def failing_move(session, path: str, new_path: str, move=storage.move) -> None:
        if new_path.endswith("bucket=3"):
            raise InterruptedError("stopped")
        move(session, path, new_path)

    job = create_job()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", failing_move)
        job.apply_batches([load(spark, awkward_dir, "model_responses")])
    expected = run_duckdb_query(awkward_dir, "merge_late_answers")
    assert_same_rows(
        read_table(spark, f"{tmp_path}/scores").select(*expected[0]), expected
    )
    assert_same_rows(create_job().result(), expected)


def test_withdrawn_verdict_can_empty_labels_table(spark, tmp_path):
    def make_verdict_batch(verdict_id: int, label: int | None) -> list[dict]:
        return [
            {
                "verdict_id": verdict_id,
                "mail_id": 7,
                "decided_at": at(verdict_id),
                "label": label,
            }
        ]

    job = CurrentLabels(spark, str(tmp_path))
    row_counts = []
    for batch_id, rows in enumerate(
        [
            [],
            make_verdict_batch(2, 1),
            make_verdict_batch(3, None),
            make_verdict_batch(1, 0),
        ]
    ):
        job.update(create_df(spark, "verdicts", rows), batch_id)
        row_counts.append(read_table(spark, f"{tmp_path}/labels").count())
    assert row_counts == [0, 1, 0, 0]
