"""Tests for result tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from lurewatch.operators.frames import run_concurrently
from lurewatch.sources import scratch, tables
from lurewatch.sources.publish import SUPERSEDED, write_table
from lurewatch.sources.tables import Table, read_table
from tests.support import create_df, collect_rows


def pairs(spark, **values):
    return create_df(
        spark, "k string, v int", [{"k": k, "v": v} for k, v in values.items()]
    )


def collect_key_values(df) -> list[tuple]:
    return sorted((row["k"], row["v"]) for row in collect_rows(df))


def test_overwrite_archives_previous_table(spark, tmp_path):
    path = str(tmp_path / "odd [name] {x}")
    write_table(pairs(spark, a=1), path)
    write_table(pairs(spark, b=2), path)
    assert collect_key_values(read_table(spark, path)) == [("b", 2)]
    [archived_path] = (tmp_path / SUPERSEDED).iterdir()
    assert collect_key_values(read_table(spark, str(archived_path))) == [("a", 1)]


def test_rejects_overwrite_of_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="not an earlier result"):
        write_table(pairs(spark, a=1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_write_preserves_previous_table(spark, tmp_path):
    write_table(pairs(spark, a=1), str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        failing_df = spark.range(9).filter(
            assert_true(col("id") < 8, "stopped").isNull()
        )
        write_table(failing_df, str(tmp_path))
    assert collect_key_values(read_table(spark, str(tmp_path))) == [("a", 1)]


def test_upsert_delete_and_replay(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"])
    table.write(pairs(spark, a=1, b=1, c=1), 0)
    table.write(pairs(spark, b=2, d=2), 1, replacing=pairs(spark, b=1, c=1))
    reopened = Table(spark, str(tmp_path))
    assert collect_key_values(reopened.write(pairs(spark, z=9), 1)) == [
        ("b", 2),
        ("d", 2),
    ]
    assert collect_key_values(reopened.read()) == [("a", 1), ("b", 2), ("d", 2)]
    assert collect_key_values(
        reopened.read(before=1, among=pairs(spark, c=0).select("k"))
    ) == [("c", 1)]
    with pytest.raises(ValueError, match="moved past"):
        reopened.write(pairs(spark, z=9), 0)


@pytest.mark.parametrize("key", [["k"], []])
def test_compacts_small_commits(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    table = Table(spark, str(tmp_path), key)
    table.write(pairs(spark, old=0), 0)
    for batch_id in range(1, 7):
        replaced_df = pairs(spark, old=0) if key and batch_id == 4 else None
        table.write(pairs(spark, a=batch_id), batch_id, replaced_df)
    stored_df = read_table(spark, str(tmp_path))
    appended_rows = [*(("a", i) for i in range(1, 7)), ("old", 0)]
    assert collect_key_values(stored_df) == ([("a", 6)] if key else appended_rows)
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 3


def test_scratch_cleanup_removes_only_data_materialized_in_scope(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    outer_scope_df = scratch.materialize(pairs(spark, a=1), "kept")
    with scratch.tidy_scope(spark):
        run_concurrently(
            spark,
            lambda name: scratch.materialize(outer_scope_df, name),
            ["one", "two"],
        )
        assert len(list(tmp_path.glob("lurewatch/*"))) == 3
    assert len(list(tmp_path.glob("lurewatch/*"))) == 1
    assert collect_key_values(outer_scope_df) == [("a", 1)]


def test_scratch_path_uses_session_config(spark, tmp_path):
    def make_mock_session(master: str, shared_dir: str | None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={scratch.SHARED_FOLDER_SETTING: shared_dir}
        )

    path = scratch.scratch_path(make_mock_session("yarn", "hdfs:///shared/"), "x")
    assert path.startswith("hdfs:///shared/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_path(make_mock_session("yarn", None), "x")
