"""Test labelled CSV parsing against Python's `csv` module."""

import csv
import random
from collections import Counter

import pytest

from lurewatch.jobs.ingest import ingest_csv
from lurewatch.jobs.inputs import read_csv, read_labelled
from lurewatch.operators.datasets import parse_csv_files
from lurewatch.plans import raw
from lurewatch.sources.scratch import materialize
from lurewatch.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    find_plan_nodes,
    collect_rows,
    read_table_rows,
    write_rows,
    write_corrupt_file,
)

CSV_FRAGMENTS = ['"', '""', ",", "\n", "\r\n", "a", " ", "1", "0", "\\"]


def expected_records(files: list[dict]) -> list[dict]:
    return [
        {"dataset_id": file["dataset_id"], **record}
        for file in files
        for record in brute_force.parse_csv_records(file["content"]) or []
    ]


def test_load_labelled_csv_matches_reference_parser(spark, data_dir):
    expected = expected_records(read_table_rows(data_dir, "dataset_files"))
    assert_same_rows(raw.load_labelled_csv(spark, data_dir), expected)


def test_parses_random_quoting_and_large_field(spark):
    rng = random.Random(1)
    bodies = ["".join(rng.choices(CSV_FRAGMENTS, k=30)) for _ in range(300)]
    bodies.append('"' + 'a""\n,' * 200_000 + '",1')
    files = [
        {"dataset_id": n, "content": f"text,label\n{body}"}
        for n, body in enumerate(bodies)
    ]
    parsed_df = parse_csv_files(create_df(spark, "dataset_files", files))
    assert_same_rows(parsed_df.drop("text_id"), expected_records(files))


def test_folder_is_split_into_records_and_quarantine(spark, tmp_path):
    input_dir = tmp_path / "handed in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("text,label\nfine,1\nodd,maybe\n")
    (input_dir / "b.CSV").write_text("words,label\nx,1\n")
    (input_dir / "c.csv").write_text("")
    write_corrupt_file(input_dir / "d.csv")
    (input_dir / "notes.txt").write_text("text,label\nignored,1\n")
    ingest_csv(spark, str(input_dir), str(tmp_path / "out"))
    [record] = collect_rows(read_labelled(spark, f"{tmp_path}/out/records"))
    assert record == {"text_id": 0, "text": "fine", "label": 1, "subtype": None}
    reasons = [
        row["reason"]
        for row in collect_rows(read_table(spark, f"{tmp_path}/out/quarantine"))
    ]
    assert sorted(reasons) == ["bad_label", "empty", "no_text_column", "unreadable"]


def test_csv_dataset_preserves_row_order_and_text(spark, tmp_path):
    texts = ['a "quoted", text', "two\r\nlines\n", " padded ", "back\\slash"]
    with open(tmp_path / "set.csv", "w", newline="") as file:
        csv.writer(file).writerows([("label", "text"), *((1, text) for text in texts)])
    rows = collect_rows(
        read_labelled(spark, str(tmp_path / "set.csv")).orderBy("text_id")
    )
    assert [row["text"] for row in rows] == texts
    assert {(row["label"], row["subtype"]) for row in rows} == {(1, None)}


@pytest.mark.parametrize("block_bytes", [150, 2**27])
def test_rows_and_ids_are_independent_of_block_size(
    spark, tmp_path, configure, block_bytes
):
    rng = random.Random(2)
    expected = []
    headers = ["\N{BYTE ORDER MARK}" + "\n" * 400 + "text,label\r\n", 'label,"text"\n']
    for file_index, header in enumerate(headers):
        long_field = '"' + "spans\r\n\nblocks" * 50 + '"'
        body = "".join(rng.choices(CSV_FRAGMENTS, k=4000))
        content = f'{header}{long_field},{long_field}\n{body}\na",\nend'
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())
        records = brute_force.parse_csv_records(content)
        expected += [
            ((file_index << 32) + record["row_no"], record["text"])
            for record in records
        ]
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    rows = collect_rows(read_labelled(spark, str(tmp_path)).orderBy("text_id"))
    assert [(row["text_id"], row["text"] or None) for row in rows] == expected


def test_only_block_boundaries_are_shuffled(
    spark, tmp_path, as_if_large, configure, monkeypatch
):
    (tmp_path / "set.csv").write_text(
        "text,label\n" + '"two\nlines",1\nplain,0\n' * 10_000
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 50_005,
            "spark.sql.adaptive.enabled": False,
        }
    )
    intermediate_dfs = []

    def materialize_spy(df, purpose: str):
        intermediate_dfs.append(df)
        return materialize(df, purpose)

    monkeypatch.setattr("lurewatch.operators.csv_lines.materialize", materialize_spy)
    _, records_df = read_csv(spark, str(tmp_path / "set.csv"))
    assert Counter(row.text for row in records_df.collect()) == {
        "two\nlines": 10_000,
        "plain": 10_000,
    }
    assert all(df.collect() for df in intermediate_dfs)
    exchanges = [
        node
        for df in [*intermediate_dfs, records_df]
        for node in find_plan_nodes(df, "Exchange")
    ]
    assert (
        0
        < max(
            node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
        )
        <= 5
    )


def test_table_dataset_requires_only_text_and_label(spark, tmp_path):
    rows = [{"text": "b", "label": 1}, {"text": "a", "label": 0}]
    path = write_rows(tmp_path / "set.parquet", "text string, label bigint", rows)
    records = collect_rows(read_labelled(spark, path).orderBy("text_id"))
    assert [row["text"] for row in records] == ["b", "a"]


def test_fractional_labels_become_null(spark, tmp_path):
    rows = [
        {"text_id": n, "label": label}
        for n, label in enumerate([1.0, 0.9, float("nan")])
    ]
    path = write_rows(
        tmp_path / "set.parquet", "text_id bigint, text string, label double", rows
    )
    assert [row["label"] for row in collect_rows(read_labelled(spark, path))] == [
        1,
        None,
        None,
    ]


def test_invalid_datasets_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Dataset not found"):
        read_labelled(spark, str(tmp_path / "absent.csv"))
    (tmp_path / "set.csv").write_text("text,class\na,1\n")
    with pytest.raises(ValueError, match="no_label_column"):
        read_labelled(spark, str(tmp_path / "set.csv"))
    with pytest.raises(ValueError, match="lacks column text"):
        read_labelled(spark, write_rows(tmp_path / "set.parquet", "label int", []))
