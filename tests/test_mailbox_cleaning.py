"""Compare mbox cleaning with a line-by-line reference implementation. All mail is synthetic."""

import hashlib
import re

import pytest

from lurewatch.jobs.clean import clean_mbox
from lurewatch.sources.tables import read_table
from tests import awkward, brute_force
from tests.support import (
    PHISHING_TEXT,
    assert_same_rows,
    by_key,
    collect_rows,
    read_table_rows,
    write_corrupt_file,
)

BENIGN_MESSAGE = b"From a\nSubject: lunch\n\nat noon \xff\n\n"
SPLIT_PHISHING_MESSAGE = (
    f"From b\nSubject: hi\n\nDear all,\nFrom now on:\n\n{PHISHING_TEXT}\n\n".encode()
)


def reference_clean_mailbox(content: bytes) -> tuple[int, int, bytes, bytes]:
    """Return the total and removed message counts, then the clean and quarantine archives."""
    segments, preamble, messages = [], b"", []
    for line in re.findall(rb"[^\n]*\n|[^\n]+", content):
        if not segments or line.decode(errors="ignore").startswith("From "):
            segments.append(b"")
        segments[-1] += line
    texts = brute_force.split_mbox(content)
    if len(segments) > len(texts):
        preamble = segments.pop(0)
    for segment, text in zip(segments, texts, strict=True):
        record = brute_force.parse_message(text.encode())
        factors = brute_force.evaluate_heuristic_factors(
            *map(record.get, ("subject", "body_text", "links"))
        )
        if record["has_headers"] or not messages:
            messages.append([b"", False])
        messages[-1][0] += segment
        messages[-1][1] |= brute_force.score_factors(factors)["score"] >= 70
    removed = [message for message, is_high_risk in messages if is_high_risk]
    clean = preamble + b"".join(
        message for message, is_high_risk in messages if not is_high_risk
    )
    return len(messages), len(removed), clean, b"".join(removed)


def assert_cleaned(output_dir, summary: dict, content: bytes) -> None:
    *counts, clean, quarantined = reference_clean_mailbox(content)
    for kind, expected in {"clean": clean, "quarantine": quarantined}.items():
        assert (
            output_dir / "archives" / kind / f"{summary['mbox_id']}.mbox"
        ).read_bytes() == expected
    digests = (hashlib.md5(archive).hexdigest() for archive in (clean, quarantined))
    assert list(summary.values())[2:] == [
        *counts,
        len(clean),
        len(quarantined),
        *digests,
    ]


def test_cleans_archives_from_table(spark, data_dir, tmp_path):
    source_path = f"{data_dir}/mbox_files.parquet"
    summaries = by_key(clean_mbox(spark, source_path, str(tmp_path)), "mbox_id")
    archives = {
        row["mbox_id"]: row["content"]
        for row in read_table_rows(data_dir, "mbox_files")
    }
    unreadable = by_key(read_table(spark, f"{tmp_path}/quarantine"), "mbox_id")
    assert {key for key in archives if archives[key] is None} == set(unreadable)
    assert set(summaries) == set(archives) - set(unreadable)
    for mbox_id, summary in summaries.items():
        assert_cleaned(tmp_path, summary, archives[mbox_id])


@pytest.mark.parametrize("block_bytes", [7, 2**24])
def test_cleans_files_regardless_of_block_size(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr("lurewatch.sources.files.MBOX_BLOCK_BYTES", block_bytes)
    (tmp_path / "in").mkdir()
    edge_case_archive = (
        "\N{BYTE ORDER MARK}".encode()
        + BENIGN_MESSAGE
        + SPLIT_PHISHING_MESSAGE
        + b"From "
    )
    for index, content in enumerate(
        [*awkward.MBOX_ARCHIVES[:-1], edge_case_archive, b"\n" * 30 + BENIGN_MESSAGE]
    ):
        (tmp_path / "in" / f"{index}.mbox").write_bytes(content)
    contents = {
        path.as_uri(): path.read_bytes() for path in (tmp_path / "in").iterdir()
    }
    summaries = by_key(clean_mbox(spark, f"{tmp_path}/in", f"{tmp_path}/out"), "path")
    assert set(summaries) == set(contents)
    for path, content in contents.items():
        assert_cleaned(tmp_path / "out", summaries[path], content)


def test_cleaning_is_idempotent_and_reports_removed_messages_and_unreadable_files(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    content = (
        b"\n"
        + BENIGN_MESSAGE
        + SPLIT_PHISHING_MESSAGE
        + BENIGN_MESSAGE
        + SPLIT_PHISHING_MESSAGE
    )
    output_dir = tmp_path / "out"
    (tmp_path / "in" / "box.mbox").write_bytes(content)
    corrupt_path = write_corrupt_file(tmp_path / "in" / "broken.mbox")
    for _ in range(2):
        clean_mbox(spark, f"{tmp_path}/in", str(output_dir))
    output_archives = [
        path.read_bytes() for path in sorted(output_dir.glob("archives/*/*"))
    ]
    assert output_archives == [b"\n" + BENIGN_MESSAGE * 2, SPLIT_PHISHING_MESSAGE * 2]
    assert (tmp_path / "in" / "box.mbox").read_bytes() == content
    byte_offsets = {
        1: 1 + len(BENIGN_MESSAGE),
        3: len(content) - len(SPLIT_PHISHING_MESSAGE),
    }
    expected = [
        {
            "message_no": message_no,
            "first_byte": offset,
            "n_bytes": len(SPLIT_PHISHING_MESSAGE),
            "score": 100,
        }
        for message_no, offset in byte_offsets.items()
    ]
    assert_same_rows(
        read_table(spark, f"{output_dir}/removed").drop("mbox_id", "path"), expected
    )
    [quarantined] = collect_rows(read_table(spark, f"{output_dir}/quarantine"))
    assert (quarantined["path"], quarantined["reason"]) == (
        corrupt_path.as_uri(),
        "unreadable",
    )
    with pytest.raises(ValueError, match="would be replaced"):
        clean_mbox(spark, f"{output_dir}/archives/clean", str(output_dir))
