"""Raw messages and mailbox archives, compared with the standard library's parser."""

import hashlib
from itertools import product

import pytest

from lurewatch.functions.links import SENTENCE_PUNCTUATION
from lurewatch.jobs.inputs import read_mailboxes
from lurewatch.lexicon import FACTOR_NAMES, STANDARD_WEIGHTS
from lurewatch.operators import mailboxes, messages
from lurewatch.plans import live, raw
from lurewatch.schemas import GRAPH_FIELDS
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)


def expected_message_fields(content: bytes, **identity) -> dict:
    """Return the expected value of every field the queries produce for one message."""
    record = brute_force.parse_message(content)
    factors = brute_force.evaluate_heuristic_factors(
        record["subject"], record["body_text"], record["links"]
    )
    counts = {
        "link_count": len(record["links"]),
        "attachment_count": len(record["attachments"]),
    }
    return dict(
        identity | record | counts | brute_force.score_factors(factors),
        size_bytes=len(content),
    )


def as_shown(row: dict) -> dict:
    defaults = {"subject": "(no subject)", "date_header": "(unknown)"}
    return row | {name: row[name] or default for name, default in defaults.items()}


def assert_projection(result_df, expected: list[dict]) -> None:
    assert expected
    assert_same_rows(
        result_df, [{name: row[name] for name in result_df.columns} for row in expected]
    )


@pytest.fixture
def files(data_dir):
    rows = read_table_rows(data_dir, "eml_files")
    return [
        expected_message_fields(**row) for row in rows if row["content"] is not None
    ]


@pytest.fixture
def archived(data_dir):
    return [
        expected_message_fields(
            text.encode(),
            mbox_id=row["mbox_id"],
            path=row["path"],
            msg_index=n,
            piece=text,
        )
        for row in read_table_rows(data_dir, "mbox_files")
        for n, text in enumerate(brute_force.split_mbox(row["content"]))
    ]


@pytest.mark.parametrize(
    "query", [raw.eml_headers, raw.eml_body_text, live.stream_scan_eml]
)
def test_one_row_per_readable_file(spark, data_dir, files, query):
    assert_projection(query(spark, data_dir), files)


def test_extracts_attachments(spark, data_dir, files):
    expected = [
        {"mail_id": row["mail_id"], "attachment_no": number, **attachment}
        for row in files
        for number, attachment in enumerate(row["attachments"], start=1)
    ]
    assert_projection(raw.eml_attachments(spark, data_dir), expected)


def test_ingests_eml_files(spark, data_dir, files):
    expected = [row | {"links": " ".join(row["links"])} for row in files]
    assert_projection(raw.ingest_eml_files(spark, data_dir), expected)


def test_reports_eml_defects(spark, data_dir, files):
    def classify_defect(row: dict) -> str | None:
        boundary_defects = {
            "StartBoundaryNotFoundDefect",
            "NoBoundaryInMultipartDefect",
        }
        checks = {
            "empty": row["size_bytes"] == 0,
            "no_headers": not row["has_headers"],
            "boundary_missing": row["defects"] & boundary_defects,
            "truncated": "CloseBoundaryNotFoundDefect" in row["defects"],
            "no_sender": not row["sender"],
        }
        return next((name for name, applies in checks.items() if applies), None)

    unreadable = [
        row for row in read_table_rows(data_dir, "eml_files") if row["content"] is None
    ]
    expected = [
        row | {"defect": "unreadable", "size_bytes": None} for row in unreadable
    ]
    expected += [
        row | {"defect": classify_defect(row)} for row in files if classify_defect(row)
    ]
    assert_projection(raw.eml_defects(spark, data_dir), expected)


def test_finds_hidden_html_links(spark, data_dir, files):
    def extract_urls(text: str) -> set[str]:
        urls = brute_force.URL_PATTERN.findall(text)
        return {url.replace("&amp;", "&").rstrip(SENTENCE_PUNCTUATION) for url in urls}

    expected = [
        dict(
            row,
            url=url,
            suspicious=brute_force.evaluate_heuristic_factors("", "", [url])[
                "payload_links"
            ],
        )
        for row in files
        for url in extract_urls(" ".join(row["html_parts"]))
        - extract_urls(row["body_text"])
    ]
    assert_projection(raw.hidden_html_links(spark, data_dir), expected)


def test_eml_scan_uses_first_model_response_if_valid(spark, data_dir, files):
    valid_responses = {
        row["response_id"]: row for row in run_duckdb_query(data_dir, "response_scores")
    }
    responses = [
        row
        for row in read_table_rows(data_dir, "model_responses")
        if row["error_code"] is None
    ]
    responses.sort(
        key=lambda row: (row["responded_at"], row["response_id"]), reverse=True
    )
    model_graphs = {
        row["mail_id"]: valid_responses.get(row["response_id"]) for row in responses
    }
    expected = [as_shown(row) | {"graph_source": "heuristic"} for row in files]
    for row in expected:
        if graph := model_graphs.get(row["mail_id"]):
            factors = {name: graph[name] for name in FACTOR_NAMES}
            row.update(brute_force.score_factors(factors), graph_source="model")
    assert_projection(raw.scan_eml_files(spark, data_dir), expected)


def test_complete_report_matches_scan(spark, data_dir, files):
    links = {row["mail_id"]: ", ".join(row["links"]) or "(none)" for row in files}
    expected = collect_rows(raw.scan_eml_files(spark, data_dir))
    for row in expected:
        row["links"] = links[row["mail_id"]]
        row["factors"] = ", ".join(
            f"{name} {row[name]}/{weight} {'TRIGGERED' if row[name] else 'not triggered'}"
            for name, weight in STANDARD_WEIGHTS.items()
        )
    report_df = raw.complete_eml_report(spark, data_dir)
    assert_projection(report_df.drop(*GRAPH_FIELDS), expected)
    assert report_df.dropna().count() == len(expected)


def test_rescan_keeps_latest_version_per_path(spark, data_dir, files):
    latest_by_path = {}
    for row in sorted(files, key=lambda row: (row["modified_at"], row["mail_id"])):
        previous = latest_by_path.get(row["path"], {"versions": 0})
        latest_by_path[row["path"]] = dict(row, versions=previous["versions"] + 1)
    assert_projection(
        live.rescan_changed_files(spark, data_dir), list(latest_by_path.values())
    )


def test_splits_mbox_into_messages(spark, data_dir, archived):
    for row in archived:
        first_line = row["piece"].split("\n")[0].removesuffix("\r")
        row["envelope"] = first_line if first_line.startswith("From ") else None
        row["n_chars"] = len(row["piece"])
        row["piece_md5"] = hashlib.md5(row["piece"].encode()).hexdigest()
    assert_projection(raw.mbox_split(spark, data_dir), archived)


def test_ingests_and_scans_mbox_files(spark, data_dir, archived):
    flattened_rows = [row | {"links": " ".join(row["links"])} for row in archived]
    assert_projection(raw.ingest_mbox_files(spark, data_dir), flattened_rows)
    assert_projection(
        raw.scan_mbox_files(spark, data_dir), list(map(as_shown, archived))
    )


def test_mbox_read_preserves_message_order_across_partitions(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    contents = [
        *filter(None, awkward.MBOX_ARCHIVES),
        b"".join(b"From %d\n" % n for n in range(900)),
    ]
    for number, content in enumerate(contents):
        (tmp_path / f"{number}.mbox").write_bytes(content)
    expected = [
        {
            "path": (tmp_path / f"{number}.mbox").as_uri(),
            "msg_index": index,
            "piece": message,
        }
        for number, content in enumerate(contents)
        for index, message in enumerate(brute_force.split_mbox(content))
    ]
    messages_df = read_mailboxes(spark, str(tmp_path), lambda df: df)
    assert_same_rows(messages_df.drop("mbox_id"), expected)


def test_detects_envelope_lines_containing_invalid_utf8(spark):
    # Synthetic corruption: every short sequence of bytes at the UTF-8 range boundaries.
    lead_bytes = b"\x85\xc1\xc2\xdf\xe0\xe1\xed\xef\xf0\xf3\xf4\xf5"
    continuation_bytes = b"\x80\x8f\x90\x9f\xa0\xbf"
    sequences = [
        bytes(seq)
        for length in range(4)
        for seq in product(lead_bytes, *[continuation_bytes] * length)
    ]
    content = b"".join(b"\nFr%bom %d" % (seq, n) for n, seq in enumerate(sequences))
    archives_df = create_df(spark, "mbox_files", [{"mbox_id": 1, "content": content}])
    message_rows = collect_rows(
        mailboxes.split_archives(archives_df).orderBy("msg_index")
    )
    assert [row["piece"] for row in message_rows] == brute_force.split_mbox(content)


def test_strict_separator_requires_preceding_blank_line(spark):
    content = b"From a\n\nbody\nFrom here on\n\nFrom b\r\n\r\nFrom c"
    archives_df = create_df(spark, "mbox_files", [{"mbox_id": 1, "content": content}])
    message_rows = collect_rows(
        mailboxes.split_archives(archives_df, strict_separator=True).orderBy(
            "msg_index"
        )
    )
    expected = ["From a\n\nbody\nFrom here on\n", "From b\r\n\r", "From c"]
    assert [row["piece"] for row in message_rows] == expected


def test_reports_undated_envelopes_as_spurious_separators(spark, data_dir, archived):
    envelope_rows = [
        dict(row, envelope=row["piece"].splitlines()[0]) for row in archived
    ]
    undated_rows = [
        row for row in envelope_rows if not row["envelope"].endswith("2025")
    ]
    expected = [row for row in undated_rows if row["envelope"].startswith("From ")]
    assert_projection(raw.mbox_stray_separators(spark, data_dir), expected)


def test_parses_messages_truncated_mid_header(spark):
    truncate_after = {
        "odd_headers": b"caf=C3?=",
        "attachments": b'inline; filename="attachment',
    }
    contents = [
        b"".join(awkward.MESSAGES[name].partition(end)[:2])
        for name, end in truncate_after.items()
    ]
    rows = [{"mail_id": n, "content": content} for n, content in enumerate(contents)]
    records_df = messages.mail_records(create_df(spark, "eml_files", rows))
    expected = [expected_message_fields(**row) for row in rows]
    assert_projection(records_df.select("mail_id", *messages.RECORD_COLUMNS), expected)


def test_parser_tolerates_deep_nesting_and_invalid_encodings(spark):
    # Synthetic adversarial messages.
    part_template = b"Content-Type: multipart/mixed; boundary=%d.\n\n--%d.\n"
    contents = [
        b"".join(part_template % (n, n) for n in range(2000)) + b"\nthe core",
        b"Subject: =?no-such-charset?q?hi?= =?hex?q?there?=\n\nbody",
        b"Content-Transfer-Encoding: base64\n\nY2xp*Y2sgb",
        b"Content-Disposition: attachment; filename*=a; filename*0=b\n\nkept",
    ]
    rows = [{"mail_id": n, "content": content} for n, content in enumerate(contents)]
    records = collect_rows(
        messages.mail_records(create_df(spark, "eml_files", rows)).orderBy("mail_id")
    )
    assert [row["body_text"] for row in records] == [
        "the core",
        "body",
        "click ",
        "kept",
    ]
    assert records[1]["subject"] == "hithere"


def test_records_reason_for_parse_failure(spark, monkeypatch):
    monkeypatch.setattr("lurewatch.functions.mime._from_base64", lambda _: 1 / 0)
    contents = [b"\nfine", b"Content-Transfer-Encoding: base64\n\nAAAA", None]
    rows = [{"mail_id": n, "content": content} for n, content in enumerate(contents)]
    parsed_df = messages.parse_messages(create_df(spark, "eml_files", rows)).orderBy(
        "mail_id"
    )
    valid_reason, malformed_reason, unreadable_reason = (
        row["reason"] for row in collect_rows(parsed_df)
    )
    assert (valid_reason, unreadable_reason) == (None, "unreadable")
    assert malformed_reason.startswith("malformed")
