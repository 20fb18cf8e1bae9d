"""Tests of each query's boundary conditions against hand-computed results. All mail is synthetic."""

from datetime import date
from itertools import product

import pytest

from lurewatch.lexicon import FACTOR_NAMES
from lurewatch.operators.lookalikes import join_one_edit_apart
from lurewatch.plans import insights, model, quality, scores, signals, tuning
from lurewatch.schemas import TABLE_SCHEMAS
from tests.support import (
    PHISHING_TEXT,
    BENIGN_TEXT,
    assert_same_rows,
    at,
    make_model_response,
    create_df,
    mail,
    make_reply_json,
    write_rows,
)

SECONDS_PER_WEEK = 604_800

# Mail bodies that score 30, exactly 50 and 60, respectively.
LOW = "urgent"
BORDERLINE = "urgent bank"
FLAGGED = "urgent bank click"


def verdicts(*decisions: tuple) -> list[dict]:
    """Build verdict rows from (mail_id, label) tuples with an optional decision time in seconds."""
    return [
        {
            "verdict_id": i,
            "mail_id": mail_id,
            "label": label,
            "decided_at": at(sum(seconds)),
        }
        for i, (mail_id, label, *seconds) in enumerate(decisions)
    ]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that asserts a query's rows, filtered by `condition`. Tables default to empty."""

    def assert_query_result(
        query, expected: list[tuple], condition: str = "true", **tables: list[dict]
    ) -> None:
        for table_name in TABLE_SCHEMAS:
            write_rows(
                tmp_path / f"{table_name}.parquet",
                table_name,
                tables.get(table_name, []),
            )
        result_df = query(spark, str(tmp_path)).filter(condition)
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def test_sender_history_window_is_exactly_seven_days(expect):
    sender = "ann@home.example"
    mails = [mail(1, PHISHING_TEXT), mail(2, LOW), mail(3, seconds=SECONDS_PER_WEEK)]
    mails += [mail(4, seconds=SECONDS_PER_WEEK + 1e-6, mailbox_id=2), mails[0]]
    expected = [
        (1, sender, 100, 0, 0, None, None, True),
        (2, sender, 30, 0, 0, None, None, True),
        (3, sender, 0, 2, 1, 65.0, at(0), False),
        (4, sender, 0, 1, 0, 0.0, at(SECONDS_PER_WEEK), True),
    ]
    expect(insights.sender_history, expected, mails=mails)


def test_reputation_propagates_through_shared_host(expect):
    link = " http://hub.example"
    mails = [
        mail(1, FLAGGED + link * 2, sender="a@x"),
        mail(4, PHISHING_TEXT, sender=""),
        mail(5, LOW),
    ]
    mails += [mail(2, link, sender="b@x"), mail(3, link, sender="b@x")]
    expected = [
        ("sender", "a@x", 1, 60.0, 40.0),
        ("sender", "b@x", 2, 0.0, 10.0),
        ("host", "hub.example", 3, 20.0, 20.0),
    ]
    expect(insights.sender_host_reputation, expected, mails=mails)


def test_display_name_mismatch_breaks_domain_ties_alphabetically(expect):
    senders = [
        '"Desk" <a@b.example>',
        "DESK <a@a.example>",
        "<a@c.example>",
        "Solo <a@c.example>",
    ]
    mails = [mail(i, LOW, sender=sender) for i, sender in enumerate(senders)]
    expected = [(0, "desk", "b.example", "a.example", 1, 1, 30)]
    expect(insights.display_name_mismatch, expected, mails=[*mails, mails[0]])


def test_host_sweep_requires_majority_and_compares_timestamps_strictly(expect):
    mails = [
        mail(1, "http://b.example http://a.example http://tied.example"),
        mail(2, "http://tied.example"),
        mail(3, "http://b.example http://a.example http://a.example/2", seconds=50),
        mail(4, "http://b.example", seconds=50.000001),
        mail(5, "http://tied.example"),
    ]
    verdict_rows = verdicts((1, 1, 50), (2, 0), (4, 1, 1), (4, None, 2))
    expected = [
        (3, 1, "a.example", at(50), 2, False, 0),
        (4, 1, "b.example", at(50), 1, True, 0),
    ]
    expect(insights.confirmed_host_sweep, expected, mails=mails, verdicts=verdict_rows)


def test_review_queue_returns_top_ten_and_counts_all_pending_mails(expect):
    mails = [mail(i, LOW) for i in range(12)] + [
        mail(20, LOW, 5),
        mail(21, PHISHING_TEXT),
        mail(22, BENIGN_TEXT),
    ]
    verdict_rows = verdicts((0, 1), (1, 1), (1, None, 9))
    responses = [make_model_response(1, 2, make_reply_json())]
    expected = [(1, 1, 21, at(0), 100, "HIGH", 12), (1, 2, 20, at(5), 30, "LOW", 12)]
    expected += [
        (1, rank, mail_id, at(0), 30, "LOW", 12)
        for rank, mail_id in enumerate([1, *range(3, 10)], 3)
    ]
    expect(
        insights.mailbox_review_queue,
        expected,
        mails=mails,
        verdicts=verdict_rows,
        model_responses=responses,
    )


def test_attachment_risk_counts_all_attachments_and_distinct_mails(expect):
    double_extension = {"filename": "bill.pdf.EXE", "mime_type": "X/Y"}
    edge_cases = [
        {"filename": "a.exe", "mime_type": "x/y"},
        {"filename": "a."},
        {"filename": None},
        None,
    ]
    mails = [
        mail(1, PHISHING_TEXT, attachments=[double_extension, double_extension]),
        mail(2, LOW, attachments=edge_cases),
    ]
    expected = [
        ("exe", "x/y", 3, 2, 2, 1, 65.0),
        ("(none)", "(unknown)", 1, 0, 1, 0, 30.0),
    ]
    expect(insights.attachment_risk, expected, mails=mails * 2)


def test_host_only_target_matches_links_on_that_host(expect):
    body = "http://a.example/1 http://b.example http://b.example"
    responses = [
        make_model_response(
            1,
            1,
            make_reply_json(payload_targets=["A.example", "", "Gone", "gone", "gone"]),
        ),
        make_model_response(2, 2, make_reply_json()),
        make_model_response(3, 3, "no graph"),
    ]
    mails = [mail(1, body), mail(1, body), mail(2, "http://c.example"), mail(3, body)]
    expected = [
        (1, "invented", "Gone"),
        (1, "invented", "gone"),
        (1, "missed", "http://b.example"),
    ]
    expected.append((2, "missed", "http://c.example"))
    expect(model.ungrounded_targets, expected, mails=mails, model_responses=responses)


def test_kappa_is_null_when_chance_agreement_is_one(expect):
    responses = [
        make_model_response(
            1, 1, make_reply_json(urgency_signals=["now"], claimed_identity="admin")
        ),
        make_model_response(2, 2, make_reply_json(authority_signals=["bank"])),
    ]
    expected = [
        ("(unknown)", "claimed_identity_mismatch", 0, 1, 0, 1, 0.5, 0.0),
        ("(unknown)", "urgency_high", 1, 0, 0, 1, 1.0, 1.0),
        ("(unknown)", "authority_spoof", 0, 1, 1, 0, 0.0, -1.0),
        ("(unknown)", "payload_links", 0, 0, 0, 2, 1.0, None),
        ("(unknown)", "action_request", 0, 0, 0, 2, 1.0, None),
    ]
    mails = [mail(1, BORDERLINE), mail(2), mail(3, PHISHING_TEXT)]
    expect(
        model.model_heuristic_agreement,
        expected,
        mails=mails,
        model_responses=responses,
    )


def test_threshold_is_exclusive_and_highest_wins_ties(expect):
    mails = [mail(1, BORDERLINE), mail(2, LOW), mail(3, PHISHING_TEXT)]
    expected = [
        (25, 3, 1, 1, 0, 0, 0.5, 1.0, 2 / 3, False),
        (30, 2, 1, 0, 0, 1, 1.0, 1.0, 1.0, False),
        (45, 2, 1, 0, 0, 1, 1.0, 1.0, 1.0, True),
        (50, 1, 0, 0, 1, 1, 0.0, 0.0, 0.0, False),
        (100, 0, 0, 0, 1, 1, 0.0, 0.0, 0.0, False),
    ]
    condition = "threshold IN (25, 30, 45, 50, 100)"
    expect(
        tuning.threshold_sweep,
        expected,
        condition,
        mails=mails,
        verdicts=verdicts((1, 1), (2, 0)),
    )


def test_ablation_unflags_mail_when_score_drops_to_exactly_fifty(expect):
    unchanged = (1, 1, 0, 0, 0.5, 1.0, 2 / 3, 0)
    unflagged = (1, 0, 0, 1, 1.0, 1.0, 1.0, 1)
    expected = [
        (factor, *unchanged)
        for factor in ("none", "claimed_identity_mismatch", "payload_links")
    ]
    expected += [
        (factor, *unflagged)
        for factor in ("urgency_high", "authority_spoof", "action_request")
    ]
    mails = [mail(1, PHISHING_TEXT), mail(2, FLAGGED), mail(3, PHISHING_TEXT)]
    expect(
        tuning.factor_ablation, expected, mails=mails, verdicts=verdicts((1, 1), (2, 0))
    )


def test_tied_profiles_share_rank_and_invalid_profiles_are_excluded(expect):
    weights_by_profile = {
        "a": [0, 51, 0, 0, 0],
        "b": [0, 60, -9, 0, 0],
        "c": [0, 50, 0, 0, 0],
        "d": [99] * 4,
    }
    profiles = [
        {"profile": profile, "factor": factor, "weight": weight}
        for profile, weights in weights_by_profile.items()
        for factor, weight in zip(FACTOR_NAMES, weights, strict=False)
    ]
    perfect_metrics = (1, 0, 0, 1, 1.0, 1.0, 1.0, 1)
    expected = [
        ("a", *perfect_metrics),
        ("b", *perfect_metrics),
        ("c", 0, 0, 1, 1, 0.0, 0.0, 0.0, 3),
    ]
    mails = [mail(1, BORDERLINE), mail(2)]
    verdict_rows = verdicts((1, 1), (2, 0))
    expect(
        tuning.profile_metrics,
        expected,
        mails=mails,
        verdicts=verdict_rows,
        weight_profiles=profiles,
    )
    expected_without_texts = [
        (profile, "rules", "(all)", 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0)
        for profile in "abc"
    ]
    expect(
        quality.evaluate_with_weights, expected_without_texts, weight_profiles=profiles
    )


def test_turnaround_is_measured_from_receipt_to_first_verdict(expect):
    mails = [
        mail(1, PHISHING_TEXT),
        mail(2, PHISHING_TEXT, 3600),
        mail(3, PHISHING_TEXT),
        mail(4),
    ]
    verdict_rows = verdicts(
        (1, 0, 3600), (1, 1, 90_000), (2, 1, 10_800), (2, 0, 10_801), (2, 1, 10_802)
    )
    expected = [("HIGH", 3, 2, 1, 1.5), ("MINIMAL", 1, 0, 0, None)]
    expect(insights.verdict_turnaround, expected, mails=mails, verdicts=verdict_rows)


def test_whole_word_score_ignores_substrings_and_can_reveal_identity_mismatch(expect):
    bodies = [
        "three in the center",
        "audit team or billing department",
        "http://a.example/login_x",
    ]
    expected = [
        (0, 30, "LOW", 0, "MINIMAL", "authority_spoof, action_request"),
        (1, 0, "MINIMAL", 25, "LOW", "claimed_identity_mismatch"),
        (2, 25, "LOW", 0, "MINIMAL", "payload_links, action_request"),
        (3, 100, "HIGH", 100, "HIGH", ""),
    ]
    mails = [mail(*args) for args in enumerate([*bodies, PHISHING_TEXT])]
    expect(scores.whole_word_score, expected, mails=mails)


def test_drift_ranges_from_zero_to_one(expect):
    bodies = {1: "aa bb", 2: "zz zz zz yy", 3: "?", 4: "aa"}
    mails = [mail(week, body, week * SECONDS_PER_WEEK) for week, body in bodies.items()]
    mails += [
        mail(5, "yy", 3 * SECONDS_PER_WEEK - 1),
        mail(6, "cc", 4 * SECONDS_PER_WEEK),
        mails[1],
        mails[1],
    ]
    expected = [
        (at(SECONDS_PER_WEEK).date(), 1, 0, 2, 0.0, 0.0, None),
        (at(2 * SECONDS_PER_WEEK).date(), 2, 2, 5, 1.0, 1.0, "yy"),
        (at(3 * SECONDS_PER_WEEK).date(), 1, 1, 0, None, None, None),
        (at(4 * SECONDS_PER_WEEK).date(), 2, 1, 2, 0.5, 0.5, "cc"),
    ]
    train_texts = [{"text_id": 1, "text": "AA bb", "label": 0}]
    expect(quality.baseline_drift, expected, mails=mails, train_texts=train_texts)
    expect(
        quality.baseline_drift,
        [(at(SECONDS_PER_WEEK).date(), 1, 1, 2, None, None, "aa")],
        mails=mails[:1],
    )


def test_propose_risk_factor_selects_eligible_phrases_greedily(expect):
    phishing_bodies = (
        ["gift card"] * 7
        + [f"{PHISHING_TEXT} gift"] * 2
        + ["pay me fast"] * 3
        + ["pay me  fast"]
    )
    phishing_bodies += ["zz, yy", "card"]
    legitimate_bodies = ["gift; card", "pay me, me fast"]
    mails = [mail(*args) for args in enumerate(phishing_bodies + legitimate_bodies)]
    verdict_rows = verdicts(
        *((i, int(i < len(phishing_bodies))) for i in range(len(mails)))
    )
    expected = [
        (1, "gift", 9, 1, 7, 6),
        (2, "pay me fast", 3, 0, 3, 3),
        (3, "yy", 1, 0, 1, 2),
    ]
    expect(tuning.propose_risk_factor, expected, mails=mails * 2, verdicts=verdict_rows)
    expect(tuning.propose_risk_factor, [], mails=mails)


def test_trusted_domain_requires_at_least_five_legitimate_mails(expect):
    domains = ["bank.com"] * 5 + ["bank.co"] * 5 + ["few.com"] * 4 + ["BNAK.com"]
    mails = [
        mail(i, sender=f"a@{domain}", seconds=9) for i, domain in enumerate(domains)
    ]
    held_mails = [
        {
            "held_id": i,
            "mailbox_id": 2,
            "received_at": at(i),
            "sender": f"X <b@{domain}>",
        }
        for i, domain in enumerate(
            ["bnak.com", "bank.co\N{MATHEMATICAL BOLD SMALL M}", "fev.com"]
        )
    ]
    expected = [
        ("bnak.com", "bank.com", "swap", 5, 1, 1, 2, at(0)),
        (
            "bank.co\N{MATHEMATICAL BOLD SMALL M}",
            "bank.com",
            "replace",
            5,
            0,
            1,
            1,
            at(1),
        ),
        (
            "bank.co\N{MATHEMATICAL BOLD SMALL M}",
            "bank.co",
            "insert",
            5,
            0,
            1,
            1,
            at(1),
        ),
    ]
    verdict_rows = verdicts(*((i, 0) for i in range(14)))
    tables = {
        "mails": mails * 2,
        "held_mails": held_mails * 2,
        "verdicts": verdict_rows,
    }
    expect(insights.lookalike_sender_domains, expected, **tables)


def test_join_one_edit_apart_matches_brute_force_on_short_names(spark, as_if_large):
    names = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("abc", repeat=length)
    ]

    def generate_edits(name: str):
        for position in range(len(name) + 1):
            prefix, suffix = name[:position], name[position:]
            yield from [
                ("delete", prefix + suffix[1:]),
                ("swap", prefix + suffix[:2][::-1] + suffix[2:]),
            ]
            yield from (("insert", prefix + letter + suffix) for letter in "abc")
            yield from (
                ("replace", prefix + letter + suffix[1:]) for letter in "abc" if suffix
            )

    expected = {
        (variant, name, edit)
        for name in names
        for edit, variant in generate_edits(name)
        if variant != name and variant in names
    }
    domains_df = create_df(spark, "name string", [{"name": name} for name in names])
    result_df = join_one_edit_apart(
        domains_df.toDF("sender_domain"), domains_df.toDF("trusted_domain")
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_domain_mismatch_requires_two_different_parseable_domains(expect):
    headers = [
        (
            '"a@decoy.example <a@decoy.example>" <Ann@Home.example>',
            "x@HOME.example",
            "<>",
        ),
        (" ann@home.example ", "<x@mail.home.example>", "<b@other.example>"),
        ("a@b@home.example", "x@other.example", "b@third.example"),
    ]
    mails = [
        mail(i, sender=sender, reply_to=reply_to, return_path=return_path)
        for i, (sender, reply_to, return_path) in enumerate(headers)
    ]
    parsed_sender = "ann@home.example", "home.example"
    expected = [
        (0, *parsed_sender, "x@home.example", "home.example", None, False, False),
        (
            1,
            *parsed_sender,
            "x@mail.home.example",
            "mail.home.example",
            "other.example",
            True,
            True,
        ),
        (
            2,
            None,
            None,
            "x@other.example",
            "other.example",
            "third.example",
            False,
            False,
        ),
    ]
    expect(signals.sender_domain_mismatch, expected, mails=mails * 2)


def test_signal_is_embedded_only_if_mail_has_no_whole_word_match(expect):
    bodies = ["three", "three (HR)", "hr_ 7hr hré", f"{PHISHING_TEXT} hr hr"]
    mails = [mail(i, body) for i, body in enumerate([*bodies, BENIGN_TEXT])]
    expected = [("authority", "hr", 4, 0.8, 1, 2), ("urgency", "urgent", 1, 0.2, 1, 0)]
    expected += [
        ("authority", term, 1, 0.2, 1, 0) for term in ("security", "security team")
    ]
    expect(insights.signal_frequency, expected, mails=mails * 2)


def test_link_hosts_counts_all_links_and_distinct_mails_and_senders(expect):
    mails = [
        mail(1, f"{FLAGGED} http://A.example/LOGIN http://user@a.example:81/x", 5),
        mail(
            2,
            "http://a.example. http://secure.a.example",
            9,
            sender="Ann <ANN@home.example>",
        ),
        mail(3, "http://a.example http://b.example http://:80", 2, sender=""),
    ]
    expected = [
        ("a.example", 4, 1, 3, 1, 1, at(2), at(9)),
        ("secure.a.example", 1, 1, 1, 0, 1, at(9), at(9)),
        ("b.example", 1, 0, 1, 0, 0, at(2), at(2)),
    ]
    expect(insights.link_hosts, expected, mails=mails * 2)


def test_riskiest_mail_per_sender_breaks_ties_by_latest_timestamp_then_lowest_id(
    expect,
):
    mails = [
        mail(1, PHISHING_TEXT),
        mail(2, PHISHING_TEXT, 9),
        mail(3, PHISHING_TEXT, 9, reply_to="x@other.example"),
    ]
    mails += [
        mail(4, LOW, 20, mailbox_id=2),
        mail(5, sender="A <ANN@home.example>"),
        mail(6),
    ]
    expected = [("ann@home.example", 6, 2, 3, 1, 55.0, 65.0, 2, at(0), at(20))]
    expect(
        insights.sender_risk_profile,
        expected,
        mails=[*mails, mails[0], mail(7, sender="<>")],
    )


def test_keyword_precision_reports_shared_keyword_in_both_categories(expect):
    mails = [
        mail(1, "help desk, HELP DESK"),
        mail(2, "help desk"),
        mail(3, "asap"),
        mail(4),
    ]
    mails += [mail(5, "help desk"), mail(6, "help desk"), mails[0]]
    verdict_rows = verdicts(
        (1, 1), (2, 0), (3, 0), (4, 1), (5, 0), (6, 1), (6, None, 1), (9, 1)
    )
    expected = [
        (category, "help desk", 1, 2, 1 / 3, 0.5)
        for category in ("authority", "identity")
    ]
    expected += [
        ("urgency", "asap", 0, 1, 0.0, 0.0),
        ("action", "click", 0, 0, 0.0, 0.0),
    ]
    condition = "phishing_hits + legitimate_hits > 0 OR term = 'click'"
    expect(
        tuning.keyword_precision,
        expected,
        condition,
        mails=mails,
        verdicts=verdict_rows,
    )


def test_week_ends_on_sunday_and_score_of_fifty_is_not_flagged(expect):
    mails = [
        mail(1, FLAGGED),
        mail(2, BORDERLINE, SECONDS_PER_WEEK - 1e-6),
        mail(3, FLAGGED, SECONDS_PER_WEEK),
    ]
    mails += [mail(4, PHISHING_TEXT), mail(5, PHISHING_TEXT), mails[0]]
    verdict_rows = verdicts(
        (1, 1), (2, 1), (3, 0), (4, 0), (5, 1), (5, None, 1), (9, 1)
    )
    expected = [
        (date(2025, 3, 3), "heuristic", 2, 1, 0, 1, 0, 1.0, 0.5, 2 / 3),
        (date(2025, 3, 3), "model", 1, 0, 0, 0, 1, 0.0, 0.0, 0.0),
        (date(2025, 3, 10), "heuristic", 1, 0, 1, 0, 0, 0.0, 0.0, 0.0),
    ]
    tables = {
        "mails": mails,
        "verdicts": verdict_rows,
        "model_responses": [make_model_response(1, 4, make_reply_json())],
    }
    expect(tuning.weekly_verdict_metrics, expected, **tables)


def test_empty_error_code_counts_as_failure_and_is_excluded_from_latency(expect):
    responses = [
        make_model_response(1, 1, make_reply_json(), latency_ms=10),
        make_model_response(
            2, 1, "no graph", 86_399.9, latency_ms=21, attempt=2, model_name="(unknown)"
        ),
        make_model_response(3, 2, make_reply_json(), latency_ms=999, error_code=""),
        make_model_response(4, 2, None, attempt=3),
        make_model_response(
            5, 2, None, 86_400, latency_ms=5, error_code="timeout", model_name="m"
        ),
    ]
    expected = [(date(2025, 3, 3), "(unknown)", 4, 2, 1, 1, 2, 0.25, 15.5)]
    expected.append((date(2025, 3, 4), "m", 1, 0, 1, 0, 0, 0.0, None))
    expect(
        model.model_reliability, expected, model_responses=[*responses, responses[0]]
    )


def test_factor_combinations_with_equal_scores_are_grouped_separately(expect):
    mails = [mail(1, LOW), mail(2, LOW), mail(3, LOW), mail(4, "bank click")]
    expected = [
        (False, True, False, False, False, 30, 3, 0.75, 2, 0.5),
        (False, False, True, False, True, 30, 1, 0.25, 0, None),
    ]
    verdict_rows = verdicts((1, 1), (2, 0), (4, 1), (4, None, 1))
    expect(
        tuning.factor_combinations,
        expected,
        mails=[*mails, mails[0]],
        verdicts=verdict_rows,
    )
