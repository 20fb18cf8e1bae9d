"""Test column expressions on edge-case inputs."""

import time
from datetime import UTC, date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lurewatch.functions import addresses, dates, links, risk, terms, text
from lurewatch.functions.html import strip_html
from tests import brute_force
from tests.support import apply_column_function

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def assert_column_results(
    spark, column_func, cases: dict, input_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, column_func, list(cases), input_type),
                strict=True,
            )
        )
        == cases
    )


def text_batch_strategy(fragments: list):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=10).map(
        fragments[0][:0].join
    )
    return st.lists(text_strategy, min_size=60, max_size=60)


def test_extract_links_preserves_order_duplicates_and_punctuation(spark):
    cases = {
        "see https://a.example/x and https://a.example/x.": [
            "https://a.example/x",
            "https://a.example/x.",
        ],
        'xhttp://a.example/A"b': ["http://a.example/A"],
        "HTTP://a.example http:// ftp://a.example": [],
    }
    assert_column_results(spark, links.extract_links, cases)


def test_extract_links_and_strip_space_handle_unicode_whitespace(spark):
    spaces = [char for char in map(chr, range(0x10000)) if char.isspace()]
    assert_column_results(
        spark,
        links.extract_links,
        {f"http://a{space}b": ["http://a"] for space in spaces},
    )
    assert_column_results(
        spark, text.strip_space, {f"{s}a{s}b{s}{s}": f"a{s}b" for s in spaces}
    )


def test_link_host_extracts_normalized_hostname(spark):
    # The first URL contains dummy credentials.
    cases = {
        "https://bank.example@me:pw@Evil.EXAMPLE:8443/x@y": "evil.example",
        "https://a.example).,": "a.example",
        "https://a.example?to=b@c": "a.example",
        "https://:80/": None,
    }
    assert_column_results(spark, links.link_host, cases)


def test_address_uses_last_angle_bracket_pair(spark):
    cases = {
        " Ann@Home.example ": "ann@home.example",
        '"boss@home.example <boss@home.example>" <x@evil.example>': "x@evil.example",
        "<a@b.example> <>": None,
        "<<a@b.example>>": "a@b.example",
        "Ann ann@home.example": None,
        "a@b@c": None,
        "": None,
        None: None,
    }
    assert_column_results(spark, addresses.address, cases)


def test_date_header_parsing_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    cases = {
        "Fri,  3 MAR 2025 00:15 +0530 (IST)": datetime(2025, 3, 2, 18, 45, tzinfo=UTC),
        "29 Feb 2024 23:59:59 ut": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "29 Feb 2025 10:00:00 GMT": None,
        "3 Mar 2025 10:00:00 +1900": None,
        "3 Mar 25 10:00:00 +0000": None,
        "2025-03-03T10:00:00Z": None,
    }
    assert_column_results(
        spark,
        lambda header: dates.fields_to_timestamp(dates.parse_date_fields(header)),
        cases,
    )
    sunday_night = datetime(2025, 3, 9, 23, 59, tzinfo=UTC)
    assert_column_results(
        spark, dates.utc_week, {sunday_night: date(2025, 3, 3)}, "timestamp"
    )


@few_examples
@given(
    text_batch_strategy(
        ["<script>", "</SCRIPT>", "<style a>", "</style>", "<Br />", "<", ">", "a\n"]
    )
)
def test_strip_html_matches_reference(spark, pages):
    assert apply_column_function(spark, strip_html, pages) == list(
        map(brute_force.without_tags, pages)
    )


def test_strip_html_handles_all_short_sequences_of_malformed_tags(spark):
    fragments = ["<style", "<Script>", "</STYLE>", "</script>", ">", "<", "\x1b", "1"]
    pages = [
        "".join(sequence)
        for length in range(6)
        for sequence in product(fragments, repeat=length)
    ]
    assert apply_column_function(spark, strip_html, pages) == list(
        map(brute_force.without_tags, pages)
    )


def test_strip_html_handles_all_short_sequences_of_complete_tags(spark):
    fragments = [
        "<SCRIPTs a>",
        "</script>",
        "<style>",
        "</Style>",
        "<BR\n/>",
        "<br a>",
        "<>",
        "b>",
    ]
    pages = [
        "".join(sequence)
        for length in range(6)
        for sequence in product(fragments, repeat=length)
    ]
    assert apply_column_function(spark, strip_html, pages) == list(
        map(brute_force.without_tags, pages)
    )


def test_strip_html_handles_unclosed_tags_within_time_limit(spark):
    # Synthetic adversarial pages of about 1 MB each.
    cases = {
        "<" * 500_000: "<" * 500_000,
        "<style>a" * 150_000: "a" * 150_000,
        "<script>a" * 150_000 + "</style>": "a" * 150_000,
        "<style" * 150_000 + "</style>": "",
        "<style>a<script>b</script>" * 50_000: "a" * 50_000,
    }
    start_time = time.monotonic()
    assert_column_results(spark, strip_html, cases)
    assert time.monotonic() - start_time < 20


# Synthetic corrupted text: valid characters mixed with invalid UTF-8 byte sequences.
@few_examples
@given(
    text_batch_strategy(
        [
            b"a",
            b"0",
            b"1",
            b"\x1b",
            b"\xff",
            b"\xc3",
            b"\xa9",
            b"\xed\xa0",
            b"\xef\xbf\xbd",
        ]
    )
)
def test_decode_utf8_drops_only_invalid_bytes(spark, contents):
    expected = [content.decode(errors="ignore") for content in contents]
    assert (
        apply_column_function(spark, text.decode_utf8, contents, "binary") == expected
    )


def test_tokens_extracts_lowercase_unicode_words(spark):
    cases = {
        "It's 24h: ÉTÉ_1, a b2": ["it", "24h", "été_1", "b2"],
        "ab\N{COMBINING ACUTE ACCENT}cd": ["ab", "cd"],
    }
    assert_column_results(spark, text.tokens, cases)


def test_classifier_text_skips_empty_subject(spark):
    cases = {None: "body", "": "body", " ": "  body", "Hi": "Hi body"}
    assert_column_results(
        spark, lambda subject: text.classifier_text(subject, lit("body")), cases
    )


@pytest.mark.parametrize("search", [terms.builtin_search, terms.arrow_search])
def test_search_matches_terms_literally(spark, search):
    term_groups = [["a.c", "it's"], ["${x}\\"], ["é\N{BELL}", "bank", "banker"]]
    cases = {
        "abc": 0,
        "it's a banker": 0b101,
        "${x}\\ é\N{BELL}": 0b110,
        "": 0,
        None: 0,
    }
    assert_column_results(spark, lambda _: search("value", term_groups), cases)


def test_first_matched_term_follows_priority_order(spark):
    cases = {0: None, 0b110: "b", 0b100: "c", 0b111: "a"}
    assert_column_results(
        spark, lambda bitmask: terms.first_matched_term(bitmask, "abc"), cases, "bigint"
    )


def test_band_and_label_boundaries(spark):
    band_bounds = {
        "MINIMAL": (-5, 0),
        "LOW": (1, 39),
        "MEDIUM": (40, 69),
        "HIGH": (70, 100),
    }
    expected_bands = {
        score: band for band, scores in band_bounds.items() for score in scores
    }
    assert_column_results(spark, risk.band, expected_bands, "int")
    assert_column_results(spark, risk.rule_label, {50: 0, 51: 1}, "int")
