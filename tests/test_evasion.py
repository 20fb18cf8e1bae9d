"""Test the rule-evasion audits. The obfuscated texts are synthetic test data."""

import unicodedata
from html.parser import HTMLParser
from urllib.parse import urlsplit

from lurewatch.operators import evasion
from lurewatch.plans import raw, scores
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    mail,
    collect_rows,
    read_table_rows,
)


class AnchorCollector(HTMLParser):
    """Collect (href, visible text) pairs from HTML anchors."""

    def __init__(self, html: str):
        super().__init__()
        self.href, self.pairs = None, []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.href = dict(attrs).get("href", self.href)

    def handle_endtag(self, tag):
        self.href = None

    def handle_data(self, data):
        if self.href:
            self.pairs.append((self.href, data))


def test_obfuscated_mail_detection_matches_reference(spark, data_dir):
    def normalize_char(char: str) -> str:
        fallback = {"Cf": "", "Zs": " "}.get(unicodedata.category(char), char)
        return evasion.HOMOGLYPHS.get(unicodedata.name(char, ""), fallback)

    expected = {}
    for row in read_table_rows(data_dir, "mails"):
        links = brute_force.URL_PATTERN.findall(row["body_text"])
        text = f"{row['subject'] or ''} {row['body_text']}".lower()
        raw_factors = brute_force.evaluate_heuristic_factors("", text, links)
        normalized_factors = brute_force.evaluate_heuristic_factors(
            "", "".join(map(normalize_char, text)), links
        )
        score, normalized_score = (
            brute_force.score_factors(f)["score"]
            for f in (raw_factors, normalized_factors)
        )
        if normalized_score > score:
            expected[row["mail_id"]] = {
                "mail_id": row["mail_id"],
                "score": score,
                "unmasked_score": normalized_score,
                "unmasked": ", ".join(
                    name
                    for name in normalized_factors
                    if normalized_factors[name] > raw_factors[name]
                ),
            }
    assert expected
    assert_same_rows(scores.disguised_mail(spark, data_dir), list(expected.values()))


def test_detects_each_obfuscation_type(spark):
    bodies = [
        "ur\N{ZERO WIDTH SPACE}gent",
        "act\N{NO-BREAK SPACE}now",
        "V\N{CYRILLIC CAPITAL LETTER IE}RIFY",
        "urgent café",
    ]
    mails_df = create_df(
        spark, "mails", [mail(n, body) for n, body in enumerate(bodies)]
    )
    obfuscated_df = evasion.find_obfuscated_mails(mails_df)
    assert [
        row["unmasked_score"] for row in collect_rows(obfuscated_df.orderBy("mail_id"))
    ] == [30, 30, 10]


def test_misleading_anchors_match_reference_html_parser(spark, sample_dir):
    expected = set()
    for row in read_table_rows(sample_dir, "eml_files"):
        record = brute_force.parse_message(row["content"] or b"")
        for html in record["html_parts"] or [record["body_text"]]:
            for pair in AnchorCollector(html).pairs:
                host, shown_host = (
                    url.startswith("http") and urlsplit(url).hostname for url in pair
                )
                if host and shown_host and host != shown_host:
                    expected.add((row["mail_id"], shown_host, host))
    actual = collect_rows(raw.misleading_anchors(spark, sample_dir))
    assert {
        (row["mail_id"], row["shown_host"], row["host"]) for row in actual
    } == expected


def test_detects_misleading_anchors_in_malformed_html(spark):
    html = (
        "<A class=x HREF=http://evil.example/?a&amp;b><b>https://Bank.example</b>.</A>"
        "<a href='https://bank.example/in'>https://BANK.example<a href=\"http://x.example\">go</a>"
    )
    records_df = create_df(
        spark, "mail_id int, html_parts array<string>", [{"html_parts": [html, None]}]
    )
    [row] = collect_rows(evasion.misleading_anchors(records_df))
    assert (row["shown_host"], row["url"]) == (
        "bank.example",
        "http://evil.example/?a&b",
    )
