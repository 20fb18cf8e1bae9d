"""Test the filtered license join against a brute-force comparison of blocks and templates."""

import random
import re

import pytest

from lurewatch.llm import queries
from lurewatch.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    STANDARD_TEMPLATES,
    Template,
    phrase_template,
)
from lurewatch.llm.licenses import drop_by_license, find_matching_blocks, scan_licenses
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    make_rows_with_edge_cases,
)
from tests.support import by_key, read_table_rows


def tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_phrase_offsets(phrase: list[str], words: list[str]) -> list[int]:
    return [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]


def reference_mentions(text: str | None) -> list[tuple[int, str]]:
    words = tokenize(text)
    return sorted(
        (offset, template.label)
        for template in NAME_TEMPLATES
        for offset in find_phrase_offsets(template.text.split(), words)
    )


def reference_matches(rows: list[tuple], templates) -> list[tuple]:
    matches = []
    tokenized_docs = [(doc_id, tokenize(text)) for doc_id, text in set(rows)]
    for template_id, template in enumerate(templates):
        template_words, stride = tokenize(template.text), 8
        family = [
            t
            for t in templates
            if t is template or t.family and t.family == template.family
        ]
        while any(stride < len(tokenize(member.text)) for member in family):
            stride *= 2
        for doc_id, words in tokenized_docs:
            for start in range(0, len(words), stride):
                block = words[start : start + 2 * stride]
                overlap = len(set(template_words) & set(block))
                containment = overlap / len(set(template_words))
                if containment < template.threshold:
                    continue
                if not template.verbatim or any(
                    offset < stride
                    for offset in find_phrase_offsets(template_words, block)
                ):
                    end = start + len(block) - 1
                    matches.append(
                        (
                            doc_id,
                            template_id,
                            template.label,
                            start,
                            end,
                            overlap,
                            containment,
                        )
                    )
    return sort_rows(matches)


def test_filtered_join_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("lurewatch.llm.licenses._STRETCH_WORDS", 50)
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)]

    def make_text(n_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / (n + 2) for n in range(60)], k=n_words)
        )

    templates = [
        Template(
            f"t{n}",
            make_text(rng.randint(1, 40)),
            rng.choice([0.3, 0.6, 0.7, 0.8, 1]),
            family,
        )
        for n, family in enumerate([None] * 20 + ["kin"] * 3)
    ]
    templates += [
        phrase_template("pair", "w0 w1"),
        phrase_template("echo", "w0 w0"),
        Template("absent", "x y w0"),
    ]
    rows = make_rows_with_edge_cases([make_text(rng.randrange(260)) for _ in range(60)])
    expected = reference_matches(rows, templates)
    assert len({match[1] for match in expected}) > 15
    assert (
        collect_sorted_tuples(
            find_matching_blocks(create_corpus_df(spark, rows), templates), "*"
        )
        == expected
    )


def test_standard_notices_are_labelled_correctly_at_any_offset(spark):
    def make_page(notice: Template, offset: int) -> str:
        wrapped = notice.text.upper().replace(" THE ", "\n * THE ")
        return (
            f"{generate_text(offset, offset)}\n/* {wrapped} */\n{generate_text(1, 40)}"
        )

    cases = [
        (notice, offset)
        for notice in NOTICE_TEMPLATES
        for offset in (*range(9), 31, 1020)
    ]
    docs_df = create_corpus_df(
        spark, [(n, make_page(*case)) for n, case in enumerate(cases)]
    )
    for doc_id, row in by_key(scan_licenses(docs_df), "doc_id").items():
        assert {match["label"] for match in row["notices"]} == {cases[doc_id][0].label}
        assert row["score"] == 1


def test_reworded_notice_matches_at_threshold_but_not_below(spark):
    template = Template("made-up", "one two three four five six seven eight nine ten")
    texts = [
        "ten nine eight seven, and six five four three",
        "one two three four five six seven",
    ]
    scanned_df = scan_licenses(
        create_corpus_df(spark, list(enumerate(texts))), [template]
    )
    notice = {"first_word": 0, "last_word": 8, "label": "made-up", "containment": 0.8}
    assert collect_sorted_tuples(scanned_df, "*") == [
        (0, 9, [], [notice], ["made-up"], 0.8),
        (1, 7, [], [], [], 0.0),
    ]


def test_names_require_exact_phrase_match_and_edge_case_rows_are_preserved(spark):
    texts = [
        "MIT License, mit_license and the (Apache)\n\nLICENSE",
        "license mit; general license public; submit license; mit licenseé; MİT license",
        "general public license " * 700,
        f"{generate_text(0, 200_000)} GNU Lesser General Public License",
    ]
    rows = make_rows_with_edge_cases(texts)
    expected = [
        (
            n,
            len(tokenize(text)),
            [
                {"word": offset, "label": label}
                for offset, label in reference_mentions(text)
            ],
        )
        for n, text in rows
    ]
    scanned_df = scan_licenses(create_corpus_df(spark, rows))
    assert collect_sorted_tuples(
        scanned_df, "doc_id", "n_words", "mentions"
    ) == sort_rows(expected)
    assert [len(mentions) for *_, mentions in expected[:4]] == [3, 0, 700, 1]
    assert not re.search(
        "Python|Arrow", scanned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_drops_documents_with_denied_licenses(spark, as_if_large):
    allowed_texts = ["Licensed under CC BY 4.0.", "Released under the MIT License."]
    denied_texts = [
        f"{generate_text(0, 3000)} Licensed under CC BY-NC 4.0.",
        "MIT License. All rights reserved",
    ]
    rows = [
        *make_rows_with_edge_cases(denied_texts + allowed_texts),
        (None, denied_texts[1]),
    ]
    docs_df = create_corpus_df(spark, rows)
    filtered_df = drop_by_license(docs_df, {"cc-by-nc", "all-rights-reserved"})
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(
        row for row in rows if row[1] not in denied_texts
    )
    assert_extra_columns_preserved(filtered_df, docs_df)
    with pytest.raises(ValueError, match="the label GPL"):
        drop_by_license(docs_df, ["GPL"])


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    matches = reference_matches(rows, STANDARD_TEMPLATES)
    expected = []
    for doc_id, text in rows:
        offsets = [offset for offset, _ in reference_mentions(text)]
        mentioned_labels = {label for _, label in reference_mentions(text)}
        doc_matches = [match for match in matches if match[0] == doc_id]
        labels = {match[2] for match in doc_matches}
        labels -= {"cc-by"} if "cc-by-nc" in labels else set()
        offset_bounds = min(offsets, default=None), max(offsets, default=None)
        label_strings = ",".join(sorted(mentioned_labels)), ",".join(sorted(labels))
        score = max((match[-1] for match in doc_matches), default=0.0)
        expected.append(
            (
                doc_id,
                len(tokenize(text)),
                len(offsets),
                *offset_bounds,
                *label_strings,
                score,
            )
        )
    assert matches
    assert collect_sorted_tuples(
        queries.license_labels(spark, sample_dir), "*"
    ) == sort_rows(expected)


def test_empty_table_and_invalid_templates(spark):
    assert scan_licenses(create_corpus_df(spark, [])).collect() == []
    for templates in ([], [Template("blank", "...")]):
        with pytest.raises(ValueError, match="a word each"):
            scan_licenses(create_corpus_df(spark, []), templates)
