"""Test removal of recurring line templates against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict
from math import ceil

import pytest

from lurewatch.llm import queries
from lurewatch.llm.line_templates import (
    TemplateRule,
    drop_template_lines,
    strip_templates,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    make_rows_with_edge_cases,
)
from tests.support import read_table_rows


def reference_line_signature(line: str, rule: TemplateRule) -> tuple:
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = ["<*>" if re.search("[0-9@/]", token) else token for token in tokens]
    if masked.count("<*>") < len(tokens):
        tokens = masked
    return (len(tokens), *tokens[: rule.depth]), tuple(tokens)


def reference_strip_templates(rows: list[tuple], rule: TemplateRule) -> list[tuple]:
    lines_by_text = {text: [] if text is None else text.split("\n") for _, text in rows}
    signatures = {
        line: reference_line_signature(line, rule)
        for lines in lines_by_text.values()
        for line in lines
    }
    distinct_signatures = set(signatures.values())
    support = Counter(
        (leaf, *indexed_token)
        for leaf, tokens in distinct_signatures
        for indexed_token in enumerate(tokens)
    )
    templates = {}
    texts_by_template = defaultdict(set)
    for line, (leaf, tokens) in signatures.items():
        if token_keys := [
            (leaf, *indexed_token) for indexed_token in enumerate(tokens)
        ]:
            min_tokens = ceil(round(len(token_keys) * rule.similarity, 6))
            min_support = sorted(map(support.get, token_keys))[-min_tokens]
            templates[line] = tuple(
                key for key in token_keys if support[key] >= min_support
            )
            if all(token == "<*>" for *_, token in templates[line]):
                templates[line] = tuple(token_keys)
    for text, lines in lines_by_text.items():
        for line in filter(templates.get, lines):
            texts_by_template[templates[line]].add(text)
    recurring = {
        t for t in texts_by_template if len(texts_by_template[t]) >= rule.min_documents
    }
    result = []
    first_text_by_line, whitespace = {}, " \t\r\f\v"
    for _, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line in lines_by_text[text]:
            if len(signatures[line][1]) >= rule.long_tokens and any(
                map(str.isalpha, line)
            ):
                first_text_by_line.setdefault(line.strip(whitespace), text)
    for doc_id, text in rows:
        retained_lines = [
            line for line in lines_by_text[text] if templates.get(line) not in recurring
        ]
        retained_lines = [
            line
            for line in retained_lines
            if first_text_by_line.get(line.strip(whitespace), text) == text
        ]
        cleaned_text = None if text is None else "\n".join(retained_lines)
        result.append(
            (
                doc_id,
                cleaned_text,
                len(lines_by_text[text]),
                len(lines_by_text[text]) - len(retained_lines),
            )
        )
    return sort_rows(result)


def test_generalises_variable_fields_and_preserves_prose(spark):
    def make_page(n: int, include_footers: bool) -> str:
        content_lines = [
            generate_text(n, 12),
            "",
            f"{n} {n * 7} {n + 3}",
            f"The end {generate_text(n, 1)}",
        ]
        # The footers and their addresses are synthetic.
        footer_lines = [
            f"  Posted by {generate_text(n, 1, 'bb')} in the {generate_text(n, 1, 'cc')} forum on 2025-01-{n}\r",
            f"Contact user{n}@mail.example today",
            f"{generate_text(0, 20, 'bb')} {generate_text(n, 1)} {generate_text(1, 20, 'bb')}",
        ]
        rare_lines = ["Only nine pages say this"] if n < 9 else []
        return "\n".join(
            [
                *content_lines[:2],
                *(footer_lines if include_footers else []),
                *content_lines[2:],
                *rare_lines,
            ]
        )

    stripped_df = strip_templates(
        create_corpus_df(spark, [(n, make_page(n, True)) for n in range(10)])
    )
    expected = [(n, make_page(n, False), 3) for n in range(10)]
    assert collect_sorted_tuples(stripped_df, "doc_id", "text", "n_dropped") == expected


def test_random_lines_with_skew_and_edge_cases_match_reference(spark, as_if_large):
    rng = random.Random(4)
    rule = TemplateRule(min_documents=4, similarity=0.6)

    def make_line() -> str:
        return " ".join(
            rng.choices(["a", "a", "b", "c", "d", "7", "8"], k=rng.randrange(9))
        )

    texts = [
        "\n".join([make_line(), "Back to top", make_line(), make_line(), "Back to top"])
        for _ in range(300)
    ]
    rows = make_rows_with_edge_cases(
        [
            *texts,
            "\n".join(generate_text(n, 3) for n in range(20_000)) + "\nBack to top",
        ]
    )
    assert collect_sorted_tuples(
        strip_templates(create_corpus_df(spark, rows), rule), "*"
    ) == reference_strip_templates(rows, rule)


def test_duplicates_count_once_and_keep_first_preserves_first_document(spark):
    duplicate_rows = [
        (n, f"{generate_text(0, 9)}\n{generate_text(1, 9)}") for n in range(5)
    ]
    rows_with_footer = [
        (5, "one\nThe footer"),
        (6, "The footer\ntwo"),
        (7, "The footer\n "),
    ]
    docs_df = create_corpus_df(
        spark,
        [
            *duplicate_rows,
            *rows_with_footer,
            (None, "The footer\nthree"),
            (8, None),
            (9, ""),
        ],
    )
    cleaned_df = drop_template_lines(
        docs_df, TemplateRule(min_documents=2, keep_first=True)
    )
    expected = [
        *duplicate_rows,
        (5, "one\nThe footer"),
        (6, "two"),
        (None, "three"),
        (8, None),
        (9, ""),
    ]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == sort_rows(expected)
    assert_extra_columns_preserved(cleaned_df, docs_df)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    stripped_df = queries.texts_without_templates(spark, sample_dir)
    assert collect_sorted_tuples(stripped_df, "*") == reference_strip_templates(
        rows, TemplateRule()
    )


def test_empty_table(spark):
    assert drop_template_lines(create_corpus_df(spark, [])).collect() == []


@pytest.mark.parametrize(("n_varying", "n_dropped"), [(5, 1), (24, 1), (25, 0)])
def test_similarity_counts_the_tokens_of_a_long_line(spark, n_varying, n_dropped):
    def make_notice(n: int) -> str:
        words = generate_text(0, 80).split()
        for i in range(n_varying):
            words[2 + i * (78 // n_varying)] = "name" + "x" * n
        return " ".join(words)

    stripped_df = strip_templates(
        create_corpus_df(spark, [(n, make_notice(n)) for n in range(10)])
    )
    assert collect_sorted_tuples(stripped_df, "n_dropped") == [(n_dropped,)] * 10


@pytest.mark.parametrize("spare", [False, True])
def test_deduplicates_infrequent_long_lines_keeping_first_text(spark, spare):
    shared_line = generate_text(0, 60)
    unique_line = generate_text(1, 60)
    original = f"{shared_line}\nThank you\nthe end"
    near_duplicate = f"{shared_line}\nThank you\nTHE END"
    rows = [
        (1, original),
        (2, original),
        (3, near_duplicate),
        (None, f"{unique_line}\n{shared_line}\nThank you"),
    ]
    cleaned_df = drop_template_lines(
        create_corpus_df(spark, rows), TemplateRule(spare_near_copies=spare)
    )
    expected_tail = [
        (3, near_duplicate if spare else "Thank you\nTHE END"),
        (None, f"{unique_line}\nThank you"),
    ]
    assert (
        collect_sorted_tuples(cleaned_df, "doc_id", "text") == rows[:2] + expected_tail
    )


def test_drops_mostly_variable_lines_and_preserves_numeric_rows(spark):
    def make_table(n: int) -> str:
        return f"{n} {n + 1} {n + 2}\n{n} 1.5 2.5 3.5 {generate_text(n, 1)}"

    # The log lines are synthetic.
    log_template = (
        "2025-01-{0} 12:00:{0} GET /item/{0} 200\nUpdated 2025-01-{0} 12:{0}\n"
    )
    docs_df = create_corpus_df(
        spark, [(n, log_template.format(10 + n) + make_table(n)) for n in range(10)]
    )
    assert collect_sorted_tuples(strip_templates(docs_df), "doc_id", "text") == [
        (n, make_table(n)) for n in range(10)
    ]
