"""Test that spaced-seed matching finds exactly the same overlaps as brute-force alignment."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from lurewatch.llm import queries
from lurewatch.llm.decontamination import (
    OverlapRule,
    build_contamination_report,
    drop_contaminated,
    get_skipped_items,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    make_rows_with_edge_cases,
)
from tests.support import by_key, create_df, read_table_rows


def create_benchmark_df(spark, texts: list[str | None]):
    rows = [
        {"item_id": n, "text": text, "seed": "extra"} for n, text in enumerate(texts)
    ]
    return create_df(spark, "item_id bigint, text string, seed string", rows)


def reference_has_overlap(text: str | None, item: str) -> bool:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    matches_by_offset = defaultdict(list)
    for item_pos, item_word in enumerate(item_words):
        for doc_pos in (i for i, word in enumerate(doc_words) if word == item_word):
            matches_by_offset[doc_pos - item_pos].append(item_pos)
    return any(
        b - a < 13
        for positions in matches_by_offset.values()
        for a, b in zip(positions, positions[10:])
    )


def replace_words(text: str, positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def test_detects_overlap_with_up_to_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (n, f"{generate_text(n, n % 4, 'bb')} {replace_words(item, positions)}")
        for n, positions in enumerate(substitutions)
    ]
    report_df = build_contamination_report(
        create_corpus_df(spark, rows), create_benchmark_df(spark, [item])
    )
    expected = [(n, len(positions) <= 2) for n, positions in enumerate(substitutions)]
    assert collect_sorted_tuples(report_df, "doc_id", "contaminated") == sort_rows(
        expected
    )


def test_matches_reference_on_random_edits_in_long_and_edge_case_texts(
    spark, as_if_large, capsys
):
    rng = random.Random(3)
    items = [generate_text(n, 14 + 5 * n) for n in range(6)]
    texts = [items[0]]
    for n in range(120):
        passage = replace_words(
            rng.choice(items), rng.sample(range(16), rng.randrange(5))
        )
        passage = " ".join(passage.split()[rng.randrange(3) : rng.randint(12, 17)])
        texts.append(
            f"{generate_text(n, 495 + n % 25, 'bb')} {passage} {generate_text(n, n % 3, 'cc')}"
        )
    rows = make_rows_with_edge_cases(
        [*texts, f"{generate_text(0, 100_000, 'bb')} {items[1]}"]
    )
    docs_df = create_corpus_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, [*items, None, ""])
    overlap_flags = [
        any(reference_has_overlap(text, item) for item in items) for _, text in rows
    ]
    assert 30 < sum(overlap_flags) < 100

    report_df = build_contamination_report(docs_df, benchmark_df)
    expected = [
        (doc_id, has_overlap)
        for (doc_id, _), has_overlap in zip(rows, overlap_flags, strict=True)
    ]
    assert collect_sorted_tuples(report_df, "doc_id", "contaminated") == sort_rows(
        expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    expected_clean = [
        row
        for row, has_overlap in zip(rows, overlap_flags, strict=True)
        if not has_overlap
    ]
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        expected_clean
    )
    assert_extra_columns_preserved(clean_df, docs_df)


def test_reports_spans_for_normalized_text_and_short_or_duplicate_items(spark):
    long = generate_text(1, 20)
    short = generate_text(2, 8)
    tiny = generate_text(3, 6)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E10)))
    texts = [
        f"x y {long.upper().replace(' ', ',\n ')}! z",
        short,
        replace_words(short, [3]),
        tiny,
    ]
    docs_df = create_corpus_df(spark, list(enumerate([*texts, f"文字{cjk_text}"])))
    benchmark_df = create_benchmark_df(spark, [long, long, short, tiny, cjk_text])
    report = by_key(build_contamination_report(docs_df, benchmark_df), "doc_id")
    overlaps = [[tuple(o.values()) for o in report[n]["overlaps"]] for n in range(5)]
    duplicate_item_overlaps = [(0, 2, 21, 13), (1, 2, 21, 13)]
    assert overlaps == [
        duplicate_item_overlaps,
        [(2, 0, 7, 8)],
        [],
        [(3, 0, 5, 6)],
        [(4, 2, 17, 13)],
    ]


def test_short_items_require_full_match_and_items_below_min_words_are_skipped(spark):
    benchmark_df = create_benchmark_df(
        spark, ["What is the capital of Peru?", "Yes or no?", None]
    )
    texts = [
        "Quiz: what is the capital of Peru",
        "What is the capital of Chad? Yes or no?",
    ]
    docs_df = create_corpus_df(spark, list(enumerate(texts)))
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df), "doc_id"
    ) == [(1,)]
    assert collect_sorted_tuples(
        get_skipped_items(benchmark_df), "item_id", "n_words"
    ) == [(1, 3), (2, 0)]
    assert drop_contaminated(docs_df, benchmark_df, OverlapRule(min_words=3)).isEmpty()


def test_reports_all_items_sharing_a_passage(spark):
    shared_passage = generate_text(1, 60)
    benchmark_df = create_benchmark_df(
        spark, [f"{generate_text(n, 20, 'bb')} {shared_passage}" for n in range(3)]
    )
    docs_df = create_corpus_df(spark, [(7, " ".join(shared_passage.split()[25:40]))])
    assert collect_sorted_tuples(
        build_contamination_report(docs_df, benchmark_df), "overlaps.item_id"
    ) == [([0, 1, 2],)]


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapRule(window=11, substitutions=2, masks=("###-#",))
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("######",))


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    expected = [
        (row["doc_id"], any(reference_has_overlap(row["text"], item) for item in items))
        for row in read_table_rows(sample_dir, "documents")
    ]
    report_df = queries.benchmark_overlaps(spark, sample_dir)
    assert collect_sorted_tuples(report_df, "doc_id", "contaminated") == sort_rows(
        expected
    )


def test_empty_tables(spark):
    assert build_contamination_report(
        create_corpus_df(spark, []), create_benchmark_df(spark, [generate_text(1, 20)])
    ).isEmpty()
    docs_df = create_corpus_df(spark, [(1, generate_text(1, 20))])
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [])).count() == 1
