"""Grammar-based run detection matches a brute-force search over all periods and positions."""

import re
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lurewatch.llm.arrays import lengths_to_offsets
from lurewatch.llm.grammar import build_re_pair_grammar
from lurewatch.llm.periodic_runs import (
    collapse_repetitions,
    find_runs,
    longest_run,
    compute_runs,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    make_rows_with_edge_cases,
)

# Texts with a small vocabulary and nested repetitions.
TEXTS = st.recursive(
    st.lists(st.integers(0, 3), max_size=6),
    lambda part: st.builds(
        lambda unit, n, suffix: (unit * n + suffix)[:150], part, st.integers(1, 5), part
    ),
    max_leaves=8,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return the (start, length, period) of each run, found by brute force."""
    min_periods = {}
    words = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // 2 + 1):
        matches = words[:-period] == words[period:]
        start = 0
        for is_match, group in groupby(
            matches.tolist() if matches.sum() >= period else []
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_words, 2 * period):
                min_periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_positions = {
        pos
        for start, size, period in runs
        for pos in range(start + period, start + size)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def flatten_with_offsets(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        4 * text_index + word for text_index, text in enumerate(texts) for word in text
    ]
    return np.array(ids, np.int64), lengths_to_offsets([len(text) for text in texts])


def assert_runs_match_reference(texts: list[list[int]], min_words: int) -> None:
    ids, offsets = flatten_with_offsets(texts)
    expected = [
        (offset + start, offset + start + length, period)
        for offset, text in zip(offsets, texts, strict=False)
        for start, length, period in reference_runs(text, min_words)
    ]
    assert list(zip(*compute_runs(ids, offsets, min_words), strict=True)) == expected


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4), st.sampled_from([2, 5, 12]))
def test_nested_repeats(texts, min_words):
    assert_runs_match_reference(texts, min_words)


def test_highly_repetitive_texts_match_reference(monkeypatch):
    monkeypatch.setattr("lurewatch.llm.periodic_runs.TRIALS_PER_STEP", 100)
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 1500:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [number.bit_count() % 2 for number in range(3000)]
    random_bits = np.random.default_rng(0).integers(2, size=2000).tolist()
    increasing_runs = [
        word for run_length in range(50) for word in [0] * run_length + [1]
    ]
    assert_runs_match_reference(
        [
            fibonacci,
            thue_morse,
            random_bits,
            increasing_runs,
            [0] * 500 + [1] + [0] * 500,
        ],
        4,
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_grammar_derives_input_texts(texts):
    ids, offsets = flatten_with_offsets(texts)
    grammar = build_re_pair_grammar(ids, offsets)
    split_points = []
    for rule, pos in zip(grammar.used, grammar.used_at, strict=True):
        expansion = ids[grammar.begins[rule] : grammar.ends[rule]]
        assert np.array_equal(ids[pos : pos + len(expansion)], expansion)
        split_points.append(pos + grammar.borders[rule] - grammar.begins[rule])
    assert sorted(split_points) == [
        pos for start, end in pairwise(offsets) for pos in range(start + 1, end)
    ]


def test_periodic_text_has_small_grammar():
    ids = np.tile(np.arange(50), 2000)
    assert len(build_re_pair_grammar(ids, np.array([0, len(ids)])).begins) < 100


def test_finds_and_collapses_runs_in_known_example(spark):
    text = "Well,\n" + "no " * 12 + "and  so\ton " * 4 + "and that is all all all"
    runs_df = find_runs(create_corpus_df(spark, [(1, text)])).withColumn(
        "longest", longest_run(col("runs"))
    )
    [row] = runs_df.collect()
    assert (row.runs, row.longest) == ([(1, 12, 1), (13, 13, 3)], (13, 13, 3))
    assert (row.n_words, row.n_dropped) == (31, 21)
    assert row.collapsed == "Well, no and so on that is all all all"


def test_edge_case_rows_are_processed_independently_without_shuffle(spark, as_if_large):
    repeated_text = f"{generate_text(1, 700)} " * 2
    rows = make_rows_with_edge_cases(
        [
            "a " * 6,
            "a " * 6,
            "a A " * 6,
            "😀 x " * 12,
            repeated_text,
            repeated_text[:-2],
        ]
    )
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        runs = reference_runs(words)
        collapsed_words = reference_collapse_runs(words, runs)
        run_dicts = [
            dict(zip(("start", "length", "period"), run, strict=True)) for run in runs
        ]
        expected.append(
            (
                doc_id,
                len(words),
                run_dicts,
                len(words) - len(collapsed_words),
                " ".join(collapsed_words),
            )
        )
    runs_df = find_runs(create_corpus_df(spark, rows))
    assert collect_sorted_tuples(runs_df, "*") == sort_rows(expected)
    assert "Exchange" not in runs_df._jdf.queryExecution().executedPlan().toString()


def test_collapse_repetitions_preserves_whitespace_and_extra_columns(
    spark, as_if_large
):
    def reference_collapse_text(text: str | None) -> str | None:
        parts = re.findall(r"\s*\S+|\s+\Z", text or "", re.ASCII)
        return text and "".join(
            reference_collapse_runs(parts, reference_runs(split_words(text)))
        )

    menu = "  Menu:\n" + "\tnext  page\r\n" * 7 + "\nThe end. "
    nested = ("é " * 13 + "😀\n") * 3
    rows = make_rows_with_edge_cases(
        [menu, nested, "a " * 11 + "a", "a", f"{generate_text(1, 300)}\n" * 2]
    )
    docs_df = create_corpus_df(spark, [*rows, (99, "ha " * 800_000 + "ho")])
    collapsed_df = collapse_repetitions(docs_df)
    expected = [(doc_id, reference_collapse_text(text)) for doc_id, text in rows] + [
        (99, "ha ho")
    ]
    assert collect_sorted_tuples(collapsed_df, "doc_id", "text") == sort_rows(expected)
    assert reference_collapse_text(menu) == "  Menu:\n\tnext  page\r\n\nThe end. "
    assert_extra_columns_preserved(collapsed_df, docs_df)
    assert (
        "Exchange" not in collapsed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collapse_repetitions(create_corpus_df(spark, [])).collect() == []


def test_very_long_texts(spark):
    base_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, "ha " * 300_000 + "ho " + "ha " * 300_000),
        (2, f"{base_text} {base_text} 0"),
    ]
    runs_df = find_runs(create_corpus_df(spark, rows)).withColumn(
        "longest", longest_run(col("runs"))
    )
    short_period, long_period = runs_df.orderBy("doc_id").collect()
    assert (short_period.runs, short_period.collapsed) == (
        [(0, 300_000, 1), (300_001, 300_000, 1)],
        "ha ho ha",
    )
    assert short_period.longest == short_period.runs[0]
    assert (long_period.runs, long_period.collapsed) == (
        [(0, 400_001, 200_000)],
        base_text,
    )


def test_empty_table_and_invalid_min_words(spark):
    assert find_runs(create_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        find_runs(create_corpus_df(spark, []), min_words=1)
