"""Winnowing matches a reference implementation and satisfies its detection guarantee."""

import random

import pytest
from pyspark.sql.functions import lit

from lurewatch.llm.winnowing import (
    HASH_BASE,
    FINGERPRINT_TYPE,
    MIX_MULTIPLIER,
    Winnower,
    decode_fingerprint,
    jaccard_similarity,
    shared_passages,
    encode_fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    make_rows_with_edge_cases,
)
from tests.support import apply_column_function


def reference_fingerprints(
    text: str | None, winnower: Winnower
) -> list[tuple[int, int]]:
    normalized_chars = [
        (pos, ord(c.lower()[0]) + 1)
        for pos, c in enumerate(text or "")
        if not c.isspace()
    ]
    hashes = []
    for start in range(
        max(len(normalized_chars) - winnower.k + 1, 1) if normalized_chars else 0
    ):
        value = 0
        for _, char_code in reversed(normalized_chars[start : start + winnower.k]):
            value = (value + char_code) * HASH_BASE % 2**64
        hashes.append((value ^ value >> 32) * MIX_MULTIPLIER % 2**64 >> 16)
    selected_indices = {
        min(range(start, len(hashes))[: winnower.window], key=lambda i: (hashes[i], -i))
        for start in range(max(len(hashes) - winnower.window + 1, 1) if hashes else 0)
    }
    return [(hashes[i], normalized_chars[i][0]) for i in sorted(selected_indices)]


def select_fingerprints(text: str, winnower: Winnower) -> list[tuple[int, int]]:
    return list(zip(*(field.tolist() for field in winnower.select(text)), strict=True))


@pytest.mark.parametrize(
    "winnower", [Winnower(1, 1), Winnower(3, 4), Winnower(2, 7), Winnower()]
)
def test_selection_matches_reference_with_ties_and_across_chunks(winnower):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aAb \n😀", k=size)) for size in [*range(70), 110_000]]
    for text in [*texts, *filter(None, EDGE_CASE_TEXTS), "ab" * 50]:
        assert select_fingerprints(text, winnower) == reference_fingerprints(
            text, winnower
        )


def test_ties_select_rightmost_hash():
    assert Winnower(k=2, window=4).select("aaaaaaa")[1].tolist() == [3, 4, 5]


def test_shared_passage_is_detected_at_same_relative_offset():
    winnower = Winnower()
    for seed in range(300):
        passage = generate_text(seed, 20).replace(" ", "")[: winnower.guarantee]
        padding_a, padding_b = generate_text(seed, seed % 11, "bb"), generate_text(
            seed, seed % 7, "cc"
        )
        fingerprints_a = select_fingerprints(padding_a + passage + padding_a, winnower)
        fingerprints_b = select_fingerprints(
            padding_b + passage.upper() + padding_b, winnower
        )
        assert {(h, pos - len(padding_a)) for h, pos in fingerprints_a} & {
            (h, pos - len(padding_b)) for h, pos in fingerprints_b
        }


def test_fingerprints_of_edge_case_rows(spark):
    rows = make_rows_with_edge_cases([generate_text(1, 80), generate_text(2, 12_000)])
    winnower = Winnower()
    fingerprints_df = create_corpus_df(spark, rows).withColumn(
        "marks", winnower.fingerprint("text")
    )
    expected_fingerprints = [
        (doc_id, reference_fingerprints(text, winnower)) for doc_id, text in rows
    ]
    expected = [
        (doc_id, [h for h, _ in pairs], [pos for _, pos in pairs])
        for doc_id, pairs in expected_fingerprints
    ]
    assert collect_sorted_tuples(
        fingerprints_df, "doc_id", "marks.hashes", "marks.positions"
    ) == sort_rows(expected)
    assert (
        create_corpus_df(spark, []).select(winnower.fingerprint("text")).collect() == []
    )


def test_fingerprint_encoding_round_trips_hashes_and_positions():
    padded_texts = (
        " " * gap + generate_text(gap, 9) for gap in (0, 50, 63, 64, 65, 100_000)
    )
    for text in [*filter(None, EDGE_CASE_TEXTS), "".join(padded_texts)]:
        hashes, positions = decode_fingerprint(
            encode_fingerprint(*Winnower().select(text))
        )
        assert list(zip(hashes, positions, strict=True)) == reference_fingerprints(
            text, Winnower()
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    fingerprint = Winnower().fingerprint
    first = generate_text(1, 500)
    second = generate_text(2, 500)

    def compute_similarities(text: str, candidates: list) -> list[float]:
        return apply_column_function(
            spark,
            lambda t: jaccard_similarity(fingerprint(t), fingerprint(lit(text))),
            candidates,
        )

    candidates = [
        (first + second).upper(),
        first + generate_text(3, 500),
        generate_text(1, 500, "bb"),
        None,
    ]
    assert compute_similarities(first + second, candidates) == [
        1,
        pytest.approx(1 / 3, abs=0.05),
        0,
        0,
    ]
    assert compute_similarities("", [None, " "]) == [1, 1]


def reference_jaccard_similarity(text_a: str | None, text_b: str | None) -> float:
    hashes_a, hashes_b = (
        {h for h, _ in reference_fingerprints(text, Winnower())}
        for text in (text_a, text_b)
    )
    return (
        len(hashes_a & hashes_b) / len(hashes_a | hashes_b)
        if hashes_a or hashes_b
        else 1
    )


def test_jaccard_similarity_matches_reference_and_propagates_null_fingerprints(spark):
    fingerprint = Winnower().fingerprint
    text = generate_text(1, 200)
    candidates = [
        text[:prefix_length] + generate_text(prefix_length, 50)
        for prefix_length in range(0, 1400, 100)
    ] + EDGE_CASE_TEXTS
    actual = apply_column_function(
        spark,
        lambda t: jaccard_similarity(fingerprint(t), fingerprint(lit(text))),
        candidates,
    )
    assert actual == pytest.approx(
        [reference_jaccard_similarity(candidate, text) for candidate in candidates]
    )
    null_fingerprint = lit(None).cast(FINGERPRINT_TYPE)
    assert (
        apply_column_function(
            spark,
            lambda t: jaccard_similarity(fingerprint(t), null_fingerprint),
            ["", text],
        )
        == [None] * 2
    )
    assert apply_column_function(
        spark, lambda t: shared_passages(fingerprint(t), null_fingerprint), [text]
    ) == [[]]


def test_shared_passages_are_located_in_both_texts(spark):
    fingerprint = Winnower().fingerprint
    quote_a = generate_text(1, 60)
    quote_b = generate_text(2, 40)
    source_text = f"{quote_a} {generate_text(3, 30, 'bb')} {quote_b}"
    quoting_text = f"{generate_text(4, 9, 'cc')} {quote_b} {generate_text(5, 20, 'cc')} {quote_a} {generate_text(6, 5, 'cc')}"
    passages, empty_text_passages = apply_column_function(
        spark,
        lambda t: shared_passages(fingerprint(t), fingerprint(lit(source_text))),
        [quoting_text, ""],
    )
    assert empty_text_passages == []
    for passage, quote in zip(passages, [quote_b, quote_a], strict=True):
        matched_text = quoting_text[passage["first_from"] : passage["first_to"]]
        assert (
            matched_text == source_text[passage["second_from"] : passage["second_to"]]
        )
        assert matched_text in quote
        assert len(matched_text) > len(quote) - 2 * Winnower().guarantee
