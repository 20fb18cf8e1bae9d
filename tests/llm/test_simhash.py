"""SimHash groups match those from a brute-force pairwise comparison."""

import random
import re

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from lurewatch.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    make_rows_with_edge_cases,
)
from tests.support import create_df, read_table_rows


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(fingerprints, radius: int) -> dict:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_clusters({value for _, value in fingerprints}, 2)

    def get_group_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, v in fingerprints
                if v in groups[value] and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, value, get_group_id(value)) for doc_id, value in fingerprints]


@pytest.fixture(scope="module")
def drifting_rows():
    """Return rows with incremental edits of one text, many duplicates, and unrelated texts."""
    words, texts = generate_text(1, 600).split(), []
    for step in range(40):
        words[step * 13] = f"edit{step}"
        texts.append(" ".join(words))
    duplicates = [generate_text(2, 50)] * 60 + [
        generate_text(2, 50).upper().replace(" ", "\n\t")
    ]
    return make_rows_with_edge_cases(
        [*texts, *duplicates, *(generate_text(n, 30) for n in range(3, 30))]
    )


@pytest.mark.parametrize("width", [1, 3, 5])
@pytest.mark.parametrize("batch_bytes", [8, 2**21])
def test_fingerprints_are_independent_of_chunk_boundaries(
    monkeypatch, width, batch_bytes
):
    monkeypatch.setattr("lurewatch.llm.arrays.BATCH_BYTES", batch_bytes)
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉA éa",
        "a b a b a b a",
        *(generate_text(n, n).title() for n in range(40)),
    ]
    actual = simhash.compute_fingerprints(pa.array(texts), width)
    assert actual.view("uint64").tolist() == [
        reference_fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize(("radius", "segments"), [(0, 2), (2, 1), (2, 16), (3, 5)])
def test_tile_pruning_preserves_connected_components(
    spark, monkeypatch, radius, segments
):
    monkeypatch.setattr("lurewatch.llm.simhash.TILE_ROWS", 8)
    rng = random.Random(radius)
    unsigned = [0, 2**64 - 1, 2**32 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        unsigned.append(rng.choice(unsigned) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {value - 2**63 for value in unsigned} | {0, 1, 3, -1, -2}
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [{"fingerprint": value} for value in fingerprints]
    )
    edges = simhash.find_edges_within_radius(
        fingerprints_df, radius, segments
    ).collect()
    assert find_connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, radius
    )


def test_groups_transitive_matches_duplicates_and_edge_case_rows(
    spark, as_if_large, drifting_rows
):
    actual = collect_sorted_tuples(
        simhash.find_near_duplicate_groups(create_corpus_df(spark, drifting_rows)), "*"
    )
    expected = expected_rows(drifting_rows)
    assert sort_rows(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == sort_rows(expected)
    within_group_xors = [
        a ^ b
        for _, a, group_a in expected
        for _, b, group_b in expected
        if group_a == group_b
    ]
    assert max(map(int.bit_count, within_group_xors)) > 2


def test_deduplication_keeps_one_row_per_group(spark, drifting_rows):
    docs_df = create_corpus_df(spark, drifting_rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    labeled_rows = zip(drifting_rows, expected_rows(drifting_rows), strict=True)
    representatives = {
        row for row, (doc_id, _, group_id) in labeled_rows if doc_id == group_id
    }
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        representatives
    )
    assert_extra_columns_preserved(deduplicated_df, docs_df)


def test_sample_corpus_groups_match_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_rows(rows)
    ]
    assert collect_sorted_tuples(
        queries.simhash_groups(spark, sample_dir), "*"
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(create_corpus_df(spark, [])).collect() == []
