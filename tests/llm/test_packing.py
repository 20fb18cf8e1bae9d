"""Packing assigns each piece exactly once, leaves no gaps, and uses few sequences."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from lurewatch.llm import queries
from lurewatch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from lurewatch.llm.packing_plan import ComplementIndex, pack_best_fit, plan_patterns
from lurewatch.llm.queries import BYTE_TOKENIZER
from lurewatch.llm.tokenizer import TokenizerFile
from tests.llm.support import (
    serialize_token_ids,
    create_corpus_df,
    sort_rows,
    reference_token_ids,
    generate_text,
    collect_sorted_tuples,
    make_rows_with_edge_cases,
)
from tests.support import by_key, collect_rows, read_table_rows


def get_pattern_token_counts(patterns) -> list[int]:
    return sorted(sum(p.lengths.elements()) for p in patterns for _ in range(p.repeats))


def expected_pieces(doc_id: int | None, text: str | None, capacity: int) -> list[tuple]:
    ids = [*reference_token_ids(BYTE_TOKENIZER, text), 2]
    boundaries = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    spans = enumerate(zip(boundaries, boundaries[1:]))
    return [
        (doc_id, piece, start, end - start, serialize_token_ids(ids[start:end]))
        for piece, (start, end) in spans
    ]


def get_sequence_token_counts(assigned_pieces: list[dict], capacity: int) -> list[int]:
    token_counts = defaultdict(int)
    for piece in sorted(assigned_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


def test_complement_index_finds_fewest_available_pieces():
    rng = random.Random(1)
    for _ in range(150):
        lengths = rng.choices(range(1, 25), k=10)
        index = ComplementIndex(Counter(lengths), 40)
        index.add(Counter(lengths[6:]), -1)
        for gap in range(41):
            sizes = [
                k for k in range(4) if gap in map(sum, combinations(lengths[:6], k))
            ]
            complement = index.complement(gap)
            assert (complement is None) == (not sizes)
            if sizes:
                assert (complement.total(), sum(complement.elements())) == (
                    sizes[0],
                    gap,
                )
                assert complement <= Counter(lengths[:6])


def test_plans_preserve_pieces_and_best_fit_matches_reference():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=7), k=rng.randrange(90)
        )
        patterns = plan_patterns(Counter(lengths), capacity)
        planned_lengths = [
            n for p in patterns for n in list(p.lengths.elements()) * p.repeats
        ]
        assert sorted(planned_lengths) == sorted(lengths)
        assert all(count <= capacity for count in get_pattern_token_counts(patterns))

        token_counts = []
        for length in sorted(lengths, reverse=True):
            if candidates := [
                count for count in token_counts if count + length <= capacity
            ]:
                token_counts[token_counts.index(max(candidates))] += length
            else:
                token_counts.append(length)
        assert get_pattern_token_counts(
            pack_best_fit(Counter(lengths), capacity)
        ) == sorted(token_counts)


def test_exact_complements_use_fewer_sequences_than_best_fit_at_scale():
    counts = {40: 2 * 10**12, 30: 4 * 10**12}
    assert plan_patterns(counts, 100) == [(Counter({40: 1, 30: 2}), 2 * 10**12)]
    assert sum(pattern.repeats for pattern in pack_best_fit(counts, 100)) > 2.3 * 10**12


def test_splits_assigns_and_assembles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr("lurewatch.llm.packing.ROWS_PER_BLOCK", 7)
    boundary_texts = [" a" * n for n in (30, 31, 32, 63, 64)]
    rows = make_rows_with_edge_cases(
        [
            *boundary_texts,
            *(generate_text(n, n % 23) for n in range(150)),
            generate_text(0, 9000),
        ]
    )
    pieces_df = split_into_pieces(
        create_corpus_df(spark, rows),
        TokenizerFile.read(BYTE_TOKENIZER),
        2,
        capacity=32,
    )
    extra_columns = dict.fromkeys(["row", "serial", "position", "offset"], lit("extra"))
    assigned_df = assign_pieces_to_sequences(
        pieces_df.withColumns(extra_columns), capacity=32
    )
    expected = [piece for row in rows for piece in expected_pieces(*row, 32)]
    assert collect_sorted_tuples(assigned_df, *pieces_df.columns) == sort_rows(expected)
    assert set(collect_sorted_tuples(assigned_df, "row", "serial", "position")) == {
        ("extra",) * 3
    }

    sequences = by_key(assemble_sequences(assigned_df), "sequence_id")
    assert len(sequences) == len(
        get_sequence_token_counts(collect_rows(assigned_df), 32)
    )
    for piece in collect_rows(assigned_df):
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


def test_sample_corpus_has_high_packing_efficiency(spark, sample_dir):
    assigned_df = queries.packed_pieces(spark, sample_dir)
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for row in read_table_rows(sample_dir, "documents")
        for piece in expected_pieces(row["doc_id"], row["text"], 1024)
    ]
    assert collect_sorted_tuples(
        assigned_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    token_counts = get_sequence_token_counts(collect_rows(assigned_df), 1024)
    assert sum(token_counts) > 0.97 * 1024 * len(token_counts)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_pieces_to_sequences(
            spark.range(1).select(lit(length).cast("long").alias("length")), capacity=8
        )


def test_empty_table(spark):
    pieces_df = split_into_pieces(
        create_corpus_df(spark, []), TokenizerFile.read(BYTE_TOKENIZER), 2
    )
    assert assemble_sequences(assign_pieces_to_sequences(pieces_df)).collect() == []
