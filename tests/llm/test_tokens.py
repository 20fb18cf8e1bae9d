"""Token ids and counts match the tokenizer's output for each unsplit text."""

import json
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lurewatch.llm import arrays, queries
from lurewatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lurewatch.llm.token_counts import count_tokens
from lurewatch.llm.tokenizer import Encoder, TokenizerFile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    sort_rows,
    reference_token_ids,
    generate_text,
    collect_sorted_tuples,
    make_rows_with_edge_cases,
)
from tests.support import read_table_rows

WHITESPACE_CHARS = [char for char in map(chr, range(0x3001)) if char.isspace()]
TEXT_FRAGMENTS = [
    *" \n.,'" * 6,
    *WHITESPACE_CHARS,
    *"asZ7éÉяΣİ×中。😀\u0301\u200b\u180e",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def random_texts() -> list[str | None]:
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(80)))
            for _ in range(1500)
        ),
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@pytest.mark.parametrize("batch_bytes", [16, 2**21])
def test_splitting_preserves_token_ids(monkeypatch, name, batch_bytes):
    monkeypatch.setattr("lurewatch.llm.arrays.BATCH_BYTES", batch_bytes)
    monkeypatch.setattr("lurewatch.llm.tokenizer.MAX_KNOWN_WORDS", 500)
    texts = random_texts()
    encoder = Encoder(TokenizerFile.read(name))
    expected = [reference_token_ids(name, text) for text in texts]
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:], end_id=2)
    assert encoder.backend.splits_at_words
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*e, 2] for e in expected
    ]
    assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


def test_batches_are_balanced_by_bytes_and_lossless(monkeypatch):
    monkeypatch.setattr("lurewatch.llm.arrays.BATCH_BYTES", 1000)
    texts = [
        generate_text(1, 5000),
        None,
        *(generate_text(n, n % 9) for n in range(900)),
        "中文。\n" * 900,
    ]
    reassembled, batch_sizes = [b""] * len(texts), []
    for row_indices, batch in arrays.iter_text_chunks(pa.array(texts)):
        batch_sizes.append(sum(map(len, batch.to_pylist())))
        for row_index, fragment in zip(row_indices, batch.to_pylist(), strict=True):
            reassembled[row_index] += fragment
    assert reassembled == [(text or "").encode() for text in texts]
    assert all(1000 <= size <= 1125 for size in batch_sizes[:-1])


@pytest.mark.parametrize(
    "pre_tokenizer",
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": True,
            "trim_offsets": True,
            "use_regex": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
        None,
    ],
)
def test_tokenizer_without_safe_boundaries_encodes_unsplit_texts(pre_tokenizer):
    definition = json.loads(TokenizerFile.read(BYTE_TOKENIZER).content)
    content = json.dumps(definition | {"pre_tokenizer": pre_tokenizer})
    encoder = Encoder(TokenizerFile(".json", content.encode()))
    texts = random_texts()[1:200]
    expected = Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)
    assert not encoder.backend.splits_at_words
    assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


def test_sentencepiece_models():
    tokenizer_file = TokenizerFile.read("piece_bpe_32k.model")
    texts = random_texts()[1:200]
    expected = SentencePieceProcessor(model_proto=tokenizer_file.content).encode(texts)
    assert Encoder(tokenizer_file).lengths(pa.array(texts)).tolist() == list(
        map(len, expected)
    )


def test_counts_for_edge_case_rows_and_at_token_limit(spark):
    rows = make_rows_with_edge_cases(
        ["a " * 2048, "a " * 2049, generate_text(1, 300) * 1500, "x" * 30_000]
    )
    counts_df = count_tokens(
        create_corpus_df(spark, rows), TokenizerFile.read(WORD_TOKENIZER)
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n := len(reference_token_ids(WORD_TOKENIZER, text)),
            n > 2048,
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(counts_df, "*") == sort_rows(expected)
    assert [over_limit for *_, over_limit in expected[:2]] == [False, True]


def test_sample_corpus_counts_match_reference(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = [
        (row["doc_id"], len(reference_token_ids(WORD_TOKENIZER, row["text"])))
        for row in docs
    ]
    counts_df = queries.token_counts(spark, sample_dir)
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == sort_rows(expected)


def test_empty_table(spark):
    assert (
        count_tokens(
            create_corpus_df(spark, []), TokenizerFile.read(WORD_TOKENIZER)
        ).collect()
        == []
    )
