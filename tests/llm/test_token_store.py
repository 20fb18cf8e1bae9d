"""Token ids round-trip exactly through the store, and its index is a minimal perfect hash."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from lurewatch.llm import queries
from lurewatch.llm.arrays import xxhash64
from lurewatch.llm.perfect_hash import find_pilots, assign_groups, compute_slots
from lurewatch.llm.queries import WORD_TOKENIZER
from lurewatch.llm.token_files import TokenStore, published
from lurewatch.llm.token_store import fetch_documents, read_doc_ids, write_store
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
from tests.support import apply_column_function, read_table_rows

EXTREME_KEYS = [-(2**63), -5, 2**63 - 1]


def test_vectorized_xxhash64_matches_spark(spark):
    hashes = xxhash64(np.array([0, *EXTREME_KEYS])).view(np.int64).tolist()
    assert hashes == apply_column_function(
        spark, F.xxhash64, [0, *EXTREME_KEYS], "bigint"
    )


@pytest.mark.parametrize("sizes", [range(1, 80), [100_000]])
def test_perfect_hash_is_minimal_and_collision_free(sizes):
    for n_keys in sizes:
        keys = np.arange(n_keys) * n_keys**3 - 7
        slots = compute_slots(
            keys, find_pilots(keys)[assign_groups(keys, n_keys)], n_keys
        )
        assert sorted(slots) == list(range(n_keys))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([1, 2, 1]))


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_round_trip_over_many_shards(spark, tmp_path, configure, end_id, id_type):
    configure({"spark.sql.adaptive.enabled": False})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    rows = make_rows_with_edge_cases(
        [generate_text(n, n) for n in range(60)] + [generate_text(0, 40_000)]
    )
    rows += [(key, generate_text(key, 5)) for key in EXTREME_KEYS]
    texts = dict(
        sorted(((k, text or "") for k, text in rows if k is not None), reverse=True)
    )
    ids = {
        key: [*reference_token_ids(WORD_TOKENIZER, texts[key]), end_id]
        for key in sorted(texts)
    }
    starts = accumulate(map(len, ids.values()), initial=0)

    store_dir = tmp_path / "token store"
    tokenizer = TokenizerFile.read(WORD_TOKENIZER)
    write_store(
        create_corpus_df(spark, rows[::-1]),
        str(store_dir),
        tokenizer,
        end_id,
        shard_tokens=500,
    )
    shards = sorted(store_dir.glob("shards/*.ids"))
    assert len(shards) > 8
    stored_ids = np.concatenate([np.fromfile(shard, id_type) for shard in shards])
    assert stored_ids.tolist() == sum(ids.values(), [])

    fetched_df = fetch_documents(read_doc_ids(spark, str(store_dir)), str(store_dir))
    expected = [
        (key, start, len(ids[key]), serialize_token_ids(ids[key]))
        for key, start in zip(ids, starts)
    ]
    assert collect_sorted_tuples(fetched_df, "*") == sort_rows(expected)
    requested_df = create_corpus_df(
        spark, [(3, ""), (3, ""), (9, ""), (None, ""), (999, "")]
    )
    assert collect_sorted_tuples(
        fetch_documents(requested_df, str(store_dir)), "doc_id", "n_tokens"
    ) == [(key, len(ids[key])) for key in (3, 9)]

    store = TokenStore.open(str(store_dir))
    assert (store.n_documents, store.n_tokens) == (len(ids), len(stored_ids))
    assert {key: store.get(key).tolist() for key in ids} == ids
    assert all(store.get(key) is None for key in range(1000, 1300))


def test_empty_store_returns_no_documents_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "store")
    tokenizer = TokenizerFile.read(WORD_TOKENIZER)
    assert write_store(create_corpus_df(spark, []), path, tokenizer, 2).get(0) is None
    assert fetch_documents(read_doc_ids(spark, path), path).collect() == []
    with pytest.raises(FileExistsError):
        write_store(create_corpus_df(spark, []), path, tokenizer, 2)


def test_failed_write_preserves_existing_file(tmp_path):
    with published(f"{tmp_path}/shard") as file:
        file.write(b"whole")
    with pytest.raises(InterruptedError), published(f"{tmp_path}/shard") as file:
        file.write(b"wh")
        raise InterruptedError
    assert (tmp_path / "shard").read_bytes() == b"whole"


def test_sample_corpus_checksums_match_reference(spark, sample_dir):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*reference_token_ids(WORD_TOKENIZER, row["text"]), 2]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        )
        start += len(ids)
    assert collect_sorted_tuples(
        queries.stored_token_ids(spark, sample_dir), "*"
    ) == sort_rows(expected)
