"""Each corpus pipeline stage passes its output to the next stage."""

import corpus_pipeline
from lurewatch.llm.queries import BYTE_TOKENIZER
from lurewatch.sources.scratch import materialize
from tests.llm.support import (
    serialize_token_ids,
    assert_extra_columns_preserved,
    create_corpus_df,
    reference_token_ids,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import by_key, collect_rows, write_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"
)


def write_tables(data_dir, rows: list[tuple], items: list[str]) -> str:
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": len(text or ""),
            "row": "extra",
        }
        for doc_id, text, lang in rows
    ]
    write_rows(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, docs)
    benchmark = [{"item_id": n, "text": text} for n, text in enumerate(items)]
    write_rows(data_dir / "benchmark.parquet", "item_id bigint, text string", benchmark)
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_item = generate_text(500, 30)
    footer = "\nPage {} of the made-up archive"
    clean_texts = {n: generate_text(n, 40 + 70 * n) for n in range(12)} | {
        None: generate_text(20, 50)
    }
    rows = [
        (n, text + footer.format(n or 0), "aa" if n else None)
        for n, text in clean_texts.items()
    ]
    rows += [
        rows[3],
        (20, None, "aa"),
        (21, "404 ...", "aa"),
        (22, footer.format(9), "aa"),
        (23, clean_texts[5].upper(), "aa"),
        (
            24,
            f"{generate_text(24, 90)} {benchmark_item.replace(benchmark_item.split()[8], 'changed')}",
            "aa",
        ),
    ]
    data_dir = write_tables(tmp_path, rows, [benchmark_item])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, removed_ids = docs_df.dtypes, []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_ids, docs_df = set(collect_sorted_tuples(docs_df, "doc_id")), materialize(
            stage(spark, docs_df, data_dir), name
        )
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in input_ids
                - set(collect_sorted_tuples(docs_df, "doc_id"))
            )
        )
        assert docs_df.dtypes == input_dtypes
    assert removed_ids == [[20, 21], [22], [23], [24]]
    clean_texts[0] += footer.format(0)
    actual = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in by_key(docs_df, "doc_id").items()
    }
    assert actual == {doc_id: (text, len(text)) for doc_id, text in clean_texts.items()}

    pieces = collect_rows(
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, data_dir).orderBy(
            "piece"
        )
    )
    for doc_id, text in clean_texts.items():
        ids = b"".join(piece["ids"] for piece in pieces if piece["doc_id"] == doc_id)
        assert ids == serialize_token_ids(
            [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        )


def test_boilerplate_removal_leaves_near_duplicates_intact(spark):
    lines = [generate_text(n, 30) for n in range(8)]
    edited_lines = [*lines[:7], lines[7].replace(" ", " new words ", 6)]
    quoting_lines = [generate_text(20, 100), lines[0]]
    texts = ["\n".join(doc_lines) for doc_lines in (lines, edited_lines, quoting_lines)]
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, create_corpus_df(spark, list(enumerate(texts))), ""
    )
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, texts[1]),
        (2, quoting_lines[0]),
    ]


def test_very_long_near_duplicates_and_column_name_collisions(
    spark, tmp_path, as_if_large
):
    long_text = "\n".join(generate_text(n, 3000) for n in range(20))
    rows = [
        (1, long_text, "aa"),
        (2, long_text.replace(" ", " edited ", 1), "aa"),
        (3, generate_text(50, 9), "aa"),
    ]
    docs_df = input_df = create_corpus_df(spark, rows)
    data_dir = write_tables(tmp_path, [], [generate_text(60, 20)])
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert_extra_columns_preserved(docs_df, input_df)
    assert collect_sorted_tuples(docs_df, "doc_id", "text", "lang") == [
        rows[0],
        rows[2],
    ]
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).filter(
        "doc_id = 1"
    )
    n_tokens = sum(length for (length,) in collect_sorted_tuples(pieces_df, "length"))
    assert n_tokens == len(reference_token_ids(BYTE_TOKENIZER, long_text)) + 1


def test_empty_corpus_passes_through_every_stage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "lurewatch.sources.scratch._shared_folder", lambda _: f"{tmp_path}/shared"
    )
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)
    assert packed_df.isEmpty()
    [success_marker] = tmp_path.glob("shared/lurewatch/*/_SUCCESS")
    assert success_marker.parent.name.startswith("best_fit_packing")
