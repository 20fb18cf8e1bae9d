"""Tests for joining results without a corpus shuffle, ASCII lowercasing and neighbour lookup."""

import pytest
from pyspark.sql.functions import lit

from lurewatch.llm.documents import (
    ascii_lower,
    select_key_and_text,
    join_document_results,
)
from lurewatch.llm.neighbours import add_next_text
from lurewatch.sources.scratch import materialize
from tests.llm.support import create_corpus_df, sort_rows, collect_sorted_tuples
from tests.support import apply_column_function, find_plan_nodes


@pytest.mark.parametrize(
    ("how", "n_rows"), [("left", 5000), ("left_anti", 4950), ("inner", 50)]
)
def test_unmatched_documents_are_not_shuffled(
    spark, as_if_large, configure, how, n_rows
):
    configure({"spark.sql.adaptive.enabled": False})
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "repeat(string(id), 9) AS text"
    )
    results_df = select_key_and_text(docs_df.filter("doc_id % 100 = 0")).select(
        "document", lit(1)
    )
    joined_df = join_document_results(
        docs_df, materialize(results_df.toDF("document", "found"), "findings"), how
    )
    assert len({row.row.doc_id for row in joined_df.collect()}) == n_rows
    [docs_exchange] = (
        n
        for n in find_plan_nodes(joined_df, "Exchange")
        if "row#" in n.output().toString()
    )
    assert 50 <= docs_exchange.metrics().apply("shuffleRecordsWritten").value() < 55


def test_ascii_lower_only_changes_ascii_letters(spark):
    texts = ["Plain ASCII", "\N{KELVIN SIGN}K ÉİX", "", None]
    assert apply_column_function(spark, ascii_lower, texts) == [
        "plain ascii",
        "\N{KELVIN SIGN}k Éİx",
        "",
        None,
    ]


@pytest.mark.parametrize("n_rows", [0, 1, None])
def test_pairs_each_document_with_previous_text_with_wraparound(spark, n_rows):
    ids = [
        -(2**63),
        -65,
        -1,
        None,
        0,
        63,
        63,
        63,
        64,
        *range(100, 300),
        10**9,
        2**63 - 1,
    ]
    texts = ["z" * 10**6, None, "", *(f"text {n}" for n in range(3, len(ids)))]
    rows = list(zip(ids, texts, strict=True))[:n_rows]
    expected = [
        (doc_id, text or "", rows[i - 1][1] or "")
        for i, (doc_id, text) in enumerate(rows)
    ]
    assert collect_sorted_tuples(
        add_next_text(create_corpus_df(spark, rows[::-1])), "*"
    ) == sort_rows(expected)
