"""Test automaton and index-join dictionary matching against a brute-force substring search."""

import random
import re

import pytest
from pyspark.sql.functions import array, col

from lurewatch.operators.custom_factors import score_with_custom_factors
from lurewatch.operators.dictionaries import searched_texts, with_hits
from lurewatch.sources.catalog import load
from lurewatch.sources.scratch import materialize
from tests.support import (
    by_key,
    create_df,
    get_query_plan,
    get_shuffled_columns,
    read_table_rows,
)

INPUT_SCHEMA = "id int, title string, items array<string>"
DICTIONARY_SCHEMA = "field string, term string, entry int"


@pytest.fixture(params=["automaton", "index join"])
def method(request, monkeypatch) -> str:
    if request.param == "index join":
        monkeypatch.setattr("lurewatch.operators.dictionaries.MAX_AUTOMATON_BYTES", -1)
    return request.param


def collect_hits_by_id(
    spark, rows: list[dict], rules: list[tuple]
) -> dict[int, list[int]]:
    texts_col = searched_texts(title=array("title"), items=col("items")).alias("texts")
    entries = [
        dict(zip(("field", "term", "entry"), rule, strict=True)) for rule in rules
    ]
    dictionary_df = create_df(spark, DICTIONARY_SCHEMA, entries)
    hits_df = with_hits(
        create_df(spark, INPUT_SCHEMA, rows).select("id", texts_col),
        dictionary_df,
        "id",
    )
    return {key: row["hits"] for key, row in by_key(hits_df, "id").items()}


def test_matches_overlapping_terms_of_varying_length(
    spark, method, as_if_large, configure, monkeypatch
):
    monkeypatch.setattr("lurewatch.operators.dictionaries._STRETCH_BYTES", 37)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(8)

    def make_random_text() -> str:
        return "".join(rng.choices("aab \0é😀", k=rng.choice([0, 3, 40, 400])))

    rows = [
        {
            "id": n,
            "title": make_random_text(),
            "items": [make_random_text(), None, make_random_text()],
        }
        for n in range(60)
    ]
    rules = [
        ("title", None, 1),
        ("title", "", 2),
        ("elsewhere", "a", 3),
        (None, "a", 4),
    ]
    for entry in range(5, 800):
        row, length = rng.choice(rows), rng.choice(
            [1, 2, 3, 7, 8, 15, 16, 31, 32, 33, 150]
        )
        # Some sampled terms span two array elements and must not match across that boundary.
        sources = {"title": row["title"], "items": "".join(row["items"][::2])}
        field, source = rng.choice(list(sources.items()))
        rules.append(
            (field, source[rng.randrange(len(source) + 1) :][:length], entry // 2)
        )
    rows += [{"id": 60, "title": None, "items": []}, rows[0]]

    def contains_term(row: dict, field: str, term: str | None) -> bool:
        texts = {"title": [row["title"]], "items": row["items"]}.get(field, [])
        return bool(term) and any(term in (text or "") for text in texts)

    expected = {
        row["id"]: sorted({e for *rule, e in rules if contains_term(row, *rule)})
        for row in rows
    }
    assert collect_hits_by_id(spark, rows, rules) == expected


def test_handles_empty_dictionary_null_arrays_and_empty_input(spark, method):
    rows = [{"id": 1, "title": "a", "items": None}]
    assert collect_hits_by_id(spark, rows, []) == {1: []}
    assert collect_hits_by_id(spark, rows, [("title", "a", 7)]) == {1: [7]}
    assert collect_hits_by_id(spark, [], [("title", "a", 7)]) == {}


def test_partial_matches_are_filtered_before_index_join(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(*args):
        materialized_dfs.append(materialize(*args))
        return materialized_dfs[-1]

    monkeypatch.setattr("lurewatch.operators.dictionaries.MAX_AUTOMATON_BYTES", -1)
    monkeypatch.setattr("lurewatch.operators.dictionaries.materialize", materialize_spy)
    titles = ["the billing office", *["billing offic, illing office"] * 200]
    rows = [{"id": n, "title": title} for n, title in enumerate(titles)]
    hits = collect_hits_by_id(spark, rows, [("title", "billing office", 7)])
    assert hits == dict.fromkeys(range(201), []) | {0: [7]}
    assert sum(df.count() for df in materialized_dfs) < 10


def test_scores_with_large_dictionary_without_shuffling_text(
    spark, sample_dir, method, as_if_large, capsys, written_plans
):
    rng = random.Random(9)
    bodies = {
        row["mail_id"]: row["body_text"].lower()
        for row in read_table_rows(sample_dir, "mails")
    }
    substrings = [body[rng.randrange(len(body) + 1) :][:25] for body in bodies.values()]
    terms = [*substrings, *(f"https://made-up.example/{n}" for n in range(50_000))]
    factors = [
        {
            "factor": f"list_{n:02d}",
            "field_name": "body_text",
            "terms": terms[n::40],
            "weight": -n,
        }
        for n in range(40)
    ]
    mails_df = load(spark, sample_dir, "mails")
    scores_df = score_with_custom_factors(
        mails_df, create_df(spark, "custom_factors", factors)
    )
    plans = get_query_plan(scores_df, capsys) + "".join(written_plans)
    assert plans.count("/mails.parquet") == {"automaton": 1, "index join": 2}[method]
    assert not re.search("body_text|texts#|stretch#", get_shuffled_columns(plans))
    actual = by_key(scores_df, "mail_id")
    assert set(actual) == set(bodies)
    for mail_id, body in bodies.items():
        triggered = [
            f for f in factors if any(map(body.__contains__, filter(None, f["terms"])))
        ]
        assert actual[mail_id]["fired"] == ", ".join(
            factor["factor"] for factor in triggered
        )
        expected_score = actual[mail_id]["base_score"] + sum(
            factor["weight"] for factor in triggered
        )
        assert actual[mail_id]["score"] == expected_score
