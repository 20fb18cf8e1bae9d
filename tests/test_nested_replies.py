"""Tests that reply validation is independent of JSON nesting depth. All replies are synthetic."""

import json
import random

from lurewatch.operators.answers import with_validation
from lurewatch.schemas import GRAPH_FIELDS, GRAPH_LIST_FIELDS, GRAPH_TEXT_FIELDS
from tests.support import make_model_response, create_df, make_reply_json, collect_rows


def validate_replies(spark, texts) -> list[dict]:
    responses_df = create_df(
        spark,
        "model_responses",
        [make_model_response(n, 1, text) for n, text in enumerate(texts)],
    )
    return sorted(
        collect_rows(with_validation(responses_df)), key=lambda row: row["response_id"]
    )


def plain_status(text: str) -> str:
    try:
        graph = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(graph, dict):
        return "not_object"
    if not graph.keys() >= set(GRAPH_FIELDS):
        return "missing_key"
    list_values = [graph[name] for name in GRAPH_LIST_FIELDS]
    text_fields_valid = all(
        isinstance(graph[name], str | None) for name in GRAPH_TEXT_FIELDS
    )
    list_fields_valid = all(
        type(items) is list and set(map(type, items)) <= {str} for items in list_values
    )
    return "valid" if text_fields_valid and list_fields_valid else "wrong_type"


def test_validates_replies_exceeding_parser_depth_limit(spark):
    def nest_json(inner: str, repeats: int = 1100) -> str:
        return '[0, {"]}\\"[": ' * repeats + inner + "}, null]" * repeats

    def with_key(key: str, value: str) -> str:
        return f'{make_reply_json(requested_action="[click]")[:-1]}, "{key}": {value}}}'

    expected_statuses = {
        with_key("extra", nest_json("true")): "valid",
        with_key("extra", "[" * 100_000 + "]" * 100_000): "valid",
        with_key("extra", json.dumps([[{}]] * 100_000)): "valid",
        with_key("extra", nest_json("[1,]")): "not_json",
        with_key("extra", nest_json("[}")): "not_json",
        with_key("extra", nest_json("1" + "\0)" * 9)): "not_json",
        with_key("extra", nest_json("'quoted'")): "not_json",
        with_key("extra", nest_json("1"))[:-700]: "not_json",
        with_key("extra", nest_json("1")) + " []": "not_json",
        "]" * 1500 + "[" * 1500: "not_json",
        with_key("urgency_signals", nest_json("1")): "wrong_type",
        f'{{"extra": {nest_json("1")}}}': "missing_key",
        nest_json("1"): "not_object",
    }
    rows = validate_replies(spark, expected_statuses)
    assert [row["status"] for row in rows] == list(expected_statuses.values())
    assert rows[0]["graph"] == json.loads(make_reply_json(requested_action="[click]"))


def test_incremental_parsing_matches_reference_parser(spark, monkeypatch):
    monkeypatch.setattr("lurewatch.functions.replies._LEVELS_PER_PARSE", 3)
    monkeypatch.setattr("lurewatch.functions.replies._PIECES_PER_CHUNK", 7)
    rng = random.Random(5)

    def generate_value(depth: int):
        if depth == 0 or rng.random() < 0.15:
            return rng.choice([None, True, 1.5, "", "]}", '"[{', "\\"])
        items = [generate_value(depth - 1) for _ in range(rng.choice([0, 1, 1, 2, 2]))]
        return rng.choice([items, {f"[{n}": item for n, item in enumerate(items)}])

    def mutate_text(text: str) -> str:
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", *'[]{},:"1'])
            + text[position + rng.randrange(2) :]
        )

    texts = [
        make_reply_json(**{rng.choice([*GRAPH_FIELDS, *"abcde"]): generate_value(9)})
        for _ in range(500)
    ]
    texts += [mutate_text(text) for text in texts * 4]
    expected = list(map(plain_status, texts))
    assert set(expected) >= {"valid", "not_json", "missing_key", "wrong_type"}
    assert [row["status"] for row in validate_replies(spark, texts)] == expected
