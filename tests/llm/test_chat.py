"""Round-trip tests for conversation formatting. All turns and links are synthetic."""

import random

import pytest
from pyspark.sql.functions import asc_nulls_last, lit

from lurewatch.llm import chat
from tests.support import create_df, collect_rows

PART_SCHEMA = ", ".join(f"{name}: {ddl}" for name, ddl in chat.PART_FIELDS.items())
TURN_SCHEMA = "conv_id bigint, turn bigint, role string"

ADVERSARIAL_FRAGMENTS = [
    "<",
    "\\",
    "/",
    ">",
    "turn",
    "role",
    "image",
    "\n",
    "$1",
    "😀",
    "a ",
    chat.TURN_START,
    chat.ROLE_END,
    chat.TURN_END,
    "<image 1>",
    "<\\turn>",
]


def create_turns_df(spark, rows: list[tuple], content_ddl: str = "text string"):
    columns = ("conv_id", "turn", "role", content_ddl.split()[0])
    turns_df = create_df(
        spark,
        f"{TURN_SCHEMA}, {content_ddl}",
        [dict(zip(columns, row, strict=True)) for row in rows],
    )
    return turns_df.withColumns(
        dict.fromkeys(["section", "rank", "part", "start"], lit("extra"))
    )


def round_trip_turns(spark, rows: list[tuple], **options) -> list[dict]:
    records_df = chat.format_conversations(
        chat.add_text_parts(create_turns_df(spark, rows)), **options
    )
    parsed_columns = {
        "turns": chat.parse_turns(records_df.formatted),
        "trained": chat.extract_loss_texts(records_df.formatted, records_df.loss_spans),
    }
    return collect_rows(
        records_df.withColumns(parsed_columns).orderBy(
            "conv_id", asc_nulls_last("section")
        )
    )


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Is <image 1> this?"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "Yes."},
        {"type": "image", "width": -1},
    ]
    edge_case_parts = [
        None,
        {"type": "video", "text": "clip"},
        {"type": "audio", "seconds": float("nan")},
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "tool", edge_case_parts),
    ]
    rows += [(1, 3, "user", None), (1, 4, "assistant", [])]
    turns_df = create_turns_df(spark, rows, f"parts array<struct<{PART_SCHEMA}>>")
    [record] = collect_rows(chat.format_conversations(turns_df))
    assert record["formatted"] == (
        "<turn><role>user</role>Is <\\image 1> this?\n<image 1>\n<audio 2></turn>\n"
        "<turn><role>assistant</role><document 3>\nYes.\n<image 4></turn>\n"
        "<turn><role>tool</role>\nclip\n<audio 5></turn>\n"
        "<turn><role>user</role></turn>\n"
        "<turn><role>assistant</role></turn>\n"
    )

    def get_span_text(span: dict) -> str:
        return record["formatted"][span["start"] :][: span["length"]]

    assert list(map(get_span_text, record["loss_spans"])) == ["Yes.", ""]
    assert [
        (get_span_text(a), a["number"], a["uri"], a["tokens"])
        for a in record["attachments"]
    ] == [
        ("<image 1>", 1, "a.png", 6),
        ("<audio 2>", 2, "b.wav", 38),
        ("<document 3>", 3, "c.pdf", 1536),
        ("<image 4>", 4, None, 256),
        ("<audio 5>", 5, None, 25),
    ]
    assert (record["n_turns"], record["expanded_tokens"]) == (
        5,
        1861 + (5 + 1 + 1) + 5 * 4,
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(6)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(8)))

    rows = [
        (
            n // 5,
            n % 5,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(2000)
    ]
    records = round_trip_turns(spark, rng.sample(rows, len(rows)))
    turns = [
        (turn["role"], turn["text"]) for record in records for turn in record["turns"]
    ]
    assert turns == [row[2:] for row in rows]
    loss_texts = [text for record in records for text in record["trained"]]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize(
    ("turns_per_record", "sections"),
    [
        (None, [(None, None, 1), (1, None, 7)]),
        (7, [(None, None, 1), (1, None, 7)]),
        (3, [(None, None, 1), (1, 0, 3), (1, 1, 3), (1, 2, 1)]),
    ],
)
def test_handles_nulls_ties_duplicates_and_long_turns(
    spark, as_if_large, turns_per_record, sections
):
    long_text = "é<" * 500_000
    rows = [
        (None, 0, "user", "no id"),
        (1, 0, None, None),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, 1, "user", "a"),
        (1, 2, "assistant", long_text),
        (1, None, "user", "no number"),
    ]
    records = round_trip_turns(spark, rows[::-1], turns_per_record=turns_per_record)
    assert [(r["conv_id"], r["section"], r["n_turns"]) for r in records] == sections
    turns = [
        (turn["role"], turn["text"]) for record in records for turn in record["turns"]
    ]
    assert turns == [(role or "", text or "") for _, _, role, text in rows]
    assert [text for record in records for text in record["trained"]] == [
        "a",
        "b",
        "b",
        long_text,
    ]


def test_long_or_sparsely_numbered_conversations_are_not_split_by_default(spark):
    turn_numbers = {None: range(3000), 1: [255, 256], 2: [-5, 1000, 2**62]}
    rows = [
        (conv_id, n, "user", f"turn {n}")
        for conv_id, numbers in turn_numbers.items()
        for n in numbers
    ]
    texts = [
        [turn["text"] for turn in record["turns"]]
        for record in round_trip_turns(spark, rows)
    ]
    assert texts == [
        [f"turn {n}" for n in numbers] for numbers in turn_numbers.values()
    ]
    split_records = round_trip_turns(spark, rows, turns_per_record=256)
    assert [record["n_turns"] for record in split_records] == [256] * 11 + [184, 2, 3]


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    chat.format_conversations(
        chat.add_text_parts(create_turns_df(spark, [(1, 0, "user", "")]))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_empty_table(spark):
    assert round_trip_turns(spark, []) == []
