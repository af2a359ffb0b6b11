"""Chat formatting tests. All conversations are synthetic, including the turn injection attempts."""

import random
import re

from pyspark.sql.functions import asc_nulls_last, lit

from tests.llm.texts import get_physical_plan
from wickline.llm.chat import (
    END,
    START,
    format_conversations,
    extract_masked_texts,
    parse_turns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_and_collect(formatted_df):
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns("formatted"),
            "loss": extract_masked_texts("formatted", "loss_spans"),
        }
    )
    return parsed_df.orderBy("conv_id", asc_nulls_last("part")).collect()


def test_applies_minimal_escaping_for_round_trip(spark):
    escaped_by_text = {
        "é & <b>": "é & <b>",
        f"a & {END}": "a & &lt;|im_end|>",
        "&lt;| <|": "&amp;lt;| &lt;|",
    }
    turns_df = spark.createDataFrame(
        [(1, turn, "assistant", text) for turn, text in enumerate(escaped_by_text)],
        TURN_SCHEMA,
    )
    formatted_df = format_conversations(turns_df)
    [row] = formatted_df.collect()
    assert row.formatted == "".join(
        f"{START}assistant\n{text}{END}\n" for text in escaped_by_text.values()
    )
    masked_texts = [
        row.formatted.encode()[start:][:length].decode()
        for start, length in row.loss_spans
    ]
    assert masked_texts == list(escaped_by_text.values())
    assert row.escaped_turns == 2
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(formatted_df))


def test_arbitrary_content_round_trips_without_turn_injection(spark):
    rng = random.Random(1)
    fragments = [
        START,
        END,
        "<",
        "|",
        "<|",
        "&",
        "&amp;",
        "&lt;",
        "&#10;",
        "amp;",
        "\n",
        "assistant",
        "😀",
        "\\",
        "$1 ",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(5)
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    rng.shuffle(rows)
    for messages, row in zip(
        conversations,
        parse_and_collect(
            format_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
        ),
        strict=True,
    ):
        assert list(map(tuple, row.turns)) == messages
        assert row.loss == [text for role, text in messages if role == "assistant"]
        assert row.formatted.count("<|") == 2 * len(messages)


def test_parser_returns_null_for_malformed_turns(spark):
    valid_turn = f"{START}user\nhi{END}\n"
    texts = [
        f"x{valid_turn}",
        f"{valid_turn}x",
        f"{START}user{END}\n",
        f"{START}user\nopen{valid_turn}",
    ]
    parsed = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select(parse_turns("text"))
        .collect()
    )
    assert [row[0] for row in parsed] == [None, [None], [None], [None, ("user", "hi")]]


def test_handles_nulls_ties_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, "user", "z"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        *[(None, 0, None, None)] * 2,
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        {name: lit(1) for name in ("part", "rendered", "span")}
    )
    [row] = parse_and_collect(format_conversations(turns_df, turns_per_part=None))
    assert list(map(tuple, row.turns)) == [
        ("", ""),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "z"),
    ]
    assert row.loss == []
    assert format_conversations(turns_df.limit(0)).count() == 0


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns_df = spark.range(10_000).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "repeat('é', IF(id = 7, 500000, int(id % 50))) AS text",
    )
    parts, [unsplit] = parse_and_collect(
        format_conversations(turns_df)
    ), parse_and_collect(format_conversations(turns_df, turns_per_part=None))
    assert [len(part.turns) for part in parts] == [4096, 4096, 1808]
    assert "".join(part.formatted for part in parts) == unsplit.formatted
    assert [text for part in parts for text in part.loss] == unsplit.loss
