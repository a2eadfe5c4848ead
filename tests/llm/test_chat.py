"""Tests for conversation formatting and parsing. All turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from graphlift.llm.chat import (
    Template,
    audit_conversations,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm.texts import EDGE_CASE_TEXTS, get_executed_plan
from tests.support import assert_rows, make_df, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKETED_TEMPLATE = Template("[ROLE]", "[SAYS]", "[ALSO]", "</s>")
TEXT_FRAGMENTS = [
    "<|turn|>",
    "<|text|>",
    "<|part|>",
    "<|end|>",
    "</s>",
    "[INST]",
    "[SAYS]",
    "<",
    "[",
    "&",
]
TEXT_FRAGMENTS += ["#", "60;", "&#60;", "&#38;", "|end|>", "\n", "📦", " a"]


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 7, "assistant", "b📦"),
        (1, 2, "user", "</s>"),
        (1, 9, "assistant", "c & <d>"),
    ]
    formatted_df = format_conversations(make_df(spark, TURNS_SCHEMA, rows))
    text = "<|turn|>user<|text|>&#60;/s><|end|><|turn|>assistant<|text|>b📦<|part|>c & <d><|end|>"
    assert_rows(
        formatted_df, [(1, 0, text, ((text.index("b"), 2), (text.index("c"), 7)))]
    )
    plan = get_executed_plan(formatted_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("template", [Template(), BRACKETED_TEMPLATE])
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(0)

    def make_random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("assistant", text) for text in EDGE_CASE_TEXTS[1:]]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    )
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns("text", template),
        extract_loss_text("text", "loss_spans", template),
        col("text").contains("[INST]"),
    )
    expected = [
        (
            conv_id,
            tuple(turns),
            "".join(text for role, text in turns if role == "assistant"),
            False,
        )
        for conv_id, turns in conversations.items()
    ]
    assert_rows(parsed_df, expected)


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, 1, "b", "y"),
        (None, 1, "a", "z"),
        (None, 1, "a", "z"),
        (None, 0, None, None),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, [*rows, (None, None, "a", "late")])
    turns_df = turns_df.withColumns(
        dict.fromkeys(("segment", "blocks", "loss_spans"), lit(5))
    )
    parsed_df = format_conversations(turns_df).select(
        "conv_id", "segment", parse_turns("text")
    )
    numbered_turns = (("", ""), ("a", "z"), ("a", "z"), ("b", "y"))
    assert_rows(parsed_df, [(None, 0, numbered_turns), (None, None, (("a", "late"),))])
    assert_rows(format_conversations(turns_df.limit(0)), [])


def test_splits_long_conversation_into_segments(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(5_000)]
    formatted_df = format_conversations(make_df(spark, TURNS_SCHEMA, rows))
    parsed_df = formatted_df.select("segment", parse_turns("text"))
    segments = [turns for _, turns in sorted(collect_rows(parsed_df))]
    assert max(map(len, segments)) == 1024
    assert [turn for turns in segments for turn in turns] == [row[2:] for row in rows]


def test_merges_consecutive_same_role_turns_across_segments(spark):
    turns = [(0, "user", "a"), (1023, "assistant", "b"), (1024, "assistant", "")]
    turns += [(9000, "assistant", "c"), (9001, "user", "d"), (None, "user", "e")]
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(conv_id, *turn) for conv_id in (1, None) for turn in turns],
    )
    parsed_df = format_conversations(turns_df).select(
        "conv_id",
        "segment",
        "text",
        extract_loss_text("text", "loss_spans"),
        parse_turns("text")["role"],
    )
    first_segment_text = "<|turn|>user<|text|>a<|end|><|turn|>assistant<|text|>b"
    segments = [
        (0, first_segment_text, "b", ("user", "assistant")),
        (1, "<|part|>", "", (None,)),
        (8, "<|part|>c<|end|><|turn|>user<|text|>d", "c", (None, "user")),
        (None, "<|part|>e<|end|>", "", (None,)),
    ]
    assert_rows(
        parsed_df,
        [(conv_id, *segment) for conv_id in (1, None) for segment in segments],
    )


def test_audit_handles_long_turns_and_multiple_segments(spark):
    def compute_digest(parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    roles = ("user", "assistant", "assistant")
    conversations = {
        None: [(roles[n % 3], f"\ufeff{n}📦" + "x" * 8_000) for n in range(1_024)],
        2: [(roles[n % 3], f"<|end|>{n}") for n in range(2_500)],
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        lines = (f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                compute_digest(lines),
                len(loss_text),
                compute_digest(loss_text),
            )
        )
    assert_rows(
        audit_conversations(make_df(spark, TURNS_SCHEMA, rows)).drop("formatted_chars"),
        expected,
    )
    assert_rows(audit_conversations(make_df(spark, TURNS_SCHEMA)), [])
