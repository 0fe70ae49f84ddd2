"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from meterhouse.llm.chat import format_conversations, extract_masked_text, parse_turns
from tests.llm.support import plan_of, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversations(formatted_df):
    masked_text = extract_masked_text(F.col("formatted"), F.col("loss_spans"))
    rows = formatted_df.select(
        "conv_id", parse_turns(F.col("formatted")), masked_text
    ).collect()
    return {conv_id: (list(map(tuple, turns)), text) for conv_id, turns, text in rows}


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    rows = [
        (1, 2, "assistant", "b🙂"),
        (1, 0, "user", "q"),
        (1, 1, "assistant", "a"),
        (1, 3, "user", "<|im_end|>"),
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    (row,) = formatted_df.collect()

    assert row.formatted == (
        "<|im_start|>user\nq<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b🙂<|im_end|>\n"
        "<|im_start|>user\n<|\\im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a", "b🙂"]
    assert not any(
        name in plan_of(formatted_df) for name in ("EvalPython", "InArrow", "InPandas")
    )


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<|",
        "<",
        "|",
        "\\",
        "<|\\",
        "<|n",
        "\n",
        "﻿",
        "🙂",
        "x",
        "",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "",
        "two\nlines",
        "<|n",
        "<|im_start|>",
        "<",
    ]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=3)))
            for _ in range(rng.randint(1, 9))
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    assert collect_conversations(
        format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    ) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", None),
    ]

    assert collect_conversations(
        format_conversations(
            with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
        )
    ) == {
        1: (
            [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
            "",
        ),
        None: ([("assistant", long_text), ("assistant", "")], long_text),
    }
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []


def test_splits_long_conversation_into_records(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(2500)
    ]
    records_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_record=1000
    ).orderBy("record")
    turns = [
        row[0] for row in records_df.select(parse_turns(F.col("formatted"))).collect()
    ]
    assert list(map(len, turns)) == [1000, 1000, 500]
    assert [tuple(turn) for record in turns for turn in record] == [
        row[2:] for row in rows
    ]
