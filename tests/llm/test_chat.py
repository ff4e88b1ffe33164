"""Tests that formatted conversations round-trip exactly and that content cannot inject control tokens."""

import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from playmart.llm.chat import (
    ControlStringEscaper,
    ChatTemplate,
    _turn_bucket,
    format_conversations,
    decode_turns,
)
from playmart.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.llm.test_packing import ids_of

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BEGIN, ROLE_START, ROLE_END, TURN_END = range(50257, 50261)
# All conversations here are synthetic test data.
GREETING_TURNS = [(1, 1, "assistant", "Hi there"), (1, 0, "user", "Hello </s>")]


def assert_round_trip(turns_df, **options):
    formatted_df = format_conversations(turns_df, **options)
    decoded_rows = (
        decode_turns(formatted_df)
        .orderBy(asc_nulls_last("conv_id"), "part", "place")
        .collect()
    )
    input_rows = (
        turns_df.fillna("")
        .orderBy(asc_nulls_last("conv_id"), asc_nulls_last("turn"), "role", "text")
        .collect()
    )
    expected = [
        (row.conv_id, row.role, row.text, row.text * (row.role == "assistant"))
        for row in input_rows
    ]
    assert [
        (row.conv_id, row.role, row.text, row.learned) for row in decoded_rows
    ] == expected
    return formatted_df


@pytest.mark.parametrize("learn_turn_end", [False, True])
def test_short_conversation_input_ids_and_loss_mask(spark, learn_turn_end):
    (row,) = format_conversations(
        table(spark, TURN_SCHEMA, GREETING_TURNS), learn_turn_end=learn_turn_end
    ).collect()
    prompt = [
        BEGIN,
        ROLE_START,
        *ids_of("user"),
        ROLE_END,
        *ids_of(r"Hello <\/s>"),
        TURN_END,
    ]
    prompt += [ROLE_START, *ids_of("assistant"), ROLE_END]
    assert (
        row.text
        == r"<s>[INST]user[/INST]Hello <\/s></s>[INST]assistant[/INST]Hi there</s>"
    )
    assert (row.divided, row.part) == (False, 0)
    assert row.input_ids == [*prompt, *ids_of("Hi there"), TURN_END]
    assert row.loss_mask == [False] * len(prompt) + [True, True, learn_turn_end]


def test_control_string_fragments_are_escaped_and_round_trip(spark):
    fragments = ["<", "\\", "/s>", "s>", "[", "INST]", "</s>", "|endoftext|>", "$0"]
    texts = ["".join(sequence) for sequence in itertools.product(fragments, repeat=4)]
    turns_df = table(
        spark,
        TURN_SCHEMA,
        [(n, 0, "assistant" if n % 9 else text, text) for n, text in enumerate(texts)],
    )
    for row in assert_round_trip(turns_df).collect():
        assert [
            row.text.count(control)
            for control in ("<s>", "[INST]", "</s>", "<|endoftext|>")
        ] == [1, 1, 1, 0]
        assert [token for token in row.input_ids if token >= 50256] == [
            BEGIN,
            ROLE_START,
            ROLE_END,
            TURN_END,
        ]


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, turn, ["assistant", "user", None][turn % 3], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS, -3)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        *[(2, 5, "assistant", "twice")] * 2,
    ]
    assert_round_trip(
        table(
            spark,
            TURN_SCHEMA,
            [*rows, (None, 0, "tool\n", "x"), (None, 1, "assistant", "y"), (3,)],
        )
    )


def test_long_conversation_is_split_into_parts(spark, at_scale):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(5000)
    ]
    parts = (
        assert_round_trip(table(spark, TURN_SCHEMA, rows), part_chars=10_000)
        .orderBy("part")
        .collect()
    )
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 10_100
    assert all(part.divided for part in parts)
    assert [part.input_ids.count(BEGIN) for part in parts] == [1] + [0] * (
        len(parts) - 1
    )


def test_skewed_turn_numbers_are_sorted_in_small_buckets(spark, at_scale):
    rows = [
        (None, [0, 1, None][n % 3], ["user", "assistant"][n % 2], f"{n:x}"[::-1])
        for n in range(6000)
    ]
    turns_df = table(
        spark,
        TURN_SCHEMA,
        [*rows, (None, 5000, "user", "é"), (None, 0, "user", ""), *GREETING_TURNS],
    )
    assert_round_trip(turns_df, part_chars=10_000)
    assert (
        turns_df.groupBy(_turn_bucket(turns_df))
        .agg(count("*").alias("turns"))
        .agg(F.max("turns"))
        .first()[0]
        < 60
    )


def test_sample_data_round_trips(spark, sample):
    assert_round_trip(read_table(spark, sample, "conversations"))


def test_custom_template(spark):
    template = ChatTemplate("<|bos|>", "<|role|>", "<|text|>", "<|end|>")
    (row,) = format_conversations(
        table(spark, TURN_SCHEMA, [(1, 0, "user", "</s><|end|>")]), template
    ).collect()
    assert row.text == r"<|bos|><|role|>user<|text|></s><\|end|><|end|>"
    with pytest.raises(ValueError, match="only opens"):
        ControlStringEscaper(["<<SYS>>"])


def test_empty_input(spark):
    assert decode_turns(format_conversations(table(spark, TURN_SCHEMA, []))).isEmpty()
