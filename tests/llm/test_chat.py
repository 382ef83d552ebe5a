"""Tests for chat template formatting. All chat turns are synthetic."""

import random
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pytest

from starloom.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    Role,
    format_turns,
    turn_sort_key,
    unescape,
)
from starloom.llm.corpus import SCHEMAS
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    CONFLICTING_SCHEMA,
    in_order,
    generate_text,
    collect_results,
)
from tests.support import largest_partition_share, create_partitioned_df, collect_tuples


def make_turns_df(spark, rows):
    schema = f"{SCHEMAS['conversations']}, {CONFLICTING_SCHEMA}"
    return create_partitioned_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    )


def segments_by_conversation(formatted_df):
    rows = collect_tuples(
        formatted_df.orderBy("conv_id", turn_sort_key()).select("conv_id", "segments")
    )
    return {
        conv_id: [
            (segment["text"], segment["loss"])
            for _, segments in turns
            for segment in segments
        ]
        for conv_id, turns in groupby(rows, itemgetter(0))
    }


def test_loss_applies_only_to_assistant_turns(spark):
    turns_df = make_turns_df(
        spark, [(1, 7, "assistant", "Hi"), (1, 3, "user", "a\\ </s>")]
    )
    prompt_segments = [
        (text, False) for text in ("<s>[INST]", "a\\\\ <\\/s>", "[/INST]", "[REPLY]")
    ]
    for loss_on_closing in (False, True):
        formatted_df = format_turns(
            turns_df, replace(INSTRUCT, loss_on_closing=loss_on_closing)
        )
        assert segments_by_conversation(formatted_df)[1] == [
            *prompt_segments,
            ("Hi", True),
            ("</s>", loss_on_closing),
        ]


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT.controls,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        " ",
        "é",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 7)) for i in range(400)] + [
        generate_text(1, 300_000)
    ]
    roles = [*INSTRUCT.roles, "assistant", "", "x[SAYS]\\"]
    rows = [(i % 20, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    for conv_id, segments in segments_by_conversation(
        format_turns(make_turns_df(spark, rows))
    ).items():
        expected_turns = [
            (role, text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert (
            list(INSTRUCT.read_turns("".join(text for text, _ in segments)))
            == expected_turns
        )
        target_texts = [unescape(text) for text, loss in segments if loss]
        assert target_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_flags_out_of_order_turns(spark):
    expected = [
        (1, 0, "system", True),
        (1, 1, "user", True),
        (1, 2, "assistant", True),
        (1, 3, "tool", True),
        (1, 4, "user", False),
        (1, None, "assistant", True),
        (2, 0, "assistant", False),
        (2, 1, "user", True),
        (2, 1, "user", False),
        (3, 0, None, False),
        (3, 1, "user", False),
        (None, 0, "user", True),
        (None, 1, "assistant", True),
    ]
    formatted_df = format_turns(
        make_turns_df(spark, [(*row[:3], None) for row in expected])
    )
    assert collect_results(
        formatted_df, "conv_id", "turn", "role", "in_order"
    ) == in_order(expected)
    null_role_text = "".join(
        text for text, _ in segments_by_conversation(formatted_df)[3]
    )
    assert null_role_text == "<s>[ROLE][SAYS][/ROLE][INST][/INST]"


def test_large_conversation_does_not_skew_partitions(spark, as_if_large):
    rows = [(1, i, ("user", "assistant")[i % 2], "x") for i in range(4000)]
    formatted_df = format_turns(make_turns_df(spark, rows))
    assert largest_partition_share(formatted_df.where("in_order")) < 0.6
    assert formatted_df.where("in_order").count() == len(rows)


def test_empty_input(spark):
    assert format_turns(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize("opening", ["<s>", "<s>user", "##", "x", "[a\\]"])
def test_rejects_ambiguous_markers(opening):
    with pytest.raises(ValueError):
        ChatTemplate({"user": Role(opening, "</u>", ("user",))}, ("user",))
