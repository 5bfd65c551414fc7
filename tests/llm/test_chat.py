"""Test chat formatting, round-trip parsing and state machine validation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import pytest

from feedtide.llm.chat import (
    INSTRUCTION_TEMPLATE,
    Role,
    Template,
    format_turns,
    digest_conversations,
)
from feedtide.sources.literals import create_arrow_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows


def create_turns_df(spark, rows):
    return create_arrow_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def collect_by_conversation(formatted, column: str) -> dict:
    conversations = defaultdict(list)
    for conv_id, _, value in sorted(
        collect_sorted_rows(formatted, "conv_id", "position", column),
        key=lambda row: row[1],
    ):
        conversations[conv_id].append(value)
    return conversations


def concat_segment_text(turns: list[list[dict]]) -> str:
    return "".join(segment["text"] for segments in turns for segment in segments)


def test_loss_mask_covers_only_escaped_assistant_text(spark):
    formatted = format_turns(
        create_turns_df(
            spark, [(1, 5, "assistant", "a\\b </s>"), (1, 2, "user", "[/INST]")]
        )
    )
    segments = [
        tuple(segment.values())
        for turn in collect_by_conversation(formatted, "segments")[1]
        for segment in turn
    ]
    assert [text for text, _ in segments] == [
        "[INST] ",
        "[\\/INST]",
        "[/INST]\n",
        "<s>",
        "a\\\\b <\\/s>",
        "</s>\n",
    ]
    assert [loss for _, loss in segments] == [False, False, False, False, True, False]


def test_adversarial_edge_case_and_long_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [*INSTRUCTION_TEMPLATE.control_strings, *"\\[<]>/s$\n ", "INST", "\\E"]
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>" * 200_000,
        *("".join(rng.choices(fragments, k=12)) for _ in range(400)),
    ]
    roles = ["user", "assistant", "system", "tool", None, "[SAYS] \\"]
    rows = [
        (turn % 3, turn - 50, rng.choice(roles), text)
        for turn, text in enumerate(texts)
    ]
    formatted = collect_by_conversation(
        format_turns(create_turns_df(spark, rows), turns_per_part=16), "segments"
    )
    for conv_id in range(3):
        expected = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert (
            list(INSTRUCTION_TEMPLATE.parse(concat_segment_text(formatted[conv_id])))
            == expected
        )


@pytest.mark.parametrize("turns_per_part", [1, 1024])
def test_validation_faults_are_independent_of_chunk_size(spark, turns_per_part):
    cases = {
        "system user assistant tool tool assistant user assistant": [None] * 8,
        "assistant": ["out_of_order"],
        "user user assistant": [None, "out_of_order", None],
        "user assistant system user": [None, None, "out_of_order", "unfinished"],
        "user narrator assistant": [None, "unknown_role", None],
    }
    rows = [
        (conv_id, *turn, "hi")
        for conv_id, roles in enumerate(cases)
        for turn in enumerate(roles.split())
    ]
    faults = collect_by_conversation(
        format_turns(create_turns_df(spark, rows), turns_per_part=turns_per_part),
        "fault",
    )
    assert faults == dict(enumerate(cases.values()))


def test_turn_order_is_deterministic_with_nulls_ties_duplicates_and_column_conflicts(
    spark,
):
    ordered = [
        (0, "user", None),
        *[(1, "assistant", "a")] * 2,
        (1, "assistant", "é</s>"),
        (None, None, "z"),
    ]
    turns = with_conflicting_columns(
        create_turns_df(spark, [(None, *turn) for turn in reversed(ordered)]),
        "part",
        "state",
        "position",
    )
    formatted = format_turns(turns)
    length = len(
        concat_segment_text(collect_by_conversation(formatted, "segments")[None])
    )
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ordered)
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "aaé</s>")
    ]
    assert_rows_equal(
        digest_conversations(formatted),
        [(None, 5, digests[0], 7, digests[1], length, "bad_number")],
    )
    assert_rows_equal(digest_conversations(format_turns(turns.limit(0))), [])


def test_digests_are_independent_of_chunk_size(spark):
    turns = create_turns_df(
        spark,
        [
            (size, turn, "assistant", f"{turn}")
            for size in range(40)
            for turn in range(size)
        ],
    )
    unchunked, chunked = (
        collect_sorted_rows(
            digest_conversations(format_turns(turns, turns_per_part=chunk_size))
        )
        for chunk_size in (1024, 8)
    )
    assert unchunked == chunked and sorted(row[:2] for row in chunked) == [
        (size, size) for size in range(1, 40)
    ]


def test_custom_template_is_applied_and_validated(spark):
    role = Role(
        "<|a|>",
        "<|end|>",
        ("a",),
        may_start=True,
        may_end=True,
        loss=True,
        loss_on_closer=True,
    )
    template = Template({"a": role}, ("<|who|>", "<|says|>", "<|end|>"), ("<|",))
    (segments,) = collect_by_conversation(
        format_turns(create_turns_df(spark, [(1, 0, "a", "<|a|>")]), template),
        "segments",
    )[1]
    assert [segment["text"] for segment in segments if segment["loss"]] == [
        "<\\|a|>",
        "<|end|>",
    ]
    with pytest.raises(ValueError, match="begin with a control string"):
        replace(template, control_strings=("<|end|>",))
