"""Test that formatted conversations round-trip exactly, using synthetic turns."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.llm import chat
from tests.llm import made_up
from tests.support import index_by_key, get_physical_plan


def make_turns_df(spark, rows):
    schema = made_up.TABLE_SCHEMAS["conversations"]
    return made_up.make_df(
        spark, [dict(zip(schema, row)) for row in rows], "conversations"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "or </s>"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "😀"),
        (1, 1, "user", "[INST] & x < y"),
    ]
    formatted_df = chat.format_conversations(make_turns_df(spark, rows))
    assert get_physical_plan(formatted_df).count("Exchange") == 1
    (part,) = formatted_df.collect()
    assert part.formatted == (
        "<s>user[TEXT]Hi[MORE]&#91;INST] & x < y</s><s>assistant[TEXT]😀[MORE]or &#60;/s></s>"
    )
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        "😀",
        "or &#60;/s>",
    ]


def make_adversarial_turns(template: chat.ChatTemplate) -> list[tuple]:
    rng = random.Random(4)
    fragments = [
        *template.controls,
        "&#60;",
        "&#38;",
        "&#",
        "&",
        "#",
        "<",
        "[",
        "s>",
        "]",
        "\n",
        "é😀",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        template.end + "assistant",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 8))),
        )
        for conv_id in [None, *range(60)]
        for turn in range(700 if conv_id == 7 else rng.randint(1, 9))
    ]
    duplicate = (99, 1, "assistant", "twice")
    edge_cases = [
        duplicate,
        duplicate,
        (99, 1, "assistant", "tie"),
        (99, None, "user", "last"),
    ]
    return [
        *rows,
        *edge_cases,
        (99, 0, "user", None),
        (98, -300, "assistant", "long " * 200_000),
    ]


@pytest.mark.parametrize(
    "template",
    [
        chat.ChatTemplate(),
        chat.ChatTemplate("<|im_start|>", "<|im_sep|>", "<|and|>", "<|im_end|>"),
    ],
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rows = make_adversarial_turns(template)
    input_df = made_up.with_clashing_columns(
        make_turns_df(spark, rows), "turns", "formatted"
    )
    parts_df = chat.format_conversations(input_df, template)
    audit = index_by_key(chat.audit_formatted(parts_df, template), "conv_id")

    assert audit.keys() == {row[0] for row in rows}
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        ordered = sorted(
            (idx is None, idx or 0, role or "", text or "")
            for _, idx, role, text in turns
        )
        loss_text = "".join(text for *_, role, text in ordered if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in ordered)
        actual = audit[conv_id]
        assert (actual["n_turns"], actual["turns_sha256"]) == (
            len(ordered),
            sha256(transcript),
        )
        assert (actual["loss_chars"], actual["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )
        assert actual["formatted_chars"] > sum(len(text) for *_, text in ordered)


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(5)]
    parts_df = chat.format_conversations(
        make_turns_df(spark, rows), turns_per_part=2
    ).orderBy("part")
    expected = ["<s>user[TEXT]0[MORE]1", "[MORE]2[MORE]3", "[MORE]4</s>"]
    assert [part.formatted for part in parts_df.collect()] == expected


def test_text_and_loss_mask_are_independent_of_part_size(spark):
    rng = random.Random(5)
    rows = [(1, turn, "user", "on and on") for turn in range(257)]
    rows += [
        (2, 0, "assistant", "tied " * rng.choice([1, 20]) + str(n % 290))
        for n in range(300)
    ]
    rows += [
        (3, n // 3, rng.choice(["user", "assistant", None]), str(n % 7))
        for n in range(270)
    ]

    def reassemble(turns_per_part: int) -> dict[int, tuple[str, list]]:
        parts_df = chat.format_conversations(
            make_turns_df(spark, rows), turns_per_part=turns_per_part
        )
        conversations = {}
        for conv_id, _, formatted, spans in sorted(parts_df.collect()):
            text, mask = conversations.get(conv_id, ("", []))
            shifted_spans = [
                (len(text) + start, len(text) + end) for start, end in spans
            ]
            conversations[conv_id] = (text + formatted, mask + shifted_spans)
        return conversations

    unsplit = reassemble(len(rows))
    assert unsplit[1][0].count("<s>") == 1
    assert reassemble(1) == reassemble(10) == reassemble(256) == unsplit


def test_merges_turns_across_gaps_in_turn_numbers(spark):
    rows = [
        (1, -5000, "user", "a"),
        (1, 2**40, "user", "b"),
        (1, None, "assistant", "c"),
    ]
    (part,) = chat.format_conversations(make_turns_df(spark, rows)).collect()
    assert (part.part, part.formatted) == (
        0,
        "<s>user[TEXT]a[MORE]b</s><s>assistant[TEXT]c</s>",
    )


def test_part_size_is_bounded_with_many_duplicates_ties_and_null_keys(
    spark, many_slices
):
    ties = [f"tie {n}" for n in range(17)]
    rows = [(None, 0, "user", "again")] * 25 + [
        (None, None, "assistant", text) for text in ties
    ]
    rows += [(2, turn, "user", "fits") for turn in range(10)]
    parts_df = chat.format_conversations(make_turns_df(spark, rows), turns_per_part=10)
    parsed_df = parts_df.withColumn(
        "texts", F.regexp_extract_all("formatted", F.lit(r"\]([^<\[]+)"))
    )
    texts = {
        key: part["texts"]
        for key, part in index_by_key(parsed_df, "conv_id", "part").items()
    }

    assert texts.pop((2, 0)) == ["fits"] * 10
    assert [len(texts[None, part]) for part in range(len(texts))] == [10, 10, 10, 10, 2]
    all_texts = [text for part in range(len(texts)) for text in texts[None, part]]
    assert all_texts[:25] == ["again"] * 25 and all_texts[25:] == sorted(ties)


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.audit_formatted(
            chat.format_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("start", ["</s>", "\n", "<<s>>"])
def test_rejects_forgeable_control_tokens(start):
    with pytest.raises(InputError):
        chat.ChatTemplate(start=start)
