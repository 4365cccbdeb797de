"""Tests that chat formatting round-trips losslessly. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obralens.llm.chat import (
    ChatFormatConfig,
    format_conversations,
    compute_conversation_digests,
)
from obralens.llm.chat_grammar import CHAT_MARKUP, INSTRUCT, GrammarError, Turn
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import sort_rows, table, collect_sorted_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

CONTROL_STRINGS = [*INSTRUCT.control_strings, *CHAT_MARKUP.control_strings]
FRAGMENTS = [
    *CONTROL_STRINGS,
    *(marker[1:] for marker in CONTROL_STRINGS),
    *(marker[:-1] for marker in CONTROL_STRINGS),
    *"\\[<]>\n é",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map(
    "".join
)


@pytest.mark.parametrize("template", [INSTRUCT, CHAT_MARKUP])
@settings(max_examples=300, deadline=None)
@given(
    turns=st.lists(
        st.builds(
            Turn,
            st.sampled_from(list(INSTRUCT.marks)) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        )
    )
)
def test_arbitrary_turns_round_trip_with_control_strings_escaped(template, turns):
    text, parsed = template.render(turns)
    assert [parsed_turn.turn for parsed_turn in template.parse(text)] == turns
    assert not any(
        marker in text[start:end]
        for _, start, end in parsed
        for marker in template.control_strings
    )


def test_escapes_only_ambiguous_sequences():
    turns = [
        Turn("user", r"C:\dir [a] </s>"),
        Turn("assistant", r"[\INST]"),
        Turn("<s>", ""),
    ]
    assert INSTRUCT.render(turns)[0] == (
        r"[INST]C:\dir [a] <\/s>[/INST]<s>[\\INST]</s>[ROLE]<\s>[/ROLE][/TURN]"
    )


@pytest.mark.parametrize(
    "text", ["a", "[INST]a", "[INST]a</s>", "</s>", "<s>a</s> <s>b</s>"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(GrammarError):
        list(INSTRUCT.parse(text))


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 1, "assistant", "sí 🙂"),
        (1, 0, "user", "¿🙂?"),
        (1, 2, "assistant", None),
    ]
    formatted = format_conversations(table(spark, TURN_SCHEMA, rows)).first()
    assert formatted.text == "[INST]¿🙂?[/INST]<s>sí 🙂</s><s></s>"
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "sí 🙂",
        "",
    ]


@pytest.mark.parametrize(
    "formatting",
    [
        ChatFormatConfig(),
        ChatFormatConfig(CHAT_MARKUP, turns_per_section=7, chars_per_part=30),
    ],
)
def test_edge_case_rows_round_trip_regardless_of_chunking(at_scale, formatting):
    roles = ("user", "assistant", "tool", None)
    rows = [(None, 0, "user", "no id"), (1, 0, "assistant", "</s>" * 100_000)]
    rows += [
        (2, i - 3, roles[i % 4], (EDGE_CASE_TEXTS + CONTROL_STRINGS)[i % 23])
        for i in range(3_000)
    ]
    rows += [
        (3, 0, "assistant", "b"),
        *[(3, 0, "user", "a")] * 2,
        (3, None, "assistant", "a"),
    ]
    expected = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))

    turns = with_conflicting_columns(table(at_scale, TURN_SCHEMA, reversed(rows)))
    digests = compute_conversation_digests(
        format_conversations(turns, formatting), formatting.template
    )
    assert collect_sorted_tuples(digests.drop("formatted_chars")) == sort_rows(expected)


def test_is_whole_is_set_only_for_unsplit_conversations(spark):
    turn_indices = {
        1: [0, 1],
        2: [0, 9],
        3: [0, None],
        4: [0, 1, 2, 3],
        None: [-1, 0],
        5: [9],
    }
    rows = [
        (conv_id, i, "user", "a")
        for conv_id, indices in turn_indices.items()
        for i in indices
    ]
    config = ChatFormatConfig(turns_per_section=5, chars_per_part=20)
    formatted_df = format_conversations(table(spark, TURN_SCHEMA, rows), config)
    assert collect_sorted_tuples(formatted_df.where("is_whole"), "conv_id") == [(1,)]
    n_turns = dict(
        collect_sorted_tuples(
            compute_conversation_digests(formatted_df), "conv_id", "n_turns"
        )
    )
    assert n_turns == {
        conv_id: len(indices) for conv_id, indices in turn_indices.items()
    }


def test_empty_input_produces_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(table(spark, TURN_SCHEMA, []))
    ).isEmpty()
