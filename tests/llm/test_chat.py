"""Tests for chat template round trips and window token budgets. All turns are synthetic."""

import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st

from folhinha.llm.chat_template import escape, parse_turns, render_turn, unescape
from folhinha.llm.chat_windows import ChatFormatter
from tests.llm.corpus import ZipfTextGenerator, make_df, with_conflicting_columns

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[TEXT]",
    "<\\/s>",
    "\\",
    "[",
    "<",
    "s>",
    "\n",
    "😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_template_round_trips_arbitrary_turns(turns):
    formatted = "".join(segment for turn in turns for segment in render_turn(*turn))
    assert list(parse_turns(formatted)) == turns
    assert not any(
        marker in escape(text) for _, text in turns for marker in FRAGMENTS[:5]
    )


@pytest.fixture(scope="module")
def conversations():
    generator = ZipfTextGenerator()
    roles = itertools.cycle(["user", "assistant"])
    long_conversation = [
        (n, next(roles), generator.line(1 + n % 9)) for n in range(1, 200)
    ]
    return {
        1: [(0, "system", "Be brief."), *long_conversation],
        2: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "</s>[INST] 😀 \\ [/INST]"),
        ],
        3: [
            (0, "user", "a"),
            (1, "assistant", generator.line(20_000)),
            (2, "user", "b"),
        ],
        4: [
            (0, None, None),
            (1, "assistant", "x"),
            (1, "assistant", "x"),
            (1, "tool", ""),
            (None, "user", "z"),
        ],
        5: [(7, "assistant", "the same turn")] * 150,
        6: [(0, "system", "alone")],
        None: [(-(2**63), "user", "first"), (2**63 - 1, "assistant", "last")],
    }


@pytest.fixture(scope="module")
def windows(spark, conversations):
    records = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = with_conflicting_columns(
        make_df(spark, records[::-1], SCHEMA), "section", "part", "window"
    )
    formatter = ChatFormatter(
        budget=120, history_tokens=50, history_turns=2, section_turns=64
    )
    rows = formatter.windows(turns).orderBy("conv_id", "section", "window").collect()
    return {
        key: list(group)
        for key, group in itertools.groupby(rows, lambda row: row.conv_id)
    }


def test_each_turn_is_new_once_and_each_assistant_turn_is_a_loss_target_once(
    conversations, windows
):
    assert windows.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        conv_windows = windows[conv_id]
        new_turns = [
            turn
            for w in conv_windows
            for turn in list(parse_turns(w.text))[w.repeated_turns :]
        ]
        targets = [
            unescape(w.text[start:end])
            for w in conv_windows
            for start, end in w.loss_spans
        ]
        assert new_turns == [(role or "", text or "") for _, role, text in turns]
        assert targets == [text for _, role, text in turns if role == "assistant"]


def test_later_windows_repeat_system_prompt_and_recent_history(conversations, windows):
    turns = [turn[1:] for turn in conversations[1]]
    offset = 0
    assert len({window.section for window in windows[1]}) == 4 < len(windows[1])
    for window in windows[1]:
        window_turns = list(parse_turns(window.text))
        num_repeated = window.repeated_turns
        assert (
            window_turns[0] == turns[0]
            and window.n_tokens <= 120
            and not window.over_budget
        )
        assert num_repeated in ((2, 3) if offset else (0,))
        assert window_turns[1:num_repeated] == turns[offset - num_repeated + 1 : offset]
        offset += len(window_turns) - num_repeated


def test_over_budget_turn_gets_its_own_window_without_splitting(windows):
    assert [(w.over_budget, w.repeated_turns) for w in windows[3]] == [
        (False, 0),
        (True, 0),
        (False, 0),
    ]
    assert len(windows[2]) == len(windows[6]) == 1


def test_empty_input_returns_no_windows(spark):
    assert ChatFormatter().windows(make_df(spark, [], SCHEMA)).count() == 0
