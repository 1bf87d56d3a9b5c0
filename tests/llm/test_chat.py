"""Tests for chat formatting and windowing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tripflow.llm.chat import build_chat_windows
from tripflow.llm.chat_template import (
    CONTROL_STRINGS,
    escape_control_strings,
    parse_turns,
    unescaped,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(spark, rows, **limits):
    """Return windows by conversation ID, with parsed turns and loss targets. Each character counts as one token."""
    windows_df = build_chat_windows(
        with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)), F.length, **limits
    )
    escaped_targets = F.transform(
        "loss_spans",
        lambda span: F.substring("formatted", span.start + 1, span.stop - span.start),
    )
    parsed_df = windows_df.withColumns(
        {
            "turns": parse_turns("formatted"),
            "targets": F.transform(escaped_targets, unescaped),
        }
    )
    windows_by_conv_id = {}
    for row in parsed_df.orderBy("first_token").collect():
        windows_by_conv_id.setdefault(row.conv_id, []).append(row)
    return windows_by_conv_id


def get_new_turns(windows):
    return [
        tuple(turn) for window in windows for turn in window.turns[window.n_repeated :]
    ]


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng = random.Random(1)
    parts = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        "<",
        "[",
        "\\",
        "\\",
        "$1",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=6)) for _ in range(2000)]
    rows = (
        make_documents_df(spark, texts)
        .select(
            "text",
            escape_control_strings("text"),
            unescaped(escape_control_strings("text")),
        )
        .collect()
    )
    assert all(
        restored == text and not any(control in escaped for control in CONTROL_STRINGS)
        for text, escaped, restored in rows
    )
    assert (
        make_documents_df(spark, [r"a < b [1] \n <p>"])
        .select(escape_control_strings("text"))
        .first()[0]
        == r"a < b [1] \n <p>"
    )


@pytest.mark.parametrize("system", [[], [("system", "Be brief.")]])
def test_splits_long_conversation_into_windows_within_budget(spark, many_parts, system):
    turns = system + [
        (
            ("user", "assistant")[i % 2],
            generate_text(i, random.Random(i).randint(1, 45)),
        )
        for i in range(300)
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    windows = collect_windows(spark, rows, budget=700, history_tokens=200)[1]

    assert get_new_turns(windows) == turns
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [text for window in windows for text in window.targets] == assistant_texts
    assert all(
        window.n_tokens == len(window.formatted) <= 700 and not window.over_budget
        for window in windows
    )
    assert sum(window.n_tokens for window in windows) > 0.6 * 700 * len(windows)
    assert any(window.n_repeated > len(system) for window in windows)
    for previous, window in zip(windows, windows[1:]):
        history = window.turns[len(system) : window.n_repeated]
        assert [tuple(turn) for turn in window.turns[: len(system)]] == system
        assert history == previous.turns[len(previous.turns) - len(history) :]
        assert sum(len(turn.text) for turn in history) <= 200


def test_conversation_exactly_at_budget_fits_one_window(spark):
    formatted = "<|role|>user<|text|>Hi</s><|role|>assistant<|text|>Yes<\\/s></s>"
    (window,) = collect_windows(
        spark,
        [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes</s>")],
        budget=len(formatted),
    )[1]
    assert (window.formatted, window.n_repeated, window.targets) == (
        formatted,
        0,
        ["Yes</s>"],
    )


def test_oversized_turns_get_separate_windows_without_truncation(spark):
    turns = [
        ("system", "Hm."),
        *(("assistant", text or "") for text in EDGE_CASE_TEXTS),
        ("user", "Bye"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    windows_by_conv_id = collect_windows(
        spark,
        [*rows, (2, 0, "system", "x" * 500), (2, 1, "assistant", "ok")],
        budget=300,
    )
    assert get_new_turns(windows_by_conv_id[1]) == turns
    assert [
        len(window.turns) for window in windows_by_conv_id[1] if window.over_budget
    ] == [2, 2]
    assert get_new_turns(windows_by_conv_id[2]) == [
        ("system", "x" * 500),
        ("assistant", "ok"),
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "assistant", None),
        (None, 0, None, "a"),
    ]
    windows = collect_windows(spark, [*rows, rows[1]])[None]
    assert get_new_turns(windows) == [
        ("", "a"),
        ("assistant", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_handles_empty_input(spark):
    assert collect_windows(spark, []) == {}
