"""Test chat window token budgets, context, loss masks and the round trip back to turns. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from postlens.llm.chat_windows import (
    WindowBudget,
    build_chat_windows,
    escape,
    extract_loss_targets,
    parse_turns,
    unescape,
)
from postlens.llm.queries import TOKENIZER, chat_audit
from postlens.llm.tables import read_input, resolve_tokenizer_path
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    collect_sorted_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, read_records, rows

SCHEMA = "conv_id long, turn long, role string, text string"


def _collect_windows(spark, turns, budget):
    turns_df = with_clashing_columns(create_df(spark, SCHEMA, turns))
    windows_df = build_chat_windows(turns_df, resolve_tokenizer_path(TOKENIZER), budget)
    parsed_df = windows_df.withColumns(
        {
            "turns": parse_turns("text"),
            "targets": extract_loss_targets("text", "loss_spans"),
        }
    )
    return parsed_df.orderBy("conv_id", "first_turn").collect()


def _expected_audit(turns):
    targets = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(targets),
        sha256(targets),
    )


def test_escape_removes_control_strings_and_is_reversible(spark):
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<|endoftext|>",
        "\\",
        "<",
        "turn>",
        "\n",
        "$1",
        "😀",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 9))
        for seed in range(300)
    ]
    escaped_df = (
        make_documents(spark, texts)
        .withColumn("safe", escape("text"))
        .withColumn("back", unescape("safe"))
    )
    assert [row.back for row in collect_sorted_by_id(escaped_df)] == texts
    assert not any(
        control in row.safe for row in escaped_df.collect() for control in fragments[:4]
    )


def test_spans_match_hand_computed_values():
    token_offsets = [0, 10, 30, 60, 80, 300, 310]
    spans = WindowBudget(max_tokens=70, history_turns=2, history_tokens=35).spans(
        token_offsets, first_new=0, n_system=1
    )
    assert list(spans) == [(1, 0, 3), (2, 3, 4), (4, 4, 5), (5, 5, 6)]


@pytest.mark.parametrize("section_turns", [1024, 7])
def test_windows_fit_budget_keep_system_turn_and_mask_repeated_turns(
    spark, section_turns
):
    rng = random.Random(0)
    budget = WindowBudget(
        150, history_turns=2, history_tokens=60, section_turns=section_turns
    )
    chats = {
        conv_id: [("system", "Be brief 😀.")] * (conv_id % 2)
        + [
            (
                ("user", "assistant")[n % 2],
                f"{random_text(n, rng.randrange(9))} </turn>\\",
            )
            for n in range(6 * conv_id + 1)
        ]
        for conv_id in range(8)
    }
    turns = [
        (conv_id, 10 * n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    seen = defaultdict(list)
    windows = _collect_windows(spark, rng.sample(turns, len(turns)), budget)
    for window in windows:
        chat, start = chats[window.conv_id], window.first_turn
        system = chat[: window.conv_id % 2] if start else []
        n_history = window.n_repeated - len(system)
        assert start == len(seen[window.conv_id]) and bool(start) <= n_history <= 2
        assert (
            list(map(tuple, window.turns))
            == system + chat[start - n_history : start + window.n_new]
        )
        assert window.targets == [
            text
            for role, text in chat[start : start + window.n_new]
            if role == "assistant"
        ]
        assert (
            len(tokenizer.encode(window.text)) == window.n_tokens <= 150
            and not window.over_budget
        )
        seen[window.conv_id] += chat[start : start + window.n_new]
    assert seen == chats and len(windows) > 3 * len(chats)


def _reference_windows(token_counts, has_system, budget):
    """Yield ``(first_turn, n_repeated, n_new, n_tokens)`` for each window, greedily packing one turn at a time."""
    system, start = [0] * has_system, 0
    while start < len(token_counts):
        body_start = max(start, has_system)
        history, new = [], [body_start] * (body_start < len(token_counts))

        def count_tokens(*extra_turns):
            return sum(
                token_counts[turn] for turn in (*system, *history, *new, *extra_turns)
            )

        for turn in reversed(
            range(max(has_system, body_start - budget.history_turns), body_start)
        ):
            if (
                count_tokens(turn) > budget.max_tokens
                or sum(token_counts[turn:body_start]) > budget.history_tokens
            ):
                break
            history.append(turn)
        while (
            body_start + len(new) < len(token_counts)
            and count_tokens(body_start + len(new)) <= budget.max_tokens
        ):
            new.append(body_start + len(new))
        yield start, len(system + history) if start else 0, body_start + len(
            new
        ) - start, count_tokens()
        start = body_start + len(new)


@pytest.mark.parametrize("section_turns", [1024, 25, 2])
def test_windows_match_reference_regardless_of_section_boundaries(spark, section_turns):
    rng = random.Random(1)
    budget = WindowBudget(
        160, history_turns=2, history_tokens=50, section_turns=section_turns
    )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    turns = []
    expected = []
    for conv_id, n_turns in enumerate([1, 1, 3, 26, 150, 151]):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * n_turns
        chat = [
            (role, random_text(n, rng.choice([0, 1, 2, 3, 4, 5, 12, 70])))
            for n, role in enumerate(roles[:n_turns])
        ]
        token_counts = [
            len(tokenizer.encode(f"<turn>{role}<text>{text}</turn>\n"))
            for role, text in chat
        ]
        turns += [(conv_id, n, *turn) for n, turn in enumerate(chat)]
        expected += [
            (conv_id, *window)
            for window in _reference_windows(token_counts, conv_id % 2, budget)
        ]
    windows = _collect_windows(spark, turns, budget)
    assert [
        (row.conv_id, row.first_turn, row.n_repeated, row.n_new, row.n_tokens)
        for row in windows
    ] == expected


def test_over_budget_turn_is_not_split(spark):
    texts = ["hi", random_text(0, 20_000), "thanks"]
    turns = [
        (1, n, role, text)
        for n, (role, text) in enumerate(zip(("user", "assistant", "user"), texts))
    ]
    windows = _collect_windows(spark, turns, WindowBudget())
    assert [(row.over_budget, row.targets) for row in windows] == [
        (False, []),
        (True, texts[1:2]),
        (False, []),
    ]


def test_audit_handles_edge_case_rows_and_empty_input(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "assistant", "a"),
    ]
    turns += [
        (1, 1, "assistant", "a"),
        (None, 0, "assistant", ""),
        (2, 0, "system", "alone"),
        (3, 0, "<text>\n", "x"),
    ]
    expected = {
        None: [("assistant", "")],
        1: [
            ("", ""),
            ("assistant", "a"),
            ("assistant", "a"),
            ("user", "b"),
            ("user", "last"),
        ],
        2: [("system", "alone")],
        3: [("<text>\n", "x")],
    }
    audit_rows = rows(chat_audit(create_df(spark, SCHEMA, turns)))
    assert [row[:5] for row in audit_rows] == [
        (conv_id, *_expected_audit(chat)) for conv_id, chat in expected.items()
    ]
    assert rows(chat_audit(create_df(spark, SCHEMA, []))) == []


def test_round_trip_with_skewed_conversation_sizes(spark):
    chats = {
        None: [
            ("system", "first"),
            *[("assistant", "same")] * 1500,
            *(("user", f"{n:04d}") for n in range(1500)),
        ]
    }
    chats[1] = [("user", "short")]
    turns = [
        (conv_id, min(n, 1), *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    audit_rows = rows(chat_audit(create_df(spark, SCHEMA, turns[::-1])))
    assert [row[:5] for row in audit_rows] == [
        (conv_id, *_expected_audit(chat)) for conv_id, chat in chats.items()
    ]


def test_round_trip_on_sample_data(spark, sample):
    chats = defaultdict(list)
    for row in sorted(
        read_records(sample, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    ):
        chats[row["conv_id"]].append((row["role"], row["text"]))
    audit_rows = rows(chat_audit(read_input(spark, sample, "conversations")))
    assert [row[:5] for row in audit_rows] == [
        (conv_id, *_expected_audit(chat)) for conv_id, chat in chats.items()
    ]
