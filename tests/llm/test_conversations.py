"""Block tables and repairs against trying all edits. Every chat turn is made up for the test."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyrepair.llm.alternation import CLOSING, FINISHED, START, BlockTransitionTables
from keyrepair.llm.conversations import (
    MAX_PIECE_BYTES,
    repair_conversations,
    summarize_repairs,
)
from keyrepair.llm.texts import ROW_BYTES, flatten
from tests.llm import plain_conversations
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import (
    make_df,
    sort_rows,
    plan_of,
    collect_sorted,
    tasks_without_the_package,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
BLOCK_TABLES = BlockTransitionTables()


def trace_sequences(
    sequences: list[str], state: int = START, behind: int = FINISHED
) -> list[tuple]:
    """Return the cost, audit and final state of each symbol sequence."""
    initial_values = (np.full(len(sequences), value) for value in (state, behind))
    trace = BLOCK_TABLES.trace(*flatten(pa.array(sequences)), *initial_values)
    audits = [
        b"".join(ops).decode() for ops in np.split(trace.letter, trace.offsets[1:-1])
    ]
    return list(zip(trace.costs.tolist(), audits, trace.states.tolist()))


def tried_out(symbols: str) -> tuple:
    turns = [
        (
            ROLES[symbol.lower()],
            "" if symbol == "x" else str(index) + "." * symbol.islower(),
        )
        for index, symbol in enumerate(symbols)
    ]
    cost, audit, _ = plain_conversations.min_cost_repair(turns)
    return cost, audit, START


def random_conversation(conv_id: int | None, num_turns: int) -> list[tuple]:
    rng = Random(conv_id or 0)
    roles = ["user", "assistant", "system", "agent", "User", "", None]
    texts = ["Yes.", "Yes.", "so", "Why? \r\n", "Ok.\xa0", "玩!", " \t\x0b", "", None]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, turn + 2, None]),
            roles[turn % 2] if rng.random() < 0.7 else rng.choice(roles),
            f"{random_text(turn, 3)}." if rng.random() < 0.6 else rng.choice(texts),
        )
        for turn in range(num_turns)
    ]


def test_all_short_conversations_match_brute_force_cost_and_audit():
    sequences = [
        "".join(seq) for size in range(5) for seq in product("suaoxSUAO", repeat=size)
    ]
    assert trace_sequences([seq + CLOSING for seq in sequences]) == list(
        map(tried_out, sequences)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("suaoxSUAO", max_size=14), st.text("suaoxSUAO", max_size=14))
def test_repair_is_independent_of_split_point(prefix, suffix):
    (vectors,) = BLOCK_TABLES.vectors_before(*flatten(pa.array([suffix + CLOSING])))
    ((cost, audit, state),) = trace_sequences([prefix], behind=vectors[FINISHED])
    ((suffix_cost, suffix_audit, state),) = trace_sequences([suffix + CLOSING], state)
    assert (cost + suffix_cost, audit + suffix_audit, state) == tried_out(
        prefix + suffix
    )


def test_repairs_example_conversation():
    turns = [
        ("system", "Help."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello"),
        (None, "?"),
    ]
    rows = [(1, 2 * index, *turn) for index, turn in enumerate(turns)]
    (repair,) = repair_conversations(make_df(rows, TURNS_SCHEMA)).collect()
    # Relabelling the truncated greeting as a reply would need two more edits and cost 10 in total.
    assert repair[:-1] == (1, 0, True, 4, 0, 1, 1, 3, 3 + 3 + 2, "KKDDR")
    assert repair["turns"] == [(0, *turns[0]), (2, *turns[1]), (8, "assistant", "?")]


@pytest.mark.parametrize("piece_bytes", [1, 6 * ROW_BYTES, MAX_PIECE_BYTES])
def test_edge_case_rows_match_brute_force_for_any_piece_size(
    like_a_cluster, piece_bytes
):
    rows = [
        row
        for conv_id in range(1, 60)
        for row in random_conversation(conv_id, conv_id % 13)
    ]
    rows += (
        random_conversation(None, 30)
        + 2 * random_conversation(-5, 9)
        + [(70, 0, "user", random_text("long", 200_000))]
    )
    rows += [
        (71, None, None, None),
        (72, -(2**63), "user", "A."),
        (72, 2**63 - 1, "user", "B."),
    ]
    repairs = repair_conversations(
        with_clashing_columns(make_df(rows, TURNS_SCHEMA)), piece_bytes
    )
    assert collect_sorted(summarize_repairs(repairs)) == sort_rows(
        plain_conversations.summarize_conversations(rows)
    )


def test_conversation_of_identical_rows_is_split_into_bounded_pieces(
    like_a_cluster, tmp_path
):
    rows = [(1, 0, "user", "Again.")] * 3000 + random_conversation(2, 4)
    with tasks_without_the_package(tmp_path):
        repairs = repair_conversations(
            make_df(rows, TURNS_SCHEMA), 100 * ROW_BYTES
        ).filter("conv_id = 1")
        assert collect_sorted(summarize_repairs(repairs), "duplicate") == [(2999,)]
    audits = [audit for _, audit in collect_sorted(repairs, "piece", "audit")]
    assert "".join(audits) == "K" + "D" * 2999 + "I"
    assert max(map(len, audits)) <= 101


def test_normal_size_conversations_are_shuffled_once():
    df = make_df(random_conversation(1, 8), TURNS_SCHEMA).withColumn(
        "conv_id", F.col("conv_id").cast("string")
    )
    assert plan_of(summarize_repairs(repair_conversations(df))).count("Exchange") == 1


def test_empty_input():
    assert (
        collect_sorted(
            summarize_repairs(repair_conversations(make_df([], TURNS_SCHEMA)))
        )
        == []
    )
