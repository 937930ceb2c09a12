"""Find the minimum-cost edits that make roles alternate, using the Four Russians method.

A conversation is well formed if it is empty, or is an optional system turn followed by pairs of
user and assistant turns. This defines a four-state automaton, and the minimum remaining cost from
each state forms a vector of four costs. After subtracting the minimum, only a few dozen distinct
vectors are possible. A lookup table can therefore map the cost vector after any block of turns to
the vector before it, and a conversation's cost is computed backward with one lookup per block.

Each block is then expanded backward from the vector after it. With the remaining cost known after
every turn, the traceback picks the alphabetically first edit that stays on a minimum-cost path.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

from keyrepair.llm.arrays import sizes_to_offsets, offsets_to_sequence_ids, ranges

# A turn is encoded as its role's initial ("o" for other roles), in upper case if it is truncated.
OTHER = "o"
UNUSABLE = "x"
CLOSING = "$"
PADDING = " "
SYMBOLS = f"{PADDING}{CLOSING}{UNUSABLE}suaoSUAO"
SYMBOLS_PER_BLOCK = 4

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
INSERT_COST = 2
REROLE_COST = 2
DELETE_COST = 3
TRUNCATED_COST = 1
# Indexed by state: the next state after a turn of the expected role, and after each keepable turn.
STATE_AFTER_EXPECTED_TURN = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
STATE_AFTER_KEPT_TURN = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER, CLOSING: START},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER, CLOSING: START},
)
# Id of the all-zero cost vector that follows a conversation's closing symbol.
FINISHED = 0


@dataclass(frozen=True, order=True)
class _Transition:
    """A transition on one symbol, ordered by ``cost`` (including the suffix), then ``edits``."""

    cost: int
    edits: str
    state: int


def _best_transition(
    state: int, symbol: str, suffix_costs: tuple[int, ...]
) -> _Transition:
    if symbol == PADDING:
        return _Transition(suffix_costs[state], "", state)
    transitions = []
    truncation_penalty = TRUNCATED_COST * symbol.isupper()
    # A third consecutive insertion would only return to the state reached after the first.
    for num_inserts in range(3):
        options = []
        if (
            state_if_kept := STATE_AFTER_KEPT_TURN[state].get(symbol.lower())
        ) is not None:
            options.append(
                ("" if symbol == CLOSING else "K", truncation_penalty, state_if_kept)
            )
        if symbol != CLOSING:
            options.append(("D", DELETE_COST, state))
        if symbol not in (CLOSING, UNUSABLE):
            options.append(
                (
                    "R",
                    REROLE_COST + truncation_penalty,
                    STATE_AFTER_EXPECTED_TURN[state],
                )
            )
        transitions += (
            _Transition(
                num_inserts * INSERT_COST + cost + suffix_costs[next_state],
                "I" * num_inserts + edit,
                next_state,
            )
            for edit, cost, next_state in options
        )
        state = STATE_AFTER_EXPECTED_TURN[state]
    return min(transitions)


@dataclass(frozen=True)
class EditTrace:
    """The cost and final state of each sequence, and the ``offsets`` of its edits.

    For each edit, ``letter`` is its operation code, ``turn`` is the index of the turn it applies
    to or is inserted before, and ``assistant_due`` is whether an assistant turn is expected there.
    """

    costs: np.ndarray
    states: np.ndarray
    offsets: np.ndarray
    letter: np.ndarray
    turn: np.ndarray
    assistant_due: np.ndarray


class BlockTransitionTables:
    """Lookup tables indexed by cost vector id, then by symbol or block of symbols.

    Symbol sequences are passed as concatenated bytes with offsets. A sequence can be any slice of
    a conversation, provided that its initial state and the cost vector after it are known.
    """

    def __init__(self) -> None:
        vectors, transitions, vector_steps = [(0,) * len(STATES)], [], []
        # The list doubles as a worklist: it grows until no symbol produces a new vector.
        for suffix_costs in vectors:
            for symbol in SYMBOLS:
                best_transitions = [
                    _best_transition(state, symbol, suffix_costs) for state in STATES
                ]
                min_cost = min(best_transitions).cost
                normalized_costs = tuple(
                    transition.cost - min_cost for transition in best_transitions
                )
                if normalized_costs not in vectors:
                    vectors.append(normalized_costs)
                transitions += best_transitions
                vector_steps.append((vectors.index(normalized_costs), min_cost))
        shape = (len(vectors), len(SYMBOLS))
        self.vectors = np.array(vectors)
        self._before, cost_deltas = np.array(vector_steps, np.int16).T.reshape(
            2, *shape
        )
        self._after = (
            np.array([transition.state for transition in transitions])
            .reshape(-1, len(STATES))
            .T
        )
        self._edits = (
            np.array([transition.edits for transition in transitions], "S3")
            .reshape(-1, len(STATES))
            .T
        )

        blocks = np.array(list(product(range(len(SYMBOLS)), repeat=SYMBOLS_PER_BLOCK)))
        self._before_block = np.arange(len(vectors))[:, None]
        self._block_rise = 0
        for symbols in blocks.T[::-1]:
            self._block_rise = (
                self._block_rise + cost_deltas[self._before_block, symbols]
            )
            self._before_block = self._before[self._before_block, symbols]

    def vectors_before(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cost vector id before each sequence, indexed by ``[sequence, id after it]``."""
        _, codes, block_offsets = _encode_blocks(data, offsets)
        all_vector_ids = np.tile(
            np.arange(len(self.vectors), dtype=np.int16), (len(offsets) - 1, 1)
        )
        _, start_vector_ids = _run_automaton_backward(
            self._before_block, codes[:, None], block_offsets, all_vector_ids
        )
        return start_vector_ids

    def trace(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        start_states: np.ndarray,
        end_vector_ids: np.ndarray,
    ) -> EditTrace:
        """Return each sequence's optimal edits, given its initial state and the vector after it."""
        blocks, codes, block_offsets = _encode_blocks(data, offsets)
        block_end_vector_ids, start_vector_ids = _run_automaton_backward(
            self._before_block, codes, block_offsets, end_vector_ids
        )
        block_deltas = self._block_rise[block_end_vector_ids, codes]
        sequence_deltas = np.bincount(
            offsets_to_sequence_ids(block_offsets), block_deltas, len(start_vector_ids)
        )

        table_indices = np.empty(blocks.shape, np.int64)
        vector_ids = block_end_vector_ids
        for position in reversed(range(SYMBOLS_PER_BLOCK)):
            table_indices[:, position] = vector_ids * len(SYMBOLS) + blocks[:, position]
            vector_ids = self._before[vector_ids, blocks[:, position]]
        table_indices = table_indices.ravel()
        symbol_offsets = SYMBOLS_PER_BLOCK * block_offsets
        entry_states, end_states = _run_automaton(
            self._after, table_indices, symbol_offsets, start_states
        )
        costs = (
            sequence_deltas.astype(np.int64)
            + self.vectors[start_vector_ids, start_states]
            - self.vectors[end_vector_ids, end_states]
        )

        op_matrix = self._edits[entry_states, table_indices].view("S1").reshape(-1, 3)
        symbol_indices, prior_inserts = np.nonzero(op_matrix)
        edit_offsets = np.searchsorted(symbol_indices, symbol_offsets)
        turn_indices = (
            symbol_indices - symbol_offsets[offsets_to_sequence_ids(edit_offsets)]
        )
        expects_assistant = (entry_states[symbol_indices] == AFTER_USER) ^ (
            prior_inserts % 2 == 1
        )
        edit_ops = op_matrix[symbol_indices, prior_inserts]
        return EditTrace(
            costs, end_states, edit_offsets, edit_ops, turn_indices, expects_assistant
        )


def _encode_blocks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbol ids (one row per block), the block codes and the block offsets."""
    symbol_ids = np.zeros(256, np.int64)
    symbol_ids[list(SYMBOLS.encode())] = range(len(SYMBOLS))
    sizes = np.diff(offsets)
    block_offsets = sizes_to_offsets(-(-sizes // SYMBOLS_PER_BLOCK))
    blocks = np.full((block_offsets[-1], SYMBOLS_PER_BLOCK), SYMBOLS.index(PADDING))
    blocks.ravel()[ranges(SYMBOLS_PER_BLOCK * block_offsets[:-1], sizes)] = symbol_ids[
        data
    ]
    return (
        blocks,
        np.ravel_multi_index(blocks.T, (len(SYMBOLS),) * SYMBOLS_PER_BLOCK),
        block_offsets,
    )


def _run_automaton(
    table: np.ndarray, inputs: np.ndarray, offsets: np.ndarray, start_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run an automaton on all sequences at once; return its states before each input and at the end."""
    states = start_states.copy()
    sizes = np.diff(offsets)
    entry_states = np.empty((len(inputs), *start_states.shape[1:]), start_states.dtype)
    active = np.arange(len(sizes))
    for step in range(sizes.max(initial=0)):
        active = active[sizes[active] > step]
        positions = offsets[active] + step
        entry_states[positions] = states[active]
        states[active] = table[entry_states[positions], inputs[positions]]
    return entry_states, states


def _run_automaton_backward(
    table: np.ndarray, inputs: np.ndarray, offsets: np.ndarray, start_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    entry_states, end_states = _run_automaton(
        table, inputs[::-1], offsets[-1] - offsets[::-1], start_states[::-1]
    )
    return entry_states[::-1], end_states[::-1]
