"""Find the minimum-cost edits that give a conversation a valid role order, using the Four Russians method.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A four-state
automaton checks this. Dynamic programming runs from the last turn to the first and maintains a *cost vector*: the
minimum cost of repairing the remaining turns from each state. After subtracting its minimum, a vector has only a few
hundred possible values, so the effect of every *block* of a few turns is precomputed (Masek and Paterson, 1980) and a
conversation takes one lookup per block.

To reconstruct the edits, each block is expanded backward again from the vector that follows it. A forward pass then
picks, at every turn, the lexicographically smallest edits that still achieve the minimum cost, which breaks all ties
deterministically.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

DELETE, INSERT, KEEP, REROLE = "DIKR"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the role assigned to an inserted or relabeled turn, and the next state for each role initial.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
# A turn's symbol is the 1-based index of its role initial here (0 for other roles), plus TRUNCATED if it is truncated.
ROLE_INITIALS = "sua"
TRUNCATED, UNUSABLE, _PADDING = 4, 8, 9
_N_SYMBOLS, BLOCK_TURNS = 10, 3
# Id of the cost vector at the end of a conversation.
FINAL = 0

# Each edit is an operation code and the role it assigns, if any.
Edits = tuple[tuple[str, str | None], ...]


class EditCosts(NamedTuple):
    """The cost of each edit and the penalty for keeping a truncated turn. All are small positive integers."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class SegmentEffect(NamedTuple):
    """Maps each cost vector that can follow a segment of turns to the preceding vector and the state transitions."""

    vectors: np.ndarray
    states: np.ndarray

    def then(self, following: SegmentEffect) -> SegmentEffect:
        """Compose this segment's effect with that of the ``following`` segment."""
        return SegmentEffect(
            self.vectors[following.vectors],
            np.take_along_axis(
                following.states, self.states[following.vectors], axis=1
            ),
        )


def _enumerate_insertions(state: int) -> Iterator[tuple[Edits, int]]:
    """Yield the edits and resulting state for zero, one and two insertions. A third would only repeat a state."""
    edits: Edits = ()
    for _ in range(3):
        yield edits, state
        edits = (*edits, (INSERT, _NEXT_ROLE[state]))
        state = _TRANSITIONS[state][_NEXT_ROLE[state][0]]


def get_closing_edits(state: int) -> Edits:
    """Return the fewest insertions needed to reach an accepting state."""
    return next(
        edits
        for edits, end_state in _enumerate_insertions(state)
        if end_state in (START, AFTER_ASSISTANT)
    )


def _enumerate_edit_options(
    state: int, symbol: int, costs: EditCosts
) -> Iterator[tuple[int, Edits, int]]:
    """Yield ``(cost, edits, next_state)`` for every way to consume one turn."""
    if symbol == _PADDING:
        yield 0, (), state
        return
    is_truncated, role_code = divmod(symbol, TRUNCATED)
    for insertions, current_state in _enumerate_insertions(state):
        base_cost = len(insertions) * costs.insert
        yield base_cost + costs.delete, (*insertions, (DELETE, None)), current_state
        if symbol != UNUSABLE:
            base_cost = base_cost + is_truncated * costs.truncated
            role = _NEXT_ROLE[current_state]
            yield base_cost + costs.rerole, (*insertions, (REROLE, role)), _TRANSITIONS[
                current_state
            ][role[0]]
            if (
                role_code
                and ROLE_INITIALS[role_code - 1] in _TRANSITIONS[current_state]
            ):
                yield base_cost, (*insertions, (KEEP, None)), _TRANSITIONS[
                    current_state
                ][ROLE_INITIALS[role_code - 1]]


class EditTables:
    """Precomputed lookup tables for one set of edit costs. Cost vectors are referenced by integer id."""

    def __init__(self, costs: EditCosts):
        options = [
            [list(_enumerate_edit_options(state, symbol, costs)) for state in STATES]
            for symbol in range(_N_SYMBOLS)
        ]
        vectors = [
            tuple(len(get_closing_edits(state)) * costs.insert for state in STATES)
        ]
        vector_ids = {vectors[0]: FINAL}
        previous_ids = []
        choices = []
        for next_vector in vectors:
            for options_by_state in options:
                best = [
                    min(
                        (cost + next_vector[next_state], edits, next_state)
                        for cost, edits, next_state in state_options
                    )
                    for state_options in options_by_state
                ]
                vector = tuple(cost - min(best)[0] for cost, _, _ in best)
                if vector_ids.setdefault(vector, len(vectors)) == len(vectors):
                    vectors.append(vector)
                previous_ids.append(vector_ids[vector])
                choices.append([(edits, next_state) for _, edits, next_state in best])
        # Indexed by (next vector id) * _N_SYMBOLS + symbol: the previous vector id and the best edits for each state.
        self._before = previous_ids
        self._choices = choices
        self._block_vectors, self._block_states = self._for_blocks(len(vectors))

    def _for_blocks(self, n_vectors: int) -> tuple[np.ndarray, np.ndarray]:
        """Build both :class:`SegmentEffect` arrays, indexed by block and next vector id.

        A block's first turn is the most significant digit of its index.
        """
        turn_vectors = (
            np.array(self._before, np.uint16).reshape(n_vectors, _N_SYMBOLS).T
        )
        turn_states = np.array(
            [
                [next_state for _, next_state in choices_by_state]
                for choices_by_state in self._choices
            ],
            np.uint8,
        )
        turn_states = turn_states.reshape(n_vectors, _N_SYMBOLS, len(STATES)).swapaxes(
            0, 1
        )
        vectors, states = turn_vectors, turn_states
        for _ in range(BLOCK_TURNS - 1):
            states = np.take_along_axis(
                states[None], turn_states[:, vectors], axis=3
            ).reshape(-1, *states.shape[1:])
            vectors = turn_vectors[:, vectors].reshape(-1, n_vectors)
        return vectors, states

    def effect(self, symbols: str) -> SegmentEffect:
        """Return the effect of a segment, encoded as one digit per turn, for any surrounding turns."""
        blocks = map(int, _split_into_blocks(symbols))
        return compose_effects(
            [
                SegmentEffect(self._block_vectors[block], self._block_states[block])
                for block in blocks
            ]
        )

    def trace(
        self, symbols: str, state: int = START, vector_id: int = FINAL
    ) -> tuple[list[tuple[str, str | None]], int]:
        """Return the edits and end state for a segment that starts in ``state`` and is followed by ``vector_id``."""
        blocks = _split_into_blocks(symbols)
        next_vector_ids = []
        edits = []
        for block in reversed(blocks):
            next_vector_ids.append(vector_id)
            vector_id = self._block_vectors.item(int(block), vector_id)
        for block, vector_id in zip(blocks, reversed(next_vector_ids), strict=True):
            table_indices = []
            for symbol in reversed(block):
                table_indices.append(vector_id * _N_SYMBOLS + int(symbol))
                vector_id = self._before[table_indices[-1]]
            for table_index in reversed(table_indices):
                turn_edits, state = self._choices[table_index][state]
                edits += turn_edits
        return edits, state


def compose_effects(effects: Sequence[SegmentEffect]) -> SegmentEffect:
    """Compose the effects of consecutive segments into one."""
    combined = effects[-1]
    for effect in reversed(effects[:-1]):
        combined = effect.then(combined)
    return combined


def _split_into_blocks(symbols: str) -> list[str]:
    starts = range(0, len(symbols), BLOCK_TURNS)
    return [
        symbols[start : start + BLOCK_TURNS].ljust(BLOCK_TURNS, str(_PADDING))
        for start in starts
    ]
