"""Run-length grammar construction by recompression (Jeż, 2016), with longest common extension queries (I, 2017).

Two steps alternate until a single symbol remains. *Block* compression replaces each maximal run of a symbol with a new
symbol. *Pair* compression partitions the alphabet into left and right symbols, and replaces each adjacent left-right
pair with a new symbol. Equal substrings are therefore parsed identically except at their boundaries, so comparing them
takes one step per level going up and one per level going down, regardless of their length.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class GrammarLevel(NamedTuple):
    """A sequence and its parse: symbol ``i`` of the next level expands to ``symbols[bounds[i]:bounds[i + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    has_blocks: bool


class Grammar(NamedTuple):
    """The derivation of a sequence, stored bottom-up with the input sequence as the first level."""

    levels: list[GrammarLevel]

    @classmethod
    def of(cls, symbols: np.ndarray) -> Grammar:
        """Build the grammar for non-negative ``symbols``. The first and last symbols must be unique sentinels."""
        levels, symbols = [], symbols.astype(np.uint32)
        next_symbol = int(symbols.max()) + 1
        rng = np.random.default_rng(0)
        for step in count():
            if len(symbols) == 1:
                return cls(levels)
            if has_blocks := step % 2 == 0:
                merge_mask = symbols[1:] == symbols[:-1]
            else:
                # A random partition merges about a quarter of adjacent pairs. It only affects the grammar's height.
                # Offset the symbols by one, since zero would hash to the same side in every partition.
                is_left = (
                    (symbols + 1) * (rng.integers(1 << 32, dtype=np.uint32) | 1)
                ).view(np.int32) < 0
                merge_mask = is_left[:-1] > is_left[1:]
            if merge_mask.any():
                levels.append(
                    GrammarLevel(
                        symbols,
                        np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]])),
                        has_blocks,
                    )
                )
                symbols, next_symbol = _replace_groups(levels[-1], next_symbol)

    def mirrored(self) -> Grammar:
        """Return the grammar of the reversed sequence."""
        return Grammar(
            [
                GrammarLevel(symbols[::-1], len(symbols) - bounds[::-1], has_blocks)
                for symbols, bounds, has_blocks in self.levels
            ]
        )

    def extensions(self, positions: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each column of two distinct ``positions``."""
        cursors = positions
        active_queries = np.arange(positions.shape[1])
        stopped_by_level = []
        for symbols, bounds, _ in self.levels:
            if not len(active_queries):
                break
            # Skip the rest of the two groups, unless both cursors are at a group start and can be compared a level up.
            groups = np.searchsorted(bounds, cursors)
            remaining = bounds[groups] - cursors
            is_match = symbols[cursors[0]] == symbols[cursors[1]]
            is_unaligned = is_match & remaining.any(axis=0)
            groups += is_unaligned & (remaining == 0)
            cursors = cursors + is_unaligned * (bounds[groups] - cursors).min(axis=0)
            can_ascend = is_match & (bounds[groups] == cursors).all(axis=0)
            stopped_by_level.append(
                (active_queries[~can_ascend], cursors[:, ~can_ascend])
            )
            active_queries = active_queries[can_ascend]
            cursors = groups[:, can_ascend]
        for (symbols, bounds, has_blocks), (
            stopped_queries,
            stopped_cursors,
        ) in reversed(list(zip(self.levels, stopped_by_level, strict=False))):
            # The common prefix of two distinct symbols is the shorter of two runs, the left half of a pair, or empty.
            prefix_length = (
                (bounds[cursors + 1] - bounds[cursors]).min(axis=0) if has_blocks else 1
            )
            cursors = bounds[cursors]
            cursors = np.hstack(
                [
                    cursors
                    + prefix_length * (symbols[cursors[0]] == symbols[cursors[1]]),
                    stopped_cursors,
                ]
            )
            active_queries = np.concatenate([active_queries, stopped_queries])
        ends = np.empty(positions.shape[1], np.int64)
        ends[active_queries] = cursors[0]
        return ends - positions[0]


def _replace_groups(level: GrammarLevel, next_symbol: int) -> tuple[np.ndarray, int]:
    """Return the next level's sequence, with equal groups mapped to the same new symbol, and the next unused symbol."""
    symbols, bounds, has_blocks = level
    parents = symbols[bounds[:-1]]
    sizes = np.diff(bounds)
    groups = np.flatnonzero(sizes > 1)
    rules = parents[groups].astype(np.int64) << 32 | (
        sizes[groups] if has_blocks else symbols[bounds[groups] + 1]
    )
    encoded_rules = pa.array(rules).dictionary_encode()
    parents[groups] = next_symbol + encoded_rules.indices.to_numpy().astype(np.int64)
    return parents, next_symbol + len(encoded_rules.dictionary)
