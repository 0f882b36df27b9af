"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985).

Each state represents the word sequences that share the same end positions in the items. These are the suffixes of
the state's longest sequence that are longer than the longest sequence of its suffix link. A *window* is an n-gram of
``width`` words from an item, or the whole item if it is shorter. A state contains at most one window, so the state
id also identifies the window.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    find_sorted_positions,
    concat_ranges,
)
from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_ROOT, _NONE = 0, -1


@dataclass(frozen=True)
class WindowMatches:
    """Window matches in a word stream: the last word's position, the window's state, and the full match length."""

    ends: np.ndarray
    windows: np.ndarray
    match_lengths: np.ndarray


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored as flat arrays. ``edge_bounds`` delimits each state's edges, sorted by word."""

    vocabulary: pa.Array
    bigrams: np.ndarray
    edge_bounds: np.ndarray
    edge_words: np.ndarray
    edge_targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    # Per state: its window length (0 if it has none), and the nearest state with a window along its suffix links.
    window_lengths: np.ndarray
    nearest_windows: np.ndarray
    # Per state: the indices of the items that contain its window.
    item_bounds: np.ndarray
    item_numbers: np.ndarray

    @classmethod
    def of(cls, items: TokenizedTexts, width: int) -> SuffixAutomaton:
        """Build the automaton for all items, in time linear in their total word count."""
        vocab_size = len(items.distinct)
        codes = items.codes.astype(np.int64)
        sequences = [
            codes[start:stop].tolist()
            for start, stop in pairwise(items.bounds.tolist())
        ]
        builder = _AutomatonBuilder()
        for sequence in sequences:
            builder.add(sequence)
        item_windows = {
            (state, item_index, min(width, len(sequence)))
            for item_index, sequence in enumerate(sequences)
            for state in builder.windows(sequence, min(width, len(sequence)))
        }
        states, item_indices, window_sizes = (
            np.array(sorted(item_windows), np.int32).reshape(-1, 3).T
        )
        links = np.array(builder.links, np.int32)
        lengths = np.array(builder.lengths, np.int32)
        window_lengths = np.zeros_like(lengths)
        window_lengths[states] = window_sizes
        nearest = np.where(
            window_lengths > 0, np.arange(len(links)), np.maximum(links, _ROOT)
        )
        while (nearest != nearest[nearest]).any():
            nearest = nearest[nearest]
        edges = np.fromiter(
            (edge for out_edges in builder.edges for edge in sorted(out_edges.items())),
            (np.int32, 2),
        )
        return cls(
            vocabulary=items.distinct,
            bigrams=np.unique(codes[:-1] * vocab_size + codes[1:]),
            edge_bounds=lengths_to_offsets(
                np.fromiter(map(len, builder.edges), np.int32)
            ).astype(np.int32),
            edge_words=edges[:, 0].copy(),
            edge_targets=edges[:, 1].copy(),
            links=links,
            lengths=lengths,
            window_lengths=window_lengths,
            nearest_windows=nearest,
            item_bounds=lengths_to_offsets(np.bincount(states, minlength=len(links))),
            item_numbers=item_indices,
        )

    def find(self, texts: TokenizedTexts) -> WindowMatches:
        """Find every occurrence of a window in ``texts``."""
        codes = (
            pc.index_in(texts.distinct, self.vocabulary)
            .fill_null(_NONE)
            .to_numpy()
            .astype(np.int64)[texts.codes]
        )
        positions, restarts = self._stretches(codes, texts.bounds)
        states, match_lengths = self._stream(
            codes[positions].tolist(), restarts.tolist()
        )
        matches = [(positions[:0], states[:0], match_lengths[:0])]
        # Several windows can end at the same position: one of full width, and any short items that are its suffixes.
        while len(states):
            states = self.nearest_windows[states]
            has_window = states != _ROOT
            positions = positions[has_window]
            states = states[has_window]
            match_lengths = match_lengths[has_window]
            covers_window = match_lengths >= self.window_lengths[states]
            matches.append(
                (
                    positions[covers_window],
                    states[covers_window],
                    match_lengths[covers_window],
                )
            )
            states = self.links[states]
        return WindowMatches(*map(np.concatenate, zip(*matches, strict=True)))

    def _stretches(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate positions to scan, and a mask of those that start a segment.

        A match cannot span a bigram that occurs in no item, so texts are split into segments at such bigrams.
        Segments shorter than the shortest window cannot contain a match and are skipped.
        """
        bigram_starts = np.flatnonzero((codes[:-1] != _NONE) & (codes[1:] != _NONE))
        is_known = (
            find_sorted_positions(
                self.bigrams,
                codes[bigram_starts] * len(self.vocabulary) + codes[bigram_starts + 1],
            )
            >= 0
        )
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[bigram_starts[is_known] + 1] = False
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        starts = segment_offsets[:-1]
        sizes = np.diff(segment_offsets)
        min_window_length = self.window_lengths.min(
            where=self.window_lengths > 0, initial=np.iinfo(np.int32).max
        )
        is_candidate = (sizes >= min_window_length) & (codes[starts] != _NONE)
        positions = concat_ranges(starts[is_candidate], sizes[is_candidate])
        return positions, is_boundary[positions]

    def _stream(
        self, words: list[int], restarts: list[bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each word, the state and length of the longest item substring that ends at that word."""
        edge_bounds = self.edge_bounds.data
        edge_words = self.edge_words.data
        targets = self.edge_targets.data
        links = self.links.data
        lengths = self.lengths.data
        states = []
        match_lengths = []
        state = length = _ROOT
        for word, restart in zip(words, restarts, strict=True):
            if restart:
                state, length = _ROOT, 0
            while True:
                end = edge_bounds[state + 1]
                edge = bisect_left(edge_words, word, edge_bounds[state], end)
                if edge < end and edge_words[edge] == word:
                    break
                state = links[state]
                length = lengths[state]
            state, length = targets[edge], length + 1
            states.append(state)
            match_lengths.append(length)
        return np.array(states, np.int64), np.array(match_lengths, np.int64)


class _AutomatonBuilder:
    """Mutable representation of the automaton, used during construction."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.links, self.lengths = [_NONE], [0]

    def _new_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.edges[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            self.lengths[state] + 1, self.links[target], dict(self.edges[target])
        )
        self.links[target] = clone
        while state != _NONE and self.edges[state][word] == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def add(self, sequence: list[int]) -> None:
        """Extend the automaton to accept every substring of ``sequence``."""
        last = _ROOT
        for word in sequence:
            if word in self.edges[last]:
                last = self._solid_target(last, word)
                continue
            state = last
            last = self._new_state(self.lengths[last] + 1, _ROOT, {})
            while state != _NONE and word not in self.edges[state]:
                self.edges[state][word] = last
                state = self.links[state]
            if state != _NONE:
                self.links[last] = self._solid_target(state, word)

    def windows(self, sequence: list[int], width: int) -> Iterator[int]:
        """Yield the state of each ``width``-word window in ``sequence``, which must already have been added."""
        state = _ROOT
        for n_read, word in enumerate(sequence, 1):
            state = self.edges[state][word]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if n_read >= width:
                yield state
