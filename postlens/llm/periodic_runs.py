"""Detect and collapse periodic runs of words, such as repetition loops in generated text.

In a run of period ``q``, many consecutive words equal the word ``q`` positions later. For each period it is therefore
enough to sample a grid of positions about ``2q`` apart, giving ``n log n`` candidates in total. Forward and backward
longest common extension (LCE) queries on a grammar of the words then give each candidate's exact span.

The search needs no shuffle, and the texts in a batch share one grammar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from postlens.errors import InputError
from postlens.llm.batches import (
    WHITESPACE,
    TokenizedTexts,
    lengths_to_offsets,
    make_list_array,
    concat_ranges,
    releases_memory,
    iter_slices,
    make_struct_array,
)
from postlens.llm.recompression import Grammar
from postlens.llm.tables import with_struct_fields
from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WORDS, MIN_REPEATS = 24, 3
_SLICE_BYTES = 1 << 20
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


def find_periodic_runs(
    documents: DataFrame,
    text: str = "text",
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed_text`` to every row.

    Words are split on ASCII whitespace, compared case-sensitively, and indexed from 0. A run is a maximal periodic span
    with smallest period ``q`` and at least ``max(min_words, min_repeats * q)`` words. ``runs`` lists every run as
    ``(start, length, period)``, sorted by start and then period; runs may overlap or nest. ``collapsed_text`` drops
    all words after the first period of each run and joins the rest with single spaces.

    A null or empty text has no words, no runs and an empty collapsed text. Very long texts are not truncated and need
    about 200 bytes of memory per word. Rows are processed independently, so duplicates are kept and empty input gives
    empty output. Other columns pass through unchanged, including nulls, unless an output column with the same name
    overwrites them.
    """
    if min_repeats < 2:
        raise InputError("a run has to repeat its period at least twice")

    @arrow_udf(_RESULT_SCHEMA)
    @releases_memory
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = (
                texts[chunk_slice] for chunk_slice in iter_slices(texts, _SLICE_BYTES)
            )
            yield pa.concat_arrays(
                [find_runs_in_texts(chunk, min_words, min_repeats) for chunk in chunks]
            )

    return with_struct_fields(documents, find_runs_udf(text))


def find_runs_in_texts(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    """Compute the output columns of :func:`find_periodic_runs` for an Arrow array of texts."""
    words = TokenizedTexts.of(texts, WHITESPACE, keep_case=True)
    # Surround each text with unique sentinel symbols so that extensions cannot cross text boundaries.
    sentinel_positions = words.bounds + np.arange(len(words.bounds))
    symbols = np.insert(
        words.codes, words.bounds, len(words.distinct) + np.arange(len(words.bounds))
    )
    starts, periods, lengths = _detect_runs(
        symbols, sentinel_positions[:-1] + 1, words.counts, min_words, min_repeats
    )

    text_indices = np.searchsorted(sentinel_positions, starts) - 1
    word_starts = starts - text_indices - 1
    n_positions = len(words.codes) + 1
    start_counts, end_counts = (
        np.bincount(word_starts + offsets, minlength=n_positions)
        for offsets in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    collapsed_words = make_list_array(
        lengths_to_offsets(keep_mask)[words.bounds],
        words.distinct.take(words.codes[keep_mask]),
    )
    runs = make_struct_array(
        start=word_starts - words.bounds[text_indices], length=lengths, period=periods
    )
    return make_struct_array(
        n_words=words.counts,
        runs=make_list_array(np.searchsorted(starts, sentinel_positions), runs),
        collapsed_text=pc.binary_join(
            collapsed_words, pa.scalar(" ", pa.large_string())
        ).cast(pa.string()),
    )


def _detect_runs(
    symbols: np.ndarray,
    text_starts: np.ndarray,
    word_counts: np.ndarray,
    min_words: int,
    min_repeats: int,
) -> np.ndarray:
    """Return the starts, periods and lengths of the runs in all texts, sorted by those keys in that order."""
    forward = Grammar.of(symbols)
    backward = forward.mirrored()
    runs = np.empty((3, 0), np.int64)
    for positions, periods in _harmonic_grid(
        text_starts, word_counts, min_words, min_repeats
    ):
        match_indices = np.flatnonzero(
            symbols[positions] == symbols[positions + periods]
        )
        positions = positions[match_indices]
        periods = periods[match_indices]
        pairs = np.stack([positions, positions + periods])
        backward_lce = backward.extensions(len(symbols) - pairs)
        lengths = backward_lce + periods + forward.extensions(pairs)
        is_long_enough = lengths >= np.maximum(min_words, min_repeats * periods)
        runs = _keep_smallest_periods(
            np.hstack(
                [
                    runs,
                    np.stack([positions - backward_lce, periods, lengths])[
                        :, is_long_enough
                    ],
                ]
            )
        )
    return runs[:, np.lexsort(runs[::-1])]


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by span. The same run is found at several positions and at multiples of its period."""
    starts, periods, lengths = runs
    sorted_runs = runs[:, np.lexsort((periods, lengths, starts))]
    return sorted_runs[:, np.diff(sorted_runs[::2], prepend=-1).any(axis=0)]


def _harmonic_grid(
    text_starts: np.ndarray, word_counts: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate positions and periods such that every run contains a position that repeats at the run's period.

    Periods are batched in power-of-two ranges, which keeps the number of candidates in memory linear in the word count.
    """
    max_periods = np.where(word_counts >= min_words, word_counts // min_repeats, 0)
    for exponent in range(int(max_periods.max(initial=0)).bit_length()):
        n_periods = np.clip(max_periods + 1 - 2**exponent, 0, 2**exponent)
        periods = concat_ranges(np.full(len(word_counts), 2**exponent), n_periods)
        strides = np.maximum(min_words, min_repeats * periods) - periods
        n_positions = (np.repeat(word_counts, n_periods) - periods) // strides
        base_offsets = np.repeat(np.repeat(text_starts, n_periods) - 1, n_positions)
        yield base_offsets + np.repeat(strides, n_positions) * concat_ranges(
            np.ones_like(strides), n_positions
        ), np.repeat(periods, n_positions)
