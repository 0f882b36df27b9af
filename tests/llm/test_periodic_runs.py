"""Tests for periodic run detection and the recompression grammar, checked against brute-force search."""

import hashlib
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from postlens.errors import InputError
from postlens.llm.periodic_runs import find_periodic_runs, find_runs_in_texts
from postlens.llm.queries import periodic_run_report
from postlens.llm.recompression import Grammar
from tests.support import create_df, rows


def naive_runs(text, min_words=24, min_repeats=3):
    """Return ``(n_words, runs, collapsed_text)`` by checking every period at every position."""
    words = [word.decode() for word in (text or "").encode().split()]
    period_by_span = {}
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.flatnonzero(
            np.concatenate([[True], word_ids[:-period] != word_ids[period:], [True]])
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(breaks[i]), int(lengths[i])), period)
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ),
    )


def naive_report(doc_id, text):
    _, runs, collapsed = naive_runs(text)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    digests = (
        hashlib.sha256(content.encode()).hexdigest()
        for content in (serialized_runs, collapsed)
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def repetitive_sequences(rng, depth=3):
    """Generate a sequence over a small alphabet with nested, overlapping and partial repeats."""
    if not depth:
        return rng.integers(3, size=rng.integers(1, 4)).tolist()
    unit = repetitive_sequences(rng, depth - 1)
    return (unit * 5)[: rng.integers(1, 5 * len(unit) + 1)] + repetitive_sequences(
        rng, depth - 1
    )


def fibonacci_word(n_steps):
    previous, current = [0], [0, 1]
    for _ in range(n_steps):
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize("seed", range(12))
def test_longest_common_extensions_match_brute_force_in_both_directions(seed):
    inner = (
        fibonacci_word(8)
        if seed == 0
        else repetitive_sequences(np.random.default_rng(seed))[:120]
    )
    symbols = np.array([7, *inner, 8])
    position_pairs = np.array(np.triu_indices(len(symbols), 1))
    for sequence, grammar in (
        (symbols, Grammar.of(symbols)),
        (symbols[::-1], Grammar.of(symbols).mirrored()),
    ):
        expected = [
            np.argmin(sequence[i:][: len(sequence) - j] == sequence[j:])
            for i, j in position_pairs.T
        ]
        assert (
            grammar.extensions(position_pairs).tolist()
            == grammar.extensions(position_pairs[::-1]).tolist()
            == expected
        )


def test_grammar_alternates_block_and_pair_compression_with_bounded_depth():
    levels = Grammar.of(np.array([7, *fibonacci_word(22), 8])).levels
    assert (
        len(levels) < 120 and len([*groupby(level.has_blocks for level in levels)]) > 10
    )


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (2, 2), (7, 4)])
def test_runs_match_brute_force(min_words, min_repeats):
    rng = np.random.default_rng(min_words)
    texts = [
        " ".join(map(str, sequence))
        for sequence in (
            fibonacci_word(12),
            *(repetitive_sequences(rng, i % 5) for i in range(300)),
        )
    ]
    for text, result in zip(
        texts,
        find_runs_in_texts(pa.array(texts), min_words, min_repeats).to_pylist(),
        strict=True,
    ):
        runs = [tuple(run.values()) for run in result["runs"]]
        assert (result["n_words"], runs, result["collapsed_text"]) == naive_runs(
            text, min_words, min_repeats
        )


def test_report_handles_edge_case_texts_and_ties(spark):
    texts = [
        None,
        "",
        " \t\r\n",
        "a " * 23,
        "a " * 24,
        "a " * 24,
        "a A " * 12,
        "é x\x0b😀\n" * 13,
        "a " * 24 + "b " * 24,
        "a b " * 24 + "c " * 24,
        ("a " * 30 + "b ") * 3 + "a",
        " ".join([*map(str, range(10))] * 3)[:-2],
    ]
    documents = [*enumerate(texts), (4, texts[4]), (None, texts[6])]
    report_df = periodic_run_report(
        create_df(spark, "doc_id long, text string", documents)
    )
    assert sorted(rows(report_df), key=repr) == sorted(
        (naive_report(*document) for document in documents), key=repr
    )


def test_handles_batch_with_only_an_empty_text(spark):
    assert rows(
        periodic_run_report(create_df(spark, "doc_id long, text string", [(0, "")]))
    ) == [naive_report(0, "")]


def test_long_text_is_not_truncated(spark):
    unique_prefix = " ".join(map(str, range(200_000)))
    unit = " ".join(f"w{i}" for i in range(70_001))
    text = " ".join([unique_prefix, unit, unit, unit, *["ha"] * 100_000])
    (row,) = (
        find_periodic_runs(create_df(spark, "text string", [(text,)]))
        .drop("text")
        .collect()
    )
    assert [*map(tuple, row.runs)] == [
        (200_000, 210_003, 70_001),
        (410_003, 100_000, 1),
    ]
    assert row.collapsed_text == f"{unique_prefix} {unit} ha"


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    docs_df = create_df(spark, "runs int, start int, body string", [(1, None, "x x y")])
    result_df = find_periodic_runs(docs_df, "body", min_words=2, min_repeats=2)
    assert result_df.columns == ["runs", "start", "body", "n_words", "collapsed_text"]
    assert rows(result_df) == [([(0, 2, 1)], None, "x x y", 3, "x y")]
    assert rows(find_periodic_runs(docs_df.filter("runs = 0"), "body")) == []
    with pytest.raises(InputError, match="twice"):
        find_periodic_runs(docs_df, "body", min_repeats=1)
