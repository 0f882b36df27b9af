"""Tests for suffix-automaton decontamination, checked against a brute-force window lookup."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm.batches import NON_ALPHANUMERIC, TokenizedTexts
from postlens.llm.decontamination import find_contamination
from postlens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import benchmark_hits, benchmark_windows, words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, rows

SCHEMA = "item_id long, text string"


@settings(max_examples=400)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_automaton_matches_brute_force_window_search(items, text, window_size):
    def tokenize(texts):
        return TokenizedTexts.of(
            pa.array([" ".join(letters) for letters in texts], pa.string()),
            NON_ALPHANUMERIC,
        )

    automaton = SuffixAutomaton.of(tokenize(items), window_size)
    matches = automaton.find(tokenize([text]))
    actual = {
        (end + 1, automaton.window_lengths[state], item)
        for end, state in zip(matches.ends, matches.windows, strict=True)
        for item in automaton.item_numbers[
            automaton.item_bounds[state] : automaton.item_bounds[state + 1]
        ]
    }
    sizes = {i: min(window_size, len(item)) for i, item in enumerate(items) if item}
    candidates = {
        (stop, size, i)
        for i, size in sizes.items()
        for stop in range(size, len(text) + 1)
    }
    assert actual == {
        (stop, size, item)
        for stop, size, item in candidates
        if text[stop - size : stop] in items[item]
    }
    for end, length in zip(matches.ends, matches.match_lengths, strict=True):
        assert length == max(
            n
            for n in range(end + 2)
            if any(text[end + 1 - n : end + 1] in item for item in items)
        )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_hits_and_item_ids_are_independent_of_shard_count(spark, shard_bytes):
    items = [(seed, random_text(seed, 2 + seed, 6)) for seed in range(22)]
    items += [
        items[5],
        (100, items[9][1]),
        (None, "lonely item"),
        (101, None),
        (102, "..."),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(50 + seed, 60, 7) for seed in range(60)),
        "a Lonely, item",
        "lonely",
        "item",
    ]
    docs_df = with_clashing_columns(make_documents(spark, texts))
    result_df = find_contamination(
        docs_df.union(docs_df),
        create_df(spark, SCHEMA, items),
        window=4,
        shard_bytes=shard_bytes,
    )
    windows = benchmark_windows(items, 4)
    for row, text in zip(collect_sorted_by_id(result_df)[::2], texts, strict=True):
        hit_positions, item_ids = benchmark_hits(text, windows)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words(text)),
            len(hit_positions),
            item_ids,
        )
        assert [
            pos for start, n in row.spans for pos in range(start, start + n)
        ] == sorted(hit_positions)
        assert words(row.clean_text) == [
            word for pos, word in enumerate(words(text)) if pos not in hit_positions
        ]
        assert (hit_positions or row.clean_text == text) and row.digest == "mine"


def test_scans_documents_once_for_ten_shards(spark):
    items = [(seed, random_text(seed, 30)) for seed in range(60)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_documents(
        spark, [f"{left} {right}" for (_, left), (_, right) in pairwise(items)]
    )
    benchmark_df = create_df(spark, SCHEMA, items)
    shard_bytes = sum(len(text) for _, text in items) // 10
    result_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        benchmark_df,
        shard_bytes=shard_bytes,
    )
    assert [
        (row.n_hit, set(row.item_ids)) for row in collect_sorted_by_id(result_df)
    ] == [(60, {str(n), str(n + 1)}) for n in range(59)]
    assert rows_read.value == 59


def test_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("the benchmark left the executors")

    items = [(seed, random_text(seed, 30)) for seed in range(6)]
    docs_df = make_documents(spark, [text for _, text in items])
    benchmark_df = create_df(spark, SCHEMA, items)
    monkeypatch.setattr(type(benchmark_df), "toArrow", fail_if_called)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", fail_if_called)
    results = collect_sorted_by_id(
        find_contamination(docs_df, benchmark_df, shard_bytes=400)
    )
    assert [(row.n_hit, row.item_ids) for row in results] == [
        (30, [str(seed)]) for seed, _ in items
    ]


def test_match_length_and_coverage_thresholds(spark):
    item_words = random_text(0, 30).replace("w", "é").split()
    sizes = [(12, 248), (13, 247), (13, 248), (20, 200_000)]
    texts = [
        f"{'-'.join(item_words[5 : 5 + n_leaked])}; {random_text(1, n_other)}"
        for n_leaked, n_other in sizes
    ]
    results = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts),
            create_df(spark, SCHEMA, [(1, " ".join(item_words))]),
        )
    )
    expected = [(0, 0, False), (13, 13, True), (13, 13, False), (20, 20, False)]
    assert [
        (row.n_hit, row.longest_match, row.contaminated) for row in results
    ] == expected
    assert results[2].clean_text == f"\n; {random_text(1, 248)}"


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        rows(
            find_contamination(
                make_documents(spark, []), create_df(spark, SCHEMA, [(1, "item")])
            )
        )
        == []
    )
    (row,) = find_contamination(
        make_documents(spark, ["some text"]), create_df(spark, SCHEMA, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
