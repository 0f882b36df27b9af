"""Tests for the T-occurrence Jaccard join, checked against brute-force pairwise overlaps."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import jaccard_join, shingles
from postlens.llm.divide_skip import TileIndex, merge_skip, find_spanning_links
from postlens.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from postlens.llm.queries import near_duplicate_classes
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, rows

SETS = st.sets(st.integers(0, 9), min_size=1).map(sorted)


@settings(max_examples=300)
@given(st.lists(st.tuples(SETS, st.integers(1, 4)), max_size=7), st.integers(1, 12))
def test_merge_skip_matches_brute_force_counts(posting_lists, threshold):
    weights = Counter(
        document for postings, weight in posting_lists for document in postings * weight
    )
    assert list(merge_skip(posting_lists, threshold)) == sorted(
        item for item in weights.items() if item[1] >= threshold
    )


@settings(max_examples=400)
@given(
    st.lists(
        st.tuples(SETS, st.integers(0, 2), st.integers(0, 30)), min_size=1, max_size=14
    ),
    st.integers(30, 100),
)
def test_tile_connectivity_matches_all_pairs_comparison(members, threshold_percent):
    member_lists, unshared_counts, known_components = zip(*members, strict=True)
    weights = [[1 + list_id % 3 for list_id in list_ids] for list_ids in member_lists]
    sizes = [
        sum(weight) + n_unshared
        for weight, n_unshared in zip(weights, unshared_counts, strict=True)
    ]
    index = TileIndex(sizes, member_lists, weights, threshold_percent)
    member_ids = range(len(members))

    def is_similar(a, b):
        overlap = sum(
            1 + list_id % 3 for list_id in set(member_lists[a]) & set(member_lists[b])
        )
        return a != b and 100 * overlap >= threshold_percent * (
            sizes[a] + sizes[b] - overlap
        )

    links = [(a, b) for a in member_ids for b in member_ids if is_similar(a, b)]
    assert [(a, b) for a in member_ids for b in index.partners(a)] == links
    known_links = [(a, known_components.index(known_components[a])) for a in member_ids]
    roots = brute_force.least_reachable(
        member_ids, [*known_links, *find_spanning_links(index, known_components)]
    )
    assert roots == brute_force.least_reachable(member_ids, known_links + links)


def test_overlaps_sum_short_posting_lists_and_batched_products_of_long_lists():
    sets = [random.Random(seed).sample(range(3000), 40 * seed) for seed in range(52)]
    weights = np.array([1 + list_id % 3 for list_ids in sets for list_id in list_ids])
    expected = [
        [
            sum(1 + list_id % 3 for list_id in set(a) & set(b)) * (a is not b)
            for b in sets
        ]
        for a in sets
    ]
    assert (
        jaccard_join._compute_pairwise_overlaps(
            pa.chunked_array([sets[:9], sets[9:]]), weights
        ).tolist()
        == expected
    )


def _adversarial_corpus():
    """Build a corpus with a dense cluster and its outliers, exact duplicates, a near-duplicate chain and boilerplate."""
    rng = random.Random(0)
    base_text = random_text(0, 120)
    boilerplate = random_text(1, 60)
    texts = (
        [apply_random_edits(base_text, seed, seed % 6) for seed in range(150)]
        + [random_text(2, 40)] * 60
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        f"{random_text(seed, seed % 30)} {boilerplate}" for seed in range(10, 130)
    ]
    chain_words = random_text(3, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        "A b  C",
        "a\tb c\n",
        "a b",
        "a b c d",
        "a b c d e",
        "a b c d e a b c d e",
        "É",
        "é",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("block_documents", "sample_every"), [(512, 100), (12, 2)])
def test_clusters_and_links_are_independent_of_tile_size_and_hot_shingles(
    spark, monkeypatch, block_documents, sample_every
):
    monkeypatch.setattr(shingles, "_SAMPLE_EVERY", sample_every)
    texts = _adversarial_corpus()
    clusters_df = cluster_by_jaccard(
        make_documents(spark, texts), block_documents=block_documents, count_links=True
    )
    assert rows(clusters_df) == brute_force.jaccard_components(dict(enumerate(texts)))


def test_counts_dense_cluster_links_without_pairing_blocks(spark, monkeypatch):
    original_deal_tiles = jaccard_join.deal_tiles
    tile_dfs = []

    def record_tiles(*args, **kwargs):
        tile_dfs.append(original_deal_tiles(*args, **kwargs))
        return tile_dfs[-1]

    monkeypatch.setattr(jaccard_join, "deal_tiles", record_tiles)
    texts = [f"{random_text(0, 200)} own{i}" for i in range(400)] + [
        apply_random_edits(random_text(0, 200), 1, 3)
    ]
    clusters_df = cluster_by_jaccard(
        make_documents(spark, texts), block_documents=20, count_links=True
    )
    assert rows(clusters_df) == brute_force.jaccard_components(dict(enumerate(texts)))
    assert tile_dfs[-1].count() < 2 * len(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = random_text(0, 104).split()
    long_text = random_text(1, 150_000)
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += [
        long_text,
        apply_random_edits(long_text, 0, 500),
        f"{long_text[: len(long_text) // 2]} {random_text(2, 75_000)}",
    ]
    assert [
        row[2] for row in rows(cluster_by_jaccard(make_documents(spark, texts)))
    ] == [0, 0, 2, 3, 3, 5]


def test_deduplication_preserves_columns_and_distinct_texts_with_same_id(spark):
    expected = [
        (None, "same"),
        (-3, "SAME"),
        (7, "aaa"),
        (7, "zzz"),
        (8, "aaa"),
        (9, None),
        (10, None),
    ]
    records = [(5, "same"), (5, "same"), (7, "aaa"), (9, None), *expected]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(create_df(spark, "doc_id long, text string", records))
    )
    assert [row[:2] for row in rows(deduplicated_df)] == expected
    assert {value for row in rows(deduplicated_df) for value in row[2:]} == {"mine"}


def test_query_counts_direct_links(spark, tmp_path):
    words = random_text(0, 124).split()
    texts = [
        *(" ".join(words[start : start + 104]) for start in (0, 0, 10, 20)),
        random_text(1, 50),
        None,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    clusters_df = near_duplicate_classes(spark, str(tmp_path)).select(
        "doc_id", "component_id", "n_links"
    )
    assert rows(clusters_df) == [
        (0, 0, 2),
        (1, 0, 2),
        (2, 0, 3),
        (3, 0, 1),
        (4, 4, 0),
        (5, 5, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_by_jaccard(make_documents(spark, []), count_links=True)) == []
