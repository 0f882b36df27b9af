"""Tests for pivot-index embedding deduplication, checked against all-pairs cosine similarity."""

import math

import numpy as np

from postlens.llm.embedding_dedup import (
    PivotIndexConfig,
    measure_recall,
    find_near_duplicate_vectors,
)
from postlens.llm.queries import embedding_duplicates
from tests.llm.brute_force import cosine_components
from tests.llm.samples import with_clashing_columns
from tests.support import create_df, read_records, rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def _make_embeddings_df(spark, vectors, labels):
    return create_df(
        spark,
        SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
    )


def _random_vectors_at_cosine(vectors, cosines, rng):
    """For each input vector, return a random unit vector with the given cosine similarity to it."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit.shape)
    orthogonal -= unit * (orthogonal * unit).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return unit * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((1500, 64))
    cosines = np.where(np.arange(1500) < 1000, 0.9301, 0.9299)
    vectors = np.concatenate(
        [originals, _random_vectors_at_cosine(originals, cosines, rng)]
    ).astype(np.float32)
    labels = np.arange(3000) % 3
    embeddings_df = _make_embeddings_df(spark, vectors, labels)
    actual = np.array(
        [
            row[1]
            for row in rows(find_near_duplicate_vectors(embeddings_df, within="label"))
        ]
    )
    expected = np.array([row[1] for row in cosine_components(vectors, labels)])
    assert expected.sum() == 2000 and (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.98

    single_list_df = find_near_duplicate_vectors(
        embeddings_df, within="label", index=PivotIndexConfig(n_lists=1)
    )
    recall = sum(row[1] for row in rows(single_list_df)[::7]) / expected[::7].sum()
    assert (
        measure_recall(
            embeddings_df, single_list_df, within="label", every=7, block_bytes=100_000
        )
        == recall
        < 0.9
    )


def test_link_counts_are_exact_across_tiles_for_dense_cluster_with_outliers(spark):
    rng = np.random.default_rng(1)
    centre = np.repeat(rng.standard_normal((1, 16)), 400, axis=0)
    cosines = np.concatenate(
        [np.ones(100), rng.uniform(0.99, 1, 240), rng.uniform(0.9, 0.99, 60)]
    )
    vectors = np.concatenate(
        [
            _random_vectors_at_cosine(centre, cosines, rng),
            rng.standard_normal((400, 16)),
        ]
    ).astype(np.float32)
    labels = (np.arange(800) % 5 == 0).astype(int)
    result_df = find_near_duplicate_vectors(
        _make_embeddings_df(spark, vectors, labels),
        within="label",
        index=PivotIndexConfig(block_vectors=32),
    )
    assert rows(result_df) == cosine_components(vectors, labels)


def test_handles_nulls_duplicate_ids_and_invalid_vectors(spark):
    base_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 3.0],
        [math.nan] * 3,
        [math.inf, 2.0, 3.0],
        None,
    ]
    records = [
        (1, base_vector, 0),
        (2, [2e30, 4e30, 6e30], 0),
        (2, [-1.0, 0.0, 0.0], 0),
        (3, base_vector, 0),
        (3, base_vector, 0),
    ]
    records += [
        (4, base_vector, 1),
        (5, base_vector, None),
        (6, base_vector, None),
        (None, base_vector, 0),
    ]
    records += [(7, [*base_vector, 0.0], 0), (8, [*base_vector, 0.1], 0)]
    records += [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(create_df(spark, SCHEMA, records)), within="label"
    )
    linked = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, *range(10, 22))]
    assert rows(result_df) == [(None, 0, None, True), *sorted(linked + singletons)]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_vectors(create_df(spark, SCHEMA, []))) == []


def test_query_matches_brute_force(spark, sample):
    records = sorted(read_records(sample, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[name] for row in records]) for name in ("embedding", "label")
    )
    assert rows(embedding_duplicates(spark, sample)) == cosine_components(
        vectors, labels
    )
