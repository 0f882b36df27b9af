"""Tests for the sparse products, block packing, materialization and folds used by the iterative classifiers."""

import os
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from postlens.corpus import Corpus
from postlens.models import sparse
from postlens.models.blocks import (
    BLOCK_VALUES_SETTING,
    MIN_BLOCKS,
    Block,
    pack_training_set,
)
from postlens.models.rounds import train, build_trained_model
from postlens.operators import metrics
from postlens.operators.features import TrainingSet
from postlens.operators.holdout import stratified_fold_column, with_stratified_folds
from postlens.operators.recipes import LOWERCASE, NO_REPOSTS, STANDARD
from postlens.plans.staging import materialize
from tests import dense
from tests.support import create_df, rows


def coefficients(coefficients_df, terms):
    coefficient_rows = rows(coefficients_df)
    assert [term for term, _, _ in coefficient_rows] == terms
    (intercept,) = {intercept for _, _, intercept in coefficient_rows}
    return np.array([weight for _, weight, _ in coefficient_rows]), intercept


def build_training_set(spark, *examples):
    examples_df = create_df(
        spark,
        "row_id long, example_text string, label string",
        [(i, *e) for i, e in enumerate(examples)],
    )
    return TrainingSet.of(examples_df, None)


def test_sparse_matrix_products_match_dense():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 70)) * (
        rng.random((40, 70)) < np.linspace(0, 1, 40)[:, None] ** 2
    )
    row_order, _, bands = sparse.build_row_bands(*matrix.nonzero(), matrix[matrix != 0])
    vectors = rng.normal(size=(70, 3))
    assert sparse.times(bands, vectors) == pytest.approx(
        matrix[row_order] @ vectors, abs=1e-5
    )
    assert sparse.times(bands, vectors, squared=True) == pytest.approx(
        matrix[row_order] ** 2 @ vectors, abs=1e-5
    )


@pytest.mark.parametrize(
    "recipe", [STANDARD, LOWERCASE, NO_REPOSTS], ids=lambda recipe: recipe.name
)
def test_reference_corpus_spans_multiple_blocks(corpus, recipe):
    assert pack_training_set(corpus.training_set(recipe)).blocks.count() > 1


@pytest.fixture(scope="module")
def originals(spark, sample):
    return Corpus(spark, sample).training_set(NO_REPOSTS)


def fit_coefficients(train_set, learner, n_blocks=None):
    packed_data = pack_training_set(train_set, n_blocks=n_blocks)
    assert packed_data.blocks.count() == (n_blocks or MIN_BLOCKS)
    return rows(
        build_trained_model(
            packed_data, learner, *train(packed_data, [learner])
        ).coefficients()
    )


def test_block_size_accounts_for_packing_overhead(originals, set_conf):
    set_conf(BLOCK_VALUES_SETTING, (originals.n_values + originals.n_examples) // 2)
    assert pack_training_set(originals).blocks.count() >= 8


def build_block_term_rows(n_examples=25_000, terms_per_example=20):
    example_ids = np.arange(n_examples).repeat(terms_per_example)
    feature_indices = (
        1
        + (example_ids * 7 + np.tile(np.arange(terms_per_example), n_examples) * 31)
        % 1_000
    )
    example_columns = {
        "draw": example_ids,
        "shard": example_ids // 128,
        "sign": example_ids % 3 // 2 * 2 - 1,
        "fold": example_ids * 0,
    }
    return pa.table(
        example_columns
        | {
            "coordinate": feature_indices,
            "df": feature_indices + n_examples,
            "value": feature_indices / 1_000,
        }
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def list_shuffle_ids(spark):
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    return {
        file.name.split("_")[1]
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialize_cleans_up_shuffle_files(spark):
    initial_shuffle_ids = list_shuffle_ids(spark)
    df = spark.range(100).repartition(3)
    assert len(materialize(df).collect()) == 100
    assert not list_shuffle_ids(spark) - initial_shuffle_ids


@pytest.mark.parametrize("n_folds", [3, 20])
def test_boundary_based_folds_match_rank_based_folds(spark, n_folds):
    labels = ["fake"] * 7 + ["real"] * 2 + [None]
    df = create_df(
        spark,
        "row_id long, label string",
        [(i * 37 % 101 - 50, labels[i % 10]) for i in range(70)],
    )
    assert rows(df.withColumn("fold", stratified_fold_column(df, n_folds))) == rows(
        with_stratified_folds(df, n_folds)
    )


def test_block_packing_uses_bounded_memory_and_is_independent_of_batching():
    table = build_block_term_rows()
    chunked_table = pa.Table.from_batches(table.to_batches(9_999))
    block, peak_bytes = measure_peak_memory(
        lambda: Block.of(chunked_table, 50_000, unit_length=True)
    )
    assert peak_bytes < 65 * len(table)
    np.testing.assert_equal(block, Block.of(table, 50_000, unit_length=True))
