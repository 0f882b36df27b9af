"""Tests comparing decision trees with an exhaustive split search on dense matrices, and forests with Naive Bayes."""

from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from postlens.corpus import Corpus
from postlens.errors import InputError, TrainingError
from postlens.jobs.trees import run_decision_tree, run_random_forest
from postlens.models import trees
from postlens.operators.features import WORDS, TrainingSet
from postlens.operators.recipes import LOWERCASE
from postlens.sources.store import Store
from tests import dense
from tests.support import create_df, read_records, rows


def weighted_gini_impurity(is_fake):
    return 2 * is_fake.sum() * (~is_fake).sum() / len(is_fake)


def compute_split_gains(values, is_fake):
    """Return the Gini gain of each candidate threshold for one term."""
    distinct_values = np.unique(values)
    thresholds = ((distinct_values[1:] + distinct_values[:-1]) / 2)[
        np.diff(distinct_values) > 1e-7
    ]
    return {
        t: weighted_gini_impurity(is_fake)
        - weighted_gini_impurity(is_fake[values <= t])
        - weighted_gini_impurity(is_fake[values > t])
        for t in thresholds
    }


def arrivals(nodes, term_index, data_split):
    """Map each node path to a boolean mask of the examples in ``data_split`` that reach the node."""
    masks_by_path = {"T": np.ones(len(data_split.labels), bool)}
    for node in sorted(nodes, key=lambda node: node.node_path):
        if node.term is not None:
            node_mask = masks_by_path[node.node_path]
            goes_left = data_split.x[:, term_index[node.term]] <= node.threshold
            masks_by_path |= {
                f"{node.node_path}L": node_mask & goes_left,
                f"{node.node_path}R": node_mask & ~goes_left,
            }
    return masks_by_path


def test_decision_tree_matches_hand_computed_splits(spark):
    labels_by_text = {
        "": "real",
        "aa": "real",
        "aa aa": "fake",
        "aa aa bb": "fake",
        "aa aa aa": "fake",
        "cc dd": "fake",
    }
    examples = [
        (row_id, *example) for row_id, example in enumerate(labels_by_text.items())
    ]
    training_set = TrainingSet.of(
        create_df(spark, "row_id long, example_text string, label string", examples),
        None,
        WORDS,
    )
    vocabulary = training_set.numbered_terms()
    nodes_df = trees.build_node_table(
        trees.grow_trees(training_set, vocabulary), vocabulary
    )
    assert rows(
        nodes_df.select("node_path", "term", "threshold", "n_fake", "n_real")
    ) == [
        ("T", "aa", 1.5, 4, 2),
        ("TL", "cc", 0.5, 1, 2),
        ("TLL", None, None, 0, 2),
        ("TLR", None, None, 1, 0),
        ("TR", None, None, 3, 0),
    ]
    with pytest.raises(InputError, match="could give more than"):
        trees.grow_trees(training_set, vocabulary, trees.TreeParams(max_depth=40))


def test_random_forest_trees_are_diverse_and_deterministic(corpus, set_conf):
    training_set = corpus.training_set(LOWERCASE)
    params = replace(trees.RANDOM_FOREST, max_depth=2)
    forest = trees.grow_trees(training_set, training_set.numbered_terms(), params)
    set_conf("spark.sql.shuffle.partitions", 11)
    assert all(
        map(
            np.array_equal,
            forest,
            trees.grow_trees(training_set, training_set.numbered_terms(), params),
        )
    )
    sample_sizes = (forest.n_fake + forest.n_real)[: forest.n_trees]
    assert len(sample_sizes) == 100 and sample_sizes.mean() == pytest.approx(
        training_set.n_examples, rel=0.03
    )
    assert len(set(sample_sizes)) > 10 and len(set(forest.term[:100])) > 10


def test_job_without_real_label_fails_and_publishes_nothing(
    spark, awkward, altered, tmp_path
):
    fake_posts = [
        post for post in read_records(awkward, "train_posts") if post["label"] != "real"
    ]
    with pytest.raises(
        TrainingError, match="no training example with the label 'real'"
    ):
        run_decision_tree(Corpus(spark, altered(train_posts=fake_posts)), str(tmp_path))
    assert Store(spark, str(tmp_path)).snapshot().names() == []


def test_examples_are_materialized_once_and_task_size_does_not_affect_trees(
    corpus, monkeypatch
):
    training_set = corpus.training_set(LOWERCASE)
    params = replace(trees.RANDOM_FOREST, n_trees=5, max_depth=4)
    vocabulary = training_set.numbered_terms()
    row_counts = []
    materialize = trees.materialize
    expected = trees.grow_trees(training_set, vocabulary, params)

    def materialize_and_record_count(df):
        df = materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(trees, "materialize", materialize_and_record_count)
    monkeypatch.setattr(
        trees,
        "TASK_VALUES",
        (training_set.n_values + training_set.n_examples) // 19,
        raising=False,
    )
    assert all(
        map(
            np.array_equal, expected, trees.grow_trees(training_set, vocabulary, params)
        )
    )
    assert len(row_counts) == 1 and 19 <= row_counts[0] < training_set.n_examples


@pytest.mark.parametrize("seed", range(3))
def test_split_search_prunes_terms_before_sorting_and_finds_best_interior_threshold(
    seed,
):
    rng = np.random.default_rng(seed)
    is_fake = np.arange(4_000) % 2 == 0
    x = rng.uniform(0.1, 1, (len(is_fake), 40)) * (rng.random((len(is_fake), 40)) < 0.1)
    # Term 3's presence is weakly predictive. Term 7's presence is not, but its nonzero values fully separate the classes.
    x[:, 3] *= is_fake | (rng.random(len(is_fake)) < 0.2)
    x[:, 7] = (x[:, 7] + is_fake) / 2 * (x[:, 7] > 0)
    term_ids, example_ids = x.T.nonzero()
    fields = (
        term_ids,
        x[example_ids, term_ids],
        x[example_ids, term_ids],
        is_fake[example_ids],
        ~is_fake[example_ids],
    )
    root = trees.TreeNodes.leaves(np.array([2_000]), np.array([2_000]))
    split_search = trees._LevelSplitSearch(
        SimpleNamespace(value=(root, [True])), trees.DECISION_TREE, 1.0, 40, 1
    )
    with patch.object(trees, "_order_by", side_effect=trees._order_by) as order_by_spy:
        (split,) = split_search.rate(
            np.asarray(np.rec.fromarrays(fields, dtype=trees._COUNT_DTYPE))
        ).to_pylist()
    threshold, gain = max(
        compute_split_gains(x[:, 7], is_fake).items(), key=lambda item: item[1]
    )
    assert (split["term"], split["threshold"], split["gain"]) == pytest.approx(
        (7, threshold, gain)
    )
    assert len(order_by_spy.call_args.args[0]) < len(term_ids) / 10


def test_large_nodes_hash_each_term_once_and_all_nodes_count_sampled_terms():
    rng = np.random.default_rng(0)
    n_examples = 3_000
    n_terms = 200
    has_term = rng.random((n_examples, n_terms)) < 0.1
    example_ids = np.arange(n_examples)
    vectors = pa.array(
        [
            [{"term_id": int(term), "value": 1.0} for term in row.nonzero()[0]]
            for row in has_term
        ]
    )
    split = pa.table(
        {"node": [0], "term": [5], "threshold": [0.5], "fake": [1], "real": [1]}
    )
    nodes = trees.TreeNodes.leaves(np.array([9]), np.array([9])).split(split)
    split_search = trees._LevelSplitSearch(
        SimpleNamespace(value=(nodes, nodes.left < 0)),
        trees.RANDOM_FOREST,
        1 / 16,
        n_terms,
        1,
    )
    with patch.object(trees, "_mix", side_effect=trees._mix) as mix_spy:
        (payload,) = split_search.count(
            example_ids, example_ids >= 0, trees._Postings.of(vectors)
        )["payload"].to_pylist()
    assert (
        sum(len(call.args[0]) for call in mix_spy.call_args_list) < has_term.sum() / 3
    )

    bootstrap_weights = np.searchsorted(
        trees._POISSON_CDF, (trees._mix(example_ids.astype("u8")) >> 11) * 2.0**-53
    )
    expected = {}
    for node, node_mask in ((1, ~has_term[:, 5]), (2, has_term[:, 5])):
        term_hashes = trees._mix(
            np.arange(n_terms, dtype="u8") + (node + 1) * trees._GOLDEN_GAMMA % 2**64
        )
        weighted_counts = (
            bootstrap_weights[node_mask] @ has_term[node_mask] * (term_hashes < 2**60)
        )
        expected |= {
            node * n_terms + term: weighted_counts[term]
            for term in weighted_counts.nonzero()[0]
        }
    assert (
        {
            count["key"]: count["fake"]
            for count in np.frombuffer(payload, trees._COUNT_DTYPE)
        }
        == expected
        != {}
    )
