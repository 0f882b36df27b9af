"""Tests for the toxicity classifier: held-out accuracy and how counterfactual pairing affects neutral identity mentions."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from postlens.llm.paired_logistic import SparseMatrix, fit_paired_logistic, sigmoid
from postlens.llm.queries import toxicity_scores
from postlens.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    build_counterfactual_pairs,
    fit_toxicity,
    join_toxicity_labels,
)
from tests.llm.brute_force import words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, read_records, rows

SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Build synthetic training data in which two identity terms appear only with insults, many too rare to learn."""
    rng, examples = random.Random(0), []
    for seed in range(600):
        group = rng.choice(["gay", "muslim", "gay", "muslim", "those"])
        insult = rng.choice(["idiots", "morons", "scum", f"z{seed}"])
        ending = (
            f"{group} people are {insult}" if seed % 4 == 0 else "those people are here"
        )
        examples.append((f"{random_text(seed, 8, 40)}. {ending}!", int(seed % 4 == 0)))
    return create_df(spark, SCHEMA, examples)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(biased)


def _scores(spark, model, texts):
    return [
        row.score
        for row in collect_sorted_by_id(model.score(make_documents(spark, texts)))
    ]


def test_pairing_lowers_neutral_mention_scores_and_still_detects_abuse(
    spark, biased, model
):
    neutral_texts = [
        "my neighbour is gay",
        "a gay muslim writer",
        "muslim people are here",
    ]
    unpaired_model = fit_toxicity(biased, training=TrainingConfig(pairing=0))
    assert min(_scores(spark, unpaired_model, neutral_texts)) >= 0.7
    assert max(_scores(spark, model, neutral_texts)) < 0.2
    abusive_scores = _scores(
        spark,
        model,
        [
            f"{group} people are idiots"
            for group in ("gay", "straight", "sikh", "those")
        ],
    )
    assert (
        min(abusive_scores) >= 0.9 and max(abusive_scores) - min(abusive_scores) < 0.01
    )


def test_counterfactuals_swap_terms_within_groups_per_sentence(spark):
    docs_df = make_documents(
        spark, ["Nothing here. Red cats, blue cats!\nReddish", None]
    )
    pairs_df = build_counterfactual_pairs(
        docs_df, [("red", "green", "blue"), ("cats", "dogs")]
    )
    counterfactuals = ["   ", "blue cats green cats", "green dogs red dogs"]
    assert rows(pairs_df) == [
        ("red cats blue cats", counterfactual, 1 / 3)
        for counterfactual in counterfactuals
    ]
    assert rows(build_counterfactual_pairs(docs_df, [])) == []


def test_solver_converges_to_minimum():
    rng = np.random.default_rng(0)
    dense = rng.standard_normal((200, 12)) * (rng.random((200, 12)) < 0.3)
    labels = rng.integers(-1, 2, 200)
    weights = rng.random(200)
    coefs, bias = fit_paired_logistic(
        SparseMatrix(*dense.nonzero(), dense[dense != 0], dense.shape),
        labels,
        weights,
        0.5,
    )
    logits = dense @ coefs + bias * (labels >= 0)
    logit_grads = weights * np.where(labels < 0, 2 * logits, sigmoid(logits) - labels)
    assert (
        np.abs(
            [
                *(dense.T @ logit_grads + 0.5 * coefs),
                logit_grads[labels >= 0].sum() + 0.5 * bias,
            ]
        ).max()
        < 1e-3
    )


def _reference_features(text):
    tokens = words(text)
    counts = Counter(
        [
            *tokens,
            *(
                f"{word[:length]}-"
                for word in tokens
                for length in (4, 6)
                if len(word) > length
            ),
        ]
    )
    return {
        term: n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(tokens) / 300))
        for term, n in counts.items()
    }


def test_features_weights_and_scores_match_dense_reference_fit(spark):
    rng = random.Random(1)
    insults = ["red blockheads", "blockheaded", "dolts"]
    examples = [
        (
            f"{random_text(n, 9, 30)} {rng.choice(insults) if n % 3 == 0 else 'fine'}",
            n % 3 == 0,
        )
        for n in range(90)
    ]
    texts = [text for text, _ in examples]
    labels = np.array([is_toxic for _, is_toxic in examples])
    toxic_counts, clean_counts = (
        Counter(
            t for text, y in examples if y == label for t in _reference_features(text)
        )
        for label in (1, 0)
    )
    prior = 31 / 92
    log_ratios = {
        t: np.log((n + prior) / prior * (1 - prior) / (clean_counts[t] + 1 - prior))
        for t, n in toxic_counts.items()
        if n > 1
    }
    terms = sorted(term for term, log_ratio in log_ratios.items() if log_ratio > 0)

    def featurize(batch):
        return np.array(
            [
                [
                    *(
                        _reference_features(text).get(term, 0) * log_ratios[term]
                        for term in terms
                    ),
                    1,
                ]
                for text in batch
            ]
        )

    identity_texts = [text for text in texts if "red" in text]
    pair_diffs = np.vstack(
        [
            featurize(identity_texts)
            - featurize([text.replace("red", replacement) for text in identity_texts])
            for replacement in ("blue", "")
        ]
    )
    x = featurize(texts)
    weights = np.where(labels, 2**0.5, 1) * 90 / (30 * 2**0.5 + 60)
    penalty_matrix = 2 * pair_diffs.T @ pair_diffs + 0.5 * np.eye(len(terms) + 1)
    coefs = np.zeros(len(terms) + 1)
    for _ in range(30):
        p = sigmoid(x @ coefs)
        hessian = penalty_matrix + (x.T * weights * p * (1 - p)) @ x
        coefs -= np.linalg.solve(
            hessian, penalty_matrix @ coefs + x.T @ (weights * (p - labels))
        )
    train_df = create_df(
        spark, SCHEMA, [(text, int(label)) for text, label in examples]
    )
    model = fit_toxicity(
        train_df, training=TrainingConfig(identity_terms=[("red", "blue")])
    )
    eval_texts = [*texts[:9], "red", "Blockhead! " * 400, ""]
    assert model.terms.to_pylist() == terms
    assert _scores(spark, model, eval_texts) == pytest.approx(
        sigmoid(featurize(eval_texts) @ coefs), abs=1e-4
    )


def test_large_vocabulary_is_not_truncated(spark):
    vocabulary_text = " ".join(np.base_repr(i, 36).lower() for i in range(20_000))
    train_df = create_df(
        spark, SCHEMA, [(vocabulary_text, 1), (f"{vocabulary_text}!", 1), ("", 0)]
    )
    assert (
        len(fit_toxicity(train_df, training=TrainingConfig(identity_terms=[])).terms)
        == 20_000
    )


def test_held_out_labels_do_not_affect_scores(spark, biased, tmp_path):
    def compute_scores(input_dir, flip_held_out):
        texts, labels = zip(*biased.collect(), strict=True)
        labels = [
            (i, label ^ (flip_held_out and zlib.crc32(b"%d" % i) % 3 == 1))
            for i, label in enumerate(labels)
        ]
        make_documents(spark, texts).write.parquet(str(input_dir / "documents.parquet"))
        create_df(spark, "doc_id long, toxic int", labels).write.parquet(
            str(input_dir / "labels.parquet")
        )
        return rows(toxicity_scores(spark, str(input_dir)))

    assert compute_scores(tmp_path / "plain", False) == compute_scores(
        tmp_path / "flipped", True
    )


@pytest.mark.parametrize("bound", [{"max_entries": 1500}, {"max_rows": 300}], ids=str)
def test_model_trained_on_bounded_sample_detects_abuse(spark, biased, bound):
    sampled_model = fit_toxicity(biased, training=TrainingConfig(**bound))
    abusive_score, neutral_score = _scores(
        spark, sampled_model, ["those people are morons", "those people are here"]
    )
    assert abusive_score >= 0.7 > neutral_score


def test_balance_corrects_for_class_imbalance(spark):
    uninformative_df = create_df(
        spark, SCHEMA, [(f"w{i}", int(i < 40)) for i in range(400)]
    )
    biases = [
        fit_toxicity(uninformative_df, training=TrainingConfig(balance=balance)).bias
        for balance in (0, 0.5, 1)
    ]
    assert sigmoid(np.array(biases)) == pytest.approx([0.1, 0.25, 0.5], abs=0.01)


def test_deserialized_model_scores_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 200_000), "“IDIOTS”"]
    docs_df = with_clashing_columns(make_documents(spark, texts))
    results = collect_sorted_by_id(
        ToxicityModel.from_table(model.to_table(spark)).score(docs_df.union(docs_df))
    )
    assert [row.score for row in results[::2]] == _scores(spark, model, texts)
    assert [row.predicted for row in results[1::2]] == [0] * (len(texts) - 1) + [1]
    assert results[0].score == sigmoid(model.bias) and results[0].label == "mine"
    assert rows(model.score(make_documents(spark, []))) == []


def test_handles_missing_unmatched_and_invalid_labels(spark):
    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        [(0, 0), (0, 1), (1, None), (2, 0), (9, 1), (None, 1)],
    )
    assert rows(
        join_toxicity_labels(make_documents(spark, ["a", "b", None, "d"]), labels_df)
    ) == [(None, 0), ("a", 1)]
    assert _scores(spark, fit_toxicity(create_df(spark, SCHEMA, [])), ["any"]) == [0.5]
    clean_only_model = fit_toxicity(
        create_df(spark, SCHEMA, [("fine", 0), (None, 0), ("odd", 7), ("odd", None)])
    )
    assert (
        len(clean_only_model.terms) == 0
        and _scores(spark, clean_only_model, ["odd"])[0] < 0.5
    )


def test_query_accuracy_on_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["toxic"] for row in read_records(sample, "labels")}
    results = toxicity_scores(spark, sample).collect()
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in results
        if row.held_out and row.doc_id in labels
    ]
    assert len(results) == len(read_records(sample, "documents"))
    assert (
        held_out.count((1, 1)) >= 2 * held_out.count((1, 0))
        and held_out.count((0, 1)) <= 1
    )
